"""Telemetry event analytics on Spark: validation, ingestion, daily counts, reports and monitoring."""

from tallyweir.session import build_session, configure
from tallyweir.sources.inputs import read_input
from tallyweir.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session", "configure", "read_input"]
