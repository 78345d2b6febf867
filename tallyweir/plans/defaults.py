"""Default dates and timestamps for the plans. No plan filters rows using the wall clock."""

from __future__ import annotations

from datetime import UTC, date, datetime

from tallyweir.sources.commits import BatchId
from tallyweir.sources.inputs import get_input_path

NOW = datetime(2025, 3, 31, 12, tzinfo=UTC)
TODAY = NOW.date()

# Ingestion start date (a Monday).
FIRST_DAY = date(2024, 12, 23)

# Ingestion-time high-water mark of the input rollup.
ROLLUP_CURSOR = datetime(2025, 3, 30, 12, tzinfo=UTC)


def get_input_batch_id(sf_dir: str, table: str) -> BatchId:
    """Return a deterministic batch id for an input table, making its load idempotent across plan reruns."""
    return BatchId(f"load:{get_input_path(sf_dir, table)}")
