"""Ingest service log lines into warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyweir import schemas
from tallyweir.operators.logs import parse_lines
from tallyweir.session import cached
from tallyweir.sources.commits import BatchId
from tallyweir.sources.table import TableLayout
from tallyweir.sources.warehouse import Warehouse

LOG_LINES = TableLayout(
    "log_lines",
    "line_id BIGINT, host STRING, logged_at TIMESTAMP, level STRING, logger STRING, message STRING, day DATE",
    partition_by="day",
    partition_value="to_date(logged_at)",
    sort_by=("logged_at",),
)
UNPARSED_LINES = TableLayout("unparsed_lines", schemas.SERVICE_LOGS_SCHEMA)


def store_logs(
    logs: DataFrame, warehouse: Warehouse, batch: BatchId | None = None
) -> DataFrame:
    """Deduplicate and store log lines, then return the union of the parsed and unparsed tables.

    Well-formed lines are parsed into columns and partitioned by day. Malformed lines keep their raw text.
    """
    parsed_table = warehouse.table(LOG_LINES)
    unparsed_table = warehouse.table(UNPARSED_LINES)
    with cached(parse_lines(logs.distinct())) as lines:
        parsed_table.append(lines.where("parsed"), batch)
        unparsed_table.append(lines.where("NOT parsed"), batch)
    return (
        parsed_table.read()
        .unionByName(unparsed_table.read(), allowMissingColumns=True)
        .selectExpr(
            "line_id",
            "host",
            "logged_at IS NOT NULL AS parsed",
            "logged_at",
            "level",
            "logger",
            "message",
        )
    )
