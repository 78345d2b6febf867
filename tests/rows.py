"""Builders for small synthetic test datasets. Datetimes are timezone-naive and interpreted as UTC."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyweir.schemas import INPUT_TABLE_SCHEMAS
from tallyweir.session import ROWS_PER_TASK_SETTING

NOW = datetime(2025, 3, 31, 12)
MICRO = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

# Treat any key with more than four rows as a hot key, and disable coalescing so its ranges stay in separate tasks.
SMALL_TASK_SETTINGS = {
    ROWS_PER_TASK_SETTING: "4",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Sentinel for a field that `make_client_event` should omit.
ABSENT = object()


def event(
    serial,
    timestamp=NOW,
    event_type="view",
    actor_id="ann",
    source="web",
    attributes="{}",
    ingested_at=None,
):
    """Build a stored event row. `ingested_at` defaults to the event timestamp."""
    attributes_json = (
        attributes if isinstance(attributes, str) else json.dumps(attributes)
    )
    return (
        serial,
        event_type,
        actor_id,
        source,
        timestamp,
        attributes_json,
        ingested_at or timestamp,
    )


def message(
    serial,
    timestamp="2025-03-31T10:00:00Z",
    event_type="view",
    actor_id="ann",
    source="web",
    attributes="{}",
):
    """Build a message log row."""
    return (serial, NOW, event_type, actor_id, source, timestamp, attributes)


def make_client_event(**overrides):
    """Build a client event payload, omitting any field set to `ABSENT`."""
    fields = {
        "event_type": "view",
        "actor_id": "ann",
        "source": "web",
        "timestamp": "2025-03-31T10:00:00Z",
    } | overrides
    return {name: value for name, value in fields.items() if value is not ABSENT}


def make_request(serial, body, mode=None, received_at=NOW):
    """Build a captured request row. A list `body` is shorthand for `{"events": body}`."""
    body = {"events": body} if isinstance(body, list) else body
    return (
        serial,
        received_at,
        mode,
        json.dumps(body) if isinstance(body, dict) else body,
    )


def make_arrow_table(table_name, rows):
    """Build an Arrow table from tuples, using the named input table's schema."""
    schema = pa.schema(
        (name, ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, INPUT_TABLE_SCHEMAS[table_name].split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_dataframe(spark, table_name, rows):
    """Build a DataFrame from tuples, using the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_parquet_file(path, table_name, rows):
    """Write tuples to a single Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)


def write_tables(output_dir, **rows_by_table):
    """Write all input tables to `output_dir`. Tables with no rows supplied are written empty."""
    for table_name in INPUT_TABLE_SCHEMAS:
        write_parquet_file(
            f"{output_dir}/{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(output_dir)


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples (nulls first), optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
