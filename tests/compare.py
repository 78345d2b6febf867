"""Helpers for comparing DataFrame results with DuckDB reference queries."""

import importlib
import importlib.util
import json
import math
from datetime import datetime
from fractions import Fraction

import duckdb
import pyarrow as pa

from tallyweir.schemas import INPUT_TABLE_SCHEMAS

# Columns the reference SQL can't reproduce: generated ids, wall-clock times, file stats and nondeterministic values.
COLUMNS_NOT_IN_SQL = {
    "ingest_requests_to_table": ["id"],
    "append_events": ["id"],
    "compact_event_table": ["files_before", "files_after"],
    "run_warehouse_upkeep": [
        "files_before",
        "files_after",
        "bytes_before",
        "bytes_after",
    ],
    "stream_accept_requests": ["timestamp"],
    "stream_ingest_messages": ["ingested_at"],
    "stream_rollup": ["updated_at"],
    "stream_deduplicate_events": ["id", "source", "attributes", "ingested_at"],
}
PLANS_REWRITING_ATTRIBUTES = {
    "ingest_requests_to_table",
    "normalize_events",
    "stream_accept_requests",
}


def load_reference_sql(plan):
    """Return a plan's reference query from its sibling `_sql` module, or None if there is none."""
    module_name = f"{plan.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), plan.__name__.upper(), None
    )


def run_sql(folder, query):
    """Run a DuckDB query against the input tables in a folder."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(query).arrow())


def assert_plan_result(plan, folder, result):
    """Assert that a plan's result (an Arrow table) matches its reference query on the inputs in `folder`."""
    name = plan.__name__
    json_columns = ["attributes"] if name in PLANS_REWRITING_ATTRIBUTES else []
    assert_tables_equal(
        result,
        run_sql(folder, load_reference_sql(plan)),
        COLUMNS_NOT_IN_SQL.get(name, ()),
        json_columns,
    )


def assert_tables_equal(actual, expected, extra_columns=(), json_columns=()):
    """Assert that columns, types and rows are equal, ignoring row order.

    `extra_columns` exist only in `actual` and must be non-null. `json_columns` are compared as parsed JSON.
    """
    for name in extra_columns:
        assert actual[name].null_count == 0
    actual = actual.drop_columns(list(extra_columns))
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual, json_columns),
        _sorted_rows(expected, json_columns),
        strict=True,
    ):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def exact_json(text):
    """Canonicalize JSON text for comparison, preserving full numeric precision."""
    value = json.loads(text, parse_int=Fraction, parse_float=Fraction)
    return json.dumps(
        value, sort_keys=True, default=lambda number: {"number": str(number)}
    )


def _get_column_types(table):
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sorted_rows(table, json_columns):
    def normalize_value(name, value):
        if isinstance(value, datetime):
            return value.replace(tzinfo=None)
        return exact_json(value) if name in json_columns else value

    rows = [
        tuple(normalize_value(*cell) for cell in row.items())
        for row in table.to_pylist()
    ]
    return sorted(
        rows,
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def _same_value(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
