"""Tests for parameter validation, ordering, pagination and exports in reports and lookups."""

import json
import random
from pathlib import Path

import pytest

from tallyweir.operators import health, lookups, paging, reports
from tallyweir.plans import lookups as lookup_plans
from tallyweir.plans import reports as report_plans
from tests.rows import (
    DAY,
    HOUR,
    MICRO,
    NOW,
    event,
    make_dataframe,
    message,
    collect_sorted_tuples,
    write_tables,
)

TODAY = NOW.date()
ROWS = [
    (
        TODAY - days_ago * DAY,
        f"type_{n % 3}",
        f"source_{n // 3}",
        random.Random(n + days_ago).randint(1, 3),
        NOW,
    )
    for days_ago, size in enumerate([2, 9, 4, 1, 3, 5])
    for n in range(size)
]
SORTED_ROWS = sorted(
    ROWS, key=lambda row: (-row[0].toordinal(), -row[3], row[1], row[2])
)


@pytest.fixture(scope="module")
def rollup(spark):
    return make_dataframe(spark, "daily_rollup", ROWS)


def read_exported_rows(output_dir):
    return [
        json.loads(line)
        for path in Path(output_dir).rglob("part-*.json")
        for line in path.read_text().splitlines()
    ]


def read_exported_summary(output_dir):
    content = "".join(
        path.read_text() for path in sorted(Path(output_dir).rglob("part-*.txt"))
    )
    return [json.loads(line) for line in content.splitlines()]


@pytest.mark.parametrize(
    "refused",
    [
        lambda rollup, events: reports.daily_event_counts(rollup, 0),
        lambda rollup, events: reports.daily_event_counts(rollup, 10_001),
        lambda rollup, events: reports.events_summary(rollup, top_n=0),
        lambda rollup, events: reports.top_event_types(rollup, top_n=101),
        lambda rollup, events: lookups.get_latest_raw_events(events, NOW, 5_001),
        lambda rollup, events: lookups.get_latest_raw_events(
            events, NOW, since=NOW - HOUR - MICRO
        ),
        lambda rollup, events: lookups.get_latest_raw_events(
            events, NOW, until=NOW + MICRO
        ),
    ],
)
def test_rejects_out_of_range_parameters(spark, rollup, refused):
    with pytest.raises(ValueError, match="must be between|at most"):
        refused(rollup, make_dataframe(spark, "events_raw", []))


def test_daily_counts_are_ordered_by_row_number(rollup):
    assert [tuple(row) for row in reports.daily_event_counts(rollup, 20).collect()] == [
        (row_no, *row) for row_no, row in enumerate(SORTED_ROWS[:20], start=1)
    ]


def test_day_cursor_combines_with_filters(rollup):
    page_df = paging.get_page_after_day(
        rollup,
        TODAY - DAY,
        start_date=TODAY - 4 * DAY,
        event_type="type_0",
        source="source_0",
    )
    assert collect_sorted_tuples(page_df, "row_no", "day", "next_cursor") == [
        (n - 1, TODAY - n * DAY, None) for n in (2, 3, 4)
    ]


@pytest.mark.parametrize("limit", [1, 4, 11, 24, 25])
def test_walk_day_cursor_matches_manual_pagination(rollup, limit):
    expected, cursor = [], None
    while not expected or cursor:
        remaining = [row for row in SORTED_ROWS if not cursor or row[0] < cursor]
        page = remaining[:limit]
        next_cursor = page[-1][0] if len(page) == limit else None
        skipped = sum(row[0] == next_cursor for row in remaining[limit:])
        expected.append(
            (
                len(expected) + 1,
                cursor,
                len(page),
                sum(row[3] for row in page),
                next_cursor,
                skipped,
            )
        )
        cursor = next_cursor
    assert collect_sorted_tuples(paging.walk_day_cursor(rollup, limit)) == expected


def test_row_cursor_pagination_returns_all_rows(rollup):
    fetched_rows, cursor = [], None
    while page := paging.get_page_after_row(rollup, cursor, limit=5).collect():
        fetched_rows += [tuple(row)[1:] for row in page]
        cursor = paging.RowCursor(
            *(page[-1][name] for name in paging.RowCursor._fields)
        )
    assert fetched_rows == SORTED_ROWS


def test_page_export_serializes_all_rows(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", daily_rollup=ROWS)
    report_plans.export_rollup_pages(spark, input_dir, tmp_path / "out", limit=10)
    pages = sorted(
        read_exported_rows(tmp_path / "out"), key=lambda page: page["page_no"]
    )
    assert [page["count"] for page in pages] == [10, 10, 4]
    expected = [
        (str(row[0]), *row[1:4], "2025-03-31T12:00:00+00:00") for row in SORTED_ROWS
    ]
    assert [tuple(row.values()) for page in pages for row in page["data"]] == expected
    assert all(page["next_cursor"].items() < page["data"][-1].items() for page in pages)


def test_summary_is_exported_as_single_nested_record(spark, tmp_path):
    rows = [
        (TODAY, "view", "web", 5, NOW),
        (TODAY, "buy", "app", 7, NOW),
        (TODAY, "view", "app", 4, NOW),
    ]
    report_plans.events_summary(
        spark,
        write_tables(tmp_path / "in", daily_rollup=rows),
        tmp_path / "out",
        top_n=1,
    )
    assert read_exported_summary(tmp_path / "out") == [
        {
            "total_events": 16,
            "unique_event_types": 2,
            "unique_sources": 2,
            "top_event_types": [{"event_type": "view", "total": 9}],
            "top_sources": [
                {"source": "app", "total": 11},
                {"source": "web", "total": 5},
            ],
        }
    ]


def test_summary_part_files_concatenate_to_single_record(spark, tmp_path, tiny_tasks):
    rows = [(TODAY, "view", f'"{n}"\n', n, NOW) for n in range(60)]
    report_plans.events_summary(
        spark, write_tables(tmp_path / "in", daily_rollup=rows), tmp_path / "out"
    )
    (record,) = read_exported_summary(tmp_path / "out")
    assert (
        len(list((tmp_path / "out").rglob("part-*.txt"))) > 1
        and record["unique_sources"] == 60
    )
    assert record["top_sources"] == [
        {"source": source, "total": total} for _, _, source, total, _ in rows[::-1]
    ]


def test_filter_raw_uses_half_open_interval_and_exact_matches(spark):
    rows = [
        event(1, NOW - HOUR),
        event(2, NOW - MICRO, actor_id="Ann"),
        event(3),
        event(4, NOW - HOUR - MICRO),
    ]
    events_df = make_dataframe(spark, "events_raw", rows)
    assert collect_sorted_tuples(
        lookups.filter_raw(events_df, NOW, source=""), "id"
    ) == [(1,), (2,)]
    assert collect_sorted_tuples(
        lookups.filter_raw(
            events_df, NOW, event_type="view", actor_id="ann", source="web"
        ),
        "id",
    ) == [(1,)]
    assert lookups.filter_raw(events_df, NOW, since=NOW, until=NOW - DAY).isEmpty()


def test_events_last_24h_registers_view(spark, tmp_path):
    lookup_plans.events_last_24h(
        spark, write_tables(tmp_path, events_raw=[event(1), event(2, NOW + DAY)])
    )
    assert collect_sorted_tuples(
        spark.sql("SELECT event_count, latest FROM v_events_last_24h")
    ) == [(2, NOW + DAY)]


@pytest.mark.usefixtures("tiny_tasks")
def test_stream_backlog_handles_many_consumer_groups(spark):
    message_ids = range(0, 300, 3)
    offsets = range(-2, 305, 2)
    backlog_df = health.stream_backlog(
        make_dataframe(spark, "stream_messages", map(message, message_ids)),
        make_dataframe(
            spark, "consumer_groups", [(str(offset), 1, offset) for offset in offsets]
        ),
        make_dataframe(spark, "pending_entries", []),
        health.AlertThresholds(stream_length=99, consumer_lag=50),
    )
    lags = {
        str(offset): sum(message_id > offset for message_id in message_ids)
        for offset in offsets
    }
    assert collect_sorted_tuples(backlog_df) == sorted(
        (name, 1, 100, 0, 297, 0, lag, True, lag > 50) for name, lag in lags.items()
    )
