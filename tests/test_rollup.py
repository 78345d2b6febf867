"""Tests for the invariants of the rollup jobs."""

import random
from collections import Counter
from datetime import UTC, date, datetime

import pytest
from tallyweir.jobs import rollup as jobs
from tallyweir.jobs.upkeep import compact_closed_days
from tallyweir.operators.rollup import merge_add, merge_replace
from tallyweir.streaming.aggregates import maintain_rollup
from tests.rows import (
    DAY,
    HOUR,
    MICRO,
    MINUTE,
    NOW,
    event,
    make_dataframe,
    collect_sorted_tuples,
)

TODAY = NOW.date()
CURSOR = NOW - DAY
EXISTING_ROLLUP_ROWS = [
    (TODAY, "view", "web", 500, CURSOR),
    (TODAY, "gone", "web", 7, CURSOR),
    (TODAY - 9 * DAY, "view", "web", 3, CURSOR),
]


@pytest.fixture
def rollup(spark, warehouse):
    jobs.bootstrap_rollup(
        make_dataframe(spark, "daily_rollup", EXISTING_ROLLUP_ROWS),
        warehouse.rollup,
        CURSOR,
    )
    return warehouse.rollup


def counts(table):
    return {
        ((day - TODAY).days, event_type): count
        for day, event_type, _, count, _ in table.read().collect()
    }


def test_merges_add_or_replace_counts_and_preserve_unmatched_keys(spark):
    existing_df = make_dataframe(spark, "daily_rollup", EXISTING_ROLLUP_ROWS)
    updates_df = make_dataframe(
        spark,
        "daily_rollup",
        [(TODAY, "view", "web", 100, NOW), (TODAY, "View", "web", 1, NOW)],
    )
    unmatched_rows = [*EXISTING_ROLLUP_ROWS[1:], (TODAY, "View", "web", 1, NOW)]
    assert collect_sorted_tuples(merge_add(existing_df, updates_df)) == sorted(
        [*unmatched_rows, (TODAY, "view", "web", 600, NOW)]
    )
    merged_twice_df = merge_replace(merge_replace(existing_df, updates_df), updates_df)
    assert collect_sorted_tuples(merged_twice_df) == sorted(
        [*unmatched_rows, (TODAY, "view", "web", 100, NOW)]
    )


def test_incremental_updates_count_exactly_once_across_failures_and_reruns(
    spark, rollup, failing_commit
):
    ingestion_times = [CURSOR, CURSOR + MICRO, NOW - HOUR, NOW, NOW + MICRO]
    rows = [
        event(n, ingested_at=ingested_at)
        for n, ingested_at in enumerate(ingestion_times)
    ]
    rows.append(event(9, NOW - 3 * DAY, ingested_at=NOW))
    events_df = make_dataframe(spark, "events_raw", rows)
    assert jobs.add_new_events(events_df, rollup, NOW - HOUR) == 1
    with failing_commit("daily_rollup"):
        jobs.add_new_events(events_df, rollup, NOW)
    assert (counts(rollup)[0, "view"], jobs.get_stored_cursor(rollup.snapshot())) == (
        502,
        NOW.replace(hour=11, tzinfo=UTC),
    )
    assert [
        jobs.add_new_events(events_df, rollup, run_at)
        for run_at in (NOW, NOW, NOW - HOUR)
    ] == [2, 0, 0]
    assert counts(rollup) == {
        (0, "view"): 503,
        (0, "gone"): 7,
        (-3, "view"): 1,
        (-9, "view"): 3,
    }


def test_recount_rewrites_only_partitions_from_yesterday_onward(spark, rollup):
    events_df = make_dataframe(
        spark, "events_raw", [event(n, NOW + n * DAY) for n in (-9, -2, -1, 0, 1)]
    )
    old_partition_dirs = rollup.folders([str(TODAY - 9 * DAY)])
    assert [jobs.recount_recent(events_df, rollup, NOW) for _ in range(2)] == [3, 3]
    assert counts(rollup) == {
        (-9, "view"): 3,
        (-1, "view"): 1,
        (0, "view"): 1,
        (1, "view"): 1,
        (0, "gone"): 7,
    }
    assert rollup.folders([str(TODAY - 9 * DAY)]) == old_partition_dirs


def test_backfill_supports_overlapping_date_ranges(spark, rollup):
    events_df = make_dataframe(
        spark, "events_raw", [event(n, NOW - n * DAY) for n in range(7, 12)]
    )
    assert jobs.backfill(events_df, rollup, TODAY - 10 * DAY, TODAY - 9 * DAY, NOW) == 2
    assert jobs.backfill(events_df, rollup, TODAY - 9 * DAY, TODAY - 8 * DAY, NOW) == 2
    assert counts(rollup) == {
        (-10, "view"): 1,
        (-9, "view"): 1,
        (-8, "view"): 1,
        (0, "view"): 500,
        (0, "gone"): 7,
    }


@pytest.mark.parametrize("interval", [7 * MINUTE, 90 * MINUTE])
def test_batched_ticks_match_sequential_ticks(spark, rollup, failing_commit, interval):
    rng = random.Random(3)
    origin = datetime(2025, 3, 31, 22, 10)
    until = datetime(2025, 4, 1, 1, 20)
    rows = [
        event(
            n,
            NOW - rng.randint(-1, 3) * DAY,
            rng.choice("abcdefgh"),
            ingested_at=origin + rng.randint(-20, 200) * MINUTE,
        )
        for n in range(150)
    ]
    rows += [event(-n, NOW - n * DAY, ingested_at=CURSOR) for n in range(3)]

    expected = {row[:3]: row[3:] for row in EXISTING_ROLLUP_ROWS}
    cursor = CURSOR
    for tick_no in range(1, (until - origin) // interval + 1):
        tick = origin + tick_no * interval
        for key, delta in Counter(
            (row[4].date(), row[1], row[3]) for row in rows if cursor < row[6] <= tick
        ).items():
            expected[key] = (expected.get(key, [0])[0] + delta, tick)
        if tick_no % max(1, HOUR // interval) == 0:
            recent_rows = (
                row
                for row in rows
                if row[6] <= tick and row[4].date() >= tick.date() - DAY
            )
            recent_counts = Counter(
                (row[4].date(), row[1], row[3]) for row in recent_rows
            )
            expected |= {key: (count, tick) for key, count in recent_counts.items()}
        cursor = tick

    events_df = make_dataframe(spark, "events_raw", rows)
    schedule = jobs.TickSchedule(origin, interval)
    jobs.run_ticks(events_df, rollup, schedule, origin + 20 * MINUTE)
    with failing_commit("daily_rollup", after=1):
        jobs.run_ticks(events_df, rollup, schedule, until)
    jobs.run_ticks(events_df, rollup, schedule, until)
    assert collect_sorted_tuples(rollup.read()) == sorted(
        key + value for key, value in expected.items()
    )
    assert jobs.run_ticks(events_df, rollup, schedule, until) == 0


def test_late_event_reconciliation_rewrites_only_affected_partitions(
    spark, warehouse, rollup
):
    rows = [
        event(1, NOW - 9 * DAY, "late", ingested_at=NOW),
        event(2, NOW - 9 * DAY, "punctual"),
    ]
    rows += [event(3, NOW - 5 * DAY), event(4)]
    warehouse.events.append(make_dataframe(spark, "events_raw", rows))
    today_partition_dirs = rollup.folders([str(TODAY)])
    report_df = jobs.reconcile_late_events(warehouse.events.read(), rollup, CURSOR, NOW)
    assert collect_sorted_tuples(report_df, "event_type", "old_count", "late_rows") == [
        ("late", None, 1),
        ("punctual", None, 0),
    ]
    assert counts(rollup) == {
        (-9, "late"): 1,
        (-9, "punctual"): 1,
        (-9, "view"): 3,
        (0, "view"): 500,
        (0, "gone"): 7,
    }
    assert rollup.folders([str(TODAY)]) == today_partition_dirs


def test_catch_up_counts_each_append_once(spark, warehouse):
    def append_events(*days_ago):
        warehouse.events.append(
            make_dataframe(
                spark, "events_raw", [event(1, NOW - days * DAY) for days in days_ago]
            )
        )

    append_events(0, 5)
    jobs.catch_up_rollup(warehouse, NOW)
    append_events(0, 5)
    append_events(5)
    assert compact_closed_days(warehouse.events, TODAY) == [str(TODAY - 5 * DAY)]
    jobs.catch_up_rollup(warehouse, NOW, recount=(date(2025, 3, 30), None))
    assert jobs.catch_up_rollup(warehouse, NOW) == 0
    assert counts(warehouse.rollup) == {(0, "view"): 2, (-5, "view"): 3}


def test_incremental_update_skips_events_counted_by_dataframe_build_or_recount(
    spark, warehouse
):
    rows = [
        event(0, NOW - days * DAY, ingested_at=NOW + hours * HOUR)
        for hours in (1, 2)
        for days in (0, 5)
    ]
    jobs.build_rollup(
        make_dataframe(spark, "events_raw", rows[:2]), warehouse.rollup, NOW
    )
    jobs.recount_recent(
        make_dataframe(spark, "events_raw", rows), warehouse.rollup, NOW
    )
    assert (
        jobs.add_new_events(
            make_dataframe(spark, "events_raw", rows), warehouse.rollup, NOW + DAY
        )
        == 1
    )
    assert counts(warehouse.rollup) == {(0, "view"): 2, (-5, "view"): 2}


def test_jobs_raise_on_missing_or_incompatible_progress(spark, warehouse):
    events_df = make_dataframe(spark, "events_raw", [event(1)])
    warehouse.events.append(events_df)
    warehouse.rollup.replace(
        make_dataframe(spark, "daily_rollup", EXISTING_ROLLUP_ROWS)
    )
    with pytest.raises(ValueError, match="no record of how far"):
        jobs.add_new_events(events_df, warehouse.rollup, NOW)
    jobs.catch_up_rollup(warehouse, NOW)
    with pytest.raises(ValueError, match="Pass that table"):
        jobs.add_new_events(events_df, warehouse.rollup, NOW)
    with pytest.raises(Exception, match="Other jobs keep this rollup"):
        maintain_rollup(warehouse.events, warehouse)
    assert counts(warehouse.rollup)[0, "view"] == 1
