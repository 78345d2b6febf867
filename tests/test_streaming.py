"""Tests that streaming results match batch results despite out-of-order data, restarts and redelivery."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from threading import Event

import pytest

from tallyweir import Warehouse
from tallyweir.operators.duplicates import deduplicate_within_watermark
from tallyweir.plans import streams
from tallyweir.sources.merging import read_overlapping_time_ranges
from tallyweir.streaming import aggregates, ingest, matching, worker
from tallyweir.streaming.runner import TriggerConfig
from tallyweir.streaming.sources import read_parquet_stream
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_plan_result
from tests.rows import (
    DAY,
    HOUR,
    MINUTE,
    NOW,
    event,
    make_dataframe,
    message,
    make_request,
    make_client_event,
    collect_sorted_tuples,
    write_parquet_file,
    write_tables,
)

# (plan, table whose commit fails, number of successful commits to that table before the failure)
FAILURE_CASES = [
    (streams.stream_accept_requests, "receipts", 1),
    (streams.stream_ingest_messages, "dead_letters", 1),
    (streams.run_worker, "daily_rollup", 1),
    (streams.run_worker, "dead_letters", 0),
    (streams.stream_log_alerts, "alert_lines", 1),
    (streams.stream_checkout_outcomes, "checkout_outcomes", 2),
]
SINGLE_TABLE_PLANS = [
    streams.stream_rollup,
    streams.stream_trailing_24h,
    streams.stream_actor_profiles,
    streams.stream_actor_sessions,
    streams.stream_deduplicate_events,
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=11)
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that adds a Parquet file to a source directory and returns a stream over that directory."""

    def add_source_file(table, *rows):
        write_parquet_file(tmp_path / table / f"{random.random()}.parquet", table, rows)
        return read_parquet_stream(
            spark, str(tmp_path / table), table, files_per_batch=1
        )

    return add_source_file


@pytest.mark.parametrize(("plan", "table", "after"), FAILURE_CASES)
def test_failure_between_table_commits_causes_no_data_loss_or_duplicates(
    spark, folder, tmp_path, failing_commit, plan, table, after
):
    with failing_commit(table, after):
        plan(spark, folder, tmp_path)
    assert_plan_result(plan, folder, plan(spark, folder, tmp_path).toArrow())


@pytest.mark.parametrize("plan", SINGLE_TABLE_PLANS)
def test_batch_replay_is_idempotent(spark, folder, tmp_path, monkeypatch, plan):
    def simulate_crash(*_):
        raise OSError("made-up crash after a batch was stored")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(Warehouse, "reclaim", simulate_crash)
        plan(spark, folder, tmp_path, batches=4)
    assert_plan_result(plan, folder, plan(spark, folder, tmp_path, batches=4).toArrow())


def test_multi_file_table_is_streamed_in_place(spark, tmp_path):
    for n in range(6):
        write_parquet_file(
            tmp_path / f"in/events_raw.parquet/{n}.parquet", "events_raw", [event(n)]
        )
    assert collect_sorted_tuples(
        streams.stream_rollup(spark, str(tmp_path / "in"), tmp_path / "out"), "count"
    ) == [(6,)]
    assert Warehouse(spark, tmp_path / "out").rollup.snapshot().version == 3
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "checkpoints",
        "daily_rollup",
    ]


def test_late_event_merges_sessions_across_week_boundary(warehouse, deliver):
    monday = datetime(2025, 3, 31)
    stream_df = deliver(
        "events_raw", event(1, monday - 20 * MINUTE), event(2, monday + 40 * MINUTE)
    )
    assert matching.keep_sessions(stream_df, warehouse).count() == 2
    sessions_df = matching.keep_sessions(
        deliver("events_raw", event(3, monday + 10 * MINUTE)), warehouse
    )
    assert collect_sorted_tuples(sessions_df) == [
        ("ann", monday - 20 * MINUTE, monday + 40 * MINUTE, 3)
    ]


def test_new_event_extends_multi_week_session(warehouse, deliver):
    events = [event(n, NOW + n * 30 * MINUTE) for n in range(1_000)]
    matching.keep_sessions(deliver("events_raw", *events[:-1]), warehouse)
    sessions_df = matching.keep_sessions(deliver("events_raw", events[-1]), warehouse)
    assert collect_sorted_tuples(sessions_df) == [("ann", NOW, events[-1][4], 1_000)]


def test_late_payment_updates_abandoned_checkout(warehouse, deliver):
    started_at = datetime(2025, 3, 30, 23, 45)
    stream_df = deliver("events_raw", event(1, started_at, "checkout_started"))
    assert collect_sorted_tuples(
        matching.keep_checkout_outcomes(stream_df, warehouse), "abandoned"
    ) == [(True,)]
    stream_df = deliver(
        "events_raw", event(2, started_at + 30 * MINUTE, "invoice_paid")
    )
    paid = (1, "ann", started_at, started_at + 30 * MINUTE, False)
    assert collect_sorted_tuples(
        matching.keep_checkout_outcomes(stream_df, warehouse)
    ) == [paid]
    stream_df = deliver(
        "events_raw", event(3, started_at - 6 * DAY, "checkout_started")
    )
    abandoned = (3, "ann", started_at - 6 * DAY, None, True)
    assert collect_sorted_tuples(
        matching.keep_checkout_outcomes(stream_df, warehouse)
    ) == [paid, abandoned]


def test_deduplication_keeps_first_record_unchanged(warehouse, deliver):
    first_event = event(9, source="first", attributes={"n": 1})
    matching.deduplicate_event_stream(deliver("events_raw", first_event), warehouse)
    stream_df = deliver(
        "events_raw", event(1, source="second", ingested_at=NOW + 400 * DAY)
    )
    assert collect_sorted_tuples(
        matching.deduplicate_event_stream(stream_df, warehouse)
    ) == [first_event]


def test_late_event_does_not_overwrite_newer_profile_values(warehouse, deliver):
    aggregates.keep_actor_profiles(
        deliver("events_raw", event(1, attributes={"plan": "team"})), warehouse
    )
    late_event = event(9, NOW - DAY, "old", attributes={"plan": "free"})
    profiles_df = aggregates.keep_actor_profiles(
        deliver("events_raw", late_event), warehouse
    )
    assert collect_sorted_tuples(profiles_df) == [
        ("ann", 2, NOW - DAY, NOW, "view", "web", "team")
    ]


@pytest.mark.parametrize(
    ("keep", "layout", "rows_written"),
    [
        (aggregates.keep_actor_profiles, aggregates.ACTOR_PROFILES, 1),
        (aggregates.keep_trailing_24h, aggregates.TRAILING_24H_LAYOUT, 4),
        (matching.keep_sessions, matching.SESSIONS, 1),
        (matching.keep_checkout_outcomes, matching.CHECKOUT_OUTCOMES, 1),
    ],
)
def test_small_batch_does_not_rewrite_existing_data(
    warehouse, deliver, keep, layout, rows_written
):
    initial_events = (
        event(n, NOW + n // 500 * 2 * HOUR, "checkout_started", str(n % 500), str(n))
        for n in range(2_000)
    )
    keep(deliver("events_raw", *initial_events), warehouse)
    table = warehouse.table(layout)
    initial_dirs = set(table.folders())
    initial_count = table.count()
    keep(deliver("events_raw", event(-1, NOW + MINUTE, "invoice_paid", "7")), warehouse)
    assert (
        initial_dirs < set(table.folders())
        and table.count() == initial_count + rows_written
    )


def test_batch_time_ranges_are_pushed_down_to_table_scan(spark, warehouse):
    table = warehouse.table(matching.UNIQUE_EVENTS)
    table.append(
        make_dataframe(
            spark, "events_raw", [event(n, NOW - n * MINUTE) for n in range(4_000)]
        )
    )
    batch_df = make_dataframe(
        spark, "events_raw", [event(0, NOW - n * MINUTE) for n in (5, 7, 900)]
    )
    overlapping_df = read_overlapping_time_ranges(table, batch_df, "timestamp")
    assert collect_sorted_tuples(overlapping_df, "id") == [(5,), (6,), (7,), (900,)]
    assert (
        "PushedFilters: [Or(And(GreaterThanOrEqual(timestamp"
        in overlapping_df._jdf.queryExecution().executedPlan().toString()
    )


def test_flush_size_is_enforced_within_file_and_preserved_on_restart(
    warehouse, deliver, failing_commit
):
    stream_df = deliver(
        "stream_messages",
        *(message(n, *["no time"] * (n == 40)) for n in range(70, 0, -10)),
    )
    with failing_commit("events", after=1):
        ingest.ingest_message_stream(stream_df, warehouse, batch_size=3)
    assert collect_sorted_tuples(warehouse.events.read(), "message_id") == [
        (10,),
        (20,),
        (30,),
    ]
    ingest.ingest_message_stream(stream_df, warehouse, batch_size=100)
    expected_ledger = [
        (1, 10, 30, 3, 3, 0, 4),
        (2, 40, 60, 3, 2, 1, 1),
        (3, 70, 70, 1, 1, 0, 0),
    ]
    assert collect_sorted_tuples(ingest.read_flush_ledger(warehouse)) == expected_ledger
    assert (warehouse.events.count(), warehouse.dead_letters.count()) == (6, 1)


def test_watermark_deduplication_excludes_retries_from_rollup(warehouse, deliver):
    event_time = NOW - 12 * DAY
    deliver("events_raw", event(1, event_time, ingested_at=NOW))
    stream_df = deliver(
        "events_raw",
        event(2, event_time, ingested_at=NOW + MINUTE),
        event(3, event_time - HOUR, ingested_at=NOW),
    )
    assert collect_sorted_tuples(
        aggregates.maintain_rollup(
            deduplicate_within_watermark(stream_df, HOUR), warehouse
        ),
        "count",
    ) == [(2,)]


def test_streams_can_be_chained_through_warehouse_tables(warehouse, deliver):
    for request_no in (1, 2):
        ingest.ingest_request_stream(
            deliver(
                "bulk_requests", make_request(request_no, [make_client_event()] * 2)
            ),
            warehouse,
        )
        worker.run_worker(warehouse.messages, warehouse)
        assert collect_sorted_tuples(warehouse.rollup.read(), "count") == [
            (2 * request_no,)
        ]
        assert collect_sorted_tuples(
            aggregates.keep_actor_profiles(warehouse.events, warehouse), "events"
        ) == [(2 * request_no,)]


def test_worker_recounts_recent_days_hourly(spark, warehouse, deliver):
    def run_worker_at(now, message_id):
        settings = worker.WorkerSettings(clock=lambda: now)
        worker.run_worker(
            deliver("stream_messages", message(message_id)), warehouse, settings
        )
        return collect_sorted_tuples(warehouse.rollup.read(), "count")

    assert run_worker_at(NOW, 1) == [(1,)]
    warehouse.rollup.replace(
        make_dataframe(spark, "daily_rollup", [(NOW.date(), "view", "web", 100, NOW)])
    )
    assert run_worker_at(NOW + 59 * MINUTE, 2) == [(101,)]
    assert run_worker_at(NOW + HOUR, 3) == [(3,)]


def test_new_consumer_group_starts_from_earliest_offset(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        stream_messages=[message(-5), message(0)],
        consumer_groups=[("other", 1, 9)],
    )
    assert collect_sorted_tuples(streams.run_worker(spark, input_dir), "count") == [
        (2,)
    ]


def test_running_stream_drains_before_stopping(warehouse, deliver):
    trigger_config = TriggerConfig(flush_interval=timedelta(days=365), stop=Event())
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            ingest.ingest_message_stream,
            deliver("stream_messages", message(1)),
            warehouse,
            trigger_config,
        )
        deadline = time.monotonic() + 120
        while (
            ingest.read_flush_history(warehouse).isEmpty()
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        deliver("stream_messages", message(2), message(3, "no time"))
        trigger_config.stop.set()
        future.result()
    assert collect_sorted_tuples(warehouse.events.read(), "message_id") == [(1,), (2,)]
    history_df = ingest.read_flush_history(warehouse).where("rate = inserted / seconds")
    assert collect_sorted_tuples(history_df, "batch_no", "inserted", "quarantined") == [
        (0, 1, 0),
        (1, 1, 1),
    ]


def test_mid_batch_stop_causes_no_data_loss_or_duplicates(warehouse, deliver):
    trigger_config = TriggerConfig(stop=Event())

    def request_stop_and_get_time():
        trigger_config.stop.set()
        return NOW

    deliver("stream_messages", message(1), message(2, "no time"))
    settings = worker.WorkerSettings(
        pace=trigger_config, clock=request_stop_and_get_time
    )
    worker.run_worker(deliver("stream_messages", message(3)), warehouse, settings)
    assert collect_sorted_tuples(warehouse.events.read(), "message_id") == [(1,), (3,)]
    assert (
        collect_sorted_tuples(warehouse.rollup.read(), "count"),
        warehouse.dead_letters.read().count(),
    ) == ([(2,)], 1)
