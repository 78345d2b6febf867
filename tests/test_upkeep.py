"""Tests for partition ranges, retention, compaction and the flat table copy."""

import random
from pathlib import Path

import pytest

from tallyweir import Warehouse
from tallyweir.jobs import partitions, upkeep
from tallyweir.sources.warehouse import make_weekly_layout
from tests.rows import DAY, NOW, event, make_dataframe, message, collect_sorted_tuples

TODAY = NOW.date()


def test_rows_move_out_of_default_partition_when_their_partition_is_created(
    spark, warehouse
):
    table = warehouse.table(partitions.PARTITIONED_EVENTS)
    assert partitions.open_partitions(table, TODAY, TODAY)
    partitions.append_to_partitions(
        make_dataframe(
            spark, "events_raw", [event(n, NOW + n * DAY) for n in (-1, 0, 7, 8)]
        ),
        table,
    )
    assert collect_sorted_tuples(table.read([partitions.DEFAULT_PARTITION]), "id") == [
        (-1,),
        (8,),
    ]

    snapshot_before = table.snapshot()
    assert not partitions.open_partitions(table, TODAY, TODAY)
    assert table.snapshot() == snapshot_before

    assert partitions.open_partitions(table, TODAY, TODAY + DAY)
    assert collect_sorted_tuples(table.read(["events_raw_2025_04_08"]), "id") == [(8,)]
    assert [
        row_count
        for _, row_count, _, _ in collect_sorted_tuples(
            partitions.partition_report(table)
        )
    ] == [1, 0, 0, 0, 0, 0, 0, 1, 1, 1]


def test_retention_drops_expired_partitions_without_rewriting_data(spark, warehouse):
    table = warehouse.events
    table.append(
        make_dataframe(
            spark,
            "events_raw",
            [event(n, NOW - n * DAY) for n in (-400, 90, 91, 20_000)],
        )
    )
    folders = set(table.folders())
    assert upkeep.drop_expired_days(table, None, TODAY) == []
    assert upkeep.drop_expired_days(table, 90, TODAY) == ["1970-06-28", "2024-12-30"]
    assert upkeep.drop_expired_days(table, 90, TODAY) == []
    assert collect_sorted_tuples(table.read(), "id") == [(-400,), (90,)]
    assert {folder for folder in folders if Path(folder).exists()} == set(
        table.folders()
    )


def test_trim_keeps_recent_messages_and_preserves_ids(spark, warehouse):
    rows = [(days, NOW - days * DAY, *message(days)[2:]) for days in (1, 2)]
    warehouse.messages.append(make_dataframe(spark, "stream_messages", rows))
    assert upkeep.trim_message_log(warehouse.messages, NOW - DAY) == 1
    assert collect_sorted_tuples(warehouse.messages.read(), "message_id") == [(1,)]


def test_trim_to_length_recovers_from_failed_commit_and_is_idempotent(
    spark, warehouse, failing_commit
):
    log = warehouse.messages
    log.append(
        make_dataframe(spark, "stream_messages", [message(n) for n in (50, 7, 900, -3)])
    )
    with failing_commit("messages"):
        upkeep.trim_to_length(log, 2)
    assert [upkeep.trim_to_length(log, 2) for _ in range(2)] == [2, 0]
    assert collect_sorted_tuples(log.read(), "message_id") == [(50,), (900,)]


def test_maintenance_covers_all_tables_and_preserves_files_from_other_runs(
    spark, warehouse
):
    events_df = make_dataframe(
        spark, "events_raw", [event(n, NOW - n * DAY) for n in (1, 100)]
    )
    for _ in range(2):
        warehouse.events.append(events_df)
        warehouse.table(
            make_weekly_layout("weekly", "id BIGINT, timestamp TIMESTAMP", "timestamp")
        ).append(events_df)
        warehouse.messages.append(
            make_dataframe(spark, "stream_messages", [message(1)])
        )
    reopened_warehouse = Warehouse(spark, warehouse.path)

    dry_run_reports = upkeep.maintain_warehouse(
        reopened_warehouse, {"events": 90}, TODAY, dry_run=True
    )
    assert [table.snapshot().version for table in reopened_warehouse.tables()] == [
        2,
        2,
        2,
    ]
    assert (
        upkeep.maintain_warehouse(reopened_warehouse, {"events": 90}, TODAY)
        == dry_run_reports
    )
    assert [report[:3] for report in dry_run_reports] == [
        ("events", ["2024-12-21"], ["2025-03-30"]),
        ("messages", [], [""]),
        ("weekly", [], ["2024-12-16", "2025-03-24"]),
    ]
    assert all(
        Path(folder).exists()
        for report in dry_run_reports
        for folder in report.unused_folders
    )
    assert [table.count() for table in reopened_warehouse.tables()] == [2, 2, 4]
    assert not any(
        report.dropped or report.merged
        for report in upkeep.maintain_warehouse(
            reopened_warehouse, {"events": 90}, TODAY
        )
    )


def test_compaction_of_closed_days_is_idempotent_and_preserves_rows(
    spark, warehouse, failing_commit
):
    table = warehouse.events
    for _ in range(3):
        table.append(
            make_dataframe(
                spark, "events_raw", [event(n, NOW - n * DAY) for n in range(3)]
            )
        )
    expected_rows = collect_sorted_tuples(table.read())
    today_folders = table.folders([str(TODAY)])
    with failing_commit("events"):
        upkeep.compact_closed_days(table, TODAY)
    assert collect_sorted_tuples(table.read()) == expected_rows
    assert upkeep.compact_closed_days(table, TODAY) == ["2025-03-29", "2025-03-30"]
    assert upkeep.compact_closed_days(table, TODAY) == []
    assert [
        file_count
        for _, file_count, _ in collect_sorted_tuples(upkeep.get_daily_sizes(table))
    ] == [1, 1, 3]
    assert (collect_sorted_tuples(table.read()), table.folders([str(TODAY)])) == (
        expected_rows,
        today_folders,
    )


def test_large_partition_is_compacted_into_multiple_files(spark, warehouse):
    table = warehouse.events
    for _ in range(6):
        table.append(make_dataframe(spark, "events_raw", [event(1, NOW - DAY)] * 50))
    ((_, _, size_bytes),) = collect_sorted_tuples(upkeep.get_daily_sizes(table))
    upkeep.compact_closed_days(table, TODAY, target_bytes=size_bytes // 3 + 1)
    assert collect_sorted_tuples(upkeep.get_daily_sizes(table), "files") == [(3,)]
    assert table.read().count() == 300


@pytest.mark.parametrize("wanted", [1, 41, 2_000])
def test_flat_table_copy_selects_lowest_ids_and_counts_duplicates(
    spark, warehouse, wanted
):
    rng = random.Random(5)
    event_ids = [2**60 + rng.randint(0, 3_000) for _ in range(300)] * 3
    events_df = make_dataframe(
        spark,
        "events_raw",
        [event(event_id, actor_id=str(event_id)) for event_id in event_ids],
    )
    flat_table = warehouse.table(upkeep.FLAT_EVENTS)
    assert upkeep.copy_to_flat_table(events_df, flat_table, wanted) == min(wanted, 900)
    assert collect_sorted_tuples(flat_table.read(), "flat_id", "actor_id") == list(
        enumerate(map(str, sorted(event_ids)[:wanted]), start=1)
    )
    assert upkeep.copy_to_flat_table(events_df, flat_table, min(wanted, 900)) == 0
