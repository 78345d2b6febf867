"""Tests for table storage: atomic commits, batch replay, concurrent writers and file cleanup."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyweir import Warehouse
from tallyweir.session import run_concurrently
from tallyweir.sources.table import TableLayout
from tallyweir.sources.warehouse import read_day_partitions, scan_events
from tests.rows import DAY, HOUR, NOW, event, make_dataframe, collect_sorted_tuples

TODAY, YESTERDAY = "2025-03-31", "2025-03-30"


@pytest.fixture
def events(spark):
    return lambda *rows: make_dataframe(spark, "events_raw", rows)


def ids(df):
    return [row_id for (row_id,) in collect_sorted_tuples(df, "id")]


def test_new_table_is_empty_with_expected_schema(warehouse, events):
    initial_df = warehouse.events.read()
    warehouse.events.append(events(event(1)))
    assert initial_df.isEmpty()
    assert initial_df.dtypes == warehouse.events.read().dtypes


def test_failed_commit_leaves_rows_and_progress_unchanged(
    warehouse, events, failing_commit
):
    table = warehouse.events
    table.replace(events(event(1), event(2, NOW - DAY)), progress={"cursor": 1})
    with failing_commit("events"):
        table.replace(events(event(3), event(4, NOW - DAY)), progress={"cursor": 2})
    assert (ids(table.read()), table.snapshot().progress) == ([1, 2], {"cursor": 1})
    assert len(table.unused_folders()) == 2


def test_reads_use_snapshot_isolation(warehouse, events):
    warehouse.events.append(events(event(1)))
    snapshot_df = warehouse.events.read()
    warehouse.events.replace(events(event(2)))
    assert (ids(snapshot_df), ids(warehouse.events.read())) == ([1], [2])


def test_concurrent_appends_write_all_rows_with_unique_ids(spark, warehouse, events):
    warehouse.events.append(events(event(500)))
    without_ids_df = events(event(0), event(0, NOW - DAY)).drop("id")
    run_concurrently(
        spark,
        *(
            partial(Warehouse(spark, warehouse.path).events.append, without_ids_df)
            for _ in range(4)
        ),
    )
    stored_ids = ids(warehouse.events.read())
    assert (len(stored_ids), len(set(stored_ids)), stored_ids[0]) == (9, 9, 500)


def test_concurrent_commits_are_not_lost(spark, warehouse):
    def commit_progress_updates(writer_id):
        table = Warehouse(spark, warehouse.path).events
        for commit_no in range(10):
            table.record({f"{writer_id}:{commit_no}": commit_no})

    run_concurrently(
        spark, *(partial(commit_progress_updates, writer_id) for writer_id in range(6))
    )
    assert (
        len(warehouse.events.snapshot().progress)
        == warehouse.events.snapshot().version
        == 60
    )


def test_incremental_read_returns_appends_and_ignores_rewrites(warehouse, events):
    table = warehouse.events
    table.append(events(event(1)))
    table.replace(table.read())
    table.append(events(event(2), event(3, NOW - DAY)))
    table.append(events())
    assert ids(table.read_appended([2, 3, 4])) == [2, 3]


def test_incremental_read_excludes_dropped_partitions(spark, warehouse, events):
    warehouse.events.append(events(event(1), event(2, NOW - DAY)))
    warehouse.events.drop([YESTERDAY])
    warehouse.events.append(events(event(3, NOW - DAY)))
    assert ids(Warehouse(spark, warehouse.path).events.read_appended([1, 2, 3])) == [
        1,
        3,
    ]


def test_serial_ids_stay_small_and_unique_when_task_exceeds_id_range(
    warehouse, events, monkeypatch
):
    monkeypatch.setattr("tallyweir.sources.table.SERIALS_PER_TASK", 4)
    table = warehouse.table(TableLayout("numbered", "id BIGINT", serial="id"))
    for num_rows in (3, 30):
        table.append(events(*map(event, range(num_rows))).drop("id").repartition(3))
    assert (
        len(set(ids(table.read()))) == table.count() == 33
        and table.snapshot().last_serial < 200
    )
    assert table.unused_folders() == []


def test_reclaim_deletes_only_directories_from_current_run(spark, warehouse, events):
    warehouse.events.append(events(event(1)))
    (previous_run_dir,) = warehouse.events.folders()
    table = Warehouse(spark, warehouse.path).events
    table.append(events(event(2), event(3, NOW - DAY)))
    current_run_dir = table.folders([TODAY])[1]
    table.drop([TODAY])
    table.reclaim(keep_versions=1)
    assert Path(current_run_dir).exists()
    table.reclaim()
    assert (
        Path(current_run_dir).exists(),
        table.unused_folders(),
        ids(table.read()),
    ) == (False, [previous_run_dir], [3])


def test_scan_prunes_partitions_outside_time_range(warehouse, events):
    midnight = datetime(2025, 3, 31)
    warehouse.events.append(
        events(*(event(n, midnight - n * 12 * HOUR) for n in range(5)))
    )
    yesterday_df = scan_events(warehouse.events, midnight - DAY, midnight)
    assert ids(yesterday_df) == [1, 2]
    assert all(f"day={YESTERDAY}" in path for path in yesterday_df.inputFiles())
    assert ids(scan_events(warehouse.events, since=midnight - HOUR)) == [0]
    assert ids(scan_events(warehouse.events, until=midnight - DAY)) == [3, 4]


def test_day_partitions_support_extreme_dates(warehouse, events):
    timestamp_expr = "element_at(array(TIMESTAMP '0001-01-01', TIMESTAMP '1582-10-10', TIMESTAMP '+12000-01-01'), int(id))"
    events_df = events(event(1), event(2), event(3))
    warehouse.events.append(
        events_df.selectExpr("* EXCEPT (timestamp)", f"{timestamp_expr} AS timestamp")
    )
    assert ids(warehouse.events.read().where("day = to_date(timestamp)")) == [1, 2, 3]
    assert ids(read_day_partitions(warehouse.events, first_day=date(2025, 1, 1))) == [3]


def test_files_are_sorted_by_event_type_and_timestamp(warehouse, events):
    warehouse.events.append(
        events(event(1, NOW, "b"), event(2, NOW + HOUR, "a"), event(3, NOW, "a"))
    )
    (data_file,) = Path(warehouse.events.folders()[0]).glob("*.parquet")
    assert pq.ParquetFile(data_file).read()["id"].to_pylist() == [3, 2, 1]
