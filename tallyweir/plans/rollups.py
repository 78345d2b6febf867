"""Plans that build, update and audit the daily rollup. The input rollup is copied and never modified."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyweir.jobs import rollup as jobs
from tallyweir.operators import rollup as counting
from tallyweir.operators.filters import filter_day_range
from tallyweir.plans.defaults import NOW, ROLLUP_CURSOR, get_input_batch_id
from tallyweir.session import run_concurrently
from tallyweir.sources.inputs import read_input, read_messages
from tallyweir.sources.table import Table
from tallyweir.sources.warehouse import Warehouse


def build_daily_rollup(
    spark: SparkSession, sf_dir: str, output: str | None = None, as_of: datetime = NOW
) -> DataFrame:
    """Aggregate all stored events by day, type and source into a new rollup and return it."""
    rollup = Warehouse(spark, output).rollup
    jobs.build_rollup(read_input(spark, sf_dir, "events_raw"), rollup, as_of)
    return rollup.read()


def incremental_rollup(
    spark: SparkSession, sf_dir: str, output: str | None = None, as_of: datetime = NOW
) -> DataFrame:
    """Add events ingested since the cursor and advance the cursor to `as_of`. Return the full rollup."""
    rollup = _load_rollup_table(Warehouse(spark, output), sf_dir)
    jobs.add_new_events(read_input(spark, sf_dir, "events_raw"), rollup, as_of)
    return rollup.read()


def recompute_recent_rollup(
    spark: SparkSession, sf_dir: str, output: str | None = None, as_of: datetime = NOW
) -> DataFrame:
    """Recompute counts from yesterday onward and return the full rollup."""
    rollup = _load_rollup_table(Warehouse(spark, output), sf_dir)
    jobs.recount_recent(read_input(spark, sf_dir, "events_raw"), rollup, as_of)
    return rollup.read()


def backfill_rollup(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    start_date: date = date(2024, 12, 1),
    end_date: date = date(2025, 2, 28),
    as_of: datetime = NOW,
) -> DataFrame:
    """Recompute counts for a historical date range and return the full rollup."""
    rollup = _load_rollup_table(Warehouse(spark, output), sf_dir)
    jobs.backfill(
        read_input(spark, sf_dir, "events_raw"), rollup, start_date, end_date, as_of
    )
    return rollup.read()


def scheduled_rollup_with_repair(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    origin: datetime = NOW - timedelta(hours=1),
    until: datetime = NOW + timedelta(minutes=20),
    interval: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Run the incremental updates and hourly recomputes due between `origin` and `until`. Return the full rollup."""
    rollup = _load_rollup_table(Warehouse(spark, output), sf_dir)
    jobs.run_ticks(
        read_input(spark, sf_dir, "events_raw"),
        rollup,
        jobs.TickSchedule(origin, interval),
        until,
    )
    return rollup.read()


def reconcile_late_events(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    since: datetime = ROLLUP_CURSOR,
    as_of: datetime = NOW,
) -> DataFrame:
    """Recompute older days with late-arriving events. Return the recomputed keys with old and new counts."""
    rollup = _load_rollup_table(Warehouse(spark, output), sf_dir)
    return jobs.reconcile_late_events(
        read_input(spark, sf_dir, "events_raw"), rollup, since, as_of
    )


def bulk_load_and_backfill(
    spark: SparkSession, sf_dir: str, output: str | None = None, as_of: datetime = NOW
) -> DataFrame:
    """Append the message log to the stored events and recompute the affected days. Return the full rollup."""
    warehouse = Warehouse(spark, output)
    run_concurrently(
        spark,
        lambda: warehouse.events.append(
            read_input(spark, sf_dir, "events_raw"),
            get_input_batch_id(sf_dir, "events_raw"),
        ),
        lambda: _load_rollup_table(warehouse, sf_dir),
    )
    jobs.load_and_recount(
        read_messages(spark, sf_dir),
        warehouse,
        as_of,
        get_input_batch_id(sf_dir, "stream_messages"),
    )
    return warehouse.rollup.read()


def rollup_drift_audit(
    spark: SparkSession, sf_dir: str, cursor: datetime = ROLLUP_CURSOR
) -> DataFrame:
    """Return the keys whose rollup count differs from the count of raw events ingested up to `cursor`."""
    events = read_input(spark, sf_dir, "events_raw")
    rollup = read_input(spark, sf_dir, "daily_rollup")
    return counting.detect_rollup_drift(events, rollup, cursor)


def daily_counts(spark: SparkSession, sf_dir: str, as_of: datetime = NOW) -> DataFrame:
    """Count all stored events by day, type and source without writing the result."""
    return counting.daily_counts(read_input(spark, sf_dir, "events_raw"), as_of)


def merge_add(
    spark: SparkSession,
    sf_dir: str,
    cursor: datetime = ROLLUP_CURSOR,
    as_of: datetime = NOW,
) -> DataFrame:
    """Add events ingested in `(cursor, as_of]` to the rollup counts without writing the result."""
    new_events = read_input(spark, sf_dir, "events_raw").where(
        counting.ingested_between(cursor, as_of)
    )
    return counting.merge_add(
        read_input(spark, sf_dir, "daily_rollup"),
        counting.daily_counts(new_events, as_of),
    )


def merge_replace(spark: SparkSession, sf_dir: str, as_of: datetime = NOW) -> DataFrame:
    """Preview the rollup after the hourly recompute (yesterday onward) without writing the result."""
    recent_events = filter_day_range(
        read_input(spark, sf_dir, "events_raw"), counting.get_recompute_start_day(as_of)
    )
    return counting.merge_replace(
        read_input(spark, sf_dir, "daily_rollup"),
        counting.daily_counts(recent_events, as_of),
    )


def _load_rollup_table(warehouse: Warehouse, sf_dir: str) -> Table:
    jobs.bootstrap_rollup(
        read_input(warehouse.spark, sf_dir, "daily_rollup"),
        warehouse.rollup,
        ROLLUP_CURSOR,
    )
    return warehouse.rollup
