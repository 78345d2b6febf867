"""Aggregate event counts by day, event type and source, and merge them into the rollup."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, when, zeroifnull

from tallyweir.functions.times import as_utc, timestamp_literal, utc_day
from tallyweir.schemas import ROLLUP_KEY

KEY_COLUMNS = list(ROLLUP_KEY)


def get_recompute_start_day(as_of: datetime) -> date:
    """Return the UTC day before `as_of`, the first day covered by the hourly recompute."""
    return as_utc(as_of).date() - timedelta(days=1)


def ingested_between(start: datetime | None, end: datetime) -> Column:
    """Return a predicate for rows ingested in `(start, end]`. Consecutive intervals match each row exactly once."""
    ingested_by_end = col("ingested_at") <= timestamp_literal(end)
    return (
        ingested_by_end & (col("ingested_at") > timestamp_literal(start))
        if start
        else ingested_by_end
    )


def count_by_key(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count rows per UTC event day, type and source, with optional extra aggregates."""
    return events.groupBy(utc_day(), "event_type", "source").agg(
        count("*").alias("count"), *extra_aggs
    )


def daily_counts(events: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate events into rollup rows. Late-arriving events always count toward their event date."""
    return count_by_key(events).withColumn("updated_at", timestamp_literal(as_of))


def merge_add(rollup: DataFrame, delta: DataFrame) -> DataFrame:
    """Add incremental counts to a rollup. Keys missing from `delta` are unchanged."""
    increments = delta.select(
        *KEY_COLUMNS, col("count").alias("added"), col("updated_at").alias("added_at")
    )
    return rollup.join(increments, KEY_COLUMNS, "full").select(
        *KEY_COLUMNS,
        (zeroifnull("count") + zeroifnull("added")).alias("count"),
        coalesce("added_at", "updated_at").alias("updated_at"),
    )


def merge_replace(rollup: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert counts into a rollup. Keys missing from `fresh` are kept, as counts are retained longer than raw events."""
    return rollup.join(fresh, KEY_COLUMNS, "left_anti").unionByName(
        fresh.select(*rollup.columns)
    )


def detect_rollup_drift(
    events: DataFrame, rollup: DataFrame, cursor: datetime
) -> DataFrame:
    """Reconcile a rollup against the events ingested up to its cursor and return the mismatched keys.

    `status` is 'missing' (not stored), 'orphan' (no events), 'under' or 'over'; `drift` is stored minus raw count.
    """
    recomputed = count_by_key(
        events.where(ingested_between(None, cursor))
    ).withColumnRenamed("count", "raw_count")
    stored_count = col("stored_count")
    raw_count = col("raw_count")
    status = (
        when(stored_count.isNull(), "missing")
        .when(raw_count.isNull(), "orphan")
        .when(stored_count < raw_count, "under")
        .otherwise("over")
    )
    return (
        rollup.select(*KEY_COLUMNS, col("count").alias("stored_count"))
        .join(recomputed, KEY_COLUMNS, "full")
        .where(~stored_count.eqNullSafe(raw_count))
        .withColumns(
            {
                "drift": zeroifnull(stored_count) - zeroifnull(raw_count),
                "status": status,
            }
        )
    )
