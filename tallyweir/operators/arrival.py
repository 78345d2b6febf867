"""Event arrival metrics: ingestion delay, clock skew, and gaps in each source's arrivals."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lead,
    lit,
    to_date,
    when,
)

from tallyweir.functions.times import (
    MICROS_PER_SECOND,
    floor_time,
    timestamp_literal,
    to_micros,
    micros_between,
)
from tallyweir.operators.percentiles import compute_exact_percentiles

# Exclusive upper bounds. A delay is assigned to the first matching band.
DELAY_BANDS = {
    "ahead": timedelta(0),
    "under_1m": timedelta(minutes=1),
    "under_1h": timedelta(hours=1),
    "under_1d": timedelta(days=1),
}


def arrival_lateness(events: DataFrame) -> DataFrame:
    """Count events per source and delay band. `past_recount` counts those ingested too late for the hourly recount."""
    delay = micros_between("timestamp", "ingested_at")
    band = coalesce(
        *(when(delay < to_micros(bound), name) for name, bound in DELAY_BANDS.items()),
        lit("older"),
    )
    days_late = datediff(to_date("ingested_at"), to_date("timestamp"))
    band_counts = events.groupBy("source", band.alias("band")).agg(
        count("*").alias("events"), count_if(days_late >= 2).alias("past_recount")
    )
    share = col("events") / F.sum("events").over(Window.partitionBy("source"))
    return band_counts.select(
        "source", "band", "events", share.alias("share"), "past_recount"
    )


def clock_skew_actors(
    events: DataFrame, tolerance: timedelta = timedelta(seconds=60), min_events: int = 5
) -> DataFrame:
    """Return the actors whose event time is ahead of ingestion time by a median of more than `tolerance`."""
    tolerance_micros = to_micros(tolerance)
    # Only the count of offsets within the tolerance matters, so clamp them to aggregate into one row per actor.
    clock_offsets = events.withColumn(
        "lead",
        greatest(micros_between("ingested_at", "timestamp"), lit(tolerance_micros)),
    )
    medians = compute_exact_percentiles(
        clock_offsets,
        ["actor_id"],
        "lead",
        {"median": 50},
        sums={"events_ahead": (col("lead") > tolerance_micros).cast("long")},
    )
    return medians.where(
        (col("rows") >= min_events) & (col("median") > tolerance_micros)
    ).select(
        "actor_id",
        col("rows").alias("events"),
        "events_ahead",
        (col("median") / MICROS_PER_SECOND).alias("median_lead_seconds"),
    )


def find_arrival_gaps(
    events: DataFrame, as_of: datetime, gap_threshold: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Return each source's ingestion gaps longer than `gap_threshold`, up to `as_of`.

    Such a gap can't fit inside a time bucket of width `gap_threshold`, so only each bucket's first and last
    arrivals are compared. This limits the window to a few rows per day, regardless of the source's volume.
    """
    buckets = (
        events.where(col("ingested_at") <= timestamp_literal(as_of))
        .groupBy("source", floor_time("ingested_at", gap_threshold))
        .agg(
            F.min("ingested_at").alias("first_at"),
            F.max("ingested_at").alias("silent_from"),
        )
    )
    next_arrival = lead("first_at").over(
        Window.partitionBy("source").orderBy("first_at")
    )
    gap_micros = micros_between("silent_from", "silent_until")
    return (
        buckets.withColumns(
            {
                "silent_until": coalesce(next_arrival, timestamp_literal(as_of)),
                "ongoing": next_arrival.isNull(),
            }
        )
        .where(gap_micros > to_micros(gap_threshold))
        .withColumn("hours", gap_micros / to_micros(timedelta(hours=1)))
        .select("source", "silent_from", "silent_until", "hours", "ongoing")
    )
