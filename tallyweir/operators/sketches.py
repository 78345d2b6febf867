"""Approximate aggregations using bounded-size sketches, and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tallyweir.functions.times import seconds_between, utc_day

# 2**13 HyperLogLog registers give a standard error of about 1.2%.
SKETCH_PRECISION = 13

# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# With this many counters, the error in an actor's count is under 0.03% of all events.
MAX_TRACKED_ACTORS = 10_000

# Per-partition frequent-items sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 256


def build_daily_actor_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and a mergeable HyperLogLog sketch of actors per day and source."""
    # Hash the actor ID because the sketch ignores empty strings.
    actor_sketch = hll_sketch_agg(xxhash64("actor_id"), SKETCH_PRECISION)
    return events.groupBy(utc_day(), "source").agg(
        count("*").alias("events"), actor_sketch.alias("actor_sketch")
    )


def estimate_actors_per_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into event counts and approximate distinct actors per source and day, week and month."""
    periods = expr(
        "stack(3, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month'))"
    )
    return (
        sketches.select("*", periods.alias("grain", "period_start"))
        .groupBy("grain", "period_start", "source")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("actor_sketch")).alias("approx_actors"),
        )
    )


def estimate_lateness_percentiles(events: DataFrame) -> DataFrame:
    """Estimate ingestion delay percentiles in seconds, per source and ingestion day."""
    percentiles = percentile_approx(
        seconds_between("timestamp", "ingested_at"),
        [0.5, 0.95, 0.99],
        PERCENTILE_ACCURACY,
    )
    return (
        events.groupBy("source", utc_day("ingested_at"))
        .agg(count("*").alias("events"), percentiles.alias("at"))
        .selectExpr(
            "source",
            "day",
            "events",
            "at[0] AS p50_seconds",
            "at[1] AS p95_seconds",
            "at[2] AS p99_seconds",
        )
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Return the actors whose estimated share of all events is at least `min_share`.

    Builds frequent-items sketches in a single scan and shuffles only those, regardless of actor cardinality.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError("min_share must be between 0.001 and 1.")
    aggs = [
        expr("count(*) AS events"),
        expr(f"approx_top_k_accumulate(actor_id, {MAX_TRACKED_ACTORS}) AS summary"),
    ]
    sketches = (
        events.groupBy((spark_partition_id() % MERGE_GROUPS).alias("group"))
        .agg(*aggs)
        .drop("group")
    )
    # Add an empty sketch because combining requires at least one, even when there are no events.
    merged = sketches.unionByName(events.limit(0).agg(*aggs)).agg(
        F.sum("events").alias("total_events"),
        expr(f"approx_top_k_combine(summary, {MAX_TRACKED_ACTORS}) AS summary"),
    )
    return (
        merged.selectExpr(
            "total_events",
            f"inline(approx_top_k_estimate(summary, {int(2 / min_share)}))",
        )
        .where(col("count") >= col("total_events") * min_share)
        .selectExpr("item AS actor_id", "count AS approx_events", "total_events")
    )


def sample_actors(events: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all events for a deterministic sample of actors, selected by hashing the actor ID and seed."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must be between 0 and 1.")
    num_buckets = 1_000_000
    return events.where(
        pmod(xxhash64("actor_id", lit(seed)), lit(num_buckets)) < fraction * num_buckets
    )
