"""Outlier detection for actors, to identify likely bots and broken clients.

Each actor's features are standardized using the median and interquartile range over all actors,
which are robust to outliers. An actor's score is the Euclidean norm of its positive robust z-scores.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    count,
    count_if,
    date_trunc,
    desc,
    expr,
    greatest,
    lit,
    ln,
    log1p,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from tallyweir.functions.json import may_contain_string, parse_object
from tallyweir.functions.times import seconds_between
from tallyweir.operators.skew import order_within_groups, with_group_aggregate
from tallyweir.session import materialize


class FeatureSpec(NamedTuple):
    """A feature's SQL scaling expression, the verdict that a high value suggests, and a lower bound on its spread."""

    scale: str
    suggests: str
    min_spread: float


FEATURE_SPECS = {
    "events_per_day": FeatureSpec("ln(events_per_day)", "bot", 0.25),
    "hours_per_day": FeatureSpec("ln(hours_per_day)", "bot", 0.25),
    "regularity": FeatureSpec("regularity", "bot", 0.05),
    "type_divergence": FeatureSpec("type_divergence", "bot", 0.1),
    "error_share": FeatureSpec("error_share", "broken_client", 0.05),
    "resend_share": FeatureSpec("resend_share", "broken_client", 0.05),
    "ahead_share": FeatureSpec("ahead_share", "broken_client", 0.1),
}

FAILURE_TYPES = "(?i)error|fail|crash"
CLOCK_TOLERANCE_SECONDS = 60

# Smooth each actor's shares with this pseudocount of normal events, so that small samples carry little weight.
PRIOR_EVENTS = 20

# The interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349


def detect_outlier_actors(events: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Return all actors with their features, ranked by descending outlier `score`.

    `verdict` is 'bot' or 'broken_client' for scores at or above `threshold`, and 'normal' otherwise.
    `main_trait` is the feature that contributes most to the score.
    """
    actors = materialize(_build_actor_features(events))
    quartiles = actors.agg(
        *(
            percentile_approx(expr(spec.scale), [0.25, 0.5, 0.75])
            for spec in FEATURE_SPECS.values()
        )
    ).first()
    feature_scores = []
    for (name, spec), feature_quartiles in zip(
        FEATURE_SPECS.items(), quartiles, strict=True
    ):
        q1, median, q3 = feature_quartiles or (0.0, 0.0, 0.0)
        spread = max((q3 - q1) / IQR_PER_STDDEV, spec.min_spread)
        z_score = greatest((expr(spec.scale) - median) / spread, lit(0.0))
        labels = lit(name).alias("trait"), lit(spec.suggests).alias("suggests")
        feature_scores.append(struct(z_score.alias("excess"), *labels))
    score = sqrt(aggregate("findings", lit(0.0), lambda acc, x: acc + x["excess"] ** 2))
    top_feature = array_max("findings")
    scored = actors.withColumn("findings", array(*feature_scores)).withColumns(
        {
            "score": score,
            "verdict": when(score >= threshold, top_feature["suggests"]).otherwise(
                "normal"
            ),
            "main_trait": when(score > 0, top_feature["trait"]),
        }
    )
    ranked = (
        order_within_groups(
            scored.drop("findings"), [], [desc("score"), "actor_id"], sized_by=actors
        )
        .numbered("rank")
        .rows
    )
    return ranked.select(
        "rank", "actor_id", "score", "verdict", "main_trait", "events", *FEATURE_SPECS
    )


def _build_actor_features(events: DataFrame) -> DataFrame:
    parsed, attributes = parse_object(
        events, "attributes", only_if=may_contain_string("attributes", "error")
    )
    is_failure = attributes["error"].is_object() | col("event_type").rlike(
        FAILURE_TYPES
    )
    is_future_dated = (
        seconds_between("ingested_at", "timestamp") > CLOCK_TOLERANCE_SECONDS
    )
    distinct_events = materialize(
        parsed.groupBy("actor_id", "timestamp", "event_type").agg(
            count("*").alias("copies"),
            count_if(is_failure).alias("failed"),
            count_if(is_future_dated).alias("ahead"),
        )
    )

    def count_active_periods(unit: str) -> Column:
        return count_if(
            ~date_trunc(unit, "timestamp").eqNullSafe(
                date_trunc(unit, "next.timestamp")
            )
        )

    def smoothed_share(row_count: Column) -> Column:
        return F.sum(row_count) / (F.sum("copies") + PRIOR_EVENTS)

    # Scheduled clients send events at fixed intervals, while human intervals range from seconds to days.
    log_interval_stddev = stddev_pop(
        log1p(seconds_between("timestamp", "next.timestamp"))
    )
    regularity = zeroifnull(_credibility(count("next")) / (1 + log_interval_stddev))
    features = (
        order_within_groups(
            distinct_events,
            ["actor_id"],
            ["timestamp", "event_type"],
            sized_by=distinct_events,
        )
        .with_next("next", "timestamp")
        .rows.groupBy("actor_id")
        .agg(
            F.sum("copies").alias("events"),
            (count("*") / count_active_periods("day")).alias("events_per_day"),
            (count_active_periods("hour") / count_active_periods("day")).alias(
                "hours_per_day"
            ),
            regularity.alias("regularity"),
            smoothed_share(col("failed")).alias("error_share"),
            smoothed_share(col("copies") - 1).alias("resend_share"),
            smoothed_share(col("ahead")).alias("ahead_share"),
        )
    )
    return features.join(_type_divergence(distinct_events), "actor_id")


def _type_divergence(distinct_events: DataFrame) -> DataFrame:
    """Compute the Kullback-Leibler divergence of each actor's event type distribution from the overall baseline.

    The baseline uses the square root of each actor's event counts, so that high-volume actors don't dominate it.
    """
    counts = materialize(distinct_events.groupBy("actor_id", "event_type").count())
    total_weight = counts.agg(F.sum(sqrt("count"))).scalar()
    actor_totals = (
        with_group_aggregate(
            counts, ["event_type"], "weight", F.sum(sqrt("count")), sized_by=counts
        )
        .groupBy("actor_id")
        .agg(
            F.sum("count").alias("steps"),
            expr("sum(count * ln(count / weight))").alias("summed"),
        )
    )
    event_count = col("steps")
    divergence = col("summed") / event_count + ln(total_weight / event_count)
    return actor_totals.select(
        "actor_id", (divergence * _credibility(event_count)).alias("type_divergence")
    )


def _credibility(observations: Column) -> Column:
    return observations / (observations + PRIOR_EVENTS)
