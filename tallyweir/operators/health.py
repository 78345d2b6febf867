"""Production health checks for the queue, dead letters, event table and rollup."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyweir.functions.times import (
    as_utc,
    floor_time,
    timestamp_literal,
    in_date_range,
    seconds_between,
)
from tallyweir.operators.requests import HTTP_ACCEPTED
from tallyweir.operators.skew import order_within_groups

# How far past today the daily partitions extend.
LOOKAHEAD = timedelta(days=7)

# Maximum number of consumer offsets to inline as aggregate expressions in a single scan of the log.
MAX_INLINE_POSITIONS = 64


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds above which a health check raises an alert."""

    stream_length: int = 500_000
    consumer_lag: int = 10_000
    dead_letters: int = 0
    default_partition: int = 0
    rollup_age_seconds: int = 300
    error_rate: float = 0.01


DEFAULT_THRESHOLDS = AlertThresholds()


def stream_backlog(
    messages: DataFrame,
    consumer_groups: DataFrame,
    pending: DataFrame,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the stream length and ID range, pending message count and lag for each consumer group."""
    pending_counts = pending.groupBy("group_name").agg(count("*").alias("pending"))
    return (
        consumer_groups.join(
            _compute_lag_by_offset(
                messages, consumer_groups.select("last_delivered_id")
            ),
            "last_delivered_id",
        )
        .join(pending_counts, "group_name", "left")
        .select(
            "group_name",
            "consumers",
            "stream_len",
            "first_id",
            "last_id",
            zeroifnull("pending").alias("pending"),
            "lag",
            (col("stream_len") > thresholds.stream_length).alias("length_alert"),
            (col("lag") > thresholds.consumer_lag).alias("lag_alert"),
        )
    )


def check_rollup_freshness(
    rollup: DataFrame, as_of: datetime, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the age of the latest rollup update, per source and overall. An empty rollup counts as stale."""
    last_updated = F.max("updated_at").alias("last_updated")
    per_source = (
        rollup.groupBy("source")
        .agg(last_updated)
        .select(lit("source").alias("scope"), "*")
    )
    overall = rollup.agg(
        lit("all").alias("scope"), lit("").alias("source"), last_updated
    )
    return (
        per_source.unionByName(overall)
        .withColumn(
            "age_seconds", seconds_between("last_updated", timestamp_literal(as_of))
        )
        .withColumn(
            "stale",
            coalesce(col("age_seconds") > thresholds.rollup_age_seconds, lit(True)),
        )
    )


def count_out_of_range_events(
    events: DataFrame, first_day: date, today: date
) -> DataFrame:
    """Count events per source that fall outside the daily partition range, which suggests clock skew."""
    return (
        events.groupBy("source")
        .agg(
            count("*").alias("events"),
            count_if(~in_date_range(first_day, None)).alias("too_old"),
            count_if(~in_date_range(None, today + LOOKAHEAD)).alias("too_new"),
        )
        .withColumn("alert", expr("too_old + too_new > 0"))
    )


def compute_request_error_rate(
    classified_requests: DataFrame, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute the hourly request rejection rate from the output of `classify_requests`."""
    request_count = count("*")
    rejected_count = count_if(col("status") != HTTP_ACCEPTED)
    return (
        classified_requests.groupBy(
            floor_time("received_at", timedelta(hours=1)).alias("hour_start")
        )
        .agg(
            request_count.alias("requests"),
            rejected_count.alias("refused"),
            (rejected_count / request_count).alias("error_rate"),
            F.sum("queued").alias("accepted_events"),
        )
        .withColumn("alert", col("error_rate") > thresholds.error_rate)
    )


def build_dead_letter_report(dead_letters: DataFrame, replayed: DataFrame) -> DataFrame:
    """Count dead letters, distinct messages and messages awaiting replay by source and reason."""
    renamed = dead_letters.withColumnsRenamed(
        {"_reason": "reason", "_original_id": "original_id"}
    )
    messages = renamed.groupBy("source", "reason", "original_id").agg(
        count("*").alias("letters"), F.min("dead_at").alias("first_dead_at")
    )
    replayed_ids = replayed.select("original_id", lit(True).alias("done")).distinct()
    is_awaiting_replay = col("done").isNull()
    return (
        messages.join(replayed_ids, "original_id", "left")
        .groupBy("source", "reason")
        .agg(
            F.sum("letters").alias("letters"),
            count("*").alias("messages"),
            count_if(is_awaiting_replay).alias("awaiting"),
            F.min(when(is_awaiting_replay, col("first_dead_at"))).alias(
                "oldest_awaiting"
            ),
        )
    )


def health_alerts(
    messages: DataFrame,
    consumer_groups: DataFrame,
    dead_letters: DataFrame,
    events: DataFrame,
    rollup: DataFrame,
    first_day: date,
    as_of: datetime,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return one row per health check with its value and threshold. A null value also raises an alert."""
    row_count = count("*")
    min_offset = consumer_groups.agg(F.min("last_delivered_id")).scalar()
    metrics = {
        "stream_length": messages.agg(row_count),
        "consumer_lag": messages.where(col("message_id") > min_offset).agg(row_count),
        "dead_letters": dead_letters.agg(row_count),
        "default_partition": events.where(
            ~in_date_range(first_day, as_utc(as_of).date() + LOOKAHEAD)
        ).agg(row_count),
        "rollup_age_seconds": rollup.agg(
            ceil(seconds_between(F.max("updated_at"), timestamp_literal(as_of)))
        ),
    }
    checks = (
        metric.toDF("value").selectExpr(
            f"'{name}' AS check_name",
            "value",
            f"{getattr(thresholds, name)}L AS threshold",
        )
        for name, metric in metrics.items()
    )
    return reduce(DataFrame.unionByName, checks).withColumn(
        "alert", expr("value IS NULL OR value > threshold")
    )


def _compute_lag_by_offset(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return stream statistics and `lag`, the number of later messages, for each distinct `last_delivered_id`."""
    stream_stats = [
        count("*").alias("stream_len"),
        F.min("message_id").alias("first_id"),
        F.max("message_id").alias("last_id"),
    ]
    offset_rows = offsets.limit(MAX_INLINE_POSITIONS + 1).collect()
    if 0 < len(offset_rows) <= MAX_INLINE_POSITIONS:
        lag_exprs = (
            f"named_struct('last_delivered_id', {offset}L, 'lag', count_if(message_id > {offset}L))"
            for (offset,) in set(offset_rows)
        )
        aggregated = messages.agg(
            *stream_stats, array(*map(expr, lag_exprs)).alias("lags")
        )
        return aggregated.select("*", inline("lags")).drop("lags")

    # Sort offsets and messages together, newest first, so the running message count at each offset is its lag.
    offset_markers = offsets.distinct().withColumn("is_message", lit(0))
    message_markers = messages.select(
        col("message_id").alias("last_delivered_id"), lit(1).alias("is_message")
    )
    ordered = order_within_groups(
        offset_markers.unionByName(message_markers),
        [],
        [desc("last_delivered_id"), "is_message"],
        sized_by=messages,
    )
    return (
        ordered.with_running_sum("lag", col("is_message"))
        .rows.where(col("is_message") == 0)
        .withColumn("extent", messages.agg(struct(*stream_stats)).scalar())
        .select("extent.*", "last_delivered_id", "lag")
    )
