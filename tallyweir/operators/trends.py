"""Event volume trends: gap-filled time series, monthly rankings and anomaly detection."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_list,
    desc,
    explode,
    lag,
    lit,
    map_from_entries,
    sort_array,
    struct,
    to_date,
    trunc,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from tallyweir.functions.times import date_sequence
from tallyweir.operators.skew import order_within_groups


def build_daily_series(
    df: DataFrame,
    key: str,
    day: Column,
    amount: Column,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Sum `amount` into `total` for every key in `df` and every day in the range, filling missing days with 0."""
    # Map out-of-range days to one sentinel date so that their keys still appear in the result.
    day_or_sentinel = when(day.between(start_date, end_date), day).otherwise(
        start_date - timedelta(days=1)
    )
    totals = df.groupBy(key, day_or_sentinel.alias("day")).agg(
        F.sum(amount).alias("total")
    )
    totals_by_key = totals.groupBy(key).agg(
        map_from_entries(collect_list(struct("day", "total"))).alias("totals")
    )
    return totals_by_key.withColumn(
        "day", explode(date_sequence(start_date, end_date))
    ).select(
        key, "day", zeroifnull(try_element_at("totals", col("day"))).alias("total")
    )


def daily_volume_series(
    rollup: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return daily totals per source with a seven-day moving average and week-over-week change."""
    series = build_daily_series(
        rollup,
        "source",
        col("day"),
        col("count"),
        start_date - timedelta(days=7),
        end_date,
    )
    daily_window = Window.partitionBy("source").orderBy("day")
    return series.withColumns(
        {
            "avg_7d": F.sum("total").over(daily_window.rowsBetween(-6, 0)) / 7,
            "week_change": try_divide("total", lag("total", 7).over(daily_window)) - 1,
        }
    ).where(col("day") >= start_date)


def monthly_top_types(rollup: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` event types per month and source, with their rank in the previous month."""
    totals = rollup.groupBy(
        trunc("day", "month").alias("month"), "source", "event_type"
    ).agg(F.sum("count").alias("total"))
    ranked = (
        order_within_groups(totals, ["source", "month"], [desc("total"), "event_type"])
        .numbered("place")
        .rows
    )
    monthly_window = Window.partitionBy("source", "event_type").orderBy("month")
    is_consecutive_month = lag("month").over(monthly_window) == add_months("month", -1)
    previous_rank = when(is_consecutive_month, lag("place").over(monthly_window)).cast(
        "int"
    )
    return ranked.select(
        "month",
        "source",
        col("place").cast("int"),
        "event_type",
        "total",
        previous_rank.alias("previous_place"),
    ).where(col("place") <= top_n)


def detect_volume_anomalies(
    events: DataFrame,
    start_date: date,
    end_date: date,
    factor: float = 2.0,
    min_difference: int = 5,
) -> DataFrame:
    """Find days when an event type's volume spikes or drops beyond `factor` relative to its prior four-week weekday median."""
    history_start = start_date - timedelta(weeks=4)
    series = build_daily_series(
        events, "event_type", to_date("timestamp"), lit(1), history_start, end_date
    )
    daily_window = Window.partitionBy("event_type").orderBy("day")
    prior_totals = sort_array(
        array(*(lag("total", 7 * weeks).over(daily_window) for weeks in (1, 2, 3, 4)))
    )
    volume = col("events")
    expected = col("expected")
    return (
        series.withColumn("earlier", prior_totals)
        .where(col("day") >= start_date)
        .selectExpr(
            "event_type",
            "day",
            "total AS events",
            "(earlier[1] + earlier[2]) / 2 AS expected",
        )
        .withColumn(
            "kind",
            when(volume > expected * factor, "spike").when(
                volume < expected / factor, "drop"
            ),
        )
        .where(col("kind").isNotNull() & (F.abs(volume - expected) >= min_difference))
    )
