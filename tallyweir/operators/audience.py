"""Active actor counts and cohort retention. All metrics are exact."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    to_date,
    try_element_at,
    when,
    zeroifnull,
)

from tallyweir.functions.times import date_sequence, in_date_range


def active_actors(
    events: DataFrame,
    first_day: date,
    last_day: date,
    window_days: Sequence[int] = (1, 7, 28),
) -> DataFrame:
    """Count new actors and the distinct actors in each rolling window, for every day in a range.

    A visit counts until it leaves the window or the actor visits again. Each visit is therefore encoded
    as a +1 delta on its day and a -1 delta when it expires, and running totals give all windows in one pass.
    """
    day = col("day")
    # Visits before the longest window only show that the actor isn't new, so clamp them to a single day.
    lookback_cutoff = first_day - timedelta(days=max(window_days))
    visits = (
        events.where(in_date_range(None, last_day))
        .select(
            "actor_id",
            greatest(to_date("timestamp"), lit(lookback_cutoff)).alias("day"),
        )
        .distinct()
    )
    actor_window = Window.partitionBy("actor_id").orderBy("day")
    visit_counts = (
        visits.withColumns(
            {
                "next_day": lead("day").over(actor_window),
                "visit_no": row_number().over(actor_window),
            }
        )
        .groupBy("day", "next_day")
        .agg(
            count("*").alias("actors"),
            count_if(col("visit_no") == 1).alias("newcomers"),
        )
    )
    metrics = {
        f"active_{days}d": (col("actors"), least(date_add(day, days), "next_day"))
        for days in window_days
    }
    metrics["new_actors"] = (col("newcomers"), date_add(day, 1))
    deltas = [
        struct(delta_day.alias("day"), lit(name).alias("figure"), delta.alias("change"))
        for name, (actor_count, expiry_day) in metrics.items()
        for delta_day, delta in ((day, actor_count), (expiry_day, -actor_count))
    ]
    calendar = events.sparkSession.tvf.explode(date_sequence(first_day, last_day)).toDF(
        "day"
    )
    daily_deltas = (
        visit_counts.select(inline(array(*deltas)))
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            *(
                F.sum(when(col("figure") == name, col("change")).otherwise(0)).alias(
                    name
                )
                for name in metrics
            )
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    totals = daily_deltas.select(
        "day",
        *(F.sum(name).over(Window.orderBy("day")).alias(name) for name in metrics),
    )
    return totals.where(day.between(first_day, last_day))


def compute_cohort_retention(
    events: DataFrame, first_week: date, num_weeks: int
) -> DataFrame:
    """Compute weekly retention, grouping actors into cohorts by their first active week since `first_week`."""
    week = floor(datediff(to_date("timestamp"), lit(first_week)) / 7).cast("int")
    visits = (
        events.where(
            in_date_range(first_week, first_week + timedelta(weeks=num_weeks, days=-1))
        )
        .select("actor_id", week.alias("week"))
        .distinct()
    )
    cohorts = (
        visits.withColumn("cohort", F.min("week").over(Window.partitionBy("actor_id")))
        .groupBy("cohort", expr("week - cohort AS week_no"))
        .count()
        .groupBy("cohort")
        .agg(
            map_from_entries(collect_list(struct("week_no", "count"))).alias(
                "active_in"
            )
        )
    )
    return (
        cohorts.withColumn(
            "week_no", explode(sequence(lit(0), num_weeks - 1 - col("cohort")))
        )
        .select(
            date_add(lit(first_week), col("cohort") * 7).alias("cohort_week"),
            "week_no",
            col("active_in")[0].alias("cohort_size"),
            zeroifnull(try_element_at("active_in", col("week_no"))).alias("active"),
        )
        .withColumn("retention", col("active") / col("cohort_size"))
    )
