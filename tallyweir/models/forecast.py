"""A top-down forecast of each source's daily volume.

Most sources are too small to estimate a trend individually, so the total volume is forecast first,
using medians for robustness to spikes and outages. The total is then allocated to sources by their
recent share, adjusted for each source's day-of-week seasonality.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    get,
    greatest,
    lit,
    to_date,
    try_divide,
    when,
)

from tallyweir.operators.filters import filter_day_range
from tallyweir.operators.trends import build_daily_series
from tallyweir.session import materialize

TREND_DAYS = 28
SHARE_HALF_LIFE_DAYS = 14

# When computing shares, cap daily volume at this multiple of the median so one source's spike can't dominate.
SPIKE_FACTOR = 2

# The event count at which a source's own weekday seasonality has the same weight as the overall seasonality.
PATTERN_PRIOR_EVENTS = 500


def forecast_daily_volume(
    events: DataFrame, first_day: date, training_weeks: int, horizon: int = 7
) -> DataFrame:
    """Train on whole weeks starting on `first_day`, and forecast the following `horizon` days.

    For each source with training events, return one row per day with the `forecast`, the `actual`
    count, and a `baseline` equal to its mean daily count in the training period.
    """
    if training_weeks < 1:
        raise ValueError("training_weeks must be at least 1.")
    training_days = 7 * training_weeks
    last_day = first_day + timedelta(days=training_days + horizon - 1)
    events_in_range = filter_day_range(events, first_day, last_day)
    series = materialize(
        build_daily_series(
            events_in_range, "source", to_date("timestamp"), lit(1), first_day, last_day
        ).withColumn("day_no", datediff("day", lit(first_day)))
    )
    day_no = col("day_no")
    in_training = day_no < training_days

    # Only one total per training day is collected to the driver.
    daily_totals = dict(
        series.where(in_training).groupBy("day_no").sum("total").collect()
    )
    history = np.array(
        [daily_totals.get(day, 0) for day in range(training_days)], dtype=float
    )
    overall_volume = get(
        lit(np.concatenate([history, _forecast_series(history, horizon)])), day_no
    )

    volume_cap = (
        SPIKE_FACTOR * float(np.median(history[history > 0])) if history.any() else 1.0
    )
    damping = when(in_training, volume_cap / greatest(overall_volume, lit(volume_cap)))
    damped_source = col("total") * damping
    damped_overall = overall_volume * damping
    by_source = Window.partitionBy("source")
    by_weekday = Window.partitionBy("source", day_no % 7)
    weight = F.pow(lit(0.5), (training_days - day_no) / SHARE_HALF_LIFE_DAYS)
    recent_share = try_divide(
        F.sum(damped_source * weight).over(by_source),
        F.sum(damped_overall * weight).over(by_source),
    )
    average_share = try_divide(
        F.sum(damped_source).over(by_source), F.sum(damped_overall).over(by_source)
    )
    weekday_factor = (F.sum(damped_source).over(by_weekday) + PATTERN_PRIOR_EVENTS) / (
        average_share * F.sum(damped_overall).over(by_weekday) + PATTERN_PRIOR_EVENTS
    )
    baseline = avg(when(in_training, col("total"))).over(by_source)
    return (
        series.withColumns(
            {
                "forecast": overall_volume * recent_share * weekday_factor,
                "baseline": baseline,
            }
        )
        .where(~in_training & (col("baseline") > 0))
        .select("source", "day", "forecast", col("total").alias("actual"), "baseline")
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the actual volume and the total absolute errors of the forecast and the baseline."""
    errors = (
        F.sum(F.abs(col(name) - col("actual"))).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    )
    return forecasts.agg(F.sum("actual").alias("actual"), *errors)


def _forecast_series(history: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast from whole weeks of history, as weekday seasonality times a Theil-Sen trend of the recent level."""
    weeks = history.reshape(-1, 7)
    active_weeks = weeks[weeks.any(axis=1)]
    if not len(active_weeks):
        return np.zeros(horizon)
    seasonality = np.median(
        active_weeks / active_weeks.mean(axis=1, keepdims=True), axis=0
    )
    recent_days = np.arange(len(history))[-TREND_DAYS:]
    recent_days = recent_days[seasonality[recent_days % 7] > 0]
    if not len(recent_days):
        return np.zeros(horizon)
    level = history[recent_days] / seasonality[recent_days % 7]
    earlier, later = np.triu_indices(len(recent_days), 1)
    slope = (
        np.median(
            (level[later] - level[earlier])
            / (recent_days[later] - recent_days[earlier])
        )
        if len(later)
        else 0.0
    )
    future_days = np.arange(len(history), len(history) + horizon)
    return (
        np.maximum(np.median(level - slope * recent_days) + slope * future_days, 0)
        * seasonality[future_days % 7]
    )
