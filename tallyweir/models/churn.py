"""Churn prediction for recently active actors."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    exp,
    explode,
    lit,
    log1p,
    when,
)

from tallyweir.functions.times import seconds_between, utc_day
from tallyweir.operators.filters import filter_day_range
from tallyweir.session import materialize

# Actors active in the last ACTIVE_DAYS are scored, using features from the last HISTORY_DAYS.
ACTIVE_DAYS = 28
HISTORY_DAYS = 56

# Number of earlier cutoffs, one week apart, used to build training examples.
TRAINING_CUTOFFS = 3

SECONDS_PER_DAY = 86_400


def predict_churn(
    events: DataFrame, cutoff: date, horizon: timedelta = timedelta(days=14)
) -> DataFrame:
    """Predict each recently active actor's `risk` of being inactive for `horizon` from the start of the `cutoff` day.

    A logistic regression is trained on earlier cutoffs whose outcomes are known by `cutoff`. Later events
    are used only to populate `churned`, so that the predictions can be evaluated.
    If the training data has fewer than two classes, no model is fitted and risk is proportional to days inactive.
    """
    train_cutoffs = [
        cutoff - horizon - timedelta(weeks=offset) for offset in range(TRAINING_CUTOFFS)
    ]
    events_in_range = filter_day_range(
        events,
        min(train_cutoffs) - timedelta(days=HISTORY_DAYS),
        cutoff + horizon - timedelta(days=1),
    )
    activity = materialize(
        events_in_range.groupBy("actor_id", utc_day()).agg(
            count("*").alias("events"), F.max("timestamp").alias("last_at")
        )
    )
    training = materialize(_build_actor_features(activity, train_cutoffs, horizon))
    if training.select("churned").distinct().count() < 2:
        risk = col("silent_days") / ACTIVE_DAYS
    else:
        examples = training.select(
            array_to_vector(col("measures")), col("churned").cast("double")
        )
        model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(
            examples.toDF("features", "label")
        )
        # Score with a column expression to stay in whole-stage codegen and send only the weights to the executors.
        terms = (
            col("measures")[index] * float(weight)
            for index, weight in enumerate(model.coefficients.toArray())
        )
        risk = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    return _build_actor_features(activity, [cutoff], horizon).select(
        "actor_id", "last_seen", "churned", risk.alias("risk")
    )


def _build_actor_features(
    activity: DataFrame, cutoffs: list[date], horizon: timedelta
) -> DataFrame:
    """Build the feature array (`measures`) and `churned` label for actors recently active before each cutoff."""
    days_before = datediff("cutoff", "day")

    def restrict_to_lookback(days: int, value: Column) -> Column:
        return when(days_before.between(1, days), value)

    def count_active_days(days: int) -> Column:
        return count(restrict_to_lookback(days, col("day")))

    last_seen = F.max(restrict_to_lookback(HISTORY_DAYS, col("last_at")))
    days_inactive = (
        seconds_between(last_seen, col("cutoff").cast("timestamp")) / SECONDS_PER_DAY
    )
    features = [
        days_inactive,
        count_active_days(7),
        count_active_days(ACTIVE_DAYS),
        count_active_days(HISTORY_DAYS),
        F.sum(restrict_to_lookback(ACTIVE_DAYS, col("events"))),
        F.max(restrict_to_lookback(HISTORY_DAYS, days_before)),
    ]
    return (
        activity.withColumn("cutoff", explode(lit(cutoffs)))
        .where(days_before.between(1 - horizon.days, HISTORY_DAYS))
        .groupBy("actor_id", "cutoff")
        .agg(
            last_seen.alias("last_seen"),
            days_inactive.alias("silent_days"),
            (F.max("day") < col("cutoff")).alias("churned"),
            array(days_inactive, *map(log1p, features)).alias("measures"),
        )
        .where(col("silent_days") <= ACTIVE_DAYS)
    )
