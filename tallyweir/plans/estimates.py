"""Plans for approximate aggregation, sampling and machine learning."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir import schemas
from tallyweir.models import churn, forecast, outliers, segments, templates
from tallyweir.operators import sketches
from tallyweir.plans.defaults import FIRST_DAY, NOW, TODAY
from tallyweir.sources.inputs import read_input
from tallyweir.sources.table import TableLayout
from tallyweir.sources.warehouse import Warehouse, make_weekly_layout

ACTOR_SKETCHES = make_weekly_layout(
    "actor_sketches",
    "day DATE, source STRING, events BIGINT, actor_sketch BINARY",
    "day",
)
SAMPLED_EVENTS = make_weekly_layout(
    "sampled_events", schemas.EVENTS_SCHEMA, "timestamp"
)
FORECASTS = TableLayout(
    "forecasts",
    "source STRING, day DATE, forecast DOUBLE, actual BIGINT, baseline DOUBLE",
)
FORECAST_ERRORS = TableLayout(
    "forecast_errors", "actual BIGINT, forecast_error DOUBLE, baseline_error DOUBLE"
)
SEGMENT_CENTRES = TableLayout(
    "segment_centres", "segment INT, actors BIGINT, event_type STRING, share DOUBLE"
)


def approx_actor_rollup(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write actor sketches per day and source, and use them to estimate distinct actors per day, week and month."""
    daily_sketches_df = sketches.build_daily_actor_sketches(
        read_input(spark, sf_dir, "events_raw")
    )
    return sketches.estimate_actors_per_period(
        Warehouse(spark, output).publish(ACTOR_SKETCHES, daily_sketches_df)
    )


def approx_lateness_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles per source and ingestion date."""
    return sketches.estimate_lateness_percentiles(
        read_input(spark, sf_dir, "events_raw")
    )


def approx_heavy_actors(
    spark: SparkSession, sf_dir: str, min_share: float = 0.004
) -> DataFrame:
    """Return the heavy-hitter actors with their approximate event counts."""
    return sketches.find_heavy_hitters(
        read_input(spark, sf_dir, "events_raw"), min_share
    )


def sample_actor_events(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write all events for a deterministic sample of actors and return a summary per sampled actor."""
    sample_df = sketches.sample_actors(
        read_input(spark, sf_dir, "events_raw"), fraction, seed
    )
    return (
        Warehouse(spark, output)
        .publish(SAMPLED_EVENTS, sample_df)
        .groupBy("actor_id")
        .agg(
            F.count("*").alias("events"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def forecast_daily_volume(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    first_day: date = FIRST_DAY,
    training_weeks: int = 13,
) -> DataFrame:
    """Forecast daily volume per source for the week after training, and write the forecasts and error metrics."""
    warehouse = Warehouse(spark, output)
    events_df = read_input(spark, sf_dir, "events_raw")
    forecasts_df = warehouse.publish(
        FORECASTS, forecast.forecast_daily_volume(events_df, first_day, training_weeks)
    )
    warehouse.publish(FORECAST_ERRORS, forecast.forecast_errors(forecasts_df))
    return forecasts_df


def predict_actor_churn(
    spark: SparkSession, sf_dir: str, cutoff: date = TODAY - timedelta(days=14)
) -> DataFrame:
    """Return each recently active actor's churn risk and actual outcome for the two weeks from `cutoff`."""
    return churn.predict_churn(read_input(spark, sf_dir, "events_raw"), cutoff)


def segment_actors(
    spark: SparkSession, sf_dir: str, output: str | None = None, count: int = 5
) -> DataFrame:
    """Cluster actors by event type distribution, write the cluster centres and return each actor's segment."""
    segmentation = segments.segment_actors(
        read_input(spark, sf_dir, "events_raw"), count
    )
    Warehouse(spark, output).publish(SEGMENT_CENTRES, segmentation.centres)
    return segmentation.actors


def detect_unusual_actors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all actors by outlier score and label likely bots and faulty clients."""
    return outliers.detect_outlier_actors(read_input(spark, sf_dir, "events_raw"))


def mine_log_templates(
    spark: SparkSession, sf_dir: str, new_from: datetime = NOW - timedelta(days=1)
) -> DataFrame:
    """Extract message templates from the service logs and flag new and rare ones."""
    return templates.mine_log_templates(
        read_input(spark, sf_dir, "service_logs"), new_from
    )


def detect_unusual_trial_actors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank free-trial actors by outlier score. The trial is open to anyone, and bots are most common there."""
    return outliers.detect_outlier_actors(read_input(spark, sf_dir, "trial_events"))


def mine_platform_log_templates(
    spark: SparkSession, sf_dir: str, new_from: datetime = NOW - timedelta(days=1)
) -> DataFrame:
    """Extract message templates from the proxy, store, queue and scheduler logs and flag new and rare ones."""
    return templates.mine_log_templates(
        read_input(spark, sf_dir, "platform_logs"), new_from
    )
