"""Data quality plans for events: deduplication, attribute profiling, late arrivals and clock skew."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyweir import schemas
from tallyweir.operators import arrival, attributes, duplicates
from tallyweir.plans.defaults import NOW
from tallyweir.sources.inputs import read_input
from tallyweir.sources.warehouse import Warehouse, make_event_layout

CLEANED_EVENTS = make_event_layout(
    "cleaned_events", f"{schemas.EVENTS_SCHEMA}, copies BIGINT"
)
TYPED_EVENTS = make_event_layout(
    "typed_events",
    "id BIGINT, event_type STRING, actor_id STRING, source STRING, timestamp TIMESTAMP, "
    "plan STRING, region STRING, ab_variant STRING, latency_ms DOUBLE, error_code DOUBLE, tag_count INT",
)


def deduplicate_events(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the first event per actor, type and timestamp to a day-partitioned table and return it."""
    events = read_input(spark, sf_dir, "events_raw")
    return (
        Warehouse(spark, output)
        .publish(CLEANED_EVENTS, duplicates.deduplicate_events(events))
        .drop("day")
    )


def deduplicate_by_event_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate by client event ID, keeping the first occurrence and all events without an ID."""
    return duplicates.deduplicate_by_attribute(
        read_input(spark, sf_dir, "events_raw"), "event_id"
    )


def flatten_attributes(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten common event attributes into typed columns, write a day-partitioned table and return it."""
    events = read_input(spark, sf_dir, "events_raw")
    return (
        Warehouse(spark, output)
        .publish(TYPED_EVENTS, attributes.flatten_attributes(events))
        .drop("day")
    )


def attribute_key_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the implicit attribute schema (keys and value types) for each event type."""
    return attributes.attribute_key_profile(read_input(spark, sf_dir, "events_raw"))


def attribute_schema_drift(
    spark: SparkSession, sf_dir: str, recent_from: datetime = NOW - timedelta(days=7)
) -> DataFrame:
    """Detect attribute keys that were added, were dropped or changed type since `recent_from`, per source."""
    return attributes.attribute_schema_drift(
        read_input(spark, sf_dir, "events_raw"), recent_from
    )


def attribute_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count events and distinct actors by plan and region, with subtotals."""
    return attributes.aggregate_by_attributes(
        read_input(spark, sf_dir, "events_raw"), "plan", "region"
    )


def latency_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact percentiles of client-reported latency per event type and region."""
    return attributes.latency_percentiles(read_input(spark, sf_dir, "events_raw"))


def arrival_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of ingestion delay for each source."""
    return arrival.arrival_lateness(read_input(spark, sf_dir, "events_raw"))


def clock_skew_actors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find actors whose clocks are consistently ahead of the server clock."""
    return arrival.clock_skew_actors(read_input(spark, sf_dir, "events_raw"))
