"""Deduplication of events from retried writes. Ingestion keeps duplicates; these steps are opt-in."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tallyweir.functions.text import null_if_empty
from tallyweir.functions.times import to_micros
from tallyweir.operators.attributes import with_string_attributes

NATURAL_KEY = ("actor_id", "event_type", "timestamp")


def deduplicate_events(
    events: DataFrame, keys: Sequence[str] = NATURAL_KEY
) -> DataFrame:
    """Keep the earliest ingested row per key, breaking ties by lowest id, and add the group size as `copies`.

    Uses an aggregate rather than a window so that partial aggregation reduces duplicates before the shuffle.
    """
    order_columns = ("ingested_at", "id")
    other_columns = [
        name for name in events.columns if name not in (*keys, *order_columns)
    ]
    groups = events.groupBy(*keys).agg(
        F.min(struct(*order_columns, *other_columns)).alias("first"),
        count("*").alias("copies"),
    )
    return groups.select(
        *(name if name in keys else f"first.{name}" for name in events.columns),
        "copies",
    )


def deduplicate_by_attribute(events: DataFrame, key: str = "event_id") -> DataFrame:
    """Deduplicate by a client-supplied id in the attributes, and add that id as a column.

    Events without an id are all kept and are not shuffled.
    """
    keyed_events = with_string_attributes(events, key).withColumn(
        key, null_if_empty(key)
    )
    without_id = keyed_events.where(col(key).isNull()).withColumn(
        "copies", lit(1).cast("long")
    )
    return deduplicate_events(
        keyed_events.where(col(key).isNotNull()), [key]
    ).unionByName(without_id)


def deduplicate_within_watermark(
    stream: DataFrame, watermark_delay: timedelta, keys: Sequence[str] = NATURAL_KEY
) -> DataFrame:
    """Drop duplicates that arrive within `watermark_delay` of the first occurrence, from a stream in ingestion order.

    Apply this upstream of any streaming job that should not count retries. The watermark is on `ingested_at`,
    so state stays bounded while event times can be arbitrarily late.
    """
    return stream.withWatermark(
        "ingested_at", f"{to_micros(watermark_delay)} microseconds"
    ).dropDuplicatesWithinWatermark([*keys])
