"""Extraction and profiling of free-form attributes. Only top-level keys of a JSON object are treated as attributes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    grouping_id,
    lit,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from tallyweir.functions.columns import with_expensive_column
from tallyweir.functions.json import (
    JSON_TYPES,
    JsonValue,
    may_contain_string,
    parse_object,
)
from tallyweir.functions.times import timestamp_literal
from tallyweir.operators.percentiles import (
    LATENCY_PERCENTILES,
    compute_exact_percentiles,
)
from tallyweir.operators.skew import with_group_aggregate


def with_string_attributes(events: DataFrame, *keys: str) -> DataFrame:
    """Add a column for each key, containing its value if it is a JSON string and null otherwise."""
    parsed, attributes = _parse_attributes_for_keys(events, *keys)
    values = struct(*(attributes[key].string().alias(key) for key in keys))
    return with_expensive_column(parsed, "_values", values).select(
        *events.columns, "_values.*"
    )


def filter_by_attribute(events: DataFrame, key: str, value: str) -> DataFrame:
    """Return the events whose attribute `key` equals the string `value`. JSON that can't match is not parsed."""
    parsed, attributes = _parse_attributes_for_keys(
        events.where(may_contain_string("attributes", value)), key
    )
    return parsed.where(attributes[key].string() == value).select(*events.columns)


def flatten_attributes(events: DataFrame) -> DataFrame:
    """Flatten common attributes into typed columns. Values of an unexpected type become null."""
    parsed, attributes = parse_object(events, "attributes")
    return parsed.select(
        "id",
        "event_type",
        "actor_id",
        "source",
        "timestamp",
        *(
            attributes[key].string().alias(key)
            for key in ("plan", "region", "ab_variant")
        ),
        attributes["latency_ms"].number().alias("latency_ms"),
        attributes["error"]["code"].number().alias("error_code"),
        array_size(attributes["tags"].elements()).alias("tag_count"),
    )


def attribute_key_profile(events: DataFrame) -> DataFrame:
    """Count events per event type, attribute key and JSON type. `coverage` is their share of the event type."""
    parsed, attributes = parse_object(events, "attributes")
    entries = parsed.select(
        "event_type",
        posexplode_outer(attributes.members()).alias("at", "attribute_key", "value"),
    ).withColumn("json_type", JsonValue(col("value")).json_type())
    # Also count each event once, on its first key (or null row if it has none), to get totals without a second scan.
    counts = entries.groupBy("event_type", "attribute_key", "json_type").agg(
        count("*").alias("events"),
        count_if(zeroifnull("at") == 0).alias("counted_once"),
    )
    return (
        with_group_aggregate(
            counts, ["event_type"], "all_events", F.sum("counted_once")
        )
        .where(col("attribute_key").isNotNull())
        .selectExpr(
            "event_type",
            "attribute_key",
            "json_type",
            "events",
            "events / all_events AS coverage",
        )
    )


def attribute_schema_drift(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Find each source's added, removed or retyped keys by comparing events ingested before and since `cutoff`."""
    parsed, attributes = parse_object(events, "attributes")
    is_recent = (col("ingested_at") >= timestamp_literal(cutoff)).alias("recent")
    entries = parsed.select(
        "source",
        is_recent,
        explode(attributes.members()).alias("attribute_key", "value"),
    )
    typed_entries = entries.withColumn("json_type", JsonValue(col("value")).json_type())

    def collect_json_types(condition: Column) -> Column:
        type_names = sorted(set(JSON_TYPES.values()) - {"null"})
        return concat_ws(
            ",",
            *(
                when(bool_or(condition & (col("json_type") == name)), name)
                for name in type_names
            ),
        )

    earlier_types = col("earlier_types")
    recent_types = col("recent_types")
    return (
        typed_entries.groupBy("source", "attribute_key")
        .agg(
            collect_json_types(~col("recent")).alias("earlier_types"),
            collect_json_types(col("recent")).alias("recent_types"),
        )
        .where(earlier_types != recent_types)
        .withColumn(
            "change",
            when(earlier_types == "", "new")
            .when(recent_types == "", "gone")
            .otherwise("retyped"),
        )
    )


def aggregate_by_attributes(
    events: DataFrame, first_key: str = "plan", second_key: str = "region"
) -> DataFrame:
    """Count events and exact distinct actors over a cube of two string attributes. `level` names the grouping set."""
    actor_counts = (
        with_string_attributes(events, first_key, second_key)
        .groupBy(first_key, second_key, "actor_id")
        .count()
    )
    level = get(
        lit([f"{first_key}_{second_key}", first_key, second_key, "all"]),
        grouping_id().cast("int"),
    )
    cube = actor_counts.cube(first_key, second_key).agg(
        level.alias("level"),
        F.sum("count").alias("events"),
        count_distinct("actor_id").alias("actors"),
    )
    # A cube over empty input has no rows, so add a zero row to guarantee a grand total.
    zero_total = events.sparkSession.sql(
        "SELECT 'all' AS level, 0L AS events, 0L AS actors"
    )
    return (
        cube.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("level", first_key, second_key)
        .agg(F.sum("events").alias("events"), F.sum("actors").alias("actors"))
    )


def latency_percentiles(events: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of client-reported latency per event type and region ('' if missing)."""
    parsed, attributes = _parse_attributes_for_keys(events, "latency_ms")
    latencies = with_expensive_column(
        parsed, "latency_ms", attributes["latency_ms"].number()
    )
    latencies = latencies.where(col("latency_ms").isNotNull()).select(
        "event_type",
        coalesce(attributes["region"].string(), lit("")).alias("region"),
        "latency_ms",
    )
    summary = compute_exact_percentiles(
        latencies,
        ["event_type", "region"],
        "latency_ms",
        LATENCY_PERCENTILES,
        sums={"total_ms": col("latency_ms")},
    )
    return summary.selectExpr(
        "event_type",
        "region",
        "rows AS measurements",
        "total_ms / rows AS mean_ms",
        *LATENCY_PERCENTILES,
    )


def _parse_attributes_for_keys(
    events: DataFrame, *keys: str
) -> tuple[DataFrame, JsonValue]:
    """Parse attributes only for events that may contain one of the keys."""
    return parse_object(
        events, "attributes", only_if=may_contain_string("attributes", *keys)
    )
