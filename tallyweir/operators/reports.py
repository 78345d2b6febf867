"""Dashboard reports, built from the daily rollup without reading raw events."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    format_string,
    grouping,
    lit,
    row_number,
    struct,
    to_json,
    when,
    zeroifnull,
)

from tallyweir.operators.filters import filter_rollup
from tallyweir.operators.ranking import check_limit, get_top_n_rows
from tallyweir.operators.skew import order_within_groups
from tallyweir.schemas import ROLLUP_COLUMNS

# Report size limits: default and maximum rows per page, event types per summary, and points per chart.
DEFAULT_PAGE_SIZE = 500
MAX_PAGE_SIZE = 10_000
MAX_TOP_TYPES = 100
MAX_TREND_POINTS = 1_000

SUMMARY_SECTIONS = (
    "total_events",
    "unique_event_types",
    "unique_sources",
    "top_event_types",
    "top_sources",
)


def daily_sort_order() -> list[Column]:
    """Return the sort order: day and count descending, with the rollup key as a deterministic tiebreaker."""
    return [desc("day"), desc("count"), asc("event_type"), asc("source")]


def daily_event_counts(
    rollup: DataFrame, limit: int = DEFAULT_PAGE_SIZE, **filters: date | str | None
) -> DataFrame:
    """Return the top rollup rows by `daily_sort_order`, numbered in `row_no`. `filters` are passed to `filter_rollup`."""
    check_limit("limit", limit, MAX_PAGE_SIZE)
    return get_top_n_rows(
        filter_rollup(rollup, **filters).select(*ROLLUP_COLUMNS),
        daily_sort_order(),
        limit,
    )


def compute_volume_trend(
    rollup: DataFrame,
    today: date,
    start_date: date | None = None,
    end_date: date | None = None,
    event_type: str | None = None,
    source: str | None = None,
    per_day: bool = False,
) -> DataFrame:
    """Return the volume chart's data points, oldest first. Defaults to today and the previous seven days.

    Each point is one of the latest 1,000 rollup rows, or a full daily total if `per_day` is set.
    """
    filtered = filter_rollup(
        rollup,
        start_date or today - timedelta(days=7),
        end_date or today,
        event_type,
        source,
    )
    if per_day:
        return filtered.groupBy("day").agg(F.sum("count").alias("count")).orderBy("day")
    point_no = row_number().over(Window.orderBy(desc("row_no")))
    return daily_event_counts(filtered, MAX_TREND_POINTS).select(
        point_no.alias("point_no"), "day", "count"
    )


def event_types(rollup: DataFrame) -> DataFrame:
    """Return the distinct event types in the rollup, numbered in code point order."""
    types = rollup.select("event_type").distinct()
    return (
        order_within_groups(types, [], ["event_type"])
        .numbered("row_no")
        .rows.select(col("row_no").cast("int"), "event_type")
    )


def compute_summary_totals(
    rollup: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Return one row with the event total and exact distinct counts of types and sources for a date range."""
    return filter_rollup(rollup, start_date, end_date).agg(
        zeroifnull(F.sum("count")).alias("total_events"),
        count_distinct("event_type").alias("unique_event_types"),
        count_distinct("source").alias("unique_sources"),
    )


def top_event_types(
    rollup: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
    top_n: int = 10,
) -> DataFrame:
    """Return the `top_n` event types in a date range with their totals, largest first."""
    check_limit("top_n", top_n, MAX_TOP_TYPES)
    return _sum_counts_by(
        filter_rollup(rollup, start_date, end_date), "event_type"
    ).limit(top_n)


def top_sources(
    rollup: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Return all sources in a date range with their totals, largest first."""
    return _sum_counts_by(filter_rollup(rollup, start_date, end_date), "source")


def events_summary(
    rollup: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
    top_n: int = 10,
) -> DataFrame:
    """Compute the totals, top event types and sources for a date range in a single scan, one row per metric.

    Columns are `section`, `row_no`, `name` and `total`; `name` is null for the three overall totals.
    """
    check_limit("top_n", top_n, MAX_TOP_TYPES)
    section = when(grouping("source") == 0, "top_sources").otherwise("top_event_types")
    dimension_totals = (
        filter_rollup(rollup, start_date, end_date)
        .groupingSets([["event_type"], ["source"]], "event_type", "source")
        .agg(section.alias("section"), F.sum("count").alias("total"))
        .select("section", coalesce("event_type", "source").alias("name"), "total")
    )
    # Collect the totals as observed metrics while the ranking materializes its input, avoiding an extra job.
    is_source = col("section") == "top_sources"
    observation = Observation()
    metrics = (
        zeroifnull(F.sum(when(is_source, col("total")))),
        count_if(~is_source),
        count_if(is_source),
    )
    observed = dimension_totals.observe(
        observation,
        *(metric.alias(SUMMARY_SECTIONS[i]) for i, metric in enumerate(metrics)),
    )
    ranked = (
        order_within_groups(observed, [], ["section", desc("total"), "name"])
        .numbered("place")
        .rows
    )
    totals = observation.get
    row_no = col("place") - when(is_source, totals["unique_event_types"]).otherwise(0)
    ranked = ranked.select(
        "section", row_no.cast("int").alias("row_no"), "name", "total"
    )
    stack_args = ", ".join(
        f"'{name}', 1, string(NULL), {total}L" for name, total in totals.items()
    )
    totals_df = (
        rollup.sparkSession.range(1, numPartitions=1)
        .selectExpr(f"stack(3, {stack_args})")
        .toDF(*ranked.columns)
    )
    return totals_df.unionByName(ranked.where(is_source | (col("row_no") <= top_n)))


def build_summary_json_fragments(summary: DataFrame) -> DataFrame:
    """Serialize `events_summary` rows to ordered text fragments that concatenate into one nested JSON record.

    No single task builds the source array, so the output format is the same for any number of sources.
    """
    section = col("section")
    section_position = array_position(lit(list(SUMMARY_SECTIONS)), section)

    def format_array_entry(field_name: str) -> Column:
        comma = when(col("row_no") > 1, ",").otherwise("")
        return concat(comma, to_json(struct(col("name").alias(field_name), "total")))

    text = (
        when(section == "top_event_types", format_array_entry("event_type"))
        .when(section == "top_sources", format_array_entry("source"))
        .otherwise(format_string('"%s":%d,', section, "total"))
    )
    delimiters_expr = """stack(4, 1L, 0, '{', 4L, 0, '"top_event_types":[', 5L, 0, '],"top_sources":[', 6L, 0, ']}')"""
    fragments = summary.select(
        section_position.alias("place"), "row_no", text.alias("text")
    )
    fragments = fragments.union(
        summary.sparkSession.range(1, numPartitions=1).selectExpr(delimiters_expr)
    )
    return fragments.orderBy("place", "row_no").select("text")


def build_daily_report(rollup: DataFrame) -> DataFrame:
    """Return each day's event total, distinct type and source counts, and top type (ties broken by name, ascending)."""
    totals = rollup.groupingSets(
        [["day", "event_type"], ["day", "source"]], "day", "event_type", "source"
    ).agg(F.sum("count").alias("total"))
    is_type = col("event_type").isNotNull()
    return totals.groupBy("day").agg(
        F.sum(when(is_type, col("total"))).alias("total_events"),
        count("event_type").alias("unique_event_types"),
        count("source").alias("unique_sources"),
        F.min(when(is_type, struct(-col("total"), "event_type")))["event_type"].alias(
            "top_event_type"
        ),
    )


def _sum_counts_by(rollup: DataFrame, column: str) -> DataFrame:
    return (
        rollup.groupBy(column)
        .agg(F.sum("count").alias("total"))
        .orderBy(desc("total"), column)
    )
