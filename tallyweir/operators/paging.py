"""Pagination of daily counts, using either the existing client-facing day cursor or a lossless keyset cursor."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    col,
    collect_list,
    desc,
    element_at,
    greatest,
    inline,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallyweir.functions.times import format_iso
from tallyweir.operators.ranking import check_limit
from tallyweir.operators.reports import (
    MAX_PAGE_SIZE,
    DEFAULT_PAGE_SIZE,
    daily_event_counts,
    daily_sort_order,
)
from tallyweir.operators.skew import order_within_groups
from tallyweir.schemas import ROLLUP_COLUMNS
from tallyweir.session import materialize


class RowCursor(NamedTuple):
    """Keyset pagination cursor holding the sort key of the last row returned to the client."""

    day: date
    count: int
    event_type: str
    source: str


def get_page_after_day(
    rollup: DataFrame,
    after_day: date | None = None,
    limit: int = DEFAULT_PAGE_SIZE,
    **filters: date | str | None,
) -> DataFrame:
    """Return one page of rows dated before `after_day`, each with `page_rows` and `next_cursor`.

    For a full page, the cursor is the last row's day. Following it skips that day's remaining rows;
    use `get_page_after_row` to avoid this.
    """
    if after_day:
        rollup = rollup.where(col("day") < after_day)
    page_window = Window.partitionBy()
    page_rows = F.max("row_no").over(page_window)
    next_cursor = when(page_rows == limit, F.min("day").over(page_window))
    page = daily_event_counts(rollup, limit, **filters)
    return page.withColumns({"page_rows": page_rows, "next_cursor": next_cursor})


def get_page_after_row(
    rollup: DataFrame,
    cursor: RowCursor | None = None,
    limit: int = DEFAULT_PAGE_SIZE,
    **filters: date | str | None,
) -> DataFrame:
    """Return one page of rows after `cursor`. The last row provides the cursor for the next page."""
    if cursor:
        is_after_tiebreaker = struct("event_type", "source") > struct(
            lit(cursor.event_type).alias("event_type"),
            lit(cursor.source).alias("source"),
        )
        is_after_within_day = (col("count") < cursor.count) | (
            (col("count") == cursor.count) & is_after_tiebreaker
        )
        rollup = rollup.where(
            (col("day") <= cursor.day)
            & ((col("day") < cursor.day) | is_after_within_day)
        )
    return daily_event_counts(rollup, limit, **filters)


def paginate_rollup(rollup: DataFrame, limit: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Assign each rollup row a `page_no` and a `row_no` within that page, both 1-based."""
    check_limit("limit", limit, MAX_PAGE_SIZE)
    ranked = (
        order_within_groups(
            rollup.select(*ROLLUP_COLUMNS), [], daily_sort_order(), sized_by=rollup
        )
        .numbered("place")
        .rows
    )
    return ranked.selectExpr(
        f"(place - 1) DIV {limit} + 1 AS page_no",
        f"CAST((place - 1) % {limit} + 1 AS INT) AS row_no",
        *ROLLUP_COLUMNS,
    )


def build_page_records(pages: DataFrame) -> DataFrame:
    """Build one record per page from the output of `paginate_rollup`.

    Dates and timestamps are formatted as strings, and `next_cursor` holds the last row's sort key.
    """
    formatted = pages.withColumns(
        {"day": col("day").cast("string"), "updated_at": format_iso("updated_at")}
    )
    sorted_rows = sort_array(
        collect_list(struct("row_no", struct(*ROLLUP_COLUMNS).alias("row")))
    )
    return formatted.groupBy("page_no").agg(
        sorted_rows["row"].alias("data"),
        F.count("*").alias("count"),
        max_by(struct(*RowCursor._fields), "row_no").alias("next_cursor"),
    )


def walk_day_cursor(rollup: DataFrame, limit: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Simulate day-cursor pagination to the last page, counting the rows returned and skipped per page.

    Each page boundary depends only on the previous boundary and the daily row counts, so the
    simulation is a fold over one entry per day and the rollup is scanned once.
    """
    check_limit("limit", limit, MAX_PAGE_SIZE)
    # A day with n events has at most sqrt(2n) distinct counts, which keeps each window partition small.
    count_frequencies = materialize(
        rollup.groupBy("day", "count").agg(F.count("*").alias("rows"))
    )
    day_pages = materialize(
        _assign_days_to_pages(
            count_frequencies.groupBy("day").agg(F.sum("rows").alias("day_rows")), limit
        )
    )

    preceding_window = (
        Window.partitionBy("day")
        .orderBy(desc("count"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_capacity = greatest(
        col("room") - zeroifnull(F.sum("rows").over(preceding_window)), lit(0)
    )
    pages = (
        count_frequencies.join(day_pages, "day")
        .withColumn("shown", least("rows", remaining_capacity))
        .groupBy("page_no")
        .agg(
            F.sum("shown").alias("page_rows"),
            F.sum(col("shown") * col("count")).alias("events"),
            when(F.sum("shown") == limit, F.min("day")).alias("next_cursor"),
            F.sum(col("rows") - col("shown")).alias("skipped_rows"),
        )
    )
    # The client requests page 1, then another page after each day that fills a page.
    page_requests = (
        day_pages.where(col("day_rows") >= col("room"))
        .select((col("page_no") + 1).alias("page_no"), col("day").alias("after_day"))
        .unionByName(
            rollup.sparkSession.range(1, 2, numPartitions=1).toDF("page_no"),
            allowMissingColumns=True,
        )
    )
    return (
        page_requests.join(pages, "page_no", "left")
        .fillna(0, ["page_rows", "events", "skipped_rows"])
        .withColumn("page_no", col("page_no").cast("int"))
    )


def _assign_days_to_pages(daily_row_counts: DataFrame, limit: int) -> DataFrame:
    """Return the page on which each day starts and that page's remaining capacity as `room`."""

    def append_next_offset(offsets: Column, day: Column) -> Column:
        offset = element_at(offsets, -1)
        return array_append(
            offsets, offset + least(day["day_rows"], limit - offset % limit)
        )

    sorted_days = daily_row_counts.agg(
        sort_array(collect_list(struct("day", "day_rows")), asc=False).alias("days")
    )
    start_offsets = aggregate(
        "days", array(lit(0)).cast("array<bigint>"), append_next_offset
    )
    return (
        sorted_days.withColumn("start", start_offsets)
        .select(inline(arrays_zip("days", "start")))
        .where(col("days").isNotNull())
        .selectExpr(
            "days.*",
            f"start DIV {limit} + 1 AS page_no",
            f"{limit} - start % {limit} AS room",
        )
    )
