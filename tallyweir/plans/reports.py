"""Reporting plans that read only the daily rollup."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyweir.jobs.exports import export_document, export_json
from tallyweir.operators import filters, paging, reports, trends
from tallyweir.operators.reports import DEFAULT_PAGE_SIZE
from tallyweir.plans.defaults import TODAY
from tallyweir.sources.inputs import read_input
from tallyweir.sources.warehouse import Warehouse

YEAR_START = TODAY.replace(month=1, day=1)
WEEK_AGO = TODAY - timedelta(days=7)

# The most recent day outside the hourly recompute window.
LAST_SETTLED_DAY = TODAY - timedelta(days=2)


def daily_event_counts(
    spark: SparkSession,
    sf_dir: str,
    start_date: date | None = YEAR_START,
    end_date: date | None = LAST_SETTLED_DAY,
    event_type: str = "",
    source: str = "browser",
    limit: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return up to `limit` matching rollup rows, ordered by day and count descending."""
    return reports.daily_event_counts(
        _read_rollup(spark, sf_dir),
        limit,
        start_date=start_date,
        end_date=end_date,
        event_type=event_type,
        source=source,
    )


def filter_rollup(
    spark: SparkSession,
    sf_dir: str,
    start_date: date | None = YEAR_START,
    end_date: date | None = LAST_SETTLED_DAY,
    event_type: str = "",
    source: str = "browser",
) -> DataFrame:
    """Return all matching rollup rows, with no ordering or limit."""
    return filters.filter_rollup(
        _read_rollup(spark, sf_dir), start_date, end_date, event_type, source
    )


def daily_counts_page(
    spark: SparkSession,
    sf_dir: str,
    after_day: date | None = LAST_SETTLED_DAY,
    start_date: date | None = None,
    end_date: date | None = None,
    event_type: str = "",
    source: str = "",
    limit: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one page of matching rollup rows dated before `after_day`, with the cursor for the next page."""
    filtered_rollup = filters.filter_rollup(
        _read_rollup(spark, sf_dir), start_date, end_date, event_type, source
    )
    return paging.get_page_after_day(filtered_rollup, after_day, limit)


def daily_page(
    spark: SparkSession,
    sf_dir: str,
    after_day: date = LAST_SETTLED_DAY,
    after_count: int = 1,
    after_event_type: str = "doc_opened",
    after_source: str = "browser",
    limit: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return the page after a rollup row using keyset pagination. Unlike the day cursor, this skips no rows."""
    cursor = paging.RowCursor(after_day, after_count, after_event_type, after_source)
    return paging.get_page_after_row(_read_rollup(spark, sf_dir), cursor, limit)


def walk_daily_cursor(
    spark: SparkSession, sf_dir: str, limit: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Summarize every page reached with the day cursor, including the number of skipped rows."""
    return paging.walk_day_cursor(_read_rollup(spark, sf_dir), limit)


def export_rollup_pages(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    limit: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Export every rollup row as paginated JSON. Return the rows with their page and row numbers."""
    pages = paging.paginate_rollup(_read_rollup(spark, sf_dir), limit)
    export_json(
        paging.build_page_records(pages), Warehouse(spark, output), "rollup_pages"
    )
    return pages


def events_summary(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    start_date: date | None = WEEK_AGO,
    end_date: date | None = TODAY,
    top_n: int = 10,
) -> DataFrame:
    """Return totals, top event types and all sources for a date range, and export them as one nested JSON record."""
    summary = reports.events_summary(
        _read_rollup(spark, sf_dir), start_date, end_date, top_n
    )
    export_document(
        reports.build_summary_json_fragments(summary),
        Warehouse(spark, output),
        "summary",
    )
    return summary


def summary_totals(
    spark: SparkSession,
    sf_dir: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Count events, distinct event types and distinct sources, over all dates by default."""
    return reports.compute_summary_totals(
        _read_rollup(spark, sf_dir), start_date, end_date
    )


def top_event_types(
    spark: SparkSession,
    sf_dir: str,
    start_date: date | None = None,
    end_date: date | None = None,
    top_n: int = 10,
) -> DataFrame:
    """Return the most frequent event types, over all dates by default."""
    return reports.top_event_types(
        _read_rollup(spark, sf_dir), start_date, end_date, top_n
    )


def top_sources(
    spark: SparkSession,
    sf_dir: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Return all sources ranked by event count, over all dates by default."""
    return reports.top_sources(_read_rollup(spark, sf_dir), start_date, end_date)


def event_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sorted, distinct event types for filter menus."""
    return reports.event_types(_read_rollup(spark, sf_dir))


def dashboard_volume_trend(
    spark: SparkSession,
    sf_dir: str,
    today: date = TODAY,
    start_date: date | None = None,
    end_date: date | None = None,
    event_type: str = "",
    source: str = "",
) -> DataFrame:
    """Return the dashboard volume trend with one point for each of the latest rollup rows, oldest first."""
    return reports.compute_volume_trend(
        _read_rollup(spark, sf_dir), today, start_date, end_date, event_type, source
    )


def volume_trend(
    spark: SparkSession,
    sf_dir: str,
    today: date = TODAY,
    event_type: str = "",
    source: str = "",
) -> DataFrame:
    """Return the volume trend as complete daily totals for `today` and the previous seven days."""
    return reports.compute_volume_trend(
        _read_rollup(spark, sf_dir),
        today,
        event_type=event_type,
        source=source,
        per_day=True,
    )


def daily_volume_series(
    spark: SparkSession,
    sf_dir: str,
    start_date: date = YEAR_START,
    end_date: date = LAST_SETTLED_DAY,
) -> DataFrame:
    """Return daily volume per source, with a seven-day moving average and week-over-week change."""
    return trends.daily_volume_series(_read_rollup(spark, sf_dir), start_date, end_date)


def monthly_top_types(spark: SparkSession, sf_dir: str, top_n: int = 10) -> DataFrame:
    """Return the top event types per source and month, with their rank in the previous month."""
    return trends.monthly_top_types(_read_rollup(spark, sf_dir), top_n)


def _read_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, "daily_rollup")
