"""Service log parsing and log-based monitoring reports.

The collector may deliver a line twice. Each report deduplicates to one row per `line_id` after
filtering, so only the required rows and columns are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    lit,
    regexp_extract,
    replace,
    rint,
    split,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from tallyweir.functions.columns import with_expensive_column
from tallyweir.functions.text import UUID_PATTERN, lower_hex
from tallyweir.functions.times import TIME_PATTERN, DATE_PATTERN, floor_time
from tallyweir.operators.percentiles import (
    LATENCY_PERCENTILES,
    compute_exact_percentiles,
)
from tallyweir.operators.requests import (
    BYPASS_QUEUE_MODE,
    QUEUE_MODE,
    extract_client_request_ids,
)

# Service log formats: the common line prefix, a flush, a queued request and a request that bypasses the queue.
LINE_PREFIX_PATTERN = rf"\A{DATE_PATTERN} {TIME_PATTERN},\d{{3}} [^ ]+ [^ ]+ — "
FLUSH_MESSAGE_PATTERN = r"\AFlushed batch: inserted=(\d+) mode=([^ ]+) duration=(\d+\.\d+)s rate=\d+ events/s\z"
REQUEST_MESSAGE_PATTERN = r"\Arequest_id=[^ ]+ queued=(\d+) stream_len=[^ ]+ elapsed_ms=(\d+\.\d+) first_id=[^ ]+\z"
BYPASS_MESSAGE_PATTERN = (
    r"\AEXPERIMENT bypass-queue request_id=[^ ]+ inserted=(\d+) elapsed_ms=(\d+\.\d+)\z"
)

# Log phrases that require an operator's attention.
ALERT_PHRASES = (
    "mode=single-row",
    "Flush failed",
    "Dead-lettered message",
    "Cache GET error",
)

HOUR = timedelta(hours=1)
NANOS_PER_SECOND = 1e9


def parse_lines(logs: DataFrame) -> DataFrame:
    """Add a `parsed` flag and the `logged_at`, `level`, `logger` and `message` fields, null for malformed lines.

    The expected format is `YYYY-MM-DD HH:MM:SS,mmm LEVEL LOGGER <em dash> MESSAGE`.
    """
    line = col("line")
    logged_at = col("logged_at")
    timestamp_str = replace(F.substring(line, 1, 23), lit(","), lit("."))
    with_timestamp = with_expensive_column(
        logs,
        "logged_at",
        when(line.rlike(LINE_PREFIX_PATTERN), timestamp_str.try_cast("timestamp")),
    )
    tokenized = with_expensive_column(
        with_timestamp, "pieces", when(logged_at.isNotNull(), split(line, " ", 6))
    )
    return tokenized.selectExpr(
        *logs.columns,
        "logged_at IS NOT NULL AS parsed",
        "logged_at",
        "pieces[2] AS level",
        "pieces[3] AS logger",
        "pieces[5] AS message",
    )


def flushes(logs: DataFrame) -> DataFrame:
    """Return each logged flush with its inserted row count, duration and unrounded rate (0 if the duration is 0)."""
    return (
        _parse_lines_containing(logs, "Flushed batch: ")
        .where(col("message").rlike(FLUSH_MESSAGE_PATTERN))
        .select(
            "line_id",
            "host",
            "logged_at",
            regexp_extract("message", FLUSH_MESSAGE_PATTERN, 2).alias("mode"),
            regexp_extract("message", FLUSH_MESSAGE_PATTERN, 1)
            .try_cast("long")
            .alias("inserted"),
            regexp_extract("message", FLUSH_MESSAGE_PATTERN, 3)
            .try_cast("double")
            .alias("seconds"),
        )
        .distinct()
        .withColumn("rate", zeroifnull(try_divide("inserted", "seconds")))
    )


def compute_flush_rate_alerts(
    flush_rows: DataFrame, baseline_hours: int = 24, max_drop: float = 0.5
) -> DataFrame:
    """Compare each host's hourly write rate with its trailing baseline, using the output of `flushes`."""
    # Whole nanoseconds sum exactly, so alerts never depend on floating-point summation order.
    hourly = flush_rows.groupBy(
        "host", floor_time("logged_at", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("flushes"),
        F.sum("inserted").alias("inserted"),
        F.sum(rint(col("seconds") * NANOS_PER_SECOND)).alias("nanos"),
    )
    baseline_window = (
        Window.partitionBy("host")
        .orderBy(unix_seconds("hour_start"))
        .rangeBetween(-3600 * baseline_hours, -1)
    )

    def compute_rate(inserted: Column, nanos: Column) -> Column:
        return when(nanos == 0, 0.0).otherwise(
            try_divide(inserted, nanos) * NANOS_PER_SECOND
        )

    return (
        hourly.withColumn("rate", compute_rate(col("inserted"), col("nanos")))
        .withColumn(
            "baseline",
            compute_rate(
                F.sum("inserted").over(baseline_window),
                F.sum("nanos").over(baseline_window),
            ),
        )
        .withColumn(
            "alert",
            coalesce(col("rate") < col("baseline") * (1 - max_drop), lit(False)),
        )
        .drop("nanos")
    )


def api_latency_alerts(logs: DataFrame, max_p99_ms: float = 50.0) -> DataFrame:
    """Compute exact hourly latency percentiles for the ingestion endpoint, alerting when p99 exceeds `max_p99_ms`."""
    request_logs = _parse_request_logs(logs, REQUEST_MESSAGE_PATTERN).withColumn(
        "hour_start", floor_time("logged_at", HOUR)
    )
    return (
        compute_exact_percentiles(
            request_logs,
            ["hour_start"],
            "elapsed_ms",
            LATENCY_PERCENTILES,
            sums={"queued": col("queued")},
        )
        .withColumnRenamed("rows", "requests")
        .withColumn("alert", col("p99_ms") > max_p99_ms)
    )


def compare_write_modes(logs: DataFrame) -> DataFrame:
    """Compute throughput and exact latency percentiles for flushes and requests by write mode."""
    flush_writes = flushes(logs).selectExpr(
        "'flush' AS stage", "mode", "inserted AS queued", "seconds * 1000 AS elapsed_ms"
    )
    request_writes = (
        _parse_request_logs(logs, pattern).selectExpr(
            "'request' AS stage", f"'{mode}' AS mode", "queued", "elapsed_ms"
        )
        for mode, pattern in (
            (QUEUE_MODE, REQUEST_MESSAGE_PATTERN),
            (BYPASS_QUEUE_MODE, BYPASS_MESSAGE_PATTERN),
        )
    )
    sums = {"events": col("queued"), "total_ms": col("elapsed_ms")}
    writes = reduce(DataFrame.unionByName, request_writes, flush_writes)
    return compute_exact_percentiles(
        writes, ["stage", "mode"], "elapsed_ms", LATENCY_PERCENTILES, sums
    ).selectExpr(
        "stage",
        "mode",
        "rows AS writes",
        "events",
        "try_divide(events * 1000, total_ms) AS rate",
        *LATENCY_PERCENTILES,
    )


def trace_requests(requests: DataFrame, logs: DataFrame) -> DataFrame:
    """Return each request ID's count and earliest timestamp in the captured requests and in the logs.

    Uses a union and one aggregation instead of a join, so heavily retried IDs cause no row explosion.
    """
    logged_id = lower_hex(regexp_extract("message", f"request_id=({UUID_PATTERN})", 1))
    request_logs = (
        with_expensive_column(
            _parse_lines_containing(logs, "request_id="), "request_id", logged_id
        )
        .where(col("request_id") != "")
        .select("line_id", "request_id", "logged_at")
        .distinct()
    )
    return (
        extract_client_request_ids(requests)
        .unionByName(request_logs, allowMissingColumns=True)
        .groupBy("request_id")
        .agg(
            count("request_no").alias("requests"),
            count("line_id").alias("log_lines"),
            F.min("received_at").alias("first_received_at"),
            F.min("logged_at").alias("first_logged_at"),
        )
    )


def alert_lines(logs: DataFrame, phrases: Sequence[str] = ALERT_PHRASES) -> DataFrame:
    """Return one row per log line and alert phrase found in its message."""
    phrase_array = lit(list(phrases))
    candidate_lines = parse_lines(
        logs.where(exists(phrase_array, lambda phrase: col("line").contains(phrase)))
    )
    matched_phrases = F.filter(
        phrase_array, lambda phrase: col("message").contains(phrase)
    )
    return candidate_lines.select(
        "line_id", "host", "logged_at", explode(matched_phrases).alias("phrase")
    ).distinct()


def _parse_request_logs(logs: DataFrame, pattern: str) -> DataFrame:
    """Return one row per request log line. `pattern` must capture the event count and elapsed milliseconds."""
    return (
        _parse_lines_containing(logs, " elapsed_ms=")
        .where(col("message").rlike(pattern))
        .select(
            "line_id",
            "logged_at",
            regexp_extract("message", pattern, 1).try_cast("long").alias("queued"),
            regexp_extract("message", pattern, 2)
            .try_cast("double")
            .alias("elapsed_ms"),
        )
        .distinct()
    )


def _parse_lines_containing(logs: DataFrame, substring: str) -> DataFrame:
    """Parse the well-formed lines that contain `substring`. Filtering first avoids parsing the other lines."""
    return parse_lines(logs.where(col("line").contains(substring))).where("parsed")
