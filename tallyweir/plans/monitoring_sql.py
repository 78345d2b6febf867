"""DuckDB reference queries for the monitoring plans."""

from tallyweir.plans.shared_sql import (
    EVENTS_CTE,
    LOG_LINES_CTE,
    NOW,
    REQUESTS_CTE,
    ROLLUP_CTE,
    UUID_PATTERN,
    nearest_rank_percentile,
)

STREAM_BACKLOG = """
SELECT *, stream_len > 500000 AS length_alert, lag > 10000 AS lag_alert FROM (
    SELECT group_name, consumers,
           (SELECT count(*) FROM stream_messages) AS stream_len,
           (SELECT min(message_id) FROM stream_messages) AS first_id,
           (SELECT max(message_id) FROM stream_messages) AS last_id,
           (SELECT count(*) FROM pending_entries p WHERE p.group_name = g.group_name) AS pending,
           (SELECT count(*) FROM stream_messages WHERE message_id > last_delivered_id) AS lag
    FROM consumer_groups g)"""

HEALTH_ALERTS = f"""WITH {EVENTS_CTE}
SELECT check_name, value::BIGINT AS value, threshold::BIGINT AS threshold, coalesce(value > threshold, true) AS alert
FROM (
    SELECT 'stream_length' AS check_name, count(*) AS value, 500000 AS threshold FROM stream_messages
    UNION ALL SELECT 'consumer_lag', coalesce(max(lag), 0), 10000 FROM ({STREAM_BACKLOG})
    UNION ALL SELECT 'dead_letters', count(*), 0 FROM dead_letters
    UNION ALL SELECT 'default_partition', count(*), 0 FROM dated WHERE day NOT BETWEEN '2024-12-23' AND '2025-04-07'
    UNION ALL SELECT 'rollup_age_seconds', ceil((epoch_us({NOW}) - epoch_us(max(updated_at))) / 1e6), 300
              FROM daily_rollup)"""

ROLLUP_FRESHNESS = f"""WITH {ROLLUP_CTE}
SELECT if(grouping(c.source) = 1, 'all', 'source') AS scope, coalesce(c.source, '') AS source,
       max(updated_at) AS last_updated,
       (epoch_us(TIMESTAMP '2025-03-30 12:04:00') - epoch_us(last_updated)) / 1e6 AS age_seconds,
       coalesce(age_seconds > 300, true) AS stale
FROM counts c GROUP BY ROLLUP (c.source)"""

OUT_OF_RANGE_EVENTS = f"""WITH {EVENTS_CTE}
SELECT source, count(*) AS events, count(*) FILTER (day < '2024-12-23') AS too_old,
       count(*) FILTER (day > '2025-04-07') AS too_new, too_old + too_new > 0 AS alert
FROM dated GROUP BY source"""

SOURCE_SILENCES = f"""WITH {EVENTS_CTE}, gaps AS (
    SELECT source, ingested_at, lead(ingested_at) OVER (PARTITION BY source ORDER BY ingested_at) AS next_at
    FROM stored WHERE ingested_at <= {NOW}
)
SELECT source, ingested_at AS silent_from, coalesce(next_at, {NOW}) AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) / 3600e6 AS hours, next_at IS NULL AS ongoing
FROM gaps WHERE silent_until > silent_from + INTERVAL 6 HOUR"""

DEAD_LETTER_REPORT = """
SELECT source, _reason AS reason, count(*) AS letters, count(DISTINCT _original_id) AS messages,
       count(DISTINCT _original_id) FILTER (waits) AS awaiting,
       make_timestamp(epoch_us(min(dead_at) FILTER (waits))) AS oldest_awaiting
FROM (SELECT *, _original_id NOT IN (SELECT original_id FROM replayed_letters) AS waits FROM dead_letters)
GROUP BY source, _reason"""

REQUEST_ERROR_RATE = f"""WITH {REQUESTS_CTE}
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS requests, count(reason) AS refused,
       refused / requests AS error_rate, sum(if(status = 202, size, 0))::BIGINT AS accepted_events,
       refused * 100 > requests AS alert
FROM judged GROUP BY hour_start"""

PARSE_SERVICE_LOGS = f"""WITH {LOG_LINES_CTE}
SELECT line_id, host, logged_at IS NOT NULL AS parsed, logged_at, level, logger, message
FROM pieces LEFT JOIN log_lines USING (line_id, host)"""

INGEST_THROUGHPUT = rf"""WITH {LOG_LINES_CTE}, matched AS (
    SELECT *, regexp_extract(message,
        '^Flushed batch: inserted=(\d+) mode=([^ ]+) duration=(\d+\.\d+)s rate=\d+ events/s$', ['n', 'm', 'd']) AS part
    FROM log_lines
)
SELECT line_id, host, logged_at, part.m AS mode, part.n::BIGINT AS inserted, part.d::DOUBLE AS seconds,
       if(seconds = 0, 0, inserted / seconds) AS rate
FROM matched WHERE part.n <> ''"""

FLUSH_RATE_ALERTS = f"""WITH hourly AS (
    SELECT host, date_trunc('hour', logged_at) AS hour_start, count(*) AS flushes, sum(inserted)::BIGINT AS inserted,
           sum(seconds::DECIMAL(18, 9)) AS seconds
    FROM ({INGEST_THROUGHPUT}) GROUP BY ALL
)
SELECT h.host, h.hour_start, h.flushes, h.inserted, if(h.seconds = 0, 0, h.inserted / h.seconds::DOUBLE) AS rate,
       if(sum(b.seconds) = 0, 0, sum(b.inserted) / sum(b.seconds)::DOUBLE) AS baseline,
       coalesce(rate < baseline / 2, false) AS alert
FROM hourly h LEFT JOIN hourly b
    ON b.host = h.host AND b.hour_start < h.hour_start AND b.hour_start >= h.hour_start - INTERVAL 24 HOUR
GROUP BY h.host, h.hour_start, h.flushes, h.inserted, h.seconds"""

API_LATENCY_ALERTS = rf"""WITH {LOG_LINES_CTE}, matched AS (
    SELECT logged_at, regexp_extract(message,
        '^request_id=[^ ]+ queued=(\d+) stream_len=[^ ]+ elapsed_ms=(\d+\.\d+) first_id=[^ ]+$', ['n', 'e']) AS part
    FROM log_lines
)
SELECT date_trunc('hour', logged_at) AS hour_start, count(*) AS requests, sum(part.n::BIGINT)::BIGINT AS queued,
       {nearest_rank_percentile("part.e::DOUBLE", 50)} AS p50_ms,
       {nearest_rank_percentile("part.e::DOUBLE", 95)} AS p95_ms,
       {nearest_rank_percentile("part.e::DOUBLE", 99)} AS p99_ms,
       p99_ms > 50 AS alert
FROM matched WHERE part.n <> '' GROUP BY hour_start"""

COMPARE_WRITE_MODES = rf"""WITH {LOG_LINES_CTE}, writes AS (
    SELECT 'flush' AS stage, mode, inserted AS size, seconds * 1000 AS ms FROM ({INGEST_THROUGHPUT})
    UNION ALL
    SELECT 'request', if(message LIKE 'EXPERIMENT%', 'bypass-queue', 'queue'),
           regexp_extract(message, ' (?:queued|inserted)=(\d+)', 1)::BIGINT,
           regexp_extract(message, ' elapsed_ms=([\d.]+)', 1)::DOUBLE
    FROM log_lines
    WHERE message SIMILAR TO 'request_id=[^ ]+ queued=\d+ stream_len=[^ ]+ elapsed_ms=\d+\.\d+ first_id=[^ ]+'
       OR message SIMILAR TO 'EXPERIMENT bypass-queue request_id=[^ ]+ inserted=\d+ elapsed_ms=\d+\.\d+'
)
SELECT stage, mode, count(*) AS writes, sum(size)::BIGINT AS events, events * 1000 / nullif(sum(ms), 0) AS rate,
       {nearest_rank_percentile("ms", 50)} AS p50_ms, {nearest_rank_percentile("ms", 95)} AS p95_ms, {nearest_rank_percentile("ms", 99)} AS p99_ms
FROM writes GROUP BY stage, mode"""

TRACE_REQUESTS = f"""WITH {REQUESTS_CTE}, {LOG_LINES_CTE}, received AS (
    SELECT client_id AS request_id, count(*) AS n, min(received_at) AS first_received_at
    FROM judged WHERE client_id IS NOT NULL GROUP BY ALL
), logged AS (
    SELECT lower(regexp_extract(message, 'request_id=({UUID_PATTERN})', 1)) AS request_id, count(*) AS n,
           min(logged_at) AS first_logged_at
    FROM log_lines WHERE request_id <> '' GROUP BY ALL
)
SELECT request_id, coalesce(received.n, 0) AS requests, coalesce(logged.n, 0) AS log_lines,
       first_received_at, first_logged_at
FROM received FULL JOIN logged USING (request_id)"""
