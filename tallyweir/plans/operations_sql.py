"""DuckDB reference queries for the operations plans. File counts and sizes are omitted."""

from tallyweir.plans.shared_sql import (
    CURSOR,
    EVENTS_CTE,
    MESSAGES_CTE,
    REQUESTS_CTE,
    to_utc,
)

INGEST_OVERLAPPING_LOADS = f"""WITH {REQUESTS_CTE}, loads(load_no, first_day, last_day) AS (
    VALUES (1, DATE '-infinity', DATE '2025-03-29'), (2, DATE '2025-03-29', DATE '2025-03-30'),
           (3, DATE '2025-03-30', DATE 'infinity')
), handled AS (
    SELECT load_no, request_no, received_at, client_id,
           if(client_id IS NULL
              OR row_number() OVER (PARTITION BY client_id ORDER BY load_no, received_at, request_no) = 1,
              size, 0) AS queued
    FROM accepted JOIN loads ON received_at::DATE BETWEEN first_day AND last_day
)
SELECT load_no, request_no, client_id AS request_id, queued,
       (sum(queued) OVER (ORDER BY load_no, received_at, request_no))::BIGINT AS stream_len
FROM handled"""

BOOTSTRAP_WAREHOUSE = f"""WITH {EVENTS_CTE}, {MESSAGES_CTE}
SELECT day, event_type, source, count(*) FILTER (stage = 1) AS after_build,
       count(*) FILTER (stage <= 2) AS after_repair, count(*) AS after_load
FROM (SELECT day, event_type, source, if(ingested_at <= {CURSOR}, 1, 2) AS stage FROM dated
      UNION ALL SELECT day, event_type, source, 3 FROM decoded)
GROUP BY ALL"""

DRAIN_MESSAGE_BACKLOG = f"""WITH {MESSAGES_CTE}, placed AS (
    SELECT *, row_number() OVER (ORDER BY message_id) AS place, count(*) OVER () AS waiting FROM inspected
)
SELECT ((place - 1) // greatest(500, (waiting + 6) // 7) + 1)::INT AS flush_no, min(message_id) AS first_id,
       max(message_id) AS last_id, count(*) AS messages, count(*) - count(flaw) AS "stored",
       count(flaw) AS quarantined, min(waiting - place) AS lag
FROM placed GROUP BY 1"""

MIGRATE_DEFAULT_PARTITION = f"""WITH {EVENTS_CTE}, strays AS (
    SELECT day, day BETWEEN '2025-03-18' AND '2025-04-07' AS moves, count(*) AS n
    FROM dated WHERE day NOT BETWEEN '2024-12-23' AND '2025-03-17' GROUP BY day
)
SELECT day, if(moves, strftime(day, 'events_raw_%Y_%m_%d'), 'events_raw_default') AS partition_name,
       n AS rows_before, if(moves, n, 0) AS rows_moved, if(moves, 0, n) AS rows_left
FROM strays"""

TRIM_MESSAGE_LOG = """WITH placed AS (
    SELECT message_id, row_number() OVER (ORDER BY message_id DESC) AS place FROM stream_messages
), trims AS (
    SELECT 1 AS trim_no, count(*) AS length, 1000000::BIGINT AS max_len FROM placed
    UNION ALL SELECT 2, least(count(*), 1000000), (least(count(*), 1000000) + 9) // 10 FROM placed
)
SELECT trim_no, g.group_name, max_len, count(*) FILTER (place > max_len) AS trimmed,
       count(*) FILTER (place <= max_len) AS stream_len, min(m.message_id) FILTER (place <= max_len) AS first_id,
       count(*) FILTER (place > max_len AND m.message_id > last_delivered_id) AS lost_unread,
       count(p.message_id) FILTER (place > max_len) AS lost_pending,
       count(*) FILTER (place <= max_len AND m.message_id > last_delivered_id) AS lag
FROM trims CROSS JOIN consumer_groups g LEFT JOIN placed m ON place <= length
LEFT JOIN pending_entries p ON p.message_id = m.message_id AND p.group_name = g.group_name
GROUP BY ALL"""

RUN_WAREHOUSE_UPKEEP = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS rows_before, count(*) FILTER (day >= {cutoff}) AS rows_after,
        count(DISTINCT day) FILTER (day < {cutoff}) AS days_removed, rows_after AS rows_on_disk
    FROM (SELECT {day_expr}::DATE AS day FROM {table})"""
    for table, day_expr, cutoff in (
        ("events_raw", to_utc("timestamp"), "DATE '2024-12-31'"),
        ("stream_messages", to_utc("enqueued_at"), "DATE '2024-12-31'"),
        ("dead_letters", to_utc("dead_at"), "DATE '2024-12-31'"),
        ("bulk_requests", to_utc("received_at"), "DATE '2024-12-31'"),
        ("daily_rollup", "day", "DATE '-infinity'"),
    )
)
