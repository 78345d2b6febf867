"""DuckDB reference queries for the reporting plans."""

from tallyweir.plans.shared_sql import DAILY_ORDER, ROLLUP_CTE

FILTER_ROLLUP = f"""WITH {ROLLUP_CTE}
SELECT * FROM counts WHERE day BETWEEN '2025-01-01' AND '2025-03-29' AND source = 'browser'"""

DAILY_EVENT_COUNTS = f"""
SELECT (row_number() OVER (ORDER BY {DAILY_ORDER}))::INT AS row_no, * FROM ({FILTER_ROLLUP}) QUALIFY row_no <= 500"""

DAILY_COUNTS_PAGE = f"""WITH {ROLLUP_CTE}, page AS (
    SELECT (row_number() OVER (ORDER BY {DAILY_ORDER}))::INT AS row_no, *
    FROM counts WHERE day < '2025-03-29' QUALIFY row_no <= 500
)
SELECT *, (SELECT count(*)::INT FROM page) AS page_rows, (SELECT day FROM page WHERE row_no = 500) AS next_cursor
FROM page"""

DAILY_PAGE = f"""WITH {ROLLUP_CTE}
SELECT (row_number() OVER (ORDER BY {DAILY_ORDER}))::INT AS row_no, * FROM counts
WHERE (DATE '2025-03-29' - day, 1 - count, event_type, source) > (0, 0, 'doc_opened', 'browser')
QUALIFY row_no <= 500"""

WALK_DAILY_CURSOR = f"""WITH RECURSIVE cursors AS (
    SELECT DISTINCT day AS bound FROM daily_rollup UNION ALL SELECT DATE 'infinity'
), placed AS (
    SELECT bound, day, count, row_number() OVER (PARTITION BY bound ORDER BY {DAILY_ORDER}) AS place
    FROM cursors LEFT JOIN daily_rollup ON day < bound
), pages AS (
    SELECT bound, count(day) FILTER (place <= 500) AS page_rows,
           coalesce(sum(count) FILTER (place <= 500), 0)::BIGINT AS events, next_cursor,
           count(*) FILTER (place > 500 AND day = next_cursor) AS skipped_rows
    FROM (SELECT *, max(day) FILTER (place = 500) OVER (PARTITION BY bound) AS next_cursor FROM placed)
    GROUP BY bound, next_cursor
), walk AS (
    SELECT 1 AS page_no, * FROM pages WHERE bound = 'infinity'
    UNION ALL SELECT page_no + 1, pages.* FROM walk JOIN pages ON pages.bound = walk.next_cursor
)
SELECT page_no, nullif(bound, DATE 'infinity') AS after_day, page_rows, events, next_cursor, skipped_rows FROM walk"""

EXPORT_ROLLUP_PAGES = f"""WITH {ROLLUP_CTE}
SELECT place // 500 + 1 AS page_no, (place % 500 + 1)::INT AS row_no, * EXCLUDE (place)
FROM (SELECT *, row_number() OVER (ORDER BY {DAILY_ORDER}) - 1 AS place FROM counts)"""

EVENTS_SUMMARY = """WITH week AS (SELECT * FROM daily_rollup WHERE day BETWEEN '2025-03-24' AND '2025-03-31')
SELECT 'total_events' AS section, 1 AS row_no, NULL::VARCHAR AS name, coalesce(sum(count), 0)::BIGINT AS total FROM week
UNION ALL SELECT 'unique_event_types', 1, NULL, count(DISTINCT event_type) FROM week
UNION ALL SELECT 'unique_sources', 1, NULL, count(DISTINCT source) FROM week
UNION ALL
SELECT 'top_event_types', (row_number() OVER (ORDER BY sum(count) DESC, event_type))::INT AS place,
       event_type, sum(count)::BIGINT
FROM week GROUP BY event_type QUALIFY place <= 10
UNION ALL
SELECT 'top_sources', (row_number() OVER (ORDER BY sum(count) DESC, source))::INT, source, sum(count)::BIGINT
FROM week GROUP BY source"""

SUMMARY_TOTALS = """
SELECT coalesce(sum(count), 0)::BIGINT AS total_events, count(DISTINCT event_type) AS unique_event_types,
       count(DISTINCT source) AS unique_sources
FROM daily_rollup"""

TOP_EVENT_TYPES = """
SELECT event_type, sum(count)::BIGINT AS total FROM daily_rollup
GROUP BY ALL ORDER BY total DESC, event_type LIMIT 10"""

TOP_SOURCES = "SELECT source, sum(count)::BIGINT AS total FROM daily_rollup GROUP BY ALL ORDER BY total DESC, source"

EVENT_TYPES = """
SELECT (row_number() OVER (ORDER BY event_type))::INT AS row_no, event_type FROM daily_rollup GROUP BY event_type"""

DASHBOARD_VOLUME_TREND = f"""
SELECT (row_number() OVER (ORDER BY day, count))::INT AS point_no, day, count
FROM (SELECT * FROM daily_rollup WHERE day BETWEEN '2025-03-24' AND '2025-03-31' ORDER BY {DAILY_ORDER} LIMIT 1000)"""

VOLUME_TREND = """
SELECT day, sum(count)::BIGINT AS count FROM daily_rollup
WHERE day BETWEEN '2025-03-24' AND '2025-03-31' GROUP BY day ORDER BY day"""

DAILY_VOLUME_SERIES = """WITH grid AS (
    SELECT source, unnest(generate_series(DATE '2025-01-01', DATE '2025-03-29', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT source FROM daily_rollup)
)
SELECT g.source, g.day, coalesce(sum(count) FILTER (r.day = g.day), 0)::BIGINT AS total,
       coalesce(sum(count) FILTER (r.day > g.day - 7), 0) / 7 AS avg_7d,
       total / nullif(sum(count) FILTER (r.day = g.day - 7), 0) - 1 AS week_change
FROM grid g LEFT JOIN daily_rollup r ON r.source = g.source AND r.day BETWEEN g.day - 7 AND g.day
GROUP BY g.source, g.day"""

MONTHLY_TOP_TYPES = """WITH placed AS (
    SELECT month, source,
           (row_number() OVER (PARTITION BY month, source ORDER BY total DESC, event_type))::INT AS place,
           event_type, total
    FROM (SELECT date_trunc('month', day)::DATE AS month, source, event_type, sum(count)::BIGINT AS total
          FROM daily_rollup GROUP BY ALL)
)
SELECT this.*, earlier.place AS previous_place
FROM placed this LEFT JOIN placed earlier
    ON earlier.source = this.source AND earlier.event_type = this.event_type
    AND earlier.month = this.month - INTERVAL 1 MONTH
WHERE this.place <= 10"""
