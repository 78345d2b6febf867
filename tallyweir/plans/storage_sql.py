"""DuckDB reference queries for the storage plans. File counts are omitted."""

from tallyweir.plans.shared_sql import EVENTS_CTE

PARTITION_EVENTS_BY_DAY = f"""WITH {EVENTS_CTE}, opened AS (
    SELECT day::DATE AS day, strftime(day, 'events_raw_%Y_%m_%d') AS name
    FROM generate_series(DATE '2024-12-23', DATE '2025-04-07', INTERVAL 1 DAY) days(day)
), routed AS (
    SELECT coalesce(name, 'events_raw_default') AS name, timestamp FROM dated LEFT JOIN opened USING (day)
)
SELECT name AS partition_name, count(timestamp) AS row_count, min(timestamp) AS earliest, max(timestamp) AS latest
FROM (SELECT name FROM opened UNION ALL SELECT 'events_raw_default') LEFT JOIN routed USING (name)
GROUP BY name"""

SCAN_EVENTS_RANGE = f"""WITH {EVENTS_CTE}
SELECT * FROM stored WHERE timestamp >= '2025-03-24 12:00:00' AND timestamp < '2025-03-28 12:00:00'"""

DROP_EXPIRED_DAYS = f"""WITH {EVENTS_CTE}
SELECT day, count(*) AS rows_before, count(*) FILTER (day >= '2024-12-31') AS rows_after, day < '2024-12-31' AS dropped
FROM dated GROUP BY day"""

COMPACT_EVENT_TABLE = f"""WITH {EVENTS_CTE}
SELECT day, count(*) AS row_count, count(DISTINCT actor_id) AS actors,
       sum(length(attributes))::BIGINT AS attribute_chars
FROM dated GROUP BY day"""

COPY_TO_FLAT_TABLE = f"""WITH {EVENTS_CTE}
SELECT row_number() OVER (ORDER BY id) AS flat_id, * EXCLUDE (id) FROM stored QUALIFY flat_id <= 50000"""
