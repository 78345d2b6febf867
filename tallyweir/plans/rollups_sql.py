"""DuckDB reference queries for the rollup plans."""

from tallyweir.plans.shared_sql import CURSOR, EVENTS_CTE, MESSAGES_CTE, NOW, ROLLUP_CTE

_MERGE_RECOMPUTED_SQL = f"""
SELECT day, event_type, source, count(*) AS count, {NOW} AS updated_at FROM recounted GROUP BY ALL
UNION ALL SELECT * FROM counts ANTI JOIN recounted USING (day, event_type, source)"""

BUILD_DAILY_ROLLUP = f"""WITH {EVENTS_CTE}
SELECT day, event_type, source, count(*) AS count, {NOW} AS updated_at FROM dated GROUP BY ALL"""

INCREMENTAL_ROLLUP = f"""WITH {EVENTS_CTE}, {ROLLUP_CTE}, added AS (
    SELECT day, event_type, source, count(*) AS n FROM dated
    WHERE ingested_at > {CURSOR} AND ingested_at <= {NOW} GROUP BY ALL
)
SELECT day, event_type, source, coalesce(count, 0) + coalesce(n, 0) AS count,
       if(n IS NULL, updated_at, {NOW}) AS updated_at
FROM counts FULL JOIN added USING (day, event_type, source)"""

RECOMPUTE_RECENT_ROLLUP = f"""WITH {EVENTS_CTE}, {ROLLUP_CTE},
recounted AS (SELECT * FROM dated WHERE day >= '2025-03-30') {_MERGE_RECOMPUTED_SQL}"""

DAILY_COUNTS = BUILD_DAILY_ROLLUP

MERGE_ADD = INCREMENTAL_ROLLUP

MERGE_REPLACE = RECOMPUTE_RECENT_ROLLUP

BACKFILL_ROLLUP = f"""WITH {EVENTS_CTE}, {ROLLUP_CTE},
recounted AS (SELECT * FROM dated WHERE day BETWEEN '2024-12-01' AND '2025-02-28') {_MERGE_RECOMPUTED_SQL}"""

BULK_LOAD_AND_BACKFILL = f"""WITH {EVENTS_CTE}, {ROLLUP_CTE}, {MESSAGES_CTE}, recounted AS (
    SELECT day, event_type, source FROM decoded
    UNION ALL SELECT day, event_type, source FROM dated SEMI JOIN decoded USING (day)
) {_MERGE_RECOMPUTED_SQL}"""

SCHEDULED_ROLLUP_WITH_REPAIR = f"""WITH {EVENTS_CTE}, {ROLLUP_CTE}, ticks AS (
    SELECT tick, lag(tick, 1, {CURSOR}) OVER (ORDER BY tick) AS since
    FROM generate_series(TIMESTAMP '2025-03-31 11:01:00', TIMESTAMP '2025-03-31 12:20:00', INTERVAL 1 MINUTE) t(tick)
), changes AS (
    SELECT *, TIMESTAMP '-infinity' AS applied_at, false AS replaces FROM counts
    UNION ALL
    SELECT day, event_type, source, count(*), tick, tick, false
    FROM dated JOIN ticks ON ingested_at > since AND ingested_at <= tick GROUP BY ALL
    UNION ALL
    SELECT day, event_type, source, count(*), {NOW}, {NOW} + INTERVAL 1 SECOND, true
    FROM dated WHERE day >= '2025-03-30' AND ingested_at <= {NOW} GROUP BY ALL
), lasting AS (
    SELECT * FROM changes
    QUALIFY applied_at >= max(if(replaces, applied_at, '-infinity')) OVER (PARTITION BY day, event_type, source)
)
SELECT day, event_type, source, sum(count)::BIGINT AS count, arg_max(updated_at, applied_at) AS updated_at
FROM lasting GROUP BY ALL"""

RECONCILE_LATE_EVENTS = f"""WITH {EVENTS_CTE}, {ROLLUP_CTE}, recounted AS (
    SELECT day, event_type, source, count(*) AS n, count(*) FILTER (ingested_at > {CURSOR}) AS late_rows
    FROM dated WHERE ingested_at <= {NOW} AND day < '2025-03-30' GROUP BY ALL
)
SELECT day, event_type, source, n AS count, counts.count AS old_count, late_rows
FROM recounted LEFT JOIN counts USING (day, event_type, source)
QUALIFY sum(late_rows) OVER (PARTITION BY day) > 0"""

ROLLUP_DRIFT_AUDIT = f"""WITH {EVENTS_CTE}, {ROLLUP_CTE}, raw AS (
    SELECT day, event_type, source, count(*) AS raw_count FROM dated WHERE ingested_at <= {CURSOR} GROUP BY ALL
)
SELECT day, event_type, source, count AS stored_count, raw_count, coalesce(count, 0) - coalesce(raw_count, 0) AS drift,
       CASE WHEN count IS NULL THEN 'missing' WHEN raw_count IS NULL THEN 'orphan'
            WHEN count < raw_count THEN 'under' ELSE 'over' END AS status
FROM counts FULL JOIN raw USING (day, event_type, source)
WHERE count IS DISTINCT FROM raw_count"""
