"""DuckDB reference queries for the lookup plans."""

from tallyweir.plans.shared_sql import EVENTS_CTE, NOW, json_string

FILTER_RAW = f"WITH {EVENTS_CTE} SELECT * FROM stored WHERE timestamp >= {NOW} - INTERVAL 1 HOUR AND timestamp < {NOW}"

RAW_EVENTS_WINDOW = f"""
SELECT (row_number() OVER (ORDER BY timestamp DESC, id))::INT AS row_no, * EXCLUDE (id)
FROM ({FILTER_RAW}) QUALIFY row_no <= 100"""

EVENTS_LAST_24H = f"""WITH {EVENTS_CTE}
SELECT event_type, source, count(*) AS event_count, min(timestamp) AS earliest, max(timestamp) AS latest
FROM stored WHERE timestamp >= {NOW} - INTERVAL 24 HOUR GROUP BY ALL"""

DAILY_COUNTS_BY_TYPE = f"""WITH {EVENTS_CTE}
SELECT day, event_type, count(*) AS count
FROM dated WHERE timestamp >= {NOW} - INTERVAL 3 DAY AND timestamp < {NOW} GROUP BY ALL"""

RECENT_EVENTS_PER_ACTOR = f"""WITH {EVENTS_CTE}
SELECT actor_id, (row_number() OVER (PARTITION BY actor_id ORDER BY timestamp DESC, id))::INT AS row_no,
       event_type, timestamp
FROM stored WHERE timestamp >= {NOW} - INTERVAL 7 DAY QUALIFY row_no <= 100"""

ACTOR_HISTORY = f"SELECT * EXCLUDE (actor_id) FROM ({RECENT_EVENTS_PER_ACTOR}) WHERE actor_id = 'svc_uptime_probe'"

EVENTS_OF_TYPE = f"""WITH {EVENTS_CTE}
SELECT (row_number() OVER (ORDER BY timestamp, id))::INT AS row_no, actor_id, source, timestamp
FROM stored WHERE event_type = 'screen_opened' AND timestamp >= {NOW} - INTERVAL 1 DAY QUALIFY row_no <= 500"""

FILTER_BY_ATTRIBUTE = f"""WITH {EVENTS_CTE}
SELECT * EXCLUDE (day, document) FROM dated WHERE {json_string("document", "region")} = 'coast-2'"""

EVENT_COUNT = (
    "SELECT count(*) AS row_count, count(DISTINCT id) AS distinct_ids FROM events_raw"
)
