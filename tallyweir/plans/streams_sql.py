"""DuckDB SQL for the streaming plans' expected results. Wall-clock times and nondeterministic values are excluded."""

from tallyweir.plans.shared_sql import (
    EVENTS_CTE,
    LOG_LINES_CTE,
    MESSAGES_CTE,
    NOW,
    REQUESTS_CTE,
    json_string,
    to_utc,
)

STREAM_ACCEPT_REQUESTS = f"""WITH {REQUESTS_CTE}
SELECT request_no, event_index, event_type, actor_id, source, attributes, event_time FROM accepted_events"""

STREAM_INGEST_MESSAGES = f"WITH {MESSAGES_CTE} SELECT * FROM decoded"

RUN_WORKER = f"""WITH {MESSAGES_CTE}
SELECT day, event_type, source, count(*) AS count
FROM decoded m LEFT JOIN pending_entries p ON p.message_id = m.message_id AND p.group_name = 'batch_workers'
WHERE CASE WHEN p.message_id IS NOT NULL
           THEN {to_utc("last_delivered_at")} <= {NOW} - INTERVAL 5 MINUTE AND times_delivered < 3
           ELSE m.message_id > ALL (SELECT last_delivered_id FROM consumer_groups WHERE group_name = 'batch_workers')
      END
GROUP BY ALL"""

STREAM_ROLLUP = f"WITH {EVENTS_CTE} SELECT day, event_type, source, count(*) AS count FROM dated GROUP BY ALL"

STREAM_TRAILING_24H = f"""WITH {EVENTS_CTE}
SELECT day + to_hours(6 * (hour(timestamp) // 6 - back)) AS window_start, event_type, source,
       count(*) AS event_count, min(timestamp) AS earliest, max(timestamp) AS latest
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM dated) GROUP BY ALL"""

STREAM_LOG_ALERTS = f"""WITH {LOG_LINES_CTE}
SELECT time_bucket(INTERVAL 5 MINUTE, logged_at) AS window_start, host, phrase, count(*) AS line_count,
       min(logged_at) AS first_at, max(logged_at) AS last_at
FROM (SELECT *, unnest(['mode=single-row', 'Flush failed', 'Dead-lettered message', 'Cache GET error']) AS phrase
      FROM log_lines)
WHERE contains(message, phrase) GROUP BY ALL"""

STREAM_ACTOR_PROFILES = f"""WITH {EVENTS_CTE}
SELECT actor_id, count(*) AS events, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       last(event_type ORDER BY timestamp, id) AS last_event_type, last(source ORDER BY timestamp, id) AS last_source,
       last(stated ORDER BY timestamp, id) FILTER (stated <> '') AS plan
FROM (SELECT *, {json_string("document", "plan")} AS stated FROM dated) GROUP BY actor_id"""

STREAM_DEDUPLICATE_EVENTS = (
    f"WITH {EVENTS_CTE} SELECT DISTINCT event_type, actor_id, timestamp FROM stored"
)

STREAM_ACTOR_SESSIONS = f"""WITH {EVENTS_CTE}, marked AS (
    SELECT *, coalesce(timestamp > lag(timestamp) OVER in_time + INTERVAL 30 MINUTE, true) AS opens
    FROM stored WINDOW in_time AS (PARTITION BY actor_id ORDER BY timestamp)
)
SELECT actor_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS events
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY actor_id ORDER BY timestamp) AS session_no FROM marked)
GROUP BY actor_id, session_no"""

STREAM_CHECKOUT_OUTCOMES = f"""WITH {EVENTS_CTE}
SELECT c.id AS checkout_id, c.actor_id, c.timestamp AS started_at, min(p.timestamp) AS paid_at,
       min(p.timestamp) IS NULL AS abandoned
FROM stored c LEFT JOIN stored p ON p.actor_id = c.actor_id AND p.event_type = 'invoice_paid'
    AND p.timestamp BETWEEN c.timestamp AND c.timestamp + INTERVAL 30 MINUTE
WHERE c.event_type = 'checkout_started' GROUP BY 1, 2, 3"""
