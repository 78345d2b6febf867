"""DuckDB reference queries for the behaviour plans."""

from tallyweir.plans.shared_sql import EVENTS_CTE, json_string

ACTIVE_ACTORS = f"""WITH {EVENTS_CTE}, visits AS (
    SELECT DISTINCT actor_id, day, min(day) OVER (PARTITION BY actor_id) AS first_day FROM dated
), days AS (
    SELECT unnest(generate_series(DATE '2024-12-23', DATE '2025-03-31', INTERVAL 1 DAY))::DATE AS day
)
SELECT d.day, count(DISTINCT actor_id) FILTER (v.day = d.day) AS active_1d,
       count(DISTINCT actor_id) FILTER (v.day > d.day - 7) AS active_7d, count(DISTINCT actor_id) AS active_28d,
       count(DISTINCT actor_id) FILTER (first_day = d.day) AS new_actors
FROM days d LEFT JOIN visits v ON v.day BETWEEN d.day - 27 AND d.day GROUP BY d.day"""

COHORT_RETENTION = f"""WITH {EVENTS_CTE}, visits AS (
    SELECT DISTINCT actor_id, date_trunc('week', day)::DATE AS week
    FROM dated WHERE day BETWEEN '2024-12-23' AND '2025-03-30'
), chances AS (
    SELECT *, unnest(generate_series(cohort_week, DATE '2025-03-24', INTERVAL 7 DAY))::DATE AS week
    FROM (SELECT actor_id, min(week) AS cohort_week FROM visits GROUP BY ALL)
)
SELECT cohort_week, ((c.week - cohort_week) // 7)::INT AS week_no, count(*) AS cohort_size,
       count(v.actor_id) AS active, count(v.actor_id) / count(*) AS retention
FROM chances c LEFT JOIN visits v ON v.actor_id = c.actor_id AND v.week = c.week GROUP BY 1, 2"""

VOLUME_ANOMALIES = f"""WITH {EVENTS_CTE}, grid AS (
    SELECT event_type, unnest(generate_series(DATE '2024-12-23', DATE '2025-03-30', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT event_type FROM stored)
), volumes AS (
    SELECT event_type, day, count(id) AS events FROM grid LEFT JOIN dated USING (event_type, day) GROUP BY ALL
), compared AS (
    SELECT *, median(events) OVER (
        PARTITION BY event_type, dayofweek(day) ORDER BY day ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS expected
    FROM volumes
)
SELECT *, if(events > expected, 'spike', 'drop') AS kind FROM compared
WHERE day >= '2025-01-20' AND abs(events - expected) >= 5 AND (events > 2 * expected OR events < expected / 2)"""

ACTOR_SESSIONS = f"""WITH {EVENTS_CTE}, marked AS (
    SELECT *, coalesce(timestamp > lag(timestamp) OVER in_time + INTERVAL 30 MINUTE, true) AS opens
    FROM (SELECT DISTINCT * FROM stored) WINDOW in_time AS (PARTITION BY actor_id ORDER BY timestamp, id)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY actor_id ORDER BY timestamp, id) AS session_no FROM marked
)
SELECT actor_id, session_no, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS events,
       first(event_type ORDER BY timestamp, id) AS entry_type, last(event_type ORDER BY timestamp, id) AS exit_type
FROM numbered GROUP BY actor_id, session_no"""

EVENT_TRANSITIONS = f"""WITH {EVENTS_CTE}, pairs AS (
    SELECT actor_id, event_type AS from_type, lead(event_type) OVER in_time AS to_type
    FROM (SELECT DISTINCT * FROM stored) WINDOW in_time AS (PARTITION BY actor_id ORDER BY timestamp, id)
    QUALIFY lead(timestamp) OVER in_time <= timestamp + INTERVAL 30 MINUTE
)
SELECT from_type, to_type, count(*) AS transitions, count(DISTINCT actor_id) AS actors,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share
FROM pairs GROUP BY from_type, to_type"""

SIGNUP_FUNNEL = f"""WITH RECURSIVE {EVENTS_CTE}, reached AS (
    SELECT actor_id, 1 AS step, first(source ORDER BY timestamp, id) AS source,
           min(timestamp) AS entered_at, min(timestamp) AS reached_at
    FROM stored WHERE event_type = 'account_created' GROUP BY actor_id
    UNION ALL
    SELECT r.actor_id, step + 1, r.source, entered_at, min(e.timestamp)
    FROM reached r JOIN stored e ON e.actor_id = r.actor_id
        AND e.event_type = ['workspace_created', 'checkout_started', 'invoice_paid'][step]
        AND e.timestamp BETWEEN reached_at AND entered_at + INTERVAL 336 HOUR
    GROUP BY r.actor_id, step, r.source, entered_at
)
SELECT source, count(*) FILTER (step = 1) AS accounts, count(*) FILTER (step = 2) AS workspaces,
       count(*) FILTER (step = 3) AS checkouts, count(*) FILTER (step = 4) AS payments
FROM reached GROUP BY source"""

PLAN_HISTORY = f"""WITH {EVENTS_CTE}, stated AS (
    SELECT DISTINCT actor_id, timestamp, id, {json_string("document", "plan")} AS plan FROM dated WHERE plan <> ''
), marked AS (
    SELECT *, plan IS DISTINCT FROM lag(plan) OVER (PARTITION BY actor_id ORDER BY timestamp, id) AS opens FROM stated
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY actor_id ORDER BY timestamp, id) AS version FROM marked
)
SELECT actor_id, version, plan, min(timestamp) AS valid_from,
       lead(min(timestamp)) OVER (PARTITION BY actor_id ORDER BY version) AS valid_to, count(*) AS events
FROM numbered GROUP BY actor_id, version, plan"""

VARIANT_CONVERSION = f"""WITH {EVENTS_CTE}, exposures AS (
    SELECT actor_id, timestamp, id, {json_string("document", "ab_variant")} AS variant FROM dated WHERE variant <> ''
), members AS (
    SELECT variant,
           EXISTS (FROM stored p WHERE p.actor_id = f.actor_id AND p.event_type = 'invoice_paid'
                   AND p.timestamp >= f.timestamp) AS paid,
           EXISTS (FROM exposures x WHERE x.actor_id = f.actor_id AND x.variant <> f.variant) AS mixed
    FROM (FROM exposures QUALIFY row_number() OVER (PARTITION BY actor_id ORDER BY timestamp, id) = 1) f
), variants AS (
    SELECT variant, count(*) AS actors, count(*) FILTER (paid) AS converted, count(*) FILTER (mixed) AS crossed,
           converted / actors AS rate
    FROM members GROUP BY variant
)
SELECT *, rate / (SELECT nullif(rate, 0) FROM variants WHERE variant = 'baseline') AS rate_ratio FROM variants"""

STITCH_ACTOR_IDENTITIES = f"""WITH RECURSIVE {EVENTS_CTE}, uses AS MATERIALIZED (
    SELECT DISTINCT actor_id, {json_string("document", "device_id")} AS device FROM dated WHERE device <> ''
), reachable AS (
    SELECT DISTINCT actor_id, actor_id AS other FROM stored
    UNION
    SELECT r.actor_id, b.actor_id
    FROM reachable r JOIN uses a ON a.actor_id = r.other JOIN uses b ON b.device = a.device
)
SELECT actor_id, min(other) AS identity_id, count(*) AS identity_size FROM reachable GROUP BY actor_id"""
