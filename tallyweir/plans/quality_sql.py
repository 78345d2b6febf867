"""DuckDB reference queries for the data quality plans."""

from tallyweir.plans.shared_sql import (
    EVENTS_CTE,
    NOW,
    json_number,
    json_string,
    nearest_rank_percentile,
)

_MEMBERS = """members AS (
    SELECT event_type, source, ingested_at, member.key AS attribute_key,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(member.type) END AS json_type
    FROM dated, json_each(document) member
)"""

DEDUPLICATE_EVENTS = f"""WITH {EVENTS_CTE}
SELECT *, count(*) OVER (PARTITION BY actor_id, event_type, timestamp) AS copies FROM stored
QUALIFY row_number() OVER (PARTITION BY actor_id, event_type, timestamp ORDER BY ingested_at, id) = 1"""

DEDUPLICATE_BY_EVENT_ID = f"""WITH {EVENTS_CTE}
SELECT *, if(event_id IS NULL, 1, count(*) OVER (PARTITION BY event_id)) AS copies
FROM (SELECT * EXCLUDE (day, document), nullif({json_string("document", "event_id")}, '') AS event_id FROM dated)
QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, id) = 1"""

FLATTEN_ATTRIBUTES = f"""WITH {EVENTS_CTE}
SELECT id, event_type, actor_id, source, timestamp,
       {json_string("document", "plan")} AS plan,
       {json_string("document", "region")} AS region,
       {json_string("document", "ab_variant")} AS ab_variant,
       {json_number("document", "latency_ms")} AS latency_ms,
       {json_number("document", "error.code")} AS error_code,
       if(json_type(document, '$.tags') = 'ARRAY', json_array_length(document, '$.tags')::INT, NULL) AS tag_count
FROM dated"""

ATTRIBUTE_KEY_PROFILE = f"""WITH {EVENTS_CTE}, {_MEMBERS}
SELECT event_type, attribute_key, json_type, count(*) AS events, count(*) / any_value(of_type) AS coverage
FROM members JOIN (SELECT event_type, count(*) AS of_type FROM stored GROUP BY ALL) USING (event_type)
GROUP BY ALL"""

ATTRIBUTE_SCHEMA_DRIFT = f"""WITH {EVENTS_CTE}, {_MEMBERS}, sides AS (
    SELECT source, attribute_key,
           coalesce(string_agg(json_type, ',' ORDER BY json_type) FILTER (NOT recent), '') AS earlier_types,
           coalesce(string_agg(json_type, ',' ORDER BY json_type) FILTER (recent), '') AS recent_types
    FROM (SELECT DISTINCT source, attribute_key, json_type, ingested_at >= {NOW} - INTERVAL 7 DAY AS recent
          FROM members WHERE json_type <> 'null')
    GROUP BY source, attribute_key
)
SELECT *, CASE WHEN earlier_types = '' THEN 'new' WHEN recent_types = '' THEN 'gone' ELSE 'retyped' END AS change
FROM sides WHERE earlier_types <> recent_types"""

ATTRIBUTE_BREAKDOWN = f"""
SELECT ['plan_region', 'plan', 'region', 'all'][grouping(plan, region) + 1] AS level, plan, region,
       count(*) AS events, count(DISTINCT actor_id) AS actors
FROM ({FLATTEN_ATTRIBUTES}) GROUP BY CUBE (plan, region)"""

LATENCY_PERCENTILES = f"""
SELECT event_type, coalesce(region, '') AS region, count(*) AS measurements, avg(latency_ms) AS mean_ms,
       {nearest_rank_percentile("latency_ms", 50)} AS p50_ms,
       {nearest_rank_percentile("latency_ms", 95)} AS p95_ms,
       {nearest_rank_percentile("latency_ms", 99)} AS p99_ms
FROM ({FLATTEN_ATTRIBUTES}) WHERE latency_ms IS NOT NULL GROUP BY 1, 2"""

ARRIVAL_LATENESS = f"""WITH {EVENTS_CTE}, banded AS (
    SELECT *, epoch_us(ingested_at) - epoch_us(timestamp) AS delay,
           CASE WHEN delay < 0 THEN 'ahead' WHEN delay < 60e6 THEN 'under_1m' WHEN delay < 3600e6 THEN 'under_1h'
                WHEN delay < 86400e6 THEN 'under_1d' ELSE 'older' END AS band
    FROM dated
)
SELECT source, band, count(*) AS events, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share,
       count(*) FILTER (ingested_at::DATE - day >= 2) AS past_recount
FROM banded GROUP BY source, band"""

CLOCK_SKEW_ACTORS = f"""WITH {EVENTS_CTE}
SELECT actor_id, count(*) AS events, count(*) FILTER (ahead > 60) AS events_ahead,
       {nearest_rank_percentile("ahead", 50)} AS median_lead_seconds
FROM (SELECT actor_id, (epoch_us(timestamp) - epoch_us(ingested_at)) / 1e6 AS ahead FROM stored)
GROUP BY actor_id HAVING count(*) >= 5 AND median_lead_seconds > 60"""
