"""DuckDB reference queries for the ingestion plans. Serial ids are omitted, and attribute formatting is preserved."""

from tallyweir.plans.shared_sql import NOW, REQUESTS_CTE

ACCEPT_BULK_REQUESTS = f"""WITH {REQUESTS_CTE}
SELECT request_no, status, coalesce(a.size, 0) AS queued, a.client_id AS client_request_id, request_id, mode
FROM judged LEFT JOIN accepted a USING (request_no)"""

INGEST_REQUESTS_TO_TABLE = f"""WITH {REQUESTS_CTE}
SELECT request_no, event_index, event_type, actor_id, source, event_time AS timestamp, attributes,
       {NOW} AS ingested_at, event_time::DATE AS day
FROM accepted_events"""

REQUESTS_TO_DAILY_REPORT = f"""WITH {REQUESTS_CTE}
SELECT day, count(*) AS total_events, count(DISTINCT event_type) AS unique_event_types,
       count(DISTINCT source) AS unique_sources, first(event_type ORDER BY of_type DESC, event_type) AS top_event_type
FROM (SELECT *, event_time::DATE AS day, count(*) OVER (PARTITION BY event_time::DATE, event_type) AS of_type
      FROM accepted_events)
GROUP BY day"""

DEDUPLICATE_REQUESTS = f"""WITH {REQUESTS_CTE}
SELECT request_no, client_id AS request_id, kept AS kept_request_no, if(kept = request_no, size, 0) AS queued
FROM (SELECT *, if(client_id IS NULL, request_no,
                   first(request_no) OVER (PARTITION BY client_id ORDER BY received_at, request_no)) AS kept
      FROM accepted)"""

VALIDATE_EVENTS = (
    f"WITH {REQUESTS_CTE} SELECT request_no, event_index, errors FROM checked"
)

VALIDATE_REQUESTS = f"WITH {REQUESTS_CTE} SELECT request_no, status, reason FROM judged"

NORMALIZE_EVENTS = f"""WITH {REQUESTS_CTE}
SELECT request_no, event_index, event_type, actor_id, source, event_time AS timestamp, attributes
FROM accepted_events"""

INGEST_RECEIPTS = f"""WITH {REQUESTS_CTE}
SELECT request_no, request_id, size AS queued,
       CASE WHEN mode = 'queue'
            THEN sum(size) OVER (PARTITION BY mode ORDER BY received_at, request_no) END::BIGINT AS stream_len,
       mode
FROM accepted"""
