"""DuckDB reference queries for the message plans. Serial ids are omitted."""

from tallyweir.plans.shared_sql import (
    EVENTS_CTE,
    MESSAGES_CTE,
    NOW,
    parse_iso_timestamp,
    json_object,
    strip_whitespace,
    to_utc,
)

ENCODE_MESSAGES = f"""WITH {EVENTS_CTE}
SELECT id, event_type, actor_id, source,
       strftime(timestamp, '%Y-%m-%dT%H:%M:%S')
           || if(epoch_us(timestamp) % 1000000 = 0, '', strftime(timestamp, '.%f')) || '+00:00' AS timestamp,
       attributes
FROM stored"""

DECODE_MESSAGES = f"WITH {MESSAGES_CTE} SELECT * EXCLUDE (day) FROM decoded"

APPEND_EVENTS = f"WITH {MESSAGES_CTE} SELECT * EXCLUDE (day), {NOW} AS ingested_at, day FROM decoded"

QUARANTINE_BAD_MESSAGES = f"""WITH {MESSAGES_CTE}
SELECT message_id AS _original_id, flaw AS _reason, event_type, actor_id, source, timestamp, attributes
FROM inspected WHERE flaw IS NOT NULL"""

RECOVER_PENDING_MESSAGES = f"""
SELECT p.message_id,
       CASE WHEN m.message_id IS NULL THEN 'gone'
            WHEN {to_utc("last_delivered_at")} > {NOW} - INTERVAL 5 MINUTE THEN 'wait'
            WHEN times_delivered >= 3 THEN 'dead' ELSE 'claim' END AS action,
       CASE action WHEN 'wait' THEN consumer WHEN 'claim' THEN 'worker-1' END AS owner,
       CASE action WHEN 'dead' THEN 'exceeded 3 delivery attempts' END AS reason,
       event_type, actor_id, source, timestamp, attributes
FROM pending_entries p LEFT JOIN stream_messages m ON p.message_id = m.message_id
WHERE group_name = 'batch_workers'"""

REPLAY_DEAD_LETTERS = f"""WITH latest AS (
    SELECT _original_id AS original_id, dead_id, {strip_whitespace("l.event_type")} AS event_type,
           {strip_whitespace("l.actor_id")} AS actor_id, {strip_whitespace("l.source")} AS source,
           {parse_iso_timestamp("l.timestamp")} AS event_time, attributes
    FROM dead_letters l QUALIFY dead_id = max(dead_id) OVER (PARTITION BY _original_id)
), outcomes AS (
    SELECT original_id, dead_id,
           CASE WHEN original_id IN (SELECT original_id FROM replayed_letters) THEN 'skipped'
                WHEN length(event_type) BETWEEN 1 AND 128 AND length(actor_id) BETWEEN 1 AND 256
                     AND length(source) BETWEEN 1 AND 64 AND event_time IS NOT NULL
                     AND {json_object("attributes")} IS NOT NULL THEN 'replayed'
                ELSE 'still_dead' END AS outcome
    FROM latest
)
SELECT o.*, event_type, actor_id, source, event_time, attributes
FROM outcomes o LEFT JOIN latest l ON o.dead_id = l.dead_id AND outcome = 'replayed'"""
