"""Explicit schemas for the input tables. Schemas are never inferred from files."""

EVENT_FIELDS = ("event_type", "actor_id", "source", "timestamp", "attributes")
EVENT_COLUMNS = ("id", *EVENT_FIELDS, "ingested_at")
ROLLUP_KEY = ("day", "event_type", "source")
ROLLUP_COLUMNS = (*ROLLUP_KEY, "count", "updated_at")

MESSAGE_FIELDS_DDL = "event_type STRING, actor_id STRING, source STRING, timestamp STRING, attributes STRING"

EVENTS_SCHEMA = (
    "id BIGINT, event_type STRING, actor_id STRING, source STRING, timestamp TIMESTAMP, "
    "attributes STRING, ingested_at TIMESTAMP"
)
ROLLUP_SCHEMA = (
    "day DATE, event_type STRING, source STRING, count BIGINT, updated_at TIMESTAMP"
)
REQUESTS_SCHEMA = (
    "request_no BIGINT, received_at TIMESTAMP, experiment_mode STRING, body STRING"
)
MESSAGES_SCHEMA = f"message_id BIGINT, enqueued_at TIMESTAMP, {MESSAGE_FIELDS_DDL}"
CONSUMER_GROUPS_SCHEMA = "group_name STRING, consumers BIGINT, last_delivered_id BIGINT"
PENDING_ENTRIES_SCHEMA = "message_id BIGINT, group_name STRING, consumer STRING, last_delivered_at TIMESTAMP, times_delivered BIGINT"
DEAD_LETTERS_SCHEMA = f"dead_id BIGINT, dead_at TIMESTAMP, {MESSAGE_FIELDS_DDL}, _original_id BIGINT, _reason STRING"
REPLAYED_LETTERS_SCHEMA = "original_id BIGINT, replayed_at TIMESTAMP"
SERVICE_LOGS_SCHEMA = "line_id BIGINT, host STRING, line STRING"

INPUT_TABLE_SCHEMAS = {
    "events_raw": EVENTS_SCHEMA,
    "daily_rollup": ROLLUP_SCHEMA,
    "bulk_requests": REQUESTS_SCHEMA,
    "stream_messages": MESSAGES_SCHEMA,
    "consumer_groups": CONSUMER_GROUPS_SCHEMA,
    "pending_entries": PENDING_ENTRIES_SCHEMA,
    "dead_letters": DEAD_LETTERS_SCHEMA,
    "replayed_letters": REPLAYED_LETTERS_SCHEMA,
    "service_logs": SERVICE_LOGS_SCHEMA,
    "trial_events": EVENTS_SCHEMA,
    "platform_logs": SERVICE_LOGS_SCHEMA,
}
