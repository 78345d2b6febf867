"""Bulk request validation. Each request is accepted or rejected as a whole.

Events are validated within their array, so no shuffle is needed. Each body is fully parsed once; for
accepted requests, a second, cheaper pass extracts the attributes as JSON strings.
"""

from __future__ import annotations

from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    exists,
    format_string,
    from_json,
    get,
    isnull,
    lit,
    map_contains_key,
    map_keys,
    posexplode_outer,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    unix_micros,
    when,
    zip_with,
)

from tallyweir.functions.columns import with_expensive_column
from tallyweir.functions.json import (
    JsonValue,
    number_escape_marker,
    parse_object,
    escape_numbers,
    unescape_numbers,
)
from tallyweir.functions.text import (
    canonical_uuid,
    deterministic_uuid,
    has_valid_length,
    strip,
)
from tallyweir.functions.times import EPOCH_TYPE, truncate_epoch, from_epoch, parse_iso
from tallyweir.operators.skew import order_within_groups, with_group_aggregate
from tallyweir.schemas import EVENT_FIELDS

# Ingestion API limits: events per request, and code points per name.
MAX_EVENTS_PER_REQUEST = 5_000
MAX_NAME_LENGTHS = {"event_type": 128, "actor_id": 256, "source": 64}

# HTTP status codes and write modes returned to clients in receipts.
HTTP_ACCEPTED = 202
HTTP_PAYLOAD_TOO_LARGE = 413
HTTP_UNPROCESSABLE_ENTITY = 422
QUEUE_MODE = "queue"
BYPASS_QUEUE_MODE = "bypass-queue"

ARRIVAL_ORDER = ("received_at", "request_no")
REJECTED_REQUEST_COLUMNS = ("request_no", "received_at", "status", "reason", "body")
ENVELOPE_FIELDS = ("request_id", "events")
TOO_MANY_EVENTS = "events:too_many"


def classify_requests(
    requests: DataFrame, max_events: int = MAX_EVENTS_PER_REQUEST
) -> DataFrame:
    """Classify each request as accepted or rejected. Also supports streaming DataFrames.

    Adds `status` and, for a rejected request, the first error as `reason`. An invalid request is 422 even
    if it is also too large. An accepted request gets `queued` (its event count), `mode`,
    `client_request_id`, `request_id` (client-supplied or generated) and the normalized `events`.
    """
    if max_events < 1:
        raise ValueError("max_events must be at least 1.")
    parsed, body = parse_object(requests, "body")
    size_error = when(size("_checked") > max_events, TOO_MANY_EVENTS)
    parsed = with_expensive_column(parsed, "_envelope", body.members())
    parsed = with_expensive_column(parsed, "_checked", _validate_envelope_events())
    parsed = with_expensive_column(
        parsed, "reason", coalesce(_first_validation_error(), size_error)
    )
    parsed = with_expensive_column(
        parsed, "_shield", when(isnull("reason"), number_escape_marker(col("body")))
    )
    return parsed.select(*requests.columns, *_build_result_columns())


def accepted_events(classified: DataFrame) -> DataFrame:
    """Explode accepted requests into one row per event, in array order, with a zero-based `event_index`."""
    # Use an outer explode: for an inner one, the optimizer infers a filter that reads each body two more times.
    exploded = classified.select(
        "request_no",
        "received_at",
        posexplode_outer("events").alias("event_index", "event"),
    )
    return exploded.where("event_index IS NOT NULL").select(
        "request_no", "event_index", "received_at", "event.*"
    )


def refused_requests(classified: DataFrame) -> DataFrame:
    """Return the rejected requests with their status, reason and body."""
    return classified.where(col("status") != HTTP_ACCEPTED).select(
        *REJECTED_REQUEST_COLUMNS
    )


def receipts(classified: DataFrame, log_length: int = 0) -> DataFrame:
    """Build a receipt for each request, with `stream_len`: the message log's length after it was enqueued.

    `log_length` is the number of messages in the log before the first request. `stream_len` is null for
    requests that were rejected or bypassed the log.
    """
    is_queued = col("mode") == QUEUE_MODE
    request_metadata = classified.select(
        "request_no",
        "received_at",
        "status",
        "queued",
        "client_request_id",
        "request_id",
        "mode",
    )
    running_totals = order_within_groups(
        request_metadata, [], ARRIVAL_ORDER
    ).with_running_sum("stream_len", when(is_queued, col("queued")).otherwise(0))
    return running_totals.rows.withColumn(
        "stream_len", when(is_queued, col("stream_len") + log_length)
    )


def build_receipts_with_log_length(
    classified: DataFrame, log_length: int = 0
) -> DataFrame:
    """Build the response for each accepted request."""
    accepted = receipts(classified.where(col("status") == HTTP_ACCEPTED), log_length)
    return accepted.select("request_no", "request_id", "queued", "stream_len", "mode")


def map_retries_to_first_request(classified: DataFrame) -> DataFrame:
    """Map each accepted request to the first accepted request with the same ID. Only the first delivers events."""
    accepted = classified.where(col("status") == HTTP_ACCEPTED).select(
        "request_no", "received_at", "client_request_id", "request_id", "queued"
    )
    grouped = with_group_aggregate(
        accepted, ["request_id"], "first", F.min(struct("received_at", "request_no"))
    )
    first_request_no = col("first.request_no")
    return grouped.select(
        "request_no",
        col("client_request_id").alias("request_id"),
        first_request_no.alias("kept_request_no"),
        when(first_request_no == col("request_no"), col("queued"))
        .otherwise(0)
        .alias("queued"),
    )


def validate_submitted_events(requests: DataFrame) -> DataFrame:
    """Return one row per submitted event, accepted or not, with all its validation errors in `errors`.

    `errors` is empty for a valid event; an invalid one keeps its JSON in `text`. A body without a
    parseable events array yields one row with a null `event_index` and the body as `text`.
    """
    parsed, body = parse_object(requests, "body")
    parsed = with_expensive_column(parsed, "_envelope", body.members())
    parsed = with_expensive_column(
        parsed, "errors", _validate_envelope_events()["errors"]
    )
    errors = col("errors")
    elements = _get_json_field(col("_envelope"), "events").elements()
    invalid_payloads = zip_with(
        errors, elements, lambda codes, element: when(codes != "", to_json(element))
    )
    payloads = when(array_max(errors) != "", invalid_payloads).otherwise(array())
    validation_results = parsed.where(errors.isNull() | (size(errors) > 0)).select(
        "request_no",
        when(errors.isNull(), col("body")).alias("unreadable"),
        arrays_zip(errors, payloads.alias("text")).alias("events"),
    )
    return validation_results.select(
        "request_no",
        "unreadable",
        posexplode_outer("events").alias("event_index", "event"),
    ).select(
        "request_no",
        "event_index",
        "event.errors",
        coalesce("unreadable", "event.text").alias("text"),
    )


def extract_client_request_ids(requests: DataFrame) -> DataFrame:
    """Return the requests whose body contains a well-formed `request_id`, even if the rest is invalid."""
    parsed, body = parse_object(requests, "body")
    request_ids = parsed.select(
        "request_no",
        "received_at",
        canonical_uuid(body["request_id"].string()).alias("request_id"),
    )
    return request_ids.where(col("request_id").isNotNull())


# The next three expressions are large and constant, so cache them instead of rebuilding them for every batch.
@cache
def _validate_envelope_events() -> Column:
    """Return the events in `_envelope` with their typed fields and `errors`, or null if there is no events array."""
    elements = _get_json_field(col("_envelope"), "events").read_as(
        "array<map<string,variant>>"
    )
    return reduce(
        transform, (_parse_event, _resolve_timestamp, _validate_event), elements
    )


@cache
def _first_validation_error() -> Column:
    """Return a request's first validation error, or null if it is valid. Requires `_envelope` and `_checked`."""
    envelope = col("_envelope")
    errors = col("_checked.errors")
    client_request_id = _get_json_field(envelope, "request_id")
    indexed_errors = transform(
        errors,
        lambda codes, i: when(codes != "", format_string("events[%d] %s", i, codes)),
    )
    return (
        when(envelope.isNull(), "not_object")
        .when(_has_unknown_key(envelope, ENVELOPE_FIELDS), "unknown_field")
        .when(
            client_request_id.is_present()
            & canonical_uuid(client_request_id.string()).isNull(),
            "request_id:format",
        )
        .when(~map_contains_key(envelope, "events"), "events:missing")
        .when(errors.isNull(), "events:type")
        .when(size(errors) == 0, "events:empty")
        .when(array_max(errors) != "", get(array_compact(indexed_errors), 0))
    )


@cache
def _build_result_columns() -> tuple[Column, ...]:
    """Build the columns added by `classify_requests` from `_envelope`, `_checked` and `reason`."""
    reason = col("reason")
    is_accepted = reason.isNull()
    client_request_id = when(
        is_accepted,
        canonical_uuid(_get_json_field(col("_envelope"), "request_id").string()),
    )
    generated_id = deterministic_uuid("request_no", unix_micros("received_at"))
    mode = when(
        strip("experiment_mode").rlike(rf"(?i)\A{BYPASS_QUEUE_MODE}\z"),
        BYPASS_QUEUE_MODE,
    ).otherwise(QUEUE_MODE)
    # Extracting attributes from the body is faster than serializing variants, and preserves numbers of any length.
    raw_envelope = from_json(
        escape_numbers(col("body"), col("_shield")),
        "events ARRAY<STRUCT<attributes: STRING>>",
    )
    return (
        when(is_accepted, HTTP_ACCEPTED)
        .when(reason == TOO_MANY_EVENTS, HTTP_PAYLOAD_TOO_LARGE)
        .otherwise(HTTP_UNPROCESSABLE_ENTITY)
        .alias("status"),
        reason,
        when(is_accepted, size("_checked")).otherwise(0).cast("long").alias("queued"),
        client_request_id.alias("client_request_id"),
        when(is_accepted, coalesce(client_request_id, generated_id)).alias(
            "request_id"
        ),
        when(is_accepted, mode).alias("mode"),
        when(
            is_accepted, zip_with("_checked", raw_envelope["events"], _normalize_event)
        ).alias("events"),
    )


def _parse_event(members: Column) -> Column:
    """Extract typed fields from an event's `members` map, which is null if the element is not a JSON object."""
    return struct(
        members.alias("members"),
        *(
            strip(_get_json_field(members, name).string()).alias(name)
            for name in MAX_NAME_LENGTHS
        ),
        _get_json_field(members, "timestamp").read_as("string").alias("time_text"),
    )


def _resolve_timestamp(event: Column) -> Column:
    epoch = truncate_epoch(
        _get_json_field(event["members"], "timestamp").number(EPOCH_TYPE),
        event["time_text"],
    )
    return event.withField(
        "timestamp", coalesce(parse_iso(event["time_text"]), from_epoch(epoch))
    )


def _validate_event(event: Column) -> Column:
    members = event["members"]
    timestamp = _get_json_field(members, "timestamp")
    attributes = _get_json_field(members, "attributes")
    error_codes = [
        when(has_valid_length(event[name], max_length), None)
        .when(event[name].isNotNull(), f"{name}:length")
        .when(map_contains_key(members, name), f"{name}:type")
        .otherwise(f"{name}:missing")
        for name, max_length in MAX_NAME_LENGTHS.items()
    ]
    error_codes += [
        when(event["timestamp"].isNotNull(), None)
        .when(timestamp.json_type().isin("string", "number"), "timestamp:format")
        .when(timestamp.is_present(), "timestamp:type")
        .otherwise("timestamp:missing"),
        when(~attributes.is_object() & attributes.is_present(), "attributes:type"),
        when(_has_unknown_key(members, EVENT_FIELDS), "unknown_field"),
    ]
    errors = when(members.isNull(), "not_object").otherwise(
        concat_ws(",", *error_codes)
    )
    return struct(*_typed_fields(event), errors.alias("errors"))


def _normalize_event(event: Column, as_sent: Column) -> Column:
    attributes = unescape_numbers(as_sent["attributes"], col("_shield"))
    return struct(
        *_typed_fields(event), coalesce(attributes, lit("{}")).alias("attributes")
    )


def _typed_fields(event: Column) -> list[Column]:
    return [event[name].alias(name) for name in (*MAX_NAME_LENGTHS, "timestamp")]


def _get_json_field(members: Column, key: str) -> JsonValue:
    return JsonValue(try_element_at(members, lit(key)))


def _has_unknown_key(members: Column, allowed_keys: tuple[str, ...]) -> Column:
    return exists(map_keys(members), lambda key: ~key.isin(*allowed_keys))
