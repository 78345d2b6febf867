"""SQL expression builders and CTEs shared by the DuckDB reference queries."""

NOW = "TIMESTAMP '2025-03-31 12:00:00'"
CURSOR = "TIMESTAMP '2025-03-30 12:00:00'"
UUID_PATTERN = (
    "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
)
DAILY_ORDER = "day DESC, count DESC, event_type, source"


def to_utc(column: str) -> str:
    """Return SQL that converts a column to a naive UTC timestamp, regardless of the connection time zone."""
    return f"make_timestamp(epoch_us({column}))"


def strip_whitespace(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    whitespace = r"[\pZ\t-\r\x1c-\x1f\x85]+"
    return f"regexp_replace(regexp_replace({expr}, '^{whitespace}', ''), '{whitespace}$', '')"


def json_object(expr: str) -> str:
    """Return SQL that parses a string as a JSON object, yielding NULL for anything else."""
    return f"CASE WHEN json_type(try_cast({expr} AS JSON)) = 'OBJECT' THEN try_cast({expr} AS JSON) END"


def json_string(document: str, path: str) -> str:
    """Return SQL that extracts the string at a JSON path, yielding NULL for other types."""
    return f"if(json_type({document}, '$.{path}') = 'VARCHAR', json_extract_string({document}, '$.{path}'), NULL)"


def json_number(document: str, path: str, sql_type: str = "DOUBLE") -> str:
    """Return SQL that extracts the number at a JSON path as `sql_type`, yielding NULL for non-numeric values."""
    return f"""CASE WHEN json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(json_extract_string({document}, '$.{path}') AS {sql_type}) END"""


def parse_iso_timestamp(expr: str) -> str:
    """Return SQL that parses an ISO-8601 string as a UTC timestamp, yielding NULL if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?"
    return rf"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001' THEN
        try_cast(left({expr}, 19) AS TIMESTAMP)
        + to_microseconds(rpad(regexp_extract({expr}, '\.(\d+)', 1), 6, '0')::BIGINT)
        - to_minutes(CASE WHEN regexp_matches({expr}, '[+-]\d\d:\d\d$')
            THEN ({expr}[-6] || '1')::INT * ({expr}[-5:-4]::INT * 60 + {expr}[-2:]::INT) ELSE 0 END)
    END"""


def nearest_rank_percentile(column: str, percentile: int) -> str:
    """Return a SQL aggregate for the given percentile (1-100) using the nearest-rank method."""
    return f"list({column} ORDER BY {column})[(count(*) * {percentile} + 99) // 100]"


EVENTS_CTE = f"""stored AS (
    SELECT id, event_type, actor_id, source, {to_utc("timestamp")} AS timestamp, attributes,
           {to_utc("ingested_at")} AS ingested_at
    FROM events_raw
), dated AS (
    SELECT *, timestamp::DATE AS day, {json_object("attributes")} AS document FROM stored
)"""

ROLLUP_CTE = f"counts AS (SELECT day, event_type, source, count, {to_utc('updated_at')} AS updated_at FROM daily_rollup)"

MESSAGES_CTE = f"""inspected AS (
    SELECT *, {parse_iso_timestamp("m.timestamp")} AS event_time,
           CASE WHEN event_type IS NULL OR actor_id IS NULL OR source IS NULL
                     OR m.timestamp IS NULL OR attributes IS NULL THEN 'missing_field'
                WHEN event_time IS NULL THEN 'bad_timestamp'
                WHEN {json_object("attributes")} IS NULL THEN 'bad_attributes' END AS flaw
    FROM stream_messages m
), decoded AS (
    SELECT message_id, event_type, actor_id, source, event_time AS timestamp, attributes, event_time::DATE AS day
    FROM inspected WHERE flaw IS NULL
)"""

_NAME_ERRORS = ", ".join(
    f"""CASE WHEN json_type(element, '$.{field}') IS NULL THEN '{field}:missing' WHEN {field} IS NULL THEN '{field}:type'
             WHEN length({field}) NOT BETWEEN 1 AND {max_length} THEN '{field}:length' END"""
    for field, max_length in (("event_type", 128), ("actor_id", 256), ("source", 64))
)

REQUESTS_CTE = f"""bodies AS (
    SELECT request_no, {to_utc("received_at")} AS received_at, experiment_mode, {json_object("body")} AS document
    FROM bulk_requests
), elements AS (
    SELECT request_no, unnest(list) AS element, (generate_subscripts(list, 1) - 1)::INT AS event_index
    FROM (SELECT request_no, json_extract(document, '$.events[*]') AS list
          FROM bodies WHERE json_type(document, '$.events') = 'ARRAY')
), fields AS (
    SELECT *, {strip_whitespace(json_string("element", "event_type"))} AS event_type,
           {strip_whitespace(json_string("element", "actor_id"))} AS actor_id,
           {strip_whitespace(json_string("element", "source"))} AS source,
           {json_string("element", "timestamp")} AS time_text,
           {json_number("element", "timestamp", "DECIMAL(27, 9)")} AS epoch_number
    FROM elements
), timed AS (
    SELECT *, floor(epoch_number * if(epoch_number > 2e10, 1000, 1000000)) AS epoch_micros,
           CASE WHEN epoch_micros BETWEEN -62135596800000000 AND 253402300799999999
                THEN make_timestamp(epoch_micros::BIGINT) ELSE {parse_iso_timestamp("time_text")} END AS event_time
    FROM fields
), checked AS (
    SELECT *, CASE WHEN json_type(element) IS DISTINCT FROM 'OBJECT' THEN 'not_object' ELSE concat_ws(',',
        {_NAME_ERRORS},
        CASE WHEN json_type(element, '$.timestamp') IS NULL THEN 'timestamp:missing'
             WHEN json_type(element, '$.timestamp') IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN 'timestamp:type'
             WHEN event_time IS NULL THEN 'timestamp:format' END,
        CASE WHEN json_type(element, '$.attributes') <> 'OBJECT' THEN 'attributes:type' END,
        CASE WHEN NOT list_has_all(['event_type', 'actor_id', 'source', 'timestamp', 'attributes'], json_keys(element))
             THEN 'unknown_field' END) END AS errors
    FROM timed
), judged AS (
    SELECT request_no, received_at, experiment_mode, size,
           CASE WHEN regexp_full_match({json_string("document", "request_id")}, '{UUID_PATTERN}')
                THEN lower(json_extract_string(document, '$.request_id')) END AS client_id,
           CASE WHEN document IS NULL THEN 'not_object'
                WHEN NOT list_has_all(['request_id', 'events'], json_keys(document)) THEN 'unknown_field'
                WHEN json_type(document, '$.request_id') IS NOT NULL AND client_id IS NULL THEN 'request_id:format'
                WHEN json_type(document, '$.events') IS NULL THEN 'events:missing'
                WHEN json_type(document, '$.events') <> 'ARRAY' THEN 'events:type'
                WHEN size IS NULL THEN 'events:empty'
                WHEN first_error IS NOT NULL THEN first_error
                WHEN size > 5000 THEN 'events:too_many' END AS reason,
           CASE WHEN reason IS NULL THEN 202 WHEN reason = 'events:too_many' THEN 413 ELSE 422 END AS status
    FROM bodies LEFT JOIN (
        SELECT request_no, count(*) AS size,
               arg_min('events[' || event_index || '] ' || errors, event_index) FILTER (errors <> '') AS first_error
        FROM checked GROUP BY ALL) USING (request_no)
), accepted AS (
    SELECT request_no, received_at, size, client_id,
           coalesce(client_id, regexp_replace(sha256(request_no || '/' || epoch_us(received_at)),
               '(.{{8}})(.{{4}})(.{{3}})(.{{3}})(.{{12}}).*', '\\1-\\2-8\\3-a\\4-\\5')) AS request_id,
           if(lower({strip_whitespace("experiment_mode")}) = 'bypass-queue', 'bypass-queue', 'queue') AS mode
    FROM judged WHERE status = 202
), accepted_events AS (
    SELECT request_no, event_index, event_type, actor_id, source, event_time,
           coalesce(json_extract(element, '$.attributes')::VARCHAR, '{{}}') AS attributes
    FROM checked SEMI JOIN accepted USING (request_no)
)"""

LOG_LINES_CTE = r"""pieces AS (
    SELECT line_id, host, regexp_extract(line,
        '(?s)^(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):\d\d:\d\d,\d{3}) ([^ ]+) ([^ ]+) — (.*)$',
        ['time', 'level', 'logger', 'message']) AS piece
    FROM (SELECT DISTINCT * FROM service_logs)
), log_lines AS (
    SELECT line_id, host, try_cast(replace(piece.time, ',', '.') AS TIMESTAMP) AS logged_at,
           piece.level AS level, piece.logger AS logger, piece.message AS message
    FROM pieces WHERE logged_at >= TIMESTAMP '0001-01-01'
)"""
