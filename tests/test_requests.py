"""Tests for bulk request validation and ingestion. All request bodies, including malformed ones, are synthetic."""

import json
import uuid
from datetime import datetime

import pytest

from tallyweir.jobs import ingest
from tallyweir.operators.requests import accepted_events, classify_requests
from tallyweir.sources.inputs import read_request_lines
from tallyweir.streaming.ingest import ingest_request_stream
from tallyweir.streaming.sources import read_parquet_stream
from tests.compare import exact_json
from tests.rows import (
    ABSENT,
    HOUR,
    NOW,
    make_dataframe,
    make_request,
    make_client_event,
    collect_sorted_tuples,
    write_parquet_file,
)

CLIENT_REQUEST_ID = "0A1B2C3D-0000-4000-8000-00000000000A"

VALIDATION_CASES = {
    "valid": ([make_client_event(attributes={"plan": "team"})], 202, None),
    "longest names": (
        [
            make_client_event(
                event_type="x" * 128,
                actor_id="\U0001f331" * 256,
                source=f" {'x' * 64} ",
            )
        ],
        202,
        None,
    ),
    "most events": ([make_client_event()] * 5000, 202, None),
    "one event too many": ([make_client_event()] * 5001, 413, "events:too_many"),
    "invalid beats too large": (
        [make_client_event()] * 5000 + [7],
        422,
        "events[5000] not_object",
    ),
    "no actor": (
        [make_client_event(actor_id=ABSENT)],
        422,
        "events[0] actor_id:missing",
    ),
    "no type": (
        [make_client_event(), make_client_event(event_type=ABSENT)],
        422,
        "events[1] event_type:missing",
    ),
    "blank type": (
        [make_client_event(event_type=" \t")],
        422,
        "events[0] event_type:length",
    ),
    "long type": (
        [make_client_event(event_type="x" * 129)],
        422,
        "events[0] event_type:length",
    ),
    "number as actor": (
        [make_client_event(actor_id=4711)],
        422,
        "events[0] actor_id:type",
    ),
    "null attributes": (
        [make_client_event(attributes=None)],
        422,
        "events[0] attributes:type",
    ),
    "several flaws": (
        [make_client_event(source=None, timestamp="soon", extra=1)],
        422,
        "events[0] source:type,timestamp:format,unknown_field",
    ),
    "no events": ([], 422, "events:empty"),
    "events not a list": ({"events": make_client_event()}, 422, "events:type"),
    "only an id": ({"request_id": CLIENT_REQUEST_ID}, 422, "events:missing"),
    "null id": (
        {"request_id": None, "events": [make_client_event()]},
        422,
        "request_id:format",
    ),
    "unknown envelope field": (
        {"events": [make_client_event()], "sdk": "1"},
        422,
        "unknown_field",
    ),
    "no body": (None, 422, "not_object"),
}


def make_requests_df(spark, *bodies):
    return make_dataframe(
        spark,
        "bulk_requests",
        [make_request(request_no, body) for request_no, body in enumerate(bodies)],
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    classified_df = classify_requests(
        make_requests_df(spark, *(body for body, _, _ in VALIDATION_CASES.values()))
    )
    return dict(
        zip(
            VALIDATION_CASES,
            collect_sorted_tuples(
                classified_df, "request_no", "status", "reason", "queued"
            ),
            strict=True,
        )
    )


@pytest.mark.parametrize("case", VALIDATION_CASES)
def test_request_validation(verdicts, case):
    body, status, reason = VALIDATION_CASES[case]
    assert verdicts[case][1:] == (status, reason, len(body) if status == 202 else 0)


def test_max_events_is_configurable(spark):
    classified_df = classify_requests(
        make_requests_df(spark, [make_client_event()] * 2, [make_client_event()] * 3),
        max_events=2,
    )
    assert collect_sorted_tuples(classified_df, "status") == [(202,), (413,)]


def test_events_are_normalised(spark):
    client_event = make_client_event(
        event_type="  Page View\n",
        source="\u00a0api",
        timestamp="2024-01-01T23:30:00-02:00",
    )
    (normalised,) = accepted_events(
        classify_requests(make_requests_df(spark, [client_event]))
    ).collect()
    assert tuple(normalised)[3:] == (
        "Page View",
        "ann",
        "api",
        datetime(2024, 1, 2, 1, 30),
        "{}",
    )


def test_attributes_preserve_numeric_precision_in_batch_and_streaming(
    spark, warehouse, tmp_path
):
    numbers = [
        "9" * 45,
        "12345678901234567.89",
        "-0.1234567890123456789012345",
        "1e400",
        "1E-400",
        "0.1",
        "-0",
    ]
    input_attributes = [
        f'{{"n": {number}, "list": [\n{number}, true, null]}}' for number in numbers
    ]
    input_attributes.append(
        r'{"text": ":1e5 \\\" ,2e5 \\", "\u0000é": 1e5, "n": 0.30000000000000004441}'
    )
    body = json.dumps({"events": [make_client_event(attributes="@")]})
    rows = [
        make_request(n, body.replace('"@"', attributes))
        for n, attributes in enumerate(input_attributes)
    ]
    write_parquet_file(tmp_path / "inbox/1.parquet", "bulk_requests", rows)
    ingest.ingest_requests(make_dataframe(spark, "bulk_requests", rows), warehouse, NOW)
    ingest_request_stream(
        read_parquet_stream(spark, str(tmp_path / "inbox"), "bulk_requests"), warehouse
    )
    for table in (warehouse.events, warehouse.messages):
        stored_attributes = [
            text
            for _, text in collect_sorted_tuples(
                table.read(), "request_no", "attributes"
            )
        ]
        assert list(map(exact_json, stored_attributes)) == list(
            map(exact_json, input_attributes)
        )


def test_epoch_timestamp_is_truncated_not_rounded(spark):
    body = json.dumps({"events": [make_client_event(timestamp="@")]}).replace(
        '"@"', "1743379199.9999999999999999"
    )
    timestamps = collect_sorted_tuples(
        accepted_events(classify_requests(make_requests_df(spark, body))), "timestamp"
    )
    assert timestamps == [(datetime(2025, 3, 30, 23, 59, 59, 999_999),)]


def test_log_preserves_arrival_order_and_receipts_record_stream_length(
    spark, warehouse
):
    rows = [
        make_request(n, [make_client_event()] * 2, received_at=NOW - n // 2 * HOUR)
        for n in range(30)
    ]
    arrival_order = [row[0] for row in sorted(rows, key=lambda row: (row[1], row[0]))]
    for num_partitions in (1, 7):
        ingest.accept_requests(
            make_dataframe(spark, "bulk_requests", rows).repartition(num_partitions),
            warehouse,
            NOW,
        )
    messages = collect_sorted_tuples(
        warehouse.messages.read(), "message_id", "request_no", "event_index"
    )
    assert [row[1:] for row in messages] == [
        (request_no, index) for request_no in arrival_order * 2 for index in (0, 1)
    ]
    receipts = collect_sorted_tuples(
        warehouse.table(ingest.RECEIPTS).read(), "stream_len", "request_no"
    )
    assert receipts == list(zip(range(2, 121, 2), arrival_order * 2, strict=True))


@pytest.mark.parametrize("failing", ["delivered_ids", "load_receipts"])
def test_retries_are_deduplicated_across_loads_after_commit_failure(
    spark, warehouse, failing_commit, failing
):
    retried_body = {
        "request_id": CLIENT_REQUEST_ID,
        "events": [make_client_event()] * 2,
    }
    other_body = {
        "request_id": CLIENT_REQUEST_ID.replace("0A1", "FFF"),
        "events": [make_client_event()],
    }
    ingest.ingest_load(make_requests_df(spark, retried_body, []), warehouse, 1)
    with failing_commit(failing):
        ingest.ingest_load(
            make_requests_df(spark, other_body, retried_body, other_body), warehouse, 2
        )
    ingest.ingest_load(
        make_requests_df(spark, other_body, retried_body, other_body), warehouse, 2
    )
    receipts = collect_sorted_tuples(
        warehouse.table(ingest.LOAD_RECEIPTS).read().drop("request_id")
    )
    assert receipts == [(1, 0, 2, 2), (2, 0, 1, 3), (2, 1, 0, 3), (2, 2, 0, 3)]
    assert (
        warehouse.messages.read().count(),
        warehouse.table(ingest.REJECTED_REQUESTS).count(),
    ) == (3, 1)


@pytest.mark.parametrize(
    "earlier",
    ['{"a": [1]}', '[7, [{"attributes": 1}], {"attributes": {"old": 1}}]', '""'],
)
def test_duplicate_events_key_uses_last_value(spark, earlier):
    body = f'{{"events": {earlier}, "events": [{json.dumps(make_client_event(attributes={"new": 1}))}]}}'
    assert collect_sorted_tuples(
        accepted_events(classify_requests(make_requests_df(spark, body))), "attributes"
    ) == [('{"new":1}',)]


def test_request_ids_are_client_supplied_or_generated_deterministically(spark):
    requests_df = make_requests_df(
        spark,
        {"request_id": CLIENT_REQUEST_ID, "events": [make_client_event()]},
        [make_client_event()],
        [make_client_event()],
    )
    ids = collect_sorted_tuples(
        classify_requests(requests_df), "request_no", "client_request_id", "request_id"
    )
    assert ids[0] == (0, CLIENT_REQUEST_ID.lower(), CLIENT_REQUEST_ID.lower())
    assert [client_request_id for _, client_request_id, _ in ids[1:]] == [None, None]
    assert (
        len(
            {str(uuid.UUID(request_id)) for _, _, request_id in ids}.intersection(
                row[2] for row in ids
            )
        )
        == 3
    )
    assert (
        collect_sorted_tuples(
            classify_requests(requests_df.repartition(3)),
            "request_no",
            "client_request_id",
            "request_id",
        )
        == ids
    )


def test_ingest_returns_row_count_and_assigns_unique_ids(spark, warehouse):
    requests_df = make_requests_df(
        spark, [make_client_event()] * 3, [], [make_client_event(timestamp=0)]
    )
    assert [ingest.ingest_requests(requests_df, warehouse, NOW) for _ in range(2)] == [
        4,
        4,
    ]
    assert warehouse.events.read().select("id").distinct().count() == 8
    assert sorted(warehouse.events.snapshot().partitions) == [
        "1970-01-01",
        "2025-03-31",
    ]
    rejected = collect_sorted_tuples(warehouse.table(ingest.REJECTED_REQUESTS).read())
    assert (rejected, warehouse.events.unused_folders()) == (
        [(1, NOW, 422, "events:empty", '{"events": []}')] * 2,
        [],
    )


def test_deduplication_keeps_first_accepted_attempt(spark, warehouse):
    def make_attempt(request_no, hours_ago, events):
        return make_request(
            request_no,
            {"request_id": CLIENT_REQUEST_ID, "events": events},
            received_at=NOW - hours_ago * HOUR,
        )

    rows = [
        make_attempt(1, 1, [make_client_event(source="retry")]),
        make_attempt(2, 2, [make_client_event(source="mended")]),
    ]
    rows.append(make_attempt(3, 3, [{}]))
    ingest.ingest_deduplicated_requests(
        make_dataframe(
            spark, "bulk_requests", [*rows, make_request(4, [make_client_event()])]
        ),
        warehouse,
        NOW,
    )
    assert collect_sorted_tuples(warehouse.events.read(), "request_no", "source") == [
        (2, "mended"),
        (4, "web"),
    ]


def test_audit_records_invalid_events_and_malformed_bodies(spark, warehouse):
    ingest.audit_events(
        make_requests_df(spark, [make_client_event(), None], "{cut", []), warehouse
    )
    assert collect_sorted_tuples(warehouse.table(ingest.INVALID_EVENTS).read()) == [
        (0, 1, "not_object", "null")
    ]
    assert collect_sorted_tuples(warehouse.table(ingest.MALFORMED_BODIES).read()) == [
        (1, "{cut")
    ]


def test_reads_requests_from_json_lines(spark, tmp_path):
    body = json.dumps({"events": [make_client_event()]})
    (tmp_path / "a.jsonl").write_text(f"{body}\n{body}\n")
    (tmp_path / "b.jsonl").write_text(f"{body}\nnot json\n")
    classified_df = classify_requests(read_request_lines(spark, str(tmp_path)))
    assert collect_sorted_tuples(classified_df, "status") == [
        (202,),
        (202,),
        (202,),
        (422,),
    ]
    assert classified_df.select("request_id").dropna().distinct().count() == 3
