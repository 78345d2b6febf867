"""Fuzz request validation against a plain Python reference, using randomly mutated synthetic bodies."""

import json
import random
import re
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from math import floor

from tallyweir.operators.requests import (
    MAX_NAME_LENGTHS,
    accepted_events,
    classify_requests,
)
from tests.rows import (
    make_dataframe,
    make_request,
    make_client_event,
    collect_sorted_tuples,
)

VALID_BODY = {
    "request_id": "0a1b2c3d-0000-4000-8000-00000000000a",
    "events": [
        make_client_event(
            source=" é ",
            timestamp="2024-02-29T23:59:59.1234567-08:30",
            attributes={"a": [1.5, {"b": None}]},
        ),
        make_client_event(event_type="x", timestamp=17433000001.25),
    ],
}
FUZZ_TOKENS = [
    *"{}[]\",:\\ \t\n\x0c\x00/'-+.0129eETZ",
    "",
    "",
    "null",
    "true",
    "\\u0061",
    '"a":1,',
    '"source":7,',
    "NaN",
]
FUZZ_TOKENS += ['"events":1,', '"attributes":{},', ',"attributes":{"z":0}']


def parse_request_events(body):
    """Yield the normalised events in a request body. Raise if the body is invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    document = json.loads(body, parse_constant=reject_constant, parse_float=Decimal)
    assert document.keys() <= {"request_id", "events"}
    if "request_id" in document:
        assert re.fullmatch(
            r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", document["request_id"]
        )
    assert isinstance(document["events"], list)
    for index, event in enumerate(document["events"]):
        assert event.keys() - {"attributes"} == {*MAX_NAME_LENGTHS, "timestamp"}
        assert all(
            1 <= len(event[name].strip()) <= max_length
            for name, max_length in MAX_NAME_LENGTHS.items()
        )
        attributes = json.loads(body)["events"][index].get("attributes", {})
        assert isinstance(attributes, dict)
        yield index, *(
            event[name].strip() for name in MAX_NAME_LENGTHS
        ), parse_timestamp(event["timestamp"]), attributes


def parse_timestamp(value):
    if isinstance(value, str):
        assert re.fullmatch(
            r"\d{4}-\d\d-\d\dT(?!24)\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?", value
        )
        return datetime.fromisoformat(value).astimezone(UTC).replace(tzinfo=None)
    assert type(value) in (int, Decimal)
    return datetime(1970, 1, 1) + timedelta(
        microseconds=floor(value * (1_000 if value > 2 * 10**10 else 1_000_000))
    )


def test_validation_of_fuzzed_bodies_matches_python_reference(spark):
    rng, requests, expected = random.Random(6), [], []
    for request_no in range(20_000):
        body = json.dumps(VALID_BODY, ensure_ascii=False)
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(body))
            body = (
                body[:position]
                + rng.choice(FUZZ_TOKENS)
                + body[position + rng.randint(0, 1) :]
            )
        requests.append(make_request(request_no, body))
        try:
            expected += [(request_no, *event) for event in parse_request_events(body)]
        except (AssertionError, ArithmeticError, AttributeError, KeyError, ValueError):
            continue
    accepted_df = accepted_events(
        classify_requests(
            make_dataframe(spark, "bulk_requests", requests).repartition(8)
        )
    ).drop("received_at")
    assert 2_000 < len(expected) < 38_000
    assert [
        (*row[:-1], json.loads(row[-1])) for row in collect_sorted_tuples(accepted_df)
    ] == expected
