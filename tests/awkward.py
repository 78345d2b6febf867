"""Small input tables made up of edge cases. All values, including malformed ones, are synthetic test data."""

import json
import random
from datetime import date, datetime
from itertools import product

from tests.rows import (
    ABSENT,
    DAY,
    HOUR,
    MICRO,
    MINUTE,
    NOW,
    SECOND,
    event,
    message,
    make_request,
    make_client_event,
)

EVENT_TYPES = [
    *[
        "account_created",
        "workspace_created",
        "checkout_started",
        "invoice_paid",
        "screen_opened",
    ]
    * 3,
    *[
        "Screen_Opened",
        " view",
        "",
        "é",
        "e\u0301",
        "\uff5e",
        "\U0001f331",
        'a/"b",\nc',
    ],
]
ACTORS = ["svc_uptime_probe"] * 6 + [
    "ann",
    "Ann",
    "",
    "\U0001f331",
    "\uff5e",
    "bo ",
    *(f"actor_{n}" for n in range(6)),
]
SOURCES = ["browser", "browser", "Browser", "", "all", "a=b/c"]

ATTRIBUTE_VALUES = {
    "plan": ["team", "team", "free", "", " team", None, 7, ["team"]],
    "region": ["coast-2", "coast-2 ", "north", "", None, 2, {"region": "coast-2"}],
    "ab_variant": ["baseline", "short", "long", "", True],
    "event_id": ["e1", "e2", "E1", "", 0, None],
    "latency_ms": [1, 2, 2.5, 1e3, -4, 0, 12345678901234567890, "9", None, True],
    "error": [{"code": 500}, {"code": "500"}, {"code": 1.5}, [500], None, "code"],
    "tags": [[], ["a", None], [[1, 2]], "a", {}],
    'odd "key".x': [1],
    "": ["no name"],
}
RAW_ATTRIBUTES = [
    *[
        "",
        "null",
        "[]",
        '"text"',
        "7",
        "{",
        '{"plan": "team"} junk',
        '{"plan": "team"},{}',
        '{"plan": "team"}]',
    ],
    *[
        "{'plan': 'team'}",
        '[{"region": "coast-2"}]',
        r'{"\u0072egion": "coast\u002d2"}',
        ' {"Plan": "team"}\n',
    ],
]

TIMESTAMP_STRINGS = [
    *[
        "2025-03-31T10:00:00Z",
        "2025-03-30T23:59:59.9999999",
        "2025-03-30T23:30:00-02:00",
        "2024-02-29T00:00:00+05:45",
    ],
    *[
        "1969-12-31T23:59:59.5Z",
        "2099-12-31T00:00:00+23:59",
        "2025-03-01T00:00:00-19:30",
        "2025-03-30T00:00:00-00:00",
    ],
    *[
        "2025-02-29T00:00:00Z",
        "2025-03-31T24:00:00",
        "2025-03-31T23:59:60Z",
        "2025-03-31 10:00:00",
        "2025-03-31",
    ],
    *[
        "2025-03-31T10:00:00z",
        "2025-03-31T10:00:00Z\n",
        " 2025-03-31T10:00:00",
        "2025-03-31T10:00:00+0200",
    ],
    "1743300000",
    *["2025-03-31T10:00:00.", "0000-01-01T00:00:00", "2025-03-31T10:00:00+24:00"],
    *["\u0662\u0660\u0662\u0665-03-31T10:00:00", "", None],
]
UUIDS = [
    "0a1b2c3d-0000-4000-8000-00000000000a",
    "0A1B2C3D-0000-4000-8000-00000000000A",
    "ffffffff-ffff-ffff-ffff-ffffffffffff",
]

# Timestamps that at least one plan uses as a cutoff or window boundary.
TIME_BOUNDARIES = [
    *(
        NOW - offset
        for offset in (0 * HOUR, HOUR, 59 * MINUTE, -20 * MINUTE, DAY, 3 * DAY, 7 * DAY)
    ),
    *(datetime(2025, 3, day) for day in (1, 17, 24, 30, 31)),
    *(datetime(2024, 12, day) for day in (1, 23, 31)),
    *(datetime(2025, 4, 8), datetime(1970, 1, 1), datetime(2099, 12, 31)),
]
BOUNDARY_OFFSETS = [
    0 * MICRO,
    0 * MICRO,
    MICRO,
    -MICRO,
    30 * MINUTE,
    -30 * MINUTE,
    30 * MINUTE + MICRO,
    10 * MINUTE,
    14 * DAY,
]
DELAYS = [
    0 * MICRO,
    -MICRO,
    MINUTE,
    -MINUTE,
    -MINUTE - MICRO,
    HOUR,
    6 * HOUR,
    DAY,
    3 * DAY,
]


def generate_edge_case_tables(seed=7):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    messages = _generate_messages(rng)
    tables = {
        "events_raw": _generate_events(rng),
        "daily_rollup": _generate_rollup(rng),
        "bulk_requests": _generate_requests(rng),
        "stream_messages": messages,
        "consumer_groups": [
            ("batch_workers", 1, 300),
            ("Batch_workers", 0, 0),
            ("ahead", 2, 10**6),
            ("twin", 1, 300),
        ],
        "pending_entries": [
            (
                message_id,
                group,
                "reader",
                NOW - 5 * MINUTE + rng.choice([-DAY, 0 * MICRO, MICRO]),
                rng.randint(0, 4),
            )
            for message_id, group in product(
                range(-50, 900, 25), ["batch_workers", "twin", "unknown"]
            )
        ],
        "dead_letters": [
            (
                letter_id,
                NOW - rng.randint(0, 9) * HOUR,
                *rng.choice(messages)[2:],
                letter_id % 50,
                rng.choice("aA"),
            )
            for letter_id in range(90)
        ],
        "replayed_letters": [(3, None), (3, None), (3, NOW), (4, NOW), (999, NOW)],
        "service_logs": _generate_logs(rng),
    }
    return tables | {
        "trial_events": tables["events_raw"],
        "platform_logs": tables["service_logs"],
    }


def _generate_attributes(rng):
    if rng.random() < 0.15:
        return rng.choice(RAW_ATTRIBUTES)
    attributes = {
        key: rng.choice(values)
        for key, values in ATTRIBUTE_VALUES.items()
        if rng.random() < 0.5
    }
    if rng.random() < 0.04:
        attributes["device_id"] = rng.choice([*"abcdefghijkl", "", 1])
    return json.dumps(attributes)


def _generate_events(rng):
    rows = []
    for event_id in rng.sample(range(-100, 10**5), 700):
        timestamp = rng.choice(TIME_BOUNDARIES) + rng.choice(BOUNDARY_OFFSETS)
        arrival_times = [
            timestamp + rng.choice(DELAYS),
            rng.choice(TIME_BOUNDARIES[:7]) + rng.choice(BOUNDARY_OFFSETS[:4]),
        ]
        dimensions = (rng.choice(values) for values in (EVENT_TYPES, ACTORS, SOURCES))
        rows.append(
            event(
                event_id,
                timestamp,
                *dimensions,
                _generate_attributes(rng),
                rng.choice(arrival_times),
            )
        )
    for actor_index, clock_skew in enumerate([MINUTE, MINUTE + MICRO, HOUR]):
        timestamps = enumerate(
            [NOW] * 2 + [NOW + clock_skew] * 4, start=10**5 + 10 * actor_index
        )
        rows += [
            event(event_id, ts, "", f"fast_{actor_index}", "", "{}", NOW)
            for event_id, ts in timestamps
        ]
    # A multi-day session that crosses a week boundary, with shuffled event ids.
    event_ids = rng.sample(range(-(10**5), -100), 75) + rng.sample(
        range(2 * 10**5, 10**6), 75
    )
    rng.shuffle(event_ids)
    saturday = datetime(2025, 3, 22)
    rows += [
        event(event_id, saturday + 30 * MINUTE * n, "beat", "tireless")
        for n, event_id in enumerate(event_ids)
    ]
    return rows + rng.choices(rows, k=40) + rows[:1] * 30


def _generate_rollup(rng):
    days = [date(2025, 3, day) for day in range(22, 32)] + [
        date(2024, 12, 25),
        date(2025, 1, 31),
        date(1969, 12, 31),
    ]
    keys = list(
        product(days, sorted({*EVENT_TYPES, *"abcdefghi"}), sorted(set(SOURCES)))
    )
    update_times = [NOW - DAY - MINUTE, NOW - DAY - MINUTE - MICRO, NOW - 9 * DAY]
    return [
        (*key, rng.choice([0, 1, 1, 2, 10**12]), update_times[len(key[2]) % 3])
        for key in rng.sample(keys, 1200)
    ]


def _generate_messages(rng):
    field_values = ["view"] * 12 + [
        None,
        "",
        " view\u00a0",
        "x" * 64,
        "x" * 65,
        "x" * 129,
        "x" * 257,
    ]
    return [
        message(
            10 * index,
            rng.choice(TIMESTAMP_STRINGS[:8] * 4 + TIMESTAMP_STRINGS),
            *rng.choices(field_values, k=3),
            rng.choice([_generate_attributes(rng)] * 19 + [None]),
        )
        for index in range(200)
    ]


def _generate_requests(rng):
    epochs = [
        0,
        -1.5,
        1743300000.1234,
        2 * 10**10,
        2 * 10**10 + 1,
        1743300000123,
        10**15,
        -(10**11),
        1e300,
    ]
    timestamps = [*TIMESTAMP_STRINGS, *epochs, True, []]
    field_values = ["\u2003a b\u0085", "\u200b", " \t\u3000", "", "\U0001f331" * 64]
    field_values += ["x" * 65, "x" * 129, "x" * 257, None, 1, ABSENT]
    event_payloads = [
        *(make_client_event(timestamp=value) for value in [*timestamps, ABSENT]),
        *(
            make_client_event(**{field: value})
            for field in ("event_type", "actor_id", "source")
            for value in field_values
        ),
        *(
            make_client_event(attributes=value)
            for value in ({}, {"a": {"b": [1.5, None, "é"]}}, None, [], "{}", 0)
        ),
        *(
            make_client_event(Source="web"),
            {},
            {"x": 1, "attributes": 1},
            None,
            7,
            "text",
            [make_client_event()],
        ),
    ]
    valid_body = json.dumps({"events": [make_client_event()]})
    bodies = [
        *([make_client_event(), payload] for payload in event_payloads),
        *(
            {"request_id": request_id, "events": [make_client_event()] * 2}
            for request_id in [*UUIDS * 3, None, 5, "", UUIDS[0] + "\n"]
        ),
        *({"events": value} for value in ([], None, {}, "[]", make_client_event())),
        *(
            {"request_id": UUIDS[0]},
            {"events": [make_client_event()], "sdk": 1},
            {"Events": [make_client_event()]},
            {},
        ),
        *(
            None,
            "",
            "null",
            f"[{valid_body}]",
            valid_body[:-1],
            valid_body + "x",
            valid_body + "]",
            f"{valid_body},{valid_body}",
            f"\n {valid_body}\r\n",
        ),
    ]
    modes = [None, "", "bypass-queue", "\u00a0Bypass-QUEUE\n", "bypass-queue2"]
    return [
        make_request(n, body, rng.choice(modes), NOW - rng.randint(0, 3) * HOUR)
        for n, body in enumerate(bodies)
    ]


def _generate_logs(rng):
    log_messages = [
        *(
            f"Flushed batch: inserted={row_count} mode=copy duration={seconds}s rate=1 events/s"
            for row_count, seconds in product((0, 500), ("0.000", "0.013", "2.5"))
        ),
        "Flushed batch: inserted=5 mode=single-row duration=0.1s rate=50 events/s",
        "Flushed batch: inserted=5 mode=copy duration=1s rate=5 events/s",
        "Flushed batch: inserted=5 mode=copy duration=1.0s rate=5 events/s\n",
        *(
            f"request_id={request_id} queued=3 stream_len=None elapsed_ms={elapsed} first_id=N/A"
            for request_id, elapsed in product(UUIDS, ("50.0", "50.1", "2.25"))
        ),
        f"request_id=short then request_id={UUIDS[2]} and request_id={UUIDS[0]}",
        *[
            "Flush failed mode=single-row — Flush failed",
            "Dead-lettered message 5",
            "cache get error",
        ],
        *["", " two\nlines "],
    ]
    timestamps = [
        NOW - hours * HOUR - seconds * SECOND
        for hours, seconds in product((0, 1, 24, 25), (0, 1))
    ]
    prefixes = [f"{ts:%Y-%m-%d %H:%M:%S},000 INFO app — " for ts in timestamps]
    lines = [rng.choice(prefixes) + rng.choice(log_messages) for _ in range(250)]
    lines += [
        None,
        "",
        "RuntimeError: Flush failed",
        prefixes[0][:-1],
        "2025-02-30 10:00:00,000 INFO app — Flush failed",
    ]
    lines += [
        prefixes[0].replace(*replacement) + "x"
        for replacement in (("INFO", ""), ("app", "mode=single-row"), ("—", "-"))
    ]
    rows = [
        (line_id, rng.choice(["worker-1", "Worker-1", ""]), line)
        for line_id, line in enumerate(lines)
    ]
    return rows + rng.choices(rows, k=40)
