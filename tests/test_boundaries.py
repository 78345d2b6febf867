"""Boundary tests for each report, with hand-computed expected results. The log lines are synthetic."""

from datetime import date, datetime

import pytest

from tallyweir.plans import behaviour, monitoring
from tests.rows import (
    DAY,
    HOUR,
    MICRO,
    NOW,
    SECOND,
    event,
    message,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda plan, **tables: collect_sorted_tuples(
        plan(spark, write_tables(tmp_path, **tables))
    )


def log_lines(entries):
    return [
        (n, host, f"{ts:%Y-%m-%d %H:%M:%S},000 INFO app — {text}")
        for n, (host, ts, text) in enumerate(entries)
    ]


def test_funnel_enforces_336_hour_window_and_step_order(run):
    steps = ["account_created", "workspace_created", "checkout_started", "invoice_paid"]
    offsets = {
        "in_time": [0 * HOUR, 0 * HOUR, HOUR, 336 * HOUR],
        "too_late": [0 * HOUR, HOUR, HOUR, 336 * HOUR + MICRO],
        "wrong_order": [0 * HOUR, HOUR, HOUR - MICRO, 2 * HOUR],
    }
    visits = [
        (actor, step, offset)
        for actor in offsets
        for step, offset in zip(steps, offsets[actor], strict=True)
    ]
    rows = [
        event(n, NOW + offset, step, actor, source=actor)
        for n, (actor, step, offset) in enumerate(visits)
    ]
    expected = [
        ("in_time", 1, 1, 1, 1),
        ("too_late", 1, 1, 1, 0),
        ("wrong_order", 1, 1, 0, 0),
    ]
    assert run(behaviour.signup_funnel, events_raw=rows) == expected


def test_cohort_weeks_start_at_midnight_on_monday(run):
    monday = datetime(2025, 3, 17)
    offsets = {
        "ann": [-MICRO, 14 * DAY - MICRO],
        "bob": [-MICRO, 14 * DAY],
        "cy": [7 * DAY, -84 * DAY - MICRO],
    }
    rows = [
        event(0, monday + offset, actor_id=actor)
        for actor in offsets
        for offset in offsets[actor]
    ]
    assert run(behaviour.cohort_retention, events_raw=rows) == [
        (date(2025, 3, 10), 0, 2, 2, 1.0),
        (date(2025, 3, 10), 1, 2, 0, 0.0),
        (date(2025, 3, 10), 2, 2, 1, 0.5),
        (date(2025, 3, 24), 0, 1, 1, 1.0),
    ]


def test_active_actor_windows_span_exactly_7_and_28_days(run):
    start = datetime(2024, 12, 23)
    days = run(
        behaviour.active_actors,
        events_raw=[event(1, start), event(2, start - MICRO, actor_id="earlier")],
    )
    expected = {
        0: (1, 2, 2, 1),
        5: (0, 2, 2, 0),
        6: (0, 1, 2, 0),
        7: (0, 0, 2, 0),
        27: (0, 0, 1, 0),
        28: (0, 0, 0, 0),
    }
    assert (
        len(days) == 99 and {index: days[index][1:] for index in expected} == expected
    )


def test_reverting_plan_creates_new_version_even_at_same_timestamp(run):
    plans = [
        (1, 0, "free"),
        (1, 0, "free"),
        (2, 1, ""),
        (3, 2, "free"),
        (4, 3, "team"),
        (5, 3, "free"),
        (6, 4, 7),
    ]
    rows = [
        event(event_id, NOW + hours * HOUR, attributes={"plan": plan})
        for event_id, hours, plan in plans
    ]
    changed_at = NOW + 3 * HOUR
    assert run(behaviour.plan_history, events_raw=rows) == [
        ("ann", 1, "free", NOW, changed_at, 2),
        ("ann", 2, "team", changed_at, changed_at, 1),
        ("ann", 3, "free", changed_at, None, 1),
    ]


def test_conversion_counts_payments_at_or_after_first_exposure(run):
    exposures = [
        ("ann", "baseline"),
        ("bob", "baseline"),
        ("cy", "bold"),
        ("cy", "baseline"),
    ]
    rows = [
        event(n, actor_id=actor, attributes={"ab_variant": variant})
        for n, (actor, variant) in enumerate(exposures)
    ]
    payments = [("ann", NOW), ("bob", NOW - MICRO), ("cy", NOW + DAY)]
    rows += [
        event(10 + n, ts, "invoice_paid", actor)
        for n, (actor, ts) in enumerate(payments)
    ]
    expected = [("baseline", 2, 1, 0, 0.5, 1.0), ("bold", 1, 1, 1, 1.0, 2.0)]
    assert run(behaviour.variant_conversion, events_raw=rows) == expected


def test_volume_at_exactly_twice_or_half_baseline_is_not_anomalous(run):
    last_day, weeks = datetime(2025, 3, 30), 13
    volumes = {
        "twice": (10, 20),
        "spike": (10, 21),
        "half": (10, 5),
        "drop": (10, 4),
        "by_4": (1, 5),
        "by_5": (1, 6),
    }
    rows = [
        event(0, last_day - weeks_ago * 7 * DAY, event_type)
        for event_type, (baseline, latest) in volumes.items()
        for weeks_ago, volume in enumerate([latest] + [baseline] * weeks)
        for _ in range(volume)
    ]
    assert run(behaviour.volume_anomalies, events_raw=rows) == [
        ("by_5", last_day.date(), 6, 1.0, "spike"),
        ("drop", last_day.date(), 4, 10.0, "drop"),
        ("spike", last_day.date(), 21, 10.0, "spike"),
    ]


def test_flush_rate_at_exactly_half_of_24_hour_baseline_does_not_alert(run):
    flushes = [
        ("half", 24, 100),
        ("half", 0, 50),
        ("less", 1, 100),
        ("less", 0, 49),
        ("old", 25, 100),
        ("old", 0, 1),
    ]
    template = "Flushed batch: inserted={} mode=copy duration=1.0s rate=1 events/s"
    logs = log_lines(
        (host, NOW - hours * HOUR, template.format(row_count))
        for host, hours, row_count in flushes
    )
    latest = [
        (row[0], *row[2:])
        for row in run(monitoring.flush_rate_alerts, service_logs=logs)
        if row[1] == NOW
    ]
    assert latest == [
        ("half", 1, 50, 50, 100, False),
        ("less", 1, 49, 49, 100, True),
        ("old", 1, 1, 1, None, False),
    ]


def test_p99_latency_of_exactly_50_ms_does_not_alert(run):
    template = "request_id=a queued=2 stream_len=1 elapsed_ms={:.1f} first_id=1"
    latencies = {
        NOW: [*(n / 2 for n in range(1, 99)), 50, 900],
        NOW + HOUR: [1] * 98 + [50.1, 900],
    }
    logs = log_lines(
        ("api", hour, template.format(value))
        for hour in latencies
        for value in latencies[hour]
    )
    expected = [
        (NOW, 100, 200, 25, 47.5, 50, False),
        (NOW + HOUR, 100, 200, 1, 1, 50.1, True),
    ]
    assert run(monitoring.api_latency_alerts, service_logs=logs) == expected


@pytest.mark.parametrize("beyond", [0, 1])
def test_health_checks_alert_only_above_thresholds(run, beyond):
    checks = run(
        monitoring.health_alerts,
        stream_messages=[message(n) for n in range(10_001)],
        consumer_groups=[("slow", 1, -beyond), ("fast", 1, 9_000)],
        dead_letters=[(1, *message(1)[1:], 1, "made up")] * beyond,
        events_raw=[event(1, datetime(2025, 4, 8) - (1 - beyond) * MICRO)],
        daily_rollup=[
            (NOW.date(), "view", "web", 1, NOW - 300 * SECOND - beyond * MICRO)
        ],
    )
    limits = {
        "consumer_lag": 10_000,
        "dead_letters": 0,
        "default_partition": 0,
        "rollup_age_seconds": 300,
    }
    expected = [
        (name, limit + beyond, limit, bool(beyond)) for name, limit in limits.items()
    ]
    assert checks == [*expected, ("stream_length", 10_001, 500_000, False)]
