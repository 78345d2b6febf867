"""Test models against brute-force results, held-out outcomes and injected patterns. The log lines are synthetic."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest

from tallyweir import Warehouse, read_input
from tallyweir.models import segments
from tallyweir.models.churn import predict_churn
from tallyweir.models.conversion import conversion_probability
from tallyweir.models.forecast import forecast_daily_volume, forecast_errors
from tallyweir.models.outliers import detect_outlier_actors
from tallyweir.models.segments import segment_actors
from tallyweir.models.templates import mine_log_templates
from tallyweir.plans import estimates
from tests.awkward import generate_edge_case_tables
from tests.rows import (
    DAY,
    HOUR,
    MINUTE,
    NOW,
    SECOND,
    event,
    make_dataframe,
    collect_sorted_tuples,
    write_tables,
)

FIRST_DAY = date(2024, 12, 23)
CUTOFF = date(2025, 3, 17)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def events(request, spark, data_root):
    return read_input(spark, str(data_root / request.param), "events_raw")


def area_under_curve(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2


def test_conversion_probabilities_satisfy_markov_chain_equations(spark):
    rows = generate_edge_case_tables()["events_raw"]
    actual = {
        event_type: rest
        for event_type, *rest in conversion_probability(
            make_dataframe(spark, "events_raw", rows)
        ).collect()
    }
    steps = sorted(
        {
            (actor, ts, event_id, event_type)
            for event_id, event_type, actor, _, ts, _, _ in rows
        }
    )
    next_probabilities = defaultdict(list)
    for step, next_step in zip(steps, [*steps[1:], None], strict=True):
        same_session = (
            next_step
            and next_step[0] == step[0]
            and next_step[1] - step[1] <= 30 * MINUTE
        )
        next_probabilities[step[3]].append(
            actual[next_step[3]][1] if same_session else 0
        )
    assert actual.keys() == next_probabilities.keys()
    for event_type, probabilities in next_probabilities.items():
        assert actual[event_type] == [
            len(probabilities),
            (
                1
                if event_type == "invoice_paid"
                else pytest.approx(np.mean(probabilities))
            ),
        ]
    assert actual["beat"][1] == 0


@pytest.mark.parametrize("types_per_task", [1_000, 2, 0])
def test_conversion_matches_known_solution_for_any_task_size(spark, types_per_task):
    sessions = [
        ["a", "a", "b", "paid"],
        ["b"],
        ["a", "dead", "dead"],
        ["paid", "c"],
        *[["c"]] * 98,
        ["c", "b", "c"],
    ]
    rows = [
        event(10 * n + m, NOW + n * DAY, event_type)
        for n, session in enumerate(sessions)
        for m, event_type in enumerate(session)
    ]
    actual = collect_sorted_tuples(
        conversion_probability(
            make_dataframe(spark, "events_raw", rows), "paid", types_per_task
        ).drop("events")
    )
    probability_b = 101 / 302
    expected = {
        "a": probability_b / 2,
        "b": probability_b,
        "c": probability_b / 101,
        "dead": 0,
        "paid": 1,
    }
    assert dict(actual) == pytest.approx(expected, abs=1e-11)


def test_conversion_solves_rare_types_despite_nearly_absorbing_cycle(spark):
    event_types = ["rare", *["ping", "pong"] * 5_000, "other", "paid"]
    events_df = make_dataframe(
        spark,
        "events_raw",
        [
            event(n, NOW + n * SECOND, event_type)
            for n, event_type in enumerate(event_types)
        ],
    )
    actual = conversion_probability(events_df, "paid", types_per_task=2).collect()
    assert [row.probability for row in actual] == pytest.approx([1] * 5, abs=1e-9)


def test_distributed_and_single_task_solvers_agree_on_long_cycle_of_rare_types(spark):
    event_types = [f"step_{n}" for n in range(30)] * 3
    rows = [
        event(n, NOW + n * SECOND, event_type)
        for n, event_type in enumerate([*event_types, "paid"])
    ]
    events_df = make_dataframe(
        spark, "events_raw", [*rows, event(-1, NOW - DAY, "step_29")]
    )
    for types_per_task in (3, 1_000):
        actual = dict(
            collect_sorted_tuples(
                conversion_probability(events_df, "paid", types_per_task),
                "event_type",
                "probability",
            )
        )
        assert actual == pytest.approx(
            dict.fromkeys(event_types, 0.5) | {"paid": 1}, abs=1e-12
        )


def test_forecast_reports_actuals_baseline_and_errors_with_spike(spark, tmp_path):
    volumes = [10] * 6 + [0] + [10] * 5 + [310, 0] + [12, 10, 10, 10, 10, 7, 0]
    rows = [
        event(0, datetime(2024, 12, 23) + day * DAY)
        for day, volume in enumerate(volumes)
        for _ in range(volume)
    ]
    input_dir = write_tables(tmp_path / "in", events_raw=rows)
    warehouse = Warehouse(spark, tmp_path / "out")
    forecasts = collect_sorted_tuples(
        estimates.forecast_daily_volume(
            spark, input_dir, warehouse.path, training_weeks=2
        )
    )
    assert [row[3:] for row in forecasts] == [(actual, 30.0) for actual in volumes[14:]]
    total_abs_error = sum(
        abs(row[2] - actual)
        for row, actual in zip(forecasts, volumes[14:], strict=True)
    )
    assert collect_sorted_tuples(warehouse.table(estimates.FORECAST_ERRORS).read()) == [
        (59, pytest.approx(total_abs_error), 151.0)
    ]


def test_forecast_beats_mean_baseline_without_data_leakage(events):
    forecasts_df = forecast_daily_volume(events, FIRST_DAY, 13)
    errors = forecast_errors(forecasts_df).first()
    assert errors.forecast_error < 0.8 * errors.baseline_error
    train_only_forecasts_df = forecast_daily_volume(
        events.where("timestamp < '2025-03-24'"), FIRST_DAY, 13
    )
    assert [
        row[2] for row in collect_sorted_tuples(train_only_forecasts_df)
    ] == pytest.approx([row[2] for row in collect_sorted_tuples(forecasts_df)])


def test_forecast_learns_weekly_seasonality_and_ignores_spike(spark):
    start = datetime(2024, 12, 23)
    pattern = [20, 20, 20, 20, 20, 5, 0]
    volumes = pattern * 4
    volumes[23] = 200
    rows = [
        event(0, start + day * DAY)
        for day, volume in enumerate(volumes)
        for _ in range(volume)
    ]
    rows.append(event(1, start + 29 * DAY, source="too_new"))
    forecasts = collect_sorted_tuples(
        forecast_daily_volume(make_dataframe(spark, "events_raw", rows), FIRST_DAY, 4),
        "day",
        "forecast",
    )
    assert [volume for _, volume in forecasts] == pytest.approx(pattern)


def test_forecast_is_robust_to_single_source_spike(spark):
    start = datetime(2024, 12, 23)
    rows = [
        event(0, start + day * DAY, source=source)
        for day in range(91)
        for source in "ab" * 10
    ]
    rows += [event(0, start + 89 * DAY, source="a")] * 2_000
    forecasts = collect_sorted_tuples(
        forecast_daily_volume(make_dataframe(spark, "events_raw", rows), FIRST_DAY, 13),
        "forecast",
    )
    assert [volume for (volume,) in forecasts] == pytest.approx([10] * 14, rel=0.15)


def test_churn_model_beats_recency_baseline_without_data_leakage(events):
    predictions = collect_sorted_tuples(predict_churn(events, CUTOFF))
    _, last_seen, churned, risk = zip(*predictions, strict=True)
    assert 0 <= min(risk) <= max(risk) <= 1
    assert area_under_curve(risk, churned) > area_under_curve(
        [-ts.timestamp() for ts in last_seen], churned
    )
    train_only_predictions = collect_sorted_tuples(
        predict_churn(events.where("timestamp < '2025-03-17'"), CUTOFF)
    )
    assert [row[3] for row in train_only_predictions] == pytest.approx(risk, abs=1e-6)


def test_churn_model_learns_from_small_training_set(spark):
    # Recently active actors churn in this data, so a fixed inactivity rule would misclassify them.
    days = {"left": [-15], "stayed": [-20, -6], "recent": [-1]}
    rows = [
        event(0, datetime(2025, 3, 17) + day * DAY, actor_id=actor)
        for actor in days
        for day in days[actor]
    ]
    risk = dict(
        collect_sorted_tuples(
            predict_churn(make_dataframe(spark, "events_raw", rows), CUTOFF),
            "actor_id",
            "risk",
        )
    )
    assert risk["recent"] > 0.5 > risk["stayed"]


def test_churn_labels_at_window_boundaries(spark):
    cutoff = datetime(2025, 3, 17)
    offsets_by_actor = {
        "too_long_ago": [-28 * DAY - SECOND],
        "just_in": [-28 * DAY, 14 * DAY],
        "back_in_time": [-SECOND, 14 * DAY - SECOND],
        "newcomer": [0 * DAY],
    }
    rows = [
        event(0, cutoff + offset, actor_id=actor)
        for actor, offsets in offsets_by_actor.items()
        for offset in offsets
    ]
    actual = collect_sorted_tuples(
        predict_churn(make_dataframe(spark, "events_raw", rows), CUTOFF),
        "actor_id",
        "last_seen",
        "churned",
    )
    assert actual == [
        ("back_in_time", cutoff - SECOND, False),
        ("just_in", cutoff - 28 * DAY, True),
    ]


def test_actors_are_assigned_to_nearest_centroid(events):
    segmentation = segment_actors(events)
    actors = segmentation.actors.toPandas().set_index("actor_id").sort_index()
    counts = events.groupBy("actor_id", "event_type").count().toPandas()
    counts = counts.pivot(
        index="actor_id", columns="event_type", values="count"
    ).fillna(0)
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(actors["segment"]).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert actors["events"].to_dict() == counts.sum(axis=1).to_dict()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert actors["distance"].to_numpy() == pytest.approx(
        distances[np.arange(len(actors)), actors["segment"] - 1]
    )
    assert (distances.argmin(axis=1) + 1 == actors["segment"]).mean() >= 0.99
    assert all(
        row.share == pytest.approx(centroids.at[row.segment, row.event_type])
        for row in segmentation.centres.collect()
    )


@pytest.mark.parametrize("different_profiles", [1, 3, 5])
def test_segment_count_matches_distinct_profile_count(spark, different_profiles):
    percentages = [0] * 50 + [1, 2, 3, 100][: different_profiles - 1]
    rows = [
        event(0, NOW, str(n < percentage), str(actor))
        for actor, percentage in enumerate(percentages)
        for n in range(100)
    ]
    assignments = collect_sorted_tuples(
        segment_actors(make_dataframe(spark, "events_raw", rows)).actors,
        "segment",
        "distance",
    )
    assert {segment for segment, _ in assignments} == set(
        range(1, different_profiles + 1)
    )
    assert max(distance for _, distance in assignments) < 1e-9


def test_segment_invariants_hold_with_more_event_types_than_dimensions(
    spark, monkeypatch
):
    rng = random.Random(2)
    rows = [
        event(0, NOW, rng.choice("abcd" + "abcd"[n % 4] * 3), str(n))
        for n in range(40)
        for _ in range(20)
    ]
    monkeypatch.setattr(segments, "MAX_DIMENSIONS", 2)
    assignments = (
        segment_actors(make_dataframe(spark, "events_raw", rows), segments=4)
        .actors.toPandas()
        .set_index("actor_id")
    )
    counts = Counter((row[2], row[1]) for row in rows)
    profiles = np.array(
        [
            [counts[actor, event_type] / 20 for event_type in "abcd"]
            for actor in assignments.index
        ]
    )
    centroids = np.array(
        [
            profiles[assignments["segment"] == segment].mean(axis=0)
            for segment in (1, 2, 3, 4)
        ]
    )
    assert assignments["distance"].to_numpy() == pytest.approx(
        np.linalg.norm(profiles[:, None] - centroids, axis=2).min(1)
    )
    monkeypatch.setattr(segments, "MAX_REFINEMENTS", 1)
    with pytest.raises(RuntimeError, match="nearer to another centre"):
        segment_actors(make_dataframe(spark, "events_raw", rows), segments=4)


def test_injected_bots_and_broken_clients_rank_as_top_outliers(spark):
    rng = random.Random(8)

    def make_human_events(actor_id, **fields):
        session_starts = [NOW - rng.randint(0, 600) * HOUR for _ in range(5)]
        timestamps = (
            start + rng.randint(0, 900) * SECOND
            for start in session_starts
            for _ in range(rng.randint(6, 14))
        )
        return [
            event(0, ts, rng.choice("aaabbc"), actor_id, **fields) for ts in timestamps
        ]

    rows = [row for n in range(80) for row in make_human_events(f"person_{n}")]
    rows += [event(0, NOW - n * 5 * MINUTE, "ping", "timer") for n in range(600)]
    rows += make_human_events("crashing", attributes={"error": {"code": 500}})
    rows += make_human_events("echoing") * 4 + [event(0, actor_id="once")]
    ranked = collect_sorted_tuples(
        detect_outlier_actors(make_dataframe(spark, "events_raw", rows)),
        "rank",
        "actor_id",
        "verdict",
    )
    top_outliers = dict(row[1:] for row in ranked[:3])
    assert top_outliers == {
        "timer": "bot",
        "crashing": "broken_client",
        "echoing": "broken_client",
    }
    assert Counter(verdict for _, _, verdict in ranked[3:]) == {"normal": 81}


def test_log_templates_are_mined_and_flagged_as_new_or_rare(spark):
    words = ["amber", "basin", "cobalt", "drift"]
    old_ts = NOW - 3 * DAY
    recent_ts = NOW - HOUR
    entries = [(old_ts, f"Saved {n} rows in 0.{n}s") for n in range(100)]
    entries += [(old_ts, f"Reader {word} joined") for word in words * 5]
    entries += [
        (old_ts, f"Write failed ({' '.join([word] * n)}) and is retried")
        for n, word in enumerate(words, 1)
    ] * 5
    entries += [(recent_ts, "Disk is nearly full")] * 9 + [
        (old_ts, "Saved nothing at all"),
        (recent_ts, "Saved 7 ro"),
    ]
    rows = [
        (n, "host", f"{ts:%Y-%m-%d %H:%M:%S},000 INFO app — {text}")
        for n, (ts, text) in enumerate(entries)
    ]
    logs_df = make_dataframe(
        spark, "service_logs", [*rows, *rows[:9], (-1, "host", None)]
    )
    templates_df = mine_log_templates(logs_df, NOW - DAY, rare_below=0.01)
    assert collect_sorted_tuples(
        templates_df, "template", "lines", "is_new", "is_rare"
    ) == [
        ("Disk is nearly full", 9, True, False),
        ("Reader <*> joined", 20, False, False),
        ("Saved <*> rows in <*>s", 101, False, False),
        ("Saved nothing at all", 1, False, True),
        ("Write failed <*> and is retried", 20, False, False),
    ]
