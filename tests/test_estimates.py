"""Compare sketch estimates and samples with exact results."""

import math

import pytest

from tallyweir.operators import sketches
from tallyweir.plans import estimates
from tallyweir.plans.shared_sql import EVENTS_CTE
from tests.awkward import generate_edge_case_tables
from tests.compare import run_sql
from tests.rows import event, make_dataframe, collect_sorted_tuples, write_tables


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.1")
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


def query_exact_rows(folder, query):
    return [
        tuple(row.values())
        for row in run_sql(folder, f"WITH {EVENTS_CTE} {query}").to_pylist()
    ]


def test_approx_distinct_actors_are_within_tolerance_at_every_grain(spark, folder):
    query = """SELECT grain, date_trunc(grain, day)::DATE, source, count(*), count(DISTINCT actor_id)
                   FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM dated) GROUP BY ALL"""
    exact = {row[:4]: row[4] for row in query_exact_rows(folder, query)}
    estimated = {
        row[:4]: row[4]
        for row in collect_sorted_tuples(estimates.approx_actor_rollup(spark, folder))
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - actor_count) <= max(0.05 * actor_count, 2)
        for key, actor_count in exact.items()
    )


def test_lateness_percentile_rank_error_is_within_half_a_percent(spark, folder):
    query = """SELECT source, ingested_at::DATE,
                          list_sort(list((epoch_us(ingested_at) - epoch_us(timestamp)) / 1e6))
                   FROM stored GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in query_exact_rows(folder, query)}
    estimated = collect_sorted_tuples(
        estimates.approx_lateness_percentiles(spark, folder)
    )
    assert {row[:3] for row in estimated} == {
        (*key, len(delays)) for key, delays in exact.items()
    }
    for source, day, size, *values in estimated:
        for quantile, value in zip((0.5, 0.95, 0.99), values, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * size), 1)
            max_rank = min(math.ceil((quantile + 0.005) * size), size)
            assert (
                exact[source, day][min_rank - 1]
                <= value
                <= exact[source, day][max_rank - 1]
            )


def test_finds_all_heavy_hitters(spark, folder):
    exact = dict(
        query_exact_rows(folder, "SELECT actor_id, count(*) FROM stored GROUP BY ALL")
    )
    total = sum(exact.values())
    heavy_hitters = collect_sorted_tuples(estimates.approx_heavy_actors(spark, folder))
    assert {actor for actor, count in exact.items() if count >= 0.005 * total} <= {
        row[0] for row in heavy_hitters
    }
    for actor, estimate, reported_total in heavy_hitters:
        assert reported_total == total
        assert exact[actor] >= 0.003 * total
        assert abs(estimate - exact[actor]) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    actor_expr = "CASE WHEN id % 200 = 0 THEN 'heavy' WHEN id % 400 = 1 THEN 'light' ELSE string(id) END AS actor_id"
    ((actor, estimate, total),) = collect_sorted_tuples(
        sketches.find_heavy_hitters(spark.range(1_000_000).selectExpr(actor_expr))
    )
    assert (actor, total) == ("heavy", 1_000_000)
    assert abs(estimate - 5_000) <= 1_000


def test_samples_ten_percent_of_actors_with_complete_histories(spark, folder):
    population = set(
        query_exact_rows(
            folder,
            "SELECT actor_id, count(*), min(timestamp), max(timestamp) FROM stored GROUP BY ALL",
        )
    )
    sample = set(collect_sorted_tuples(estimates.sample_actor_events(spark, folder)))
    assert sample <= population
    assert (
        abs(len(sample) - len(population) / 10) <= 1.2 * math.sqrt(len(population)) + 1
    )


def test_actor_sampling_is_independent_of_other_rows(spark):
    rows = [event(n, actor_id=f"actor_{n}") for n in range(400)]
    full_sample, subset_sample = (
        collect_sorted_tuples(
            sketches.sample_actors(make_dataframe(spark, "events_raw", input_rows))
        )
        for input_rows in (rows, rows[:200])
    )
    assert subset_sample == [row for row in full_sample if row[0] < 200] != []
