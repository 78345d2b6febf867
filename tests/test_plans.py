"""Compare each plan with its independent reference SQL. Plans without reference SQL have dedicated tests."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from tallyweir.plans.catalog import get_all_plans
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_plan_result, load_reference_sql
from tests.rows import SMALL_TASK_SETTINGS, write_tables

PLANS = get_all_plans()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if load_reference_sql(plan)]

# Plans that use a separate code path for skewed keys.
SKEW_HANDLING_PLANS = [
    "api_latency_alerts",
    "attribute_key_profile",
    "clock_skew_actors",
    "copy_to_flat_table",
    "deduplicate_requests",
    "event_transitions",
    "event_types",
    "events_summary",
    "export_rollup_pages",
    "ingest_receipts",
    "latency_percentiles",
    "monthly_top_types",
    "plan_history",
    "signup_funnel",
    "stitch_actor_identities",
    "stream_checkout_outcomes",
]


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    edge_case_dir = write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return {
        "sample": str(data_root / "sf0.01"),
        "awkward": edge_case_dir,
        "empty": empty_dir,
        "hot_keys": edge_case_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Map each selected test case to a future. Small plans spend most of their time waiting, so run them concurrently."""
    small_task_session = spark.newSession()
    for key, value in SMALL_TASK_SETTINGS.items():
        small_task_session.conf.set(key, value)

    def run_plan(tables, name):
        return PLANS[name](
            small_task_session if tables == "hot_keys" else spark, folders[tables]
        ).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(run_plan, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("tables", "name"),
    [
        *product(["sample"], PLANS_WITH_SQL),
        *product(["awkward", "empty"], PLANS),
        *product(["hot_keys"], SKEW_HANDLING_PLANS),
    ],
)
def test_plan(results, folders, tables, name):
    result = results[tables, name].result()
    if name in PLANS_WITH_SQL:
        assert_plan_result(PLANS[name], folders[tables], result)
    elif tables == "empty":
        assert result.num_rows == 0
    else:
        # With so few actors, a 10% sample may be empty.
        assert result.num_rows > 0 or name == "sample_actor_events"
