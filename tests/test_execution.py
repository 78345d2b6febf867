"""Test physical plans and session settings: predicate pushdown, shuffles and checkpoint locations."""

import re
from types import SimpleNamespace

import pytest

from tallyweir import configure, read_input
from tallyweir.operators import lookups
from tallyweir.operators.requests import accepted_events, classify_requests
from tallyweir.plans.catalog import get_all_plans
from tallyweir.session import new_checkpoint_path, get_checkpoint_dir
from tests.rows import DAY, NOW, event, make_dataframe

PLANS = get_all_plans()


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def plan_of(spark, data_root, explain):
    return lambda name: explain(PLANS[name](spark, str(data_root / "sf0.001")))


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("daily_event_counts", "EqualTo(source,browser)"),
        ("daily_counts_page", "LessThan(day,2025-03-29)"),
        ("dashboard_volume_trend", "GreaterThanOrEqual(day,2025-03-24)"),
        ("raw_events_window", "LessThan(timestamp,"),
        ("actor_history", "EqualTo(actor_id,svc_uptime_probe)"),
        ("events_of_type", "GreaterThanOrEqual(timestamp,"),
    ],
)
def test_top_n_reports_push_down_filters_without_shuffling(plan_of, name, pushed):
    plan = plan_of(name)
    assert pushed in plan
    assert (
        count_plan_nodes(plan, "TakeOrderedAndProject"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, 0)


def test_daily_counts_reads_three_columns_and_shuffles_once(plan_of):
    plan = plan_of("daily_counts")
    assert (
        "ReadSchema: struct<event_type:string,source:string,timestamp:timestamp>"
        in plan
    )
    assert count_plan_nodes(plan, "Exchange") == 1


def test_per_actor_limit_is_applied_before_shuffle(plan_of):
    assert "100, Partial" in plan_of("recent_events_per_actor")


def test_timestamp_filter_prunes_day_partitions(spark, warehouse, explain):
    warehouse.events.append(
        make_dataframe(spark, "events_raw", [event(1), event(2, NOW - DAY)])
    )
    plan = explain(lookups.get_latest_raw_events(warehouse.events.read(), NOW))
    assert re.search(r"PartitionFilters: .*day#\d+ >= 2025-03-31", plan)


def test_validation_parses_body_once_and_extracts_attributes_once(
    spark, data_root, explain
):
    plan = explain(
        accepted_events(
            classify_requests(
                read_input(spark, str(data_root / "sf0.001"), "bulk_requests")
            )
        )
    )
    assert (
        plan.count("parseJson"),
        count_plan_nodes(plan, "Exchange"),
        "Python" in plan,
    ) == (1, 0, False)
    assert plan.count("from_json") == 1


@pytest.mark.parametrize(
    "name",
    [
        "filter_by_attribute",
        "decode_messages",
        "plan_history",
        "attribute_schema_drift",
    ],
)
def test_attributes_are_parsed_once(plan_of, name):
    assert plan_of(name).count("parseJson") == 1


@pytest.mark.parametrize(
    "name",
    [
        "active_actors",
        "daily_volume_series",
        "stream_backlog",
        "health_alerts",
        "signup_funnel",
    ],
)
def test_calendar_and_range_queries_avoid_cartesian_and_nested_loop_joins(
    plan_of, name
):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan_of(name))


def test_configure_preserves_tuning_overrides_and_forces_utc(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    configure(session)
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert new_checkpoint_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    ).startswith("hdfs:///shared/tallyweir-")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))
