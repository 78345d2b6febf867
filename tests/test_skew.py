"""Tests that splitting hot keys produces balanced partitions and matches standard window results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, row_number, struct, zeroifnull

from tallyweir.operators import identities
from tallyweir.operators.identities import find_connected_components, stitch_identities
from tallyweir.operators.skew import order_within_groups, with_group_aggregate
from tallyweir.session import ROWS_PER_TASK_SETTING, get_parallelism
from tests.rows import event, make_dataframe, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("tiny_tasks")


@pytest.fixture
def rows(spark):
    rng = random.Random(2)
    keys = ["hot"] * 200 + [None] * 60 + [f"key_{n // 3}" for n in range(60)]
    rng.shuffle(keys)
    values = [
        (key, position, rng.choice([None, rng.randint(-5, 1_000)]))
        for position, key in enumerate(keys)
    ]
    return spark.createDataFrame(values, "key STRING, place INT, value INT")


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_calculations_match_standard_windows(rows, keys):
    value_col = col("value")
    window = Window.partitionBy(*keys).orderBy(desc("place"))
    ordered_groups = (
        order_within_groups(rows.union(rows), keys, [desc("place")], distinct=True)
        .numbered("number")
        .with_next("next", "value")
        .with_running_sum("sum", zeroifnull(value_col))
        .with_running_min("least", value_col)
        .with_total("total", value_col)
    )
    expected_df = rows.select(
        "*",
        row_number().over(window),
        lead(struct(value_col)).over(window),
        F.sum(zeroifnull(value_col)).over(window),
        F.min(value_col).over(window),
        F.sum(value_col).over(Window.partitionBy(*keys)),
    )
    assert (
        ordered_groups.rows.orderBy("place").collect()
        == expected_df.orderBy("place").collect()
    )


def test_group_aggregate_matches_standard_window(rows):
    expected_df = rows.withColumn("top", F.max("value").over(Window.partitionBy("key")))
    assert collect_sorted_tuples(
        with_group_aggregate(rows, ["key"], "top", F.max("value"))
    ) == collect_sorted_tuples(expected_df)


def test_hot_key_is_split_across_range_partitions(rows):
    ordered_groups = order_within_groups(rows, ["key"], ["place"])
    partition_sizes = [
        size
        for (size,) in collect_sorted_tuples(
            ordered_groups.hot.where("key = 'hot'").groupBy("_range").count(), "count"
        )
    ]
    assert (sum(partition_sizes), ordered_groups.ordinary.count()) == (200, 60)
    assert max(partition_sizes) < 50


def test_identity_stitching_handles_long_chains_and_hot_device_key(spark):
    spark.conf.set(ROWS_PER_TASK_SETTING, "40")
    rng = random.Random(4)
    actor_ids = [f"actor_{n}" for n in rng.sample(range(1_000), 250)]
    chain = actor_ids[:120]
    ring = actor_ids[120:150]
    kiosk_actors = actor_ids[150:240]
    isolated_actors = actor_ids[240:]
    edges = [
        (actor, f"chain_{n + step}") for n, actor in enumerate(chain) for step in (0, 1)
    ]
    edges += [
        (actor, f"ring_{(n + step) % 30}")
        for n, actor in enumerate(ring)
        for step in (0, 1)
    ]
    edges += [(actor, "kiosk") for actor in kiosk_actors] + [
        (actor, device) for actor in isolated_actors for device in ("", 1, actor)
    ]
    events = [
        event(n, actor_id=actor, attributes={"device_id": device})
        for n, (actor, device) in enumerate(edges)
    ]
    components = [chain, ring, kiosk_actors, *([actor] for actor in isolated_actors)]
    expected = sorted(
        (actor, min(component), len(component))
        for component in components
        for actor in component
    )
    assert (
        collect_sorted_tuples(
            stitch_identities(make_dataframe(spark, "events_raw", events))
        )
        == expected
    )


def test_components_merge_when_node_edges_span_range_partitions(spark):
    edges = [(3, 1), (4, 1), (5, 1), (6, 1), (6, 2), (7, 2), (8, 2), (9, 2)]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "node INT, root INT")
    )
    assert collect_sorted_tuples(components_df) == [(node, 1) for node in range(2, 10)]


def test_small_graph_uses_full_parallelism(spark, monkeypatch):
    original_merge = identities._merge_within_tasks
    partition_counts = []

    def merge_spy(edges_df):
        partition_counts.append(edges_df.rdd.getNumPartitions())
        return original_merge(edges_df)

    monkeypatch.setattr(identities, "_merge_within_tasks", merge_spy)
    spark.conf.unset(ROWS_PER_TASK_SETTING)
    chain = random.Random(5).sample(range(1_000), 1_000)
    edges = [(max(chain[n : n + 2]), min(chain[n : n + 2])) for n in range(999)]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "node INT, root INT")
    )
    assert sorted(collect_sorted_tuples(components_df)) == [
        (node, 0) for node in range(1, 1_000)
    ]
    assert min(partition_counts) >= get_parallelism(spark)
