"""Identity stitching: the connected components of actors that share devices."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from tallyweir.functions.text import null_if_empty
from tallyweir.operators.attributes import with_string_attributes
from tallyweir.operators.skew import with_group_aggregate
from tallyweir.session import (
    get_parallelism,
    materialize,
    materialize_with_count,
    rows_per_task,
)


def stitch_identities(events: DataFrame, key: str = "device_id") -> DataFrame:
    """Return each actor's `identity_id` and `identity_size`.

    Actors connected through shared devices form one identity, identified by its minimum actor ID.
    """
    actor_devices = with_string_attributes(events, key).select(
        "actor_id", null_if_empty(key).alias("device")
    )
    distinct_pairs = materialize(actor_devices.distinct())
    # Link each actor to the device's minimum actor ID to connect them all without generating every actor pair.
    with_device = distinct_pairs.where(col("device").isNotNull())
    with_root = with_group_aggregate(
        with_device, ["device"], "root", F.min("actor_id"), sized_by=with_device
    )
    links = with_root.select(col("actor_id").alias("node"), "root").where(
        col("node") != col("root")
    )
    roots = find_connected_components(links).withColumnRenamed("node", "actor_id")
    identities = (
        distinct_pairs.select("actor_id", col("actor_id").alias("root"))
        .unionByName(roots)
        .groupBy("actor_id")
        .agg(F.min("root").alias("identity_id"))
    )
    return with_group_aggregate(
        identities, ["identity_id"], "identity_size", count("*")
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Link each non-root node to the minimum node of its component, given links from `node` to a smaller `root`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so long chains converge in few iterations. The small-star step is
    extended to merge all nodes that are connected within a partition.
    """
    # A high-degree node may not fit in one partition at first. After one merge it has at most one link per
    # partition, and from then on its links must be colocated, or two components might never merge.
    partition_cols = ["node", "root"]
    while True:
        links, link_count = materialize_with_count(links.distinct())
        num_partitions = max(
            get_parallelism(links.sparkSession),
            math.ceil(link_count / rows_per_task(links.sparkSession)),
        )
        links = materialize(
            _merge_within_tasks(
                links.repartitionByRange(num_partitions, *partition_cols)
            )
        )
        if _is_star_forest(links):
            return links
        links = _large_star(links)
        partition_cols = ["node"]


def _large_star(links: DataFrame) -> DataFrame:
    """Relink each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = (
        links.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", "root")
    )
    # Materializing makes both sides of the join plain shuffles, which lets Spark split skewed partitions.
    return links.join(materialize(min_neighbours), "root", "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _merge_within_tasks(links: DataFrame) -> DataFrame:
    """Collapse the connected components within each partition into star graphs."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        node_ids = (
            pa.chunked_array(table["node"].chunks + table["root"].chunks)
            .unique()
            .sort()
        )
        node_idx, root_idx = (
            pc.index_in(table[col_name], node_ids).to_numpy()
            for col_name in ("node", "root")
        )
        parent = np.arange(len(node_ids))
        while (parent[node_idx] != parent[root_idx]).any():
            endpoint_parents = parent[node_idx], parent[root_idx]
            np.minimum.at(
                parent, np.maximum(*endpoint_parents), np.minimum(*endpoint_parents)
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        child_idx = np.flatnonzero(parent != np.arange(len(node_ids)))
        yield pa.record_batch(
            [node_ids.take(child_idx), node_ids.take(parent[child_idx])],
            schema=table.schema,
        )

    return links.mapInArrow(merge_partition, links.schema)


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every `node` has exactly one link and never appears as a `root`."""
    endpoints = links.selectExpr("stack(2, node, 1, root, 0) AS (name, is_node)")
    node_status = endpoints.groupBy("name").agg(
        expr("max(is_node) = 1 AND count(*) > 1").alias("unsettled")
    )
    return node_status.where("unsettled").isEmpty()
