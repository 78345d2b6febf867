"""Window calculations that handle data skew.

A window sends all rows for a key to one task. That works for most keys, but not for an actor with a
third of the table. These helpers first detect such hot keys. All other keys use a standard window.
Hot-key rows are range-partitioned and processed in parallel, and results are combined across
partitions using partial aggregates with one row per key and range.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lead,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    rank,
    row_number,
    spark_partition_id,
    struct,
)

from tallyweir.session import (
    get_parallelism,
    materialize,
    materialize_with_count,
    rows_per_task,
)

# Only the largest keys are split. Any other key then has under 0.01% of the rows, which a standard window handles.
MAX_HOT_KEYS = 10_000

# Limits the size of the per-range partial aggregates, which are broadcast.
MAX_RANGES = 1_000_000

Aggregate = Callable[[Column], Column]


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], sized_by: DataFrame | None = None
) -> tuple[DataFrame | None, DataFrame | None, int]:
    """Return the ordinary-key rows, the hot-key rows and the hot-key row count. None means no rows.

    If `keys` is empty, all rows form one group.
    The input is materialized because it is read twice, for counting and for processing. To skip that,
    pass a simple scan as `sized_by` and the keys are counted there instead.
    """
    threshold = rows_per_task(df.sparkSession)
    if not keys:
        # A single group would leave the remaining cores idle, so splitting pays off at a much lower threshold.
        threshold //= 10
    if sized_by is None:
        df, row_count = materialize_with_count(df)
        sized_by = df
    else:
        row_count = math.inf if keys else sized_by.count()
    if row_count <= threshold:
        # Coalesce a single small group into one partition to avoid a shuffle.
        return df if keys or sized_by is not df else df.coalesce(1), None, 0
    if not keys:
        return None, df, row_count

    key_hash = f"xxhash64({', '.join(keys)})"
    key_counts = sized_by.groupBy(expr(key_hash).alias("key_hash")).count()
    hot_keys = (
        key_counts.where(col("count") > threshold)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    if not hot_keys:
        return df, None, 0
    is_hot = expr(
        f"{key_hash} IN ({', '.join(f'{key.key_hash}L' for key in hot_keys)})"
    )
    return df.where(~is_hot), df.where(is_hot), sum(key["count"] for key in hot_keys)


def with_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    aggregate: Column,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a per-key aggregate to every row, without shuffling hot-key rows."""
    ordinary, hot, _ = split_hot_keys(df, keys, sized_by)
    if ordinary is not None:
        ordinary = ordinary.withColumn(name, aggregate.over(Window.partitionBy(*keys)))
    if hot is not None:
        # The broadcast has at most MAX_HOT_KEYS rows. Wrapping the join keys in a struct makes the join null-safe.
        hot = hot.withColumn("_key", struct(*keys))
        hot_key_aggs = hot.groupBy("_key").agg(aggregate.alias(name))
        hot = hot.join(broadcast(hot_key_aggs), "_key").drop("_key")
    return _union(ordinary, hot)


def order_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    distinct: bool = False,
    sized_by: DataFrame | None = None,
) -> OrderedRows:
    """Order rows within each key, or globally if `keys` is empty.

    `order` must be unique within each key; with `distinct`, exact duplicates are removed first.
    Calls `split_hot_keys` and materializes the sorted hot-key rows in the shared directory.
    """
    ordinary, hot, hot_row_count = split_hot_keys(df, keys, sized_by)
    if ordinary is not None and distinct:
        # Duplicates are adjacent after sorting, so deduplication needs no extra shuffle.
        window = Window.partitionBy(*keys).orderBy(*order)
        is_first = row_number().over(window) == rank().over(window)
        ordinary = (
            ordinary.withColumn("_first", is_first).where("_first").drop("_first")
        )
    if hot is not None:
        spark = df.sparkSession
        num_partitions = min(
            max(
                get_parallelism(spark), math.ceil(hot_row_count / rows_per_task(spark))
            ),
            MAX_RANGES,
        )
        partitioned = (hot.distinct() if distinct else hot).repartitionByRange(
            num_partitions, *keys, *order
        )
        position_columns = {
            "_range": spark_partition_id(),
            "_position": monotonically_increasing_id(),
        }
        # Range boundaries come from a random sample, so materialize the result to keep them stable on reuse.
        hot = materialize(
            partitioned.sortWithinPartitions(*keys, *order).withColumns(
                position_columns
            )
        )
    return OrderedRows(tuple(keys), tuple(order), ordinary, hot)


@dataclass(frozen=True, eq=False)
class OrderedRows:
    """Rows ordered within each key. Each method adds one column; `rows` returns the result."""

    keys: tuple[str, ...]
    order: tuple[Column | str, ...]
    ordinary: DataFrame | None
    hot: DataFrame | None

    @property
    def rows(self) -> DataFrame:
        """All rows with the columns added so far."""
        return _union(
            self.ordinary,
            None if self.hot is None else self.hot.drop("_range", "_position"),
        )

    def numbered(self, name: str) -> OrderedRows:
        """Add a one-based row number within each key, as a BIGINT."""
        summary = col("_summary")
        return self._add(
            name,
            plain=row_number().over(self._key_window).cast("long"),
            summary=struct(count("*").alias("rows"), F.min("_position").alias("first")),
            carry=coalesce(F.sum(summary["rows"]).over(self._earlier_ranges), lit(0))
            - summary["first"],
            stitched=col("_position") + col("_carry") + 1,
        )

    def with_next(self, name: str, *columns: str) -> OrderedRows:
        """Add a struct of `columns` from the next row, or null for the last row of each key."""
        value = struct(*columns)
        return self._add(
            name,
            plain=lead(value).over(self._key_window),
            summary=min_by(value, "_position"),
            carry=lead("_summary").over(self._ranges),
            stitched=coalesce(lead(value).over(self._range_window), "_carry"),
        )

    def with_running_sum(self, name: str, value: Column) -> OrderedRows:
        """Add a running sum that includes the current row. `value` must not be null."""
        return self._running(
            name,
            value,
            F.sum,
            lambda range_sum, preceding_sum: range_sum
            + coalesce(preceding_sum, lit(0)),
        )

    def with_running_min(self, name: str, value: Column) -> OrderedRows:
        """Add a running minimum that includes the current row and ignores nulls."""
        return self._running(name, value, F.min, least)

    def with_total(self, name: str, value: Column) -> OrderedRows:
        """Add the sum of `value` over all rows with the same key."""
        unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        return self._add(
            name,
            plain=F.sum(value).over(self._key_window.rowsBetween(*unbounded_frame)),
            summary=F.sum(value),
            carry=F.sum("_summary").over(self._ranges.rowsBetween(*unbounded_frame)),
            stitched=col("_carry"),
        )

    @property
    def _key_window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    @property
    def _range_window(self) -> WindowSpec:
        return Window.partitionBy("_range", *self.keys).orderBy("_position")

    @property
    def _ranges(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_range")

    @property
    def _earlier_ranges(self) -> WindowSpec:
        return self._ranges.rowsBetween(Window.unboundedPreceding, -1)

    def _running(
        self,
        name: str,
        value: Column,
        aggregate: Aggregate,
        combine: Callable[[Column, Column], Column],
    ) -> OrderedRows:
        running_frame = (Window.unboundedPreceding, Window.currentRow)
        return self._add(
            name,
            plain=aggregate(value).over(self._key_window.rowsBetween(*running_frame)),
            summary=aggregate(value),
            carry=aggregate(col("_summary")).over(self._earlier_ranges),
            stitched=combine(
                aggregate(value).over(self._range_window.rowsBetween(*running_frame)),
                col("_carry"),
            ),
        )

    def _add(
        self,
        name: str,
        *,
        plain: Column,
        summary: Column,
        carry: Column,
        stitched: Column,
    ) -> OrderedRows:
        """Add a column, using `plain` for ordinary keys and a three-step calculation for hot keys.

        `summary` computes the partial aggregate `_summary` per key and range. `carry` derives each range's
        `_carry` from that key's partial aggregates. `stitched` computes the final value from the range and `_carry`.
        """
        ordinary = (
            None if self.ordinary is None else self.ordinary.withColumn(name, plain)
        )
        hot = self.hot
        if hot is not None:
            join_key = struct("_range", *self.keys)
            partial_aggs = hot.groupBy("_range", *self.keys).agg(
                summary.alias("_summary")
            )
            # Safe to broadcast: at most one row per range plus one per hot key, regardless of table size.
            carry_values = materialize(
                partial_aggs.select(join_key.alias("_piece"), carry.alias("_carry"))
            )
            hot = hot.withColumn("_piece", join_key).join(
                broadcast(carry_values), "_piece"
            )
            hot = hot.withColumn(name, stitched).drop("_piece", "_carry")
        return replace(self, ordinary=ordinary, hot=hot)


def _union(*dfs: DataFrame | None) -> DataFrame:
    return reduce(DataFrame.unionByName, (df for df in dfs if df is not None))
