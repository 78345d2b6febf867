"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyweir.operators.skew import order_within_groups

LATENCY_PERCENTILES = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute each group's row count (`rows`), named `sums` and named percentiles of `value_col`.

    `value_col` must not contain nulls. Uses the nearest-rank method: percentile p of n values is the
    value at rank ceil(p * n / 100). Spark's built-in exact percentile holds a group's values in one
    task's memory. To avoid that, this counts each distinct value and finds the ranks from the
    cumulative frequencies.
    """
    sums = sums or {}
    frequencies = df.groupBy(*keys, value_col).agg(
        count("*").alias("rows"),
        *(F.sum(expr).alias(name) for name, expr in sums.items()),
    )
    cumulative_frequencies = (
        order_within_groups(frequencies, keys, [value_col])
        .with_total("all_rows", col("rows"))
        .with_running_sum("last_place", col("rows"))
        .rows
    )
    return cumulative_frequencies.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("rows", *sums)),
        *(
            F.min(
                when(
                    F.expr(f"last_place * 100 >= all_rows * {percentile}"),
                    col(value_col),
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        ),
    )
