"""Helpers for controlling where an expression is evaluated in the query plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_expensive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate it once per row regardless of downstream use.

    The optimizer inlines a regular column's expression into every filter that references it, which
    would parse the same text several times. Generator output is not inlined, and filters on other
    columns are still pushed down to the scan.
    """
    return df.withColumn(name, explode(array(expr)))
