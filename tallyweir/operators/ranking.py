"""Top-N selection with row numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number


def check_limit(name: str, value: int, max_value: int) -> None:
    """Raise `ValueError` unless `value` is between 1 and `max_value`, inclusive."""
    if not 1 <= value <= max_value:
        raise ValueError(f"{name} must be between 1 and {max_value:,}, not {value}.")


def get_top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows sorted by `order_by`, numbered by `row_no`.

    Each task keeps only its local top N, so the `row_number` window processes at most `limit` rows.
    """
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .select(row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*")
    )
