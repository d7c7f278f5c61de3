"""Deduplicate a DataFrame to one row per key.

These functions use aggregations rather than ranking windows. Partial aggregation reduces each
task's rows to one per key, so even a key with a third of all rows shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def first_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the first row per key, sorted by `order_by`. Select the needed columns beforehand."""
    return _select_row_per_key(F.min, df, keys, order_by)


def last_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row per key, sorted by `order_by`. Select the needed columns beforehand."""
    return _select_row_per_key(F.max, df, keys, order_by)


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *value_cols)).alias("row")
    )
    return deduplicated_df.select(*keys, "row.*")
