"""Top-k rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `k` rows per group, with a 1-based `rank_col` placed after the key columns.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000 by default), Spark limits
    each task to `k` rows per group before the shuffle, so groups can be arbitrarily large.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_df = df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)
    other_cols = [name for name in df.columns if name not in keys]
    return top_df.select(*keys, col(rank_col).cast("bigint"), *other_cols)
