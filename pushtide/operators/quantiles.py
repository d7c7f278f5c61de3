"""Exact percentiles and ranks without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log1p, signum, when

from pushtide.operators.ordered import with_running_total

# Values are sliced on a logarithmic scale, so each slice has a relative width of 0.1%.
# The full 64-bit integer range needs fewer than 90,000 slices.
_SLICES_PER_LOG_UNIT = 1024


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Build a cumulative histogram with one row per key and distinct non-null value.

    `n` is the row count (or sum of `weight_col`) for the value, `through` is the cumulative count
    up to and including it, and `total` is the count for the whole key.
    """
    counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg((F.sum(weight_col) if weight_col else count("*")).alias("n"))
    )
    log_magnitude = log1p(F.abs(col(value_col).cast("double")))
    slice_expr = floor(signum(value_col) * log_magnitude * _SLICES_PER_LOG_UNIT)
    return with_running_total(counts_df, keys, [value_col], [slice_expr], "n")


def percentile(value_col: str, percent: int) -> Column:
    """Compute the nearest-rank percentile from a cumulative histogram."""
    return F.min(when(col("through") * 100 >= col("total") * percent, col(value_col)))


def count_rows_where(condition: Column) -> Column:
    """Sum the row counts of the cumulative histogram bins that satisfy `condition`."""
    return F.sum(when(condition, col("n")).otherwise(0))
