"""Skew-safe window functions for keys with too many rows for one task.

Each key's rows are split into *slices* by an expression that is non-decreasing in the sort order,
such as a timestamp truncated to the minute. Windows run within slices. Only one summary row per
slice is sorted per key, and the state carried over from earlier slices is joined back. Summaries
grow with the data, so this is a sort-merge join, which shares its shuffle with the window. Keys and
slices must be non-null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lag, least, lit, struct

from pushtide.functions.clock import micros_between
from pushtide.operators.grouped import drop_null_keys
from pushtide.operators.joins import broadcast_if_small
from pushtide.storage import checkpoint

# A key is hot if it has more than BUSY_ROWS rows and more than 1 / MAX_HOT_KEYS of the rows of all
# such keys. This keeps the number of hot keys below MAX_HOT_KEYS.
BUSY_ROWS = 250
MAX_HOT_KEYS = 100_000

# Target slice size for a hot key. The slice count is capped at what a single task can sort.
ROWS_PER_SLICE = 100
MAX_SLICES = 1_000_000


def cumulative_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    """Return an unsliced window from a key's first row to the current, for pre-aggregated data."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def find_hot_keys(counts_df: DataFrame, count_col: str) -> DataFrame:
    """Filter a table of per-key row counts to the hot keys."""
    candidates_df = checkpoint(counts_df.filter(col(count_col) > BUSY_ROWS))
    total = candidates_df.select(F.sum(count_col)).first()[0] or 0
    return candidates_df.filter(col(count_col) > total // MAX_HOT_KEYS)


def compute_slice_widths(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Compute the slice width `slice_micros` of each hot key from its row count and time span."""
    span = micros_between(F.min(time_col), F.max(time_col))
    key_stats_df = df.groupBy(key).agg(count("*").alias("rows"), span.alias("span"))
    num_slices = least(col("rows") / ROWS_PER_SLICE, lit(MAX_SLICES))
    width = (floor(col("span") / num_slices) + 1).alias("slice_micros")
    return broadcast_if_small(find_hot_keys(key_stats_df, "rows").select(key, width))


def repartition_slices(df: DataFrame, *slice_keys: str) -> DataFrame:
    """Repartition the slices of hot keys across all shuffle partitions.

    A key's rows compress so well that size-based partition coalescing would otherwise merge its
    slices again.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *slice_keys
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_exprs: Sequence[Column],
    weight: Column | str,
) -> DataFrame:
    """Add `through`, the inclusive running sum of `weight` per key, and the key's `total`.

    `slice_exprs` go from coarse to fine; each level is ordered within the previous one.
    """
    slice_cols = [f"_slice{level}" for level in range(len(slice_exprs))]
    sliced_df = drop_null_keys(
        df.withColumns(dict(zip(slice_cols, slice_exprs))), *keys, *slice_cols
    )
    return _accumulate(sliced_df, list(keys), slice_cols, order_by, weight).drop(
        *slice_cols
    )


def _accumulate(
    df: DataFrame,
    keys: list[str],
    slice_cols: list[str],
    order_by: Sequence[str],
    weight: Column | str,
) -> DataFrame:
    slice_keys = keys + slice_cols
    slice_running_total = F.sum(weight).over(cumulative_window(slice_keys, order_by))
    if not slice_cols:
        total = F.sum(weight).over(Window.partitionBy(*keys))
        return df.withColumns({"through": slice_running_total, "total": total})
    slice_totals_df = df.groupBy(*slice_keys).agg(F.sum(weight).alias("_weight"))
    offsets_df = _accumulate(
        slice_totals_df, keys, slice_cols[:-1], slice_cols[-1:], "_weight"
    ).select(*slice_keys, (col("through") - col("_weight")).alias("_offset"), "total")
    # Apply the window first so the join can reuse its sort.
    joined_df = df.withColumn("_within", slice_running_total).join(
        offsets_df.hint("merge"), slice_keys
    )
    running_total = col("_offset") + col("_within")
    return joined_df.withColumn("through", running_total).drop("_offset", "_within")


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_exprs: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the 1-based row number within each key."""
    numbered_df = with_running_total(df, keys, order_by, slice_exprs, lit(1))
    return numbered_df.withColumnRenamed("through", output_col).drop("total")


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_expr: Column | None,
    *value_cols: str,
) -> DataFrame:
    """Add `previous`, a struct of `order_by` and `value_cols` from the key's previous row, or null.

    Without `slice_expr`, each key is processed in one task and needs no boundary handling.
    """
    row = struct(*order_by, *value_cols)
    if slice_expr is None:
        previous_in_key = lag(row).over(Window.partitionBy(*keys).orderBy(*order_by))
        # Repartition first, or the window's shuffle would carry both `row` and its source columns.
        return (
            drop_null_keys(df, *keys)
            .repartition(*keys)
            .withColumn("previous", previous_in_key)
        )
    slice_keys = [*keys, "_slice"]
    sliced_df = drop_null_keys(df.withColumn("_slice", slice_expr), *slice_keys)
    boundaries_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(F.max(row).alias("_last"))
        .withColumn(
            "_last", lag("_last").over(Window.partitionBy(*keys).orderBy("_slice"))
        )
    )
    previous_in_slice = lag(row).over(
        Window.partitionBy(*slice_keys).orderBy(*order_by)
    )
    joined_df = sliced_df.join(boundaries_df.hint("merge"), slice_keys)
    return joined_df.withColumn("previous", coalesce(previous_in_slice, "_last")).drop(
        "_slice", "_last"
    )
