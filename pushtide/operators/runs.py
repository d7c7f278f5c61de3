"""Skew-safe detection of runs of consecutive equal values per key (gaps and islands).

Runs are found within time slices (see `ordered`) and then merged where they cross a slice
boundary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    lag,
    last,
    lead,
    struct,
    when,
)

from pushtide.operators.grouped import drop_null_keys
from pushtide.operators.ordered import cumulative_window, repartition_slices


def find_runs(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    slice_expr: Column | None,
    value_cols: Sequence[str],
) -> DataFrame:
    """Return one row per run of equal `value_cols` (null-safe). Duplicate rows count once.

    Each run has a 1-based `run_no` and a `length` in rows. `start` is the first `order_by` column
    of its first row, and `end` is the `start` of the next run.

    Without `slice_expr`, all of a key's rows, including duplicates, are processed in one task and
    no merging across slices is needed.
    """
    if slice_expr is None:
        next_row = coalesce("next_mark.row", col("slice_rows") + 1)
        return _find_slice_runs(
            drop_null_keys(df, key), [key], order_by, struct(*value_cols)
        ).select(
            key,
            col("piece_no").cast("bigint").alias("run_no"),
            "value.*",
            col("mark.start").alias("start"),
            col("next_mark.start").alias("end"),
            (next_row - col("mark.row")).cast("bigint").alias("length"),
        )
    slice_keys = [key, "_slice"]
    sliced_df = drop_null_keys(df.withColumn("_slice", slice_expr), *slice_keys)
    slice_runs_df = _find_slice_runs(
        repartition_slices(sliced_df, *slice_keys),
        slice_keys,
        order_by,
        struct(*value_cols),
    )
    joined_df = slice_runs_df.join(
        _resolve_slice_boundaries(slice_runs_df, key).hint("merge"), slice_keys
    )
    next_run = coalesce(_to_global_position("next_mark"), "after_slice")
    return joined_df.filter((col("piece_no") > 1) | ~col("continues")).select(
        key,
        (col("run_offset") + col("piece_no")).alias("run_no"),
        "value.*",
        col("mark.start").alias("start"),
        next_run["start"].alias("end"),
        (
            coalesce(next_run["row"], col("key_rows") + 1)
            - _to_global_position("mark")["row"]
        ).alias("length"),
    )


def _to_global_position(position_col: str) -> Column:
    """Convert the row number of a (row, start) position from slice-relative to key-relative."""
    row_number = (col(f"{position_col}.row") + col("row_offset")).alias("row")
    return when(
        col(position_col).isNotNull(),
        struct(row_number, col(f"{position_col}.start").alias("start")),
    )


def _find_slice_runs(
    df: DataFrame, slice_keys: list[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Find the runs within each slice.

    `mark` and `next_mark` are the (row, start) positions where the run and the next one begin.
    """
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by, "value")
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = dense_rank().over(slice_window).alias("row")
    flagged_df = df.withColumn("value", value).select(
        *slice_keys,
        *order_by,
        "value",
        struct(row_number, col(order_by[0]).alias("start")).alias("mark"),
        col("value").eqNullSafe(lag("value").over(slice_window)).alias("repeats"),
    )
    counted_df = flagged_df.withColumn(
        "slice_rows", F.max("mark.row").over(full_slice_window)
    )
    return counted_df.filter(~col("repeats")).select(
        *slice_keys,
        "value",
        "mark",
        "slice_rows",
        F.row_number().over(slice_window).alias("piece_no"),
        lead("mark").over(slice_window).alias("next_mark"),
    )


def _resolve_slice_boundaries(slice_runs_df: DataFrame, key: str) -> DataFrame:
    """Compute the per-slice metadata needed to merge runs across slice boundaries.

    This includes whether the slice's first run `continues` the previous one, its row and run
    offsets, and `after_slice`, the position of the first run that starts in a later slice.
    """
    is_first = col("piece_no") == 1
    is_last = col("next_mark").isNull()
    summaries_df = slice_runs_df.groupBy(key, "_slice").agg(
        F.max("slice_rows").alias("rows"),
        count("*").alias("pieces"),
        F.max(when(is_last, col("value"))).alias("tail"),
        *(
            F.max(when(is_first, col(c))).alias(c)
            for c in ("value", "mark", "next_mark")
        ),
    )
    running_window = cumulative_window([key], ["_slice"])
    previous_value = lag("tail").over(Window.partitionBy(key).orderBy("_slice"))
    offsets_df = summaries_df.withColumns(
        {
            "continues": col("value").eqNullSafe(previous_value),
            "row_offset": F.sum("rows").over(running_window) - col("rows"),
            "key_rows": F.sum("rows").over(Window.partitionBy(key)),
        }
    )
    num_new_runs = col("pieces") - col("continues").cast("int")
    first_new_run = when(col("continues"), _to_global_position("next_mark")).otherwise(
        _to_global_position("mark")
    )
    following_window = cumulative_window([key], [desc("_slice")]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return offsets_df.select(
        key,
        "_slice",
        "continues",
        "row_offset",
        "key_rows",
        (F.sum(num_new_runs).over(running_window) - col("pieces")).alias("run_offset"),
        last(first_new_run, ignorenulls=True)
        .over(following_window)
        .alias("after_slice"),
    )
