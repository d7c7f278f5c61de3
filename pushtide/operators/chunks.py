"""Split each key's ordered rows into consecutive chunks, shuffling the full rows only once.

A *cut* is a range boundary in a key's sort order, and a *block* holds the rows between two cuts.
A first pass over the key and order columns counts the rows per key and samples cuts. A second pass
uses those cuts to number the rows of keys larger than one block. This yields cuts aligned with
chunk boundaries, so a task that receives a block's full rows can build its chunks independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    dense_rank,
    explode,
    floor,
    lit,
    pmod,
    rank,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from pushtide.operators.grouped import drop_null_keys
from pushtide.operators.ordered import with_row_number
from pushtide.storage import checkpoint

# Cuts are broadcast, so blocks grow beyond BLOCK_ROWS when needed to stay within the cut limits.
BLOCK_ROWS = 1000
MAX_CUTS = 100_000
MAX_CUTS_PER_KEY = 1000

# A block is skewed if its row count, including duplicates, exceeds this multiple of its target size.
CROWDED = 4

# Approximate number of rows that a task can sort without spilling.
TASK_ROWS = 500_000


def split_into_ordered_chunks(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], size: int
) -> DataFrame:
    """Return one row per key and 1-based `chunk_no`, with `size` rows in `members`.

    `members` holds the non-key columns, and a key's last chunk may be shorter. Rows are
    deduplicated on `keys` and `order_by`, and dropped if any of those columns is null. `rows` is
    scanned several times, so it should be materialized.
    """
    rows = drop_null_keys(rows, *keys, *order_by)
    counted_df = rows.withColumn("_rows", lit(1))
    sort_keys_df = counted_df.select(*keys, *order_by, "_rows")
    histogram = _build_sample_histogram(sort_keys_df, keys, order_by)
    key_counts = _sum_row_counts(histogram, *keys)
    total, max_key_rows = key_counts.agg(F.sum("_rows"), F.max("_rows")).first()
    total = total or 0
    max_key_rows = max_key_rows or 0
    chunks_per_block = ceil(
        max(BLOCK_ROWS, total / MAX_CUTS, max_key_rows / MAX_CUTS_PER_KEY) / size
    )
    block_rows = chunks_per_block * size
    block_keys = [*keys, "_block"]

    # Fewer than MAX_CUTS keys can exceed one block, and the others need no cuts.
    large_keys = broadcast(key_counts.filter(col("_rows") > block_rows))
    sampled_cuts = drop_null_keys(histogram, *order_by).filter(
        _is_sampled(keys, order_by, block_rows)
    )
    bucketed_df = _with_block_id(
        sort_keys_df.join(large_keys, list(keys), "semi"), keys, order_by, sampled_cuts
    )
    # Duplicate sort keys are aggregated as they arrive, so a task can take its full share of rows.
    task_limit = max(
        CROWDED * block_rows, min(TASK_ROWS, total // _get_shuffle_partitions(rows))
    )
    if max_key_rows > task_limit:
        bucketed_df = _preaggregate_large_blocks(
            bucketed_df, block_keys, bucketed_df, task_limit
        )
    # Referencing `_rows` here lets the row numbering and its summaries share one scan and shuffle.
    distinct_df = drop_null_keys(
        _sum_row_counts(
            _repartition_by_block(bucketed_df, block_keys, total),
            *block_keys,
            *order_by,
        ),
        "_rows",
    )
    numbered_df = with_row_number(
        distinct_df, keys, order_by, [col("_block")], "_position"
    )
    block_bounds = _compute_block_bounds(numbered_df, keys, order_by, block_rows)

    assigned_df = _with_block_id(
        counted_df, keys, order_by, drop_null_keys(block_bounds, *order_by)
    )
    preaggregated_df = _preaggregate_large_blocks(
        assigned_df, block_keys, block_bounds, CROWDED * block_rows
    )
    block_window = Window.partitionBy(*block_keys).orderBy(*order_by)
    chunk_offset = col("_block").cast("bigint") * chunks_per_block
    chunk_no = chunk_offset + F.ceil(dense_rank().over(block_window) / size)
    is_first = row_number().over(block_window) == rank().over(block_window)
    value_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    return (
        _repartition_by_block(preaggregated_df, block_keys, total)
        .withColumns({"chunk_no": chunk_no, "_first": is_first})
        .filter("_first")
        .groupBy(*block_keys, "chunk_no")
        .agg(sort_array(collect_list(struct(*order_by, *value_cols))).alias("members"))
        .drop("_block")
    )


def _sum_row_counts(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.groupBy(*columns).agg(F.sum("_rows").alias("_rows"))


def _is_sampled(keys: Sequence[str], order_by: Sequence[str], one_in: int) -> Column:
    """Hash-sample sort keys at a rate of 1 / `one_in`. Each sample is a subset of any denser one."""
    return pmod(xxhash64(*keys, *order_by), lit(2**32)) < 2**32 // one_in


def _build_sample_histogram(
    sort_keys_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Sum `_rows` per sampled sort key, grouping each key's other rows under a null sort key."""
    is_sampled = _is_sampled(keys, order_by, BLOCK_ROWS)
    masked_df = sort_keys_df.withColumns(
        {name: when(is_sampled, col(name)) for name in order_by}
    )
    return checkpoint(_sum_row_counts(masked_df, *keys, *order_by))


def _compute_block_bounds(
    numbered_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_rows: int,
) -> DataFrame:
    """Return each `_block` with its `_rows` count and, if the block is full, its last sort key."""
    position = col("_position")
    upper_bound = [
        F.max(when(position % block_rows == 0, col(name))).alias(name)
        for name in order_by
    ]
    blocks = numbered_df.groupBy(
        *keys, floor((position - 1) / block_rows).alias("_block")
    )
    return checkpoint(blocks.agg(F.sum("_rows").alias("_rows"), *upper_bound))


def _with_block_id(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], cuts: DataFrame
) -> DataFrame:
    """Add `_block`, the number of the key's `cuts` that precede each row, using binary search."""
    sort_key = struct(*order_by)
    cuts_before = col("_passed")
    cuts_by_key = checkpoint(
        cuts.groupBy(*keys).agg(sort_array(collect_list(sort_key)).alias("_cuts"))
    )
    max_cuts = cuts_by_key.select(F.max(F.size("_cuts"))).first()[0] or 0
    search_df = rows.join(broadcast(cuts_by_key), list(keys), "left").withColumn(
        "_passed", lit(0)
    )
    for bit in reversed(range(max_cuts.bit_length())):
        probe_index = cuts_before + (1 << bit)
        is_after_cut = try_element_at("_cuts", probe_index) < sort_key
        search_df = search_df.withColumn(
            "_passed", when(is_after_cut, probe_index).otherwise(cuts_before)
        )
    # Emitting the result from a generator stops Spark inlining the search into later filters and joins.
    return search_df.select(*rows.columns, explode(array(cuts_before)).alias("_block"))


def _preaggregate_large_blocks(
    rows: DataFrame, block_keys: list[str], counts: DataFrame, limit: int
) -> DataFrame:
    """Merge duplicates before the block shuffle, in blocks with over `limit` `_rows` in `counts`."""
    skewed_blocks = checkpoint(
        _sum_row_counts(counts, *block_keys).filter(col("_rows") > limit).drop("_rows")
    )
    if skewed_blocks.isEmpty():
        return rows
    skewed_df, other_df = (
        rows.join(broadcast(skewed_blocks), block_keys, how) for how in ("semi", "anti")
    )
    return other_df.unionByName(_sum_row_counts(skewed_df, *rows.drop("_rows").columns))


def _repartition_by_block(
    rows: DataFrame, block_keys: list[str], total: int
) -> DataFrame:
    """Repartition by block, exceeding the session's partition count if `total` rows require it."""
    num_partitions = ceil(total / TASK_ROWS)
    if num_partitions > _get_shuffle_partitions(rows):
        return rows.repartition(num_partitions, *block_keys)
    return rows.repartition(*block_keys)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
