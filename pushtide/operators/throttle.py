"""Throttle each key to at most one row per period, measured from the last emitted row.

Whether a row is emitted depends on the previously emitted row, which would normally require one
task per key. However, an emitted row is either the first in its second, or the first at least one
period after a row emitted in the second exactly one period earlier. Seconds with the same phase
(second modulo period) can therefore be pruned independently, which splits a hot key into one group
per second of the period. Only the few remaining candidates per second are scanned per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_min,
    col,
    collect_list,
    element_at,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unix_micros,
    unix_seconds,
    when,
)

from pushtide.functions.clock import MICROS_PER_SECOND, micros_between
from pushtide.operators.dedup import first_by, last_by
from pushtide.operators.grouped import union_all
from pushtide.operators.joins import broadcast_if_small
from pushtide.storage import checkpoint, staged

# Number of periods processed per batch, which bounds the rows scanned for a single key.
PERIODS_PER_PHASE = 24


def throttle(
    df: DataFrame,
    key: str,
    order_by: tuple[str, str],
    period_seconds: int,
    emitted_df: DataFrame,
) -> DataFrame:
    """Return the rows at least `period_seconds` from every previously emitted row of their key.

    `order_by` is the timestamp column and a tie-breaker. `emitted_df` holds the rows emitted before
    any row of `df` arrived; `df` may contain late rows with older timestamps.
    """
    time_col, tie_breaker = order_by
    results = [df.limit(0)]
    (start_seconds,) = df.select(unix_seconds(F.min(time_col))).first()
    batch_expr = floor(
        (unix_seconds(time_col) - lit(start_seconds))
        / (PERIODS_PER_PHASE * period_seconds)
    )
    eligible_df = _drop_suppressed_rows(
        df, emitted_df, key, time_col, period_seconds
    ).withColumn("_stretch", batch_expr)
    # Stage the rows partitioned by batch, so each is read once regardless of the number of batches.
    with staged(eligible_df, folders=["_stretch"]) as eligible_df:
        for (batch_id,) in sorted(eligible_df.select("_stretch").distinct().collect()):
            # Seed each key with its last emitted row to suppress rows within one period of it.
            seeded_df = union_all(
                last_by(results[-1], [key], order_by).withColumn("_new", lit(False)),
                eligible_df.filter(col("_stretch") == batch_id).withColumn(
                    "_new", lit(True)
                ),
            )
            deduped_df = first_by(
                seeded_df.drop("_stretch"), [key, time_col], ["_new", tie_breaker]
            )
            throttled_df = _throttle(deduped_df, key, time_col, period_seconds).filter(
                "_new"
            )
            results.append(checkpoint(throttled_df.drop("_new")))
    return union_all(*results)


def _drop_suppressed_rows(
    df: DataFrame, emitted_df: DataFrame, key: str, time_col: str, period_seconds: int
) -> DataFrame:
    """Drop rows less than one period from an emitted row of the same key.

    An emitted row can suppress rows in its own period bucket and in both adjacent buckets.
    """
    bucket = floor(unix_seconds(time_col) / period_seconds)
    nearby_buckets = explode(sequence(bucket - 1, bucket + 1)).alias("_period")
    lookup_df = broadcast_if_small(
        emitted_df.select(
            col(key).alias("_key"), col(time_col).alias("_at"), nearby_buckets
        )
    )
    within_period = (
        F.abs(micros_between("_at", time_col)) < period_seconds * MICROS_PER_SECOND
    )
    join_keys_match = (col(key) == col("_key")) & (bucket == col("_period"))
    return df.join(lookup_df, join_keys_match & within_period, "anti")


def _throttle(df: DataFrame, key: str, time_col: str, period_seconds: int) -> DataFrame:
    period_micros = period_seconds * MICROS_PER_SECOND
    other_cols = [name for name in df.columns if name != key]
    epoch_cols = unix_micros(time_col).alias("micros"), unix_seconds(time_col).alias(
        "second"
    )
    row = struct(*epoch_cols, *other_cols)
    sorted_rows = sort_array(collect_list("row")).alias("rows")

    phase = pmod("row.second", lit(period_seconds))
    by_phase_df = df.select(key, row.alias("row")).groupBy(key, phase).agg(sorted_rows)
    candidates_df = by_phase_df.select(
        key, explode(_select_candidate_rows(col("rows"), period_micros)).alias("row")
    )
    by_key_df = candidates_df.groupBy(key).agg(sorted_rows)
    return by_key_df.select(
        key, inline(_select_passing_rows(col("rows"), period_micros))
    ).select(*df.columns)


def _select_candidate_rows(rows: Column, period_micros: int) -> Column:
    """Prune the sorted rows of one phase to those that could be emitted.

    A candidate is the first row in its second, or the first at least one period after an earlier
    candidate.
    """

    def build_state(candidates: Column, last_row: Column) -> Column:
        period_ends = transform(
            candidates.micros, lambda micros: micros + period_micros
        )
        next_due = array_min(F.filter(period_ends, lambda end: end > last_row.micros))
        return struct(
            candidates.alias("kept"),
            last_row.second.alias("second"),
            next_due.alias("due"),
        )

    def update_state(acc: Column, row: Column) -> Column:
        is_candidate = (row.second != acc.second) | (row.micros >= acc.due)
        return when(
            is_candidate, build_state(array_append(acc.kept, row), row)
        ).otherwise(acc)

    pruned_rows = aggregate(
        rows, build_state(F.slice(rows, 1, 1), rows[0]), update_state
    ).kept
    return when(size(rows) > 1, pruned_rows).otherwise(rows)


def _select_passing_rows(rows: Column, period_micros: int) -> Column:
    def append_if_due(acc: Column, row: Column) -> Column:
        is_due = row.micros >= element_at(acc, -1).micros + period_micros
        return when(is_due, array_append(acc, row)).otherwise(acc)

    return aggregate(rows, F.slice(rows, 1, 1), append_if_due)
