"""Skew-resistant stream deduplication backed by Spark's state store.

`dropDuplicates` shuffles every row of a key to one task and keeps an arbitrary one. A streaming
aggregation pre-aggregates each task's rows to one per key, and can keep the earliest. In update
mode it emits the keys that a batch updated; tagging rows with the batch timestamp identifies those
first seen in that batch. Spark logs the timestamp, so replays are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, when

from pushtide.operators.grouped import union_all
from pushtide.sinks.tables import LogTable


def aggregate_updated_keys(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return running aggregates for each key a batch updates, with the batch timestamp as `now`.

    The aggregates may reference `batch_time`, the timestamp of the batch in which a row arrived.
    """
    timestamped = stream.withColumn("batch_time", current_timestamp())
    return (
        timestamped.groupBy(*keys)
        .agg(*aggregates)
        .withColumn("now", current_timestamp())
    )


def single_batch_time(condition: Column | None = None) -> Column:
    """Aggregate to the `batch_time` shared by all (matching) rows of a key, or else null."""
    batch_time = (
        col("batch_time") if condition is None else when(condition, col("batch_time"))
    )
    return when(F.min(batch_time) == F.max(batch_time), F.min(batch_time))


def aggregate_new_keys(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, aggregated over the batch in which it first appears."""
    updated = aggregate_updated_keys(
        stream, keys, single_batch_time().alias("sole_batch"), *aggregates
    )
    return updated.filter(col("sole_batch") == col("now")).drop("sole_batch", "now")


class StreamDeduplicator:
    """Deduplicate a stream: call `follow` on the stream, then `take` on each micro-batch.

    Without `max_delay`, state is unbounded and rows may arrive arbitrarily late. With it, a
    watermark evicts state more than `max_delay` seconds behind the latest event time. Rows behind
    the watermark cannot be checked for duplicates, so they are routed to the `late` table.
    """

    def __init__(self, spark: SparkSession, output: str, max_delay: int | None):
        self._spark = spark
        self._late_path = f"{output}/late"
        self._max_delay = max_delay

    def follow(self, stream: DataFrame, event_time_col: str) -> DataFrame:
        """Flag rows with `is_new` using the state store. The flag is null on pass-through rows."""
        if self._max_delay is None:
            return aggregate_new_keys(stream, stream.columns).withColumn(
                "is_new", lit(True)
            )
        watermarked = stream.withWatermark(event_time_col, f"{self._max_delay} seconds")
        updated = aggregate_updated_keys(
            watermarked, stream.columns, single_batch_time().alias("sole_batch")
        )
        is_new = col("sole_batch").eqNullSafe(col("now")).alias("is_new")
        return union_all(updated.select(*stream.columns, is_new), stream)

    def take(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's new rows, and write rows dropped by the watermark to `late`."""
        if self._max_delay is not None:
            raw_rows = batch_df.filter("is_new IS NULL").drop("is_new")
            late_rows = raw_rows.distinct().subtract(
                batch_df.filter("is_new IS NOT NULL").drop("is_new")
            )
            LogTable(self._spark, self._late_path, late_rows.schema).write(
                late_rows, batch_id
            )
        return batch_df.filter("is_new").drop("is_new")
