"""Repository registry: one current row per repository, updated incrementally from sightings.

Each value is stored with the timestamp and id of its source sighting, so merging is a plain
aggregation that is independent of batch boundaries and order. Only the sighting count is
sensitive to duplicate rows, so it is deduplicated against a bitmap of the ids already loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, shiftright

from pushtide.analytics.repos import (
    build_ordered_struct,
    filter_named_sightings,
    build_ordered_stars,
)
from pushtide.functions.numbers import clear_bits, bit_mask
from pushtide.operators.grouped import union_all
from pushtide.sinks.tables import MergeOnReadTable
from pushtide.storage import checkpoint

_ORDER_FIELDS = "seen_at:timestamp,sighting_id:bigint"
_SCHEMA = (
    f"full_name string, first struct<{_ORDER_FIELDS},lang:string>, "
    f"last struct<{_ORDER_FIELDS},lang:string,description:string>, "
    f"starred struct<{_ORDER_FIELDS},stars:bigint>, last_pushed_at timestamp, sightings bigint, "
    "block bigint, bits bigint"
)


class RepoRegistry:
    """The merge-on-read `registry` table in an output directory. Each load appends a delta.

    A row holds either a `full_name` and its values, or a `block` of loaded ids and their `bits`.
    Both row types are written in one commit, so a failed load leaves no partial state.
    """

    def __init__(self, spark: SparkSession, output: str, fold_every: int = 24):
        self._table = MergeOnReadTable(
            spark, f"{output}/registry", _SCHEMA, _combine, fold_every
        )

    def load(self, batch_df: DataFrame) -> None:
        """Upsert the repositories in a batch of sightings."""
        batch_df = filter_named_sightings(batch_df)
        id_bitmaps = checkpoint(_build_id_bitmaps(batch_df))
        # Ids increase monotonically, so a range filter lets the scan skip most of the stored data.
        min_block, max_block = id_bitmaps.select(F.min("block"), F.max("block")).first()
        stored_df = self._table.parts().filter(
            col("block").between(min_block, max_block)
        )
        loaded_bitmaps = stored_df.groupBy("block").agg(bit_or("bits").alias("bits"))
        new_bitmaps = id_bitmaps.select("block", col("new_bits").alias("bits"))
        self._table.add(
            union_all(
                _values(batch_df),
                _count_new_sightings(id_bitmaps, loaded_bitmaps),
                new_bitmaps,
            )
        )

    def read(self) -> DataFrame:
        """Return the current row for each repository."""
        return filter_named_sightings(self._table.read()).select(
            "full_name",
            col("first.seen_at").alias("first_seen_at"),
            col("first.lang").alias("first_lang"),
            col("last.seen_at").alias("last_seen_at"),
            "last.lang",
            "last.description",
            "starred.stars",
            "last_pushed_at",
            "sightings",
        )


def _build_id_bitmaps(sightings: DataFrame) -> DataFrame:
    """Encode each repository's sighting ids as `new_bits` bitmaps, one per block of 64 ids."""
    grouped = sightings.groupBy(
        "full_name", shiftright("sighting_id", 6).alias("block")
    )
    return grouped.agg(bit_or(bit_mask(col("sighting_id"))).alias("new_bits"))


def _count_new_sightings(id_bitmaps: DataFrame, loaded_bitmaps: DataFrame) -> DataFrame:
    """Count each repository's `sightings`, excluding those already loaded."""
    new_count = F.sum(bit_count(clear_bits("new_bits", "bits"))).alias("sightings")
    return (
        id_bitmaps.join(loaded_bitmaps, "block", "left")
        .groupBy("full_name")
        .agg(new_count)
    )


def _values(sightings: DataFrame) -> DataFrame:
    """Project each sighting to a registry row, without the sighting count."""
    return sightings.select(
        "full_name",
        build_ordered_struct("lang").alias("first"),
        build_ordered_struct("lang", "description").alias("last"),
        build_ordered_stars().alias("starred"),
        col("pushed_at").alias("last_pushed_at"),
    )


def _combine(rows: DataFrame) -> DataFrame:
    return rows.groupBy("full_name", "block").agg(
        F.min("first").alias("first"),
        *(F.max(name).alias(name) for name in ("last", "starred", "last_pushed_at")),
        F.sum("sightings").alias("sightings"),
        bit_or("bits").alias("bits"),
    )


def update_registry(sightings: DataFrame, output: str) -> DataFrame:
    """Upsert a batch of sightings into the repository registry."""
    registry = RepoRegistry(sightings.sparkSession, output)
    registry.load(sightings)
    return registry.read()
