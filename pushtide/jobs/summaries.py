"""Jobs that maintain compact summaries of historical data and update them with each new day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hll_union_agg, lit, stack, when

from pushtide.analytics.repos import (
    get_first_sightings,
    build_ordered_struct,
    filter_named_sightings,
)
from pushtide.analytics.sketches import (
    estimate_distinct_repos_by_hour,
    build_name_sketches,
)
from pushtide.analytics.words import build_vocabulary
from pushtide.functions.clock import DAY, utc_date
from pushtide.operators.bloom import build_bloom_filter, filter_definitely_absent
from pushtide.operators.grouped import sum_by, union_all
from pushtide.operators.ticks import collect_last_period
from pushtide.sinks.tables import (
    LogTable,
    PartitionedTable,
    SnapshotTable,
    partition_by_day,
    publish,
)
from pushtide.storage import checkpoint


class StoredVocabulary:
    """The `vocabulary` table: word counts per language, with the latest day tracked separately.

    The `counted` changelog records each counted first sighting with `sign` 1, and retracts it with
    -1 when a late-arriving row supersedes it. A merge appends to the changelog and then applies all
    pending changes, so merges may overlap, run out of order, or be retried after a partial failure.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._table = SnapshotTable(
            spark,
            f"{output}/vocabulary",
            "lang string, word string, n_before bigint, n_added bigint, day date",
        )
        # A row with a null `full_name` only records the `seen_at` high-water mark of its merge.
        self._counted = LogTable(
            spark,
            f"{output}/counted",
            "full_name string, seen_at timestamp, sighting_id bigint, lang string, "
            "description string, sign int",
        )

    def is_empty(self) -> bool:
        return not self._table.commits()

    def merge(self, sightings: DataFrame) -> None:
        """Update word counts from first sightings that are new or predate the stored ones."""
        commit_number = self._counted.next_number()
        high_water_mark = sightings.select(F.max("seen_at").alias("seen_at"))
        self._counted.write(
            union_all(self._changes(sightings), high_water_mark), commit_number
        )

        high_water_marks = self._counted.read().filter(col("full_name").isNull())
        latest_day = high_water_marks.select(utc_date(F.max("seen_at"))).scalar()
        pending_changes = self._counted.read_between(self._table.last_number())
        count_deltas = build_vocabulary(
            pending_changes, utc_date("seen_at").alias("day"), sign="sign"
        )
        combined_df = union_all(
            self._table.read(), count_deltas.withColumnRenamed("n", "n_added")
        ).fillna(0)
        latest_count = when(col("day") == latest_day, col("n_added")).otherwise(0)
        rolled_over_df = combined_df.withColumns(
            {
                "n_before": col("n_before") + col("n_added") - latest_count,
                "n_added": latest_count,
            }
        )
        merged_df = sum_by(rolled_over_df.drop("day"), "lang", "word").filter(
            "n_before + n_added > 0"
        )
        self._table.write(merged_df.withColumn("day", latest_day), commit_number)

    def read(self) -> DataFrame:
        """Return each word with its total count `n` and its merge `outcome` for the latest day."""
        n_before = col("n_before")
        n_added = col("n_added")
        outcome = (
            when(n_before == 0, "inserted")
            .when(n_added == 0, "unchanged")
            .otherwise("updated")
        )
        return (
            self._table.read()
            .drop("day")
            .withColumns({"n": n_before + n_added, "outcome": outcome})
        )

    def _changes(self, sightings: DataFrame) -> DataFrame:
        sighting = build_ordered_struct("lang", "description")
        sources = {"new": sightings, "old": self._counted.read()}
        combined_df = union_all(
            *(
                df.select("full_name", sighting.alias(name))
                for name, df in sources.items()
            )
        )
        earliest_df = (
            filter_named_sightings(combined_df)
            .groupBy("full_name")
            .agg(*(F.min(name).alias(name) for name in sources))
        )
        signed_sighting = stack(lit(2), "new", lit(1), "old", lit(-1)).alias(
            "sighting", "sign"
        )
        changes = earliest_df.filter("old IS NULL OR new < old").select(
            "full_name", signed_sighting
        )
        return changes.filter("sighting IS NOT NULL").select(
            "full_name", "sighting.*", "sign"
        )


def merge_vocabulary(sightings: DataFrame, output: str) -> DataFrame:
    """Merge word counts from new sightings into the stored vocabulary.

    The input may be an incremental batch or the full history: only uncounted descriptions are
    tokenized. The first run backfills the earlier days and then merges the latest day.
    """
    vocabulary = StoredVocabulary(sightings.sparkSession, output)
    if vocabulary.is_empty():
        is_historical = col("seen_at") < collect_last_period(sightings, "seen_at", DAY)
        vocabulary.merge(sightings.filter(is_historical))
        sightings = sightings.filter(~is_historical)
    vocabulary.merge(sightings)
    return vocabulary.read()


def get_sketches_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the table of HLL name sketches per language and hour, partitioned by UTC day."""
    schema = "lang string, hour_start timestamp, sketch binary"
    return PartitionedTable(
        spark, f"{output}/name_sketches", schema, partition_by_day("hour_start")
    )


def sketch_names(sightings: DataFrame, output: str) -> DataFrame:
    """Merge sightings into the hourly name sketches and estimate distinct repository counts."""

    def union_sketches(sketches: DataFrame) -> DataFrame:
        return sketches.groupBy("lang", "hour_start").agg(
            hll_union_agg("sketch").alias("sketch")
        )

    table = get_sketches_table(sightings.sparkSession, output)
    table.merge(checkpoint(build_name_sketches(sightings)), union_sketches)
    return estimate_distinct_repos_by_hour(table.read())


def find_new_repos(sightings: DataFrame, output: str) -> DataFrame:
    """Find repositories first seen on the latest day, using a Bloom filter of all earlier names.

    The filter is stored in the `known_names` table. A known name is never reported, but about 2 in
    1,000 new names are missed because of false positives.
    """
    is_historical = col("seen_at") < collect_last_period(sightings, "seen_at", DAY)
    bloom_filter = build_bloom_filter(
        filter_named_sightings(sightings).filter(is_historical), "full_name"
    )
    bloom_filter = publish(bloom_filter, f"{output}/known_names")
    candidates = get_first_sightings(sightings.filter(~is_historical)).select(
        "full_name", "seen_at", "lang"
    )
    return filter_definitely_absent(candidates, "full_name", bloom_filter)
