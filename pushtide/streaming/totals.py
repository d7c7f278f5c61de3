"""Totals and top words over a stream of sightings, deduplicated by repository.

Spark's state store holds each repository's first sighting, so a batch costs one lookup per name in
it, regardless of how many names are already stored. If a late row turns out to be a repository's
true first sighting, the contribution of the sighting it supersedes is retracted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from pushtide.analytics.dashboard import build_cumulative_dashboard
from pushtide.analytics.repos import (
    SIGHTING_ORDER_COLUMNS,
    build_ordered_struct,
    compute_language_totals,
    compute_avg_stars,
    filter_named_sightings,
)
from pushtide.analytics.words import top_words, build_vocabulary
from pushtide.functions.clock import tick_of
from pushtide.operators.dedup import first_by
from pushtide.operators.grouped import sum_by
from pushtide.operators.joins import broadcast_if_small
from pushtide.sinks.tables import MergeOnReadTable, SnapshotTable
from pushtide.sources.tables import SIGHTINGS
from pushtide.storage import checkpoint
from pushtide.streaming.arrivals import aggregate_updated_keys
from pushtide.streaming.hourly import HourlyLog, hours_since_epoch
from pushtide.streaming.job import StreamJob
from pushtide.streaming.vocabulary import RunningVocabulary, SparseVocabulary


def track_first_sighting_changes(sightings: DataFrame, *columns: str) -> DataFrame:
    """Return a stream of sightings that become their repository's first, with the given columns.

    `original` is null for a new repository. Otherwise it is the sighting initially counted for it.
    """
    sighting = build_ordered_struct("lang", *columns, "batch_time")
    updated_repos = aggregate_updated_keys(
        filter_named_sightings(sightings),
        ["full_name"],
        F.min(sighting).alias("first"),
        F.min(struct("batch_time", sighting.alias("sighting")))["sighting"].alias(
            "original"
        ),
    )
    changed = updated_repos.filter(col("first.batch_time") == col("now"))
    original = when(col("original.batch_time") != col("now"), col("original"))
    return changed.select("full_name", "first.*", original.alias("original"))


class RunningMetrics:
    """Language totals and word counts, updated incrementally from first-sighting changes."""

    def __init__(self, spark: SparkSession, output: str):
        self._late = HourlyLog(spark, f"{output}/late_firsts")
        self.totals = SnapshotTable(
            spark,
            f"{output}/totals",
            "lang string, repos bigint, star_sum decimal(38,0), star_count bigint",
        )
        self._vocabulary = RunningVocabulary(spark, output)

    def signed_changes(self, firsts: DataFrame, batch_id: int) -> DataFrame:
        """Return a batch's new first sightings with `sign` 1, and those they supersede with -1.

        A late row supersedes the original sighting, or the late row that already replaced it. Only
        late rows are logged, partitioned by the hour their repository was first processed. A batch
        therefore reads only the few late rows in those partitions, however long the stream has run.
        """
        added = firsts.drop("original").withColumn("sign", lit(1))
        late = firsts.filter(col("original").isNotNull())
        late = late.withColumn("hour", hours_since_epoch("original.batch_time"))
        hours = {hour for (hour,) in late.select("hour").distinct().collect()}
        if not hours:
            return added
        originals, late = late.select("full_name", "original.*"), late.drop("original")
        logged = self._late.read(
            late.schema, lambda hour: hour in hours, before=batch_id
        )
        previous = (
            logged.drop("hour")
            .join(originals, "full_name", "semi")
            .unionByName(originals)
        )
        superseded = checkpoint(
            first_by(previous, ["full_name"], SIGHTING_ORDER_COLUMNS)
        )
        self._late.append(late, batch_id)
        return added.unionByName(superseded.withColumn("sign", lit(-1)))

    def add_totals(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Commit and return the language totals after the batch."""
        combined = self.totals.read(before=batch_id).unionByName(
            compute_language_totals(changes, sign="sign")
        )
        return self.totals.replace(
            sum_by(combined, "lang").filter(col("repos") > 0), batch_id
        )

    def add_words(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Commit the batch's word counts and return the counts needed to rank the top words."""
        return self._vocabulary.add(build_vocabulary(changes, sign="sign"), batch_id)

    def tick_by_tick(
        self, grid: DataFrame, changes: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the cumulative dashboard for each row of a batch's `tick`, `lang`, `pushed` grid.

        Data that predates the grid, from earlier batches or late rows, counts in its first tick.
        """
        (start_seconds,) = grid.select(unix_seconds(F.min("tick"))).first()
        first_tick = timestamp_seconds(lit(start_seconds))
        tick = greatest(tick_of("seen_at"), first_tick).alias("tick")
        counts = checkpoint(build_vocabulary(changes, tick, sign="sign"))
        previous_state = self._before(grid, counts, batch_id)
        totals, previous_counts = (
            df.withColumn("tick", first_tick) for df in previous_state
        )
        totals = totals.unionByName(compute_language_totals(changes, tick, sign="sign"))
        return build_cumulative_dashboard(
            grid, totals, counts.unionByName(previous_counts)
        )

    def _before(
        self, grid: DataFrame, counts: DataFrame, batch_id: int
    ) -> tuple[DataFrame, ...]:
        """Return the pre-batch totals and word counts needed for the grid's languages."""
        return self.totals.read(before=batch_id), self._vocabulary.contenders(
            counts, batch_id
        )


class SparseMetrics(RunningMetrics):
    """Running metrics that append deltas, for when each batch updates few of many languages."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.totals = MergeOnReadTable(
            spark, self.totals.path, self.totals.schema, lambda df: sum_by(df, "lang")
        )
        self._vocabulary = SparseVocabulary(spark, output)

    def add_totals(self, changes: DataFrame, batch_id: int) -> DataFrame:
        self.totals.add(compute_language_totals(changes, sign="sign"), batch_id)
        return self.totals.read().filter(col("repos") > 0)

    def _before(
        self, grid: DataFrame, counts: DataFrame, batch_id: int
    ) -> tuple[DataFrame, ...]:
        languages = broadcast_if_small(grid.select("lang").distinct())
        totals = self.totals.parts(before=batch_id).join(languages, "lang", "semi")
        return totals, self._vocabulary.contenders(counts, batch_id, languages)


class TotalsStream(StreamJob):
    """Maintain each language's repository count and average stars in the `totals` table."""

    source = SIGHTINGS

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.figures = RunningMetrics(spark, output)

    def streams(self, rows: DataFrame) -> dict[str, DataFrame]:
        return {"firsts": track_first_sighting_changes(rows, "stargazers_count")}

    def commit(self, batch_id: int, firsts: DataFrame) -> None:
        self.figures.add_totals(self.figures.signed_changes(firsts, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.figures.totals.read().select("lang", "repos", compute_avg_stars())


class TopWordsStream(StreamJob):
    """Maintain each language's ten most frequent words in the `top_words` table."""

    source = SIGHTINGS

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.figures = RunningMetrics(spark, output)
        self.top_words = SnapshotTable(
            spark,
            f"{output}/top_words",
            "lang string, word_rank bigint, word string, n bigint",
        )

    def streams(self, rows: DataFrame) -> dict[str, DataFrame]:
        return {"firsts": track_first_sighting_changes(rows, "description")}

    def commit(self, batch_id: int, firsts: DataFrame) -> None:
        counts = self.figures.add_words(
            self.figures.signed_changes(firsts, batch_id), batch_id
        )
        self.top_words.write(top_words(counts), batch_id)

    def result(self) -> DataFrame:
        return self.top_words.read()
