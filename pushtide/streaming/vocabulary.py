"""Exact streaming top-k words without a full vocabulary scan in every batch.

Every batch appends its counts to the `vocabulary` table, which is rarely read. `recent_words` holds
each language's most frequent words ("leaders") as of the last scan, plus all deltas since. At that
scan, no other word exceeded the lowest leader count, so the top k are exact as long as k leaders
stay above that count plus the largest increase of any non-leader. A language's leaders are
recomputed early only if this bound no longer holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    greatest,
    least,
    lit,
    size,
    sort_array,
    when,
)

from pushtide.analytics.words import NUM_TOP_WORDS, top_words
from pushtide.operators.grouped import sum_by, union_all
from pushtide.operators.joins import broadcast_if_small
from pushtide.sinks.tables import MergeOnReadTable, SnapshotTable
from pushtide.storage import checkpoint


class RunningVocabulary:
    """Track the top `leaders` words per language, refreshed at least once per `every` batches."""

    def __init__(
        self, spark: SparkSession, output: str, leaders: int = 200, every: int = 60
    ):
        self._leaders = leaders
        self.counts = MergeOnReadTable(
            spark,
            f"{output}/vocabulary",
            "lang string, word string, n bigint",
            _sum_word_counts,
            every,
        )
        # `settled` is a leader's count as of the last refresh, and 0 for non-leaders.
        self.recent = SnapshotTable(
            spark,
            f"{output}/recent_words",
            "lang string, word string, settled bigint, added bigint",
        )

    def add(self, counts: DataFrame, batch_id: int) -> DataFrame:
        """Commit a batch's counts, which may be negative, and return counts exact for the top k."""
        self.counts.add(counts, batch_id)
        if (
            not self.recent.commits(before=batch_id)
            or self.counts.base.last_number() == batch_id
        ):
            recent = self._chosen(self.counts.read())
        else:
            added = self.counts.increments.read_newest().withColumnRenamed("n", "added")
            combined = union_all(self._recent(batch_id), added)
            recent = checkpoint(sum_by(combined, "lang", "word"))
            if (stale_languages := self._in_doubt(recent)) is not None:
                leaders = self._chosen(self._all_counts(stale_languages, batch_id + 1))
                recent = recent.join(stale_languages, "lang", "anti").union(leaders)
        return _as_counts(self.recent.replace(recent, batch_id)).filter("n > 0")

    def contenders(
        self, changes: DataFrame, batch_id: int, languages: DataFrame | None = None
    ) -> DataFrame:
        """Return pre-batch counts, exact for any word that may be in the top k during the batch.

        Assumes the worst case: all leader decrements and non-leader increments in `changes` are
        applied first. If `languages` is given, the result is restricted to those languages.
        """
        recent = self._recent(batch_id, languages)
        n, zero = col("n"), lit(0)
        deltas = changes.select(
            "lang",
            "word",
            greatest(n, zero).alias("gain"),
            least(n, zero).alias("loss"),
        )
        worst_delta = when(col("settled") > 0, col("loss")).otherwise(col("gain"))
        combined = sum_by(union_all(recent, deltas), "lang", "word")
        stale_languages = self._in_doubt(
            combined.withColumn("added", col("added") + worst_delta)
        )
        if stale_languages is None:
            return _as_counts(recent)
        valid_counts = _as_counts(recent.join(stale_languages, "lang", "anti"))
        return valid_counts.union(self._all_counts(stale_languages, batch_id))

    def _recent(self, before: int, languages: DataFrame | None = None) -> DataFrame:
        return _filter_languages(self.recent.read(before), languages)

    def _in_doubt(self, recent: DataFrame) -> DataFrame | None:
        """Return the languages whose top k may include a non-leader, or None if there are none."""
        base_count = col("settled")
        added = col("added")
        is_leader = base_count > 0
        language_stats = recent.groupBy("lang").agg(
            sort_array(collect_list(when(is_leader, base_count + added)), False).alias(
                "leaders"
            ),
            (
                F.min(when(is_leader, base_count))
                + F.max(when(is_leader, 0).otherwise(added))
            ).alias("bar"),
        )
        # A language below the leader limit had no other words at the last refresh.
        at_capacity = size("leaders") == self._leaders
        bound_violated = get("leaders", NUM_TOP_WORDS - 1) <= col("bar")
        stale_languages = language_stats.filter(at_capacity & bound_violated).select(
            "lang"
        )
        return (
            None if stale_languages.isEmpty() else broadcast_if_small(stale_languages)
        )

    def _all_counts(self, languages: DataFrame, before: int) -> DataFrame:
        return _sum_word_counts(
            self.counts.parts(before).join(languages, "lang", "semi")
        )

    def _chosen(self, counts: DataFrame) -> DataFrame:
        leaders = top_words(counts, k=self._leaders)
        return leaders.select(
            "lang", "word", col("n").alias("settled"), lit(0).alias("added")
        )


class SparseVocabulary(RunningVocabulary):
    """Running word counts for when each batch updates few of many languages.

    Each batch appends its deltas to `recent_words`. Unaffected languages are neither shuffled nor
    rewritten, except during a full refresh of the leaders.
    """

    def __init__(
        self, spark: SparkSession, output: str, leaders: int = 200, every: int = 60
    ):
        super().__init__(spark, output, leaders, every)
        self.recent = MergeOnReadTable(
            spark, self.recent.path, self.recent.schema, _sum_recent_changes, every
        )

    def add(self, counts: DataFrame, batch_id: int) -> DataFrame:
        """Commit a batch's counts and return counts exact for the top k of its languages."""
        self.counts.add(counts, batch_id)
        added = self.counts.increments.read_newest().withColumnRenamed("n", "added")
        changes = added.withColumn("settled", lit(0))
        languages = broadcast_if_small(changes.select("lang").distinct())
        base_table = self.recent.base
        if (
            not base_table.commits(before=batch_id)
            or self.counts.base.last_number() == batch_id
        ):
            base_table.write(self._chosen(self.counts.read()), batch_id)
        else:
            recent = checkpoint(
                _sum_recent_changes(
                    union_all(self._recent(batch_id, languages), changes)
                )
            )
            if (stale_languages := self._in_doubt(recent)) is not None:
                negated_columns = {name: -col(name) for name in ("settled", "added")}
                leaders = self._chosen(self._all_counts(stale_languages, batch_id + 1))
                changes = union_all(
                    changes,
                    _filter_languages(recent, stale_languages).withColumns(
                        negated_columns
                    ),
                    leaders,
                )
            self.recent.add(changes, batch_id)
        return _as_counts(self._recent(batch_id + 1, languages)).filter("n > 0")

    def _recent(self, before: int, languages: DataFrame | None = None) -> DataFrame:
        return _sum_recent_changes(
            _filter_languages(self.recent.parts(before), languages)
        )


def _filter_languages(df: DataFrame, languages: DataFrame | None) -> DataFrame:
    return df if languages is None else df.join(languages, "lang", "semi")


def _sum_recent_changes(recent: DataFrame) -> DataFrame:
    return sum_by(recent, "lang", "word").filter("settled != 0 OR added != 0")


def _sum_word_counts(counts: DataFrame) -> DataFrame:
    return sum_by(counts, "lang", "word").filter("n != 0")


def _as_counts(recent: DataFrame) -> DataFrame:
    return recent.select("lang", "word", (col("settled") + col("added")).alias("n"))
