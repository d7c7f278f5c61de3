"""Streaming jobs that process each feed line exactly once, despite duplicate or late delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from pushtide.functions.clock import tick_of
from pushtide.functions.languages import TRACKED_LANGUAGES, bucket_language
from pushtide.functions.numbers import coalesce_zero, widen_count
from pushtide.operators.grouped import sum_by
from pushtide.session import run_concurrently
from pushtide.sinks.tables import (
    LogTable,
    PartitionedTable,
    SnapshotTable,
    partition_by_day,
)
from pushtide.sources import feed
from pushtide.sources.tables import FEED
from pushtide.storage import staged
from pushtide.streaming.arrivals import StreamDeduplicator
from pushtide.streaming.job import StreamJob


def _track_line_ids(deduplicator: StreamDeduplicator, lines: DataFrame) -> DataFrame:
    """Track line IDs for deduplication, keeping the line text out of the state store."""
    return deduplicator.follow(lines.select("line_id", "received_at"), "received_at")


class FeedIngestStream(StreamJob):
    """Ingest the feed into `records` and `quarantine`, with per-tick audit counts in `account`."""

    source = FEED

    def __init__(self, spark: SparkSession, output: str, max_delay: int | None = None):
        super().__init__(spark, output)
        self._new = StreamDeduplicator(spark, output, max_delay)
        self.records = LogTable(spark, f"{output}/records", feed.RECORDS_SCHEMA)
        self.quarantine = LogTable(
            spark, f"{output}/quarantine", feed.QUARANTINE_SCHEMA
        )
        self.account = PartitionedTable(
            spark,
            f"{output}/account",
            "tick timestamp, line_count bigint, bad_lines bigint, good_records bigint, "
            "bad_records bigint",
            partition_by_day("tick"),
        )

    def streams(self, source_df: DataFrame) -> dict[str, DataFrame]:
        return {"lines": source_df, "ids": _track_line_ids(self._new, source_df)}

    def commit(self, batch_id: int, lines: DataFrame, ids: DataFrame) -> None:
        new_ids = self._new.take(ids, batch_id)
        new_lines = lines.dropDuplicates(["line_id"]).join(new_ids, "line_id", "semi")
        with staged(feed.decode_lines(new_lines)) as entries:
            is_bad_line = col("reason") == "bad_line"
            counts = entries.groupBy(tick_of("received_at").alias("tick")).agg(
                count_if(feed.is_first_in_line()).alias("line_count"),
                count_if(is_bad_line).alias("bad_lines"),
                count_if(feed.is_valid_record()).alias("good_records"),
                count_if(~is_bad_line).alias("bad_records"),
            )
            run_concurrently(
                self.spark,
                lambda: self.records.write(feed.get_valid_records(entries), batch_id),
                lambda: self.quarantine.write(
                    feed.get_rejected_entries(entries), batch_id
                ),
            )
            self.account.merge(counts, lambda df: sum_by(df, "tick"), batch_id)

    def result(self) -> DataFrame:
        return self.account.read()


class NaiveTotalsStream(StreamJob):
    """Maintain simple running sums in the `totals` table for an already deduplicated feed.

    Every valid record is counted. Push counts are cumulative and include future-dated pushes.
    Unknown languages are assigned to the last entry of `languages`.
    """

    source = FEED

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        languages: Sequence[str] = TRACKED_LANGUAGES,
        max_delay: int | None = None,
    ):
        super().__init__(spark, output)
        self.languages = languages
        self._new = StreamDeduplicator(spark, output, max_delay)
        self.totals = SnapshotTable(
            spark,
            f"{output}/totals",
            "lang string, repos bigint, pushed_total bigint, star_sum decimal(38,0), "
            "star_count bigint",
        )

    def streams(self, source_df: DataFrame) -> dict[str, DataFrame]:
        entries_with_lang = feed.decode_lines(source_df).filter(col("lang").isNotNull())
        return {
            "entries": entries_with_lang.drop("full_name", "description", "line"),
            "ids": _track_line_ids(self._new, source_df),
        }

    def commit(self, batch_id: int, entries: DataFrame, ids: DataFrame) -> None:
        new_ids = self._new.take(ids, batch_id)
        is_valid = feed.is_valid_record()
        stars = when(is_valid, col("stargazers_count"))
        is_recent_push = is_valid & (col("pushed_at") >= tick_of("received_at"))
        increments = (
            entries.distinct()
            .join(new_ids, "line_id", "semi")
            .groupBy(
                bucket_language(self.languages, default=self.languages[-1]).alias(
                    "lang"
                )
            )
            .agg(
                count_if(is_valid).alias("repos"),
                count_if(is_recent_push).alias("pushed_total"),
                coalesce_zero(F.sum(widen_count(stars))).alias("star_sum"),
                count(stars).alias("star_count"),
            )
        )
        combined = self.totals.read(before=batch_id).unionByName(increments)
        self.totals.write(sum_by(combined, "lang"), batch_id)

    def result(self) -> DataFrame:
        return self.totals.read().withColumn(
            "star_sum", col("star_sum").try_cast("bigint")
        )
