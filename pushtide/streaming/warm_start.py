"""A streaming job that bootstraps its state from historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from pushtide.analytics.dashboard import WORD_LIST_TYPE, format_top_words
from pushtide.analytics.repos import compute_avg_stars
from pushtide.analytics.words import build_top_word_lists
from pushtide.functions.clock import TICK_SECONDS
from pushtide.operators.grouped import sum_by, union_all
from pushtide.session import run_concurrently
from pushtide.sinks.tables import DeduplicatedLogTable, SnapshotTable
from pushtide.sources import feed
from pushtide.sources.records import as_sightings
from pushtide.sources.tables import FEED, SIGHTINGS
from pushtide.storage import glob, escape_glob
from pushtide.streaming.job import StreamJob, with_shared_shuffle
from pushtide.streaming.totals import RunningMetrics, track_first_sighting_changes


class WarmStartStream(StreamJob):
    """Bootstrap from historical sightings, then add only new repositories from the feed.

    The history runs as the first batch of the same query. This loads its repository names into
    Spark's state store, so no later batch or run rereads it. Per-language metrics are written to
    `snapshot`, and invalid lines and records to `quarantine`.
    """

    source = FEED

    def __init__(self, spark: SparkSession, output: str, history: str):
        super().__init__(spark, output)
        self.history = history
        self.figures = RunningMetrics(spark, output)
        self.quarantine = DeduplicatedLogTable(
            spark, f"{output}/quarantine", feed.QUARANTINE_SCHEMA
        )
        self.snapshot = SnapshotTable(
            spark,
            f"{output}/snapshot",
            "lang string, stored_repos bigint, fed_repos bigint, avg_stars double, "
            f"top_words {WORD_LIST_TYPE}",
        )

    def start(
        self, rows: DataFrame, checkpoint: str, every: int | None = TICK_SECONDS
    ) -> StreamingQuery:
        # A checkpoint needs the same sources in every run, so the unused one gets an empty glob.
        empty_glob = f"{escape_glob(checkpoint)}/no-input/*"
        if not glob(self.spark, checkpoint, "commits/[0-9]*"):
            # Do a batch read first to fail fast if the path contains no sightings.
            SIGHTINGS.read(self.spark, self.history)
            history = SIGHTINGS.stream(self.spark, self.history)
            bootstrap_entries = _build_entries(
                history, FEED.stream(self.spark, empty_glob)
            )
            super().start(bootstrap_entries, checkpoint, None).awaitTermination()
        live_entries = _build_entries(SIGHTINGS.stream(self.spark, empty_glob), rows)
        return super().start(live_entries, checkpoint, every)

    def streams(self, rows: DataFrame) -> dict[str, DataFrame]:
        # Historical sightings sort before all feed records, regardless of timestamp.
        ordered = rows.withColumn("turn", struct("fed", "received_at"))
        sightings = as_sightings(
            ordered.filter(feed.is_valid_record()), "turn", feed.ENTRY_KEY
        )
        return {
            "firsts": track_first_sighting_changes(
                sightings, "stargazers_count", "description"
            ),
            "rejected": feed.get_rejected_entries(rows),
        }

    def commit(self, batch_id: int, firsts: DataFrame, rejected: DataFrame) -> None:
        changes = self.figures.signed_changes(firsts, batch_id)
        totals, counts, _ = run_concurrently(
            self.spark,
            lambda: self.figures.add_totals(changes, batch_id),
            lambda: self.figures.add_words(changes, batch_id),
            lambda: self.quarantine.write(rejected, batch_id),
        )
        previous = self.snapshot.read(before=batch_id).select("lang", "stored_repos")
        stored_repos = previous.union(
            changes.filter("NOT seen_at.fed").select("lang", "sign")
        )
        dashboard = sum_by(union_all(totals, stored_repos), "lang").withColumns(
            {
                "fed_repos": col("repos") - col("stored_repos"),
                "avg_stars": compute_avg_stars(),
            }
        )
        self.snapshot.write(
            dashboard.join(build_top_word_lists(counts), "lang", "left"), batch_id
        )

    def result(self) -> DataFrame:
        return format_top_words(self.snapshot.read())


def _build_entries(history: DataFrame, lines: DataFrame) -> DataFrame:
    """Union decoded feed lines with historical sightings as single-record lines (`fed` false)."""
    history_entries = history.withColumnsRenamed(
        {"sighting_id": "line_id", "seen_at": "received_at"}
    )
    history_entries = history_entries.withColumns(
        {"array_no": lit(0), "record_no": lit(1), "fed": lit(False)}
    )
    feed_entries = with_shared_shuffle(feed.decode_lines(lines)).withColumn(
        "fed", lit(True)
    )
    return union_all(history_entries, feed_entries)
