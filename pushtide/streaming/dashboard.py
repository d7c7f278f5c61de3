"""The main streaming job, which builds one dashboard snapshot per batch from raw feed lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from pushtide.analytics.dashboard import (
    DASHBOARD_SCHEMA,
    format_top_words,
    assemble_dashboard,
    filter_languages_with_words,
)
from pushtide.analytics.pushes import count_pushed_repos, is_pushed_in_same_tick
from pushtide.functions.clock import TICK_SECONDS, tick_of
from pushtide.functions.languages import TRACKED_LANGUAGES, bucket_language
from pushtide.operators.ticks import last_period
from pushtide.session import run_concurrently
from pushtide.sinks.tables import DeduplicatedLogTable, SnapshotTable
from pushtide.sources import feed
from pushtide.sources.pages import page_entries
from pushtide.sources.tables import FEED, PAGES
from pushtide.streaming.job import StreamJob, with_shared_shuffle
from pushtide.streaming.totals import RunningMetrics, track_first_sighting_changes


def drop_entry_values(entries: DataFrame) -> DataFrame:
    """Drop value columns, keeping `full_name` only for valid records pushed in their own tick."""
    is_recent_push = feed.is_valid_record() & is_pushed_in_same_tick("received_at")
    masked = entries.withColumn("full_name", when(is_recent_push, col("full_name")))
    return masked.drop("pushed_at", "stargazers_count", "description")


class OpenTickState:
    """Track the repositories pushed in the latest tick, which later batches may still add to.

    A *tick event* is a row of `tick`, `lang` and `full_name`. An event with a null name only
    records that the tick was observed.
    """

    def __init__(self, spark: SparkSession, output: str):
        schema = "tick timestamp, lang string, full_name string"
        self.table = SnapshotTable(spark, f"{output}/last_tick", schema)

    def onwards(self, tick_events: DataFrame, batch_id: int) -> DataFrame:
        """Return all events for the tick that was open before this batch and for later ticks."""
        stored = self.table.read(before=batch_id)
        is_closed = col("tick") < last_period(stored, "tick", TICK_SECONDS)
        return stored.unionByName(tick_events.filter(~is_closed.eqNullSafe(True)))

    def advance(self, tick_events: DataFrame, batch_id: int) -> DataFrame:
        """Commit and return the events for the latest tick."""
        combined = self.table.read(before=batch_id).unionByName(tick_events)
        latest = combined.filter(
            col("tick") == last_period(combined, "tick", TICK_SECONDS)
        )
        return self.table.replace(latest.distinct(), batch_id)


class DashboardStream(StreamJob):
    """Publish each language's total, recent pushes, mean stars and top words after every batch.

    The `snapshot` table is written last, from the same batch's state, so the four metrics are
    always consistent. Invalid lines and records go to `quarantine`.
    """

    source = FEED
    decode = staticmethod(feed.decode_lines)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        languages: Sequence[str] = TRACKED_LANGUAGES,
    ):
        super().__init__(spark, output)
        self.languages = languages
        self.figures = RunningMetrics(spark, output)
        self.open_tick = OpenTickState(spark, output)
        self.quarantine = DeduplicatedLogTable(
            spark, f"{output}/quarantine", feed.QUARANTINE_SCHEMA
        )
        self.snapshot = SnapshotTable(
            spark, f"{output}/snapshot", f"tick timestamp, {DASHBOARD_SCHEMA}"
        )

    def streams(self, source_df: DataFrame) -> dict[str, DataFrame]:
        entries = with_shared_shuffle(self.decode(source_df))
        sightings = feed.extract_feed_sightings(entries).withColumn(
            "lang", bucket_language(self.languages)
        )
        return {
            "firsts": track_first_sighting_changes(
                sightings, "stargazers_count", "description"
            ),
            "entries": drop_entry_values(entries),
        }

    def commit(self, batch_id: int, firsts: DataFrame, entries: DataFrame) -> None:
        dashboard = self.advance(
            self.figures.signed_changes(firsts, batch_id), entries, batch_id
        )
        self.snapshot.write(filter_languages_with_words(dashboard), batch_id)

    def result(self) -> DataFrame:
        return format_top_words(self.snapshot.read().drop("tick"))

    def advance(
        self, changes: DataFrame, entries: DataFrame, batch_id: int
    ) -> DataFrame:
        """Commit a batch to state and return the dashboard for all languages, with its `tick`."""
        totals, word_counts, recent_events, _ = run_concurrently(
            self.spark,
            lambda: self.figures.add_totals(changes, batch_id),
            lambda: self.figures.add_words(changes, batch_id),
            lambda: self.open_tick.advance(self.marks(entries), batch_id),
            lambda: self.quarantine.write(feed.get_rejected_entries(entries), batch_id),
        )
        dashboard = assemble_dashboard(
            totals, count_pushed_repos(recent_events).filter("pushed > 0"), word_counts
        )
        return dashboard.withColumn(
            "tick", last_period(recent_events, "tick", TICK_SECONDS)
        )

    def marks(self, entries: DataFrame) -> DataFrame:
        tick = tick_of("received_at")
        lang = bucket_language(self.languages)
        return entries.select(tick.alias("tick"), lang.alias("lang"), "full_name")


class PageDashboardStream(DashboardStream):
    """Build the dashboard directly from search pages, using the last request's minute as the tick.

    A collector's feed is deduplicated by repository, so a downstream dashboard misses repeat
    pushes. This job reads every item.
    """

    source = PAGES
    decode = staticmethod(page_entries)
