"""Multi-tenant streaming pipeline in which each poller is an installation with its own board."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    explode,
    lit,
    split,
    struct,
    substring_index,
    when,
)

from pushtide.analytics.boards import extract_language_metrics
from pushtide.analytics.pushes import count_pushed_repos
from pushtide.functions.clock import tick_of
from pushtide.functions.languages import TRACKED_LANGUAGES, bucket_language
from pushtide.operators.dedup import last_by
from pushtide.session import run_concurrently
from pushtide.sinks.formats import build_dashboard_posts
from pushtide.sinks.tables import LogTable, DeduplicatedLogTable
from pushtide.sources import feed
from pushtide.sources.pages import page_entries
from pushtide.sources.records import RECORD_FIELDS
from pushtide.sources.tables import PAGES, POSTS
from pushtide.storage import checkpoint
from pushtide.streaming.collector import MAX_ECHOED_LINES, FeedSink
from pushtide.streaming.dashboard import OpenTickState, drop_entry_values
from pushtide.streaming.job import StreamJob, with_shared_shuffle
from pushtide.streaming.totals import SparseMetrics, track_first_sighting_changes


def _make_board_key(board_id: Column | str, value: Column | str) -> Column:
    """Prefix a name or language with its board ID, so all boards can share the metrics tables."""
    return concat(board_id, lit(":"), value)


def _extract_board_id(key_col: str) -> Column:
    return substring_index(key_col, ":", 1).cast("bigint")


def _extract_key_value(key_col: str) -> Column:
    return split(key_col, ":", 2)[1]


class PerPollerDashboardStream(StreamJob):
    """Post each poller's dashboard to its board for every minute in which it fetched a page.

    `BoardStream` can consume the `posts` log table. A minute that continues into the next batch is
    posted again. Each valid page also becomes a printed `feed` line containing the valid records
    new to its poller. Invalid pages and items go to `quarantine`. Pages are expected in time order.

    Each batch computes and writes metrics only for its own boards, regardless of how many are idle.
    """

    source = PAGES

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        languages: Sequence[str] = TRACKED_LANGUAGES,
        echo: int = MAX_ECHOED_LINES,
    ):
        super().__init__(spark, output)
        self.languages = languages
        self.figures = SparseMetrics(spark, output)
        self.open_tick = OpenTickState(spark, output)
        self.feed = FeedSink(spark, output, echo)
        self.posts = LogTable(spark, f"{output}/posts", POSTS.schema)
        self.quarantine = DeduplicatedLogTable(
            spark, f"{output}/quarantine", feed.QUARANTINE_SCHEMA
        )

    def streams(self, source_df: DataFrame) -> dict[str, DataFrame]:
        entries = with_shared_shuffle(page_entries(source_df))
        key_cols = {"lang": bucket_language(self.languages), "full_name": "full_name"}
        keyed_entries = entries.withColumns(
            {name: _make_board_key("poller_id", col) for name, col in key_cols.items()}
        )
        return {
            "firsts": track_first_sighting_changes(
                feed.extract_feed_sightings(keyed_entries), *RECORD_FIELDS[1:]
            ),
            "entries": drop_entry_values(entries),
            "new_pages": self.feed.new_pages(source_df),
        }

    def commit(
        self, batch_id: int, firsts: DataFrame, entries: DataFrame, new_pages: DataFrame
    ) -> None:
        changes = self.figures.signed_changes(firsts, batch_id)
        tick = tick_of("received_at")
        lang_key = _make_board_key("poller_id", "lang")
        tick_events = entries.select(
            tick.alias("tick"), lang_key.alias("lang"), "full_name"
        )
        run_concurrently(
            self.spark,
            lambda: self._post(changes, tick_events, batch_id),
            lambda: self._send_lines(firsts, entries, new_pages, batch_id),
            lambda: self.figures.add_totals(changes, batch_id),
            lambda: self.figures.add_words(changes, batch_id),
            lambda: self.open_tick.advance(tick_events, batch_id),
            lambda: self.quarantine.write(feed.get_rejected_entries(entries), batch_id),
        )

    def result(self) -> DataFrame:
        """Return the metrics from the last post for each board and minute."""
        final_posts = last_by(self.posts.read(), ["board_id", "posted_at"], ["post_id"])
        return extract_language_metrics(
            final_posts, self.languages, "posted_at"
        ).select("board_id", "posted_at", "lang", "repos", "pushed", "avg_stars")

    def _post(self, changes: DataFrame, tick_events: DataFrame, batch_id: int) -> None:
        active_boards = tick_events.groupBy(
            _extract_board_id("lang").alias("board")
        ).agg(F.min("tick").alias("since"))
        join_condition = (_extract_board_id("lang") == F.col("board")) & (
            F.col("tick") >= F.col("since")
        )
        push_counts = count_pushed_repos(
            self.open_tick.onwards(tick_events, batch_id)
        ).join(active_boards, join_condition, "semi")
        exploded = push_counts.withColumn("tracked", explode(lit(list(self.languages))))
        lang_key = _make_board_key(_extract_board_id("lang"), "tracked")
        lang_pushes = when(F.col("lang") == lang_key, F.col("pushed")).otherwise(0)
        grid = checkpoint(
            exploded.select("tick", lang_key.alias("lang"), lang_pushes.alias("pushed"))
        )
        dashboards = self.figures.tick_by_tick(grid, changes, batch_id)
        dashboards = dashboards.withColumns(
            {"board_id": _extract_board_id("lang"), "lang": _extract_key_value("lang")}
        )
        self.posts.write(build_dashboard_posts(dashboards, batch_id), batch_id)

    def _send_lines(
        self, firsts: DataFrame, entries: DataFrame, new_pages: DataFrame, batch_id: int
    ) -> None:
        items = firsts.withColumn("full_name", _extract_key_value("full_name")).select(
            F.col("sighting_id.line_id").alias("page_id"),
            F.col("sighting_id.record_no").alias("item_no"),
            struct(*RECORD_FIELDS).alias("record"),
        )
        valid_page_entries = entries.filter("reason IS NULL OR record_no > 0")
        pages = valid_page_entries.withColumnsRenamed(
            {"line_id": "page_id", "received_at": "fetched_at"}
        )
        self.feed.send(pages, new_pages, items, batch_id)
