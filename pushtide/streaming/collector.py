"""Streaming jobs over search pages. Pages are expected to arrive in fetch order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from pushtide.analytics.captures import (
    ITEM_ORDER_COLUMNS,
    extract_named_items,
    build_page_feed_lines,
)
from pushtide.analytics.pollers import SEARCH_KEYS, find_poll_gaps, get_request_outcomes
from pushtide.operators.grouped import with_group_aggregates
from pushtide.session import run_concurrently
from pushtide.sinks.tables import LogTable, DeduplicatedLogTable, SnapshotTable
from pushtide.sources.pages import (
    QUARANTINE_SCHEMA,
    decode_pages,
    is_valid_page,
    get_rejected_pages,
)
from pushtide.sources.tables import FEED, PAGES
from pushtide.streaming.arrivals import aggregate_new_keys
from pushtide.streaming.job import StreamJob, with_shared_shuffle

# Default limit on the number of feed lines printed per batch.
MAX_ECHOED_LINES = 1_000


class FeedSink:
    """Write one line per valid page to the `feed` log table and echo it to the console."""

    def __init__(self, spark: SparkSession, output: str, echo: int):
        self.table = LogTable(spark, f"{output}/feed", FEED.schema)
        self._echo = echo

    @staticmethod
    def new_pages(pages: DataFrame) -> DataFrame:
        """Return a stream of previously unseen page IDs."""
        return aggregate_new_keys(pages.select("page_id"), ["page_id"])

    def send(
        self,
        valid_pages: DataFrame,
        new_pages: DataFrame,
        items: DataFrame,
        batch_id: int,
    ) -> None:
        """Write one feed line per new valid page, containing that page's `items`."""
        pages = valid_pages.select("page_id", "fetched_at", "lang").distinct()
        lines = build_page_feed_lines(pages.join(new_pages, "page_id", "semi"), items)
        column_mapping = {"page_id": "line_id", "fetched_at": "received_at"}
        self.table.write(lines.withColumnsRenamed(column_mapping), batch_id)
        if self._echo:
            written = self.table.read_between(batch_id - 1, batch_id + 1)
            preview = (
                written.orderBy("received_at", "line_id")
                .select("line")
                .head(self._echo + 1)
            )
            for (line,) in preview[: self._echo]:
                print(line)
            if len(preview) > self._echo:
                print(
                    f"... and {written.count() - self._echo} more lines in {self.table.path}"
                )


class CollectorStream(StreamJob):
    """Forward each repository once, deduplicating by name across restarts.

    Records are written to `forwarded` without validation. Each valid page becomes a `feed` line
    containing only its new records, which is also printed. Error responses and malformed pages go
    to `quarantine`.
    """

    source = PAGES

    def __init__(self, spark: SparkSession, output: str, echo: int = MAX_ECHOED_LINES):
        super().__init__(spark, output)
        self.forwarded = LogTable(
            spark,
            f"{output}/forwarded",
            "full_name string, page_id bigint, lang string, pushed_at string, "
            "stargazers_count string, description string",
        )
        self.feed = FeedSink(spark, output, echo)
        self.quarantine = DeduplicatedLogTable(
            spark, f"{output}/quarantine", QUARANTINE_SCHEMA
        )

    def streams(self, source_df: DataFrame) -> dict[str, DataFrame]:
        first_item = F.min(struct(*ITEM_ORDER_COLUMNS, "lang", "record")).alias("item")
        pages = with_shared_shuffle(decode_pages(source_df, verbatim=True))
        return {
            "items": aggregate_new_keys(
                extract_named_items(pages), ["full_name"], first_item
            ).select("item.*"),
            "pages": pages.withColumn("items", F.slice("items", 1, 0)),
            "new_pages": self.feed.new_pages(source_df),
        }

    def commit(
        self, batch_id: int, items: DataFrame, pages: DataFrame, new_pages: DataFrame
    ) -> None:
        run_concurrently(
            self.spark,
            lambda: self.forwarded.write(
                items.select("page_id", "lang", "record.*"), batch_id
            ),
            lambda: self.feed.send(
                pages.filter(is_valid_page()), new_pages, items, batch_id
            ),
            lambda: self.quarantine.write(get_rejected_pages(pages), batch_id),
        )

    def result(self) -> DataFrame:
        return self.forwarded.read()


class PollGapStream(StreamJob):
    """Record each interval longer than a tick without a valid page in the `gaps` table.

    The `open` table carries each search's last valid page and subsequent failures between batches.
    Late pages that predate that valid page no longer affect the reported gaps.
    """

    source = PAGES

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.gaps = LogTable(
            spark,
            f"{output}/gaps",
            "poller_id bigint, lang string, gap_start timestamp, gap_end timestamp, "
            "failed_requests bigint",
        )
        self.open = SnapshotTable(
            spark,
            f"{output}/open",
            "page_id bigint, poller_id bigint, fetched_at timestamp, lang string, good boolean",
        )

    def streams(self, source_df: DataFrame) -> dict[str, DataFrame]:
        return {"outcomes": get_request_outcomes(source_df)}

    def commit(self, batch_id: int, outcomes: DataFrame) -> None:
        previous_state = self.open.read(before=batch_id)
        requests = previous_state.unionByName(outcomes)
        success_time = when(col("good"), col("fetched_at"))

        reported_until = previous_state.groupBy(*SEARCH_KEYS).agg(
            F.max(success_time).alias("until")
        )
        gaps = find_poll_gaps(requests).join(reported_until, SEARCH_KEYS, "left")
        is_new = col("until").isNull() | (col("gap_start") >= col("until"))
        with_last_success = with_group_aggregates(
            requests.distinct(), SEARCH_KEYS, "page_id", last=(F.max, success_time)
        )
        run_concurrently(
            self.spark,
            lambda: self.gaps.write(gaps.filter(is_new), batch_id),
            lambda: self.open.write(
                with_last_success.filter(col("fetched_at") >= col("last")), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.gaps.read()
