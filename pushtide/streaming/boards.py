"""Streaming jobs that consume dashboard posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from pushtide.analytics.boards import (
    latest_posts,
    format_report_body,
    build_run_reports,
    extract_language_metrics,
    turning_posts,
    add_total_repos,
)
from pushtide.functions.clock import HOUR, floor_time
from pushtide.functions.languages import TRACKED_LANGUAGES
from pushtide.operators.grouped import union_all
from pushtide.operators.joins import broadcast_if_small
from pushtide.session import run_concurrently
from pushtide.sinks.tables import (
    MergeOnReadTable,
    DeduplicatedLogTable,
    PartitionedTextTable,
)
from pushtide.sources.posts import decode_posts, is_valid_post
from pushtide.sources.tables import POSTS
from pushtide.streaming.hourly import HourlyLog, hours_since_epoch
from pushtide.streaming.job import StreamJob

# Reports for a board with more runs than this are split across multiple files.
RUNS_PER_FILE = 1_000


class BoardStream(StreamJob):
    """Maintain each board's latest valid post in `latest`, and quarantine invalid posts.

    Each batch appends its latest post per board. Posts are merged on read, so a late-arriving
    older post never replaces a newer one.
    """

    source = POSTS

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        languages: Sequence[str] = TRACKED_LANGUAGES,
    ):
        super().__init__(spark, output)
        self.languages = languages
        self.latest = MergeOnReadTable(
            spark, f"{output}/latest", POSTS.schema, latest_posts
        )
        self.quarantine = DeduplicatedLogTable(
            spark, f"{output}/quarantine", POSTS.schema
        )

    def streams(self, source_df: DataFrame) -> dict[str, DataFrame]:
        return {
            "posts": decode_posts(source_df).select(
                *source_df.columns, is_valid_post().alias("usable")
            )
        }

    def commit(self, batch_id: int, posts: DataFrame) -> None:
        self.quarantine.write(posts.filter(~col("usable")), batch_id)
        self.latest.add(posts.filter("usable").drop("usable"), batch_id)

    def result(self) -> DataFrame:
        return extract_language_metrics(self.latest.read(), self.languages)


class RunReportStream(StreamJob):
    """Maintain a text report for every run of every board in `reports`, partitioned by board.

    The working state holds little more than the first and last post of each run. A late post can
    split a run, so all posts are also logged by hour, and a batch reads the hourly partitions
    around its late posts. Only reports for boards in the batch are rewritten. Invalid posts go to
    `quarantine`.
    """

    source = POSTS

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        languages: Sequence[str] = TRACKED_LANGUAGES,
    ):
        super().__init__(spark, output)
        self.languages = languages
        self._posts = HourlyLog(spark, f"{output}/posts")
        self.turning = MergeOnReadTable(
            spark,
            f"{output}/turning_posts",
            "board_id bigint, posted_at timestamp, all_repos decimal(28,0), post_id bigint, "
            "body array<string>, reach timestamp",
            turning_posts,
        )
        self.reports = PartitionedTextTable(
            spark, f"{output}/reports", "board_id bigint, line string"
        )
        self.quarantine = DeduplicatedLogTable(
            spark, f"{output}/quarantine", POSTS.schema
        )

    def streams(self, source_df: DataFrame) -> dict[str, DataFrame]:
        decoded = decode_posts(source_df, "repos", "avg_stars", "top_words")
        return {
            "posts": decoded.withColumn(
                "payload", when(~is_valid_post(), col("payload"))
            )
        }

    def commit(self, batch_id: int, posts: DataFrame) -> None:
        derived_cols = {
            "body": format_report_body(self.languages),
            "reach": floor_time("posted_at", HOUR),
        }
        valid_posts = add_total_repos(posts).withColumns(derived_cols)
        valid_posts = valid_posts.select(
            *self.turning.base.schema.names, hours_since_epoch("reach").alias("hour")
        )
        run_concurrently(
            self.spark,
            lambda: self.turning.add(
                self._with_neighbours(valid_posts, batch_id), batch_id
            ),
            lambda: self._posts.append(valid_posts.distinct(), batch_id),
            lambda: self.quarantine.write(posts.filter(~is_valid_post()), batch_id),
        )
        updated_boards = broadcast_if_small(valid_posts.select("board_id").distinct())
        report_lines = build_run_reports(
            self.turning.parts().join(updated_boards, "board_id", "semi")
        )
        repartitioned = report_lines.repartition(
            "board_id", floor(col("run_no") / RUNS_PER_FILE)
        )
        self.reports.write(
            repartitioned.sortWithinPartitions(*report_lines.columns), batch_id
        )

    def result(self) -> DataFrame:
        return build_run_reports(self.turning.parts())

    def _with_neighbours(self, posts: DataFrame, batch_id: int) -> DataFrame:
        """Add logged posts from the same and adjacent hours for boards that have a late post."""
        stored = self.turning.parts(before=batch_id).withColumnRenamed(
            "posted_at", "stored_at"
        )
        is_late = (F.min("posted_at") <= F.max("stored_at")).alias("is_late")
        boards = union_all(posts, stored).groupBy("board_id").agg(is_late)
        late_boards = broadcast_if_small(boards.filter("is_late"))
        post_hours = (
            posts.join(late_boards, "board_id", "semi")
            .select("hour")
            .distinct()
            .collect()
        )
        hours_to_read = {
            hour + offset for (hour,) in post_hours for offset in (-1, 0, 1)
        }
        logged_posts = self._posts.read(
            posts.schema, lambda hour: hour in hours_to_read, before=batch_id
        )
        return (
            logged_posts.join(late_boards, "board_id", "semi")
            .unionByName(posts)
            .drop("hour")
        )
