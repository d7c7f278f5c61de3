"""Production dashboard streams that publish on every trigger, even when there is no new input."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    current_timestamp,
    inline,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from pushtide.analytics.dashboard import (
    DASHBOARD_SCHEMA,
    format_top_words,
    reindex_by_languages,
    filter_languages_with_words,
)
from pushtide.analytics.pushes import count_pushed_repos, fill_missing_ticks
from pushtide.functions.clock import TICK_SECONDS, tick_of
from pushtide.functions.languages import TRACKED_LANGUAGES
from pushtide.jobs.reports import extend_run_log, show_analyses
from pushtide.operators.dedup import last_by
from pushtide.operators.ticks import generate_ticks, get_tick_span
from pushtide.session import run_concurrently, create_small_dataframe
from pushtide.sinks.formats import (
    build_dashboard_document,
    build_dashboard_posts,
    format_log_line,
    build_report_lines,
)
from pushtide.sinks.tables import MergeOnReadTable, LogTable, SnapshotTable
from pushtide.sources.tables import POSTS
from pushtide.storage import checkpoint
from pushtide.streaming.dashboard import DashboardStream


class LiveDashboardStream(DashboardStream):
    """Production dashboard stream that also prints, logs, reports and posts every batch.

    The text outputs are `document` (the JSON for the web page), `report` and `run_log`. The board
    stream can consume the `posts` log. While the feed is idle, the job's time advances from the
    last line by elapsed wall-clock time, so an outage shows up as minutes with zero pushes.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        languages: Sequence[str] = TRACKED_LANGUAGES,
        board_id: int = 0,
    ):
        super().__init__(spark, output, languages)
        self.board_id = board_id
        self.analyses = SnapshotTable(spark, f"{output}/analyses", self.snapshot.schema)
        self.document = SnapshotTable(
            spark, f"{output}/document", "payload string", "text"
        )
        self.report = SnapshotTable(spark, f"{output}/report", "line string", "text")
        self.posts = LogTable(spark, f"{output}/posts", POSTS.schema)
        # Epoch seconds: first and last line arrival times, and when the job last processed a line.
        self.heard = SnapshotTable(
            spark, f"{output}/heard", "first bigint, last bigint, at bigint"
        )
        self._on_timer = False

    def start(
        self, rows: DataFrame, checkpoint: str, every: int | None = TICK_SECONDS
    ) -> StreamingQuery:
        self._on_timer = every is not None
        return super().start(rows, checkpoint, every)

    def streams(self, rows: DataFrame) -> dict[str, DataFrame]:
        # Emit a heartbeat row per trigger so that Spark runs a batch even without new files.
        heartbeats = self.spark.readStream.format("rate-micro-batch").option(
            "rowsPerBatch", 1
        )
        now = unix_seconds(current_timestamp()).alias("now")
        return {
            **super().streams(rows),
            "clock": heartbeats.load(numPartitions=1).select(now),
        }

    def commit(
        self, batch_id: int, firsts: DataFrame, entries: DataFrame, clock: DataFrame
    ) -> None:
        if not entries.isEmpty():
            changes = self.figures.signed_changes(firsts, batch_id)
            dashboard, arrival_times = run_concurrently(
                self.spark,
                lambda: self.analyses.replace(
                    self.advance(changes, entries, batch_id), batch_id
                ),
                lambda: self._hear(entries, batch_id),
            )
            self._publish(dashboard, arrival_times.first, arrival_times.last, batch_id)
        elif self._on_timer and (
            arrival_times := self.heard.read(before=batch_id).first()
        ):
            now = arrival_times.last + max(0, clock.first().now - arrival_times.at)
            dashboard = self.analyses.read(before=batch_id)
            if now // TICK_SECONDS > arrival_times.last // TICK_SECONDS:
                dashboard = self.keep_quiet(
                    dashboard,
                    self._span(arrival_times.last + TICK_SECONDS, now),
                    batch_id,
                )
            self._publish(dashboard, arrival_times.first, now, batch_id)

    def keep_quiet(
        self, dashboard: DataFrame, span: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the dashboard with push counts reset to zero after a span of idle ticks."""
        return dashboard.withColumn("pushed", lit(0))

    def _hear(self, entries: DataFrame, batch_id: int):
        received_at = unix_seconds("received_at")
        now = unix_seconds(current_timestamp())
        combined = self.heard.read(before=batch_id).union(
            entries.select(received_at, received_at, now)
        )
        bounds = (
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("at").alias("at"),
        )
        return self.heard.replace(combined.agg(*bounds), batch_id).first()

    def _span(self, start_time: int, end_time: int) -> DataFrame:
        bounds = create_small_dataframe(
            self.spark, [(start_time, end_time)], "first_tick bigint, last_tick bigint"
        )
        return bounds.select(
            *(tick_of(timestamp_seconds(c)).alias(c) for c in bounds.columns)
        )

    def _publish(
        self, dashboard: DataFrame, start_time: int, now: int, batch_id: int
    ) -> None:
        span = self._span(start_time, now)
        tick = tick_of(timestamp_seconds(lit(now)))
        dashboard = dashboard.drop("tick")
        tracked = reindex_by_languages(dashboard, self.languages)
        post_rows = tracked.withColumns({"board_id": lit(self.board_id), "tick": tick})
        run_concurrently(
            self.spark,
            lambda: self.snapshot.write(
                filter_languages_with_words(dashboard).withColumn("tick", tick),
                batch_id,
            ),
            lambda: self.document.write(build_dashboard_document(tracked), batch_id),
            lambda: self.posts.write(
                build_dashboard_posts(post_rows, batch_id), batch_id
            ),
            lambda: self.report.write(
                build_report_lines(tracked, span, self.languages), batch_id
            ),
            lambda: extend_run_log(span, self.output),
        )
        print(
            f"Batch {batch_id}, {span.select(format_log_line('last_tick')).first()[0]}"
        )
        show_analyses(dashboard)


class MinuteAnalysesStream(LiveDashboardStream):
    """Live dashboard stream that also stores the four analyses per minute in the `minutes` table.

    Lines are expected in arrival order. A late line is counted from the currently open minute.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        languages: Sequence[str] = TRACKED_LANGUAGES,
        board_id: int = 0,
    ):
        super().__init__(spark, output, languages, board_id)
        self.minutes = MergeOnReadTable(
            spark,
            f"{output}/minutes",
            f"tick timestamp, {DASHBOARD_SCHEMA}, batch_id bigint",
            lambda df: last_by(df, ["tick", "lang"], ["batch_id"]),
        )

    def advance(
        self, changes: DataFrame, entries: DataFrame, batch_id: int
    ) -> DataFrame:
        def upsert_minutes() -> None:
            marks = self.open_tick.onwards(self.marks(entries), batch_id)
            push_counts = checkpoint(count_pushed_repos(marks))
            grid = fill_missing_ticks(
                push_counts, get_tick_span(push_counts, "tick"), self.languages
            )
            minutes = self.figures.tick_by_tick(grid, changes, batch_id)
            self.minutes.add(minutes.withColumn("batch_id", lit(batch_id)), batch_id)

        update_dashboard = partial(super().advance, changes, entries, batch_id)
        return run_concurrently(self.spark, update_dashboard, upsert_minutes)[0]

    def keep_quiet(
        self, dashboard: DataFrame, span: DataFrame, batch_id: int
    ) -> DataFrame:
        dashboard = super().keep_quiet(dashboard, span, batch_id)
        tracked = reindex_by_languages(dashboard.drop("tick"), self.languages)
        rows = tracked.select(collect_list(struct("*"))).scalar()
        minutes = (
            generate_ticks(span).withColumn("rows", rows).select("tick", inline("rows"))
        )
        self.minutes.add(minutes.withColumn("batch_id", lit(batch_id)), batch_id)
        return dashboard

    def result(self) -> DataFrame:
        """Return the per-minute analyses from the first feed line to the last."""
        last_arrival = (
            self.heard.read().select(timestamp_seconds(F.max("last"))).scalar()
        )
        return format_top_words(
            self.minutes.read().filter(col("tick") <= last_arrival).drop("batch_id")
        )
