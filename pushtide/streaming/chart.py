"""Streaming job that updates the dashboard's line chart from the feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from pushtide.analytics.pushes import (
    fill_missing_ticks,
    build_line_chart,
    is_pushed_in_same_tick,
)
from pushtide.functions.clock import tick_of
from pushtide.functions.languages import TRACKED_LANGUAGES
from pushtide.operators.grouped import sum_by
from pushtide.operators.ticks import get_tick_span
from pushtide.sinks.tables import PartitionedTable, partition_by_day
from pushtide.sources.feed import decode_lines, is_valid_record
from pushtide.sources.tables import FEED
from pushtide.streaming.arrivals import StreamDeduplicator
from pushtide.streaming.job import StreamJob


class PushChartStream(StreamJob):
    """Maintain push counts per tick and tracked language in the `points` table.

    A late feed line updates the tick it belongs to. The resulting chart spans the first feed line
    to the last, with missing ticks filled in.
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
        self.points = PartitionedTable(
            spark,
            f"{output}/points",
            "tick timestamp, lang string, pushed bigint",
            partition_by_day("tick"),
        )

    def streams(self, source_df: DataFrame) -> dict[str, DataFrame]:
        # Entries that don't count as pushes still record their tick, with a null language and name.
        is_push = is_valid_record() & is_pushed_in_same_tick("received_at")
        is_push &= col("lang").isin(*self.languages)
        tick_events = decode_lines(source_df).select(
            tick_of("received_at").alias("tick"),
            *(when(is_push, col(name)).alias(name) for name in ("lang", "full_name")),
        )
        return {"marks": self._new.follow(tick_events, "tick")}

    def commit(self, batch_id: int, marks: DataFrame) -> None:
        pushed = col("full_name").isNotNull().cast("bigint").alias("pushed")
        increments = self._new.take(marks, batch_id).select("tick", "lang", pushed)
        self.points.merge(increments, lambda df: sum_by(df, "tick", "lang"), batch_id)

    def result(self) -> DataFrame:
        points = self.points.read()
        filled_points = fill_missing_ticks(
            points, get_tick_span(points, "tick"), self.languages
        )
        return build_line_chart(filled_points, self.languages)
