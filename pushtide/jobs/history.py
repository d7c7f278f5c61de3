"""Jobs that maintain history tables, so that charts over long periods avoid scanning raw input."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pushtide.analytics.boards import build_chart_points
from pushtide.analytics.dashboard import format_top_words, build_dashboard_history
from pushtide.analytics.pushes import summarize_activity
from pushtide.analytics.repos import build_change_history
from pushtide.functions.languages import TRACKED_LANGUAGES
from pushtide.sinks.tables import PartitionedTable, partition_by_day, publish
from pushtide.storage import checkpoint


def get_snapshots_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the table of per-tick dashboard snapshots, partitioned by UTC day."""
    schema = (
        "tick timestamp, lang string, repos bigint, pushed bigint, avg_stars double, "
        "top_words string"
    )
    return PartitionedTable(
        spark, f"{output}/snapshots", schema, partition_by_day("tick")
    )


def backfill_dashboard(
    sightings: DataFrame, output: str, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """Upsert a dashboard snapshot for every tick. A rerun replaces only the ticks it computes."""
    table = get_snapshots_table(sightings.sparkSession, output)
    table.upsert(
        checkpoint(format_top_words(build_dashboard_history(sightings, languages))),
        ["tick"],
    )
    return table.read()


def get_activity_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the table of minute, hour and day rollups per language, partitioned by UTC day."""
    schema = (
        "grain string, period_start timestamp, lang string, sightings bigint, repos bigint, "
        "pushes bigint"
    )
    return PartitionedTable(
        spark, f"{output}/activity", schema, partition_by_day("period_start")
    )


def roll_up_activity(
    sightings: DataFrame, output: str, day: date | None = None
) -> DataFrame:
    """Aggregate sightings for one day or all days, overwriting only the affected partitions."""
    if day is not None:
        day_start = datetime.combine(day, time(), timezone.utc)
        seen_at = col("seen_at")
        sightings = sightings.filter(
            (seen_at >= day_start) & (seen_at < day_start + timedelta(days=1))
        )
    table = get_activity_table(sightings.sparkSession, output)
    table.write(summarize_activity(sightings))
    return table.read()


def record_versions(sightings: DataFrame, output: str) -> DataFrame:
    """Write every version of each repository's language and description to the `versions` table."""
    return publish(build_change_history(sightings), f"{output}/versions")


def chart_boards(
    posts: DataFrame, output: str, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """Write each board's line chart data points to the `chart_points` table."""
    return publish(build_chart_points(posts, languages), f"{output}/chart_points")
