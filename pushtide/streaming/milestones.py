"""Star count milestone alerts. Sightings are expected to arrive in event-time order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from pushtide.analytics.repos import filter_named_sightings, build_ordered_stars
from pushtide.sinks.tables import LogTable
from pushtide.sources.tables import SIGHTINGS
from pushtide.streaming.arrivals import single_batch_time, aggregate_updated_keys
from pushtide.streaming.job import StreamJob

MILESTONES = (10, 100, 1_000, 10_000)


class MilestoneStream(StreamJob):
    """Add a row to `alerts` when a repository that started below a milestone first reaches it."""

    source = SIGHTINGS

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.alerts = LogTable(
            spark,
            f"{output}/alerts",
            "full_name string, milestone bigint, reached_at timestamp, stars bigint",
        )

    def streams(self, rows: DataFrame) -> dict[str, DataFrame]:
        def build_milestone_state(milestone: int) -> Column:
            reached = col("stargazers_count") >= milestone
            return struct(
                lit(milestone).alias("milestone"),
                F.min(when(reached, build_ordered_stars())).alias("sighting"),
                single_batch_time(reached).alias("reached_in"),
            )

        repos = aggregate_updated_keys(
            filter_named_sightings(rows).filter(col("stargazers_count").isNotNull()),
            ["full_name"],
            F.min(build_ordered_stars())["stars"].alias("first_stars"),
            array(*map(build_milestone_state, MILESTONES)).alias("milestones"),
        )
        crossed = repos.select(
            "full_name", "first_stars", "now", inline("milestones")
        ).filter(
            (col("reached_in") == col("now")) & (col("first_stars") < col("milestone"))
        )
        reached_at = col("sighting.seen_at").alias("reached_at")
        return {
            "alerts": crossed.select(
                "full_name", "milestone", reached_at, "sighting.stars"
            )
        }

    def commit(self, batch_id: int, alerts: DataFrame) -> None:
        self.alerts.write(alerts, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()
