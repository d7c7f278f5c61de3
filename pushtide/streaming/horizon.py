"""Streaming deduplication with bounded state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pushtide.analytics.repos import SIGHTING_ORDER_COLUMNS, filter_named_sightings
from pushtide.functions.clock import HOUR, add_seconds
from pushtide.operators.throttle import throttle
from pushtide.session import run_concurrently
from pushtide.sinks.tables import LogTable, SnapshotTable
from pushtide.sources.tables import SIGHTINGS
from pushtide.streaming.job import StreamJob

_SCHEMA = "sighting_id bigint, full_name string, seen_at timestamp, lang string"


class ThrottleStream(StreamJob):
    """Emit each repository to `passed` at most once per `horizon` seconds (an hour by default).

    Repositories are throttled independently. A sighting up to `max_delay` seconds late is still
    emitted unless it falls within `horizon` of an emitted one, so `remembered` retains only those
    emitted in the last `max_delay + horizon` seconds. Sightings that arrive any later cannot be
    evaluated and go to `late`. Spark's `dropDuplicatesWithinWatermark` is unsuitable because its
    state eviction depends on batch boundaries.
    """

    source = SIGHTINGS
    stages_batches = False

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        horizon: int = HOUR,
        max_delay: int = 2 * HOUR,
    ):
        super().__init__(spark, output)
        self.horizon = horizon
        self.max_delay = max_delay
        self.passed = LogTable(spark, f"{output}/passed", _SCHEMA)
        self.late = LogTable(spark, f"{output}/late", _SCHEMA)
        self.remembered = SnapshotTable(spark, f"{output}/remembered", _SCHEMA)

    def streams(self, source_df: DataFrame) -> dict[str, DataFrame]:
        return {
            "sightings": filter_named_sightings(source_df).select(
                *self.passed.schema.names
            )
        }

    def commit(self, batch_id: int, sightings: DataFrame) -> None:
        previous_state = self.remembered.read(before=batch_id)
        is_late = (col("seen_at") < self._oldest_judged(previous_state)).eqNullSafe(
            True
        )
        newly_emitted = throttle(
            sightings.filter(~is_late),
            "full_name",
            SIGHTING_ORDER_COLUMNS,
            self.horizon,
            previous_state,
        )
        emitted = previous_state.unionByName(newly_emitted)
        is_unexpired = add_seconds("seen_at", self.horizon) > self._oldest_judged(
            emitted
        )
        run_concurrently(
            self.spark,
            lambda: self.passed.write(newly_emitted, batch_id),
            lambda: self.remembered.write(emitted.filter(is_unexpired), batch_id),
            lambda: self.late.write(sightings.filter(is_late), batch_id),
        )

    def result(self) -> DataFrame:
        return self.passed.read()

    def _oldest_judged(self, emitted: DataFrame) -> Column:
        return emitted.select(add_seconds(F.max("seen_at"), -self.max_delay)).scalar()
