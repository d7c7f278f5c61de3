"""Base class for streaming jobs: a single query whose micro-batches are committed to tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline_outer, struct
from pyspark.sql.streaming import StreamingQuery

from pushtide.functions.clock import TICK_SECONDS
from pushtide.operators.grouped import union_all
from pushtide.session import default_settings, is_local
from pushtide.sources.tables import SourceTable
from pushtide.storage import glob, staged

# RocksDB keeps state on executor disks; changelog checkpointing uploads only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A job that streams from one source table and maintains tables under an output folder.

    `streams` defines the streaming transformations, including any Spark-managed state. `commit`
    writes each micro-batch as table commits versioned by batch ID, and reads prior state only from
    earlier commits. This makes replays idempotent: a batch retried after a failure writes only
    what is still missing.
    """

    source: SourceTable

    # Staging runs a batch's stateful operators exactly once, even when a replay has nothing left
    # to write. Jobs whose streams are simple projections can re-read their input instead.
    stages_batches = True

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def streams(self, source_df: DataFrame) -> dict[str, DataFrame]:
        """Return the streams derived from the source, keyed by name."""

    @abstractmethod
    def commit(self, batch_id: int, **batch_dfs: DataFrame) -> None:
        """Commit one micro-batch, given a DataFrame for each named stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main result as of the last complete commit."""

    def start(
        self,
        source_df: DataFrame,
        checkpoint_dir: str,
        every: int | None = TICK_SECONDS,
    ) -> StreamingQuery:
        """Start or resume the query.

        `every` is the trigger interval in seconds. If None, process the available input and stop.
        """
        self._check_same_run(checkpoint_dir)
        streams = self.streams(source_df)
        multiplexed = union_all(
            *(df.select(struct("*").alias(name)) for name, df in streams.items())
        )
        trigger = (
            {"processingTime": f"{every} seconds"} if every else {"availableNow": True}
        )
        writer = (
            multiplexed.writeStream.outputMode("update")
            .foreachBatch(partial(self._on_batch, list(streams)))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
        )
        with default_settings(self.spark, self._settings()):
            return writer.start()

    def catch_up(self, source_df: DataFrame, checkpoint_dir: str) -> None:
        """Process all input that has arrived since the checkpoint, then stop."""
        self.start(source_df, checkpoint_dir, every=None).awaitTermination()

    def _on_batch(
        self, stream_names: list[str], multiplexed: DataFrame, batch_id: int
    ) -> None:
        with (
            staged(multiplexed, self.spark)
            if self.stages_batches
            else nullcontext(multiplexed)
        ) as batch_df:
            batch_dfs = {
                name: batch_df.filter(col(name).isNotNull()).select(f"{name}.*")
                for name in stream_names
            }
            self.commit(batch_id, **batch_dfs)

    def _settings(self) -> dict[str, str]:
        if not is_local(self.spark):
            return _STATE_STORE_SETTINGS
        cores = str(self.spark.sparkContext.defaultParallelism)
        return {**_STATE_STORE_SETTINGS, "spark.sql.shuffle.partitions": cores}

    def _check_same_run(self, checkpoint_dir: str) -> None:
        """Raise on a mismatched output and checkpoint, as batch IDs are checkpoint-specific."""
        output_commits = glob(self.spark, self.output, "*/commit=*")
        if output_commits and not glob(self.spark, checkpoint_dir, "offsets/[0-9]*"):
            raise ValueError(
                f"{self.output} was not written with the checkpoint {checkpoint_dir}"
            )
        if not output_commits and glob(self.spark, checkpoint_dir, "commits/[0-9]*"):
            raise ValueError(
                f"{self.output} lacks the batches that {checkpoint_dir} has processed"
            )


def with_shared_shuffle(stream: DataFrame) -> DataFrame:
    """Add a shuffle that downstream branches reuse instead of re-reading the input.

    Spark reuses an exchange only between identical plans. Rows are therefore shuffled as a single
    struct, and a generator blocks predicate pushdown from each branch.
    """
    packed = stream.select(array(struct("*")).alias("row")).hint("repartition")
    return packed.select(inline_outer("row"))
