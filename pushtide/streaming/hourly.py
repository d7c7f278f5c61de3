"""State partitioned by hour, so that each batch reads only the partitions it needs."""

from __future__ import annotations

from collections.abc import Callable
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, unix_seconds
from pyspark.sql.types import StructType

from pushtide.functions.clock import HOUR
from pushtide.storage import glob, read_folders


def hours_since_epoch(timestamp: Column | str) -> Column:
    """Return the number of whole hours from the Unix epoch to `timestamp`."""
    return floor(unix_seconds(timestamp) / HOUR)


class HourlyLog:
    """An append-only Parquet table partitioned by `hour`.

    Writes are at-least-once: a replayed batch may append duplicates. Query it only with
    duplicate-insensitive aggregates, such as `min` and `bit_or`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append `df`, tagged with the batch ID. It must have an integer `hour` column."""
        with_batch_id = df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        with_batch_id.write.parquet(self._path, "append", partitionBy="hour")

    def read(
        self, schema: StructType, hour_filter: Callable[[int], bool], before: int
    ) -> DataFrame:
        """Read rows with a batch ID below `before` from the partitions matching `hour_filter`.

        Files in other partitions are not listed.
        """
        partitions = glob(self._spark, self._path, "hour=*")
        selected_paths = [
            path
            for path in partitions
            if hour_filter(int(basename(path).removeprefix("hour=")))
        ]
        read_schema = StructType(schema.fields[:]).add("batch_id", "long")
        df = read_folders(self._spark, selected_paths, read_schema, basePath=self._path)
        return df.filter(col("batch_id") < before).select(*schema.names)
