"""Batch and streaming readers for the landing tables, always with an explicit schema.

The append-only tables have at-least-once delivery: rows with the same id are exact duplicates.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftright, xxhash64
from pyspark.sql.types import StructType

from pushtide.storage import is_file, escape_glob

FORMATS = ("parquet", "orc", "json", "text")

# A malformed document inside a row is quarantined downstream; a corrupt landing file fails the job.
_READ_OPTIONS = {"timeZone": "UTC", "mode": "FAILFAST"}


@dataclass(frozen=True)
class SourceTable:
    """The name and schema of an input table."""

    name: str
    schema: str

    def path_in(self, data_dir: str) -> str:
        """Return the table's path under the root data directory."""
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from the root data directory."""
        return self._open(spark.read, self.path_in(data_dir), "parquet")

    def read(self, spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
        """Read the table from a file, folder or glob pattern."""
        if fmt in ("parquet", "orc"):
            # With an explicit schema, reading the wrong table would fill missing columns with null.
            actual_cols = spark.read.load(path, fmt).columns
            if missing_cols := [
                c for c in StructType.fromDDL(self.schema).names if c not in actual_cols
            ]:
                raise ValueError(
                    f"{path} is not {self.name}: it lacks {', '.join(missing_cols)}"
                )
        return self._open(spark.read, path, fmt)

    def stream(
        self,
        spark: SparkSession,
        path: str,
        fmt: str = "parquet",
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream the table from a file, folder or glob pattern, oldest files first."""
        reader = spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if is_file(spark, path):
            # The file stream source accepts a single file only when its path is a glob pattern.
            parent, separator, file_name = path.rpartition("/")
            path = f"{escape_glob(parent)}{separator}{{{escape_glob(file_name)}}}"
        return self._open(reader, path, fmt)

    def _open(self, reader, path: str, fmt: str) -> DataFrame:
        if fmt == "text":
            raise ValueError(f"{self.name} cannot be read from plain text")
        return (
            reader.format(fmt).schema(self.schema).options(**_READ_OPTIONS).load(path)
        )


class FeedTable(SourceTable):
    """The feed source table, which can also be read from plain text files.

    For text input, `received_at` is the file modification time. `line_id` is a hash of the file
    path plus the line's position, so every line gets its own id, in file order.
    """

    def _open(self, reader, path: str, fmt: str) -> DataFrame:
        if fmt != "text":
            return super()._open(reader, path, fmt)

        def assign_line_ids(batches):
            """Assign sequential ids within each file block, which a task reads in order."""
            lines_per_block = Counter()
            for batch in batches:
                line_ids = batch["line_id"].to_numpy().copy()
                blocks = np.unique(line_ids, return_index=True, return_counts=True)
                for block_id, start, length in zip(*blocks):
                    line_ids[start : start + length] += lines_per_block[
                        block_id
                    ] + np.arange(length)
                    lines_per_block[block_id] += length
                yield batch.set_column(0, "line_id", pa.array(line_ids))

        # A block of n bytes has at most n + 1 lines, so doubling the offset prevents id overlap.
        file_hash = shiftright(xxhash64("_metadata.file_path"), 1)
        lines_df = reader.text(path).select(
            (file_hash + 2 * col("_metadata.file_block_start")).alias("line_id"),
            col("_metadata.file_modification_time").alias("received_at"),
            col("value").alias("line"),
        )
        return lines_df.mapInArrow(assign_line_ids, self.schema)


SIGHTINGS = SourceTable(
    "repo_sightings",
    "sighting_id bigint, seen_at timestamp, lang string, full_name string, "
    "pushed_at timestamp, stargazers_count bigint, description string",
)
FEED = FeedTable("feed_lines", "line_id bigint, received_at timestamp, line string")
PAGES = SourceTable(
    "search_pages",
    "page_id bigint, poller_id bigint, fetched_at timestamp, lang string, body string",
)
POSTS = SourceTable(
    "dashboard_posts",
    "post_id bigint, board_id bigint, posted_at timestamp, payload string",
)
LANGUAGES = SourceTable("language_list", "lang string, tracked boolean")
