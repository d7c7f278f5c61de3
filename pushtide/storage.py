"""Helpers for persisting intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pushtide.session import is_local


def _hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for `path`, on any storage that Spark supports."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file."""
    file_system, hadoop_path = _hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match a Hadoop glob pattern."""
    file_system, hadoop_path = _hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def read_folders(
    spark: SparkSession,
    folders: Sequence[str],
    schema: StructType | None,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read `folders`, or return an empty DataFrame with `schema` if there are none."""
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.load(
        [escape_glob(folder) for folder in folders], fmt, schema, **options
    )


class TempFolder:
    """A uniquely named temporary folder. Only folders named this way are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def remove(self) -> None:
        file_system, hadoop_path = _hadoop_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names.

    Only a local session may go without one. It gets a new folder, which goes when the process ends.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="pushtide-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint root."""
    return TempFolder(spark, get_checkpoint_root(spark), prefix).path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and truncate its lineage."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(
    rows: DataFrame, spark: SparkSession | None = None, folders: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Stage `rows` as Parquet, yield it read back through `spark`, and delete it on exit.

    Unlike a checkpoint, the table is columnar and has size statistics, so readers scan only what
    they need and Spark broadcasts it only if it really is small. `folders` lists the partition
    columns; filters on them benefit from partition pruning.
    """
    spark = spark or rows.sparkSession
    staging_folder = TempFolder(spark, get_checkpoint_root(spark), "staged")
    try:
        rows.write.partitionBy(*folders).parquet(staging_folder.path)
        yield read_folders(spark, [staging_folder.path], rows.schema)
    finally:
        staging_folder.remove()
