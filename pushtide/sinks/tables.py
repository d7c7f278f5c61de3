"""Versioned output tables stored as immutable commit folders.

Overwriting in place exposes partial results to readers, loses the table if the job fails, and
prevents a job from reading the data it replaces. Instead, every write is a regular Spark write to
a new folder, `<table>/commit=<number>-<random>`, which becomes visible once Spark adds the
`_SUCCESS` marker. Streams use the batch id as the commit number, so replays are idempotent.

Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from posixpath import basename, dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from pushtide.functions.clock import utc_date
from pushtide.storage import TempFolder, glob, escape_glob, read_folders

# Number of recent table versions to retain for replays and in-flight readers.
KEPT_STATES = 10


def _list_complete_commits(spark: SparkSession, path: str) -> list[str]:
    return [dirname(marker) for marker in glob(spark, path, "commit=*/_SUCCESS")]


def _list_latest_partitions(
    spark: SparkSession, path: str, commits: list[str]
) -> list[str]:
    """Return the latest folder for each partition across the given commits."""
    complete_commits = set(commits)
    folders = (
        f for f in glob(spark, path, "commit=*/*=*") if dirname(f) in complete_commits
    )
    return list({basename(folder): folder for folder in folders}.values())


class Table(ABC):
    """Base class for tables stored as numbered commits. Subclasses select the live folders."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        fmt: str = "parquet",
        folders: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._format = fmt
        self._folders = list(folders)
        self._written: list[TempFolder] = []

    def commits(self, before: int | None = None) -> dict[int, str]:
        """Return the complete commit folders keyed by commit number, in ascending order."""
        folders = _list_complete_commits(self.spark, self.path)
        folders_by_number = {
            int(basename(f).removeprefix("commit=").split("-")[0]): f for f in folders
        }
        return {
            n: folder
            for n, folder in folders_by_number.items()
            if before is None or n < before
        }

    def last_number(self, before: int | None = None) -> int:
        """Return the number of the latest complete commit, or -1 if there is none."""
        return max(self.commits(before), default=-1)

    def next_number(self) -> int:
        """Return the commit number following the latest complete commit."""
        return self.last_number() + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current version, or the one before a commit; empty if nothing was written."""
        return self._load(self._live_folders(list(self.commits(before).values())))

    def write(self, rows: DataFrame, commit_number: int | None = None) -> None:
        """Commit `rows` under the given or next number. No-op if that commit already exists."""
        commit_prefix = f"commit={self.next_number() if commit_number is None else commit_number:010d}"
        if glob(self.spark, self.path, f"{commit_prefix}-*/_SUCCESS"):
            return
        folder = TempFolder(self.spark, self.path, commit_prefix)
        (
            self._arrange(rows.select(*self.schema.names).to(self.schema))
            .write.format(self._format)
            .partitionBy(*self._folders)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .save(folder.path)
        )
        self._retire(folder)

    def superseded(self) -> list[str]:
        """Return the commit folders that can be expired because no retained version needs them."""
        older_commits = list(self.commits().values())[: 1 - KEPT_STATES]
        live_folders = self._live_folders(older_commits)
        referenced_folders = {*live_folders, *map(dirname, live_folders)}
        return [folder for folder in older_commits if folder not in referenced_folders]

    def _retire(self, latest_commit: TempFolder) -> None:
        """Delete superseded commits, but only those written by this instance."""
        self._written.append(latest_commit)
        if len(self._written) > KEPT_STATES:
            superseded_names = set(map(basename, self.superseded()))
            for folder in [f for f in self._written if f.name in superseded_names]:
                folder.remove()
                self._written.remove(folder)

    def _load(self, folders: Sequence[str]) -> DataFrame:
        df = read_folders(self.spark, folders, self.schema, self._format)
        return df.select(*self.schema.names)

    def _arrange(self, rows: DataFrame) -> DataFrame:
        return rows

    @abstractmethod
    def _live_folders(self, commits: list[str]) -> list[str]:
        """Return the folders that make up the table as of the given commits."""


class LogTable(Table):
    """An append-only table."""

    @property
    def pattern(self) -> str:
        """The glob pattern a downstream stream can use to read the log."""
        return f"{escape_glob(self.path)}/commit=*"

    def read_newest(self) -> DataFrame:
        """Read the rows appended by the latest commit."""
        return self._load(list(self.commits().values())[-1:])

    def read_between(self, after: int, before: int | None = None) -> DataFrame:
        """Read the rows appended between two commit numbers, both exclusive."""
        return self._load(
            [folder for n, folder in self.commits(before).items() if n > after]
        )

    def _live_folders(self, commits: list[str]) -> list[str]:
        return commits

    def _retire(self, latest_commit: TempFolder) -> None:
        """Do nothing, since log commits are never superseded."""


class DeduplicatedLogTable(LogTable):
    """An append-only table that deduplicates rows within and across commits."""

    def read(self, before: int | None = None) -> DataFrame:
        return super().read(before).distinct()

    def _arrange(self, rows: DataFrame) -> DataFrame:
        return rows.distinct()


class SnapshotTable(Table):
    """A table in which each commit is a full snapshot that replaces the previous one."""

    def _live_folders(self, commits: list[str]) -> list[str]:
        return commits[-1:]

    def replace(self, rows: DataFrame, commit_number: int | None = None) -> DataFrame:
        """Commit `rows` and return the stored table."""
        self.write(rows, commit_number)
        return self.read(None if commit_number is None else commit_number + 1)


class PartitionedTable(Table):
    """A table with dynamic partition overwrite: a commit replaces only the partitions it writes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        by: tuple[str, Column],
    ):
        self._partition_name, self._partition = by
        super().__init__(spark, path, schema, folders=[self._partition_name])

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        commit_number: int | None = None,
    ) -> None:
        """Rewrite the affected partitions as `combine(existing rows + updates_df)`."""
        self.write(
            combine(
                self._touched_by(updates_df, commit_number).unionByName(updates_df)
            ),
            commit_number,
        )

    def upsert(self, updates_df: DataFrame, keys: list[str]) -> None:
        """Upsert `updates_df` into the affected partitions, matching existing rows on `keys`."""
        self.write(
            self._touched_by(updates_df)
            .join(updates_df, keys, "anti")
            .unionByName(updates_df)
        )

    def _touched_by(
        self, updates_df: DataFrame, before: int | None = None
    ) -> DataFrame:
        """Read the stored partitions affected by `updates_df`. Triggers a scan of the updates."""
        partition_values = (
            updates_df.select(self._partition.cast("string")).distinct().collect()
        )
        folder_names = {
            f"{self._partition_name}={value}" for (value,) in partition_values
        }
        live_folders = self._live_folders(list(self.commits(before).values()))
        return self._load(
            [folder for folder in live_folders if basename(folder) in folder_names]
        )

    def _arrange(self, rows: DataFrame) -> DataFrame:
        # Rebalance to write one file per small partition and split large partitions.
        partitioned_df = rows.withColumn(self._partition_name, self._partition)
        return partitioned_df.hint("rebalance", self._partition_name)

    def _live_folders(self, commits: list[str]) -> list[str]:
        return _list_latest_partitions(self.spark, self.path, commits)


class PartitionedTextTable(Table):
    """A text table partitioned by key. Each commit replaces only the partitions it writes.

    The schema is the partition key followed by the line. Row order is preserved within each task.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(
            spark, path, schema, "text", StructType.fromDDL(schema).names[:1]
        )

    def _load(self, folders: Sequence[str]) -> DataFrame:
        key_field, line_field = self.schema.fields
        if not folders:
            return super()._load(folders)
        partition_value = regexp_extract(
            "_metadata.file_path", rf".*/{key_field.name}=([^/]*)/", 1
        )
        lines_df = read_folders(self.spark, folders, StructType([line_field]), "text")
        return lines_df.select(
            partition_value.cast(key_field.dataType).alias(key_field.name),
            line_field.name,
        )

    def _live_folders(self, commits: list[str]) -> list[str]:
        return _list_latest_partitions(self.spark, self.path, commits)


class _IncrementLog(LogTable):
    """A log whose commits are superseded once two base table snapshots include them."""

    def __init__(self, base_table: SnapshotTable):
        super().__init__(
            base_table.spark, f"{base_table.path}_increments", base_table.schema
        )
        self._base = base_table

    def superseded(self) -> list[str]:
        previous_snapshot_number = self._base.last_number(
            before=self._base.last_number()
        )
        return list(self.commits(before=previous_snapshot_number + 1).values())

    _retire = Table._retire


class MergeOnReadTable:
    """A keyed table that appends updates, so write cost depends only on the incoming data.

    Increments are appended to the log at `<path>_increments` and merged by `combine` at read time.
    Every `fold_every` commits they are compacted into a snapshot at `<path>`, and readers skip the
    compacted increments. `combine` must be able to merge its own output.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame],
        fold_every: int = 60,
    ):
        self.base = SnapshotTable(spark, path, schema)
        self.increments = _IncrementLog(self.base)
        self._combine = combine
        self._fold_every = fold_every

    def add(self, rows: DataFrame, commit_number: int | None = None) -> None:
        """Append `rows` under the given or next number unless already committed; compact if due."""
        commit_number = (
            self.increments.next_number() if commit_number is None else commit_number
        )
        self.increments.write(self._combine(rows), commit_number)
        if commit_number - self.base.last_number() >= self._fold_every:
            self.base.write(self._combine(self.parts(commit_number + 1)), commit_number)

    def parts(self, before: int | None = None) -> DataFrame:
        """Return the unmerged rows of the base snapshot and subsequent increments."""
        snapshot_number = self.base.last_number(before)
        return self.base.read(snapshot_number + 1).union(
            self.increments.read_between(snapshot_number, before)
        )

    def read(self) -> DataFrame:
        return self._combine(self.parts())


def partition_by_day(timestamp_col: str) -> tuple[str, Column]:
    """Return a partition spec for the UTC date of a timestamp column."""
    return "day", utc_date(timestamp_col)


def publish(
    rows: DataFrame, path: str, fmt: str = "parquet", folders: Sequence[str] = ()
) -> DataFrame:
    """Replace the table at `path` with `rows` and return the stored table."""
    schema = rows.schema.toNullable()
    return SnapshotTable(rows.sparkSession, path, schema, fmt, folders).replace(rows)


def read_published(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the latest complete commit of a snapshot table."""
    return _read_commit_folders(
        spark, path, _list_complete_commits(spark, path)[-1:], fmt
    )


def read_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read all complete commits of an append-only table."""
    return _read_commit_folders(spark, path, _list_complete_commits(spark, path), fmt)


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of each partition of a partitioned table."""
    return _read_commit_folders(
        spark,
        path,
        _list_latest_partitions(spark, path, _list_complete_commits(spark, path)),
    )


def _read_commit_folders(
    spark: SparkSession, path: str, folders: list[str], fmt: str = "parquet"
) -> DataFrame:
    if not folders:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return read_folders(spark, folders, None, fmt)
