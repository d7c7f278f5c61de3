from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor, raise_error

from pushtide.operators.grouped import sum_by
from pushtide.session import default_settings
from pushtide.sinks import tables
from pushtide.sinks.tables import (
    LogTable,
    PartitionedTable,
    SnapshotTable,
    read_published,
)
from pushtide.storage import new_scratch_path, get_checkpoint_root, staged
from tests.helpers import make_dataframe, to_sorted_rows

SCHEMA = "key bigint, n bigint"


def rows(spark, *pairs):
    return make_dataframe(spark, SCHEMA, list(pairs))


def create_partitioned_table(spark, path):
    return PartitionedTable(spark, str(path), SCHEMA, ("tens", floor(col("key") / 10)))


def test_readers_ignore_failed_and_incomplete_writes(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    assert table.read().collect() == []
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))

    table.write(rows(spark, (1, 1)))
    with pytest.raises(Exception, match="half way"):
        table.write(
            rows(spark, (1, 2)).withColumn("n", raise_error("half way").cast("bigint"))
        )
    table.write(rows(spark, (1, 3)))
    next(tmp_path.glob("commit=*1-*/_SUCCESS")).unlink()
    assert (
        to_sorted_rows(table.read())
        == to_sorted_rows(read_published(spark, str(tmp_path)))
        == [(1, 1)]
    )

    assert to_sorted_rows(table.replace(rows(spark, (1, 4)))) == [(1, 4)]
    assert to_sorted_rows(table.read(before=1)) == [(1, 1)]


def test_write_is_idempotent_per_commit_number(spark, tmp_path):
    log_table = LogTable(spark, str(tmp_path), SCHEMA)
    for commit_number in (0, 1, 1):
        log_table.write(rows(spark, (commit_number, 1)), commit_number)
    assert to_sorted_rows(log_table.read()) == [(0, 1), (1, 1)]
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_table_path_supports_special_characters(spark, tmp_path):
    table = create_partitioned_table(spark, tmp_path / "out [x] {a,b} 100%")
    table.write(rows(spark, (1, 1)))
    assert to_sorted_rows(table.read()) == [(1, 1)]


def test_only_affected_partitions_are_rewritten(spark, tmp_path):
    table = create_partitioned_table(spark, tmp_path)
    table.write(rows(spark, (1, 1), (11, 1), (12, 1), (21, 1), (22, 1)))
    table.merge(
        rows(spark, (11, 5), (13, 5)), lambda combined_df: sum_by(combined_df, "key")
    )
    table.upsert(rows(spark, (12, 7)), ["key"])
    table.write(rows(spark, (21, 9)))
    assert to_sorted_rows(table.read()) == [(1, 1), (11, 6), (12, 7), (13, 5), (21, 9)]
    assert to_sorted_rows(
        tables.read_partitioned(spark, str(tmp_path))
    ) == to_sorted_rows(table.read())
    assert len(list(tmp_path.glob("commit=*/tens=0"))) == 1


def test_writer_removes_only_its_own_superseded_commits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "KEPT_STATES", 2)
    create_partitioned_table(spark, tmp_path).write(rows(spark, (11, 0)))
    table = create_partitioned_table(spark, tmp_path)
    table.write(rows(spark, (1, 1)))
    for n in range(2, 6):
        table.write(rows(spark, (11, n)))
    assert list(table.commits()) == [0, 1, 4, 5]
    assert table.superseded() == [table.commits()[0]]
    assert to_sorted_rows(table.read(before=5)) == [(1, 1), (11, 4)]


def test_staged_table_uses_scratch_dir_and_is_deleted_on_exit(spark):
    with staged(rows(spark, (1, 1))) as staged_df:
        assert to_sorted_rows(staged_df) == [(1, 1)]
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
    assert (
        staging_dir.parent
        == Path(new_scratch_path(spark, "any").removeprefix("file:")).parent
    )
    assert not staging_dir.exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_default_settings_respect_session_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_read_log_skips_incomplete_commits(spark, tmp_path):
    LogTable(spark, str(tmp_path), SCHEMA).write(rows(spark, (1, 1)))
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    rows(spark, (2, 2)).write.options(**no_marker_options).parquet(
        f"{tmp_path}/commit=0000000001-x"
    )
    assert to_sorted_rows(tables.read_log(spark, str(tmp_path))) == [(1, 1)]


def test_merge_on_read_table_skips_replayed_and_compacted_increments(spark, tmp_path):
    table = tables.MergeOnReadTable(
        spark, f"{tmp_path}/t", SCHEMA, lambda df: sum_by(df, "key"), 2
    )
    for commit_number in (0, 1, 1, 2):
        table.add(rows(spark, (1, 1), (1, 10)), commit_number)
    assert to_sorted_rows(table.parts()) == [(1, 11), (1, 22)]
    assert to_sorted_rows(table.read()) == [(1, 33)]


def test_merge_on_read_table_removes_its_own_old_increments(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "KEPT_STATES", 2)
    table = tables.MergeOnReadTable(
        spark, f"{tmp_path}/t", SCHEMA, lambda df: sum_by(df, "key"), 2
    )
    for _ in range(5):
        table.add(rows(spark, (1, 1)))
    assert list(table.increments.commits()) == [2, 3, 4]
    assert to_sorted_rows(table.read()) == [(1, 5)]
