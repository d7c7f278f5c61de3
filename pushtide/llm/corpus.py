"""Corpus table definitions and DataFrame helpers shared by all operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    crc32,
    max_by,
    to_json,
    transform,
    xxhash64,
)

from pushtide.session import default_settings
from pushtide.sources.tables import SourceTable
from pushtide.storage import read_folders, new_scratch_path, staged

DOCUMENTS = SourceTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = SourceTable("labels", "doc_id bigint, quality int, toxic int")
CONVERSATIONS = SourceTable(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)

NUM_FOLDS = 5

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Stage = Callable[[DataFrame], DataFrame]


def in_fold(fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string maps to `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS).eqNullSafe(
        fold
    )


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if a lambda in `func` references it."""
    return transform(array(value), lambda x: func(x))[0]


def get_unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of `df`."""
    name = "_spare"
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def add_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any with the same name."""
    temp_col = get_unused_column_name(df)
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({name: col(temp_col)[name] for name in fields}).drop(temp_col)


def deduplicate_by_id(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Keep the row with the lexicographically greatest text per id, dropping null ids.

    Checks for duplicates first to avoid shuffling the texts when the ids are already unique.
    """
    docs = docs.filter(col(key).isNotNull())
    if docs.groupBy(key).count().filter("count > 1").count() == 0:
        return docs
    row = max_by(F.struct("*"), F.struct("text", to_json(F.struct("*"))))
    return docs.groupBy(key).agg(row.alias("row")).select("row.*")


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and a 0/1 `label` for up to `max_rows` ids, sampled by hash.

    Null labels are ignored. If an id has several labels or texts, the maximum is used. The sampled
    labels are broadcast, so `max_rows` bounds the broadcast size.
    """
    valid_labels = labels.filter(col(label_col).isNotNull()).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg((F.max(label_col) > 0).cast("int").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


@contextmanager
def staging() -> Iterator[Stage]:
    """Yield a function that stages a DataFrame in shared storage until the context exits.

    Shuffle files are deleted as soon as a table is written, without waiting for Spark's cleanup.
    """

    def stage(df: DataFrame) -> DataFrame:
        with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            return stack.enter_context(staged(df))

    with ExitStack() as stack:
        yield stage


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back, truncating its lineage for downstream use."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "stored")
    df.write.parquet(path)
    return read_folders(spark, [path], df.schema)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
