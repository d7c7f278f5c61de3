"""Running NumPy code in Spark tasks on blocks of texts, and adding up what the tasks learn."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    floor,
    lit,
    spark_partition_id,
    struct,
)

from pushtide.llm.arrays import pack_rows, hash_rows, unpack_rows

# Small blocks stay in the processor's cache. Large ones suit work that is done once per distinct
# word. A task's memory follows the larger of a block and its longest text.
SMALL_BLOCK_BYTES = 1 << 19
LARGE_BLOCK_BYTES = 1 << 22

# The JVM and the worker each hold several copies of a batch, outside the heap. By default a batch
# of texts may have 64 MB; two large blocks are enough.
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 2 * LARGE_BLOCK_BYTES - SMALL_BLOCK_BYTES

VECTOR_CHUNK_SCHEMA = "stripe int, numbers binary"
_VECTOR_CHUNK_LENGTH = 1 << 15
_TASKS_PER_SUM = 1_000


def encode_utf8(column: str = "text") -> Column:
    """A column's bytes under the same name; none for null."""
    return coalesce(col(column).cast("binary"), lit(b"")).alias(column)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Unless the session has a limit. The setting stays, since a plan may be run at any time."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _MAX_BATCH_BYTES)


def iter_block_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Cut binary rows into runs of at most `size` bytes. A longer row is a run of its own."""
    # Rows weigh something by themselves, so that a run of empty ones is bounded too.
    ends = unpack_rows(texts)[1] + 64 * np.arange(len(texts) + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, int(np.searchsorted(ends, ends[start] + size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Cut batches by the bytes of their binary column `text`."""
    for batch in batches:
        for rows in iter_block_slices(batch["text"], size):
            yield batch[rows]


def map_blocks(
    function: Callable[..., object],
    returns: str,
    *columns: Column,
    size: int = SMALL_BLOCK_BYTES,
    bulky: bool = False,
) -> Column:
    """Apply a function to blocks of the columns, of which the first is binary.

    It returns an array, or a dict of arrays for a struct. `bulky` results leave the worker block
    by block; others are sent per batch, which lets several functions share one worker.
    """

    def results(batch: pa.StructArray) -> Iterator[pa.Array]:
        fields = batch.flatten()
        for rows in iter_block_slices(fields[0], size):
            result = function(*(field[rows] for field in fields))
            if isinstance(result, dict):
                result = pa.record_batch(result).to_struct_array()
            yield pa.array(result)

    def by_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(results(batch)))

    def by_block(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from results(batch)

    _limit_arrow_batch_size(SparkSession.active())
    runner = by_block if bulky else by_batch
    runner.__name__ = getattr(function, "func", function).__name__
    # Spark would copy a deterministic function into every filter on its result and run it twice.
    return arrow_udf(runner, returns).asNondeterministic()(struct(*columns))


def cache_per_worker[T](
    spark: SparkSession, build: Callable[..., T], *data: object
) -> Callable[[], T]:
    """A getter for `build(*data)`, which each Python worker builds once and keeps between tasks.

    The data are broadcast, so they are of a fixed size and of standard or NumPy types.
    """
    shared = spark.sparkContext.broadcast({"data": data})

    def get() -> T:
        state = shared.value
        if "built" not in state:
            state["built"] = build(*state["data"])
        return state["built"]

    return get


class Memo:
    """A function of binary keys that remembers its results, in about `size` bytes at most."""

    def __init__(self, function: Callable[[pa.Array], pa.Array], size: int = 64 << 20):
        self._function, self._size = function, size
        self._keys = pa.array([b""], pa.binary())
        self._values = function(self._keys)
        # The keys' hashes in rising order, and where each key stands.
        self._hashes = hash_rows(self._keys)
        self._places = np.zeros(1, np.int32)

    def __call__(self, keys: pa.Array) -> pa.Array:
        coded = keys.dictionary_encode()
        places = self._find_or_add(coded.dictionary)
        values = self._values.take(places).take(coded.indices)
        if (
            sum(part.nbytes for part in (self._keys, self._values, self._hashes))
            > self._size
        ):
            self._forget_half()
        return values

    def _find_or_add(self, keys: pa.Array) -> np.ndarray:
        hashes = hash_rows(keys)
        order = np.argsort(hashes)
        slots = np.empty(len(keys), np.int64)
        slots[order] = np.searchsorted(self._hashes, hashes[order])
        places = self._places.take(slots, mode="clip")
        new = pc.not_equal(self._keys.take(places), keys).to_numpy(zero_copy_only=False)
        if new.any():
            places[new] = len(self._keys) + np.arange(new.sum())
            self._values = pa.concat_arrays(
                [self._values, self._function(keys.filter(new))]
            )
            self._keys = pa.concat_arrays([self._keys, keys.filter(new)])
            order = order[new[order]]
            self._hashes = np.insert(self._hashes, slots[order], hashes[order])
            self._places = np.insert(self._places, slots[order], places[order])
        return places

    def _forget_half(self) -> None:
        """Common keys tend to come early, so the early half is the one worth keeping."""
        half = (len(self._keys) + 1) // 2
        kept = self._places < half
        self._keys, self._values = self._keys[:half], self._values[:half]
        self._hashes, self._places = self._hashes[kept], self._places[kept]


def split_vector_into_chunks(vector: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's vector as rows of `STRIPES`, for `vector_sum`. Stripes of zeros are left out."""
    for stripe, start in enumerate(range(0, len(vector), _VECTOR_CHUNK_LENGTH)):
        numbers = vector[start : start + _VECTOR_CHUNK_LENGTH]
        if numbers.any():
            yield _build_chunk_batch(stripe, numbers)


def _build_chunk_batch(stripe: int, numbers: np.ndarray) -> pa.RecordBatch:
    row = pack_rows(numbers.astype(np.float32), np.array([0, len(numbers)]))
    return pa.record_batch({"stripe": pa.array([stripe], pa.int32()), "numbers": row})


def _add_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        numbers = unpack_rows(batch["numbers"], np.float32)[0].reshape(len(batch), -1)
        stripe = batch["stripe"][0].as_py()
        total = total + numbers.sum(0, np.float64)
    yield _build_chunk_batch(stripe, total)


def tree_sum_vectors(parts: DataFrame, length: int) -> np.ndarray:
    """Add up the tasks' vectors in a tree. Only the `length` sums are collected."""
    _limit_arrow_batch_size(parts.sparkSession)
    branch = floor(spark_partition_id() / _TASKS_PER_SUM)
    branches = parts.withColumn("branch", branch).groupBy("stripe", "branch")
    sums = branches.applyInArrow(_add_stripes, VECTOR_CHUNK_SCHEMA).groupBy("stripe")
    total = np.zeros(length, np.float32)
    for stripe, numbers in sums.applyInArrow(
        _add_stripes, VECTOR_CHUNK_SCHEMA
    ).collect():
        total[stripe * _VECTOR_CHUNK_LENGTH :][:_VECTOR_CHUNK_LENGTH] = np.frombuffer(
            numbers, np.float32
        )
    return total
