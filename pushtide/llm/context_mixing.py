"""A language model based on logistic context mixing (Mahoney, 2005).

Text is predicted bit by bit. For each context order, the model counts the zeros and ones that
followed the preceding bytes. The resulting log-odds are mixed using a weight set that a gate
selects from the bit position and the confidence levels of the longest contexts. A final stage adds
a correction learned for each partial byte and bin of the mixed log-odds.

Each task trains online on its texts: it predicts, updates the weights from its errors, and only
then updates the counts. Weights are averaged across tasks, and counts are summed into a table with
one row per context, which grows with the input. The most frequent contexts are broadcast and the
rest are joined. The model is frozen for scoring, so each text is scored independently.

Text is normalized before prediction: A-Z are lowercased, words are joined by a single space, and a
line feed is appended as the end-of-text marker.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
)

from pushtide.functions.numbers import coalesce_zero
from pushtide.llm.arrays import reduce_rows, sigmoid, unpack_rows
from pushtide.llm.corpus import get_unused_column_name, staging, materialize_to_storage
from pushtide.llm.tasks import (
    LARGE_BLOCK_BYTES,
    VECTOR_CHUNK_SCHEMA,
    iter_block_slices,
    map_blocks,
    cache_per_worker,
    split_vector_into_chunks,
    encode_utf8,
    tree_sum_vectors,
)
from pushtide.llm.words import split_words

# Context lengths in bytes. Must be ascending and at most 7.
CONTEXT_ORDERS = (1, 2, 3, 4)

# Up to 2 ** TABLE_BITS counter pairs are broadcast, 16 per context. Does not affect scores.
TABLE_BITS = 22

# Above this many contexts, a task flushes the counts of the least frequent ones to the table.
MAX_CONTEXTS_PER_TASK = 1 << 18

# Counts at which a context moves to the next confidence level.
_CONFIDENCE_THRESHOLDS = (1, 4, 32)
_NUM_CONFIDENCE_LEVELS = len(_CONFIDENCE_THRESHOLDS) + 1
_NUM_GATES = _NUM_CONFIDENCE_LEVELS * _NUM_CONFIDENCE_LEVELS * 8
_MAX_LOG_ODDS = 12
_NUM_CORRECTION_CELLS = 256 * (2 * _MAX_LOG_ODDS + 1)

_PRIOR_COUNT = 0.4
_INITIAL_WEIGHT = 0.3
_EVENTS_PER_STEP = 2_048
_EVENTS_PER_LOOKUP = 1 << 16
_INITIAL_STEP_BYTES = 4_096

# Weight updates are damped, clipped Newton steps with an exponentially decaying curvature estimate.
_FADING, _DAMPING, _LONGEST_STEP = 0.7, 20.0, 0.1

_BIT_POSITIONS = np.arange(8)[:, None]

# Joined costs are fixed-point integers, so their sum does not depend on row order.
_UNITS_PER_NAT = 1 << 24

# Each row a task emits holds either a count or a chunk of its weight vector.
_TRAINING_OUTPUT_SCHEMA = f"tally struct<context: bigint, half: bigint, n: bigint>, weights struct<{VECTOR_CHUNK_SCHEMA}>"


class ContextMixingModel(NamedTuple):
    """Frequent contexts with their bit counts, mixer weights by order and gate, and corrections.

    `rest` holds the remaining contexts, or is None if there are none.
    """

    contexts: np.ndarray
    counts: np.ndarray
    weights: np.ndarray
    corrections: np.ndarray
    rest: DataFrame | None = None


def train(
    docs: DataFrame,
    table_bits: int = TABLE_BITS,
    task_contexts: int = MAX_CONTEXTS_PER_TASK,
) -> ContextMixingModel:
    """Train a model on every `text`, including duplicates. Null is treated as empty.

    With no documents, the model predicts each bit with probability 0.5. Counts are exact. Weights
    are fitted to each task's in-memory counts, so they depend slightly on the partitioning and on
    `task_contexts`.
    """
    if not 4 < table_bits <= 26:
        raise ValueError(
            "table_bits must be from 5 to 26, as so many counters are broadcast"
        )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = _TaskTrainer(task_contexts)
        for batch in batches:
            yield from (
                _build_training_output_batch(tally=flushed)
                for flushed in trainer.read(batch["text"])
            )
        yield _build_training_output_batch(tally=trainer.pass_on(keep=0))
        yield from (
            _build_training_output_batch(weights=chunk)
            for chunk in split_vector_into_chunks(trainer.summary())
        )

    sizes = (
        len(CONTEXT_ORDERS) * _NUM_GATES,
        _NUM_GATES,
        _NUM_CORRECTION_CELLS,
        _NUM_CORRECTION_CELLS,
    )
    with staging() as stage:
        task_output = stage(
            docs.select(encode_utf8()).mapInArrow(
                train_partition, _TRAINING_OUTPUT_SCHEMA
            )
        )
        total = tree_sum_vectors(
            task_output.filter("weights IS NOT NULL").select("weights.*"), sum(sizes)
        )
        context_table = stage(
            _build_context_table(
                task_output.filter("tally IS NOT NULL").select("tally.*")
            )
        )
        frequent, rare = _split(context_table, 1 << table_bits - 4)
    weights, gate_curvature, corrections, cell_curvature = np.split(
        total, np.cumsum(sizes)[:-1]
    )
    weights = _INITIAL_WEIGHT + weights.reshape(-1, _NUM_GATES) / np.maximum(
        gate_curvature, 1
    )
    corrections = corrections / np.maximum(cell_curvature, 1)
    counts = _compute_bit_counts(
        _unpack_nibble_counts(frequent["followers"].combine_chunks())
    )
    return ContextMixingModel(
        frequent["context"].to_numpy(), counts, weights, corrections, rare
    )


def score(docs: DataFrame, model: ContextMixingModel) -> DataFrame:
    """Add or replace `score`, the log10 probability of the whole `text`, and `bits_per_byte`.

    For null or empty text, only the end-of-text marker is scored. Duplicate rows are preserved.
    """
    partial_col = get_unused_column_name(docs)
    return finalize_scores(
        docs.withColumn(partial_col, score_frequent_contexts(docs.sparkSession, model)),
        partial_col,
        model,
    )


def score_frequent_contexts(spark: SparkSession, model: ContextMixingModel) -> Column:
    """Return the log loss of `text` bytes in frequent contexts, and the rare events to join."""
    get_model = _broadcast_model(spark, model)
    fully_broadcast = model.rest is None

    def score_block(texts: pa.Array) -> dict:
        events, event_indices, offsets = _extract_events(texts)
        nats = np.empty(len(events))
        is_scored = np.empty(len(events), bool)
        for chunk in _iter_batch_slices(events, _EVENTS_PER_LOOKUP):
            context_indices = _lookup_context_indices(
                get_model().contexts, events[chunk]
            )
            is_scored[chunk] = fully_broadcast | (context_indices >= 0).all((0, 1))
            nats[chunk] = (
                _compute_log_loss(get_model(), events[chunk], context_indices)
                * is_scored[chunk]
            )
        rare_positions = np.flatnonzero(~is_scored[event_indices])
        rare_events = events[event_indices[rare_positions]].view(np.int64)
        return {
            "n_bytes": np.diff(offsets),
            "nats": reduce_rows(np.add, nats[event_indices], offsets),
            "rare": pa.ListArray.from_arrays(
                np.searchsorted(rare_positions, offsets), rare_events
            ),
        }

    schema = "n_bytes bigint, nats double, rare array<bigint>"
    return map_blocks(score_block, schema, encode_utf8(), size=LARGE_BLOCK_BYTES)


def finalize_scores(
    rows: DataFrame, partial_col: str, model: ContextMixingModel
) -> DataFrame:
    """Replace `partial_col`, from `score_frequent_contexts`, with `score` and `bits_per_byte`."""

    def build_score_columns(rare_nats: Column) -> dict[str, Column]:
        nats = col(partial_col)["nats"] + rare_nats
        bits_per_byte = nats / math.log(2) / col(partial_col)["n_bytes"]
        return {"score": -nats / math.log(10), "bits_per_byte": bits_per_byte}

    if model.rest is None:
        return rows.withColumns(build_score_columns(lit(0))).drop(partial_col)
    with staging() as stage:
        row_id_col = get_unused_column_name(rows)
        rows = stage(rows.withColumn(row_id_col, monotonically_increasing_id()))
        rare_cost_col = get_unused_column_name(rows)
        rare_events = rows.select(
            row_id_col, explode(col(partial_col)["rare"]).alias("event")
        )
        costs = stage(
            _compute_rare_event_costs(rare_events.select("event").distinct(), model)
        )
        row_costs = (
            rare_events.join(costs.hint("merge"), "event")
            .groupBy(row_id_col)
            .agg(F.sum("cost").alias(rare_cost_col))
        )
        joined = rows.withColumn(partial_col, col(partial_col).dropFields("rare")).join(
            row_costs, row_id_col, "left"
        )
        scored = joined.withColumns(
            build_score_columns(coalesce_zero(col(rare_cost_col)) / _UNITS_PER_NAT)
        )
        return materialize_to_storage(
            scored.drop(row_id_col, partial_col, rare_cost_col)
        )


def _build_training_output_batch(**columns: pa.RecordBatch) -> pa.RecordBatch:
    """Build a `_TRAINING_OUTPUT_SCHEMA` batch with one column populated and the other null."""
    ((name, batch),) = columns.items()
    types = {
        "tally": pa.struct(dict.fromkeys(("context", "half", "n"), pa.int64())),
        "weights": pa.struct({"stripe": pa.int32(), "numbers": pa.binary()}),
    }
    null_columns = {
        column: pa.nulls(len(batch), dtype) for column, dtype in types.items()
    }
    return pa.record_batch(null_columns | {name: batch.to_struct_array()})


def _build_context_table(nibble_counts: DataFrame) -> DataFrame:
    """Aggregate by `context` into a total `n` and `followers`, packed as 16 * count + nibble."""
    sums = (
        nibble_counts.repartition("context")
        .groupBy("context", "half")
        .agg(F.sum("n").alias("n"))
    )
    followers = collect_list(16 * col("n") + col("half")).alias("followers")
    return sums.groupBy("context").agg(F.sum("n").alias("n"), followers)


def _split(table: DataFrame, capacity: int) -> tuple[pa.Table, DataFrame | None]:
    """Collect up to `capacity` of the most frequent contexts and materialize the rest."""
    frequency_bin = floor(8 * log2("n"))
    for cutoff, size in sorted(
        table.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        capacity -= size
        if capacity < 0:
            return table.filter(
                frequency_bin > cutoff
            ).toArrow(), materialize_to_storage(table.filter(frequency_bin <= cutoff))
    return table.toArrow(), None


def _broadcast_model(
    spark: SparkSession, model: ContextMixingModel
) -> Callable[[], ContextMixingModel]:
    return cache_per_worker(spark, ContextMixingModel, *model._replace(rest=None))


def _compute_rare_event_costs(
    events: DataFrame, model: ContextMixingModel
) -> DataFrame:
    """Compute the `cost` of each distinct event with a context that was not broadcast."""
    get_model = _broadcast_model(events.sparkSession, model)

    def find_missing_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_events = batch["event"].to_numpy().view(np.uint64)
            missing = _lookup_context_indices(get_model().contexts, batch_events) < 0
            order_indices, nibble_indices, event_indices = np.nonzero(missing)
            columns = [
                batch["event"].take(event_indices),
                2 * order_indices + nibble_indices,
                _contexts(batch_events)[missing],
            ]
            yield pa.record_batch(columns, ["event", "place", "context"])

    def compute_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_events = batch["event"].to_numpy().view(np.uint64)
            context_indices = _lookup_context_indices(
                get_model().contexts, batch_events
            )
            counts = get_model().counts[context_indices.ravel()]
            positions, followers = batch["found"].flatten().flatten()
            event_indices = batch["found"].value_parent_indices().to_numpy()
            counts[positions.to_numpy() * len(batch_events) + event_indices] = (
                _compute_bit_counts(_unpack_nibble_counts(followers))[:-1]
            )
            local_indices = np.arange(context_indices.size).reshape(
                context_indices.shape
            )
            cost = _UNITS_PER_NAT * _compute_log_loss(
                get_model()._replace(counts=counts), batch_events, local_indices
            )
            yield pa.record_batch(
                {"event": batch["event"], "cost": cost.round().astype(np.int64)}
            )

    missing_contexts = events.mapInArrow(
        find_missing_contexts, "event bigint, place bigint, context bigint"
    )
    joined = missing_contexts.join(model.rest.hint("merge"), "context", "left").groupBy(
        "event"
    )
    joined = joined.agg(collect_list(struct("place", "followers")).alias("found"))
    return joined.mapInArrow(compute_costs, "event bigint, cost bigint")


def _extract_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct events, each byte's event index, and each text's byte offset.

    An event is a 64-bit integer with the target byte on top and its longest context below. Events
    repeat so often that deduplicating them before prediction saves most of the work.
    """
    words = split_words(texts, lower=True)
    word_lists = pa.ListArray.from_arrays(words.offsets, words.strings())
    normalized = pc.binary_join(word_lists, pa.scalar(b" "))
    data, offsets = unpack_rows(
        pc.binary_join_element_wise(b"\n" * 7, normalized, b"\n", b"")
    )
    in_text = np.ones(len(data), bool)
    in_text[offsets[:-1, None] + np.arange(7)] = False
    events = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[in_text[7:]]
    events &= np.uint64(2**64 - 256 ** (7 - max(CONTEXT_ORDERS)))
    encoded = pa.array(events.byteswap(inplace=True)).dictionary_encode()
    distinct = encoded.dictionary.to_numpy().byteswap()
    return distinct, encoded.indices.to_numpy(), offsets - 7 * np.arange(len(offsets))


def _iter_batch_slices(
    events: np.ndarray, batch_size: int = _EVENTS_PER_STEP
) -> Iterator[slice]:
    return (
        slice(start, start + batch_size) for start in range(0, len(events), batch_size)
    )


def _split_nibbles(events: np.ndarray) -> np.ndarray:
    return np.stack([events >> 60, events >> 56 & 15]).view(np.int64)


def _contexts(events: np.ndarray) -> np.ndarray:
    """Return a collision-free integer context key for each order, nibble and event.

    A key is a 1 bit and the preceding bytes. Low-nibble keys add another 1 bit and the high nibble.
    """
    orders = np.array(CONTEXT_ORDERS, np.uint64)[:, None]
    prefixes = (events << 8 >> 64 - 8 * orders | 1 << 8 * orders) << 5
    return np.stack([prefixes, prefixes | 16 | events >> 60], 1).view(np.int64)


def _lookup_context_indices(
    known_contexts: np.ndarray, events: np.ndarray
) -> np.ndarray:
    """Return the index of each of the events' contexts in `known_contexts`, or -1 if absent."""
    contexts = _contexts(events)
    indices = pc.index_in(contexts.ravel(), pa.array(known_contexts)).fill_null(-1)
    return indices.to_numpy().astype(np.int64).reshape(contexts.shape)


def _unpack_nibble_counts(followers: pa.ListArray) -> np.ndarray:
    """Unpack `followers` into a count for each of the 16 nibble values. Null rows become zeros."""
    packed = followers.flatten().to_numpy()
    nibble_counts = np.zeros((len(followers), 16), np.float32)
    nibble_counts[followers.value_parent_indices().to_numpy(), packed & 15] = (
        packed >> 4
    )
    return nibble_counts


def _compute_bit_counts(nibble_counts: np.ndarray) -> np.ndarray:
    """Count zeros and ones after each nibble prefix, per context. Row -1 is for unseen contexts."""
    counts = np.zeros((len(nibble_counts) + 1, 32), np.float32)
    counts[:-1, 16:] = nibble_counts
    for width in (8, 4, 2):
        children = counts[:, 2 * width : 4 * width]
        counts[:, width : 2 * width] = children[:, ::2] + children[:, 1::2]
    return counts


class BitPrediction:
    """Per-bit predictions from in-memory counts. `rows` optionally supplies the context indices.

    The last two axes of each array are (bit position, event).
    """

    def __init__(
        self,
        model: ContextMixingModel,
        events: np.ndarray,
        rows: np.ndarray | None = None,
    ):
        rows = _lookup_context_indices(model.contexts, events) if rows is None else rows
        target_bytes = (events >> 56).view(np.int64)
        self.bits = (target_bytes >> 7 - _BIT_POSITIONS & 1).astype(np.int8)
        nibble_prefixes = (_split_nibbles(events) | 16)[:, None] >> 4 - _BIT_POSITIONS[
            :4
        ]
        slots = (16 * rows[:, :, None] + nibble_prefixes).reshape(
            len(CONTEXT_ORDERS), 8, -1
        )
        count_pairs = model.counts.view(np.complex64).take(slots)
        zeros = count_pairs.real + _PRIOR_COUNT
        ones = count_pairs.imag + _PRIOR_COUNT
        self.inputs = np.log(ones / zeros)
        totals = zeros[-2:] + ones[-2:]
        confidence = sum(
            (totals >= threshold).view(np.uint8) for threshold in _CONFIDENCE_THRESHOLDS
        )
        self.gates = (
            confidence[0] * _NUM_CONFIDENCE_LEVELS + confidence[1]
        ) * 8 + _BIT_POSITIONS
        mixed = (model.weights.take(self.gates, axis=1) * self.inputs).sum(0)
        self.mixed = mixed.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        log_odds_bins = (self.mixed + (_MAX_LOG_ODDS + 0.5)).astype(np.int64)
        self.cells = log_odds_bins << 8 | (target_bytes | 256) >> 8 - _BIT_POSITIONS
        self.refined = self.mixed + model.corrections.take(self.cells)

    def nats(self) -> np.ndarray:
        """Return the log loss of each event in nats."""
        error_log_odds = self.refined * (1 - 2 * self.bits)
        return np.log1p(np.exp(error_log_odds)).sum(0, np.float64)


def _compute_log_loss(
    model: ContextMixingModel, events: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    losses = [
        BitPrediction(model, events[batch], rows[..., batch]).nats()
        for batch in _iter_batch_slices(events)
    ]
    return np.concatenate(losses)


class _AdaptiveParameters:
    """A parameter matrix trained online to minimize log loss. Each prediction uses one column."""

    def __init__(self, rows: int, columns: int, first: float):
        self.values = np.full((rows, columns), first, np.float32)
        self._first = first
        self._curvature = np.zeros(columns)
        self._uses = np.zeros(columns)

    def learn(self, column_indices, inputs, log_odds, bits, sample_weights) -> None:
        def sum_by_column(terms: np.ndarray) -> np.ndarray:
            return np.bincount(column_indices.ravel(), terms.ravel(), len(self._uses))

        probs = sigmoid(log_odds)
        errors = (bits - probs) * sample_weights
        curvature = sum_by_column(
            probs * (1 - probs) * sample_weights * np.square(inputs).sum(0)
        )
        self._uses += curvature
        self._curvature = _FADING * self._curvature + curvature
        steps = np.array([sum_by_column(errors * feature) for feature in inputs]) / (
            self._curvature + _DAMPING
        )
        self.values += steps.clip(-_LONGEST_STEP, _LONGEST_STEP)

    def summary(self) -> np.ndarray:
        """Return curvature-weighted deltas, then total curvature. Both sum across tasks."""
        return np.append((self.values - self._first) * self._uses, self._uses)


class _TaskTrainer:
    """Online trainer for one task. Counts over its capacity are flushed, so none are lost."""

    def __init__(self, max_contexts: int):
        self._room = max_contexts
        self._contexts = np.zeros(0, np.int64)
        self._tallies = np.zeros((0, 16), np.int64)
        self._mixer = _AdaptiveParameters(
            len(CONTEXT_ORDERS), _NUM_GATES, _INITIAL_WEIGHT
        )
        self._refiner = _AdaptiveParameters(1, _NUM_CORRECTION_CELLS, 0.0)
        self._bytes_read = 0

    def read(self, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        """Train on blocks that double in size, so that even small inputs train the mixer."""
        while len(texts):
            block_bytes = min(
                LARGE_BLOCK_BYTES, max(_INITIAL_STEP_BYTES, self._bytes_read)
            )
            block = next(iter_block_slices(texts, block_bytes))
            yield from self._read_block(texts[block])
            texts = texts[block.stop :]

    def _read_block(self, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        events, event_indices, _ = _extract_events(texts)
        permutation = np.random.default_rng(0).permutation(len(events))
        events = events[permutation]
        frequencies = np.bincount(event_indices)[permutation]
        self._adapt(events, frequencies.astype(np.float32))
        for chunk in _iter_batch_slices(events, _EVENTS_PER_LOOKUP):
            self._count(events[chunk], frequencies[chunk])
            if len(self._contexts) > self._room:
                yield self.pass_on(keep=self._room * 3 // 4)
        self._bytes_read += len(event_indices)

    def _adapt(self, events: np.ndarray, frequencies: np.ndarray) -> None:
        counts = _compute_bit_counts(self._tallies)
        model = ContextMixingModel(
            self._contexts, counts, self._mixer.values, self._refiner.values[0]
        )
        bias_input = np.ones((1, 1, 1), np.float32)
        for chunk in _iter_batch_slices(events, _EVENTS_PER_LOOKUP):
            context_indices = _lookup_context_indices(self._contexts, events[chunk])
            for batch in _iter_batch_slices(events[chunk]):
                prediction = BitPrediction(
                    model, events[chunk][batch], context_indices[..., batch]
                )
                sample_weights = frequencies[chunk][batch]
                self._mixer.learn(
                    prediction.gates,
                    prediction.inputs,
                    prediction.mixed,
                    prediction.bits,
                    sample_weights,
                )
                self._refiner.learn(
                    prediction.cells,
                    bias_input,
                    prediction.refined,
                    prediction.bits,
                    sample_weights,
                )

    def _count(self, events: np.ndarray, frequencies: np.ndarray) -> None:
        contexts = _contexts(events)
        num_known = len(self._contexts)
        encoded = pa.array(np.append(self._contexts, contexts)).dictionary_encode()
        self._contexts = encoded.dictionary.to_numpy()
        self._tallies.resize((len(self._contexts), 16), refcheck=False)
        context_indices = encoded.indices.to_numpy()[num_known:].reshape(contexts.shape)
        counter_indices = (16 * context_indices + _split_nibbles(events)).ravel()
        np.add.at(
            self._tallies.reshape(-1),
            counter_indices,
            np.tile(frequencies, 2 * len(CONTEXT_ORDERS)),
        )

    def pass_on(self, keep: int) -> pa.RecordBatch:
        """Evict all but the `keep` most frequent contexts and return the evicted counts."""
        retained, evicted = np.split(
            np.argsort(-self._tallies.sum(1), kind="stable"), [keep]
        )
        rows, nibbles = np.nonzero(self._tallies[evicted])
        columns = [
            self._contexts[evicted[rows]],
            nibbles,
            self._tallies[evicted[rows], nibbles],
        ]
        self._contexts, self._tallies = self._contexts[retained], self._tallies.take(
            retained, axis=0
        )
        return pa.record_batch(columns, ["context", "half", "n"])

    def summary(self) -> np.ndarray:
        return np.concatenate(
            [self._mixer.summary(), self._refiner.summary()], dtype=np.float32
        )
