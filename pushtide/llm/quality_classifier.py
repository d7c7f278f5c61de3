"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Features are the unigrams and bigrams of both words and word *shapes*, which generalize to words
unseen in training. The optimizer is follow-the-regularized-leader with per-feature learning rates
(McMahan et al., 2013). Shards of the labelled rows are trained in parallel, and their states are
averaged after each pass (McDonald et al., 2010).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from pushtide.llm.arrays import (
    mark_run_starts,
    mix64,
    offsets_to_row_indices,
    reduce_rows,
    get_run_offsets,
    sigmoid,
)
from pushtide.llm.corpus import staging
from pushtide.llm.tasks import (
    SMALL_BLOCK_BYTES,
    VECTOR_CHUNK_SCHEMA,
    blocks,
    map_blocks,
    split_vector_into_chunks,
    encode_utf8,
    tree_sum_vectors,
)
from pushtide.llm.words import (
    TokenizedTexts,
    hash_ngrams,
    get_ngram_starts,
    split_words,
)

GRAM_SIZES = (1, 2)
FEATURE_BITS = 20
THRESHOLD = 0.3

# Recommended row limit for `sample_labelled_docs`.
TRAINING_ROWS = 20_000

SHARD_ROWS = 2_500
PASSES, EPOCHS_PER_PASS = 2, 2

# Index of the bias feature, which is present in every text.
_BIAS = 1 << FEATURE_BITS

# Maps a byte to its word-shape class: uppercase, digit or other letter. The rest map to themselves.
_LOOKS = np.arange(256, dtype=np.uint64)
_LOOKS[ord("A") : ord("Z") + 1], _LOOKS[ord("0") : ord("9") + 1] = ord("A"), ord("0")
_LOOKS[ord("a") : ord("z") + 1] = _LOOKS[0x80:] = ord("a")


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. State is two sums per feature: `z`, and `n` for squared gradients."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = z - z.clip(-self.l1, self.l1)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label
    ) -> None:
        z, n = state.take(features, axis=1)
        weights = self.weights(z, n)
        gradients = (sigmoid(weights @ values) - label) * values
        new_n = n + gradients * gradients
        state[0, features] = (
            z + gradients - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, features] = new_n


def train(
    labelled_docs: DataFrame,
    optimizer: FtrlConfig = FtrlConfig(),
    shard_rows: int = SHARD_ROWS,
) -> np.ndarray:
    """Train on rows of `text` and `label` (0 or 1) and return the model weights.

    Unlabelled rows are ignored, a null text is treated as empty, and rows are deduplicated.
    With no training rows, all weights are 0 and every text scores 0.5.
    """
    rows = labelled_docs.filter(col("label").isNotNull()).select(
        encode_utf8(), col("label").cast("int")
    )
    state = np.zeros((2, _BIAS + 1), np.float32)
    with staging() as stage:
        rows = stage(rows.distinct().withColumn("turn", xxhash64("text", "label")))
        num_shards = max(1, -(-rows.count() // shard_rows))
        for _ in range(PASSES):
            state = (
                state + _train_epoch(rows, num_shards, optimizer, state) / num_shards
            )
    return optimizer.weights(*state)


def _train_epoch(
    rows: DataFrame, num_shards: int, optimizer: FtrlConfig, state: np.ndarray
) -> np.ndarray:
    """Train each shard starting from `state` and return the sum of their state deltas."""
    broadcast_state = rows.sparkSession.sparkContext.broadcast(state)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = {}
        for block in blocks(batches, SMALL_BLOCK_BYTES):
            features, values, offsets = _extract_features(block["text"])
            row_hashes = block["turn"].to_pylist()
            labels = block["label"].to_pylist()
            for row_hash, label, (start, end) in zip(
                row_hashes, labels, pairwise(offsets)
            ):
                examples[row_hash] = (features[start:end], values[start:end], label)
        local_state = broadcast_state.value.copy()
        for row_hash in EPOCHS_PER_PASS * sorted(examples):
            optimizer.update(local_state, *examples[row_hash])
        yield from split_vector_into_chunks(
            (local_state - broadcast_state.value).ravel()
        )

    sharded = rows.withColumn("shard", pmod("turn", lit(num_shards))).repartition(
        4 * num_shards, "shard"
    )
    deltas = sharded.groupBy("shard").applyInArrow(train_shard, VECTOR_CHUNK_SCHEMA)
    return tree_sum_vectors(deltas, state.size).reshape(state.shape)


def quality(spark: SparkSession, weights: np.ndarray) -> Column:
    """Return P(label = 1) for the full `text`. A null or empty text is scored on the bias alone."""
    broadcast_weights = spark.sparkContext.broadcast(weights)

    def score_quality(texts: pa.Array) -> np.ndarray:
        features, values, offsets = _extract_features(texts)
        terms = (broadcast_weights.value[features] * values).astype(np.float64)
        return sigmoid(reduce_rows(np.add, terms, offsets))

    return map_blocks(score_quality, "double", encode_utf8())


def classify(
    docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace `score` and `predicted` (1 if score >= threshold). Duplicate rows are kept."""
    scored = docs.withColumn("score", quality(docs.sparkSession, weights))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _compute_word_shapes(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's first two and last byte classes, and whether it repeats the prior word."""
    last_positions = words.ends - 1
    shapes = np.append(~mark_run_starts(hashes), False).astype(np.uint64)
    shapes[words.offsets] = 0
    shapes = shapes[:-1]
    for positions in (
        words.starts,
        np.minimum(words.starts + 1, last_positions),
        last_positions,
    ):
        shapes = shapes << 8 | _LOOKS[words.data[positions]]
    return mix64(shapes)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return CSR feature indices, values (square root of relative frequency) and row offsets."""
    words = split_words(texts)
    hashes = words.hashes()
    row_prefixes = offsets_to_row_indices(words.offsets) << 32
    representations = (hashes, _compute_word_shapes(words, hashes))
    keys = [np.arange(len(texts)) << 32 | _BIAS]
    for size in GRAM_SIZES:
        starts = get_ngram_starts(words.offsets, size)
        for token_hashes in representations:
            features = (hash_ngrams(token_hashes, size) >> 64 - FEATURE_BITS).view(
                np.int64
            )
            keys.append((row_prefixes | features)[starts])
    keys = np.sort(np.concatenate(keys))
    row_bounds = np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
    run_offsets = get_run_offsets(mark_run_starts(keys))
    offsets = np.searchsorted(run_offsets, row_bounds)
    values = np.sqrt(
        np.diff(run_offsets) / np.repeat(np.diff(row_bounds), np.diff(offsets)),
        dtype=np.float32,
    )
    values[offsets[1:] - 1] = 1
    return keys[run_offsets[:-1]].astype(np.int32), values, offsets
