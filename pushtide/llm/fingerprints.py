"""Text fingerprints based on locally consistent parsing (Sahinalp and Vishkin, 1994).

A text's bytes are split into short phrases, each phrase is hashed, and the hashes are parsed again
until one remains. Boundaries are chosen by deterministic coin tossing, which depends on only a few
neighbouring symbols. A passage therefore parses the same way at any position, except near its ends,
and texts that share passages share phrase hashes.

A fingerprint is a hex string: the root hash of the whole text, followed by a sample of its phrase
hashes, the minimum in each of `NUM_SLOTS` hash buckets, reduced to 16 bits.
"""

from __future__ import annotations

import binascii
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    col,
    lit,
    regexp_extract_all,
    size,
    substring,
    try_divide,
    when,
    zip_with,
)

from pushtide.llm.arrays import (
    GOLDEN_RATIO_64,
    mark_run_starts,
    mix64,
    lengths_to_offsets,
    pack_rows,
    get_run_offsets,
    unpack_rows,
)
from pushtide.llm.corpus import evaluate_once
from pushtide.llm.tasks import SMALL_BLOCK_BYTES, blocks, map_blocks, encode_utf8

NUM_SLOTS = 128
_ROOT_DIGITS, _SLOT_DIGITS = 16, 4

# Phrase length roughly triples per level. First-level phrases are too common to distinguish texts.
FIRST_SAMPLED_LEVEL = 2

# Four rounds reduce 64-bit hashes to labels below 128, 14, 8 and finally 6.
_COIN_TOSS_ROUNDS = 4


def compute_fingerprint(column: str = "text") -> Column:
    """Compute the fingerprint of a text of any length. Null or empty text gives all zeros."""
    return map_blocks(_compute_block_fingerprints, "string", encode_utf8(column))


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add or replace the `fingerprint` column without a shuffle. Duplicate rows are preserved."""
    return docs.withColumn("fingerprint", compute_fingerprint())


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of phrases that two fingerprints share. Equal fingerprints score 1."""

    def extract_slots(fingerprint: Column) -> Column:
        sample = substring(fingerprint, _ROOT_DIGITS + 1, NUM_SLOTS * _SLOT_DIGITS)
        return regexp_extract_all(sample, lit("." * _SLOT_DIGITS), 0)

    def compare_slots(left_slot: Column, right_slot: Column) -> Column:
        return when(left_slot != right_slot, False).when(
            left_slot != "0" * _SLOT_DIGITS, True
        )

    def compute_match_ratio(matches: Column) -> Column:
        return try_divide(size(array_remove(matches, False)), size(matches))

    matches = array_compact(
        zip_with(extract_slots(left), extract_slots(right), compare_slots)
    )
    return when(left == right, 1.0).otherwise(
        evaluate_once(matches, compute_match_ratio)
    )


def extract_phrase_hashes(docs: DataFrame) -> DataFrame:
    """Return one row per phrase: `doc_id`, `level`, `position` in the level and `name` (its hash).

    Levels start at 1 and positions at 0. Null or empty text has no phrases.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, SMALL_BLOCK_BYTES):
            for level, (rows, counts, hashes) in enumerate(
                parse_phrases(block["text"]), 1
            ):
                row_starts = np.repeat(lengths_to_offsets(counts)[:-1], counts)
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"].take(np.repeat(rows, counts)),
                        "level": np.full(len(hashes), level, np.int32),
                        "position": np.arange(len(hashes)) - row_starts,
                        "name": hashes.view(np.int64),
                    }
                )

    texts = docs.select(col("doc_id").cast("long"), encode_utf8())
    return texts.mapInArrow(
        parse_partition, "doc_id bigint, level int, position bigint, name bigint"
    )


def parse_phrases(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the active row indices, their phrase counts and the phrase hashes for each level."""
    symbols, offsets = unpack_rows(texts)
    rows = np.flatnonzero(np.diff(offsets))
    offsets = np.unique(offsets)
    while len(rows):
        boundaries = _find_phrase_boundaries(symbols, offsets)
        hashes = _hash_phrases(symbols, boundaries)
        counts = np.diff(np.searchsorted(boundaries, offsets))
        yield rows, counts, hashes
        unfinished = counts > 1
        symbols = hashes[np.repeat(unfinished, counts)]
        rows = rows[unfinished]
        offsets = lengths_to_offsets(counts[unfinished])


def _find_phrase_boundaries(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return phrase offsets. Phrases begin at each text start and local maximum of the labels.

    Coin tossing requires adjacent symbols to differ, so a run of equal symbols is treated as one.
    """
    is_run_start = mark_run_starts(symbols)
    is_run_start[offsets[:-1]] = True
    run_offsets = get_run_offsets(is_run_start)
    text_offsets = np.searchsorted(run_offsets, offsets)
    labels = symbols[run_offsets[:-1]]
    for _ in range(_COIN_TOSS_ROUNDS):
        labels = _relabel_by_coin_toss(labels, text_offsets[:-1])
    is_boundary = np.zeros(len(run_offsets), bool)
    is_boundary[1:-2] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    return run_offsets[np.flatnonzero(is_boundary)]


def _relabel_by_coin_toss(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Relabel with the index and value of the lowest bit that differs from the previous label."""
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[text_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)


def _hash_phrases(symbols: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Hash each phrase from its symbols and their positions within the phrase."""
    hash_inputs = np.arange(1, len(symbols) + 1, dtype=np.uint64)
    hash_inputs -= np.repeat(boundaries[:-1].view(np.uint64), np.diff(boundaries))
    hash_inputs *= GOLDEN_RATIO_64
    hash_inputs += symbols
    return mix64(
        np.diff(np.cumsum(mix64(hash_inputs))[boundaries[1:] - 1], prepend=np.uint64(0))
    )


def _compute_block_fingerprints(texts: pa.Array) -> pa.Array:
    empty_slot = np.iinfo(np.uint64).max
    root_hashes = np.zeros(len(texts), ">u8")
    min_hashes = np.full(len(texts) * NUM_SLOTS, empty_slot, np.uint64)
    for level, (rows, counts, hashes) in enumerate(parse_phrases(texts), 1):
        finished = counts == 1
        final_hashes = hashes[np.cumsum(counts)[finished] - 1]
        root_hashes[rows[finished]] = final_hashes
        if level < FIRST_SAMPLED_LEVEL:
            rows = rows[finished]
            counts = counts[finished]
            hashes = final_hashes
        slots = np.repeat(rows * NUM_SLOTS, counts) + (hashes % NUM_SLOTS).view(
            np.int64
        )
        np.minimum.at(min_hashes, slots, hashes)
    sample = np.where(
        min_hashes == empty_slot, 0, min_hashes // NUM_SLOTS % 0xFFFF + 1
    ).astype(">u2")
    parts = [
        part.view(np.uint8).reshape(len(texts), -1) for part in (root_hashes, sample)
    ]
    hex_digits = np.frombuffer(binascii.hexlify(np.hstack(parts)), np.uint8)
    width = _ROOT_DIGITS + NUM_SLOTS * _SLOT_DIGITS
    return pack_rows(hex_digits, width * np.arange(len(texts) + 1)).cast(pa.string())
