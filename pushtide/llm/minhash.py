"""Shingle sets and one-permutation MinHash signatures for a block of texts."""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa

from pushtide.llm.arrays import (
    GOLDEN_RATIO_64,
    mark_run_starts,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from pushtide.llm.words import count_ngrams, hash_ngrams, get_ngram_starts, split_words

_EMPTY_BIN = np.iinfo(np.uint64).max
_PROBE_BATCH_SIZE = 1 << 16


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and their offsets.

    A-Z are lowercased. A text shorter than a shingle yields one shingle, or none if it has no words.
    """
    words = split_words(texts, lower=True)
    word_counts = words.counts()
    padding = np.where(word_counts > 0, np.maximum(shingle_size - word_counts, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    padded_offsets = lengths_to_offsets(word_counts + padding)
    shingles = hash_ngrams(hashes, shingle_size)[
        get_ngram_starts(padded_offsets, shingle_size)
    ]
    offsets = lengths_to_offsets(count_ngrams(padded_offsets, shingle_size))
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_distinct = np.append(mark_run_starts(shingles), True)
    is_distinct[offsets] = True
    distinct_indices = np.flatnonzero(is_distinct)
    return shingles[distinct_indices[:-1]], np.searchsorted(distinct_indices, offsets)


def compute_set_digests(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute a 128-bit digest of each shingle set. Identical sets have the same digest."""
    shingle_sets = (shingles[start:end] for start, end in pairwise(offsets.tolist()))
    return pa.array(
        [
            hashlib.blake2b(shingle_set, digest_size=16).digest()
            for shingle_set in shingle_sets
        ],
        pa.binary(),
    )


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return one signature per set: the minimum shingle hash in each of `num_bins` hash ranges.

    An empty bin copies the first filled bin in its probe sequence, which is specific to the bin and
    shared by all sets. This is optimal densification (Shrivastava, 2017): two sets match in any bin
    with probability equal to their Jaccard similarity.
    """
    num_sets = len(offsets) - 1
    min_hashes = np.full(num_sets * num_bins, _EMPTY_BIN, np.uint64)
    bin_indices = ((shingles >> 32) * np.uint64(num_bins) >> 32).view(np.int64)
    np.minimum.at(
        min_hashes, offsets_to_row_indices(offsets) * num_bins + bin_indices, shingles
    )
    filled = min_hashes != _EMPTY_BIN
    pending = np.flatnonzero(~filled & np.repeat(np.diff(offsets) > 0, num_bins))
    seeds = np.arange(1, num_bins + 1, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
    probe_offset = 0
    while len(pending):
        num_probes = int(np.clip(_PROBE_BATCH_SIZE // len(pending), 1, num_bins))
        probes = (
            mix64(
                seeds
                + np.arange(probe_offset, probe_offset + num_probes, dtype=np.uint64)
            )
            % num_bins
        )
        bin_indices = pending % num_bins
        source_bins = (
            probes.view(np.int64)[bin_indices] + (pending - bin_indices)[:, None]
        )
        source_bins = source_bins[
            np.arange(len(pending)), filled[source_bins].argmax(1)
        ]
        found = filled[source_bins]
        min_hashes[pending[found]] = min_hashes[source_bins[found]]
        pending = pending[~found]
        probe_offset = probe_offset + num_probes
    return min_hashes.reshape(num_sets, num_bins)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one row of LSH keys per set, hashing each band's index and bin values."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for bin_values in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix64(keys * GOLDEN_RATIO_64 + bin_values)
    return keys.view(np.int64)
