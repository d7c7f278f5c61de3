"""A support vector machine (SVM) with a string subsequence kernel and Nystrom approximation.

The kernel (Lodhi et al., 2002) compares two words by their common subsequences, applying a decay
for each skipped character. Inserting a character therefore down-weights a word's subsequences
without removing them. The start and end of a word each count as a character.

The SVM is fitted in the subspace spanned by a set of landmark words (Williams and Seeger, 2001).
Because the kernel is an inner product, the fitted model reduces to one primal weight per
subsequence, so the cost of scoring a word is independent of the number of landmarks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import batched, combinations
from operator import xor
from typing import NamedTuple

import numpy as np

from pushtide.llm.arrays import (
    GOLDEN_RATIO_64,
    mark_run_starts,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

SUBSEQUENCE_LENGTH = 3
MAX_SKIPS = 4
DECAY = 0.7
FEATURE_BITS = 22

# Decision value for a word with no similarity to any landmark: clean, on the edge of the margin.
BIAS = -1.0

# In a word at least this long, no subsequence can include both boundary characters.
MAX_SUBSEQUENCE_OFFSET = SUBSEQUENCE_LENGTH + MAX_SKIPS - 1

# Character offsets within a subsequence, relative to its first character.
_SKIP_PATTERNS = [
    (0, *rest)
    for rest in combinations(
        range(1, SUBSEQUENCE_LENGTH + MAX_SKIPS), SUBSEQUENCE_LENGTH - 1
    )
]
_SKIP_WEIGHTS = DECAY ** np.arange(MAX_SKIPS + 1)
_SKIP_BITS = MAX_SKIPS.bit_length()

_WORD_BATCH_SIZE = 1_024
_NEWTON_STEPS = 50


class SparseWordVectors(NamedTuple):
    """L2-normalized word vectors in sparse COO format. Their inner products give the kernel."""

    words: np.ndarray
    features: np.ndarray
    values: np.ndarray


def _encode_letters(code_points: np.ndarray) -> np.ndarray:
    """Hash each character once per subsequence position. The hashes XOR into a feature index."""
    hashes = mix64(
        code_points
        + np.arange(1, SUBSEQUENCE_LENGTH + 1, dtype=np.uint64)[:, None]
        * GOLDEN_RATIO_64
    )
    return (hashes >> 64 - FEATURE_BITS).view(np.int64)


def vectorize_words(words: Sequence[str]) -> SparseWordVectors:
    code_points = np.frombuffer(f" {'  '.join(words)} ".encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets([len(word) + 2 for word in words])
    rows = offsets_to_row_indices(offsets)
    remaining_chars = offsets[rows + 1] - np.arange(len(rows))
    codes = (_encode_letters(code_points) << _SKIP_BITS)[:, : len(rows)]
    codes[0] |= rows << FEATURE_BITS + _SKIP_BITS
    valid_starts = {
        last_offset: np.flatnonzero(remaining_chars > last_offset)
        for last_offset in range(SUBSEQUENCE_LENGTH - 1, SUBSEQUENCE_LENGTH + MAX_SKIPS)
    }
    keys = []
    for pattern in _SKIP_PATTERNS:
        starts = valid_starts[pattern[-1]]
        key = pattern[-1] + 1 - SUBSEQUENCE_LENGTH
        for code, offset in zip(codes, pattern):
            key = key ^ code[offset:][starts]
        keys.append(key)
    keys = np.sort(np.concatenate(keys))
    is_run_start = mark_run_starts(keys >> _SKIP_BITS)
    values = np.bincount(
        np.cumsum(is_run_start) - 1, _SKIP_WEIGHTS[keys & (1 << _SKIP_BITS) - 1]
    )
    keys = keys[is_run_start] >> _SKIP_BITS
    rows = keys >> FEATURE_BITS
    norms = np.sqrt(np.bincount(rows, values * values))
    return SparseWordVectors(rows, keys & (1 << FEATURE_BITS) - 1, values / norms[rows])


def compute_kernel_matrix(words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
    """Return the kernel similarity, from 0 to 1, between each word and each landmark."""
    landmark_vectors = vectorize_words(landmarks)
    landmark_vectors = SparseWordVectors(
        *(field[np.argsort(landmark_vectors.features)] for field in landmark_vectors)
    )
    batch_results = []
    for batch in batched(words, _WORD_BATCH_SIZE // 8):
        word_vectors = vectorize_words(batch)
        match_starts = np.searchsorted(landmark_vectors.features, word_vectors.features)
        match_counts = (
            np.searchsorted(landmark_vectors.features, word_vectors.features, "right")
            - match_starts
        )
        match_indices = concat_ranges(match_starts, match_counts)
        flat_indices = (
            np.repeat(word_vectors.words, match_counts) * len(landmarks)
            + landmark_vectors.words[match_indices]
        )
        products = (
            np.repeat(word_vectors.values, match_counts)
            * landmark_vectors.values[match_indices]
        )
        batch_results.append(
            np.bincount(flat_indices, products, len(batch) * len(landmarks))
        )
    return np.concatenate(batch_results).reshape(len(words), len(landmarks))


class KernelMachine(NamedTuple):
    """A kernel SVM. A word's margin is `BIAS` plus a weighted sum of its landmark similarities."""

    landmarks: Sequence[str] = ()
    weights: Sequence[float] = ()


def compute_primal_weights(
    landmarks: Sequence[str], weights: Sequence[float]
) -> np.ndarray:
    """Convert landmark weights to one primal weight per hashed subsequence."""
    landmark_vectors = vectorize_words(landmarks)
    primal_weights = np.zeros(1 << FEATURE_BITS, np.float32)
    np.add.at(
        primal_weights,
        landmark_vectors.features,
        landmark_vectors.values * np.array(weights)[landmark_vectors.words],
    )
    return primal_weights


def margins(words: Sequence[str], primal_weights: np.ndarray) -> np.ndarray:
    batch_results = [np.zeros(0)]
    for batch in batched(words, _WORD_BATCH_SIZE):
        word_vectors = vectorize_words(batch)
        batch_results.append(
            np.bincount(
                word_vectors.words,
                word_vectors.values * primal_weights[word_vectors.features],
                len(batch),
            )
        )
    return BIAS + np.concatenate(batch_results)


def compute_margin_upper_bounds(
    text: str,
    boundaries: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    primal_weights: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the margin of each `text[boundaries[start]:boundaries[end]]`.

    Overlapping substrings share subsequences, so cumulative sums give all inner products in one
    pass. Only the norm is approximated, using its minimum, which is reached when no subsequence
    repeats. The bound is infinite for substrings shorter than `MAX_SUBSEQUENCE_OFFSET`.
    """
    code_points = np.frombuffer(
        f"{' ' * MAX_SUBSEQUENCE_OFFSET}{text}{' ' * MAX_SUBSEQUENCE_OFFSET}".encode(
            "utf-32-le"
        ),
        "<u4",
    )
    code_table = _encode_letters(
        np.arange(code_points.max() + 1, dtype=np.uint64)
    ).astype(np.int32)
    codes = code_table.take(code_points, axis=1)
    space_codes = code_table[:, ord(" ")]
    padded_boundaries = boundaries + MAX_SUBSEQUENCE_OFFSET
    num_positions = len(code_points) - MAX_SUBSEQUENCE_OFFSET
    scores_by_start, scores_by_end = np.zeros((2, len(code_points)))
    start_terms, end_terms = np.zeros((2, len(boundaries)))
    lengths = boundaries[ends] - boundaries[starts]
    min_squared_norms = np.zeros(len(lengths))

    def lookup_weights(*char_codes: np.ndarray) -> np.ndarray:
        return primal_weights.take(reduce(xor, char_codes))

    for last_offset, weight in enumerate(_SKIP_WEIGHTS, SUBSEQUENCE_LENGTH - 1):
        patterns = [
            list(zip(codes, pattern))
            for pattern in _SKIP_PATTERNS
            if pattern[-1] == last_offset
        ]
        interior_scores = weight * sum(
            lookup_weights(*(code[offset:][:num_positions] for code, offset in pairs))
            for pairs in patterns
        )
        scores_by_start[:num_positions] += interior_scores
        scores_by_end[last_offset:][:num_positions] += interior_scores
        for pairs in patterns:
            start_terms += weight * lookup_weights(
                space_codes[0],
                *(code[padded_boundaries + (offset - 1)] for code, offset in pairs[1:]),
            )
            end_terms += weight * lookup_weights(
                space_codes[-1],
                *(
                    code[padded_boundaries + (offset - last_offset)]
                    for code, offset in pairs[:-1]
                ),
            )
        min_squared_norms += (
            len(patterns) * weight**2 * np.maximum(lengths + 2 - last_offset, 0)
        )
    end_terms += scores_by_end.cumsum()[padded_boundaries - 1]
    start_terms -= scores_by_start.cumsum()[padded_boundaries - 1]
    products = np.maximum(start_terms[starts] + end_terms[ends], 0)
    return np.where(
        lengths < MAX_SUBSEQUENCE_OFFSET,
        np.inf,
        BIAS + products / np.sqrt(min_squared_norms),
    )


def fit(
    words: Sequence[str],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    landmarks: Sequence[str],
) -> KernelMachine:
    """Fit the SVM by minimizing L2-regularized, weighted squared hinge loss with Newton's method."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        compute_kernel_matrix(landmarks, landmarks)
    )
    above_tolerance = eigenvalues > 1e-6
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    features = compute_kernel_matrix(words, landmarks) @ whitening

    def compute_hinge_losses(coef: np.ndarray) -> np.ndarray:
        return np.maximum(1 - labels * (features @ coef + BIAS), 0)

    def compute_loss(coef: np.ndarray) -> float:
        return coef @ coef + sample_weights @ compute_hinge_losses(coef) ** 2

    coef = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        active = compute_hinge_losses(coef) > 0
        weighted_features = features[active].T * sample_weights[active]
        hessian = np.eye(len(coef)) + weighted_features @ features[active]
        step = (
            np.linalg.solve(hessian, weighted_features @ (labels[active] - BIAS)) - coef
        )
        previous_loss = compute_loss(coef)
        while compute_loss(coef + step) > previous_loss:
            step /= 2
        coef += step
        if previous_loss - compute_loss(coef) <= 1e-4 * previous_loss:
            break
    return KernelMachine(list(landmarks), (whitening @ coef).tolist())
