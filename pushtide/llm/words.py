"""Whitespace tokenization, as a column expression and as byte offsets into a block of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all

from pushtide.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    pack_rows,
    concat_ranges,
    hash_spans,
    unpack_rows,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def extract_words(text: Column) -> Column:
    """Split a text into words. A null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


class TokenizedTexts(NamedTuple):
    """Word `i` is `data[starts[i]:ends[i]]`; `offsets` holds the text boundaries as word indices."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def strings(self) -> pa.Array:
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_gaps = pack_rows(self.data, boundaries)
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))


def split_words(texts: pa.Array, lower: bool = False) -> TokenizedTexts:
    """Split UTF-8 texts on ASCII whitespace. `lower` lowercases A-Z only."""
    data, offsets = unpack_rows(texts)
    if lower:
        data = data | ((data - ord("A") < 26).view(np.uint8) * 32)
    is_word_byte = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return TokenizedTexts(data, starts, ends, np.searchsorted(starts, offsets))


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each word. Only the positions in `get_ngram_starts` are valid."""
    ngram_hashes = np.full(len(hashes), n, np.uint64)
    for shift in range(min(n, len(hashes))):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes[: len(hashes) - shift] += hashes[shift:]
    return mix64(ngram_hashes)


def count_ngrams(offsets: np.ndarray, n: int) -> np.ndarray:
    return np.maximum(np.diff(offsets) - n + 1, 0)


def get_ngram_starts(offsets: np.ndarray, n: int) -> np.ndarray:
    """Return the start positions of the n-grams that do not cross a text boundary."""
    return concat_ranges(offsets[:-1], count_ngrams(offsets, n))
