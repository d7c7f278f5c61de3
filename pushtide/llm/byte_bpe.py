"""Byte-level BPE with a vocabulary lookup fast path and a pairwise merge fallback.

Most pre-tokens match a vocabulary entry exactly, and a minimal perfect hash finds those in one
probe. Only the rest are merged pair by pair, using a heap over a linked list of their bytes, in
O(n log n) for any length.

Token ids are stored as packed little-endian uint32 values, the format that a trainer memory-maps.
All transformations are row-wise and need no shuffle: null text or ids are treated as empty,
duplicate rows are preserved, and output columns overwrite existing columns of the same name.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from pushtide.llm.arrays import concat_rows, mix64, pack_rows, hash_rows, unpack_rows
from pushtide.llm.corpus import add_struct_fields
from pushtide.llm.tasks import (
    LARGE_BLOCK_BYTES,
    Memo,
    map_blocks,
    cache_per_worker,
    encode_utf8,
)

# The pre-tokenization regex used by common byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CACHE_BYTES = 40 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary with one base64 token and its rank on each line."""
    with open(path, "rb") as vocab_file:
        entries = (line.split() for line in vocab_file if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Tokenize `text`, adding `token_ids` and `n_tokens`. Special tokens are treated as plain text."""
    get_codec = _broadcast_codec(docs, ranks)

    def encode_block(texts: pa.Array) -> dict:
        return get_codec().encode(texts)

    schema = "token_ids binary, n_tokens bigint"
    return add_struct_fields(
        docs,
        map_blocks(
            encode_block, schema, encode_utf8(), size=LARGE_BLOCK_BYTES, bulky=True
        ),
    )


def decode(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode `token_ids` into the binary column `decoded`. An unknown id fails the job."""
    get_codec = _broadcast_codec(df, ranks)

    def decode_block(ids: pa.Array) -> pa.Array:
        return get_codec().decode(ids)

    return df.withColumn(
        "decoded",
        map_blocks(decode_block, "binary", encode_utf8("token_ids"), bulky=True),
    )


def round_trip(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Encode and then decode in one Python worker, to verify a corpus as it is encoded."""
    get_codec = _broadcast_codec(docs, ranks)

    def round_trip_block(texts: pa.Array) -> dict:
        encoded = get_codec().encode(texts)
        return {**encoded, "decoded": get_codec().decode(encoded["token_ids"])}

    schema = "token_ids binary, n_tokens bigint, decoded binary"
    result_col = map_blocks(
        round_trip_block, schema, encode_utf8(), size=LARGE_BLOCK_BYTES, bulky=True
    )
    return add_struct_fields(docs, result_col)


def _broadcast_codec(
    df: DataFrame, ranks: Mapping[bytes, int]
) -> Callable[[], ByteBpeCodec]:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary has a token for each of the 256 bytes"
        )
    return cache_per_worker(df.sparkSession, ByteBpeCodec, dict(ranks))


class PerfectHash:
    """Minimal perfect hash of n distinct keys onto 0..n-1. Unknown keys map to an arbitrary slot.

    Uses hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009): keys are hashed into
    buckets, and each bucket, largest first, is assigned a seed that maps its keys to free slots.
    A single-key bucket encodes a remaining free slot directly as a negative seed.
    """

    def __init__(self, keys: pa.Array):
        hashes = hash_rows(keys)
        if len(np.unique(hashes)) < len(keys):
            raise ValueError("two keys have the same hash")
        self._seeds = np.zeros(len(keys), np.int64)
        buckets = self._buckets(hashes)
        bucket_sizes = np.bincount(buckets)[buckets]
        is_occupied = np.zeros(len(keys), bool)
        for size in range(bucket_sizes.max(), 1, -1):
            pending = np.flatnonzero(bucket_sizes == size)
            seeds = count()
            while len(pending):
                self._seeds[buckets[pending]] = next(seeds)
                slots = self._slots(hashes[pending])
                _, inverse, slot_counts = np.unique(
                    slots, return_inverse=True, return_counts=True
                )
                has_collision = is_occupied[slots] | (slot_counts[inverse] > 1)
                needs_retry = np.isin(buckets[pending], buckets[pending[has_collision]])
                is_occupied[slots[~needs_retry]] = True
                pending = pending[needs_retry]
        self._seeds[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~is_occupied)

    def __call__(self, keys: pa.Array) -> np.ndarray:
        return self._slots(hash_rows(keys))

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._seeds)).view(np.int64)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        seeds = self._seeds[self._buckets(hashes)]
        return np.where(
            seeds < 0, ~seeds, self._buckets(mix64(hashes + seeds.view(np.uint64)))
        )


def merge_bytes(
    pretoken: bytes, get_rank: Callable[[bytes], int | None], ids: list[int]
) -> None:
    """Apply all BPE merges to a pre-token and append the resulting token ids to `ids`.

    The lowest-ranked adjacent pair merges first, with ties going to the leftmost. Each part is
    indexed by its start position, and `next_start` is 0 for a part merged into its predecessor.
    A heap entry is stale unless its span still consists of exactly two parts.
    """
    size = len(pretoken)
    prev_start = list(range(-1, size))
    next_start = list(range(1, size + 2))
    heap = [
        (rank, left, left + 2)
        for left in range(size - 1)
        if (rank := get_rank(pretoken[left : left + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, left, end = heappop(heap)
        right = next_start[left]
        if right and next_start[right] == end:
            next_start[left], next_start[right], prev_start[end] = end, 0, left
            if (
                left
                and (rank := get_rank(pretoken[prev_start[left] : end])) is not None
            ):
                heappush(heap, (rank, prev_start[left], end))
            if (
                end < size
                and (rank := get_rank(pretoken[left : next_start[end]])) is not None
            ):
                heappush(heap, (rank, left, next_start[end]))
    left = 0
    while left < size:
        ids.append(get_rank(pretoken[left : next_start[left]]))
        left = next_start[left]


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before spaces that follow a visible character, which are pre-token boundaries.

    Chunks repeat, so the regex runs once per distinct chunk rather than over every text.
    Only one- and two-byte characters are checked; a missed split does not affect the result.
    """
    data, offsets = unpack_rows(texts)
    is_visible = (data[1:-1] - 0x21 < 0x7F - 0x21) | (data[:-2] >= 0xC3)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = is_visible & (data[2:] == 0x20)
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return pack_rows(data, chunk_offsets), np.searchsorted(chunk_offsets, offsets)


class ByteBpeCodec:
    """Encodes and decodes blocks of texts within a task."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._split = regex.compile(SPLIT_PATTERN).findall
        tokens = pa.array(list(ranks), pa.binary())
        self._slot_of = PerfectHash(tokens)
        self._id_in_slot = np.empty(len(ranks), "<u4")
        self._id_in_slot[self._slot_of(tokens)] = list(ranks.values())
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._merged = Memo(self._merge, _CACHE_BYTES)
        self._encoded = Memo(self._encode_chunks, _CACHE_BYTES)

    def encode(self, texts: pa.Array) -> dict:
        chunks, offsets = _split_into_chunks(texts)
        ids = concat_rows(self._encoded(chunks), offsets)
        return {"token_ids": ids, "n_tokens": np.diff(unpack_rows(ids, "<u4")[1])}

    def decode(self, rows: pa.Array) -> pa.Array:
        ids, offsets = unpack_rows(rows, "<u4")
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        return concat_rows(tokens, offsets)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        pretokens, offsets = [], [0]
        for chunk in chunks.to_pylist():
            pretokens += self._split(chunk.decode(errors="replace"))
            offsets.append(len(pretokens))
        return concat_rows(
            self._look_up(pa.array(pretokens, pa.binary())), np.array(offsets)
        )

    def _look_up(self, pretokens: pa.Array) -> pa.Array:
        ids = self._id_in_slot[self._slot_of(pretokens)]
        needs_merge = pc.not_equal(self._tokens.take(ids), pretokens)
        single_token_rows = pack_rows(ids, np.arange(len(ids) + 1))
        return pc.replace_with_mask(
            single_token_rows, needs_merge, self._merged(pretokens.filter(needs_merge))
        )

    def _merge(self, pretokens: pa.Array) -> pa.Array:
        ids, offsets = [], [0]
        for pretoken in pretokens.to_pylist():
            merge_bytes(pretoken, self._ranks.get, ids)
            offsets.append(len(ids))
        return pack_rows(np.array(ids, "<u4"), np.array(offsets))
