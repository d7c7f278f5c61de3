"""Best-fit packing of documents into training sequences, with an optimality check on bin counts.

Pieces are randomly assigned to partitions of a fixed size, and each partition is packed with
best-fit decreasing. Dual-feasible functions (Fekete and Schepers, 2001) give a lower bound on the
number of sequences a partition needs. A partition that meets its bound is provably optimal and is
finalized. Underfilled sequences from the other partitions are reshuffled and their pieces are
repacked. A repacking is accepted only if it uses fewer sequences.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from pushtide.llm.arrays import (
    concat_rows,
    lengths_to_offsets,
    pack_rows,
    concat_ranges,
    unpack_rows,
)
from pushtide.llm.corpus import get_unused_column_name, materialize_to_storage
from pushtide.llm.tasks import (
    LARGE_BLOCK_BYTES,
    Memo,
    map_blocks,
    cache_per_worker,
    encode_utf8,
)
from pushtide.llm.words import split_words

TOKENS_PER_SEQUENCE = 2048
PIECES_PER_PARTITION = 20_000
REPACK_ROUNDS = 2

# Sequence id layout, from high to low bits: packing round, partition, bin index in the partition.
_PARTITION_BITS, _NUMBER_BITS = 32, 24

_WORDS_PER_CALL = 512
_NUM_DUAL_FEASIBLE_FUNCTIONS = 20

_PLACEMENT_SCHEMA = (
    "item bigint, length bigint, sequence_id bigint, offset bigint, settled boolean"
)


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = TOKENS_PER_SEQUENCE,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split into pieces of up to `capacity` tokens.

    Returns `doc_id`, `piece` (0-based), `start`, `length` and `token_ids` (binary, four
    little-endian bytes per id). A null or empty text yields only the EOS id. Every row is treated
    as a document, even if its id is null or duplicated. The tokenizer must discard whitespace,
    because each distinct word is encoded only once.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(definition)
    combined_ids, *part_ids = (
        tokenizer.encode(t, add_special_tokens=False).ids for t in ("a \nb", "a", "b")
    )
    if combined_ids != part_ids[0] + part_ids[1]:
        raise ValueError(
            f"{tokenizer_path} encodes white space, so words cannot be encoded apart"
        )
    get_encoder = cache_per_worker(docs.sparkSession, _build_word_encoder, definition)

    def tokenize_block(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        ids, offsets = unpack_rows(
            concat_rows(get_encoder()(words.strings()), words.offsets), "<u4"
        )
        ids = np.insert(ids, offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
        piece_counts = -(-np.diff(offsets) // capacity)
        starts = np.repeat(offsets[:-1], piece_counts) + capacity * concat_ranges(
            0, piece_counts
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(piece_counts),
            pack_rows(ids, np.append(starts, len(ids))),
        )

    pieces_col = map_blocks(
        tokenize_block,
        "array<binary>",
        encode_utf8(),
        size=LARGE_BLOCK_BYTES,
        bulky=True,
    )
    tokenized = docs.select("doc_id", pieces_col.alias("pieces"))
    return tokenized.select(
        "doc_id", posexplode("pieces").alias("piece", "token_ids")
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (octet_length("token_ids") / 4).cast("long").alias("length"),
        "token_ids",
    )


def _build_word_encoder(definition: str) -> Memo:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(words: pa.Array) -> pa.Array:
        ids, lengths = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encoding = tokenizer.encode(
                [word.decode(errors="replace") for word in batch],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids += encoding.ids
            np.add.at(lengths, start + np.array(encoding.word_ids, np.int64), 1)
        return pack_rows(np.array(ids, "<u4"), lengths_to_offsets(lengths))

    return Memo(encode)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = TOKENS_PER_SEQUENCE,
    pieces_per_partition: int = PIECES_PER_PARTITION,
    repack_rounds: int = REPACK_ROUNDS,
) -> DataFrame:
    """Add or replace each row's `sequence_id` and `offset`; pieces are contiguous from offset 0.

    Only `length` is read, and only lengths are sent to Python. Duplicate rows are placed like any
    other, and ties on length follow input order. A row whose length is null, negative or above the
    capacity cannot be placed and gets nulls.
    """
    pieces = pieces.drop("sequence_id", "offset")
    id_col = get_unused_column_name(pieces)
    pieces = materialize_to_storage(
        pieces.withColumn(id_col, monotonically_increasing_id())
    )
    pending = pieces.filter(col("length").between(0, capacity)).select(
        col(id_col).alias("item"),
        col("length").cast("long"),
        col(id_col).alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
    )
    finalized = []
    for round_index in range(1 + repack_rounds):
        num_partitions = -(-pending.count() // pieces_per_partition)
        if num_partitions:
            packed = materialize_to_storage(
                _repartition_and_pack(pending, capacity, round_index, num_partitions)
            )
            finalized.append(packed.filter("settled").drop("settled"))
            pending = packed.filter("not settled").drop("settled")
        if num_partitions <= 1:
            break
    placements = reduce(DataFrame.unionByName, finalized, pending)
    placements = placements.select(col("item").alias(id_col), "sequence_id", "offset")
    return pieces.join(placements, id_col, "left").drop(id_col)


def _repartition_and_pack(
    items: DataFrame, capacity: int, round_index: int, num_partitions: int
) -> DataFrame:
    """Hash-partition by sequence id, salted with the round index, and repack each partition."""

    def repack(partition: pa.Table) -> pa.Table:
        return _repack_partition(partition, capacity, round_index)

    partition_id = pmod(xxhash64("sequence_id", lit(round_index)), lit(num_partitions))
    grouped = items.withColumn("partition", partition_id).groupBy("partition")
    return grouped.applyInArrow(repack, _PLACEMENT_SCHEMA)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `token_ids`, `doc_ids` and piece `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = packed.filter(col("sequence_id").isNotNull()).groupBy("sequence_id")
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.agg(pieces.alias("pieces")).select(
        "sequence_id",
        token_ids.alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _repack_partition(partition: pa.Table, capacity: int, round_index: int) -> pa.Table:
    """Repack a partition's pieces and mark full or optimally packed sequences as `settled`."""
    partition = partition.sort_by([("length", "descending"), ("item", "ascending")])
    lengths = partition["length"].to_numpy()
    bin_ids, offsets = pack_best_fit(lengths, capacity)
    previous_bin_ids = np.unique(
        partition["sequence_id"].to_numpy(), return_inverse=True
    )[1]
    if previous_bin_ids.max() <= bin_ids.max():
        bin_ids = previous_bin_ids
        offsets = partition["offset"].to_numpy()
    is_optimal = bin_ids.max() + 1 <= compute_bin_lower_bound(lengths, capacity)
    is_full = np.bincount(bin_ids, lengths) == capacity
    id_prefix = (
        round_index << _PARTITION_BITS | partition["partition"][0].as_py()
    ) << _NUMBER_BITS
    return pa.table(
        {
            "item": partition["item"],
            "length": lengths,
            "sequence_id": id_prefix + bin_ids,
            "offset": offsets,
            "settled": is_optimal | is_full[bin_ids],
        }
    )


def pack_best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place each item in the fullest bin that fits it, and return the bin ids and offsets.

    Bins are indexed by free space. Bit `r` of `space_mask` is set if any bin has exactly `r` free.
    """
    bins_by_space = defaultdict(list)
    space_mask = 0
    num_bins = 0
    placements = []
    for length in lengths.tolist():
        if fit_mask := space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        placements.append((bin_id, capacity - free_space))
        bins_by_space[free_space - length].append(bin_id)
        space_mask |= 1 << free_space - length
    bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
    return bin_ids, offsets


def compute_bin_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins that any packing needs.

    A dual-feasible function rescales items so that any set that fit in a bin still fits, so the
    rescaled total also gives a bound. Two families are evaluated and the tightest bound is used.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    # Threshold functions: sizes below e map to 0, and sizes above capacity - e map to a full bin.
    cum_counts = lengths_to_offsets(counts)
    cum_sizes = lengths_to_offsets(counts * sizes)
    low = np.arange(capacity // 2 + 1)
    high = capacity - low + 1
    rescaled_total = (
        cum_sizes[high]
        - cum_sizes[low]
        + capacity * (cum_counts[-1] - cum_counts[high])
    )
    bounds = [-(-rescaled_total.max() // capacity)]
    # Step functions: each whole 1/(k+1) of a bin that an item exceeds counts as 1/k of a bin.
    for k in range(1, _NUM_DUAL_FEASIBLE_FUNCTIONS + 1):
        steps, remainders = np.divmod((k + 1) * sizes, capacity)
        rescaled_total = counts @ np.where(remainders == 0, k * sizes, steps * capacity)
        bounds.append(-(-rescaled_total // (k * capacity)))
    return int(max(bounds))
