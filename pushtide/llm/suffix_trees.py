"""Substring deduplication using prefix-partitioned suffix trees.

A word is a duplicate if it lies in a *window* of consecutive words that also occurs earlier, either
in a document with a smaller ID or in the same document. Words are compared directly, so the result
is exact. Hashes only determine where the comparison runs.

A corpus-wide suffix tree is too large for one machine. Following ERA (Mansour et al., 2011), it is
partitioned by prefix into subtrees that are built independently:

1. Sample the suffixes. Each window selects its minimizer: the suffix within it whose first
   `MAX_PREFIX_LENGTH` words have the lowest hash. Identical windows select the same suffix, and
   adjacent windows usually do, so about one suffix in eight is shuffled, along with the surrounding
   words that its windows cover.
2. Count the suffixes by prefix, for lengths of one to `MAX_PREFIX_LENGTH` words. Each suffix is
   grouped by its shortest prefix whose count is within the size limit.
3. Build the subtrees for each task's groups, a bounded number of suffixes at a time. The leaves
   below a deep internal node share a phrase. Extending it to the left gives a maximal repeat, whose
   windows are duplicates in every leaf except the earliest.
4. Handle skew by salting oversized maximum-length prefixes across several subtrees. Each subtree
   finds its local duplicates and emits the remaining windows, which are then deduplicated using
   the full window text as the key.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    flatten,
    shiftright,
    sort_array,
)

from pushtide.llm.arrays import (
    GOLDEN_RATIO_64,
    mark_run_starts,
    mix64,
    lengths_to_offsets,
    pack_rows,
    reduce_rows,
    get_run_offsets,
    unpack_rows,
)
from pushtide.llm.corpus import (
    deduplicate_by_id,
    get_shuffle_partitions,
    get_unused_column_name,
    staging,
    materialize_to_storage,
    add_struct_fields,
)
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
from pushtide.operators.grouped import union_all

WINDOW_WORDS = 20
MAX_PREFIX_LENGTH = 5

# Number of suffixes per subtree, and number of subtrees that each task builds sequentially.
SUFFIXES_PER_SUBTREE = 50_000
_SUBTREES_PER_TASK = 10

# Groups are processed in multiple passes, each with its own scan and shuffle. Only one pass is on
# disk at a time; with three passes, that is roughly the size of the raw text.
NUM_PASSES = 3

# Number of hashed counters per prefix length, independent of corpus size.
# Hash collisions can only overestimate a prefix's count.
_NUM_COUNTERS = 1 << 17

_LEAF_SCHEMA = (
    "path bigint, spread boolean, doc_id bigint, start int, lead int, passage binary"
)
_SEARCH_RESULT_SCHEMA = "doc_id bigint, start bigint, end bigint, undecided binary"


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, **tuning: int
) -> DataFrame:
    """Remove duplicate spans from `text`; add or replace `n_words` (input count) and `n_removed`.

    Each span is removed with its trailing whitespace, and the rest of the text is unchanged.
    Duplicates are detected on the original input. Null text stays null and has zero words; a fully
    duplicated document is kept with empty text. Rows sharing a `doc_id` are treated as one
    document, and rows with a null `doc_id` are dropped (see `deduplicate_by_id`).
    """
    docs = deduplicate_by_id(docs)
    edges = get_unused_column_name(docs)
    spans = _find_repeated_spans(docs, window, **tuning).groupBy("doc_id")
    spans = spans.agg(
        flatten(sort_array(collect_list(array("start", "end")))).alias(edges)
    )
    return_type = "text string, n_words bigint, n_removed bigint"
    result_struct = map_blocks(
        _remove_spans, return_type, col("text").cast("binary"), col(edges), bulky=True
    )
    return add_struct_fields(docs.join(spans, "doc_id", "left"), result_struct).drop(
        edges
    )


def find_repeated_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, **tuning: int
) -> DataFrame:
    """Return maximal duplicate word spans as `doc_id`, `start` (inclusive) and `end` (exclusive).

    `tuning` accepts `subtree_suffixes` and `waves` (number of passes). Neither affects the result.
    """
    return _find_repeated_spans(deduplicate_by_id(docs), window, **tuning)


def _find_repeated_spans(
    docs: DataFrame,
    window: int,
    subtree_suffixes: int = SUFFIXES_PER_SUBTREE,
    waves: int = NUM_PASSES,
) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), encode_utf8())
    prefix_counts = _count_prefixes(texts, window)
    num_suffixes = int(prefix_counts[0].sum(dtype=np.float64))
    num_partitions = max(
        get_shuffle_partitions(docs),
        num_suffixes // (waves * _SUBTREES_PER_TASK * subtree_suffixes),
    )
    # A prefix is oversized if its count exceeds the subtree size or the average partition size.
    max_group_size = max(
        min(subtree_suffixes, num_suffixes // (waves * num_partitions)), 8
    )
    subtree_counts = spark.sparkContext.broadcast(
        count_required_subtrees(prefix_counts, max_group_size)
    )

    def search_pass(pass_index: int) -> DataFrame:
        def build_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, 4 * SMALL_BLOCK_BYTES):
                yield _leaves(block, window, subtree_counts.value, pass_index, waves)

        def search_subtrees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for subtree in _split_into_subtrees(batches, subtree_suffixes):
                yield from _search_subtree(subtree, window)

        partitioned_leaves = texts.mapInArrow(build_leaves, _LEAF_SCHEMA).repartition(
            num_partitions, shiftright("path", 32)
        )
        return partitioned_leaves.sortWithinPartitions("path").mapInArrow(
            search_subtrees, _SEARCH_RESULT_SCHEMA
        )

    with staging() as stage:
        results = union_all(
            *(stage(search_pass(pass_index)) for pass_index in range(waves))
        )
        # Each subtree emits a given unresolved window at most once.
        row_number = F.row_number().over(
            Window.partitionBy("undecided").orderBy("doc_id", "start")
        )
        cross_subtree_duplicates = (
            results.filter("undecided is not null")
            .withColumn("place", row_number)
            .filter("place > 1")
        )
        return materialize_to_storage(
            _merged(
                union_all(results.filter("undecided is null"), cross_subtree_duplicates)
            )
        )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = spans.withColumn("apart", col("start") > previous_max_end)
    runs = runs.withColumn("run", count_if("apart").over(doc_window)).groupBy(
        "doc_id", "run"
    )
    return runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "run"
    )


class _Suffixes(NamedTuple):
    """Sampled suffixes: first-word indices, word ranges their windows cover, and prefix hashes."""

    anchors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    prefixes: np.ndarray


def _choose_suffixes(words: TokenizedTexts, window: int) -> _Suffixes:
    hashes = words.hashes()
    prefix_length = min(MAX_PREFIX_LENGTH, window)
    rolling_min = hash_ngrams(hashes, prefix_length) << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    while step := min(width, window - prefix_length + 1 - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    window_starts = get_ngram_starts(words.offsets, window)
    minimizers = rolling_min[window_starts]
    run_offsets = get_run_offsets(mark_run_starts(minimizers))
    anchors = (minimizers[run_offsets[:-1]] & 0xFFFFFFFF).view(np.int64)
    prefixes = hashes[anchors + np.arange(prefix_length)[:, None]]
    for length in range(1, prefix_length):
        prefixes[length] = mix64(
            prefixes[length - 1] * GOLDEN_RATIO_64 + prefixes[length]
        )
    return _Suffixes(
        anchors,
        window_starts[run_offsets[:-1]],
        window_starts[run_offsets[1:] - 1] + window,
        prefixes,
    )


def _get_counter_indices(prefixes: np.ndarray) -> np.ndarray:
    return (prefixes & _NUM_COUNTERS - 1).view(np.int64) + _NUM_COUNTERS * np.arange(
        len(prefixes)
    )[:, None]


def _count_prefixes(texts: DataFrame, window: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(MAX_PREFIX_LENGTH * _NUM_COUNTERS, np.int64)
        for block in blocks(batches, SMALL_BLOCK_BYTES):
            suffixes = _choose_suffixes(split_words(block["text"]), window)
            np.add.at(counts, _get_counter_indices(suffixes.prefixes).ravel(), 1)
        yield from split_vector_into_chunks(counts)

    counts = tree_sum_vectors(
        texts.mapInArrow(count_partition, VECTOR_CHUNK_SCHEMA),
        MAX_PREFIX_LENGTH * _NUM_COUNTERS,
    )
    return counts.reshape(MAX_PREFIX_LENGTH, -1)[:window]


def count_required_subtrees(
    prefix_counts: np.ndarray, max_group_size: int
) -> np.ndarray:
    """Return the number of subtrees needed per counter, with rows ordered by prefix length.

    In a large corpus every counter exceeds `max_group_size`. Short prefixes are simply extended.
    Salting a maximum-length prefix is expensive, so its count must also be well above the mean.
    """
    size_limits = np.full((len(prefix_counts), 1), float(max_group_size))
    size_limits[-1] = max(max_group_size, 8 * prefix_counts[-1].mean(dtype=np.float64))
    return (
        np.ceil(prefix_counts / size_limits)
        .clip(max=np.iinfo(np.uint16).max)
        .astype(np.uint16)
    )


def _leaves(
    block: pa.RecordBatch,
    window: int,
    subtree_counts: np.ndarray,
    pass_index: int,
    waves: int,
) -> pa.RecordBatch:
    """Build leaf records for the suffixes of a block that belong to the given pass.

    `path` packs the group key into its high 32 bits and the longest prefix's hash into its low 32.
    `subtree_counts` holds the number of subtrees needed for each prefix counter.
    """
    words = split_words(block["text"])
    anchors, starts, ends, prefixes = _choose_suffixes(words, window)
    rows = np.searchsorted(words.offsets, anchors, "right") - 1
    doc_ids = block["doc_id"].to_numpy()[rows]
    positions = starts - words.offsets[rows]
    required_subtrees = subtree_counts.ravel()[_get_counter_indices(prefixes)]
    salts = mix64(doc_ids.view(np.uint64) * GOLDEN_RATIO_64 + positions.view(np.uint64))
    group_keys = mix64(prefixes[-1] + salts % np.maximum(required_subtrees[-1], 1))
    for prefix, is_oversized in zip(prefixes[::-1], required_subtrees[::-1] > 1):
        group_keys = np.where(is_oversized, group_keys, prefix)
    selected = np.flatnonzero((group_keys >> 32) % waves == pass_index)
    data = words.data.tobytes()
    byte_ranges = zip(
        words.starts[starts[selected]].tolist(), words.ends[ends[selected] - 1].tolist()
    )
    return pa.record_batch(
        {
            "path": (
                group_keys[selected] >> 32 << 32 | prefixes[-1, selected] >> 32
            ).view(np.int64),
            "spread": (required_subtrees[:, selected] > 1).all(0),
            "doc_id": doc_ids[selected],
            "start": positions[selected].astype(np.int32),
            "lead": (anchors - starts)[selected].astype(np.int32),
            "passage": pa.array(
                [data[start:end] for start, end in byte_ranges], pa.binary()
            ),
        }
    )


def _split_into_subtrees(
    batches: Iterator[pa.RecordBatch], max_leaves: int
) -> Iterator[pa.Table]:
    """Split leaves sorted by `path` at prefix boundaries, into tables of at most `max_leaves` rows.

    A prefix that exceeds the limit is also split, and all its leaves are flagged as `spread`.
    """
    buffer, oversized_paths = None, []

    def flag_oversized(leaves: pa.Table) -> pa.Table:
        is_oversized = pc.is_in(leaves["path"], pa.array(oversized_paths, pa.int64()))
        return leaves.set_column(1, "spread", pc.or_(leaves["spread"], is_oversized))

    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else ()), batch]
        )
        while len(buffer) > max_leaves:
            paths = buffer["path"].to_numpy()
            stop = int(np.searchsorted(paths, paths[max_leaves]))
            if stop == 0:
                stop, oversized_paths = max_leaves, [paths[0]]
            yield flag_oversized(buffer[:stop])
            buffer = buffer[stop:]
    if buffer:
        yield flag_oversized(buffer)


class _CompactTrie:
    """A compact trie stored as sorted leaves and their longest common prefix (LCP) array."""

    def __init__(self, paths: np.ndarray):
        self._leaves = np.argsort(paths.view(f"S{paths[0].nbytes}").ravel())
        sorted_paths = paths[self._leaves]
        mismatches = sorted_paths[1:] != sorted_paths[:-1]
        self._depths = np.where(mismatches.any(1), mismatches.argmax(1), paths.shape[1])

    def nodes(self, depth: int) -> np.ndarray:
        """Return the ID of each leaf's shallowest ancestor whose depth is at least `depth`."""
        node_ids = np.empty(len(self._leaves), np.int64)
        node_ids[self._leaves] = lengths_to_offsets(self._depths < depth)
        return node_ids


def _search_subtree(leaves: pa.Table, window: int) -> Iterator[pa.RecordBatch]:
    """Yield a subtree's duplicate spans, then the windows that need a cross-subtree comparison."""
    is_run_start = np.append(mark_run_starts(leaves["path"].to_numpy()), True)
    leaves = leaves.filter(
        ~(is_run_start[:-1] & is_run_start[1:]) | leaves["spread"].to_numpy()
    )
    if not leaves:
        return
    leaves = leaves.take(
        np.lexsort((leaves["start"].to_numpy(), leaves["doc_id"].to_numpy()))
    )
    doc_ids = leaves["doc_id"].to_numpy()
    anchor_offsets = leaves["lead"].to_numpy().astype(np.int64)
    positions = leaves["start"].to_numpy() + anchor_offsets
    words = split_words(leaves["passage"].combine_chunks())
    tokens = words.strings()
    token_ids = tokens.dictionary_encode().indices.to_numpy()

    # A path may overrun into an adjacent passage, but is never queried to that depth.
    anchors = words.offsets[:-1] + anchor_offsets
    lookbacks = np.arange(window - min(MAX_PREFIX_LENGTH, window) + 1)
    forward_trie = _CompactTrie(
        token_ids.take(anchors[:, None] + np.arange(window), mode="clip")
    )
    backward_trie = _CompactTrie(
        token_ids.take(anchors[:, None] - lookbacks, mode="clip")
    )

    # Row `lookback` corresponds to the window starting that many words before each leaf's suffix.
    in_passage = (lookbacks[:, None] <= anchor_offsets) & (
        window - lookbacks[:, None] <= words.counts() - anchor_offsets
    )
    is_duplicate = in_passage.copy()
    for lookback in lookbacks:
        candidate_leaves = np.flatnonzero(in_passage[lookback])
        window_keys = forward_trie.nodes(window - lookback) * len(
            leaves
        ) + backward_trie.nodes(lookback + 1)
        is_duplicate[
            lookback,
            candidate_leaves[
                np.unique(window_keys[candidate_leaves], return_index=True)[1]
            ],
        ] = False

    # A leaf's windows all overlap, so its duplicates merge into a single span.
    duplicate_leaves = np.flatnonzero(is_duplicate.any(0))
    starts = (
        positions[duplicate_leaves]
        - lookbacks[::-1][is_duplicate[::-1, duplicate_leaves].argmax(0)]
    )
    ends = (
        positions[duplicate_leaves]
        - is_duplicate[:, duplicate_leaves].argmax(0)
        + window
    )
    column_names = ["doc_id", "start", "end", "undecided"]
    yield pa.record_batch(
        [
            doc_ids[duplicate_leaves],
            starts,
            ends,
            pa.nulls(len(duplicate_leaves), pa.binary()),
        ],
        column_names,
    )

    for lookback, is_unresolved in enumerate(
        in_passage & ~is_duplicate & leaves["spread"].to_numpy()
    ):
        if len(leaf_indices := np.flatnonzero(is_unresolved)):
            window_tokens = tokens.take(
                (anchors[leaf_indices, None] - lookback + np.arange(window)).ravel()
            )
            token_lists = pa.ListArray.from_arrays(
                window * np.arange(len(leaf_indices) + 1), window_tokens
            )
            starts = positions[leaf_indices] - lookback
            texts = pc.binary_join(token_lists, pa.scalar(b" "))
            yield pa.record_batch(
                [doc_ids[leaf_indices], starts, starts + window, texts], column_names
            )


def _remove_spans(texts: pa.Array, edges: pa.Array) -> dict:
    words = split_words(texts)
    offsets = unpack_rows(texts)[1]
    span_counts = edges.value_lengths().fill_null(0).to_numpy() // 2
    rows = np.repeat(np.arange(len(texts)), span_counts)
    span_offsets = lengths_to_offsets(span_counts)
    word_starts, word_ends = (
        edges.flatten().to_numpy().reshape(-1, 2).T + words.offsets[rows]
    )
    byte_starts = words.starts[word_starts]
    byte_ends = np.minimum(
        np.append(words.starts, offsets[-1])[word_ends], offsets[rows + 1]
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(), prepend=0, append=offsets[-1]
    )
    retained_bytes = words.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    deduplicated_texts = pack_rows(
        retained_bytes,
        offsets
        - lengths_to_offsets(
            reduce_rows(np.add, byte_ends - byte_starts, span_offsets)
        ),
    )
    return {
        "text": pc.if_else(texts.is_valid(), deduplicated_texts, None).view(
            pa.string()
        ),
        "n_words": words.counts(),
        "n_removed": reduce_rows(np.add, word_ends - word_starts, span_offsets),
    }
