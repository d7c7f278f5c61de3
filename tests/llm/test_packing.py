from __future__ import annotations

import random
import zlib
from collections import defaultdict
from itertools import accumulate, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pushtide.llm import packing, queries
from pushtide.llm.corpus import get_tokenizer_path
from tests.helpers import get_data_folder, make_dataframe, to_sorted_rows
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_TEXTS, make_docs, read_rows_by_id


def expected_pieces(docs: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.PACKING_TOKENIZER))
    pieces = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            pieces.append((doc_id, piece_index, start, len(chunk), chunk.tobytes()))
    return sorted(pieces)


def count_valid_sequences(rows: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        *starts, end = accumulate(lengths, initial=0)
        assert list(offsets) == starts and end <= capacity
    return len(sequences)


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bin_ids, offsets = packing.pack_best_fit(np.array([7, 4, 4, 2, 2, 0]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == (
        [0, 1, 1, 1, 0, 1],
        [0, 0, 4, 8, 7, 10],
    )


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=6))
def test_lower_bound_is_between_volume_bound_and_optimum(lengths):
    orderings = map(np.array, set(permutations(lengths)))
    optimum = 1 + min(
        packing.pack_best_fit(ordering, 12)[0].max() for ordering in orderings
    )
    assert (
        sum(lengths) / 12
        <= packing.compute_bin_lower_bound(np.array(lengths), 12)
        <= optimum
    )


def test_lower_bound_accounts_for_unusable_capacity():
    assert packing.compute_bin_lower_bound(np.array([35] * 10), 100) == 5
    assert packing.compute_bin_lower_bound(np.array([99] * 100 + [2] * 50), 100) == 101


def test_repacking_across_partitions_reduces_sequence_count(spark):
    rng = random.Random(0)
    pieces = make_dataframe(
        spark, "length int", [(rng.randint(20, 50),) for _ in range(1_500)]
    )
    baseline, repacked = (
        packing.pack_pieces(pieces, 100, 100, n).collect() for n in (0, 2)
    )
    assert len(baseline) == len(repacked) == 1_500
    assert count_valid_sequences(repacked, 100) < count_valid_sequences(baseline, 100)


def test_handles_edge_case_lengths_and_column_name_collisions(spark):
    rows = [(None, 1, 1), (-1, 2, 2), (11, 3, 3), (0, 4, 4), (5, 5, 5), (5, 5, 5)]
    pieces = make_dataframe(spark, "length int, item int, offset int", rows)
    packed = packing.pack_pieces(pieces, 10).collect()
    assert sorted(row.item for row in packed if row.sequence_id is None) == [1, 2, 3]
    assert count_valid_sequences([row for row in packed if row.item > 3], 10) == 1
    assert len(packed) == len(rows)


def test_edge_case_texts_are_assembled_into_sequences(spark):
    docs = list(enumerate([*EDGE_CASE_TEXTS, "é ́ΟΔΟΣ σ", "a " * 63, "a " * 64])) * 2
    path = get_tokenizer_path(queries.PACKING_TOKENIZER)
    pieces = packing.tokenize_pieces(make_dataframe(spark, DOCS_SCHEMA, docs), path, 64)
    packed = packing.pack_pieces(pieces, 64)
    assert to_sorted_rows(packed.drop("sequence_id", "offset")) == expected_pieces(
        docs, 64
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed).collect()
    }
    for piece in packed.collect():
        assert sequences[piece.sequence_id].token_ids.startswith(
            piece.token_ids, 4 * piece.offset
        )
    assert (
        packing.pack_pieces(
            packing.tokenize_pieces(make_docs(spark, []), path)
        ).collect()
        == []
    )


def test_rejects_tokenizer_that_encodes_whitespace(spark):
    with pytest.raises(ValueError, match="white space"):
        packing.tokenize_pieces(
            make_docs(spark, []), get_tokenizer_path("byte_bpe_50k.json")
        )


def test_query_packs_all_tokens_near_optimally(spark):
    folder = get_data_folder("sf0.001")
    docs = [
        (doc_id, row["text"])
        for doc_id, row in read_rows_by_id(folder, "documents").items()
    ]
    rows = queries.summarize_packed_pieces(spark, folder).collect()
    expected = [
        (*piece[:-1], zlib.crc32(piece[-1])) for piece in expected_pieces(docs, 2048)
    ]
    assert sorted(tuple(row[:5]) for row in rows) == expected
    assert (
        count_valid_sequences(rows, 2048) <= sum(row.length for row in rows) / 2048 + 2
    )
