from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pushtide.llm.arrays import reduce_rows, hash_rows
from pushtide.llm.corpus import sample_labelled_docs, deduplicate_by_id
from pushtide.llm.tasks import Memo, iter_block_slices
from pushtide.llm.words import split_words
from tests.helpers import make_dataframe, to_sorted_rows
from tests.llm.corpora import DOCS_SCHEMA, make_docs, lower_words


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAZ@[é \t\n\x0b\x08\x0e", max_size=12), max_size=6))
def test_split_words_matches_reference_regex(texts):
    words = split_words(pa.array(["before", *texts], pa.binary())[1:], lower=True)
    assert words.counts().tolist() == [len(lower_words(text)) for text in texts]
    assert words.strings().to_pylist() == [
        w.encode() for t in texts for w in lower_words(t)
    ]


def test_hashes_distinguish_rows_differing_by_one_byte_or_length():
    rows = {b"\0" * length for length in range(40)}
    rows |= {b"a" * i + b"b" + b"a" * (n - i) for n in range(40) for i in range(n)}
    hashes = hash_rows(pa.array([*rows, *rows]))
    assert len(set(hashes)) == len(rows)


def test_empty_rows_reduce_to_default_value():
    reduced = reduce_rows(
        np.maximum, np.array([1, 5, 2]), np.array([0, 0, 2, 2, 3, 3]), -1
    )
    assert reduced.tolist() == [-1, 5, -1, 2, -1]


def test_oversized_row_gets_its_own_block():
    rows = pa.array([b"a", b"b", b"c" * 500, b"d"])
    assert list(iter_block_slices(rows, 200)) == [slice(0, 2), slice(2, 3), slice(3, 4)]


def test_memoized_function_caches_results_and_is_correct_after_eviction():
    computed_keys = []

    def double_keys(keys):
        computed_keys.extend(keys.to_pylist())
        return pa.array([key * 2 for key in keys.to_pylist()], pa.binary())

    for cache_size, computes_once in ((1 << 20, True), (300, False)):
        computed_keys.clear()
        memoized = Memo(double_keys, cache_size)
        for start in range(0, 200, 10):
            keys = [b"%d" % (n % 70) for n in range(start, start + 50)]
            assert memoized(pa.array(keys)).to_pylist() == [key * 2 for key in keys]
        assert (len(computed_keys) == len(set(computed_keys))) == computes_once


def test_deduplicate_by_id_keeps_row_with_max_text(spark):
    rows = [
        (1, "a", 1),
        (1, "b", 2),
        (1, None, 3),
        (2, None, 4),
        (2, None, 4),
        (None, "c", 5),
    ]
    docs = make_dataframe(spark, f"{DOCS_SCHEMA}, `row.x` int", rows)
    assert to_sorted_rows(deduplicate_by_id(docs)) == [(1, "b", 2), (2, None, 4)]


def test_labelled_sample_respects_limit_and_skips_null_or_unmatched_labels(spark):
    labels = [(0, 0), (0, 1), (1, None), (2, 0), (3, 0), (None, 1), (99, 1)]
    labels = make_dataframe(spark, "doc_id bigint, toxic int", labels)
    docs = make_docs(spark, ["a", "b", None, "d"])
    full_sample = to_sorted_rows(
        sample_labelled_docs(docs.union(docs), labels, "toxic", 10)
    )
    assert full_sample == [(0, 1, "a"), (2, 0, None), (3, 0, "d")]
    assert sample_labelled_docs(docs, labels, "toxic", 2).count() == 2
