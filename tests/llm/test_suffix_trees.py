from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from pushtide.llm import queries
from pushtide.llm.suffix_trees import (
    remove_repeats,
    find_repeated_spans,
    count_required_subtrees,
)
from tests.helpers import get_data_folder, make_dataframe, to_sorted_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_id,
    make_docs,
    generate_words,
    read_rows_by_id,
    words,
)


def expected_kept_words(texts: list[str | None], window: int) -> list[list[str]]:
    seen_ngrams, kept_words = set(), []
    for tokens in map(words, texts):
        removed_positions = set()
        for start in range(len(tokens) - window + 1):
            if (ngram := tuple(tokens[start : start + window])) in seen_ngrams:
                removed_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        kept_words.append(
            [
                word
                for position, word in enumerate(tokens)
                if position not in removed_positions
            ]
        )
    return kept_words


def make_repetitive_corpus(window: int) -> list[str | None]:
    """Build texts with shared passages near the window size, boilerplate, periodic repeats and a tiny vocabulary."""
    rng = random.Random(window)
    passages = [
        generate_words(rng, length)
        for length in (window - 1, window, window + 1, 3 * window)
    ]
    boilerplate = generate_words(rng, window // 2 + 2)
    texts = [
        [
            *generate_words(rng, rng.randrange(25)),
            *rng.choice(passages),
            *boilerplate,
            *generate_words(rng, n % 3),
        ]
        for n in range(120)
    ]
    texts += [
        ["la"] * 200,
        ["la"] * window,
        ["a", "b", "c"] * 40,
        generate_words(rng, 6_000) * 2,
    ]
    texts += [rng.choices("xy", weights=(8, 1), k=150) for _ in range(12)]
    return [
        *EDGE_CASE_TEXTS,
        *(rng.choice([" ", "\n", " \t "]).join(text) for text in texts),
    ]


@pytest.mark.parametrize(
    "window, tuning",
    [
        (20, {}),
        (20, {"subtree_suffixes": 7, "waves": 3}),
        (3, {"subtree_suffixes": 90, "waves": 1}),
    ],
)
def test_remove_repeats_matches_brute_force(spark, window, tuning):
    texts = make_repetitive_corpus(window)
    result = index_by_id(remove_repeats(make_docs(spark, texts), window, **tuning))
    assert len(result) == len(texts)
    for doc_id, kept_words in enumerate(expected_kept_words(texts, window)):
        row = result[doc_id]
        n_words = len(words(texts[doc_id]))
        assert words(row["text"]) == kept_words
        assert (row["n_words"], row["n_removed"]) == (
            n_words,
            n_words - len(kept_words),
        )
        assert row["n_removed"] or row["text"] == texts[doc_id]


def test_small_histogram_splits_only_buckets_over_capacity():
    histogram = np.zeros((2, 1_000), np.float32)
    histogram[:, :3] = 100, 101, 350
    assert count_required_subtrees(histogram, 100)[:, :4].tolist() == [[1, 2, 4, 0]] * 2


def test_large_histogram_extends_all_prefixes_and_splits_only_hot_prefixes():
    histogram = np.full((3, 1_000), 100 * 2**16, np.float32)
    histogram[:, 0] *= 500
    needs_split = count_required_subtrees(histogram, 100) > 1
    assert needs_split[:-1].all()
    assert np.flatnonzero(needs_split[-1]).tolist() == [0]


def test_repeated_spans_are_maximal(spark):
    docs = make_docs(spark, ["a b c d e f", "x a b c d y z d e f", "a b c d e f"])
    assert to_sorted_rows(find_repeated_spans(docs, 3)) == [
        (1, 1, 5),
        (1, 7, 10),
        (2, 0, 6),
    ]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    duplicate_row = (-5, "a b c", 1, 1, 1)
    rows = [
        duplicate_row,
        duplicate_row,
        (7, "x\na b  c\ny", 2, None, 2),
        (None, "a b c", 3, 3, 3),
    ]
    docs = make_dataframe(
        spark, f"{DOCS_SCHEMA}, start int, _spare int, n_words int", rows
    )
    result = to_sorted_rows(remove_repeats(docs, 3))
    assert result == [(-5, "a b c", 1, 1, 3, 0), (7, "x\ny", 2, None, 5, 3)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_docs(spark, [])).collect() == []


def test_repeat_removal_summary_hashes_kept_words(spark):
    folder = get_data_folder("sf0.01")
    docs = sorted(read_rows_by_id(folder, "documents").items())
    result = index_by_id(queries.summarize_repeat_removal(spark, folder))
    for (doc_id, _), kept_words in zip(
        docs, expected_kept_words([row["text"] for _, row in docs], 20)
    ):
        assert (
            result[doc_id]["kept_sha256"]
            == hashlib.sha256(" ".join(kept_words).encode()).hexdigest()
        )
