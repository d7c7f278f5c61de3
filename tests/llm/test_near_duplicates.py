from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
import pytest

from pushtide.llm import queries
from pushtide.llm.minhash import build_shingle_sets, compute_signatures
from pushtide.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.helpers import get_data_folder, make_dataframe, to_sorted_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs,
    lower_words,
    generate_words,
    read_rows_by_id,
)


def brute_force_groups(texts: dict[int, str | None], shingle_size: int) -> list[tuple]:
    def build_shingles(words: list[str]) -> set:
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingles = {
        doc_id: build_shingles(lower_words(text))
        for doc_id, text in sorted(texts.items())
    }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return [
        (n, len(shingles[n]), min(groups[n]), n == min(groups[n])) for n in shingles
    ]


@pytest.mark.parametrize("length", [4, 40, 4_000])
def test_signature_agreement_approximates_jaccard_similarity(length):
    texts = [
        " ".join(f"{pair}-{n}" for n in range(start, start + length))
        for pair in range(60)
        for start in (0, length // 4)
    ]
    signatures = compute_signatures(
        *build_shingle_sets(pa.array(texts, pa.binary()), 1), 240
    )
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.6, abs=0.02)
    standalone = compute_signatures(
        *build_shingle_sets(pa.array(["", texts[-1]], pa.binary()), 1), 240
    )
    assert (standalone[1] == signatures[-1]).all()


def test_groups_match_brute_force(spark):
    rng = random.Random(0)
    long_text = generate_words(rng, 400)
    base = generate_words(rng, 120)
    passage = generate_words(rng, 80)
    sliding_windows = [long_text[start : start + 100] for start in range(0, 300, 8)]
    edited = [[w + "!" * (rng.random() < 0.025) for w in base] for _ in range(60)]
    shared_prefix = [[*passage, *generate_words(rng, 25)] for _ in range(50)]
    at_threshold = [long_text[:43], long_text[:53]]
    below_threshold = [long_text[300:342], long_text[300:352]]
    texts = [
        *sliding_windows,
        *edited,
        *shared_prefix,
        *at_threshold,
        *below_threshold,
        *[generate_words(rng, 9_000)] * 3,
    ]
    texts = [*EDGE_CASE_TEXTS * 2, "A b", "a\nB", "b a", "a b c", *map(" ".join, texts)]
    rng.shuffle(texts)
    result = find_near_duplicate_groups(
        make_docs(spark, texts), SimilarityConfig(shingle_words=4)
    )
    assert to_sorted_rows(result) == brute_force_groups(dict(enumerate(texts)), 4)


def test_finds_duplicate_pair_when_no_bucket_centre_matches(spark):
    """The texts share a vocabulary, so a single one-row LSH band puts most in the same bucket."""
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(400)]
    texts = [" ".join(rng.sample(vocabulary, 300)) for _ in range(70)]
    texts += [" ".join([*vocabulary, "one"]), " ".join([*vocabulary, "other"])]
    config = SimilarityConfig(shingle_words=1, bands=1, rows=1)
    result = to_sorted_rows(find_near_duplicate_groups(make_docs(spark, texts), config))
    assert result == brute_force_groups(dict(enumerate(texts)), 1)
    assert result[-1] == (71, 401, 70, False)


def test_handles_edge_cases_and_column_name_collisions(spark):
    expected = [(1, "a b", 1, None), (3, None, 3, 3), (4, None, 4, 4)]
    rows = [*expected, expected[0], (2, "A b", 2, 2), (None, "c", 5, 5)]
    docs = make_dataframe(spark, f"{DOCS_SCHEMA}, kept int, node int", rows)
    assert to_sorted_rows(drop_near_duplicates(docs)) == expected


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_docs(spark, [])).collect() == []


def test_query_uses_four_word_shingles(spark):
    folder = get_data_folder("sf0.001")
    texts = {
        doc_id: row["text"]
        for doc_id, row in read_rows_by_id(folder, "documents").items()
    }
    assert to_sorted_rows(
        queries.find_duplicate_groups(spark, folder)
    ) == brute_force_groups(texts, 4)
