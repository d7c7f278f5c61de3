from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from pushtide.llm.fingerprints import (
    compute_fingerprint,
    estimate_similarity,
    parse_phrases,
    extract_phrase_hashes,
    with_fingerprints,
)
from tests.helpers import make_dataframe, to_sorted_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs,
    generate_sentences,
)


def get_names_by_level(*texts: str) -> list[list[int]]:
    """Parse the texts as one block and return the first text's phrase hashes at each level."""
    levels = parse_phrases(pa.array(texts[::-1], pa.binary()))
    return [
        hashes[-counts[-1] :].tolist()
        for rows, counts, hashes in levels
        if rows[-1] == len(texts) - 1
    ]


def test_interior_phrase_hashes_are_independent_of_offset():
    rng = random.Random(0)
    passage = generate_sentences(rng, 100)
    standalone = get_names_by_level(passage)
    for offset in (1, 2, 3, 50, 777):
        embedded = get_names_by_level(
            generate_sentences(rng, 40)[:offset] + passage + generate_sentences(rng, 3)
        )
        for hashes, embedded_hashes in zip(standalone[:4], embedded):
            interior = np.array(hashes[5:-5], np.uint64).tobytes()
            assert (
                len(interior) > 80
                and interior in np.array(embedded_hashes, np.uint64).tobytes()
            )


def test_every_level_shrinks_to_about_half_or_less():
    for text in (
        generate_sentences(random.Random(1), 50),
        "ab" * 999,
        "a" * 999,
        "abc" * 333,
    ):
        sizes = [len(text), *map(len, get_names_by_level(text))]
        assert sizes[-1] == 1
        assert all(
            after <= (before + 1) // 2 for before, after in zip(sizes, sizes[1:])
        )


def test_parse_is_independent_of_other_texts_in_block():
    for text in ("a", "ab", "aab", generate_sentences(random.Random(2), 5)):
        assert get_names_by_level(text) == get_names_by_level(text, "", "xa", text)


def test_similarity_reflects_text_overlap(spark):
    rng = random.Random(3)
    a, b, c = (generate_sentences(rng, 150) for _ in range(3))
    pairs = [
        (a, a),
        (None, ""),
        (a + b, b + a),
        (a + b, c + a),
        (a, b),
        (a, None),
        ("a", "b"),
    ]
    df = make_dataframe(spark, "one string, other string", pairs)
    df = df.withColumns({column: compute_fingerprint(column) for column in df.columns})
    similarities = [
        value
        for (value,) in df.select(
            estimate_similarity(col("one"), col("other"))
        ).collect()
    ]
    (
        identical,
        both_empty,
        swapped,
        partial_overlap,
        unrelated,
        one_empty,
        single_char,
    ) = similarities
    assert (identical, both_empty, one_empty, single_char) == (1, 1, 0, 0)
    assert swapped > 0.9 and 0.2 < partial_overlap < 0.5 and unrelated < 0.1


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [(None, text, 7) for text in EDGE_CASE_TEXTS * 2]
    result = to_sorted_rows(
        with_fingerprints(
            make_dataframe(spark, f"{DOCS_SCHEMA}, fingerprint int", rows)
        )
    )
    fingerprints = {text: value for _, text, value in result}
    assert len(result) == len(rows) and len(set(result)) == len(EDGE_CASE_TEXTS)
    assert fingerprints[None] == fingerprints[""] and set(fingerprints[""]) == {"0"}
    assert len(set(fingerprints.values())) == len(EDGE_CASE_TEXTS) - 1
    assert with_fingerprints(make_docs(spark, [])).collect() == []


def test_extract_phrase_hashes_returns_one_row_per_phrase(spark):
    text = generate_sentences(random.Random(4), 2)
    expected = [
        (2, level, position, phrase_hash)
        for level, hashes in enumerate(get_names_by_level(text), 1)
        for position, phrase_hash in enumerate(
            np.array(hashes, np.uint64).view(np.int64).tolist()
        )
    ]
    assert (
        to_sorted_rows(extract_phrase_hashes(make_docs(spark, [None, "", text])))
        == expected
    )
