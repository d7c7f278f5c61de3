"""Check that extra input columns do not affect results, even when named like internal columns.

The test documents are synthetic.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import create_map, lit

from pushtide.llm import (
    byte_bpe,
    context_mixing,
    fingerprints,
    near_duplicates,
    packing,
    quality_rules,
    queries,
    suffix_trees,
    unigrams,
)
from pushtide.llm.corpus import get_tokenizer_path
from tests.helpers import make_dataframe
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_sentences

INTERNAL_COLUMN_NAMES = """
    _spare _SPARE_ base_score bits_per_byte bucket component count decoded digest end failed_rule
    fingerprint item kept keys length n n_known n_removed n_shingles n_tokens n_words node offset
    partition path piece pieces place root row rule run score sequence_id settled size start token
    token_ids train_tokens trials undecided
""".split()


def with_extra_columns(df):
    """Add any missing internal columns, plus a map column with a dot and a space in its name."""
    extras = {
        name: lit("x") for name in INTERNAL_COLUMN_NAMES if name not in df.columns
    }
    return df.withColumns(extras | {"a.b c": create_map(lit("k"), lit(1))})


def round_trip(docs):
    return byte_bpe.round_trip(
        docs, byte_bpe.read_ranks(get_tokenizer_path(queries.BYTE_VOCABULARY))
    )


def packed(docs):
    pieces = packing.tokenize_pieces(
        docs, get_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    return packing.pack_pieces(
        with_extra_columns(pieces) if "item" in docs.columns else pieces
    )


OPERATORS = {
    "repeats": suffix_trees.remove_repeats,
    "fingerprints": fingerprints.with_fingerprints,
    "byte_bpe": round_trip,
    "rules": lambda docs: quality_rules.apply_rules(docs, report=["n_words"]).drop(
        "failed_rule"
    ),
    "context_mixing": lambda docs: context_mixing.score(
        docs, context_mixing.train(docs, 16)
    ),
    "unigrams": lambda docs: unigrams.compute_unigram_scores(docs, docs),
    "near_duplicates": near_duplicates.drop_near_duplicates,
    "packing": packed,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_do_not_affect_results(spark, name):
    text = generate_sentences(random.Random(0), 12)
    rows = list(enumerate([*EDGE_CASE_TEXTS, text, text, f"{text} More."]))
    docs = make_dataframe(spark, DOCS_SCHEMA, [*rows, rows[-1], (None, text)]).coalesce(
        1
    )
    expected = OPERATORS[name](docs)
    actual = OPERATORS[name](with_extra_columns(docs)).select(*expected.columns)
    assert sorted(map(repr, actual.collect())) == sorted(map(repr, expected.collect()))
