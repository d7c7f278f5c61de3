"""Tests for the corpus pipeline. The junk text, insults and duplicates are synthetic."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from pushtide.llm import queries
from pushtide.llm.corpus import DOCUMENTS, get_tokenizer_path
from tests.helpers import make_dataframe
from tests.llm.corpora import generate_words, generate_sentences, write_corpus


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(0)
    clean = [generate_sentences(rng, 12) for _ in range(120)]
    low_quality = [" | ".join(generate_words(rng, 60)) for _ in range(30)]
    toxic = [
        f"{generate_sentences(rng, 6)} idiot {generate_sentences(rng, 6)}"
        for _ in range(30)
    ]
    unique_text = generate_sentences(rng, 12)
    duplicates = [clean[0], clean[1] + " Ende."]
    texts = [
        *clean,
        *low_quality,
        *toxic,
        *duplicates,
        f"{unique_text} {clean[2]}",
        None,
    ]
    labels = [(n, int(not 120 <= n < 150), int(n >= 150)) for n in range(0, 180, 2)]
    pieces = corpus_pipeline.run(spark, write_corpus(tmp_path, texts, labels)).collect()

    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.PACKING_TOKENIZER))
    expected = dict(enumerate(clean)) | {182: unique_text, 183: ""}
    assert {
        row.doc_id: np.frombuffer(row.token_ids, "<u4").tolist() for row in pieces
    } == {doc_id: [*tokenizer.encode(text).ids, 0] for doc_id, text in expected.items()}


def test_stages_handle_edge_cases_and_preserve_document_columns(spark, tmp_path):
    folder = write_corpus(tmp_path, [])
    rows = [
        (1, None, None, None, None),
        *[(2, "a b", "en", "web", 3)] * 2,
        (None, "", "", "", 0),
    ]
    colliding_columns = dict.fromkeys(
        ("score", "predicted", "kept", "n_words", "length"), lit("x")
    )
    docs = make_dataframe(spark, DOCUMENTS.schema, rows).withColumns(colliding_columns)
    results = [stage(spark, docs, folder) for _, stage in corpus_pipeline.STAGES]
    assert [len(result.collect()) for result in results] == [4, 4, 2, 2, 4]
    assert {tuple(result.columns) for result in results[:-1]} == {
        corpus_pipeline.COLUMNS
    }


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
