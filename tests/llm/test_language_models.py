from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from pushtide.llm import context_mixing, queries
from pushtide.llm.unigrams import is_common_token, count_tokens, compute_unigram_scores
from tests.helpers import get_data_folder, make_dataframe
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_id,
    make_docs,
    assign_fold,
    lower_words,
    generate_sentences,
    read_rows_by_id,
)

BASELINE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")


def fit_unigram_model(train_texts: list[str | None]):
    counts = Counter(
        token for text in train_texts for token in (*lower_words(text), None)
    )
    total = counts.total()

    def compute_metrics(text: str | None) -> list:
        freqs = [counts[token] for token in (*lower_words(text), None)]
        score = sum(
            math.log10((c + 0.5) / (total + 0.5 * (len(counts) + 1))) for c in freqs
        )
        return [
            len(freqs),
            sum(c > 0 for c in freqs),
            total,
            pytest.approx(score, rel=1e-9),
        ]

    return compute_metrics


@pytest.fixture(scope="module")
def model(spark) -> context_mixing.ContextMixingModel:
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *(generate_sentences(rng, 20) for _ in range(400))]
    return context_mixing.train(make_docs(spark, texts).repartition(2), table_bits=20)


def test_next_byte_probabilities_sum_to_one(model):
    context = int.from_bytes(b"\0\0a bel", "little")
    events = np.array([byte << 56 | context for byte in range(256)], np.uint64)
    nats = context_mixing.BitPrediction(model, events).nats()
    assert np.exp(-nats).sum() == pytest.approx(1, abs=1e-4)
    assert {chr(byte) for byte in np.argsort(nats)[:3]} == set("aeu")


def test_unseen_prose_scores_above_noise_and_learned_weights_beat_uniform(spark, model):
    rng = random.Random(1)
    text = generate_sentences(rng, 60)
    docs = make_docs(
        spark, [text, "".join(rng.sample(text, len(text))), f"\n{text.upper()}  "]
    )
    scored = index_by_id(context_mixing.score(docs, model))
    assert scored[0]["bits_per_byte"] < 3 < 5 < scored[1]["bits_per_byte"]
    assert scored[2]["score"] == pytest.approx(scored[0]["score"])
    bits = scored[0]["bits_per_byte"] * (len(text) + 1)
    assert scored[0]["score"] == pytest.approx(-bits * math.log10(2))
    baseline = model._replace(
        weights=0 * model.weights + 0.3, corrections=0 * model.corrections
    )
    assert (
        index_by_id(context_mixing.score(docs, baseline))[0]["score"]
        < scored[0]["score"]
    )


def test_scores_are_independent_of_broadcast_table_size(spark):
    rng = random.Random(3)
    train_docs = make_docs(
        spark, [generate_sentences(rng, 20) for _ in range(40)]
    ).coalesce(1)
    docs = make_docs(spark, [*EDGE_CASE_TEXTS, generate_sentences(rng, 30)])
    small, large = (
        context_mixing.train(train_docs, table_bits) for table_bits in (12, 20)
    )
    joined, broadcast = (
        index_by_id(context_mixing.score(docs, model)) for model in (small, large)
    )
    assert joined.keys() == broadcast.keys()
    for doc_id, row in broadcast.items():
        for metric in ("score", "bits_per_byte"):
            assert joined[doc_id][metric] == pytest.approx(row[metric], rel=1e-6)
    assert 0 < len(small.contexts) <= 256 and large.rest is None
    assert len(small.contexts) + small.rest.count() == len(large.contexts)


def test_counts_are_exact_when_task_context_limit_is_exceeded(spark):
    rng = random.Random(4)
    texts = [generate_sentences(rng, 10).lower() for _ in range(40)]
    expected = Counter()
    for text in texts:
        data = f"\n\n\n\n{text}\n".encode()
        for i in range(4, len(data)):
            for order in context_mixing.CONTEXT_ORDERS:
                expected.update(
                    (data[i - order : i], nibble) for nibble in (None, data[i] >> 4)
                )
    model = context_mixing.train(
        make_docs(spark, texts).repartition(2), task_contexts=100
    )
    assert sorted(model.counts[:-1, 16:].sum(1)) == sorted(expected.values())


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained = context_mixing.train(make_docs(spark, []), table_bits=8)
    docs = make_dataframe(
        spark,
        f"{DOCS_SCHEMA}, score string",
        [(None, text, "x") for text in EDGE_CASE_TEXTS * 2],
    )
    rows = context_mixing.score(docs, untrained).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        length = len(" ".join(lower_words(row.text)).encode()) + 1
        assert (row.bits_per_byte, row.score) == pytest.approx(
            (8, -length * math.log10(256))
        )
    assert context_mixing.score(make_docs(spark, []), untrained).collect() == []


@pytest.mark.parametrize("trained_on, common_words", [(20, 50), (20, 1), (0, 50)])
def test_unigram_scores_are_exact_regardless_of_lookup_strategy(
    spark, trained_on, common_words
):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS * 2, *(generate_sentences(rng, 8) for _ in range(8))]
    schema = f"{DOCS_SCHEMA}, token int, n_tokens string"
    docs, train_docs = (
        make_dataframe(spark, schema, [(None, text, 1, "x") for text in subset])
        for subset in (texts, texts[:trained_on])
    )
    rows = compute_unigram_scores(
        docs.withColumn("copy", docs.text), train_docs, common_words
    ).collect()
    expected = fit_unigram_model(texts[:trained_on])
    assert len(rows) == len(texts)
    for row in rows:
        assert [row[name] for name in BASELINE_COLUMNS] == expected(row.copy)


def test_query_trains_on_four_folds(spark):
    folder = get_data_folder("sf0.01")
    texts = {
        doc_id: row["text"]
        for doc_id, row in read_rows_by_id(folder, "documents").items()
    }
    expected = fit_unigram_model(
        [text for doc_id, text in texts.items() if assign_fold(doc_id) != 1]
    )
    result = index_by_id(queries.compute_language_model_scores(spark, folder))
    for doc_id, text in texts.items():
        assert result[doc_id]["held_out"] == (assign_fold(doc_id) == 1)
        assert [result[doc_id][name] for name in BASELINE_COLUMNS] == expected(text)
    assert (
        np.median([row["bits_per_byte"] for row in result.values() if row["held_out"]])
        < 2.5
    )


def test_long_tokens_need_higher_frequency_to_be_broadcast(spark):
    frequent, infrequent = "h" * 90, "l" * 90
    texts = [frequent] * 60 + [infrequent] * 20 + ["short"] * 20
    common = count_tokens(make_docs(spark, texts)).filter(
        is_common_token(total=200, slots=20)
    )
    assert {bytes(row.token) for row in common.collect()} == {
        b"",
        frequent.encode(),
        b"short",
    }
