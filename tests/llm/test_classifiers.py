"""Tests for the quality and toxicity classifiers. The junk text and insults are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from pushtide.llm import quality_classifier, queries, string_kernel, toxicity
from tests.helpers import get_data_folder, make_dataframe
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_id,
    make_docs,
    assign_fold,
    generate_words,
    generate_sentences,
    read_rows_by_id,
)

LABELLED_SCHEMA = f"{DOCS_SCHEMA}, label int"
INSULTS = ("idiot", "moron", "worthless", "stupid")


def held_out_f1(
    result: dict, folder: str, label_column: str, positive_label: int
) -> float:
    assert all(
        row["held_out"] == (assign_fold(doc_id) == 0) for doc_id, row in result.items()
    )
    assert result.keys() == read_rows_by_id(folder, "documents").keys()
    confusion = Counter(
        (
            row[label_column] == positive_label,
            result[doc_id]["predicted"] == positive_label,
        )
        for doc_id, row in read_rows_by_id(folder, "labels").items()
        if assign_fold(doc_id) == 0
    )
    tp = confusion[True, True]
    return 2 * tp / (2 * tp + confusion[True, False] + confusion[False, True])


def test_ftrl_update_matches_manual_calculation():
    learner = quality_classifier.FtrlConfig(alpha=0.5, beta=1, l1=0.1, l2=1)
    state = np.zeros((2, 3))
    learner.update(state, np.array([0, 2]), np.array([1.0, 0.1]), 1)
    assert state.ravel() == pytest.approx([-0.5, 0, -0.05, 0.25, 0, 0.0025])
    assert learner.weights(*state) == pytest.approx([0.4 / 4, 0, 0])


def test_sharded_training_detects_low_quality_text_with_unseen_words(spark):
    rng = random.Random(0)

    def make_repetitive_text() -> str:
        return " ".join(word for word in generate_words(rng, 6) for _ in range(9))

    examples = [
        (generate_sentences(rng, 6), 1) if n % 4 else (make_repetitive_text(), 0)
        for n in range(200)
    ]
    rows = [
        (None, text, label)
        for text, label in (*examples, (None, 1), ("unlabelled", None))
    ]
    weights = quality_classifier.train(
        make_dataframe(spark, LABELLED_SCHEMA, rows), shard_rows=70
    )
    docs = make_docs(spark, [generate_sentences(rng, 3_000), "quix " * 30])
    result = index_by_id(quality_classifier.classify(docs, weights))
    assert (result[0]["predicted"], result[1]["predicted"]) == (1, 0)


def test_quality_f1_on_held_out_documents(spark):
    folder = get_data_folder("sf0.01")
    assert (
        held_out_f1(
            index_by_id(queries.compute_quality_scores(spark, folder)),
            folder,
            "quality",
            0,
        )
        > 0.9
    )


def test_kernel_equals_normalized_sum_over_shared_subsequences():
    def subsequence_weights(word: str) -> Counter:
        padded, weights = f" {word} ", Counter()
        for indices in combinations(
            range(len(padded)), string_kernel.SUBSEQUENCE_LENGTH
        ):
            skips = indices[-1] - indices[0] + 1 - string_kernel.SUBSEQUENCE_LENGTH
            if skips <= string_kernel.MAX_SKIPS:
                weights["".join(padded[i] for i in indices)] += (
                    string_kernel.DECAY**skips
                )
        return weights

    def dot_product(left: str, right: str) -> float:
        return sum(
            weight * subsequence_weights(right)[key]
            for key, weight in subsequence_weights(left).items()
        )

    words = ["idiot", "idxiot", "iiiiii", "a", "überübel", "radio"]
    norms = {word: math.sqrt(dot_product(word, word)) for word in words}
    expected = [dot_product(a, b) / norms[a] / norms[b] for a in words for b in words]
    assert string_kernel.compute_kernel_matrix(words, words).ravel() == pytest.approx(
        expected
    )


def test_primal_margins_match_dual_margins():
    landmarks = ["idiot", "radio"]
    weights = [2.0, -0.5]
    words = ["idiom", "", "audio"]
    primal = string_kernel.margins(
        words, string_kernel.compute_primal_weights(landmarks, weights)
    )
    dual = (
        string_kernel.compute_kernel_matrix(words, landmarks) @ weights
        + string_kernel.BIAS
    )
    assert primal == pytest.approx(dual, abs=1e-6)


def test_detects_obfuscated_insults_regardless_of_text_length(spark):
    rng = random.Random(1)
    rows = [
        (n, f"You {INSULTS[n % 4]} {generate_sentences(rng, 1)}", 1) for n in range(40)
    ]
    rows += [(n, f"You {generate_sentences(rng, 1)}", 0) for n in range(40, 400)]
    rows += [(None, None, 1), (None, "idiot", None), rows[0], rows[-1]]
    model = toxicity.train(make_dataframe(spark, LABELLED_SCHEMA, rows))
    obfuscated = [
        "IDIOT!",
        "m.o.r.o.n",
        "s t u p i d",
        "idxiot",
        "stuupid",
        "worth-less",
        "mor0on",
    ]
    toxic = [
        f"{generate_sentences(rng, 2)} {word} {generate_sentences(rng, 2)}"
        for word in obfuscated
    ]
    toxic.append(f"{generate_sentences(rng, 3_000)} moron")
    clean = [
        generate_sentences(rng, 3_000),
        "You said the radio in the world was more or less on.",
    ]
    result = index_by_id(
        toxicity.classify(make_docs(spark, [*toxic, *clean, *EDGE_CASE_TEXTS]), model)
    )
    assert [n for n in sorted(result) if result[n]["predicted"]] == list(
        range(len(toxic))
    )


def test_spelled_out_insults_match_plain_scores_across_scripts(spark):
    model = string_kernel.KernelMachine(["crétin", "дурак", "scum"], [2.0] * 3)
    plain = ["Quel crétin alors", "Ты дурак же", "You scum again", "You scum again"]
    spelled_out = [
        "Quel c r é t i n alors",
        "Ты д у р а к же",
        "You s c u m! again",
        "s. c. u. m.",
    ]
    result = index_by_id(
        toxicity.classify(make_docs(spark, [*plain, *spelled_out, "s c", "u m"]), model)
    )
    scores = [result[n]["score"] for n in sorted(result)]
    assert scores[4:8] == pytest.approx(scores[:4])
    assert [result[n]["predicted"] for n in sorted(result)] == [1] * 8 + [0] * 2


def test_detects_split_insults_and_toxic_phrases_of_benign_words(spark):
    rng = random.Random(2)

    def add_context(phrase: str) -> str:
        return " ".join([*generate_words(rng, 4), phrase, *generate_words(rng, 4)])

    benign = ["go", "jump", "off", "get", "lost"]
    rows = [
        (n, add_context([*INSULTS, "go jump off", "get lost"][n % 6]), 1)
        for n in range(60)
    ]
    rows += [(n, add_context(benign[n % 5]), 0) for n in range(60, 400)]
    model = toxicity.train(make_dataframe(spark, LABELLED_SCHEMA, rows))
    toxic = ["id io t", "mo - ro n", "st up id", "Go jump off!", "get lost"]
    result = index_by_id(
        toxicity.classify(make_docs(spark, [*map(add_context, toxic + benign)]), model)
    )
    assert [result[n]["predicted"] for n in sorted(result)] == [1] * 5 + [0] * 5


def test_score_uses_max_margin_over_words_and_spans(spark):
    rng = random.Random(3)
    landmarks = ["".join(generate_words(rng, 2)) for _ in range(40)] + [
        "ééba",
        "bababa",
    ]
    model = string_kernel.KernelMachine(
        landmarks, [rng.uniform(-1, 2) for _ in landmarks]
    )
    primal_weights = string_kernel.compute_primal_weights(*model)
    texts = [
        rng.sample([*generate_words(rng, n), "éé", "ba", "baba"], n)
        for n in range(1, 80)
    ]
    result = index_by_id(
        toxicity.classify(make_docs(spark, [*map(" ".join, texts)]), model)
    )
    for n, words in enumerate(texts):
        spans = [
            "".join(words[i : i + size])
            for i in range(len(words))
            for size in (1, 2, 3)
        ]
        max_margin = string_kernel.margins(spans, primal_weights).max()
        assert result[n]["score"] == pytest.approx(1 / (1 + math.exp(-4 * max_margin)))


def test_toxicity_f1_on_held_out_documents(spark):
    folder = get_data_folder("sf0.1")
    assert (
        held_out_f1(
            index_by_id(queries.compute_toxicity_scores(spark, folder)),
            folder,
            "toxic",
            1,
        )
        > 0.9
    )


@pytest.mark.parametrize("operator, verdict", [(quality_classifier, 1), (toxicity, 0)])
def test_untrained_model_rejects_nothing_and_preserves_edge_case_rows(
    spark, operator, verdict
):
    model = operator.train(make_dataframe(spark, LABELLED_SCHEMA, []))
    rows = [(None, text, "x", "y") for text in EDGE_CASE_TEXTS * 2]
    docs = make_dataframe(spark, f"{DOCS_SCHEMA}, score string, predicted string", rows)
    result = operator.classify(docs, model).collect()
    assert [(0 < row.score < 1, row.predicted) for row in result] == [
        (True, verdict)
    ] * len(rows)
    assert operator.classify(make_docs(spark, []), model).collect() == []
