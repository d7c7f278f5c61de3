from __future__ import annotations

import random

from pyspark.sql.functions import lit

from pushtide.llm import queries
from pushtide.llm.quality_rules import (
    RULES,
    RuleProfile,
    apply_rules,
    order_rules_by_efficiency,
    profile_rules,
)
from tests.helpers import (
    assert_same_rows,
    get_data_folder,
    make_dataframe,
    to_sorted_rows,
)
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_id,
    make_docs,
    generate_words,
    run_sql,
    generate_sentences,
    read_rows_by_id,
    write_corpus,
)

RNG = random.Random(0)

# Each text is built to fail one rule. The text under None passes all of them.
TEXTS_BY_FAILED_RULE = {
    None: generate_sentences(RNG, 5),
    "too_short": generate_sentences(RNG, 2),
    "repeated_words": " ".join(generate_words(RNG, 10) * 3),
    "repeated_lines": generate_sentences(RNG, 9) + "\nok" * 8,
    "symbols": " | ".join(generate_words(RNG, 30)),
    "shouting": generate_sentences(RNG, 5).upper(),
    "digits": " ".join(map(str, range(100, 140))),
    "long_words": " ".join("".join(generate_words(RNG, 20)) for _ in range(30)),
}


def test_each_rule_rejects_violating_text(spark):
    result = index_by_id(
        apply_rules(make_docs(spark, list(TEXTS_BY_FAILED_RULE.values())))
    )
    assert [result[n]["failed_rule"] for n in range(len(TEXTS_BY_FAILED_RULE))] == [
        None,
        *RULES,
    ]
    assert [n for n, row in result.items() if row["kept"]] == [0]


def test_rules_are_ordered_by_rejection_rate_per_cost():
    profiles = [("dear", 0.5, 1e3), ("idle", 0, 9), ("cheap", 0.1, 10), ("free", 0, 0)]
    assert order_rules_by_efficiency([RuleProfile(*p) for p in profiles]) == [
        "cheap",
        "dear",
        "free",
        "idle",
    ]


def test_profile_measures_rejection_rate_and_cost(spark):
    docs = make_docs(
        spark, ["short", *(generate_sentences(RNG, 1_500) for _ in range(3))]
    )
    profiles = {profile.name: profile for profile in profile_rules(docs)}
    assert (profiles["too_short"].rejected, profiles["repeated_words"].rejected) == (
        0.25,
        0,
    )
    assert (
        profiles["repeated_words"].nanoseconds > profiles["too_short"].nanoseconds > 0
    )


def test_rules_short_circuit_after_first_failure(spark):
    rules = {
        "too_short": RULES["too_short"],
        "would_fail": lambda m: 1 / m["n_words"] > 1,
    }
    result = apply_rules(
        make_docs(spark, ["", TEXTS_BY_FAILED_RULE[None]]), rules, sample_rows=0
    )
    assert to_sorted_rows(result.select("doc_id", "failed_rule")) == [
        (0, "too_short"),
        (1, None),
    ]


def test_handles_edge_cases_and_column_name_collisions(spark):
    docs = make_dataframe(
        spark, f"{DOCS_SCHEMA}, n_words int, kept int", [(None, None, 99, 1)] * 2
    )
    assert (
        to_sorted_rows(apply_rules(docs)) == [(None, None, 99, False, "too_short")] * 2
    )
    assert apply_rules(docs.filter(lit(False))).collect() == []


def test_metrics_match_sql_on_edge_case_texts(spark, tmp_path):
    boundary_texts = [
        "a " * 8,
        "a " * 9,
        "a\n \n \na\na \na\r\n",
        " ".join(RNG.choices("ab", k=300)),
    ]
    folder = write_corpus(
        tmp_path, [*EDGE_CASE_TEXTS, *TEXTS_BY_FAILED_RULE.values(), *boundary_texts]
    )
    expected = run_sql(queries.TEXT_MEASURES_SQL, folder)
    assert_same_rows(
        queries.evaluate_quality_rules(spark, folder).drop("kept"), expected
    )


def test_query_matches_sql_and_agrees_with_quality_labels(spark):
    folder = get_data_folder("sf0.01")
    result = queries.evaluate_quality_rules(spark, folder).toArrow()
    assert_same_rows(
        result.drop_columns("kept"), run_sql(queries.TEXT_MEASURES_SQL, folder)
    )
    labels = read_rows_by_id(folder, "labels")
    labelled = [
        row
        for row in result.to_pylist()
        if row["doc_id"] in labels and row["n_words"] >= 20
    ]
    assert (
        sum(row["kept"] != labels[row["doc_id"]]["quality"] for row in labelled)
        < len(labelled) / 50
    )
