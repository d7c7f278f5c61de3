"""Queries that run the operators on a directory of tables, each a function of `(spark, data_dir)`.

Large outputs are returned as digests, which makes two runs cheap to compare. A SQL constant next to
a query is the DuckDB equivalent for the columns that can be expressed in SQL.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from pushtide.llm import (
    byte_bpe,
    context_mixing,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    suffix_trees,
    toxicity,
)
from pushtide.llm.corpus import (
    DOCUMENTS,
    LABELS,
    in_fold,
    sample_labelled_docs,
    get_tokenizer_path,
)
from pushtide.llm.unigrams import compute_unigram_scores

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"

# Folds held out when training the classifiers and the language model.
CLASSIFIER_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def _load_training_rows(
    spark: SparkSession, data_dir: str, label_col: str, max_rows: int
) -> DataFrame:
    labels = LABELS.load(spark, data_dir).filter(~in_fold(CLASSIFIER_TEST_FOLD))
    return sample_labelled_docs(
        DOCUMENTS.load(spark, data_dir), labels, label_col, max_rows
    )


def train_quality_model(
    spark: SparkSession, data_dir: str, max_rows: int = quality_classifier.TRAINING_ROWS
) -> np.ndarray:
    """Train the quality classifier on up to `max_rows` labelled documents outside the test fold."""
    training_rows = _load_training_rows(spark, data_dir, "quality", max_rows)
    return quality_classifier.train(training_rows)


def train_toxicity_model(
    spark: SparkSession, data_dir: str, max_rows: int = toxicity.TRAINING_ROWS
) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on up to `max_rows` labelled documents outside the test fold."""
    training_rows = _load_training_rows(spark, data_dir, "toxic", max_rows)
    return toxicity.train(toxicity.split_labelled_sentences(training_rows))


def _select_predictions(classified: DataFrame) -> DataFrame:
    held_out = in_fold(CLASSIFIER_TEST_FOLD).alias("held_out")
    return classified.select("doc_id", held_out, "score", "predicted")


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its held-out flag."""
    model = train_quality_model(spark, data_dir)
    return _select_predictions(
        quality_classifier.classify(DOCUMENTS.load(spark, data_dir), model)
    )


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's highest word or span toxicity score and its held-out flag."""
    model = train_toxicity_model(spark, data_dir)
    return _select_predictions(
        toxicity.classify(DOCUMENTS.load(spark, data_dir), model)
    )


def compute_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context mixing and a unigram baseline."""
    docs = DOCUMENTS.load(spark, data_dir)
    docs = docs.select(
        "doc_id", in_fold(LANGUAGE_MODEL_TEST_FOLD).alias("held_out"), "text"
    )
    training_docs = docs.filter("not held_out")
    model = context_mixing.train(training_docs)
    scored = compute_unigram_scores(
        docs, training_docs, mixed=context_mixing.score_frequent_contexts(spark, model)
    )
    scored = context_mixing.finalize_scores(scored, "mixed", model)
    baseline_cols = ("n_tokens", "n_known", "train_tokens", "base_score")
    return scored.select("doc_id", "held_out", *baseline_cols, "score", "bits_per_byte")


def summarize_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as repeats and a digest of the remaining text."""
    deduplicated = suffix_trees.remove_repeats(
        DOCUMENTS.load(spark, data_dir).select("doc_id", "text")
    )
    text = coalesce("text", lit(""))
    normalized_text = trim(
        regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def find_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (four-word shingles) and whether it is kept."""
    config = near_duplicates.SimilarityConfig(shingle_words=4)
    return near_duplicates.find_near_duplicate_groups(
        DOCUMENTS.load(spark, data_dir), config
    )


def compute_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    ranks = byte_bpe.read_ranks(get_tokenizer_path(BYTE_VOCABULARY))
    return byte_bpe.round_trip(DOCUMENTS.load(spark, data_dir), ranks).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and `kept`."""
    report = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = quality_rules.apply_rules(
        DOCUMENTS.load(spark, data_dir), report=report
    )
    metrics = {name: col(name) for name in report}
    is_short, is_repetitive = (
        quality_rules.RULES[r](metrics) for r in ("too_short", "repeated_words")
    )
    return evaluated.select(
        "doc_id", *report, (is_short | is_repetitive).alias("base_failed"), "kept"
    )


TEXT_MEASURES_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) AS phrase
    FROM placed
),
twins AS (FROM windows QUALIFY len(phrase) = 8 AND count(*) OVER (PARTITION BY doc_id, phrase) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS covered FROM twins) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""


def summarize_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's token id checksum and its placement in a training sequence."""
    docs = DOCUMENTS.load(spark, data_dir)
    pieces = packing.tokenize_pieces(docs, get_tokenizer_path(PACKING_TOKENIZER))
    checksums = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return packing.pack_pieces(checksums)
