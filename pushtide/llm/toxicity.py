"""Toxicity classification with a string-kernel SVM trained on labelled sentences.

A sentence's score is the maximum over its words and *spans* (two or three adjacent words joined
without spaces), so a single insult is detected in a text of any length. Training is therefore
multiple-instance learning (Andrews et al., 2002): every word and span of a clean sentence must fall
below the margin, while a toxic sentence needs only one positive instance (a *witness*) above it.

Words are lowercased and stripped of non-letters, and spaced-out letters are merged. This handles
obfuscations such as "I.d.i.o.t" and "i d i o t", while the kernel handles "idxiot" and "idiiot".
Spans catch "id io t" as well as toxic phrases made of ordinary words. They use a separate SVM,
because joining harmless adjacent words can produce a string that is toxic as a single word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_distinct,
    exp,
    explode,
    least,
    lit,
    split,
)

from pushtide.functions.numbers import coalesce_zero
from pushtide.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_rows,
    reduce_rows,
    concat_ranges,
    hash_rows,
    unpack_rows,
)
from pushtide.llm.corpus import staging
from pushtide.llm.string_kernel import (
    BIAS,
    DECAY,
    KernelMachine,
    fit,
    compute_primal_weights,
    compute_margin_upper_bounds,
    margins,
)
from pushtide.llm.tasks import (
    LARGE_BLOCK_BYTES,
    SMALL_BLOCK_BYTES,
    Memo,
    blocks,
    map_blocks,
    cache_per_worker,
    encode_utf8,
)
from pushtide.llm.words import TokenizedTexts, get_ngram_starts, split_words
from pushtide.operators.joins import broadcast_if_small

SPAN_WORDS = (2, 3)

THRESHOLD = 0.5

# Recommended row limit for `sample_labelled_docs`.
TRAINING_ROWS = 20_000

LANDMARKS = 512

# Each SVM is fitted on the driver, on a working set of up to WORKING_WORDS positive terms and as
# many negative terms. Each round of hard negative mining adds up to WORKING_WORDS more negatives.
WORKING_WORDS = 1_500
SEARCHES = 3

COST = 20.0

# Scale factor that converts a margin to log-odds.
_SLOPE = 4.0

# Floating-point tolerance for comparing margins.
_ROUNDING = 1e-7

_SENTENCE_END = r"(?<=[.!?])\s+|\n"
_USES = "text string, clean bigint, doc_id bigint, sentence bigint"
_SPAN_USES = "text string, doc_id bigint, sentence bigint"

# Lookup tables: UTF-8 character length by leading byte, and whether a byte is punctuation.
_CHARACTER_BYTES = (1 + np.digitize(np.arange(256), [0xC0, 0xE0, 0xF0])).astype(
    np.uint8
)
_IS_MARK = np.isin(np.arange(256), list(punctuation.encode()))


class ToxicityModel(NamedTuple):
    """A pair of SVMs, one for scoring single words and one for scoring spans."""

    words: KernelMachine = KernelMachine()
    spans: KernelMachine = KernelMachine()


def split_labelled_sentences(labelled_docs: DataFrame) -> DataFrame:
    """Split each document into one `text` row per distinct sentence, keeping `doc_id` and `label`."""
    sentences = explode(array_distinct(split("text", _SENTENCE_END)))
    return labelled_docs.select("doc_id", "label", sentences.alias("text"))


def train(
    sentences: DataFrame,
    num_landmarks: int = LANDMARKS,
    working_set_size: int = WORKING_WORDS,
) -> ToxicityModel:
    """Train a toxicity model on sentences with `doc_id`, `text` and `label` (1 if toxic) columns.

    Only one toxic-labelled sentence per `doc_id` has to be toxic, so sentences can inherit their
    document's label. Null texts and labels are ignored, and duplicate toxic sentences count once.
    If no word or span is a witness for two distinct sentences, the model flags nothing as toxic.
    """

    def collect_top_terms(words: DataFrame, score: Column) -> dict[str, float]:
        ranked = words.select("text", score).orderBy(score.desc(), "text")
        return dict(ranked.limit(working_set_size).collect())

    def fit_with_hard_negatives(
        positives: dict[str, float], negatives: list[str], score_negatives: Callable
    ) -> KernelMachine:
        if not positives:
            return KernelMachine()
        negatives = [text for text in negatives if text not in positives]
        machine = _fit_kernel_machine(
            positives,
            negatives,
            KernelMachine(list(positives), [1.0] * len(positives)),
            num_landmarks,
        )
        for _ in range(SEARCHES):
            scored = score_negatives(machine).filter(~col("text").isin(list(positives)))
            hard_negatives = collect_top_terms(
                scored.filter(col("margin") > BIAS), col("margin")
            )
            if hard_negatives.keys() <= set(negatives):
                break
            negatives = list(dict.fromkeys([*negatives, *hard_negatives]))
            machine = _fit_kernel_machine(positives, negatives, machine, num_landmarks)
        return machine

    training_data = sentences.filter(col("label").isNotNull()).select(
        col("doc_id").cast("long"), (col("label") > 0).alias("toxic"), encode_utf8()
    )
    with staging() as stage:
        training_data = stage(training_data)
        word_usage = stage(training_data.mapInArrow(_count_word_usage, _USES))
        clean_word_counts = stage(
            word_usage.filter("clean > 0")
            .groupBy("text")
            .agg(F.sum("clean").alias("clean"))
        )
        toxic_words = word_usage.filter("clean = 0").drop("clean")
        toxic_spans = stage(
            training_data.filter("toxic").mapInArrow(
                _extract_span_occurrences, _SPAN_USES
            )
        )

        # Clean spans are nearly all unique, so count only those that match a toxic candidate.
        clean_sentences = training_data.filter("not toxic")
        candidates = (
            toxic_words.union(toxic_spans).groupBy("text").count().filter("count >= 2")
        )
        clean_spans = clean_sentences.mapInArrow(_extract_span_occurrences, _SPAN_USES)
        clean_spans = clean_spans.join(
            broadcast_if_small(candidates.select("text")), "text", "semi"
        )
        clean_span_counts = stage(
            clean_spans.groupBy("text").agg(F.count("*").alias("clean"))
        )

        positive_terms = stage(
            _select_toxic_terms(
                _find_toxic_candidates(toxic_words, clean_word_counts),
                _find_toxic_candidates(toxic_spans, clean_span_counts),
            )
        )
        positive_words = positive_terms.filter("not is_span")
        top_positive_words = collect_top_terms(positive_words, col("votes"))
        # Toxic words also count as span positives, unless they occur as spans in clean text.
        positive_spans = positive_terms.filter("is_span").unionByName(
            positive_words.join(clean_span_counts, "text", "anti")
        )
        positive_spans = positive_spans.groupBy("text").agg(
            F.sum("votes").alias("votes")
        )
        initial_negatives = list(
            collect_top_terms(
                clean_word_counts.filter(~col("text").isin(list(top_positive_words))),
                col("clean"),
            )
        )
        word_svm = fit_with_hard_negatives(
            top_positive_words,
            initial_negatives,
            partial(_score_words, clean_word_counts),
        )
        mine_span_negatives = partial(
            _mine_hard_spans, clean_sentences, 2 * working_set_size
        )
        span_svm = fit_with_hard_negatives(
            collect_top_terms(positive_spans, col("votes")),
            initial_negatives,
            mine_span_negatives,
        )
        # Penalize matching across spaces like skipping one character. A split-up insult is still
        # detected, but adjacent words that only resemble one are not.
        return ToxicityModel(
            word_svm,
            span_svm._replace(weights=[DECAY * weight for weight in span_svm.weights]),
        )


def toxicity(spark: SparkSession, model: ToxicityModel | KernelMachine) -> Column:
    """Return a toxicity score from 0 to 1 for the whole `text`, with 0.5 at the decision boundary.

    Null text and text without letters get the same low score as a word that matches no landmark.
    If `model` is a single `KernelMachine`, it scores both words and spans.
    """
    model = model if isinstance(model, ToxicityModel) else ToxicityModel(model, model)
    return 1 / (1 + exp(-_SLOPE * _compute_max_margin(spark, model)))


def classify(
    docs: DataFrame, model: ToxicityModel | KernelMachine, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace `score` and `predicted` (1 if `score >= threshold`). Duplicate rows are kept."""
    scored = docs.withColumn("score", toxicity(docs.sparkSession, model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _count_support() -> Column:
    return least(count_distinct("doc_id"), count_distinct("sentence")).alias("support")


def _find_toxic_candidates(
    toxic_occurrences: DataFrame, clean_counts: DataFrame
) -> DataFrame:
    """Return the toxic occurrences of words or spans with an `evidence` score of at least 2.

    The score is the smaller of a term's distinct toxic document and sentence counts, minus twice
    its number of clean occurrences.
    """
    evidence = (col("support") - 2 * coalesce_zero(col("clean"))).alias("evidence")
    candidates = (
        toxic_occurrences.groupBy("text").agg(_count_support()).filter("support >= 2")
    )
    candidates = candidates.join(clean_counts, "text", "left")
    return toxic_occurrences.join(
        candidates.select("text", evidence).filter("evidence >= 2"), "text"
    )


def _select_toxic_terms(words: DataFrame, spans: DataFrame) -> DataFrame:
    """Select the words and spans that best explain the toxic labels, with their total `votes`.

    Each document splits one vote among its words with at least 75% of its highest evidence score.
    It votes for spans only if no word qualifies; otherwise the harmless words next to an insult
    would be learned as toxic too. Group sizes are limited to one document, or to one term's
    occurrences within a bounded sample.
    """
    candidates = words.withColumn("is_span", lit(False))
    candidates = candidates.union(spans.withColumn("is_span", lit(True)))
    doc_window = Window.partitionBy("doc_id")
    candidates = candidates.withColumn("best", F.max("evidence").over(doc_window))
    candidates = candidates.filter("4 * evidence >= 3 * best")
    candidates = candidates.withColumn("only_spans", F.min("is_span").over(doc_window))
    candidates = candidates.filter("is_span = only_spans")
    candidates = candidates.withColumn("vote", 1 / F.count("*").over(doc_window))
    votes = F.round(F.sum("vote"), 6).alias("votes")
    return (
        candidates.groupBy("text", "is_span")
        .agg(votes, _count_support())
        .filter("support >= 2")
    )


def _fit_kernel_machine(
    positives: dict[str, float],
    negatives: list[str],
    last: KernelMachine,
    num_landmarks: int,
) -> KernelMachine:
    """Refit the SVM. Landmarks are the top positives, then the negatives `last` scores highest."""
    negative_margins = margins(negatives, compute_primal_weights(*last))
    landmarks = list(positives)[: num_landmarks // 2]
    landmarks += [
        negatives[i]
        for i in np.argsort(-negative_margins)[: num_landmarks - len(landmarks)]
    ]
    labels = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
    sample_weights = COST * np.append(list(positives.values()), np.ones(len(negatives)))
    return fit([*positives, *negatives], labels, sample_weights, landmarks)


class _Spans(NamedTuple):
    """Packed spans. Span `i` is `data[cuts[firsts[i]]:cuts[lasts[i]]]`, from text `rows[i]`."""

    data: np.ndarray
    cuts: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    rows: np.ndarray

    def strings(self, indices: np.ndarray | slice = slice(None)) -> pa.Array:
        starts = self.cuts[self.firsts[indices]]
        lengths = self.cuts[self.lasts[indices]] - starts
        return pack_rows(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )


def _extract_spans(normalized_words: pa.Array, offsets: np.ndarray) -> _Spans:
    """Extract all spans from each text's normalized words, skipping words with no letters."""
    data, byte_offsets = unpack_rows(normalized_words)
    non_empty = np.flatnonzero(np.diff(byte_offsets))
    offsets = np.searchsorted(non_empty, offsets)
    starts_by_size = [get_ngram_starts(offsets, size) for size in SPAN_WORDS]
    span_starts = np.concatenate(starts_by_size)
    span_ends = np.concatenate(
        [starts + size for starts, size in zip(starts_by_size, SPAN_WORDS)]
    )
    return _Spans(
        data,
        np.append(byte_offsets[non_empty], len(data)),
        span_starts,
        span_ends,
        offsets_to_row_indices(offsets)[span_starts],
    )


class _CachedScorer:
    """A worker-side SVM scorer that caches margins of normalized strings in about `size` bytes."""

    def __init__(self, landmarks: list[str], weights: list[float], size: int = 4 << 20):
        primal_weights = self._table = compute_primal_weights(landmarks, weights)
        self._memo = Memo(
            lambda x: pa.array(
                margins(x.view(pa.string()).to_pylist(), primal_weights)
            ),
            size,
        )

    def margins(self, strings: pa.Array) -> np.ndarray:
        return self._memo(strings).to_numpy()

    def ceilings(self, spans: _Spans) -> np.ndarray:
        """Return an upper bound on each span's margin. The few short spans are scored exactly."""
        char_offsets = lengths_to_offsets(spans.data & 0xC0 != 0x80)[spans.cuts]
        text = spans.data.tobytes().decode()
        upper_bounds = compute_margin_upper_bounds(
            text, char_offsets, spans.firsts, spans.lasts, self._table
        )
        short_indices = np.flatnonzero(np.isinf(upper_bounds))
        upper_bounds[short_indices] = self.margins(spans.strings(short_indices))
        return upper_bounds


def _score_words(words: DataFrame, machine: KernelMachine) -> DataFrame:
    """Add a `margin` column for the normalized words in `text`."""

    def compute_word_margins(texts: pa.Array) -> np.ndarray:
        return margins(
            texts.view(pa.string()).to_pylist(), compute_primal_weights(*machine)
        )

    return words.withColumn(
        "margin",
        map_blocks(
            compute_word_margins, "double", encode_utf8(), size=LARGE_BLOCK_BYTES
        ),
    )


def _mine_hard_spans(
    sentences: DataFrame, count: int, machine: KernelMachine
) -> DataFrame:
    """Return `text` and `margin` for the top `count` spans per block, by margin upper bound."""

    def select_top_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _CachedScorer(*machine)
        normalize = _build_cached_normalizer()
        for block in blocks(batches, 2 * SMALL_BLOCK_BYTES):
            words = _tokenize_merging_spaced_letters(block["text"])
            spans = _extract_spans(normalize(words.strings()), words.offsets)
            _, sorted_indices = np.unique(
                scorer.ceilings(spans) // _ROUNDING, return_index=True
            )
            texts = spans.strings(sorted_indices[-count:])
            yield pa.record_batch(
                {"text": texts.view(pa.string()), "margin": scorer.margins(texts)}
            )

    top_spans = sentences.select("text").mapInArrow(
        select_top_spans, "text string, margin double"
    )
    return top_spans.groupBy("text").agg(F.max("margin").alias("margin"))


def _compute_max_margin(spark: SparkSession, model: ToxicityModel) -> Column:
    get_normalizer = cache_per_worker(spark, _build_cached_normalizer)
    get_word_scorer = cache_per_worker(spark, _CachedScorer, *model.words, 32 << 20)
    get_span_scorer = cache_per_worker(spark, _CachedScorer, *model.spans)

    def compute_text_margins(texts: pa.Array) -> np.ndarray:
        words = _tokenize_merging_spaced_letters(texts)
        normalized_words = get_normalizer()(words.strings())
        max_margins = reduce_rows(
            np.maximum, get_word_scorer().margins(normalized_words), words.offsets, BIAS
        )
        spans = _extract_spans(normalized_words, words.offsets)
        upper_bounds = get_span_scorer().ceilings(spans)
        max_bounds = max_margins.copy()
        np.maximum.at(max_bounds, spans.rows, upper_bounds)
        # Score the span with the highest bound in each text first, so most others can be pruned.
        has_max_bound = upper_bounds == max_bounds[spans.rows]
        for mask in (has_max_bound, ~has_max_bound):
            candidates = np.flatnonzero(
                mask & (upper_bounds > max_margins[spans.rows] + _ROUNDING)
            )
            np.maximum.at(
                max_margins,
                spans.rows[candidates],
                get_span_scorer().margins(spans.strings(candidates)),
            )
        return max_margins

    return map_blocks(
        compute_text_margins, "double", encode_utf8(), size=2 * SMALL_BLOCK_BYTES
    )


def _build_cached_normalizer() -> Memo:
    return Memo(lambda words: _normalize_words(words).view(pa.binary()), 24 << 20)


def _tokenize_merging_spaced_letters(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts, merging each run of three or more single-character tokens into one word.

    The characters may be from any script, and each may be followed by a punctuation mark.
    """
    words = split_words(texts)
    trailing_bytes = (
        words.ends - words.starts - _CHARACTER_BYTES[words.data[words.starts]]
    )
    is_single_char = trailing_bytes <= _IS_MARK[words.data[words.ends - 1]]
    continues_run = np.zeros(len(is_single_char) + 1, bool)
    continues_run[1:-1] = is_single_char[1:] & is_single_char[:-1]
    continues_run[words.offsets] = False
    is_boundary = ~(
        continues_run & (np.roll(continues_run, 1) | np.roll(continues_run, -1))
    )
    offsets = np.searchsorted(np.flatnonzero(is_boundary), words.offsets)
    return TokenizedTexts(
        words.data, words.starts[is_boundary[:-1]], words.ends[is_boundary[1:]], offsets
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    decoded = pa.array(
        [word.decode(errors="ignore") for word in words.to_pylist()], pa.string()
    )
    return pc.replace_substring_regex(pc.utf8_lower(decoded), r"\PL+", "")


def _count_word_usage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts from clean sentences, plus one `clean = 0` row per toxic occurrence."""
    for block in blocks(batches, LARGE_BLOCK_BYTES):
        words = _tokenize_merging_spaced_letters(block["text"])
        encoded = words.strings().dictionary_encode()
        rows = offsets_to_row_indices(words.offsets)
        vocabulary = _normalize_words(encoded.dictionary)
        token_ids = encoded.indices.to_numpy()
        is_toxic = block["toxic"].to_numpy(zero_copy_only=False)[rows]
        clean_counts = np.bincount(token_ids[~is_toxic], minlength=len(vocabulary))
        clean_token_ids = np.flatnonzero(clean_counts)
        rows = rows[is_toxic]
        null_ids = pa.nulls(len(clean_token_ids), pa.int64())
        sentence_hashes = hash_rows(block["text"]).view(np.int64)[rows]
        for columns in (
            [
                vocabulary.take(clean_token_ids),
                clean_counts[clean_token_ids],
                null_ids,
                null_ids,
            ],
            [
                vocabulary.take(token_ids[is_toxic]),
                0 * rows,
                block["doc_id"].take(rows),
                sentence_hashes,
            ],
        ):
            word_usage = pa.record_batch(
                columns, ["text", "clean", "doc_id", "sentence"]
            )
            yield word_usage.filter(pc.not_equal(word_usage["text"], ""))


def _extract_span_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per span occurrence, with its document ID and sentence hash."""
    normalize = _build_cached_normalizer()
    for block in blocks(batches, SMALL_BLOCK_BYTES):
        words = _tokenize_merging_spaced_letters(block["text"])
        spans = _extract_spans(normalize(words.strings()), words.offsets)
        sentence_hashes = hash_rows(block["text"]).view(np.int64)[spans.rows]
        columns = [
            spans.strings().view(pa.string()),
            block["doc_id"].take(spans.rows),
            sentence_hashes,
        ]
        yield pa.record_batch(columns, ["text", "doc_id", "sentence"])
