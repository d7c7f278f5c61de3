"""An exact word-level unigram model, used as the baseline for language model scores."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from pushtide.functions.numbers import coalesce_zero
from pushtide.llm.arrays import lengths_to_offsets, reduce_rows
from pushtide.llm.corpus import get_unused_column_name, staging, materialize_to_storage
from pushtide.llm.tasks import LARGE_BLOCK_BYTES, blocks, map_blocks, encode_utf8
from pushtide.llm.words import split_words

# Broadcast budget for common words, in fixed-size slots. All other words are looked up with a join.
MAX_COMMON_WORDS = 1 << 22
_BYTES_PER_SLOT = 32

# Words are never empty, so the empty string is a safe end-of-text marker.
_END_TOKEN = b""


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the count `n` of each `token`: ASCII-lowercased words and one end token per text."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, 2 * LARGE_BLOCK_BYTES):
            words = split_words(block["text"], lower=True).strings()
            yield pa.record_batch(words.value_counts().flatten(), ["token", "n"])
            yield pa.record_batch({"token": [_END_TOKEN], "n": [len(block)]})

    partial_counts = docs.select(encode_utf8()).mapInArrow(
        count_batches, "token binary, n bigint"
    )
    return partial_counts.groupBy("token").agg(F.sum("n").alias("n"))


def is_common_token(total: int, slots: int) -> Column:
    """Return whether a `count_tokens` row is the end token or a word frequent enough to broadcast.

    A word uses one slot per 32 bytes and must occur more than `total / slots` times per slot used.
    This keeps the broadcast within budget and stops even a long URL from becoming a hot join key.
    """
    slots_needed = ceil(octet_length("token") / _BYTES_PER_SLOT)
    return (col("n") > slots_needed * (total / slots)) | (col("token") == _END_TOKEN)


def compute_unigram_scores(
    docs: DataFrame,
    train_docs: DataFrame,
    common_words: int = MAX_COMMON_WORDS,
    **extra_cols: Column,
) -> DataFrame:
    """Add `n_tokens`, `n_known`, `train_tokens` and `base_score` to each row, and drop `text`.

    The score is the sum of log10((c + 0.5) / (N + 0.5 (V + 1))) over a text's tokens, where c is
    the token's training count, N the number of training tokens and V the vocabulary size. A null
    text has only the end token. Every row is scored and counted, including duplicates, and the new
    columns overwrite any with the same name. `extra_cols`, such as another model's score, are
    computed in the same pass and worker.
    """
    with staging() as stage:
        counts = stage(count_tokens(train_docs))
        total, vocab_size = counts.agg(coalesce_zero(F.sum("n")), count("*")).first()
        is_common = is_common_token(total, common_words)

        common_col = get_unused_column_name(docs)
        df = docs.withColumns(
            {**extra_cols, common_col: _look_up(counts.filter(is_common))}
        ).drop("text")
        id_col = get_unused_column_name(df)
        df = stage(df.withColumn(id_col, monotonically_increasing_id()))

        rare_col = get_unused_column_name(df)
        rare_tokens = df.select(id_col, explode(col(common_col)["rare"]).alias("token"))
        sums = struct(
            count("*").alias("known"), F.sum(_log_likelihood_ratio()).alias("gain")
        ).alias(rare_col)
        rare_sums = (
            rare_tokens.join(counts.filter(~is_common), "token")
            .groupBy(id_col)
            .agg(sums)
        )

        n_known, gain = (
            col(common_col)[n] + coalesce_zero(col(rare_col)[n])
            for n in ("known", "gain")
        )
        n_tokens = col(common_col)["n_tokens"]
        scores = {
            "n_tokens": n_tokens,
            "n_known": n_known,
            "train_tokens": lit(total).cast("long"),
            "base_score": gain - n_tokens * math.log10(2 * total + vocab_size + 1),
        }
        return materialize_to_storage(
            df.join(rare_sums, id_col, "left")
            .withColumns(scores)
            .drop(id_col, common_col, rare_col)
        )


def _log_likelihood_ratio() -> Column:
    """Return the log10 ratio of a token's probability to that of an unseen token."""
    return log10(2 * col("n") + 1)


def _look_up(common_counts: DataFrame) -> Column:
    tokens, log_ratios = (
        common_counts.select("token", _log_likelihood_ratio()).toArrow().columns
    )
    broadcast_vocab = common_counts.sparkSession.sparkContext.broadcast(
        (tokens.combine_chunks(), log_ratios.to_numpy())
    )

    def look_up_common(texts: pa.Array) -> dict:
        return _score_common_tokens(texts, *broadcast_vocab.value)

    schema = "n_tokens bigint, known bigint, gain double, rare array<binary>"
    return map_blocks(look_up_common, schema, encode_utf8(), size=LARGE_BLOCK_BYTES)


def _score_common_tokens(
    texts: pa.Array, tokens: pa.Array, log_ratios: np.ndarray
) -> dict:
    """Sum the log-likelihood ratios of each text's common tokens and list the rest for the join."""
    words = split_words(texts, lower=True)
    strings = words.strings()
    indices = pc.index_in(strings, tokens).fill_null(-1).to_numpy()
    log_ratios = np.append(log_ratios, 0.0)
    end_index = tokens.index(_END_TOKEN).as_py()
    rare_offsets = lengths_to_offsets(indices < 0)[words.offsets]
    return {
        "n_tokens": words.counts() + 1,
        "known": words.counts() - np.diff(rare_offsets) + (end_index >= 0),
        "gain": reduce_rows(np.add, log_ratios[indices], words.offsets)
        + log_ratios[end_index],
        "rare": pa.ListArray.from_arrays(rare_offsets, strings.filter(indices < 0)),
    }
