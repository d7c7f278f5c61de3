"""Topic modelling of repository descriptions.

LDA infers a topic mixture per document, and descriptions are too short for that. Topics are instead
learned from word co-occurrence across all descriptions (Yan et al., "Learning Topics in Short Texts
by Non-negative Matrix Factorization on Term Correlation Matrix", 2013).

The association matrix A is a table with one row per word pair, and the loadings L are a table with
one row per word and one column per topic. Alternating least squares fits L L^T to A with one join
and one aggregation per iteration. Only aggregates of size topics x topics reach the driver.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    from_json,
    inline,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    sort_array,
    stack,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pushtide.functions.numbers import coalesce_zero
from pushtide.functions.text import keywords, build_neighbour_pairs
from pushtide.operators.joins import fits_broadcast, ready_to_join
from pushtide.operators.ranking import top_k
from pushtide.storage import checkpoint

# Two keywords co-occur if they are at most this many positions apart.
COOCCURRENCE_WINDOW = 5

# Words with more neighbours than this are salted to spread their pairs over several tasks.
PAIRS_PER_CHUNK = 50_000

# Pseudocount added to both observed and expected counts to downweight rare pairs.
_PRIOR_PAIRS = 3

# Regularization towards the previous loadings, as a fraction of a topic's mean weight.
_DAMPING = 0.3

NUM_ITERATIONS = 10

_MATRIX_TYPE = "array<array<double>>"


def extract_topics(
    first_sightings: DataFrame,
    topics: int = 12,
    leading_words: int = 8,
    steps: int = NUM_ITERATIONS,
) -> DataFrame:
    """Return each topic's `leading_words` and its `share` of each language's keyword occurrences.

    A keyword with no topic is split evenly across all topics, so a language's shares sum to 1.
    """
    docs = checkpoint(first_sightings.select("lang", keywords().alias("terms")))
    topic_cols = [f"topic{i}" for i in range(topics)]
    loadings = _factorize(_count_cooccurrences(docs), topic_cols, steps)

    total_loading = sum(map(col, topic_cols))
    mixture = array(
        *(
            coalesce(try_divide(name, total_loading), lit(1 / topics))
            for name in topic_cols
        )
    )
    word_counts = (
        docs.withColumn("word", explode("terms")).groupBy("lang", "word").count()
    )
    word_topics = word_counts.join(loadings, "word", "left").select(
        "lang", "count", posexplode(mixture).alias("topic", "part")
    )
    share = F.sum(col("count") * col("part")) / F.sum("count")
    shares = word_topics.groupBy("topic", "lang").agg(share.alias("share"))

    unpivoted_df = loadings.select(
        "word", posexplode(array(*topic_cols)).alias("topic", "loading")
    )
    order = [desc("loading"), "word"]
    top_words = top_k(
        unpivoted_df.filter("loading > 0"), ["topic"], order, leading_words, "place"
    )
    sorted_words = sort_array(collect_list(struct("place", "word")))["word"]
    labels = top_words.groupBy("topic").agg(sorted_words.alias("words"))
    return shares.join(labels, "topic", "left").select(
        col("topic").cast("bigint"),
        concat_ws(" ", "words").alias("leading_words"),
        "lang",
        "share",
    )


def _count_cooccurrences(docs: DataFrame) -> DataFrame:
    """Count the co-occurrences of each (`word`, `other`) pair, with one row per direction."""
    exploded_df = docs.withColumn(
        "distance", explode(sequence(lit(1), lit(COOCCURRENCE_WINDOW)))
    )
    pairs = exploded_df.select(
        inline(build_neighbour_pairs(col("terms"), col("distance")))
    )
    both_directions = stack(lit(2), "left", "right", "right", "left").alias(
        "word", "other"
    )
    return checkpoint(pairs.select(both_directions).groupBy("word", "other").count())


def _compute_ppmi(counts: DataFrame, words: DataFrame, join_hint: str) -> DataFrame:
    """Compute positive pointwise mutual information (PPMI) from observed and expected pair counts."""
    others = words.select(col("word").alias("other"), col("total").alias("other_total"))
    pairs = counts.join(words.hint(join_hint), "word").join(
        others.hint(join_hint), "other"
    )
    expected = col("total") / words.select(F.sum("total")).scalar() * col("other_total")
    pmi = log((col("count") + _PRIOR_PAIRS) / (expected + _PRIOR_PAIRS))
    salt = pmod(xxhash64("other"), "parts").alias("part")
    ppmi_df = pairs.select("word", salt, "other", pmi.alias("weight")).filter(
        "weight > 0"
    )
    return checkpoint(ppmi_df)


def _factorize(counts: DataFrame, topic_cols: list[str], steps: int) -> DataFrame:
    """Fit non-negative topic loadings for each word that co-occurs with another."""
    num_salts = ceil(count("*") / PAIRS_PER_CHUNK).alias("parts")
    words = checkpoint(
        counts.groupBy("word").agg(F.sum("count").alias("total"), num_salts)
    )

    def initialize_loading(name: str) -> Column:
        """Return a pseudorandom loading skewed towards 0, so topics start from different words."""
        return (xxhash64("word", lit(name)) / 2.0**63) ** 8

    loadings = words.select(
        "word", "parts", *(initialize_loading(name).alias(name) for name in topic_cols)
    )
    join_hint = "broadcast" if fits_broadcast(loadings) else "merge"
    # A self-pair with a null weight preserves a word's own loadings through the aggregation.
    self_pairs = words.select("word", lit(0), "word", lit(None))
    pairs = _compute_ppmi(counts, words, join_hint).union(self_pairs)

    def get_self_value(name: str) -> Column:
        return F.max(when(col("weight").isNull(), col(name))).alias(name)

    product_cols = [f"pull_{name}" for name in topic_cols]
    aggregates = [
        *map(get_self_value, ["parts", *topic_cols]),
        *(
            coalesce_zero(F.sum(col("weight") * col(t))).alias(p)
            for t, p in zip(topic_cols, product_cols)
        ),
    ]
    salt = explode(sequence(lit(0), col("parts") - 1))
    with ready_to_join(pairs, ["word", "part"], join_hint) as pairs:
        for _ in range(steps):
            joined_df = pairs.join(
                loadings.withColumn("part", salt).hint(join_hint), ["word", "part"]
            )
            product_df = checkpoint(
                joined_df.groupBy(col("other").alias("word")).agg(*aggregates)
            )
            loadings = _solve_least_squares(product_df, topic_cols, product_cols)
    return loadings


def _solve_least_squares(
    product_df: DataFrame, topic_cols: list[str], product_cols: list[str]
) -> DataFrame:
    """Compute the next loadings as (A L + d L)(L^T L + d I)^-1, clipped at 0.

    `topic_cols` hold L, `product_cols` hold A L, and d is the damping term.
    """
    num_topics = len(topic_cols)
    gram_exprs = [f"{a} * {b}" for a, b in combinations_with_replacement(topic_cols, 2)]
    dot_expr = " + ".join(
        f"{name} * {product}" for name, product in zip(topic_cols, product_cols)
    )
    terms = product_df.selectExpr(
        f"posexplode(array({', '.join([*gram_exprs, dot_expr])}))"
    )
    sums = [total for _, total in sorted(terms.groupBy("pos").sum("col").collect())]
    if not sums or sums[-1] <= 0:
        return product_df.select(
            "word", "parts", *(lit(0.0).alias(name) for name in topic_cols)
        )
    gram = np.zeros((num_topics, num_topics))
    gram[np.triu_indices(num_topics)] = gram.T[np.triu_indices(num_topics)] = sums[:-1]

    # First rescale L by the factor that best fits L L^T to A.
    scale = math.sqrt(sums[-1] / np.square(gram).sum())
    damping = _DAMPING * scale**2 * gram.trace() / num_topics
    inverse = scale * np.linalg.inv(scale**2 * gram + damping * np.eye(num_topics))

    # Pass the coefficients as data so that every iteration reuses the same generated code.
    coefficients = from_json(
        lit(str([[*inverse.ravel().tolist(), float(damping)]])), _MATRIX_TYPE
    )
    damped_exprs = [
        f"({product} + numbers[{num_topics**2}] * {name})"
        for name, product in zip(topic_cols, product_cols)
    ]

    def build_loading_expr(topic: int) -> str:
        terms = (
            f"{term} * numbers[{num_topics * row + topic}]"
            for row, term in enumerate(damped_exprs)
        )
        return f"greatest(0D, {' + '.join(terms)}) AS {topic_cols[topic]}"

    with_coefficients = product_df.withColumn("numbers", explode(coefficients))
    return with_coefficients.selectExpr(
        "word", "parts", *map(build_loading_expr, range(num_topics))
    )
