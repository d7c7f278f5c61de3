"""Word analytics for descriptions. Each repository is counted once, using its first sighting.

Counts are aggregated by language *and* word, which distributes even the largest language across
the cluster. Ties are broken by word, so results do not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    ln,
    posexplode,
    size,
    sort_array,
    struct,
    unix_seconds,
)

from pushtide.analytics.repos import (
    get_first_sightings,
    compute_language_totals,
    compute_avg_stars,
)
from pushtide.analytics.stars import get_first_sightings_with_stars
from pushtide.functions.clock import HOUR, floor_time
from pushtide.functions.numbers import coalesce_zero, widen_count
from pushtide.functions.text import (
    extract_distinct_words,
    has_words,
    keywords,
    build_neighbour_pairs,
    words,
)
from pushtide.operators.centrality import centrality
from pushtide.operators.itemsets import find_frequent_itemsets
from pushtide.operators.joins import broadcast_if_small
from pushtide.operators.ranking import top_k
from pushtide.operators.ticks import first_period
from pushtide.storage import checkpoint

NUM_TOP_WORDS = 10


def get_first_descriptions(sightings: DataFrame) -> DataFrame:
    """Return each repository's first sighting, including its description."""
    return get_first_sightings(sightings, "description")


def _explode_words(df: DataFrame, word_array: Column) -> DataFrame:
    return df.withColumn("word", explode(word_array))


def _explode_words_with_total_row(df: DataFrame) -> DataFrame:
    """Explode each row into its distinct words, plus a null word used for per-language totals."""
    return _explode_words(
        df, array_append(coalesce(extract_distinct_words(), array()), lit(None))
    )


def _join_language_totals(word_stats: DataFrame, **total_cols: str) -> DataFrame:
    """Join each word to its language's null-word totals, aliased as in `lang_size="repos"`."""
    word_stats = checkpoint(word_stats)
    aliased_cols = [col(column).alias(name) for name, column in total_cols.items()]
    language_totals = word_stats.filter(col("word").isNull()).select(
        "lang", *aliased_cols
    )
    return word_stats.filter(col("word").isNotNull()).join(
        broadcast_if_small(language_totals), "lang"
    )


def tokenize_descriptions(first_sightings: DataFrame) -> DataFrame:
    """Return one row per word occurrence, with its 1-based position."""
    tokens = first_sightings.select(
        "full_name", "lang", posexplode(words()).alias("position", "word")
    )
    word_no = (col("position") + 1).cast("bigint").alias("word_no")
    return tokens.select("full_name", word_no, "lang", "word")


def build_vocabulary(
    first_sightings: DataFrame, *group_cols: Column, sign: str | None = None
) -> DataFrame:
    """Count occurrences `n` per language and word. A `sign` column of -1 marks a retraction."""
    occurrences = F.sum(sign) if sign else count("*")
    return (
        _explode_words(first_sightings, words())
        .groupBy("lang", *group_cols, "word")
        .agg(occurrences.alias("n"))
    )


def compute_word_counts(first_sightings: DataFrame) -> DataFrame:
    """Return the vocabulary with the number of `repos` that use each word."""
    per_repo = build_vocabulary(first_sightings, col("full_name"))
    return per_repo.groupBy("lang", "word").agg(
        F.sum("n").alias("n"), count("*").alias("repos")
    )


def top_words(counts: DataFrame, *group_cols: str, k: int = NUM_TOP_WORDS) -> DataFrame:
    """Return the `k` most frequent words per language in a vocabulary."""
    return top_k(counts, ["lang", *group_cols], [desc("n"), "word"], k, "word_rank")


def build_top_word_lists(
    counts: DataFrame, *group_cols: str, k: int = NUM_TOP_WORDS
) -> DataFrame:
    """Collect each language's most frequent (word, n) pairs into a ranked `top_words` array."""
    entry = struct("word_rank", struct("word", "n").alias("pair"))
    ranked = sort_array(collect_list(entry))
    return (
        top_words(counts, *group_cols, k=k)
        .groupBy("lang", *group_cols)
        .agg(ranked["pair"].alias("top_words"))
    )


def get_top_keywords(first_sightings: DataFrame, k: int = NUM_TOP_WORDS) -> DataFrame:
    """Return each language's top words by repository count, lowercased and without stop words."""
    counts = (
        _explode_words(first_sightings, keywords())
        .groupBy("lang", "word")
        .agg(count("*").alias("repos"))
    )
    return top_k(counts, ["lang"], [desc("repos"), "word"], k, "word_rank")


def distinctive_words(first_sightings: DataFrame, k: int = NUM_TOP_WORDS) -> DataFrame:
    """Find each language's most distinctive words by their contribution to the KL divergence.

    The score is p * ln(p / q), where p is the fraction of the language's repositories that use the
    word and q is the fraction across all languages. Descriptions with no words are excluded.
    """
    counts = (
        _explode_words_with_total_row(first_sightings.filter(has_words()))
        .groupBy("lang", "word")
        .agg(count("*").alias("repos"))
        .withColumn("everywhere", F.sum("repos").over(Window.partitionBy("word")))
    )
    p = col("repos") / col("lang_size")
    q = col("everywhere") / col("size")
    scored = (
        _join_language_totals(counts, lang_size="repos", size="everywhere")
        .filter(
            widen_count("repos") * col("size")
            > widen_count("everywhere") * col("lang_size")
        )
        .select("lang", "word", "repos", (p * ln(p / q)).alias("score"))
    )
    return top_k(scored, ["lang"], [desc("score"), "word"], k, "word_rank")


def trending_words(sightings: DataFrame, k: int = NUM_TOP_WORDS) -> DataFrame:
    """Find the words with the largest hour-over-hour increase among newly seen repositories."""
    hour = floor_time("seen_at", HOUR).alias("hour_start")
    window = Window.partitionBy("lang", "word").orderBy(unix_seconds("hour_start"))
    increase = col("n") - col("n_before")
    trending = (
        build_vocabulary(get_first_descriptions(sightings), hour)
        .withColumn(
            "n_before",
            coalesce_zero(F.max("n").over(window.rangeBetween(-HOUR, -HOUR))),
        )
        .filter(
            (increase > 0)
            & (col("hour_start") > first_period(sightings, "seen_at", HOUR))
        )
    )
    return top_k(
        trending, ["lang", "hour_start"], [increase.desc(), "word"], k, "word_rank"
    )


def _extract_bigrams(first_sightings: DataFrame) -> DataFrame:
    tokenized = first_sightings.select("lang", words().alias("words"))
    return tokenized.select("lang", inline(build_neighbour_pairs(col("words"))))


def get_top_bigrams(first_sightings: DataFrame, k: int = NUM_TOP_WORDS) -> DataFrame:
    """Return the `k` most frequent bigrams per language."""
    phrase = concat_ws(" ", "left", "right").alias("phrase")
    counts = (
        _extract_bigrams(first_sightings)
        .groupBy("lang", phrase)
        .agg(count("*").alias("n"))
    )
    return top_k(counts, ["lang"], [desc("n"), "phrase"], k, "phrase_rank")


def keyword_rank(first_sightings: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compute each word's TextRank centrality in its language's graph of adjacent words."""
    edge_cols = least("left", "right").alias("left"), greatest("left", "right").alias(
        "right"
    )
    edges = (
        _extract_bigrams(first_sightings)
        .filter(col("left") != col("right"))
        .groupBy("lang", *edge_cols)
        .agg(count("*").alias("weight"))
    )
    return centrality(edges, "lang", tolerance).withColumnRenamed("node", "word")


def find_frequent_word_sets(
    first_sightings: DataFrame, min_repos: int = 5, min_support_percent: int = 1
) -> DataFrame:
    """Find frequently co-occurring word pairs and triples, which reveal themes and boilerplate."""
    description_counts = (
        first_sightings.filter(has_words())
        .groupBy("description")
        .agg(count("*").alias("n"))
    )
    baskets = description_counts.select(extract_distinct_words().alias("items"), "n")
    return find_frequent_itemsets(baskets, min_repos, min_support_percent).select(
        concat_ws(" ", "items").alias("words"),
        size("items").cast("bigint").alias("set_size"),
        col("n").alias("repos"),
        "support",
    )


def compute_avg_stars_by_word(sightings: DataFrame, min_repos: int = 10) -> DataFrame:
    """Compute the mean stars of the repositories using each word, alongside the language mean."""
    repo_words = _explode_words_with_total_row(
        get_first_sightings_with_stars(sightings, "description")
    )
    frequent_words = compute_language_totals(repo_words, col("word")).filter(
        col("repos") >= min_repos
    )
    means = frequent_words.select("lang", "word", "repos", compute_avg_stars())
    return _join_language_totals(means, lang_avg_stars="avg_stars")
