"""Bounded-memory approximations, for when storing every name or word is too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from pushtide.analytics.repos import filter_named_sightings
from pushtide.analytics.stars import get_first_sightings_with_stars
from pushtide.functions.clock import DAY, HOUR, floor_time
from pushtide.functions.text import words
from pushtide.operators.ordered import cumulative_window

# 2^14 HyperLogLog registers take at most 16 kB and have a standard error of 0.8%.
HLL_PRECISION = 14

# A quantile's rank error is at most 1 / 2,000 of the row count.
QUANTILE_ACCURACY = 2_000

# A frequent-items sketch of this size has a count error of at most 0.1% of the total word count.
MAX_TRACKED_WORDS = 3_000


def build_name_sketches(sightings: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of repository names per language and hour."""
    # Hash the names first, because sketches ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("full_name"), HLL_PRECISION).alias("sketch")
    hour = floor_time("seen_at", HOUR).alias("hour_start")
    return filter_named_sightings(sightings).groupBy("lang", hour).agg(sketch)


def estimate_distinct_repos(sketches: DataFrame) -> DataFrame:
    """Estimate distinct `repos` per language by merging any subset of hourly sketches."""
    merged = hll_union_agg("sketch")
    return sketches.groupBy("lang").agg(hll_sketch_estimate(merged).alias("repos"))


def estimate_distinct_repos_by_hour(sketches: DataFrame) -> DataFrame:
    """Estimate hourly and cumulative distinct repository counts per language."""
    cumulative_sketch = hll_union_agg("sketch").over(
        cumulative_window(["lang"], ["hour_start"])
    )
    return sketches.select(
        "lang",
        "hour_start",
        hll_sketch_estimate("sketch").alias("hour_repos"),
        hll_sketch_estimate(cumulative_sketch).alias("total_repos"),
    )


def estimate_star_quantiles(
    sightings: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate repository star quantiles per language and day of first sighting."""
    probabilities = [percent / 100 for percent in percentiles]
    daily_stats = (
        get_first_sightings_with_stars(sightings)
        .groupBy("lang", floor_time("seen_at", DAY).alias("day_start"))
        .agg(
            count("*").alias("repos"),
            percentile_approx(
                "stargazers_count", probabilities, QUANTILE_ACCURACY
            ).alias("stars"),
        )
        .withColumn("pct", lit(list(percentiles)).cast("array<bigint>"))
    )
    quantiles = daily_stats.select(
        "lang", "day_start", "repos", inline(arrays_zip("pct", "stars"))
    )
    return quantiles.select("lang", "day_start", "pct", "repos", "stars")


def estimate_frequent_words(
    first_sightings: DataFrame, inverse_support: int = 250
) -> DataFrame:
    """Find words estimated to make up at least 1 / `inverse_support` of their language's words.

    Only one sketch per task and language is shuffled, never the full vocabulary.
    """
    heavy_hitters = expr(
        f"approx_top_k(word, {2 * inverse_support}, {MAX_TRACKED_WORDS})"
    )
    aggregated = (
        first_sightings.select("lang", explode(words()).alias("word"))
        .groupBy("lang")
        .agg(heavy_hitters.alias("leaders"), count("*").alias("total_words"))
    )
    estimates = aggregated.select(
        "lang", inline("leaders").alias("word", "n_estimate"), "total_words"
    )
    return estimates.filter(col("n_estimate") * inverse_support >= col("total_words"))
