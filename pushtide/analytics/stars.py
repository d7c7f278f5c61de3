"""Star count analytics: distribution, top repositories and changes since the first sighting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, try_subtract

from pushtide.analytics.repos import (
    get_first_sightings,
    build_ordered_struct,
    compute_language_totals,
    filter_named_sightings,
    build_ordered_stars,
)
from pushtide.functions.clock import tick_of
from pushtide.functions.numbers import safe_divide, widen_count
from pushtide.operators.fold import with_fold
from pushtide.operators.ordered import cumulative_window
from pushtide.operators.quantiles import (
    cumulative_histogram,
    percentile,
    count_rows_where,
)
from pushtide.operators.ranking import top_k


def get_first_sightings_with_stars(sightings: DataFrame, *columns: str) -> DataFrame:
    """Return the first sightings, excluding those with a null star count."""
    first_sightings = get_first_sightings(sightings, "stargazers_count", *columns)
    return first_sightings.filter(col("stargazers_count").isNotNull())


def compute_rounded_running_mean(sightings: DataFrame) -> DataFrame:
    """Compute a running mean rounded to one decimal after every tick, alongside the exact mean.

    Rounding error carries into the next tick, so `avg_fold` drifts: once a language has many
    repositories, a single tick no longer changes it.
    """

    def update_mean(previous_mean: float | None, row: dict) -> float:
        tick_mean = round(row["added_stars"] / row["added"], 1)
        if previous_mean is None:
            return tick_mean
        means_and_counts = (
            (previous_mean, row["star_count"] - row["added"]),
            (tick_mean, row["added"]),
        )
        previous_sum, tick_sum = (
            round(mean * count, 1) for mean, count in means_and_counts
        )
        return round((previous_sum + tick_sum) / row["star_count"], 1)

    window = cumulative_window(["lang"], ["tick"])
    star_sum = F.sum("star_sum").over(window)
    star_count = F.sum("star_count").over(window)
    tick_stats = compute_language_totals(
        get_first_sightings_with_stars(sightings), tick_of("seen_at").alias("tick")
    ).select(
        "lang",
        "tick",
        col("star_sum").cast("double").alias("added_stars"),
        col("star_count").alias("added"),
        star_count.alias("star_count"),
        safe_divide(star_sum, star_count).alias("avg_exact"),
    )
    running_means = with_fold(
        tick_stats, "lang", "tick", "avg_fold double", update_mean
    )
    return running_means.select("lang", "tick", "star_count", "avg_fold", "avg_exact")


def compute_star_distribution(sightings: DataFrame) -> DataFrame:
    """Compute exact star percentiles per language, since a few outliers dominate the mean."""
    stars_col = "stargazers_count"
    return (
        cumulative_histogram(
            get_first_sightings_with_stars(sightings), ["lang"], stars_col
        )
        .groupBy("lang")
        .agg(
            F.sum("n").alias("repos"),
            count_rows_where(col(stars_col) == 0).alias("zero_star_repos"),
            *(
                percentile(stars_col, percent).alias(f"p{percent}")
                for percent in (50, 90, 99)
            ),
            F.max(stars_col).alias("max_stars"),
        )
    )


def get_top_starred_repos(sightings: DataFrame, k: int = 10) -> DataFrame:
    """Return each language's `k` most starred repositories with their share of its stars."""
    first_sightings = get_first_sightings_with_stars(sightings)
    repos = first_sightings.select(
        "lang", "full_name", col("stargazers_count").alias("stars")
    )
    top_repos = top_k(repos, ["lang"], [desc("stars"), "full_name"], k, "repo_rank")
    return top_repos.join(compute_language_totals(first_sightings), "lang").select(
        *top_repos.columns, safe_divide("stars", "star_sum").alias("star_share")
    )


def get_top_star_gainers(sightings: DataFrame, k: int = 10) -> DataFrame:
    """Return each language's top `k` repositories by gain from first to last known star count."""
    repos = (
        filter_named_sightings(sightings)
        .groupBy("full_name")
        .agg(
            F.min(build_ordered_struct("lang"))["lang"].alias("lang"),
            F.min(build_ordered_stars())["stars"].alias("first_stars"),
            F.max(build_ordered_stars())["stars"].alias("last_stars"),
        )
        .withColumn("gain", try_subtract("last_stars", "first_stars"))
    )
    gainers = repos.filter(col("gain") > 0)
    return top_k(gainers, ["lang"], [desc("gain"), "full_name"], k, "repo_rank")


def compute_star_staleness(sightings: DataFrame) -> DataFrame:
    """Compare each language's mean stars at first sighting with the mean of the latest counts."""
    repos = (
        filter_named_sightings(sightings)
        .groupBy("full_name")
        .agg(
            F.min(build_ordered_struct("lang", "stargazers_count")).alias("first"),
            F.max(build_ordered_stars())["stars"].alias("latest"),
        )
        .select("first.lang", col("first.stargazers_count").alias("frozen"), "latest")
    )
    repo_count = F.count("*")
    return (
        repos.filter(col("frozen").isNotNull())
        .groupBy("lang")
        .agg(
            repo_count.alias("repos"),
            count_if(col("frozen") != col("latest")).alias("changed_repos"),
            safe_divide(F.sum(widen_count("frozen")), repo_count).alias("first_avg"),
            safe_divide(F.sum(widen_count("latest")), repo_count).alias("latest_avg"),
        )
    )
