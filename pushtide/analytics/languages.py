"""Cross-language comparisons and repository owner metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    posexplode,
    rank,
    size,
    sort_array,
    unix_seconds,
    when,
)

from pushtide.analytics.repos import (
    get_first_sightings,
    build_ordered_struct,
    filter_named_sightings,
    count_pushes_per_repo,
)
from pushtide.functions.clock import HOUR, floor_time
from pushtide.functions.languages import OTHER_LANGUAGE
from pushtide.functions.numbers import coalesce_zero, widen_count
from pushtide.functions.text import owner_of
from pushtide.operators.joins import broadcast_if_small
from pushtide.operators.quantiles import cumulative_histogram
from pushtide.storage import checkpoint


def add_language_bucket(df: DataFrame, languages: DataFrame) -> DataFrame:
    """Add `lang_bucket`: the language if the lookup table marks it as tracked, else 'other'."""
    bucket = (
        when(col("tracked"), col("lang")).otherwise(OTHER_LANGUAGE).alias("lang_bucket")
    )
    return df.join(broadcast_if_small(languages), "lang", "left").select(
        *df.columns, bucket
    )


def compute_hourly_shares(sightings: DataFrame) -> DataFrame:
    """Compute each language's share of active repositories and its rank per hour."""
    hourly_counts = (
        filter_named_sightings(sightings)
        .groupBy(floor_time("seen_at", HOUR).alias("hour_start"), "lang")
        .agg(count_distinct("full_name").alias("repos"))
    )
    hour_window = Window.partitionBy("hour_start")
    lang_window = Window.partitionBy("lang").orderBy(unix_seconds("hour_start"))
    return hourly_counts.withColumns(
        {
            "repo_share": col("repos") / F.sum("repos").over(hour_window),
            "lang_rank": rank().over(hour_window.orderBy(desc("repos"))).cast("bigint"),
            "repos_before": coalesce_zero(
                F.max("repos").over(lang_window.rangeBetween(-HOUR, -HOUR))
            ),
        }
    )


def find_language_changes(sightings: DataFrame) -> DataFrame:
    """Count repositories whose first and last observed languages differ, per language pair."""
    repos = (
        filter_named_sightings(sightings)
        .groupBy("full_name")
        .agg(
            F.min(build_ordered_struct("lang"))["lang"].alias("first_lang"),
            F.max(build_ordered_struct("lang"))["lang"].alias("last_lang"),
        )
    )
    first_lang_total = F.sum("repos").over(Window.partitionBy("first_lang"))
    return (
        repos.groupBy("first_lang", "last_lang")
        .agg(count("*").alias("repos"))
        .withColumn("repo_share", col("repos") / first_lang_total)
        .filter(col("first_lang") != col("last_lang"))
    )


def owner_leaderboard(sightings: DataFrame) -> DataFrame:
    """Rank all owners by push count, which surfaces bots and other high-volume accounts.

    Ranks come from the histogram of push counts, which avoids a global sort of the owners.
    """
    owners = checkpoint(
        count_pushes_per_repo(sightings, "lang", "stargazers_count")
        .groupBy(owner_of().alias("owner_name"))
        .agg(
            count("*").alias("repos"),
            count_distinct("lang").alias("langs"),
            coalesce_zero(F.sum(widen_count("stargazers_count")))
            .try_cast("bigint")
            .alias("star_sum"),
            F.sum("pushes").alias("pushes"),
        )
    )
    ranks = cumulative_histogram(owners, [], "pushes").select(
        "pushes", (col("total") - col("through") + 1).alias("owner_rank")
    )
    return owners.join(broadcast_if_small(ranks), "pushes").select(
        *owners.columns, "owner_rank"
    )


def compute_owner_overlap(sightings: DataFrame) -> DataFrame:
    """Compute the shared owner count and Jaccard similarity for each pair of languages.

    Owners are first aggregated by their set of languages, so each set is exploded only once.
    """
    language_sets = (
        get_first_sightings(sightings)
        .groupBy(owner_of())
        .agg(sort_array(collect_set("lang")).alias("langs"))
        .groupBy("langs")
        .agg(count("*").alias("owners"))
    )
    exploded = language_sets.select(
        "*", posexplode("langs").alias("position", "lang_a")
    )
    # Also pair each language with itself to get its total owner count.
    pair_counts = (
        exploded.withColumn(
            "lang_b", explode(F.slice("langs", col("position") + 1, size("langs")))
        )
        .groupBy("lang_a", "lang_b")
        .agg(F.sum("owners").alias("owners"))
    )
    size_a, size_b = (
        F.max("owners").over(Window.partitionBy(c)) for c in ("lang_a", "lang_b")
    )
    jaccard = col("owners") / (size_a + size_b - col("owners"))
    return pair_counts.withColumn("jaccard", jaccard).filter(
        col("lang_a") != col("lang_b")
    )
