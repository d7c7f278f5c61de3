"""Repository analytics: first sightings, per-language totals and change history.

Repositories are keyed by `full_name`, matched exactly and across all languages. Sightings are
ordered by time, then id. Totals, stars and words are all derived from the first sighting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    struct,
    unix_micros,
    when,
)

from pushtide.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    floor_time,
    micros_between,
    tick_of,
)
from pushtide.functions.numbers import coalesce_zero, safe_divide, widen_count
from pushtide.functions.text import words
from pushtide.operators.dedup import first_by
from pushtide.operators.grouped import sum_by, union_all
from pushtide.operators.ordered import compute_slice_widths, cumulative_window
from pushtide.operators.runs import find_runs

SIGHTING_ORDER_COLUMNS = ("seen_at", "sighting_id")


def filter_named_sightings(sightings: DataFrame) -> DataFrame:
    """Return the sightings with a non-null `full_name`."""
    return sightings.filter(col("full_name").isNotNull())


def build_ordered_struct(*columns: Column | str) -> Column:
    """Wrap columns in a struct so that `min` selects the first sighting and `max` the last."""
    return struct(*SIGHTING_ORDER_COLUMNS, *columns)


def build_ordered_stars() -> Column:
    """Return an ordered struct with a `stars` field, or null if the star count is null."""
    stars = col("stargazers_count")
    return when(stars.isNotNull(), build_ordered_struct(stars.alias("stars")))


def get_first_sightings(sightings: DataFrame, *columns: str) -> DataFrame:
    """Return each repository's first sighting: name, time, id, language and any extra `columns`."""
    projected = filter_named_sightings(sightings).select(
        "full_name", *SIGHTING_ORDER_COLUMNS, "lang", *columns
    )
    return first_by(projected, ["full_name"], SIGHTING_ORDER_COLUMNS)


def count_pushes_per_repo(sightings: DataFrame, *columns: str) -> DataFrame:
    """Count distinct `pushes` per repository and include `columns` from its first sighting."""
    by_repo = filter_named_sightings(sightings).groupBy("full_name")
    push_counts = by_repo.agg(
        F.min(build_ordered_struct(*columns)).alias("first"),
        count_distinct("pushed_at").alias("pushes"),
    )
    return push_counts.select(
        "full_name", *(f"first.{name}" for name in columns), "pushes"
    )


def compute_language_totals(
    first_sightings: DataFrame, *group_cols: Column, sign: str | None = None
) -> DataFrame:
    """Aggregate `repos`, `star_sum` and `star_count` per language.

    All three are additive across batches. Rows whose `sign` column is -1 are retractions.
    """
    weight = col(sign) if sign else lit(1)
    stars = col("stargazers_count")
    return first_sightings.groupBy("lang", *group_cols).agg(
        F.sum(weight).alias("repos"),
        coalesce_zero(F.sum(widen_count(stars) * weight)).alias("star_sum"),
        F.sum(when(stars.isNotNull(), weight).otherwise(0)).alias("star_count"),
    )


def compute_avg_stars() -> Column:
    """Compute the exact `avg_stars` from a row of totals, or 0 if it has no star counts."""
    return safe_divide("star_sum", "star_count").alias("avg_stars")


def compute_running_totals(sightings: DataFrame) -> DataFrame:
    """Compute each language's running count and mean stars at every tick that adds a repository."""
    first_sightings = get_first_sightings(sightings, "stargazers_count")
    tick_totals = compute_language_totals(
        first_sightings, tick_of("seen_at").alias("tick")
    )
    window = cumulative_window(["lang"], ["tick"])
    running_sums = {
        name: F.sum(name).over(window) for name in ("repos", "star_sum", "star_count")
    }
    return tick_totals.withColumns({"new_repos": col("repos"), **running_sums}).select(
        "lang", "tick", "new_repos", "repos", compute_avg_stars()
    )


def compute_listed_language_totals(
    sightings: DataFrame, languages: DataFrame
) -> DataFrame:
    """Left join totals onto a language list, defaulting to 0 for languages with no data."""
    totals = compute_language_totals(get_first_sightings(sightings, "stargazers_count"))
    return languages.join(totals, "lang", "left").select(
        *languages.columns, coalesce_zero("repos").alias("repos"), compute_avg_stars()
    )


def build_change_history(sightings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each repository's language and description.

    Sightings of non-skewed repositories are shuffled once. Only skewed ones are first deduplicated
    and then split into time slices, so that no single task receives all rows of a hot key.
    """
    tracked_cols = ["lang", "description"]
    projected = filter_named_sightings(sightings).select(
        "full_name", *SIGHTING_ORDER_COLUMNS, *tracked_cols
    )
    slice_widths = compute_slice_widths(projected, "full_name", "seen_at")
    non_skewed = projected.join(slice_widths, "full_name", "anti")
    skewed = projected.join(slice_widths, "full_name").distinct()
    slice_id = coalesce_zero(floor(unix_micros("seen_at") / col("slice_micros")))
    versions = union_all(
        find_runs(non_skewed, "full_name", SIGHTING_ORDER_COLUMNS, None, tracked_cols),
        find_runs(skewed, "full_name", SIGHTING_ORDER_COLUMNS, slice_id, tracked_cols),
    )
    return versions.select(
        "full_name",
        col("run_no").alias("version_no"),
        *tracked_cols,
        col("start").alias("valid_from"),
        col("end").alias("valid_to"),
        col("length").alias("sightings"),
    )


def compute_cohort_retention(sightings: DataFrame) -> DataFrame:
    """Compute hourly retention for cohorts of repositories first seen in the same hour."""
    repo_hours = filter_named_sightings(sightings).select(
        "full_name", floor_time("seen_at", HOUR).alias("hour")
    )
    cohorts = repo_hours.distinct().withColumn(
        "cohort_hour", F.min("hour").over(Window.partitionBy("full_name"))
    )
    hours_later = (
        micros_between("cohort_hour", "hour") / (HOUR * MICROS_PER_SECOND)
    ).cast("bigint")
    return (
        cohorts.groupBy("cohort_hour", hours_later.alias("hours_later"))
        .agg(count("*").alias("repos"))
        .withColumn(
            "cohort_size", F.max("repos").over(Window.partitionBy("cohort_hour"))
        )
        .withColumn("return_rate", col("repos") / col("cohort_size"))
    )


def compute_state_growth(sightings: DataFrame) -> DataFrame:
    """Compute hourly input volume and the resulting growth in streaming state (names and words)."""
    hour = floor_time("seen_at", HOUR).alias("hour_start")
    first_sightings = get_first_sightings(sightings, "description").select(
        hour, "lang", "description"
    )
    first_occurrences = (
        first_sightings.select("hour_start", "lang", explode(words()).alias("word"))
        .groupBy("lang", "word")
        .agg(F.min("hour_start").alias("hour_start"))
    )
    counts = union_all(
        sightings.groupBy(hour).agg(count_distinct("sighting_id").alias("sightings")),
        first_sightings.select("hour_start", lit(1).alias("new_repos")),
        first_occurrences.select("hour_start", lit(1).alias("new_words")),
    )
    # The unpartitioned window only processes one row per hour.
    window = cumulative_window([], ["hour_start"])
    return sum_by(counts, "hour_start").withColumns(
        {
            "total_repos": F.sum("new_repos").over(window),
            "total_words": F.sum("new_words").over(window),
        }
    )
