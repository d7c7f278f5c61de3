"""Dashboard metrics per language: repository count, recent pushes, average stars and top words.

Batch and streaming jobs compute the three inputs differently and share the assembly logic here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, when

from pushtide.analytics.pushes import (
    count_pushed_repos,
    build_push_grid,
    filter_recent_pushes,
)
from pushtide.analytics.repos import (
    get_first_sightings,
    compute_language_totals,
    compute_avg_stars,
)
from pushtide.analytics.words import (
    NUM_TOP_WORDS,
    build_top_word_lists,
    build_vocabulary,
)
from pushtide.functions.clock import TICK_SECONDS, tick_of
from pushtide.functions.languages import TRACKED_LANGUAGES, get_metric_column_name
from pushtide.functions.numbers import coalesce_zero
from pushtide.functions.text import format_word_list
from pushtide.operators.fold import with_fold
from pushtide.operators.grouped import sum_by, union_all
from pushtide.operators.ordered import cumulative_window
from pushtide.operators.ticks import last_period
from pushtide.session import create_small_dataframe

METRIC_COLUMNS = ("repos", "pushed", "avg_stars", "top_words")
WORD_LIST_TYPE = "array<struct<word:string,n:bigint>>"
DASHBOARD_SCHEMA = f"lang string, repos bigint, pushed bigint, avg_stars double, top_words {WORD_LIST_TYPE}"


def assemble_dashboard(
    totals: DataFrame, push_counts: DataFrame, word_counts: DataFrame
) -> DataFrame:
    """Assemble the dashboard from language totals, one tick's push counts and word counts.

    `top_words` is null for a language without words.
    """
    combined = union_all(totals, push_counts, build_top_word_lists(word_counts))
    aggregates = [
        F.max(name).alias(name) for name in combined.columns if name != "lang"
    ]
    return (
        combined.groupBy("lang")
        .agg(*aggregates)
        .withColumns(
            {"repos": coalesce_zero("repos"), "pushed": coalesce_zero("pushed")}
        )
        .select("lang", "repos", "pushed", compute_avg_stars(), "top_words")
    )


def build_current_dashboard(
    sightings: DataFrame, requests: tuple[DataFrame, str] | None = None
) -> DataFrame:
    """Build the dashboard for all languages as of the end of the last tick.

    The last tick comes from `requests`, a (DataFrame, timestamp column) pair, if provided, and
    from `sightings` otherwise.
    """
    last_tick = last_period(*(requests or (sightings, "seen_at")), TICK_SECONDS)
    first_sightings = get_first_sightings(sightings, "stargazers_count", "description")
    push_counts = count_pushed_repos(
        filter_recent_pushes(sightings.filter(col("seen_at") >= last_tick))
    )
    return assemble_dashboard(
        compute_language_totals(first_sightings),
        push_counts,
        build_vocabulary(first_sightings),
    )


def filter_languages_with_words(dashboard: DataFrame) -> DataFrame:
    """Keep the languages that have `top_words`, and therefore all four metrics."""
    return dashboard.filter(col("top_words").isNotNull())


def reindex_by_languages(dashboard: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return rows for exactly the given languages, filling missing numeric metrics with 0."""
    languages_df = create_small_dataframe(
        dashboard.sparkSession, zip(languages), "lang string"
    )
    return languages_df.join(dashboard, "lang", "left").fillna(0)


def format_top_words(dashboard: DataFrame) -> DataFrame:
    """Format the `top_words` column as '(word,n),(word,n)'."""
    return dashboard.withColumn("top_words", format_word_list("top_words"))


def pivot_by_language(
    dashboard: DataFrame, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """Pivot to a single row with one column per language and metric, for use in a web template."""
    pivot_columns = [
        F.max(when(col("lang") == lang, col(metric))).alias(
            get_metric_column_name(lang, metric)
        )
        for lang in languages
        for metric in METRIC_COLUMNS
    ]
    return format_top_words(reindex_by_languages(dashboard, languages)).agg(
        *pivot_columns
    )


def build_dashboard_history(
    sightings: DataFrame, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """Build a dashboard snapshot per tick, starting at each language's first tick with words."""
    tick = tick_of("seen_at").alias("tick")
    first_sightings = get_first_sightings(sightings, "stargazers_count", "description")
    first_sightings = first_sightings.filter(col("lang").isin(*languages))
    grid = build_push_grid(sightings, languages)
    dashboard = build_cumulative_dashboard(
        grid,
        compute_language_totals(first_sightings, tick),
        build_vocabulary(first_sightings, tick),
    )
    return filter_languages_with_words(dashboard)


def build_cumulative_dashboard(
    grid: DataFrame, totals: DataFrame, word_counts: DataFrame
) -> DataFrame:
    """Accumulate per-tick increments into dashboard metrics for each row of a push count grid."""
    keys = ["lang", "tick"]
    cumulative_columns = ["repos", "star_sum", "star_count"]
    combined = union_all(
        grid, totals, _compute_cumulative_top_words(sum_by(word_counts, *keys, "word"))
    )
    tick_metrics = combined.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("pushed", *cumulative_columns)),
        F.max("leaders").alias("leaders"),
    )
    history_window = cumulative_window(["lang"], ["tick"])
    running_totals = {
        name: coalesce_zero(F.sum(name).over(history_window))
        for name in cumulative_columns
    }
    dashboard = tick_metrics.withColumns(
        {
            **running_totals,
            "top_words": last("leaders", ignorenulls=True).over(history_window),
        }
    )
    grid_rows = dashboard.filter(col("pushed").isNotNull())
    return grid_rows.withColumn("avg_stars", compute_avg_stars()).select(
        "tick", "lang", *METRIC_COLUMNS
    )


def _compute_cumulative_top_words(
    word_counts: DataFrame, k: int = NUM_TOP_WORDS
) -> DataFrame:
    """Compute the cumulative top `k` words (`leaders`) after each tick that added words.

    Counts never decrease, so a tick's top words must come from the previous top `k` or the top `k`
    of the words updated in that tick. Finding these candidates is the work that scales with the
    data, and it is partitioned by word and by tick. The rest merges two short lists per tick.
    """

    def merge_top_words(previous_top_words: list[dict] | None, row: dict) -> list[dict]:
        latest_by_word = {
            entry["word"]: entry
            for entry in (*(previous_top_words or ()), *row["top_words"])
        }
        return sorted(
            latest_by_word.values(), key=lambda entry: (-entry["n"], entry["word"])
        )[:k]

    cumulative_counts = word_counts.withColumn(
        "n", F.sum("n").over(cumulative_window(["lang", "word"], ["tick"]))
    )
    candidates = build_top_word_lists(cumulative_counts.filter("n > 0"), "tick", k=k)
    return with_fold(
        candidates, "lang", "tick", f"leaders {WORD_LIST_TYPE}", merge_top_words
    ).drop("top_words")
