"""Push metrics: counts of recently pushed repositories and collection lag.

Unlike the totals, these metrics use all sightings, so a repository is counted again when it is
pushed again. No metric depends on wall-clock time, so history can be recomputed at any time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    struct,
    transform,
    unix_seconds,
    when,
)

from pushtide.analytics.repos import (
    SIGHTING_ORDER_COLUMNS,
    get_first_sightings,
    filter_named_sightings,
    count_pushes_per_repo,
)
from pushtide.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    TICK_SECONDS,
    floor_time,
    micros_between,
    add_seconds,
    tick_of,
)
from pushtide.functions.languages import TRACKED_LANGUAGES, get_metric_column_name
from pushtide.functions.numbers import coalesce_zero
from pushtide.operators.dedup import first_by
from pushtide.operators.grouped import sum_by, union_all, drop_null_keys
from pushtide.operators.joins import broadcast_if_small
from pushtide.operators.ordered import (
    find_hot_keys,
    cumulative_window,
    repartition_slices,
    with_previous_row,
)
from pushtide.operators.quantiles import (
    cumulative_histogram,
    percentile,
    count_rows_where,
)
from pushtide.operators.ranking import top_k
from pushtide.operators.ticks import (
    generate_ticks,
    first_period,
    last_period,
    get_tick_span,
)
from pushtide.sinks.formats import format_time_label
from pushtide.storage import checkpoint

# Deduplication key for pushes, since several polls can observe the same push.
PUSH_KEYS = ("full_name", "pushed_at")

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def is_pushed_in_same_tick(time_column: str = "seen_at") -> Column:
    """Check whether `pushed_at` falls within the sighting's tick, inclusive of both bounds."""
    tick = tick_of(time_column)
    return col("pushed_at").between(tick, add_seconds(tick, TICK_SECONDS))


def filter_recent_pushes(sightings: DataFrame) -> DataFrame:
    """Return the `tick`, language and name of each sighting whose push is in the same tick."""
    recent_pushes = filter_named_sightings(sightings).filter(is_pushed_in_same_tick())
    return recent_pushes.select(tick_of("seen_at").alias("tick"), "lang", "full_name")


def count_pushed_repos(recent_pushes: DataFrame) -> DataFrame:
    """Count the distinct repositories `pushed` per tick and language."""
    return recent_pushes.groupBy("tick", "lang").agg(
        count_distinct("full_name").alias("pushed")
    )


def count_pushed_repos_per_tick(sightings: DataFrame) -> DataFrame:
    """Count the repositories seen, and those pushed within the tick, per tick and language."""
    return (
        filter_named_sightings(sightings)
        .groupBy(tick_of("seen_at").alias("tick"), "lang", "full_name")
        .agg(bool_or(is_pushed_in_same_tick()).alias("recent"))
        .groupBy("tick", "lang")
        .agg(count("*").alias("repos_seen"), count_if("recent").alias("pushed"))
    )


def compute_cumulative_pushes(sightings: DataFrame) -> DataFrame:
    """Count new repositories pushed at or after the start of their tick, with a running total."""
    tick = tick_of("seen_at")
    return (
        get_first_sightings(sightings, "pushed_at")
        .groupBy("lang", tick.alias("tick"))
        .agg(count_if(col("pushed_at") >= tick).alias("pushed"))
        .withColumn(
            "pushed_total", F.sum("pushed").over(cumulative_window(["lang"], ["tick"]))
        )
    )


def count_pushed_repos_as_of(
    sightings: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Count repositories per language pushed in the 60 seconds up to `as_of`, whenever observed.

    A naive `as_of` is treated as UTC. It defaults to the end of the last tick in `sightings`.
    """
    if as_of is None:
        cutoff = add_seconds(
            last_period(sightings, "seen_at", TICK_SECONDS), TICK_SECONDS
        )
    else:
        cutoff = lit(as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc))
    is_recent = col("pushed_at").between(
        add_seconds("as_of", -TICK_SECONDS), col("as_of")
    )
    return (
        sightings.withColumn("as_of", cutoff)
        .groupBy("lang", "as_of")
        .agg(count_distinct(when(is_recent, col("full_name"))).alias("pushed"))
    )


def fill_missing_ticks(
    push_counts: DataFrame, tick_span: DataFrame, languages: Sequence[str]
) -> DataFrame:
    """Return push counts for each language at every tick in `tick_span`, filling gaps with 0."""
    grid = generate_ticks(tick_span).withColumn("lang", explode(lit(list(languages))))
    return grid.join(push_counts, ["tick", "lang"], "left").withColumn(
        "pushed", coalesce_zero("pushed")
    )


def build_push_grid(
    sightings: DataFrame, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """Build a dense grid of `pushed` counts per language and tick, including empty ticks."""
    push_counts = count_pushed_repos(
        filter_recent_pushes(sightings).filter(col("lang").isin(*languages))
    )
    return fill_missing_ticks(
        push_counts, get_tick_span(sightings, "seen_at"), languages
    )


def build_line_chart(
    grid: DataFrame, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """Pivot a push count grid to one labelled row per tick, with one column per language."""
    series_columns = [
        F.max(when(col("lang") == lang, col("pushed"))).alias(
            get_metric_column_name(lang, "pushed")
        )
        for lang in languages
    ]
    return grid.groupBy("tick", format_time_label("tick").alias("time_label")).agg(
        *series_columns
    )


def push_spikes(
    sightings: DataFrame, baseline_ticks: int = 30, factor: int = 3, min_pushed: int = 5
) -> DataFrame:
    """Find ticks whose push count exceeds `factor` times the language's trailing average."""
    lookback_seconds = baseline_ticks * TICK_SECONDS
    baseline_window = (
        Window.partitionBy("lang")
        .orderBy(unix_seconds("tick"))
        .rangeBetween(-lookback_seconds, -TICK_SECONDS)
    )
    push_counts = count_pushed_repos(filter_recent_pushes(sightings)).withColumn(
        "before", coalesce_zero(F.sum("pushed").over(baseline_window))
    )
    return push_counts.filter(
        (col("pushed") >= min_pushed)
        & (col("pushed") * baseline_ticks > col("before") * factor)
        & (
            col("tick")
            >= add_seconds(
                first_period(sightings, "seen_at", TICK_SECONDS), lookback_seconds
            )
        )
    ).select(
        "lang", "tick", "pushed", (col("before") / baseline_ticks).alias("baseline")
    )


def get_latest_pushed_repos(sightings: DataFrame, k: int = 50) -> DataFrame:
    """Return the `k` most recently pushed repositories per language, as on a search page.

    Sightings whose `pushed_at` is later than `seen_at` are ignored.
    """
    repos = (
        filter_named_sightings(sightings)
        .filter(col("pushed_at") <= col("seen_at"))
        .groupBy("lang", "full_name")
        .agg(F.max("pushed_at").alias("pushed_at"))
    )
    return top_k(repos, ["lang"], [desc("pushed_at"), "full_name"], k, "repo_rank")


def push_frequency(sightings: DataFrame) -> DataFrame:
    """Count repositories by language and push count, with the median time between pushes."""
    repos = checkpoint(count_pushes_per_repo(sightings, "lang"))
    pushes = drop_null_keys(sightings, *PUSH_KEYS).select(*PUSH_KEYS).distinct()
    # Slicing by minute shuffles a summary row for nearly every push, so apply it only to hot keys.
    hot_repos = broadcast_if_small(find_hot_keys(repos, "pushes"))
    repo_keys = ["full_name"]
    order_columns = ["pushed_at"]
    unsliced = with_previous_row(
        pushes.join(hot_repos, repo_keys, "anti"), repo_keys, order_columns, None
    )
    hot_pushes = pushes.join(hot_repos, repo_keys, "semi").withColumn(
        "minute", floor_time("pushed_at", MINUTE)
    )
    sliced = with_previous_row(
        repartition_slices(hot_pushes, *repo_keys, "minute"),
        repo_keys,
        order_columns,
        col("minute"),
    )
    gaps = union_all(
        unsliced.join(repos.hint("merge"), repo_keys), sliced.join(hot_repos, repo_keys)
    ).withColumn("gap", micros_between("previous.pushed_at", "pushed_at"))
    group_keys = ["lang", "pushes"]
    medians = (
        cumulative_histogram(gaps, group_keys, "gap")
        .groupBy(*group_keys)
        .agg((percentile("gap", 50) / MICROS_PER_SECOND).alias("median_gap_seconds"))
    )
    return (
        repos.groupBy(*group_keys)
        .agg(count("*").alias("repos"))
        .join(medians, group_keys, "left")
    )


def collection_lag(sightings: DataFrame) -> DataFrame:
    """Summarize the lag from push to first sighting, showing the coverage of a 60-second window."""
    push_sightings = drop_null_keys(sightings, *PUSH_KEYS).select(
        *PUSH_KEYS, *SIGHTING_ORDER_COLUMNS, "lang"
    )
    pushes = first_by(push_sightings, PUSH_KEYS, SIGHTING_ORDER_COLUMNS)
    lags = pushes.select("lang", micros_between("pushed_at", "seen_at").alias("lag"))
    lag = col("lag")
    minute_micros = MINUTE * MICROS_PER_SECOND
    hour_micros = HOUR * MICROS_PER_SECOND
    return (
        cumulative_histogram(lags, ["lang"], "lag")
        .groupBy("lang")
        .agg(
            F.sum("n").alias("pushes"),
            count_rows_where(lag < 0).alias("future_pushes"),
            count_rows_where(lag.between(0, minute_micros)).alias("within_minute"),
            count_rows_where((lag > minute_micros) & (lag <= hour_micros)).alias(
                "within_hour"
            ),
            count_rows_where(lag > hour_micros).alias("older"),
            (percentile("lag", 50) / MICROS_PER_SECOND).alias("median_lag_seconds"),
        )
    )


def summarize_activity(sightings: DataFrame) -> DataFrame:
    """Count sightings, repositories and pushes per language at minute, hour and day grain.

    Distinct counts are not additive across grains. Each repository and push is therefore mapped to
    the ticks in which it was seen each day, then counted once in every period containing one.
    """
    named_sightings = filter_named_sightings(sightings).withColumn(
        "tick", tick_of("seen_at")
    )
    sighting_counts = named_sightings.groupBy("lang", "tick").agg(
        count_distinct("sighting_id").alias("sightings")
    )

    repo_day_keys = ["lang", "day", "full_name"]
    tick_set = collect_set("tick").alias("ticks")
    pushes = (
        named_sightings.withColumn("day", floor_time("tick", DAY))
        .groupBy(*repo_day_keys, "pushed_at")
        .agg(tick_set)
    )
    repos = (
        pushes.select(*repo_day_keys, explode("ticks").alias("tick"))
        .groupBy(*repo_day_keys)
        .agg(tick_set)
    )

    def build_periods(grain: str) -> Column:
        period_starts = transform("ticks", lambda tick: floor_time(tick, GRAINS[grain]))
        return struct(
            lit(grain).alias("grain"), array_distinct(period_starts).alias("starts")
        )

    metrics = ["sightings", "repos", "pushes"]
    combined = union_all(
        sighting_counts.select("lang", array("tick").alias("ticks"), "sightings"),
        repos.select("lang", "ticks", lit(1).alias("repos")),
        pushes.select(
            "lang", "ticks", col("pushed_at").isNotNull().cast("int").alias("pushes")
        ),
    )
    exploded = combined.select(
        "lang", *metrics, inline(array(*map(build_periods, GRAINS)))
    ).select("grain", explode("starts").alias("period_start"), "lang", *metrics)
    return sum_by(exploded, "grain", "period_start", "lang")
