"""Reconstruct the state of web dashboards from the payloads posted to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    try_subtract,
    unix_seconds,
)

from pushtide.functions.clock import (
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
from pushtide.functions.numbers import one_decimal, coalesce_zero, widen_count
from pushtide.operators.dedup import last_by
from pushtide.operators.ordered import (
    cumulative_window,
    with_row_number,
    with_previous_row,
    with_running_total,
)
from pushtide.sinks.formats import format_time_label
from pushtide.sources.posts import decode_posts, is_valid_post, get_posted_metric
from pushtide.sources.records import parse_integer
from pushtide.storage import checkpoint

POST_ORDER_COLUMNS = ("posted_at", "post_id")

# Break timestamp ties by repository total so that a tie is not mistaken for a restart.
RUN_ORDER_COLUMNS = ("posted_at", "all_repos", "post_id")


def filter_valid_posts(posts: DataFrame) -> DataFrame:
    """Return the valid posts, which a dashboard can display."""
    return decode_posts(posts).filter(is_valid_post()).select(*posts.columns)


def latest_posts(usable: DataFrame) -> DataFrame:
    """Return the latest post for each dashboard."""
    return last_by(usable, ["board_id"], POST_ORDER_COLUMNS)


def extract_language_metrics(
    posts: DataFrame,
    languages: Sequence[str] = TRACKED_LANGUAGES,
    label_column: str = "post_id",
) -> DataFrame:
    """Extract each post's metrics by language name, defaulting missing values to 0."""
    metrics = ("repos", "pushed", "avg_stars")
    exploded = decode_posts(posts, *metrics).withColumn(
        "lang", explode(lit(list(languages)))
    )
    return exploded.select(
        "board_id",
        "lang",
        label_column,
        *(
            coalesce_zero(get_posted_metric(metric, col("lang"))).alias(metric)
            for metric in metrics
        ),
    )


def extract_top_words(posts: DataFrame, k: int = 10) -> DataFrame:
    """Explode each post's word lists into up to `k` rows per language, ranked in posted order."""
    languages = array_distinct(array_compact("arrays.lang"))
    exploded = decode_posts(posts, "top_words").withColumn("lang", explode(languages))
    pairs = F.slice(get_posted_metric("top_words", col("lang")), 1, k)
    return exploded.select(
        "board_id", "lang", posexplode(pairs).alias("position", "pair")
    ).select(
        "board_id",
        "lang",
        (col("position") + 1).cast("bigint").alias("word_rank"),
        get("pair", 0).alias("word"),
        parse_integer(get("pair", 1)).alias("n"),
    )


def build_chart_points(
    posts: DataFrame, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """Build each dashboard's line chart, with one numbered, labelled point per valid post."""
    series_columns = {
        get_metric_column_name(lang, "pushed"): coalesce_zero(
            get_posted_metric("pushed", lit(lang))
        )
        for lang in languages
    }
    points = checkpoint(
        decode_posts(posts, "pushed")
        .filter(is_valid_post())
        .withColumns(series_columns)
        .select("board_id", *POST_ORDER_COLUMNS, *series_columns)
        .distinct()
    )
    minute = floor_time("posted_at", MINUTE)
    return with_row_number(
        points, ["board_id"], POST_ORDER_COLUMNS, [minute], "point_no"
    ).select(
        "post_id",
        "board_id",
        "point_no",
        format_time_label("posted_at").alias("time_label"),
        *series_columns,
    )


def add_total_repos(decoded_posts: DataFrame) -> DataFrame:
    """Filter to valid posts and add `all_repos`, the sum of each post's repository counters."""
    total = aggregate(
        "arrays.repos",
        widen_count(lit(0)),
        lambda acc, n: widen_count(acc + coalesce_zero(n)),
    )
    return decoded_posts.filter(is_valid_post()).withColumn(
        "all_repos", coalesce_zero(total)
    )


def add_run_numbers(posts: DataFrame) -> DataFrame:
    """Deduplicate posts and add `run_no`, treating each decrease in `all_repos` as a restart."""
    minute = floor_time("posted_at", MINUTE)
    with_previous = with_previous_row(
        checkpoint(posts.distinct()), ["board_id"], RUN_ORDER_COLUMNS, minute
    )
    is_run_start = coalesce(expr("all_repos < previous.all_repos"), lit(True)).cast(
        "bigint"
    )
    flagged = checkpoint(
        with_previous.select(*posts.columns, is_run_start.alias("opens"))
    )
    numbered = with_running_total(
        flagged, ["board_id"], RUN_ORDER_COLUMNS, [minute], "opens"
    )
    return numbered.select(*posts.columns, col("through").alias("run_no"))


def compute_counter_deltas(posts: DataFrame) -> DataFrame:
    """Compute per-language counter deltas and elapsed seconds between consecutive posts.

    Counters start at 0 in every run. A missing post's increment is attributed to the next post.
    """

    def build_counter_struct(lang: Column) -> Column:
        metrics = (
            coalesce_zero(get_posted_metric(name, lang)).alias(name)
            for name in ("repos", "pushed")
        )
        return struct(lang.alias("lang"), *metrics)

    def compute_delta(name: str) -> Column:
        return try_subtract(name, coalesce_zero(f"previous.{name}"))

    counter_structs = transform(
        array_distinct(array_compact("arrays.lang")), build_counter_struct
    )
    valid_posts = add_total_repos(decode_posts(posts, "repos", "pushed"))
    runs = add_run_numbers(
        valid_posts.select(
            "board_id", *RUN_ORDER_COLUMNS, counter_structs.alias("listed")
        )
    )
    counters = checkpoint(
        runs.select("board_id", "run_no", *RUN_ORDER_COLUMNS, inline("listed"))
    )
    series_keys = ["board_id", "run_no", "lang"]
    minute = floor_time("posted_at", MINUTE)
    return with_previous_row(
        counters, series_keys, RUN_ORDER_COLUMNS, minute, "repos", "pushed"
    ).select(
        "post_id",
        "lang",
        "board_id",
        "run_no",
        "posted_at",
        compute_delta("repos").alias("new_repos"),
        compute_delta("pushed").alias("pushed"),
        (micros_between("previous.posted_at", "posted_at") / MICROS_PER_SECOND).alias(
            "span_seconds"
        ),
    )


def format_report_body(
    languages: Sequence[str] = TRACKED_LANGUAGES, k: int = 10
) -> Column:
    """Format a decoded post as run report lines: the totals, followed by the word lists."""

    def format_pair(entry: Column) -> Column:
        return concat(lit("("), get(entry, 0), lit(","), get(entry, 1), lit(")"))

    def format_totals(lang: Column) -> Column:
        repos, stars = (
            coalesce_zero(get_posted_metric(name, lang))
            for name in ("repos", "avg_stars")
        )
        return concat_ws(":", lang, repos, one_decimal(stars))

    def format_words(lang: Column) -> Column:
        pairs = transform(
            F.slice(get_posted_metric("top_words", lang), 1, k), format_pair
        )
        return concat_ws(":", lang, concat_ws(",", pairs))

    return concat(
        *(
            transform(lit(list(languages)), formatter)
            for formatter in (format_totals, format_words)
        )
    )


def _get_first_and_last_posts(posts: DataFrame, *extra_keys: Column) -> DataFrame:
    """Return the `first` and `last` post per run, optionally grouped further by `extra_keys`."""
    post = struct(*RUN_ORDER_COLUMNS, "body")
    runs = add_run_numbers(posts).groupBy("board_id", "run_no", *extra_keys)
    last_covered_hour = F.max("reach").alias("reach")
    return runs.agg(
        F.min(post).alias("first"), F.max(post).alias("last"), last_covered_hour
    )


def turning_posts(posts: DataFrame) -> DataFrame:
    """Return the boundary posts: those that start or end a run, or border an hour with no posts.

    These are enough to reconstruct the same runs. Any post's neighbours are either in this set or
    at most one clock hour away from it. `reach` is the hour up to which every hour is known to
    have posts, and is initially the post's own hour.
    """
    run_window = cumulative_window(["board_id", "run_no"], ["hour"])
    last_covered_hour = F.max("reach").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    segments = (
        _get_first_and_last_posts(posts, floor_time("posted_at", HOUR).alias("hour"))
        .withColumn("resumes", col("hour") > add_seconds(last_covered_hour, HOUR))
        .withColumn("stretch", count_if("resumes").over(run_window))
        .groupBy("board_id", "run_no", "stretch")
        .agg(array_distinct(array(F.min("first"), F.max("last"))), F.max("hour"))
        .toDF("board_id", "run_no", "stretch", "ends", "reach")
    )
    return segments.select("board_id", inline("ends"), "reach")


def build_run_reports(posts: DataFrame) -> DataFrame:
    """Build the numbered report lines for each run from its boundary posts."""
    start, end = (
        unix_seconds(tick_of(f"{post}.posted_at")) for post in ("first", "last")
    )
    lines = concat(array(concat_ws(":", start - TICK_SECONDS, end)), "last.body")
    report = _get_first_and_last_posts(posts).select(
        "board_id", "run_no", posexplode(lines).alias("line_no", "line")
    )
    return report.withColumn("line_no", (col("line_no") + 1).cast("bigint"))
