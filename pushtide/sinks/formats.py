"""Text output formats: feed lines, the dashboard document and the run report."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    format_string,
    lit,
    shiftrightunsigned,
    sort_array,
    stack,
    struct,
    substring_index,
    to_json,
    to_timestamp,
    transform,
    unix_seconds,
    when,
    xxhash64,
)

from pushtide.functions.clock import TICK_SECONDS, format_utc, add_seconds
from pushtide.functions.numbers import one_decimal
from pushtide.functions.text import format_word_list
from pushtide.sources.posts import PAYLOAD_ARRAYS

# Controls how timestamps, nulls and non-ASCII text are serialized in feed lines.
_FEED_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "ignoreNullFields": "false",
    "writeNonAsciiCharacterAsCodePoint": "true",
}

# Timestamp formats for the run log and for chart axis labels.
LOG_TIME_FORMAT = "yyyyMMddHHmmss"
LABEL_TIME_FORMAT = "HH:mm:ss"


def format_feed_line(lang: Column | str, records: Column | str) -> Column:
    """Serialize records as a feed line: a JSON object whose only key is the language."""
    return to_json(create_map(lang, records), _FEED_JSON_OPTIONS)


def format_time_label(timestamp: Column | str) -> Column:
    """Format a timestamp as a label for a chart's time axis."""
    return format_utc(timestamp, LABEL_TIME_FORMAT)


def format_log_line(tick: Column | str) -> Column:
    """Format a tick as a 'start:end' run log line."""
    start, end = (
        format_utc(ts, LOG_TIME_FORMAT)
        for ts in (tick, add_seconds(tick, TICK_SECONDS))
    )
    return concat_ws(":", start, end)


def parse_log_line_end(line: Column | str) -> Column:
    """Parse the end timestamp from a run log line."""
    end = concat(substring_index(line, ":", -1), lit("Z"))
    return to_timestamp(end, LOG_TIME_FORMAT + "X")


def _format_json_array(
    items: Column | str, format_item: Callable[[Column], Column]
) -> Column:
    return format_string("[%s]", concat_ws(",", transform(items, format_item)))


def build_dashboard_document(dashboard_df: DataFrame, *group_cols: str) -> DataFrame:
    """Build a column-oriented JSON `payload` per dashboard, omitting languages with no words."""

    def format_word_count(entry: Column) -> Column:
        return format_string('["%s",%s]', entry.word, entry.n)

    json_arrays = {
        "lang": to_json(col("rows.lang")),
        "repos": to_json(col("rows.repos")),
        "pushed": to_json(col("rows.pushed")),
        "avg_stars": _format_json_array("rows.avg_stars", one_decimal),
        "top_words": _format_json_array(
            "rows.top_words",
            lambda entries: _format_json_array(entries, format_word_count),
        ),
    }
    has_top_words = col("top_words").isNotNull()
    json_fields = [
        concat(lit(f'"{key}":'), json_arrays[metric])
        for metric, (key, _) in PAYLOAD_ARRAYS.items()
    ]
    rows = sort_array(collect_list(when(has_top_words, struct(*PAYLOAD_ARRAYS)))).alias(
        "rows"
    )
    payload = format_string("{%s}", concat_ws(",", *json_fields)).alias("payload")
    return dashboard_df.groupBy(*group_cols).agg(rows).select(*group_cols, payload)


def build_dashboard_posts(dashboards_df: DataFrame, batch_id: int) -> DataFrame:
    """Build one post per `board_id` and `tick`, timestamped at the end of the tick.

    If a later batch posts the same tick again, its post has a higher id and supersedes this one.
    """
    post_id = shiftrightunsigned(xxhash64("board_id", "tick"), 2) + batch_id
    return build_dashboard_document(dashboards_df, "board_id", "tick").select(
        post_id.alias("post_id"),
        "board_id",
        add_seconds("tick", TICK_SECONDS).alias("posted_at"),
        "payload",
    )


def build_report_lines(
    dashboard_df: DataFrame, tick_span_df: DataFrame, languages: Sequence[str]
) -> DataFrame:
    """Build the numbered lines of a run report: the time span, the totals, then the word lists.

    `dashboard_df` has one row for each of `languages`, and `tick_span_df` is the result of
    `get_tick_span` for the run.
    """
    time_bounds = unix_seconds("first_tick"), unix_seconds("last_tick") + TICK_SECONDS
    header_df = tick_span_df.select(
        lit(1).alias("line_no"), concat_ws(":", *time_bounds).alias("line")
    )
    lang_position = array_position(lit(list(languages)), col("lang"))
    body_df = dashboard_df.select(
        stack(
            lit(2),
            1 + lang_position,
            concat_ws(":", "lang", "repos", one_decimal("avg_stars")),
            1 + len(languages) + lang_position,
            concat_ws(":", "lang", format_word_list("top_words")),
        ).alias("line_no", "line")
    )
    # A report has only two lines per language, so a single partition is enough.
    return header_df.unionByName(body_df).repartition(1).sortWithinPartitions("line_no")
