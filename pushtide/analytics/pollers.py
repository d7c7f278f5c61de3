"""Poller health metrics: response status, page turnover, rate limits and polling gaps.

Requests can be heavily skewed towards one poller, so they are sorted within one-minute partitions
rather than in a single task per poller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_size,
    arrays_overlap,
    col,
    count,
    count_if,
    lag,
    lit,
    size,
    stack,
    when,
)

from pushtide.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    TICK_SECONDS,
    floor_time,
    micros_between,
    add_seconds,
)
from pushtide.functions.numbers import coalesce_zero
from pushtide.operators.ordered import cumulative_window, with_previous_row
from pushtide.sources.pages import REQUEST_COLUMNS, decode_pages, is_valid_page
from pushtide.storage import checkpoint

# The search API allows each poller this many requests in any 60-second window.
RATE_LIMIT = 30

SEARCH_KEYS = ["poller_id", "lang"]


def summarize_page_health(pages: DataFrame) -> DataFrame:
    """Count requests, pages of each status and returned items per poller and language."""
    requests = decode_pages(pages, ["full_name"]).select(
        "page_id", *SEARCH_KEYS, "status", array_size("items").alias("items")
    )
    status = col("status")
    return (
        requests.distinct()
        .groupBy(*SEARCH_KEYS)
        .agg(
            count("*").alias("requests"),
            count_if(status == "complete").alias("complete_pages"),
            count_if(status == "incomplete").alias("incomplete_pages"),
            count_if(status == "api_error").alias("api_errors"),
            count_if(status == "broken").alias("broken_pages"),
            coalesce_zero(F.sum("items")).alias("items"),
        )
    )


def page_turnover(pages: DataFrame) -> DataFrame:
    """Count the repositories on each valid page that were not on the previous one.

    If consecutive pages do not overlap, the poller may have missed repositories.
    """
    names = array_distinct(array_compact("items.full_name")).alias("names")
    valid_pages = (
        decode_pages(pages, ["full_name"])
        .filter(is_valid_page())
        .select(*REQUEST_COLUMNS, names)
    )
    with_previous = with_previous_row(
        checkpoint(valid_pages.distinct()),
        SEARCH_KEYS,
        ["fetched_at", "page_id"],
        floor_time("fetched_at", MINUTE),
        "names",
    )
    both_non_empty = (size("names") > 0) & (size("previous.names") > 0)
    return with_previous.filter(col("previous").isNotNull()).select(
        "page_id",
        *SEARCH_KEYS,
        (micros_between("previous.fetched_at", "fetched_at") / MICROS_PER_SECOND).alias(
            "gap_seconds"
        ),
        size("names").cast("bigint").alias("repos"),
        size(array_except("names", "previous.names")).cast("bigint").alias("new_repos"),
        (both_non_empty & ~arrays_overlap("names", "previous.names")).alias(
            "no_overlap"
        ),
    )


def rate_limit_audit(pages: DataFrame, limit: int = RATE_LIMIT) -> DataFrame:
    """Check each poller's load (requests in a 60-second sliding window) against the rate limit.

    A request enters the window when sent and expires 60 seconds later, in the next clock minute.
    The load at the start of a minute therefore equals the number of requests that expire in it, so
    each minute can be processed independently.
    """
    requests = pages.select("page_id", "poller_id", "fetched_at").distinct()
    one, zero = lit(1), lit(0)
    send_and_expiry_events = stack(
        lit(2), "fetched_at", one, zero, add_seconds("fetched_at", MINUTE), zero, one
    )
    event_counts = (
        requests.select(
            "poller_id", send_and_expiry_events.alias("time", "sent", "expired")
        )
        .groupBy("poller_id", "time")
        .agg(F.sum("sent").alias("sent"), F.sum("expired").alias("expired"))
        .withColumn("minute", floor_time("time", MINUTE))
    )
    minute_keys = ["poller_id", "minute"]
    initial_load = F.sum("expired").over(Window.partitionBy(*minute_keys))
    load_delta = F.sum(col("sent") - col("expired")).over(
        cumulative_window(minute_keys, ["time"])
    )
    is_over_limit = col("load") > limit
    return (
        event_counts.withColumn("load", initial_load + load_delta)
        .filter(col("sent") > 0)
        .groupBy("poller_id")
        .agg(
            F.sum("sent").alias("requests"),
            F.max("load").alias("peak_load"),
            F.sum(when(is_over_limit, col("sent")).otherwise(0)).alias("over_limit"),
            F.min(when(is_over_limit, col("time"))).alias("first_over_at"),
        )
    )


def get_request_outcomes(pages: DataFrame) -> DataFrame:
    """Flag each request as `good` if it returned a valid page. Supports streaming input."""
    return decode_pages(pages, ["full_name"]).select(
        *REQUEST_COLUMNS, is_valid_page().alias("good")
    )


def find_poll_gaps(outcomes: DataFrame) -> DataFrame:
    """Find gaps longer than a tick between valid pages, and count the failed requests in each.

    Such a gap always crosses a tick boundary. Each tick is therefore aggregated to its first and
    last valid page and the failures around them, and only these summaries are sorted per poller.
    """
    is_success = col("good")
    fetched_at = col("fetched_at")

    def count_failures(condition: Column) -> Column:
        return count_if(~is_success & condition)

    tick_keys = [*SEARCH_KEYS, "tick"]
    success_time = when(is_success, fetched_at)
    tick_window = Window.partitionBy(*tick_keys)
    tick_summaries = (
        outcomes.distinct()
        .withColumn("tick", floor_time(fetched_at, TICK_SECONDS))
        .withColumns(
            {
                "first": F.min(success_time).over(tick_window),
                "last": F.max(success_time).over(tick_window),
            }
        )
        .groupBy(*tick_keys, "first", "last")
        .agg(
            count_failures(lit(True)).alias("failed"),
            count_failures(fetched_at >= col("first")).alias("from_first"),
            count_failures(fetched_at > col("last")).alias("after_last"),
        )
        .withColumn(
            "through", F.sum("failed").over(cumulative_window(SEARCH_KEYS, ["tick"]))
        )
    )
    search_window = Window.partitionBy(*SEARCH_KEYS).orderBy("tick")
    failures_before_gap = lag(col("through") - col("after_last")).over(search_window)
    gaps = tick_summaries.filter(col("first").isNotNull()).select(
        *SEARCH_KEYS,
        lag("last").over(search_window).alias("gap_start"),
        col("first").alias("gap_end"),
        (col("through") - col("from_first") - failures_before_gap).alias(
            "failed_requests"
        ),
    )
    return gaps.filter(
        micros_between("gap_start", "gap_end") > TICK_SECONDS * MICROS_PER_SECOND
    )
