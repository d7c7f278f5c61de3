"""Jobs that publish the dashboard as a table, a SQL view, a JSON document or a text report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct

from pushtide.analytics.dashboard import (
    METRIC_COLUMNS,
    format_top_words,
    build_current_dashboard,
    reindex_by_languages,
    filter_languages_with_words,
)
from pushtide.functions.clock import TICK_SECONDS, tick_of
from pushtide.functions.languages import TRACKED_LANGUAGES
from pushtide.functions.numbers import coalesce_zero
from pushtide.operators.ticks import generate_ticks, last_period, get_tick_span
from pushtide.session import run_concurrently
from pushtide.sinks.formats import (
    build_dashboard_document,
    format_log_line,
    parse_log_line_end,
    build_report_lines,
)
from pushtide.sinks.tables import LogTable, publish
from pushtide.sources.pages import (
    decode_pages,
    extract_page_sightings,
    get_rejected_items,
    get_rejected_pages,
)
from pushtide.storage import checkpoint, staged

RESULTS_VIEW = "results"
NUM_ROWS_TO_SHOW = 20


def pages_to_dashboard(
    pages: DataFrame, output: str, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """Build one dashboard row per tracked language from raw search responses.

    Writes the result to the `dashboard` table, and invalid pages and records to `quarantine`.
    """
    with staged(decode_pages(pages)) as decoded_df:
        rejected_df = get_rejected_pages(decoded_df).unionByName(
            get_rejected_items(decoded_df)
        )
        dashboard = build_current_dashboard(
            extract_page_sightings(decoded_df), requests=(pages, "fetched_at")
        )
        published_df, _ = run_concurrently(
            pages.sparkSession,
            lambda: publish(
                format_top_words(reindex_by_languages(dashboard, languages)),
                f"{output}/dashboard",
            ),
            lambda: publish(rejected_df.distinct(), f"{output}/quarantine"),
        )
    return published_df


def show_results(dashboard: DataFrame) -> DataFrame:
    """Register a computed dashboard as the `results` temp view and print its first rows."""
    results = format_top_words(filter_languages_with_words(dashboard))
    results.createOrReplaceTempView(RESULTS_VIEW)
    sorted_df = dashboard.sparkSession.sql(
        f"SELECT * FROM {RESULTS_VIEW} ORDER BY lang"
    )
    sorted_df.show(NUM_ROWS_TO_SHOW, truncate=False)
    return results


def show_analyses(dashboard: DataFrame) -> None:
    """Print each of a computed dashboard's four metrics, then the combined results."""
    for metric in METRIC_COLUMNS:
        metric_df = format_top_words(dashboard.filter(col(metric).isNotNull()))
        metric_df.select("lang", metric).orderBy("lang").show(
            NUM_ROWS_TO_SHOW, truncate=False
        )
    show_results(dashboard)


def show_dashboard(sightings: DataFrame) -> DataFrame:
    """Compute the dashboard for all languages, register it as a temp view and print it."""
    return show_results(checkpoint(build_current_dashboard(sightings)))


def publish_document(
    sightings: DataFrame, output: str, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """Overwrite the `document` text table with the JSON payload for the dashboard's web page."""
    dashboard = build_current_dashboard(sightings).filter(col("lang").isin(*languages))
    tick = last_period(sightings, "seen_at", TICK_SECONDS).alias("tick")
    document = checkpoint(build_dashboard_document(dashboard).select(tick, "payload"))
    publish(document.select("payload"), f"{output}/document", "text")
    return document


def write_report(
    sightings: DataFrame, output: str, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """Write a run's time span, totals and top words to the `report` text table as a single file."""
    dashboard = reindex_by_languages(build_current_dashboard(sightings), languages)
    lines = checkpoint(
        build_report_lines(dashboard, get_tick_span(sightings, "seen_at"), languages)
    )
    publish(lines.select("line"), f"{output}/report", "text")
    return lines


def extend_run_log(tick_span: DataFrame, output: str) -> None:
    """Append one line per tick to the `run_log` text table, from the log's end through the span's end."""
    log = LogTable(tick_span.sparkSession, f"{output}/run_log", "line string", "text")
    logged_until = log.read_newest().select(parse_log_line_end(F.max("line"))).scalar()
    pending_ticks = generate_ticks(
        tick_span.withColumn("first_tick", coalesce(logged_until, "first_tick"))
    )
    if not pending_ticks.isEmpty():
        log.write(
            pending_ticks.select(format_log_line("tick").alias("line")).orderBy("line")
        )


def log_batches(lines: DataFrame, output: str) -> DataFrame:
    """Bring the run log up to date with the feed, and count distinct lines per tick."""
    line_counts = lines.groupBy(tick_of("received_at").alias("tick")).agg(
        count_distinct("line_id").alias("line_count")
    )
    tick_span = checkpoint(get_tick_span(lines, "received_at"))
    extend_run_log(tick_span, output)
    ticks = generate_ticks(tick_span).withColumn("log_line", format_log_line("tick"))
    return ticks.join(line_counts, "tick", "left").withColumn(
        "line_count", coalesce_zero("line_count")
    )
