"""Ingestion jobs that decode, validate, route and export captured data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from pushtide.analytics.captures import (
    build_deduplicated_feed_lines,
    merged_captures,
    build_chunked_feed_lines,
)
from pushtide.analytics.languages import add_language_bucket
from pushtide.session import run_concurrently, default_settings
from pushtide.sinks.tables import publish
from pushtide.sources.feed import (
    ENTRY_KEY,
    decode_lines,
    get_valid_records,
    get_rejected_entries,
)
from pushtide.sources.pages import (
    decode_pages,
    is_valid_page,
    get_rejected_pages,
    explode_typed_items,
)
from pushtide.storage import staged

# Feed lines are JSON text, which Zstandard compresses much better than the default codec.
EXPORT_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


def collect_pages(pages: DataFrame, output: str) -> DataFrame:
    """Convert search responses into feed lines, deduplicated by repository.

    Writes the lines as text to `feed` and with their timestamps to `feed_lines`. Error responses
    and malformed pages go to `quarantine`.
    """
    with staged(decode_pages(pages, verbatim=True)) as decoded:
        lines, _ = run_concurrently(
            pages.sparkSession,
            lambda: _export(
                build_deduplicated_feed_lines(decoded), "page_id", "fetched_at", output
            ),
            lambda: publish(
                get_rejected_pages(decoded).distinct(), f"{output}/quarantine"
            ),
        )
    return lines.drop("fetched_at")


def export_sightings(sightings: DataFrame, output: str) -> DataFrame:
    """Export stored sightings as feed lines, so that a stream can replay history.

    Writes the lines as text to `feed` and with their ticks to `feed_lines`.
    """
    lines = build_chunked_feed_lines(sightings)
    with default_settings(sightings.sparkSession, EXPORT_SETTINGS):
        return _export(lines, "first_id", "tick", output)


def _export(
    lines: DataFrame, id_col: str, timestamp_col: str, output: str
) -> DataFrame:
    feed_lines = lines.withColumns(
        {"line_id": col(id_col), "received_at": col(timestamp_col)}
    )
    published = publish(feed_lines, f"{output}/feed_lines")
    publish(published.select("line"), f"{output}/feed", "text")
    return published.select(*lines.columns)


def load_page_items(pages: DataFrame, output: str) -> DataFrame:
    """Load search responses into the typed `items` table."""
    valid_pages = (
        decode_pages(pages).filter(is_valid_page()).dropDuplicates(["page_id"])
    )
    return publish(explode_typed_items(valid_pages), f"{output}/items")


def load_feed_records(lines: DataFrame, output: str) -> DataFrame:
    """Decode feed lines into the typed `records` table."""
    records = get_valid_records(decode_lines(lines.dropDuplicates(["line_id"])))
    return publish(records, f"{output}/records")


def quarantine_feed(lines: DataFrame, output: str) -> DataFrame:
    """Write every feed line and record that fails validation to the `quarantine` table."""
    rejected = (
        decode_lines(lines).filter(col("reason").isNotNull()).dropDuplicates(ENTRY_KEY)
    )
    return publish(get_rejected_entries(rejected), f"{output}/quarantine")


def route_sightings(
    sightings: DataFrame, language_list: DataFrame, output: str
) -> DataFrame:
    """Partition sightings by tracked language, with one partition for all other languages.

    Writes the `routed` table and returns sighting and repository counts per language and bucket.
    """
    routed = add_language_bucket(sightings.distinct(), language_list)
    return (
        publish(routed, f"{output}/routed", folders=["lang_bucket"])
        .groupBy("lang", "lang_bucket")
        .agg(count("*").alias("sightings"), count_distinct("full_name").alias("repos"))
    )


def merge_captures(
    pages: DataFrame, lines: DataFrame, sightings: DataFrame, output: str
) -> DataFrame:
    """Merge pages, feed lines and sightings into the `seen_repos` table, one row per repository."""
    return publish(merged_captures(pages, lines, sightings), f"{output}/seen_repos")
