"""Convert and reconcile the three repository sources: search pages, feed lines and sightings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    element_at,
    flatten,
    inline,
    least,
    lit,
    map_values,
    size,
    sort_array,
    struct,
    when,
)

from pushtide.analytics.repos import SIGHTING_ORDER_COLUMNS, filter_named_sightings
from pushtide.functions.clock import tick_of
from pushtide.operators.chunks import split_into_ordered_chunks
from pushtide.operators.components import find_component_roots
from pushtide.operators.dedup import first_by
from pushtide.operators.grouped import union_all, with_group_aggregates
from pushtide.sinks.formats import format_feed_line
from pushtide.sources.feed import parse_envelope
from pushtide.sources.pages import decode_pages, is_valid_page, explode_raw_items
from pushtide.sources.records import RECORD_FIELDS, parse_integer
from pushtide.storage import checkpoint

# A feed line holds at most as many records as a search page.
PAGE_SIZE = 50

ITEM_ORDER_COLUMNS = ("fetched_at", "page_id", "item_no")


def extract_named_items(decoded_pages: DataFrame) -> DataFrame:
    """Extract unvalidated items that have a name, with their sort columns and page language."""
    return filter_named_sightings(
        explode_raw_items(decoded_pages).select(
            "record.full_name", *ITEM_ORDER_COLUMNS, "lang", "record"
        )
    )


def collect_sorted_records(order_column: str) -> Column:
    """Collect the `record` values of a page or chunk into an array sorted by `order_column`."""
    return sort_array(collect_list(struct(order_column, "record")))["record"].alias(
        "records"
    )


def build_deduplicated_feed_lines(decoded_pages: DataFrame) -> DataFrame:
    """Build one feed line per valid page, keeping each name's first occurrence across pages."""
    first_items = first_by(
        extract_named_items(decoded_pages), ["full_name"], ITEM_ORDER_COLUMNS
    )
    valid_pages = (
        decoded_pages.filter(is_valid_page())
        .select("page_id", "fetched_at", "lang")
        .distinct()
    )
    return build_page_feed_lines(valid_pages, first_items)


def build_page_feed_lines(valid_pages: DataFrame, items: DataFrame) -> DataFrame:
    """Build a feed `line` for each page from its matching items, including pages with no items."""
    page_records = items.groupBy("page_id").agg(collect_sorted_records("item_no"))
    lines = valid_pages.join(page_records, "page_id", "left").withColumn(
        "records", coalesce("records", array())
    )
    return lines.select(
        *valid_pages.columns,
        size("records").cast("bigint").alias("kept"),
        concat_ws(",", "records.full_name").alias("kept_names"),
        format_feed_line("lang", "records").alias("line"),
    )


def build_chunked_feed_lines(
    sightings: DataFrame, chunk_size: int = PAGE_SIZE
) -> DataFrame:
    """Build ordered feed lines of up to `chunk_size` sightings for each tick and language."""
    tick = tick_of("seen_at").alias("tick")
    named_sightings = filter_named_sightings(sightings).select(
        tick, "lang", *SIGHTING_ORDER_COLUMNS, *RECORD_FIELDS
    )
    ids = col("members.sighting_id")
    records = arrays_zip(
        *(col("members")[field].alias(field) for field in RECORD_FIELDS)
    )
    return split_into_ordered_chunks(
        named_sightings, ["tick", "lang"], SIGHTING_ORDER_COLUMNS, chunk_size
    ).select(
        "tick",
        "lang",
        "chunk_no",
        size("members").cast("bigint").alias("record_count"),
        element_at(ids, 1).alias("first_id"),
        element_at(ids, -1).alias("last_id"),
        format_feed_line("lang", records).alias("line"),
    )


def merged_captures(
    pages: DataFrame, lines: DataFrame, sightings: DataFrame
) -> DataFrame:
    """Return one row per repository, with the sources that contain it and which saw it first."""
    name_fields = ["full_name"]
    sources = {
        "pages": decode_pages(pages, name_fields).select(
            col("fetched_at").alias("pages"), inline("items")
        ),
        "feed": lines.select(
            col("received_at").alias("feed"),
            inline(flatten(map_values(parse_envelope(fields=name_fields)))),
        ),
        "sightings": sightings.select(col("seen_at").alias("sightings"), "full_name"),
    }
    combined = union_all(*sources.values())
    first_seen = (
        filter_named_sightings(combined)
        .groupBy("full_name")
        .agg(*(F.min(s).alias(s) for s in sources))
    )
    first_at = least(*sources)
    return first_seen.select(
        "full_name",
        first_at.alias("first_at"),
        coalesce(*(when(col(s) == first_at, s) for s in sources)).alias("first_source"),
        *(col(source).isNotNull().alias(f"in_{source}") for source in sources),
    )


def group_renamed_repos(pages: DataFrame) -> DataFrame:
    """Find connected components of repository names linked by renames, transfers or name reuse.

    The host's repository ID is stable across renames. Each name is linked only to the minimum name
    for its ID, so the number of edges per ID equals its number of names.
    """
    items = decode_pages(pages, ["id", "full_name"]).select(inline("items"))
    id_name_pairs = checkpoint(
        items.withColumn("id", parse_integer(col("id"))).dropna().distinct()
    )
    edges = checkpoint(
        with_group_aggregates(
            id_name_pairs, ["id"], "full_name", anchor=(F.min, "full_name")
        )
    )
    roots = find_component_roots(edges, "full_name", "anchor").withColumnRenamed(
        "node", "full_name"
    )
    names = (
        edges.groupBy("full_name")
        .agg(count_if(col("full_name") == col("anchor")).alias("anchored_ids"))
        .join(roots, "full_name", "left")
        .withColumn("group_name", coalesce("root", "full_name"))
    )
    with_group_counts = with_group_aggregates(
        names,
        ["group_name"],
        "full_name",
        name_count=(F.sum, lit(1)),
        id_count=(F.sum, "anchored_ids"),
    )
    return with_group_counts.select("full_name", "group_name", "name_count", "id_count")
