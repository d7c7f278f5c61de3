"""Parsing of search API responses. A page is valid if it is a JSON object with an items array."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    exists,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    struct,
    to_json,
    try_variant_get,
    when,
)

from pushtide.sources.documents import (
    evaluate_once,
    parse_document,
    with_expensive_column,
)
from pushtide.sources.records import (
    RECORD_FIELDS,
    as_sightings,
    record_schema,
    with_typed_fields,
)

REQUEST_COLUMNS = ["page_id", "poller_id", "fetched_at", "lang"]

QUARANTINE_SCHEMA = (
    "page_id bigint, poller_id bigint, fetched_at timestamp, lang string, item_no bigint, "
    "reason string, text string"
)

# Patterns for a record field with a float literal (fraction or exponent), and for Spark's
# normalized form of that literal.
_FIELD_NAME_PATTERN = "|".join(RECORD_FIELDS)
_FLOAT_FIELD_PATTERN = (
    rf'([{{,]\s*"(?:{_FIELD_NAME_PATTERN})"\s*:\s*)(-?\d+[.eE][-+.eE\d]+)'
)
_NORMALIZED_FLOAT_PATTERN = r"\A-?\d+\.\d+(E-?\d+)?\z"


def _parse_response(body: Column, fields: Sequence[str]) -> Column:
    """Parse the body into (incomplete_results, items), or null if it is not a JSON object.

    A single non-object item fails the entire typed parse. Only those bodies fall back to the slower
    variant parse, which nulls just the malformed item.
    """
    items_schema = f"array<{record_schema(fields)}>"

    def parse_body(items_type: str) -> Column:
        return parse_document(
            body, f"struct<incomplete_results:variant,items:{items_type}>"
        )

    def cast_variant_items(response: Column) -> Column:
        return response.withField(
            "items", try_variant_get(response["items"], "$", items_schema)
        )

    return coalesce(
        parse_body(items_schema),
        evaluate_once(parse_body("variant"), cast_variant_items),
    )


def _parse_response_verbatim(body: Column, fields: Sequence[str]) -> Column:
    """Parse like `_parse_response`, reparsing if needed to preserve literals like 1.50 and 1e3."""

    def has_normalized_float(item: Column) -> Column:
        return array_contains(
            array(*(item[field].rlike(_NORMALIZED_FLOAT_PATTERN) for field in fields)),
            True,
        )

    reparsed = _parse_response(
        regexp_replace(body, _FLOAT_FIELD_PATTERN, '$1"$2"'), fields
    )
    return evaluate_once(
        _parse_response(body, fields),
        lambda parsed: when(
            exists(parsed["items"], has_normalized_float), reparsed
        ).otherwise(parsed),
    )


def decode_pages(
    pages: DataFrame, fields: Sequence[str] = RECORD_FIELDS, verbatim: bool = False
) -> DataFrame:
    """Decode each page into a `status` and either its `items` or, if invalid, its raw `body`.

    Items contain the given `fields` as strings; `verbatim` also preserves the original number
    formatting. There is no shuffle, so `pages` may be a stream; pages are not deduplicated.
    """
    parser = _parse_response_verbatim if verbatim else _parse_response
    response = col("response")
    return with_expensive_column(pages, "response", parser(col("body"), fields)).select(
        *REQUEST_COLUMNS,
        when(response.isNull(), "broken")
        .when(response["items"].isNull(), "api_error")
        .when(to_json(response["incomplete_results"]) == "true", "incomplete")
        .otherwise("complete")
        .alias("status"),
        response["items"].alias("items"),
        when(response["items"].isNull(), col("body")).alias("body"),
    )


def is_valid_page() -> Column:
    """Return whether a decoded page has an items array, even an empty one."""
    return col("items").isNotNull()


def explode_raw_items(decoded_df: DataFrame) -> DataFrame:
    """Explode valid pages into one row per item, with its position `item_no` and raw `record`."""
    items_df = decoded_df.select(
        *REQUEST_COLUMNS, posexplode("items").alias("item_no", "record")
    )
    return items_df.withColumn("item_no", (col("item_no") + 1).cast("bigint"))


def explode_typed_items(decoded_df: DataFrame) -> DataFrame:
    """Explode valid pages into one typed row per item, with null for missing or invalid fields."""
    return with_typed_fields(explode_raw_items(decoded_df)).select(
        "page_id", "item_no", "lang", "fetched_at", *RECORD_FIELDS
    )


def extract_page_sightings(decoded_df: DataFrame) -> DataFrame:
    """Convert valid items to sightings, with fetch time, page and position as the sort key."""
    valid_df = with_typed_fields(explode_raw_items(decoded_df)).filter(
        col("fault").isNull()
    )
    return as_sightings(valid_df, "fetched_at", ["page_id", "item_no"])


def get_rejected_pages(decoded_df: DataFrame) -> DataFrame:
    """Return API error pages and malformed pages with their raw text and `item_no` set to 0."""
    return decoded_df.filter(~is_valid_page()).select(
        *REQUEST_COLUMNS,
        lit(0).cast("bigint").alias("item_no"),
        col("status").alias("reason"),
        col("body").alias("text"),
    )


def get_rejected_items(decoded_df: DataFrame) -> DataFrame:
    """Return the items that fail validation, with their raw fields as JSON."""
    invalid_df = with_typed_fields(explode_raw_items(decoded_df)).filter(
        col("fault").isNotNull()
    )
    return invalid_df.select(
        *REQUEST_COLUMNS,
        "item_no",
        col("fault").alias("reason"),
        to_json("record").alias("text"),
    )


def page_entries(pages: DataFrame) -> DataFrame:
    """Convert pages to the decoded feed schema so that the same streaming jobs can process them.

    Emits one entry per item, empty page or invalid page, each with its `poller_id`. The page id and
    fetch time map to `line_id` and `received_at`. For an invalid item, `line` contains its raw
    fields as JSON.
    """
    decoded_df = decode_pages(pages)
    items_df = decoded_df.select(
        *REQUEST_COLUMNS,
        "body",
        when(~is_valid_page(), col("status")).alias("failure"),
        posexplode_outer("items").alias("position", "record"),
    )
    reason = when(col("position").isNull(), col("failure")).otherwise(col("fault"))
    entry = struct(
        "poller_id",
        col("page_id").alias("line_id"),
        col("fetched_at").alias("received_at"),
        "lang",
        lit(0).alias("array_no"),
        coalesce(col("position") + 1, lit(0)).cast("bigint").alias("record_no"),
        *RECORD_FIELDS,
        reason.alias("reason"),
        when(reason.isNotNull(), coalesce("body", to_json("record"))).alias("line"),
    )
    return with_expensive_column(with_typed_fields(items_df), "entry", entry).select(
        "entry.*"
    )
