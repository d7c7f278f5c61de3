"""Parsing and validation of feed lines such as `{"Go": [record, ...]}`.

A line is valid if it is a JSON object that maps unique language keys to arrays of objects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    exists,
    isnull,
    lit,
    map_keys,
    map_values,
    posexplode_outer,
    size,
    struct,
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

ENTRY_KEY = ["line_id", "array_no", "record_no"]

RECORDS_SCHEMA = (
    "line_id bigint, lang string, record_no bigint, received_at timestamp, full_name string, "
    "pushed_at timestamp, stargazers_count bigint, description string"
)
QUARANTINE_SCHEMA = (
    "line_id bigint, lang string, record_no bigint, reason string, received_at timestamp, "
    "line string"
)


def parse_envelope(
    line: Column | str = "line", fields: Sequence[str] = RECORD_FIELDS
) -> Column:
    """Parse a line into a map of language to records in source order, or null if it is invalid."""

    def has_nulls(records: Column) -> Column:
        return records.isNull() | exists(records, isnull)

    def null_if_invalid(envelope: Column) -> Column:
        has_unique_keys = size(array_distinct(map_keys(envelope))) == size(envelope)
        return when(
            has_unique_keys & ~exists(map_values(envelope), has_nulls), envelope
        )

    return evaluate_once(
        parse_document(line, f"map<string,array<{record_schema(fields)}>>"),
        null_if_invalid,
    )


def decode_lines(lines: DataFrame) -> DataFrame:
    """Decode feed lines into one *entry* per record, empty array or malformed line.

    `record_no` is 0 for entries without a record. Rejected entries have a `reason` and retain the
    raw `line`. There is no shuffle, so `lines` may be a stream; lines are not deduplicated.
    """
    arrays_df = with_expensive_column(lines, "envelope", parse_envelope()).select(
        *lines.columns,
        col("envelope").isNull().alias("bad_line"),
        posexplode_outer("envelope").alias("array_no", "lang", "records"),
    )
    records_df = with_typed_fields(
        arrays_df.select("*", posexplode_outer("records").alias("position", "record"))
    )
    reason = when(col("bad_line"), "bad_line").when(
        col("record").isNotNull(), col("fault")
    )
    entry = struct(
        "line_id",
        "received_at",
        "lang",
        "array_no",
        coalesce(col("position") + 1, lit(0)).cast("bigint").alias("record_no"),
        *RECORD_FIELDS,
        reason.alias("reason"),
        when(reason.isNotNull(), col("line")).alias("line"),
    )
    return with_expensive_column(records_df, "entry", entry).select("entry.*")


def is_valid_record() -> Column:
    """Return whether an entry is a record that passed validation."""
    return col("reason").isNull() & (col("record_no") > 0)


def is_first_in_line() -> Column:
    """Return whether an entry is the first of its line. Every line has exactly one such entry."""
    return (coalesce("array_no", lit(0)) == 0) & (col("record_no") <= 1)


def get_valid_records(entries_df: DataFrame) -> DataFrame:
    """Return the valid records, each with the language key of its parent array."""
    return entries_df.filter(is_valid_record()).select(
        "line_id", "lang", "record_no", "received_at", *RECORD_FIELDS
    )


def get_rejected_entries(entries_df: DataFrame) -> DataFrame:
    """Return malformed lines and invalid records with their rejection reason and raw line."""
    return entries_df.filter(col("reason").isNotNull()).select(
        "line_id",
        coalesce("lang", lit("")).alias("lang"),
        "record_no",
        "reason",
        "received_at",
        "line",
    )


def extract_feed_sightings(entries_df: DataFrame) -> DataFrame:
    """Convert valid records to sightings, with arrival time, line and position as the sort key."""
    return as_sightings(entries_df.filter(is_valid_record()), "received_at", ENTRY_KEY)
