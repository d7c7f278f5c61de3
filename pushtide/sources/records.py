"""Schema and validation for the repository record shared by search pages and feed lines.

Fields are decoded as strings first, so a malformed value invalidates only its own record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

# Repository fields used by the analytics queries.
RECORD_FIELDS = ("full_name", "pushed_at", "stargazers_count", "description")

_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_INTEGER_PATTERN = r"\A-?\d+\z"


def record_schema(fields: Sequence[str] = RECORD_FIELDS) -> str:
    """Return the DDL schema of a raw record, with every field as an unvalidated string."""
    return "struct<" + ",".join(f"{field}:string" for field in fields) + ">"


def parse_time(text: Column) -> Column:
    """Parse a YYYY-MM-DDTHH:MM:SSZ timestamp, returning null if it is invalid."""
    return when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp"))


def parse_integer(text: Column) -> Column:
    """Parse a plain decimal integer, returning null if it is invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def with_typed_fields(df: DataFrame) -> DataFrame:
    """Add typed columns from `record`, plus `fault` with the first validation error or null."""
    record = col("record")

    def has_parse_error(field: str) -> Column:
        return record[field].isNotNull() & col(field).isNull()

    typed_df = df.withColumns(
        {
            "full_name": record.full_name,
            "pushed_at": parse_time(record.pushed_at),
            "stargazers_count": parse_integer(record.stargazers_count),
            "description": record.description,
        }
    )
    return typed_df.withColumn(
        "fault",
        when(col("full_name").isNull(), "no_name")
        .when(has_parse_error("pushed_at"), "bad_time")
        .when(has_parse_error("stargazers_count"), "bad_stars"),
    )


def as_sightings(
    records_df: DataFrame, timestamp_col: str, id_cols: Sequence[str]
) -> DataFrame:
    """Convert typed records to the sightings schema so that the same analytics can run on them.

    `id_cols` form the composite `sighting_id` and break ties between equal timestamps.
    """
    return records_df.select(
        struct(*id_cols).alias("sighting_id"),
        col(timestamp_col).alias("seen_at"),
        "lang",
        *RECORD_FIELDS,
    )
