"""Parsing of web dashboard payloads: five parallel arrays with one element per language."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, get, struct, try_variant_get

from pushtide.sources.documents import parse_document, with_expensive_column

# Dashboard payload arrays in serialization order: metric -> (JSON key, element type).
PAYLOAD_ARRAYS = {
    "lang": ("LanguageName", "string"),
    "repos": ("countrepository", "bigint"),
    "pushed": ("countoneminutepush", "bigint"),
    "avg_stars": ("AverageStar", "double"),
    "top_words": ("Toptenwords", "array<array<string>>"),
}


def decode_posts(posts_df: DataFrame, *metrics: str) -> DataFrame:
    """Add an `arrays` struct of the payload's languages and `metrics`, null on a type mismatch."""
    array_specs = {metric: PAYLOAD_ARRAYS[metric] for metric in ("lang", *metrics)}
    schema = (
        "struct<" + ",".join(f"{key}:variant" for key, _ in array_specs.values()) + ">"
    )
    array_cols = [
        try_variant_get(col("document")[key], "$", f"array<{element_type}>").alias(
            metric
        )
        for metric, (key, element_type) in array_specs.items()
    ]
    decoded_df = with_expensive_column(
        posts_df, "document", parse_document("payload", schema)
    )
    return decoded_df.select(*posts_df.columns, struct(*array_cols).alias("arrays"))


def is_valid_post() -> Column:
    """Return whether a decoded post is a JSON object with an array of languages."""
    return col("arrays.lang").isNotNull()


def get_posted_metric(metric: str, lang: Column) -> Column:
    """Return a decoded post's metric at the first index of `lang`, or null if either is missing."""
    lang_index = array_position("arrays.lang", lang) - 1
    return get(col("arrays")[metric], lang_index.cast("int"))
