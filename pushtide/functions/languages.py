"""Languages tracked on dashboards, and the fallback bucket for all others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# The default languages, in the order they appear in reports and charts.
TRACKED_LANGUAGES = ("Python", "Java", "Go")

OTHER_LANGUAGE = "other"


def bucket_language(
    languages: Sequence[str] = TRACKED_LANGUAGES, default: str = OTHER_LANGUAGE
) -> Column:
    """Return the `lang` column if it exactly matches one of `languages`, otherwise `default`."""
    return when(col("lang").isin(*languages), col("lang")).otherwise(default)


def get_metric_column_name(lang: str, metric: str) -> str:
    """Return the name of a language's metric column in a wide table, such as `python_pushed`."""
    return f"{lang.lower()}_{metric}"
