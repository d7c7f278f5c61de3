"""Column expressions for tokenizing descriptions and parsing repository names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_remove,
    arrays_zip,
    concat_ws,
    format_string,
    greatest,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    size,
    split,
    substring_index,
    transform,
)

# Everything except ASCII letters and spaces is removed from a description before tokenizing.
NON_WORD_CHARACTERS = "[^a-zA-Z ]"

# Common words excluded from keywords.
STOP_WORDS = (
    "a",
    "an",
    "and",
    "for",
    "in",
    "is",
    "of",
    "on",
    "the",
    "this",
    "to",
    "with",
)


def _remove_non_word_characters(description: Column | str) -> Column:
    return regexp_replace(description, NON_WORD_CHARACTERS, "")


def _split(text: Column) -> Column:
    return array_remove(split(text, " "), "")


def words(description: Column | str = "description") -> Column:
    """Tokenize a description, preserving order and case: 'real-time C++ 3.9' gives realtime, C."""
    return _split(_remove_non_word_characters(description))


def extract_distinct_words(description: Column | str = "description") -> Column:
    """Return the distinct words in a description."""
    return array_distinct(words(description))


def keywords(description: Column | str = "description") -> Column:
    """Return the distinct lowercased words in a description, excluding stop words."""
    return array_except(
        _split(lower(_remove_non_word_characters(description))), lit(list(STOP_WORDS))
    )


def has_words(description: Column | str = "description") -> Column:
    """Return whether a description contains at least one word."""
    return regexp_like(description, lit("[a-zA-Z]"))


def build_neighbour_pairs(items: Column, offset: Column | int = 1) -> Column:
    """Pair each array element (`left`) with the element `offset` positions later (`right`)."""
    num_pairs = greatest(size(items) - offset, lit(0))
    return arrays_zip(
        F.slice(items, 1, num_pairs).alias("left"),
        F.slice(items, 1 + offset, num_pairs).alias("right"),
    )


def owner_of(full_name: Column | str = "full_name") -> Column:
    """Extract the repository owner: the text before the first slash, or the whole name if none."""
    return substring_index(full_name, "/", 1)


def format_word_list(entries: Column | str) -> Column:
    """Format an array of (word, n) as '(word,n),(word,n)', or as an empty string if it is null."""
    pairs = transform(
        entries, lambda entry: format_string("(%s,%s)", entry.word, entry.n)
    )
    return concat_ws(",", pairs)
