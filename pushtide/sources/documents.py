"""Strict JSON decoding that parses each document only once."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    lit,
    map_keys,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_misfit",
}

# Sentinel key appended after each document. It is random so that the input cannot spoof it.
_END_SENTINEL = uuid.uuid4().hex


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once no matter how often `func` references it."""
    return transform(array(expr), lambda x: func(x))[0]


def parse_document(text: Column | str, schema: str) -> Column:
    """Parse `text` as `schema`, returning null unless it is exactly one matching JSON value.

    On its own, `from_json` ignores trailing content and returns partial results on a schema
    mismatch. Wrapping the text forces the parser to consume all of it and report any mismatch.
    """
    wrapped_json = concat(
        lit('{"parts":{"document":'), text, lit(f',"{_END_SENTINEL}":null}}}}')
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        has_expected_keys = map_keys(parsed["parts"]) == lit(
            ["document", _END_SENTINEL]
        )
        return when(
            parsed["_misfit"].isNull() & has_expected_keys, parsed["parts"]["document"]
        )

    wrapper_schema = f"parts map<string,{schema}>, _misfit string"
    return evaluate_once(
        from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS), unwrap_if_valid
    )


def with_expensive_column(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column without re-evaluating it in downstream filters.

    The optimizer inlines a regular column's expression into every later filter on it, but does not
    inline the input of a generator.
    """
    return df.select("*", explode(array(expr)).alias(col_name))
