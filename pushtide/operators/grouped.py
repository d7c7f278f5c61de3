"""Group totals, and their return to the rows of a group of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, lit, pmod, xxhash64

from pushtide.functions.numbers import coalesce_zero

# The number of parts into which the rows of one group are spread.
NUM_SALT_BUCKETS = 1024


def union_all(*parts: DataFrame) -> DataFrame:
    """The rows of all parts, with null in the columns that a part lacks.

    Aggregating such a union lines up figures on a common key with one shuffle and no join.
    """
    return reduce(
        lambda rows, part: rows.unionByName(part, allowMissingColumns=True), parts
    )


def sum_by(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per key with the sum of every other column, 0 if it has only nulls."""
    sums = [
        coalesce_zero(F.sum(name)).alias(name)
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*sums)


def drop_null_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows in which none of the keys is null.

    A join adds this filter by itself, but may push it into only one of its sides. Applying it
    before rows are joined with their own summary keeps the sides alike, so that they share one scan
    and one shuffle.
    """
    for key in keys:
        rows = rows.filter(col(key).isNotNull())
    return rows


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread: str,
    **values: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add aggregates of its whole group to every row, as in `least=(F.min, "name")`.

    A window or a plain join would send a group to one task. Here its rows are salted by `spread`,
    a column that varies within a group, and only the aggregates of its parts meet. An aggregate
    must therefore be able to combine its own results, as sum, min and max can. Keys are not null.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(spread), lit(NUM_SALT_BUCKETS)))
    salted = drop_null_keys(salted, *keys, "_salt")
    parts = salted.groupBy(*keys, "_salt").agg(
        *(aggregate(column).alias(name) for name, (aggregate, column) in values.items())
    )
    wholes = parts.groupBy(*keys).agg(
        collect_list("_salt").alias("_salt"),
        *(aggregate(name).alias(name) for name, (aggregate, _) in values.items()),
    )
    wholes = wholes.withColumn("_salt", explode("_salt"))
    return salted.join(wholes.hint("merge"), [*keys, "_salt"]).drop("_salt")
