"""Helpers for finding a table's time range and generating its ticks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from pushtide.functions.clock import DAY, TICK_SECONDS, floor_time, tick_of


def first_period(df: DataFrame, time_col: str, period_seconds: int) -> Column:
    """Return the start of the period containing the earliest timestamp, as a scalar subquery."""
    return df.select(floor_time(F.min(time_col), period_seconds)).scalar()


def last_period(df: DataFrame, time_col: str, period_seconds: int) -> Column:
    """Return the start of the period containing the latest timestamp, as a scalar subquery."""
    return df.select(floor_time(F.max(time_col), period_seconds)).scalar()


def collect_last_period(df: DataFrame, time_col: str, period_seconds: int) -> Column:
    """Eagerly evaluate `last_period` to a literal, for reuse in the filters of several queries."""
    (start_seconds,) = df.select(
        unix_seconds(floor_time(F.max(time_col), period_seconds))
    ).first()
    return timestamp_seconds(lit(start_seconds))


def get_tick_span(df: DataFrame, time_col: str) -> DataFrame:
    """Return one row with the table's `first_tick` and `last_tick`, both null if it is empty."""
    return df.select(
        tick_of(F.min(time_col)).alias("first_tick"),
        tick_of(F.max(time_col)).alias("last_tick"),
    )


def generate_ticks(span_df: DataFrame) -> DataFrame:
    """Generate one row per `tick` in a span.

    Days are exploded first, so no array is longer than one day's ticks.
    """
    first = unix_seconds("first_tick")
    last = unix_seconds("last_tick")
    day = col("day")
    days_df = span_df.filter(first <= last).select(
        "last_tick", explode(sequence(first, last, lit(DAY))).alias("day")
    )
    tick_starts = sequence(
        day, least(day + DAY - TICK_SECONDS, last), lit(TICK_SECONDS)
    )
    return days_df.select(explode(tick_starts).alias("start")).select(
        timestamp_seconds("start").alias("tick")
    )
