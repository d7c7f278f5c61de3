"""Null- and overflow-safe arithmetic, bitwise helpers and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    coalesce,
    col,
    format_number,
    lit,
    replace,
    try_divide,
)


def coalesce_zero(value: Column | str) -> Column:
    """Return `value`, replacing nulls with 0."""
    return coalesce(value, lit(0))


def widen_count(count: Column | str) -> Column:
    """Cast a count to a wide decimal so sums are exact and do not overflow on extreme input."""
    return (col(count) if isinstance(count, str) else count).cast("decimal(28,0)")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in double precision, returning 0 if `denominator` is 0 or either operand is null."""
    return coalesce_zero(
        try_divide(
            coalesce_zero(numerator).cast("double"),
            coalesce_zero(denominator).cast("double"),
        )
    )


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at `position` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), position.bitwiseAND(63).cast("int")
    )


def clear_bits(bits_col: str, mask_col: str) -> Column:
    """Clear the bits of `bits_col` that are set in `mask_col`, treating a null mask as 0."""
    return col(bits_col).bitwiseAND(bitwise_not(coalesce_zero(mask_col)))


def one_decimal(value: Column | str) -> Column:
    """Format a double to one decimal place, rounding its exact binary value half to even.

    For example, 0.25 gives 0.2 and 0.45 gives 0.5. Neither `round` nor `bround` produces both.
    """
    return replace(format_number(value, 1), lit(","))
