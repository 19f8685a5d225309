"""Aggregation and division helpers that follow the warehouse's null-handling rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    factorial,
    lit,
    shiftright,
    try_divide,
)

from drawledger.functions.parsing import ColumnOrName, as_column
from drawledger.schemas import MONEY_TOTAL


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Return the exact integer quotient as a bigint, truncated toward zero."""
    return call_function("div", as_column(dividend), lit(divisor))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum integers, returning 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def sum_money(value: ColumnOrName) -> Column:
    """Sum monetary amounts to two decimal places, returning 0 for empty or all-null input."""
    return sum_or_zero(value).cast(MONEY_TOTAL)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def combinations(n: Column, k: Column) -> Column:
    """Return the binomial coefficient ``n`` choose ``k``, or null unless ``0 <= k <= n <= 20``."""
    return integer_divide(integer_divide(factorial(n), factorial(k)), factorial(n - k))


def bitmap_word_index(number: ColumnOrName) -> Column:
    """Return the index of the 64-bit bitmap word that contains the number.

    Grouping by word index and aggregating the masks with bitwise OR gives an exact distinct
    count, with up to 64 consecutive numbers per row.
    """
    return shiftright(number, 6)


def bitmap_bit_mask(number: ColumnOrName) -> Column:
    """Return the bit mask for the number within its bitmap word."""
    bit_position = as_column(number).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_position)
