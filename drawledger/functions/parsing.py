"""Strict parsers for numeric strings. Invalid input returns null instead of raising an error."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from drawledger.schemas import MONEY

ColumnOrName = Column | str

WHOLE_NUMBER_PATTERN = "[0-9]{1,9}"
MONEY_PATTERN = WHOLE_NUMBER_PATTERN + r"(?:\.[0-9]{1,2})?"
AMOUNT_LIMIT = 10**9


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check for a full regex match; unlike a ``$`` anchor, this rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def is_non_empty(text: ColumnOrName) -> Column:
    """Check whether the string is neither null nor empty."""
    return as_column(text).isNotNull() & (as_column(text) != "")


def is_whole_number(text: ColumnOrName) -> Column:
    """Check whether the string consists of one to nine ASCII digits; null input returns null."""
    return matches(text, WHOLE_NUMBER_PATTERN)


def whole_number(text: ColumnOrName) -> Column:
    """Parse a whole number string as a bigint."""
    return when(is_whole_number(text), as_column(text).try_cast("bigint"))


def money(text: ColumnOrName) -> Column:
    """Parse a non-negative monetary amount with at most two decimal places."""
    return when(matches(text, MONEY_PATTERN), as_column(text).try_cast(MONEY))


def is_valid_amount(amount: ColumnOrName) -> Column:
    """Check whether an amount is non-negative and below a billion yuan; null input returns null."""
    return (as_column(amount) >= 0) & (as_column(amount) < AMOUNT_LIMIT)


def truncate_to_yuan(amount: ColumnOrName) -> Column:
    """Truncate a valid amount to whole yuan."""
    return when(is_valid_amount(amount), as_column(amount).try_cast("bigint"))


def recode(
    code: ColumnOrName, mapping: Mapping[str, str], default: Column | None = None
) -> Column:
    """Translate codes using a small static mapping; unmapped codes become ``default`` or null."""
    cases = [when(as_column(code) == old, new) for old, new in mapping.items()]
    return coalesce(*cases, lit(default))
