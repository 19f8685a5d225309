"""Derived fact table keys that require no dimension lookup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_part,
    dayofmonth,
    hour,
    lit,
    minute,
    month,
    nullif,
    substr,
    weekofyear,
    when,
    year,
)

from drawledger.functions.arithmetic import integer_divide
from drawledger.functions.parsing import ColumnOrName, as_column
from drawledger.functions.times import seconds_between

UNKNOWN_KEY = -1

# Inclusive lower bounds, in yuan, of price levels 1 to 6.
PRICE_LEVEL_LOWER_BOUNDS = (0, 10, 20, 50, 100, 1000)


def key_or_unknown(key: ColumnOrName) -> Column:
    """Replace a null key with the key of the dimension's unknown member."""
    return coalesce(key, lit(UNKNOWN_KEY))


def date_key(time: ColumnOrName) -> Column:
    """Return the date as a yyyyMMdd integer key."""
    return key_or_unknown(year(time) * 10000 + month(time) * 100 + dayofmonth(time))


def parse_date_key(key: ColumnOrName) -> Column:
    """Parse an eight-digit date key into a date, or null if it is invalid."""
    key = as_column(key)
    text = concat_ws(
        "-", integer_divide(key, 10000), integer_divide(key, 100) % 100, key % 100
    )
    return when(key.between(1000_00_00, 9999_99_99), text.try_cast("date"))


def time_key(time: ColumnOrName) -> Column:
    """Return the time of day as an HHmm integer key."""
    return key_or_unknown(hour(time) * 100 + minute(time))


def is_time_key(key: ColumnOrName) -> Column:
    """Check whether the key is a valid HHmm time of day."""
    return as_column(key).between(0, 23_59) & (as_column(key) % 100 < 60)


def week_key(time: ColumnOrName) -> Column:
    """Return the ISO week-year times 100 plus the ISO week, e.g. 202001 for 2019-12-30."""
    day = as_column(time).cast("date")
    week = date_part(lit("YEAROFWEEK"), day) * 100 + weekofyear(day)
    return key_or_unknown(week.cast("bigint"))


def price_level(amount: ColumnOrName) -> Column:
    """Return the price level of an amount, or ``UNKNOWN_KEY`` if it is null or negative."""
    amount = as_column(amount)
    level = sum(
        (amount >= lower_bound).cast("int") for lower_bound in PRICE_LEVEL_LOWER_BOUNDS
    )
    return key_or_unknown(when(amount >= 0, level))


def hours_to_close(sold_at: ColumnOrName, sale_end: ColumnOrName) -> Column:
    """Return whole hours from a sale to its draw's close, or ``UNKNOWN_KEY`` if sold after it."""
    hours = integer_divide(seconds_between(sold_at, sale_end), 3600).cast("int")
    return key_or_unknown(when(as_column(sold_at) <= as_column(sale_end), hours))


def extract_issue_number(issue_key: ColumnOrName) -> Column:
    """Strip the three-digit game prefix from an issue key; return null if the result is empty."""
    return nullif(substr(as_column(issue_key).cast("string"), lit(4)), lit(""))
