"""Parsing, formatting and arithmetic for local sale timestamps.

Timestamps have no time zone. These helpers use plain arithmetic on ``timestamp_ntz``, because
``date_format`` and ``date_trunc`` convert through the session time zone and would shift a
timestamp that falls in a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, replace, substring, when

from drawledger.functions.parsing import ColumnOrName, as_column, matches

TIMESTAMP_PATTERN = (
    "(?:19|2[0-9])[0-9]{2}(?:-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}"
    " (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
CLOCK_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def readable_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (dashes or slashes, years 1900 to 2999); null if invalid."""
    normalized = replace(as_column(text), lit("/"), lit("-"))
    return when(matches(text, TIMESTAMP_PATTERN), normalized.try_cast("timestamp_ntz"))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format; null if invalid."""
    return when(matches(text, ISO_DATE_PATTERN), as_column(text).try_cast("date"))


def local_timestamp_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from an ISO string."""
    return lit(text).cast("timestamp_ntz")


def format_date(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``, the format used by all date partitions."""
    return as_column(time).cast("date").cast("string")


def hour_text(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH``."""
    return substring(as_column(time).cast("string"), 1, len("yyyy-MM-dd HH"))


def format_month(time: ColumnOrName) -> Column:
    """Format a timestamp or date string as ``yyyy-MM``."""
    return substring(as_column(time).cast("string"), 1, len("yyyy-MM"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from ``start`` to ``end``, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("bigint")


def add_seconds(time: ColumnOrName, seconds: Column | int) -> Column:
    """Add the given number of seconds to a timestamp."""
    return as_column(time) + expr("INTERVAL '1' SECOND") * seconds


def period_start(time: ColumnOrName, period_seconds: int) -> Column:
    """Round a timestamp down to the start of its tumbling window of ``period_seconds``."""
    origin = expr(CLOCK_ORIGIN)
    elapsed = seconds_between(origin, time)
    return add_seconds(origin, elapsed - elapsed % period_seconds)
