"""Argument types shared by all jobs, whether called from Python or the command line."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from drawledger.functions.parsing import ColumnOrName, as_column, whole_number
from drawledger.functions.times import readable_time

Selection = str | Iterable[str | date] | None
"""Values to process: a list, a comma-separated string, or ``None`` for all values in the data."""


def normalize_selection(selection: Selection) -> list[str] | None:
    """Return the distinct values of a selection as strings, preserving order."""
    if selection is None:
        return None
    if isinstance(selection, str):
        selection = [value.strip() for value in selection.split(",") if value.strip()]
    return list(dict.fromkeys(str(value) for value in selection))


def selection_filter(column: ColumnOrName, selection: Selection) -> Column:
    """Build a predicate for the selected values that supports partition pruning."""
    values = normalize_selection(selection)
    return lit(True) if values is None else as_column(column).isin(values)


def resolve_run_date(run_date: str | date | None) -> str:
    """Return the run date as ``yyyy-MM-dd``, defaulting to today."""
    return (date.fromisoformat(str(run_date)) if run_date else date.today()).isoformat()


def issue_range_filter(
    column: str, first: str | None, last: str | None, numeric: bool
) -> Column:
    """Build a predicate for an inclusive issue range, using numeric or string comparison.

    Results differ for malformed issues: as a string, '20195' is between '2019001' and '2020999'.
    """
    issue, cast_bound = (whole_number(column), int) if numeric else (col(column), str)
    lower_filter = lit(True) if first is None else issue >= cast_bound(first)
    upper_filter = lit(True) if last is None else issue <= cast_bound(last)
    return lower_filter & upper_filter


@dataclass(frozen=True)
class DateRange:
    """Half-open date range ``[start, end)``. A range with no start also includes null dates.

    This puts every row, even one with an unparseable timestamp, in exactly one of several
    adjacent ranges.
    """

    start: str | None = None
    end: str | None = None

    @classmethod
    def of(cls, start: str | date | None, end: str | date | None) -> DateRange:
        """Validate the bounds and create a range."""
        return cls(
            *(resolve_run_date(bound) if bound else None for bound in (start, end))
        )

    def __contains__(self, day: str | None) -> bool:
        return (self.start or "") <= (day or "") and (
            self.end is None or (day or "") < self.end
        )

    def holds(self, time_col: str) -> Column:
        """Build a predicate on a string timestamp column. A start enables row group skipping."""
        if self.start is None and self.end is None:
            return lit(True)
        bounds = self.start or "0", self.end or "9"
        dash_filter, slash_filter = (
            (col(time_col) >= lower) & (col(time_col) < upper)
            for lower, upper in (bounds, [bound.replace("-", "/") for bound in bounds])
        )
        is_slash_format = col(time_col).contains("/")
        in_range = (dash_filter & ~is_slash_format) | (slash_filter & is_slash_format)
        is_unparseable = readable_time(time_col).isNull()
        return (
            in_range | is_unparseable
            if self.start is None
            else in_range & ~is_unparseable
        )
