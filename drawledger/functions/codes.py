"""Beijing station and machine codes.

Station codes were extended from six to eight digits by prefixing the province code. A legacy
machine code is the station code plus '01'; a current machine code equals the station code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, left, length, lit, when

from drawledger.functions.parsing import ColumnOrName, as_column, matches
from drawledger.games import BEIJING

MACHINE_SUFFIX = "01"
OLD_CODE_LENGTH = 6


def station_to_machine_code(station: ColumnOrName) -> Column:
    """Convert a station code to its legacy machine code."""
    return concat(station, lit(MACHINE_SUFFIX))


def machine_to_station_code(machine: ColumnOrName) -> Column:
    """Extract the station code from a legacy machine code."""
    return left(machine, length(machine) - len(MACHINE_SUFFIX))


def current_station_code(station: ColumnOrName) -> Column:
    """Add the province prefix to six-character codes, leaving other codes unchanged."""
    station = as_column(station)
    is_legacy = length(station) == OLD_CODE_LENGTH
    return when(is_legacy, concat(lit(BEIJING), station)).otherwise(station)


def normalize_machine_code(machine: ColumnOrName, repeatable: bool) -> Column:
    """Normalize a machine code of six or eight digits plus the suffix to eight digits.

    A code like '11120001' is ambiguous: legacy station 111200 with the suffix, or a current code
    that happens to end in 01. Treating it as legacy is correct only for data that predates the
    change. With ``repeatable`` it is treated as current, which makes the migration idempotent.
    """
    machine = as_column(machine)
    short_pattern = f"(?!{BEIJING})[0-9]{{6}}" if repeatable else "[0-9]{6}"
    long_pattern = f"{BEIJING}[0-9]{{6}}" if repeatable else "[0-9]{8}"
    has_suffix = matches(machine, f"(?:{short_pattern}|{long_pattern}){MACHINE_SUFFIX}")
    return when(
        has_suffix, current_station_code(machine_to_station_code(machine))
    ).otherwise(machine)
