"""Bet parsing and pricing.

A bet consists of a bet type, a multiple and numbers. The numbers form one to three zones
delimited by ``$``. A line takes ``pick`` numbers from the first zone and one from each additional
zone, and costs one stake times the multiple. ``pick`` comes from the play dimension, so adding a
bet type requires a new dimension row but no code change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    octet_length,
    replace,
    size,
    split,
    struct,
    substring_index,
    trim,
    when,
)

from drawledger.functions.arithmetic import combinations
from drawledger.functions.parsing import ColumnOrName, matches, whole_number
from drawledger.games import MAX_MULTIPLE, STAKE_YUAN

ZONE_PATTERN = "[0-9]{1,2}(?: [0-9]{1,2}){0,19}"
NUMBERS_PATTERN = rf"{ZONE_PATTERN}(?:\${ZONE_PATTERN}){{0,2}}"
BET_SEPARATOR = "^"
ZONE_SEPARATOR = "$"


def is_well_formed(numbers: ColumnOrName) -> Column:
    """Check whether the string has one to three zones of 1 to 20 one- or two-digit numbers."""
    return matches(numbers, NUMBERS_PATTERN)


def split_zones(numbers: ColumnOrName) -> Column:
    """Split a bet's numbers into an array of zone strings."""
    return split(numbers, r"\$")


def zone_size(zone: Column) -> Column:
    """Count the numbers in a well-formed zone."""
    return octet_length(zone) - octet_length(replace(zone, lit(" "))) + 1


def count_extra_zone_combinations(numbers: Column) -> Column:
    """Multiply the sizes of all zones after the first, assuming well-formed input."""
    first_two_zones = substring_index(numbers, ZONE_SEPARATOR, 2)
    second_size = zone_size(substring_index(first_two_zones, ZONE_SEPARATOR, -1))
    third_size = zone_size(substring_index(numbers, ZONE_SEPARATOR, -1))
    combination_count = second_size * when(first_two_zones == numbers, 1).otherwise(
        third_size
    )
    return when(numbers.contains(ZONE_SEPARATOR), combination_count).otherwise(1)


def parse_bet(play: Column, multiple: Column, numbers: Column) -> Column:
    """Parse a bet's string fields into a struct; unparseable fields become null.

    ``play`` holds the ``cp_pk`` and ``pick`` of the bet type.
    """
    first_zone = substring_index(numbers, ZONE_SEPARATOR, 1)
    return struct(
        play.alias("play"),
        whole_number(multiple).alias("times"),
        numbers.alias("numbers"),
        when(is_well_formed(numbers), zone_size(first_zone)).alias("offered"),
    )


def decodes(bet: Column) -> Column:
    """Check whether a :func:`parse_bet` result has a play, a valid multiple and enough numbers."""
    multiple, pick = bet["times"], bet["play"]["pick"]
    return (
        (multiple >= 1)
        & (multiple <= MAX_MULTIPLE)
        & (pick >= 0)
        & (pick <= bet["offered"])
    )


def line_count(bet: Column) -> Column:
    """Count the lines in a valid bet."""
    return combinations(
        bet["offered"], bet["play"]["pick"]
    ) * count_extra_zone_combinations(bet["numbers"])


def bet_cost(multiple: Column, lines: Column) -> Column:
    """Compute the cost per draw for the given multiple and line count."""
    return multiple.cast("bigint") * lines * STAKE_YUAN


def price_bet(bet: Column, lines: Column) -> Column:
    """Return a struct of a valid bet's play key, numbers, multiple, line count and cost."""
    return struct(
        bet["play"]["cp_pk"].alias("play_type"),
        bet["numbers"].alias("bet_number"),
        bet["times"].cast("int").alias("times"),
        lines.alias("total_num"),
        bet_cost(bet["times"], lines).alias("bet_cost"),
    )


def split_bet_text(text: ColumnOrName) -> Column:
    """Split bet text into ``bettype:multiple:numbers`` entries, keeping empty ones."""
    return split(trim(text), r"\^")


def extract_bet_fields(parts: Column) -> dict[str, Column]:
    """Extract the fields of a bet split on colons; ``bettype`` requires exactly three parts."""
    return {
        "bettype": when(size(parts) == 3, get(parts, 0)),
        "multiple": get(parts, 1),
        "numbers": get(parts, 2),
    }
