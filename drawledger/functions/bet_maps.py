"""Convert a ticket's bets between an ordered array and five string maps keyed by position.

Jobs operate on the array. The decoded ticket table stores the maps.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    array_size,
    forall,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from drawledger.functions.bets import BET_SEPARATOR
from drawledger.functions.parsing import ColumnOrName, as_column, whole_number
from drawledger.schemas import BET_MAP_COLUMNS

TEXT_FIELDS = ("play_type", "bet_number")
NUMBER_FIELDS = ("times", "total_num", "bet_cost")
FIELD_TO_MAP_COLUMN = dict(
    zip(TEXT_FIELDS + NUMBER_FIELDS, BET_MAP_COLUMNS, strict=True)
)


def position_keys(count: Column) -> Column:
    """Return the string keys '0' to 'count-1', or null unless ``count`` is positive."""
    return when(count > 0, sequence(lit(0), count - 1).cast("array<string>"))


def bets_to_maps(bets: ColumnOrName) -> dict[str, Column]:
    """Convert a non-empty array of bets to the five map columns, keyed by column name.

    Building the keys with a lambda excludes the maps from whole-stage code generation, which
    would put all five in one very long method that the JVM runs several times slower.
    """
    bets = as_column(bets)
    keys = when(size(bets) > 0, transform(bets, lambda _, index: index.cast("string")))
    return {
        name: map_from_arrays(keys, bets[field].cast("array<string>"))
        for field, name in FIELD_TO_MAP_COLUMN.items()
    }


def maps_to_bets() -> Column:
    """Convert a row's maps to an array of bets; missing or unparseable values become null."""

    def build_bet(key: Column) -> Column:
        values = {
            field: try_element_at(name, key)
            for field, name in FIELD_TO_MAP_COLUMN.items()
        }
        return struct(
            *(values[field].alias(field) for field in TEXT_FIELDS),
            *(
                whole_number(values[field]).cast("int").alias(field)
                for field in NUMBER_FIELDS
            ),
        )

    return transform(position_keys(bet_count()), build_bet)


def bet_count() -> Column:
    """Return the number of entries in ``play_type_map``, or null if the map is null."""
    return array_size(map_keys("play_type_map"))


def maps_have_equal_size() -> Column:
    """Check whether the other four maps are the same size as ``play_type_map``."""
    return functools.reduce(
        operator.and_, (size(name) == bet_count() for name in BET_MAP_COLUMNS[1:])
    )


def maps_have_all_keys() -> Column:
    """Check whether all five maps have a key for every position in ``play_type_map``."""
    return forall(
        position_keys(bet_count()),
        lambda key: functools.reduce(
            operator.and_,
            (array_contains(map_keys(name), key) for name in BET_MAP_COLUMNS),
        ),
    )


def bets_are_complete(bets: ColumnOrName) -> Column:
    """Check whether the bets returned by :func:`maps_to_bets` have no null fields."""
    return forall(
        bets,
        lambda bet: functools.reduce(
            operator.and_, (bet[field].isNotNull() for field in FIELD_TO_MAP_COLUMN)
        ),
    )


def join_map_values(map_column: str) -> Column:
    """Concatenate a map's values in position order, delimited by ``BET_SEPARATOR``."""
    keys = position_keys(size(map_column))
    values = transform(keys, lambda key: try_element_at(map_column, key))
    return array_join(values, BET_SEPARATOR)


def sum_array(values: Column) -> Column:
    """Sum an array of integers or integer strings."""
    zero = lit(0).cast("bigint")
    return aggregate(values, zero, lambda acc, value: acc + value.cast("bigint"))


def map_cost() -> Column:
    """Sum the bet costs of a row, assuming its maps are valid."""
    return sum_array(map_values("total_cost_map"))
