"""Extract, serialize and parse the five board slots of a Beijing terminal ticket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    nullif,
    regexp_extract_all,
)

from drawledger.functions.parsing import ColumnOrName, as_column, recode
from drawledger.games import BOARD_SLOTS, TERMINAL_GAMES
from drawledger.schemas import SLOT_COLUMNS

# Sentinel that terminals write for a missing value.
NULL_TEXT = "null"

# Maps each board field to its label in the serialized format.
BOARD_LABELS = {
    "bettype": "bettyp",
    "multiple": "multiple",
    "system_flag": "system",
    "numbers": "board",
}


def product_to_game_code(product: ColumnOrName = "traprod") -> Column:
    """Map a terminal product to its national game code, or null if the product is unknown."""
    return recode(product, {game.product: game.code for game in TERMINAL_GAMES})


def is_filled(bet_type: ColumnOrName) -> Column:
    """Check whether a slot contains a bet."""
    return as_column(bet_type).isNotNull() & ~as_column(bet_type).isin("", NULL_TEXT)


def filled_slot_count(slot_columns: Sequence[str] = SLOT_COLUMNS) -> Column:
    """Count the slots on a ticket that contain a bet."""
    return sum(
        is_filled(slot_columns[0].format(slot)).cast("int") for slot in BOARD_SLOTS
    )


def filled_boards(slot_columns: Sequence[str] = SLOT_COLUMNS) -> Column:
    """Return the filled slots in order, as structs of ``slot`` and the four board fields."""
    fields = ", ".join(
        f"{column} AS {field}" for column, field in zip(slot_columns, BOARD_LABELS)
    )
    boards = (
        expr(f"struct({slot} AS slot, {fields.format(slot)})") for slot in BOARD_SLOTS
    )
    return F.filter(array(*boards), lambda board: is_filled(board["bettype"]))


def format_board(board: Column) -> Column:
    """Serialize a board as ``bettyp:A;multiple:B;system:C;board:D``, the bet decoders' format."""
    return concat_ws(
        ";",
        *(
            concat(lit(f"{label}:"), coalesce(board[field], lit(NULL_TEXT)))
            for field, label in BOARD_LABELS.items()
        ),
    )


def board_fields(text: ColumnOrName) -> list[Column]:
    """Parse the four fields of a serialized board, using the first value of a duplicate label."""
    fields = []
    for field, label in BOARD_LABELS.items():
        values = regexp_extract_all(text, lit(rf"(?:\A|;){label}:([^;]*)"))
        fields.append(nullif(get(values, 0), lit(NULL_TEXT)).alias(field))
    return fields
