"""Source-specific rules for the Fujian feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, ltrim, replace, when

from drawledger.functions.bets import BET_SEPARATOR, ZONE_SEPARATOR
from drawledger.functions.parsing import is_true, whole_number

# Rows with this game, terminal menu entry and bet type use the bet separator between zones.
GARBLED_GAME = "90016"
GARBLED_MENU_ENTRY = "6"
GARBLED_BET_TYPE = "20"

SLOW_CANCEL_SECONDS = 600


def is_garbled() -> Column:
    """Check whether a row comes from the terminal menu entry that writes ``^`` between zones."""
    return is_true(
        (col("game_code") == GARBLED_GAME)
        & (col("play_serial_number") == GARBLED_MENU_ENTRY)
        & ltrim("bet_number").startswith(GARBLED_BET_TYPE)
    )


def repair_bet_text() -> Column:
    """Return the bet text, correcting the zone separators in garbled rows."""
    repaired = replace("bet_number", lit(BET_SEPARATOR), lit(ZONE_SEPARATOR))
    return when(is_garbled(), repaired).otherwise(col("bet_number"))


def is_cancellation() -> Column:
    """Check whether ``cancel_flag`` is nonzero; return null if it isn't a whole number."""
    return whole_number("cancel_flag") != 0
