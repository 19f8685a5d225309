"""Game, draw and area labels used as join keys between the sales report and the fact table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    get,
    left,
    length,
    lit,
    split,
    substring_index,
    translate,
    when,
)

from drawledger.functions.parsing import ColumnOrName, as_column, recode

# Mappings from sales report values to their warehouse equivalents.
GAME_NAMES = {"快乐8(新)": "快乐8", "3D": "福彩3D"}
AREA_CODES = {"40": "50"}
RETIRED_GAME_NAME = "快乐8"

# Instant tickets: their ID in the report, and their code, name and play mode in the warehouse.
INSTANT_REPORT_ID = "01000"
INSTANT_GAME_CODE = "64"
INSTANT_GAME_NAME = "即开票"
INSTANT_KIND = "即开型-"
INSTANT_PLAY_MODE = "即开型-即开票"

# Draw labels have the format 第<number>期.
DRAW_PREFIX = "第"
DRAW_SUFFIX = "期"


def warehouse_game_name(report_name: ColumnOrName) -> Column:
    """Map a game name from the sales report to its warehouse name."""
    return recode(report_name, GAME_NAMES, as_column(report_name))


def draw_label(number: ColumnOrName) -> Column:
    """Format a draw number as a label, treating null as ''."""
    return concat_ws("", lit(DRAW_PREFIX), number, lit(DRAW_SUFFIX))


def area_label(code: ColumnOrName, name: ColumnOrName) -> Column:
    """Format a report area as ``code$name``, treating null parts as ''."""
    return concat_ws("", recode(code, AREA_CODES, as_column(code)), lit("$"), name)


def chinese_date_to_iso(chinese_date: ColumnOrName) -> Column:
    """Convert ``yyyy年MM月dd日`` to ``yyyy-MM-dd``."""
    return translate(chinese_date, "年月日", "--")


def game_and_draw(issue_name: Column) -> tuple[Column, Column]:
    """Split ``<game>第<issue>期`` into game and draw; a date alone means instant tickets."""
    parts = split(issue_name, DRAW_PREFIX)
    is_draw = issue_name.contains(DRAW_PREFIX)
    game = when(is_draw, get(parts, 0)).otherwise(INSTANT_GAME_NAME)
    draw = when(is_draw, concat(lit(DRAW_PREFIX), get(parts, 1)))
    return game, draw.otherwise(draw_label(translate(issue_name, "年月日", "")))


def play_family(play_mode: ColumnOrName) -> Column:
    """Extract the play from ``code$game-play``, dropping the two-character single/system suffix."""
    play = get(split(play_mode, "-"), 1)
    return left(play, length(play) - 2)


def rule_phrase(label: ColumnOrName) -> Column:
    """Extract the text after the last ``$`` in a play rule label, or '' if it has no ``$``."""
    label = as_column(label)
    phrase = when(label.contains("$"), substring_index(label, "$", -1))
    return phrase.when(label.isNotNull(), "")
