"""Decode bets from raw tickets and extract bets from decoded tickets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    forall,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    split,
    transform,
    try_element_at,
    when,
    zip_with,
)

from drawledger.functions import bet_maps
from drawledger.functions.bets import (
    bet_cost,
    split_bet_text,
    decodes,
    line_count,
    extract_bet_fields,
    price_bet,
    parse_bet,
)
from drawledger.functions.boards import filled_boards, product_to_game_code
from drawledger.games import BEIJING, BEIJING_LIVE_STATUSES, PROVINCIAL_LIVE_STATUSES
from drawledger.operators.dimensions import (
    join_dimension,
    deduplicate_plays,
    with_plays,
)
from drawledger.operators.projection import with_computed
from drawledger.operators.screening import first_failure
from drawledger.schemas import BET_MAP_COLUMNS, DECODED_TICKETS, SLOT_COLUMNS

# Defaults for decoded ticket columns that a feed does not provide.
DECODED_DEFAULTS = {
    "game_id": 0,
    "station_order": 0,
    "cancel_time": "",
    "cancel_flag": "0",
    "print_flag": "0",
    "operator_id": "",
    "shop_serial": "",
    "issue_serial": "",
    "draw_time": "",
}


def _parse_bet_fields(fields: Column | dict[str, Column]) -> Column:
    play = try_element_at("plays", fields["bettype"])
    return parse_bet(play, fields["multiple"], fields["numbers"])


def _with_bets(tickets: DataFrame, plays: DataFrame, parsed_bets: Column) -> DataFrame:
    """Parse the bets once. Pricing runs only for rows whose ``bets`` are used downstream."""
    parsed_df = with_computed(with_plays(tickets, plays), written=parsed_bets).drop(
        "plays"
    )
    line_counts = transform("written", line_count)
    return parsed_df.withColumn("bets", zip_with("written", line_counts, price_bet))


def _with_decoded_values(bets: DataFrame, plays: DataFrame) -> DataFrame:
    joined_df = join_dimension(
        bets, deduplicate_plays(plays), ["game_code", "bettype"], "left"
    )
    parsed_bet = parse_bet(col("play"), col("multiple"), col("numbers"))
    bet = col("written")
    num_lines = col("total_num")
    values = {
        "pick": bet["play"]["pick"],
        "cp_pk": bet["play"]["cp_pk"],
        "times": bet["times"].cast("int"),
        "total_cost": bet_cost(bet["times"], num_lines),
    }
    return (
        with_computed(joined_df, written=parsed_bet)
        .withColumn("total_num", when(decodes(bet), line_count(bet)))
        .withColumns(
            {name: when(num_lines.isNotNull(), value) for name, value in values.items()}
        )
        .drop("play", "written")
    )


def has_bets() -> Column:
    """Return whether a ticket has at least one bet after decoding."""
    return size("written") > 0


def all_bets_decode() -> Column:
    """Return whether every bet on a ticket decodes; ``bets`` is valid only if so."""
    return forall("written", decodes)


def decode_boards(
    tickets: DataFrame, plays: DataFrame, slot_columns: Sequence[str] = SLOT_COLUMNS
) -> DataFrame:
    """Decode each ticket's filled slots into ``written`` and ``bets``. Requires ``game_code``."""
    return _with_bets(
        tickets, plays, transform(filled_boards(slot_columns), _parse_bet_fields)
    )


def decode_bet_text(tickets: DataFrame, plays: DataFrame, text: Column) -> DataFrame:
    """Decode each ticket's bet text into ``written`` and ``bets``. Requires ``game_code``."""
    bet_parts = transform(split_bet_text(text), lambda segment: split(segment, ":"))
    parsed_bets = transform(
        bet_parts, lambda parts: _parse_bet_fields(extract_bet_fields(parts))
    )
    return _with_bets(tickets, plays, parsed_bets)


def finalize_bets(validated_df: DataFrame) -> DataFrame:
    """Set ``bets`` to null for rejected tickets and drop the intermediate ``written`` column."""
    return validated_df.withColumn("bets", when(isnull("reason"), col("bets"))).drop(
        "written"
    )


def explode_boards(tickets: DataFrame, plays: DataFrame, *keep: str) -> DataFrame:
    """Explode terminal tickets into one row per filled slot.

    Each row has the ``keep`` columns, ``game_code``, ``bet_index``, ``slot`` and the slot's four
    raw fields. ``pick``, ``cp_pk``, ``times``, ``total_num`` and ``total_cost`` are populated only
    if the bet decodes.
    """
    game = product_to_game_code().alias("game_code")
    boards = tickets.select(
        *keep, game, posexplode(filled_boards()).alias("bet_index", "board")
    )
    return _with_decoded_values(
        boards.select(*keep, "game_code", "bet_index", "board.*"), plays
    )


def explode_bet_text(
    tickets: DataFrame, plays: DataFrame, text_column: str, *keep: str
) -> DataFrame:
    """Explode bet text into one row per ``piece``, decoded as in :func:`explode_boards`."""
    segments = posexplode(split_bet_text(text_column)).alias("bet_index", "piece")
    bets = (
        tickets.select(*keep, "game_code", segments)
        .withColumn("parts", split("piece", ":"))
        .withColumns(extract_bet_fields(col("parts")))
    )
    return _with_decoded_values(bets.drop("parts"), plays)


def as_decoded_tickets(
    tickets: DataFrame, keep: Sequence[str] = (), **overrides: Column
) -> DataFrame:
    """Convert rows with ``game_code`` and ``bets`` to the decoded ticket schema, plus ``keep``."""
    defaults = {name: lit(value) for name, value in DECODED_DEFAULTS.items()}
    populated_df = tickets.withColumns(
        {**defaults, **bet_maps.bets_to_maps("bets"), **overrides}
    )
    cast_exprs = (
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in DECODED_TICKETS
    )
    return populated_df.selectExpr(*cast_exprs, *keep)


def with_bet_totals(tickets: DataFrame) -> DataFrame:
    """Add ``bet_count``, ``bet_numbers``, ``play_types`` and ``bet_cost`` from valid bet maps."""
    return tickets.withColumns(
        {
            "bet_count": bet_maps.bet_count(),
            "bet_numbers": bet_maps.join_map_values("bet_number_map"),
            "play_types": bet_maps.join_map_values("play_type_map"),
            "bet_cost": bet_maps.map_cost(),
        }
    )


def validate_bet_maps(tickets: DataFrame) -> DataFrame:
    """Add ``bets`` to decoded tickets, and a rejection ``reason`` if their bet maps are invalid.

    Every map must have the keys '0' to 'n-1' and no null values, and the multiple, line count and
    cost maps must hold whole numbers. The reasons are 'no_bets', 'bad_keys' and 'bad_value'.
    """
    is_complete = bet_maps.bets_are_complete("bets")
    sizes_match = bet_maps.maps_have_equal_size()
    reject_reason = first_failure(
        {
            "no_bets": bet_maps.bet_count() > 0,
            "bad_keys": sizes_match & bet_maps.maps_have_all_keys(),
            "bad_value": is_complete,
        }
    )
    parsed_df = with_computed(tickets, bets=bet_maps.maps_to_bets())
    return parsed_df.withColumn(
        "reason", when(sizes_match & is_complete, None).otherwise(reject_reason)
    )


def finalize_bet_maps(validated_df: DataFrame) -> DataFrame:
    """Set the bet maps to null for accepted tickets, retaining them only for rejects."""
    is_rejected = isnotnull("reason")
    return validated_df.withColumns(
        {name: when(is_rejected, col(name)) for name in BET_MAP_COLUMNS}
    )


def is_live() -> Column:
    """Return whether a decoded ticket counts as sold under its province's rules."""
    status = col("status")
    is_provincial_live = (col("province") != BEIJING) & status.isin(
        *PROVINCIAL_LIVE_STATUSES
    )
    return status.isin(*BEIJING_LIVE_STATUSES) | is_provincial_live
