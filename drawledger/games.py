"""Codes and limits for the games and provinces supported by the warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple


class TerminalGame(NamedTuple):
    """A game sold at Beijing terminals: short name, terminal product code, national game code."""

    name: str
    product: str
    code: str


SLTO = TerminalGame("slto", "12", "10001")
PCK3 = TerminalGame("pck3", "9", "10002")
LOTO = TerminalGame("loto", "8", "10003")
KENO = TerminalGame("keno", "22", "K880")
TERMINAL_GAMES = (SLTO, PCK3, LOTO, KENO)

# Province codes.
BEIJING = "11"
FUJIAN = "35"
YUNNAN = "53"

# Statuses of decoded tickets that count as sold.
BEIJING_LIVE_STATUSES = ("0",)
PROVINCIAL_LIVE_STATUSES = ("0", "2")

STAKE_YUAN = 2
MAX_MULTIPLE = 999
MAX_DRAWS = 100
BOARD_SLOTS = (1, 2, 3, 4, 5)


def terminal_products(names: Sequence[str] | None = None) -> list[str]:
    """Return the product codes for the named games, or for all four if ``names`` is None."""
    products = {game.name: game.product for game in TERMINAL_GAMES}
    if names is None:
        return list(products.values())
    unknown = [name for name in names if name not in products]
    if unknown:
        raise ValueError(f"unknown games {unknown}; choose from {list(products)}")
    return [products[name] for name in names]
