"""Split rows into accepted and rejected sets, recording the first failed validation check."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from drawledger.functions.parsing import is_true


class RejectedTicketError(ValueError):
    """Raised when a ticket fails validation during a strict load."""


class ValidationResult(NamedTuple):
    """A load's accepted output, its rejects, and the validated rows that both derive from."""

    accepted: DataFrame
    rejected: DataFrame
    screened: DataFrame


def first_failure(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that is false or null, or null if all pass."""
    return coalesce(
        *(when(~is_true(condition), name) for name, condition in checks.items())
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason``."""
    return validated_df.filter(col("reason").isNull()).drop("reason")


def select_rejects(validated_df: DataFrame, raw_columns: Sequence[str]) -> DataFrame:
    """Return the raw columns and ``reason`` of rejected rows."""
    return validated_df.filter(col("reason").isNotNull()).select(*raw_columns, "reason")


def raise_on_rejects(rejects: DataFrame) -> None:
    """Raise :class:`RejectedTicketError` with one full rejected record, if any exist."""
    ticket = rejects.first()
    if ticket is not None:
        raise RejectedTicketError(
            f"cannot load ticket ({ticket['reason']}): {ticket.asDict()}"
        )
