"""Row-level content hashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    get,
    lit,
    md5,
    regexp_replace,
    sha2,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import FloatType, StructField, StructType

from drawledger.functions.boards import NULL_TEXT

FLOAT_DIGITS = 9


def row_digest(columns: Sequence[str]) -> Column:
    """Hash the columns into a 32-byte digest for comparing rows across a shuffle.

    The digest is the SHA-256 of the JSON-encoded values, so null, '' and 'null' hash differently
    and delimiters inside values cannot cause collisions.
    """
    values = expr(f"array({', '.join(map(_cast_to_string_sql, columns))})")
    return unhex(sha2(to_json(values), 256))


def ticket_id(schema: StructType) -> Column:
    """Compute a raw ticket's stored ID: the MD5 hex of ``[value,value,...]`` in column order.

    Null and the string 'null' produce the same ID, so it is not safe to use as a unique key.
    """
    values = concat_ws(",", *map(_format_id_field, schema))
    return md5(concat(lit("["), values, lit("]")))


def _cast_to_string_sql(name: str) -> str:
    """Build a SQL cast to string that normalizes -0.0 to 0.0, matching Spark's ``distinct``."""
    cast_sql = f"CAST(`{name}` AS STRING)"
    return f"IF(typeof(`{name}`) IN ('float', 'double') AND {cast_sql} = '-0.0', '0.0', {cast_sql})"


def _format_id_field(field: StructField) -> Column:
    text = expr(f"coalesce({_cast_to_string_sql(field.name)}, '{NULL_TEXT}')")
    if isinstance(field.dataType, FloatType):
        return when(col(field.name) != 0, format_float(col(field.name))).otherwise(text)
    return text


def format_float(value: Column) -> Column:
    """Format a single-precision float as the shortest string that round-trips.

    Java before version 19 emits extra digits for some numbers in scientific notation, which would
    make IDs depend on the JVM version. For those rare values, each precision is tried in turn.
    """
    candidates = [
        format_string(f"%.{decimals}E", value) for decimals in range(1, FLOAT_DIGITS)
    ]
    shortest = get(
        F.filter(array(*candidates), lambda text: text.try_cast("float") == value), 0
    )
    magnitude = F.abs(value)
    has_exponent = ((magnitude >= 1e7) & (magnitude < float("inf"))) | (
        (magnitude > 0) & (magnitude < 1e-3)
    )
    normalized = regexp_replace(shortest, r"E\+?(-?)0?", "E$1")
    return when(has_exponent, normalized).otherwise(value.cast("string"))
