"""Expand system bets into individual lines.

One bet can expand to 74 million lines, so its lines are never materialized in a single array. The
first zone is split into two halves of at most ten numbers. Each line combines a subset of the front
half, a back-half subset that completes the pick, and one number from each extra zone. Each of these
four arrays has at most 252 entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    explode,
    explode_outer,
    from_json,
    get,
    getbit,
    greatest,
    least,
    lit,
    sequence,
    split,
    transform,
    when,
)

from drawledger.functions.arithmetic import combinations, integer_divide
from drawledger.functions.bets import (
    ZONE_SEPARATOR,
    count_extra_zone_combinations,
    split_zones,
)
from drawledger.operators.spreading import repartition_evenly

HALF_MASK_BITS = 10
LINES_PER_CHUNK = 20_000


def _masks_by_size() -> Column:
    """Return all 10-bit masks, grouped by number of set bits and ascending within each group."""
    groups = (
        ", ".join(
            str(mask) for mask in range(2**HALF_MASK_BITS) if mask.bit_count() == size
        )
        for size in range(HALF_MASK_BITS + 1)
    )
    return from_json(lit("[[" + "], [".join(groups) + "]]"), "array<array<int>>")


def _subsets(numbers: Column, size: Column, offset: Column, count: Column) -> Column:
    """Return ``count`` subsets of the given size as strings, starting at ``offset``.

    The empty subset is null. The masks that apply to a shorter array of numbers are the smallest,
    so they come first in their group.
    """

    def format_subset(mask: Column) -> Column:
        selected = F.filter(numbers, lambda _, position: getbit(mask, position) == 1)
        return when(mask != 0, array_join(selected, " "))

    return transform(
        F.slice(get(_masks_by_size(), size), offset + 1, count), format_subset
    )


def _split_into_chunks(bets: DataFrame) -> DataFrame:
    """Split each bet into chunks of front-half subsets that yield a bounded number of lines."""
    first_zone = split(get("zone_texts", 0), " ")
    pick = col("pick")
    front_pick = col("from_front")
    front_sizes = sequence(
        greatest(pick - F.size("back"), lit(0)), least(pick, F.size("front"))
    )
    extra_combinations = count_extra_zone_combinations(col("numbers"))
    max_chunk_size = greatest(
        integer_divide(lit(LINES_PER_CHUNK), col("backs") * extra_combinations), lit(1)
    )
    return (
        bets.withColumn("zone_texts", split_zones("numbers"))
        .withColumns(
            {
                "front": F.slice(first_zone, 1, HALF_MASK_BITS),
                "back": F.slice(first_zone, HALF_MASK_BITS + 1, HALF_MASK_BITS),
            }
        )
        .withColumn("from_front", explode(front_sizes))
        .withColumns(
            {
                "fronts": combinations(F.size("front"), front_pick).cast("int"),
                "backs": combinations(F.size("back"), pick - front_pick).cast("int"),
            }
        )
        .withColumn("run_length", max_chunk_size.cast("int"))
        .withColumn("skip", explode(sequence(lit(0), col("fronts") - 1, "run_length")))
    )


def expand_lines(bets: DataFrame) -> DataFrame:
    """Expand decodable bets into one row per ``line``, replacing ``numbers`` and ``pick``.

    Numbers keep their original formatting and order. Chunks are repartitioned before expansion so
    that a very large bet doesn't create a straggler task.
    """
    passthrough_columns = [
        name for name in bets.columns if name not in ("numbers", "pick")
    ]
    offset = col("skip")
    front_pick = col("from_front")
    chunk_size = least("run_length", col("fronts") - offset)
    line_parts = {
        "head": _subsets(col("front"), front_pick, offset, chunk_size),
        "tail": _subsets(col("back"), col("pick") - front_pick, lit(0), col("backs")),
        "second": split(get("zone_texts", 1), " "),
        "third": split(get("zone_texts", 2), " "),
    }
    lines = repartition_evenly(_split_into_chunks(bets)).select(
        *passthrough_columns,
        *(options.alias(name) for name, options in line_parts.items()),
    )
    for name in line_parts:
        lines = lines.withColumn(name, explode_outer(name))
    line = concat_ws(ZONE_SEPARATOR, concat_ws(" ", "head", "tail"), "second", "third")
    return lines.select(*passthrough_columns, line.alias("line"))
