"""Pack documents into as few training sequences as possible, without unnecessary splits.

Run ``tokenize_and_split``, ``pack_pieces`` and ``assemble_sequences`` in that order. If only the
layout is needed, drop ``ids`` after the first step to shuffle just a few numbers per document.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from drawledger.llm.arrays import (
    RaggedArray,
    build_list_array,
    offsets_of,
    concat_ranges,
)
from drawledger.llm.bin_search import pack
from drawledger.llm.runtime import apply_text_udf, prepare_workers, build_struct_array
from drawledger.llm.tokenizing import encoder_for
from drawledger.workspace import stage_to_parquet

SEQUENCE_TOKENS = 2048
SHARD_PIECES = 16_384

_PIECES_SCHEMA = "array<struct<piece:int,start:bigint,length:bigint,ids:binary>>"
_PLACEMENT_FIELDS = [
    StructField("sequence_id", LongType()),
    StructField("offset", LongType()),
]


def tokenize_and_split(
    documents: DataFrame,
    vocabulary: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append ``eos_token_id``, and split only rows longer than ``capacity``.

    Each row yields ``piece`` 0, 1, ... with its ``start`` in the document, its ``length`` and its
    ``ids`` as little-endian uint32 values. A null or empty text yields only the EOS token.
    """

    def tokenize_batch(texts: pa.StringArray) -> pa.Array:
        encoded = encoder_for(vocabulary).encode(texts)
        ids = np.insert(encoded.values, encoded.offsets[1:], eos_token_id)
        sizes = encoded.sizes + 1
        piece_counts = -(-sizes // capacity)
        piece_index = concat_ranges(0, piece_counts)
        start = piece_index * capacity
        length = np.minimum(np.repeat(sizes, piece_counts) - start, capacity)
        token_bytes = RaggedArray(
            ids.astype("<u4", copy=False), offsets_of(length)
        ).to_bytes()
        return build_list_array(
            piece_counts,
            build_struct_array(
                piece=piece_index.astype(np.int32),
                start=start,
                length=length,
                ids=token_bytes,
            ),
        )

    pieces_col = apply_text_udf(
        documents.sparkSession, tokenize_batch, _PIECES_SCHEMA
    ).alias("pieces")
    return documents.select("doc_id", pieces_col).select("doc_id", inline("pieces"))


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset``, replacing existing values.

    Each ``length`` must be from 1 to ``capacity``. Rows are hash-partitioned by position into
    shards of about ``shard_pieces``, so shards get the same length distribution and duplicates
    cause no skew. Shards are packed by best fit and local search; each adds about one sequence.
    """
    spark = pieces.sparkSession
    prepare_workers(spark)
    pieces = pieces.drop("sequence_id", "offset")
    staged = stage_to_parquet(pieces.select(struct("*").alias("piece")), "pieces")
    num_shards = max(1, math.ceil(staged.count() / shard_pieces))
    file_prefix = substring_index("_metadata.file_name", "-", 2)
    position_hash = xxhash64(file_prefix, "_metadata.row_index")

    def pack_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        piece_array = rows["piece"].combine_chunks()
        lengths = piece_array.field("length").fill_null(0).to_numpy().astype(np.int64)
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"every piece needs a length from 1 to {capacity}")
        bins, offsets = pack(lengths, capacity)
        sequence_ids = bins * num_shards + rows["shard"][0].as_py()
        return pa.table(
            {"piece": piece_array, "sequence_id": sequence_ids, "offset": offsets}
        )

    return (
        staged.select(
            "piece",
            position_hash.alias("position"),
            pmod(position_hash, num_shards).alias("shard"),
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, StructType([*staged.schema, *_PLACEMENT_FIELDS]))
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, ``ids``, document ids and start offsets."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts.alias("parts"))
        .select(
            "sequence_id",
            "length",
            token_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
