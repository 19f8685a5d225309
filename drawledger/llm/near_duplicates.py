"""Near-duplicate clustering using Order MinHash candidate generation and banded alignment.

Each text is represented as a sequence of word shingles. Two texts are joined by an edge if they
share a sketch value and their edit similarity meets the threshold; clusters are the connected
components. Buckets are never capped or expanded into all pairs:

1. Collapse texts with identical word sequences into one node, regardless of the number of copies.
2. Align each bucket member with the bucket's pivot (its first member). This resolves most buckets.
3. Where the other members still span several clusters, prune those that share too few shingles
   with all other clusters combined, such as texts that only quote a common passage.
4. Compare the rest exactly, in tiles of bounded size, skipping pairs already in the same cluster.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from drawledger.llm.alignment import max_allowed_edits, is_similar
from drawledger.llm.arrays import (
    RaggedArray,
    build_list_array,
    mix64,
    permutation_multipliers,
)
from drawledger.llm.components import connected_components
from drawledger.llm.corpus import let, row_key
from drawledger.llm.order_minhash import order_minhash
from drawledger.llm.runtime import apply_text_udf, build_struct_array
from drawledger.llm.words import (
    SHINGLE_WORDS,
    build_shingles,
    split_words,
    word_shingles,
)
from drawledger.operators.dimensions import join_dimension
from drawledger.workspace import stage_to_parquet

_SKETCH_SCHEMA = "struct<digest:binary,size:bigint,buckets:array<bigint>>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    At a ``threshold`` of 0.8, two texts share two thirds of their shingles in order. With 32
    ``sketches`` of 3 ``picks`` each, the chance that no sketch matches is about 1 in 70,000. A tile
    holds two blocks of about ``block_shingles`` shingles, counting an overhead of 512 per text.
    """

    threshold: float = 0.8
    width: int = SHINGLE_WORDS
    sketches: int = 32
    picks: int = 3
    block_shingles: int = 2**18


def cluster_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's smallest id) and ``class_size`` for each row.

    Case and punctuation are ignored. A text without words matches only its exact duplicates, with
    null treated as empty. Rows with duplicate or null ids are clustered by text like any others.
    """
    return _assign_clusters(documents, config).select(
        "row_key.doc_id", col("leader.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest id, preserving all columns."""
    is_leader = (col("row_key") == col("leader")).alias("stays")
    grouped = (
        _assign_clusters(documents, config)
        .filter("class_size > 1")
        .groupBy("row_key", is_leader)
    )
    duplicate_keys = stage_to_parquet(
        grouped.count().filter("not stays or count > 1").drop("count"), "duplicates"
    )
    rows = documents.select(struct("*").alias("document"), row_key())
    deduplicated = join_dimension(rows, duplicate_keys, "row_key", "anti", skewed=False)
    duplicate_leaders = duplicate_keys.filter("stays")
    if not duplicate_leaders.isEmpty():
        leader_rows = join_dimension(
            rows, duplicate_leaders, "row_key", "semi", skewed=False
        )
        deduplicated = deduplicated.unionByName(leader_rows.dropDuplicates(["row_key"]))
    return deduplicated.select("document.*")


def _assign_clusters(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``row_key``, ``leader`` (the cluster's smallest key) and ``class_size`` per row."""
    sketches = stage_to_parquet(_compute_sketches(documents, config), "sketches")
    distinct_texts = sketches.groupBy("digest").agg(
        F.min("row_key").alias("row_key"),
        count("*").alias("copies"),
        first("size").alias("size"),
        first("buckets").alias("buckets"),
    )
    texts = stage_to_parquet(
        distinct_texts.withColumn("node", monotonically_increasing_id()), "texts"
    )
    texts_with_roots = _with_roots(
        texts.drop("buckets"), _find_similarity_components(documents, texts, config)
    )
    clusters = texts_with_roots.groupBy("root").agg(
        F.min("row_key").alias("leader"), F.sum("copies").alias("class_size")
    )
    clustered = join_dimension(
        texts_with_roots,
        stage_to_parquet(clusters.filter("class_size > 1"), "classes"),
        "root",
    )
    clustered = stage_to_parquet(
        clustered.select("digest", "leader", "class_size"), "grouped-texts"
    )
    return join_dimension(
        sketches.select("row_key", "digest"), clustered, "digest", "left"
    ).select(
        "row_key",
        coalesce("leader", "row_key").alias("leader"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def _compute_sketches(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    multipliers = permutation_multipliers(config.sketches)

    def sketch_batch(texts: pa.StringArray) -> pa.Array:
        shingles = word_shingles(texts, config.width)
        digests = [
            hashlib.sha256(
                text_shingles if len(text_shingles) else text_bytes
            ).digest()[:16]
            for text_shingles, text_bytes in zip(
                shingles, RaggedArray.from_bytes(texts)
            )
        ]
        keys = RaggedArray.of(
            [
                order_minhash(text_shingles, multipliers, config.picks)
                for text_shingles in shingles
            ]
        )
        buckets = build_list_array(keys.sizes, pa.array(keys.values.view(np.int64)))
        return build_struct_array(
            digest=pa.array(digests, pa.binary()), size=shingles.sizes, buckets=buckets
        )

    sketch_col = apply_text_udf(
        documents.sparkSession, sketch_batch, _SKETCH_SCHEMA
    ).alias("sketch")
    return documents.select(row_key(), sketch_col).select("row_key", "sketch.*")


def _find_similarity_components(
    documents: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return components as ``node`` and ``root``, equivalent to aligning all pairs per bucket."""
    members = stage_to_parquet(_pair_with_pivots(texts), "bucket-members")
    pairs = stage_to_parquet(members.select("node", "pivot").distinct(), "pivot-pairs")
    paired_nodes = pairs.select(
        explode(array("node", "pivot")).alias("node")
    ).distinct()
    sequences = stage_to_parquet(
        _hash_word_sequences(documents, texts.join(paired_nodes, "node")), "words"
    )
    components = connected_components(_filter_similar_pairs(pairs, sequences, config))
    unresolved = stage_to_parquet(
        _filter_mixed_buckets(_with_roots(members.drop("pivot"), components)),
        "unsettled",
    )
    if unresolved.isEmpty():
        return components
    candidates = stage_to_parquet(
        _find_candidate_nodes(unresolved, sequences, config), "hopeful"
    )
    tiles = _assign_tiles(
        join_dimension(unresolved, candidates, "node", "semi"), config.block_shingles
    )
    tile_edges = (
        join_dimension(
            sequences, stage_to_parquet(tiles, "tiles"), "node", skewed=False
        )
        .groupBy("bucket", "low", "high")
        .applyInArrow(
            lambda tile: _find_tile_edges(tile, config), "node long, root long"
        )
    )
    return connected_components(components.unionByName(tile_edges))


def _pair_with_pivots(texts: DataFrame) -> DataFrame:
    """Pair each bucket's ``pivot`` (the text with the smallest id) with its other nodes."""
    members = texts.select(
        "node", "size", "row_key.doc_id", explode("buckets").alias("bucket")
    )
    pivot = coalesce(min_by("node", "doc_id"), F.min("node")).alias("pivot")
    bucket_stats = members.groupBy("bucket").agg(pivot, count("*").alias("members"))
    pivots = stage_to_parquet(
        bucket_stats.filter("members > 1").drop("members"), "pivots"
    )
    joined = join_dimension(members.drop("doc_id"), pivots, "bucket")
    return joined.filter(col("node") != col("pivot"))


def _hash_word_sequences(documents: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each text's ``words`` as 32-bit hashes, which take half the space of its shingles."""

    def hash_words(batch: pa.StringArray) -> pa.Array:
        words = split_words(batch).hashes()
        return RaggedArray(words.values.astype(np.uint32), words.offsets).to_bytes()

    candidate_keys = stage_to_parquet(texts.select("row_key", "node"), "candidates")
    candidate_texts = join_dimension(
        documents.select(row_key(), "text"), candidate_keys, "row_key", skewed=False
    )
    words = apply_text_udf(documents.sparkSession, hash_words, "binary")
    return candidate_texts.dropDuplicates(["node"]).select("node", words.alias("words"))


def _shingles(packed_words: pa.Array, width: int) -> RaggedArray:
    words = RaggedArray.from_bytes(packed_words, np.uint32)
    return build_shingles(RaggedArray(mix64(words.values), words.offsets), width)


def _filter_similar_pairs(
    pairs: DataFrame, sequences: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep similar (``node``, ``pivot``) pairs. One hot pivot may be in a third of all pairs."""

    def compare_pairs(left: pa.Array, right: pa.Array) -> pa.Array:
        shingle_pairs = zip(
            _shingles(left, config.width), _shingles(right, config.width)
        )
        return pa.array(
            [is_similar(*pair, config.threshold) for pair in shingle_pairs], pa.bool_()
        )

    is_similar_udf = arrow_udf(compare_pairs, "boolean").asNondeterministic()
    return (
        join_dimension(pairs, sequences.toDF("pivot", "pivot_words"), "pivot")
        .join(sequences, "node")
        .filter(is_similar_udf("words", "pivot_words"))
        .select("node", "pivot")
    )


def _with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_dimension(df, components, "node", "left", skewed=False)
    return joined.withColumn("root", coalesce("root", "node"))


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    bucket_flags = members.groupBy("bucket").agg(
        (F.min("root") < F.max("root")).alias("mixed")
    )
    return join_dimension(
        members,
        stage_to_parquet(bucket_flags.filter("mixed"), "mixed"),
        "bucket",
        "semi",
    )


def _find_candidate_nodes(
    members: DataFrame, sequences: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the nodes that share enough shingles with other clusters to possibly match one."""

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), (4 * col("size")).cast("int"), lit(4))
        return transform(
            starts, lambda start: xxhash64(substring(words, start, shingle_bytes))
        )

    shingle_bytes = 4 * config.width
    nodes = stage_to_parquet(
        members.select("node", "root", "size").distinct(), "unsettled-nodes"
    )
    occurrences = join_dimension(sequences, nodes, "node", skewed=False).select(
        *nodes.columns, explode(let(col("words"), hash_shingles)).alias("shingle")
    )
    shingle_flags = occurrences.groupBy("shingle").agg(
        (F.min("root") < F.max("root")).alias("spread")
    )
    shared = join_dimension(
        occurrences,
        stage_to_parquet(shingle_flags.filter("spread"), "spread"),
        "shingle",
        "semi",
    )
    shared_counts = shared.groupBy("node", "size").count()
    meets_threshold = col("count") >= config.threshold * col("size") - 1e-6
    return shared_counts.filter(meets_threshold).select("node")


def _assign_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition mixed buckets into blocks and replicate each to its (``low``, ``high``) tiles.

    A bucket's largest cluster gets dedicated blocks, which are never compared with each other.
    """
    cluster_weights = members.groupBy("bucket", "root").agg(
        F.sum(col("size") + 512).alias("weight")
    )
    plans = cluster_weights.groupBy("bucket").agg(
        max_by("root", "weight").alias("largest"),
        ceil(F.max("weight") / block_shingles).alias("settled"),
        ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias("open"),
    )
    in_largest_cluster = col("root") == col("largest")
    node_hash = xxhash64("node")
    block = when(in_largest_cluster, col("open") + pmod(node_hash, "settled"))
    num_partners = when(in_largest_cluster, col("open")).otherwise(
        col("open") + col("settled")
    )
    return (
        join_dimension(
            members, stage_to_parquet(plans.filter("open > 0"), "tile-plans"), "bucket"
        )
        .withColumn("block", block.otherwise(pmod(node_hash, "open")))
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .select(
            "bucket",
            "node",
            "root",
            "block",
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
        )
    )


def _find_tile_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return enough edges between roots to connect all similar texts across the two blocks."""
    threshold = config.threshold
    shingles = _shingles(tile["words"].combine_chunks(), config.width)
    unique_shingles, codes = np.unique(shingles.values, return_inverse=True)
    encoded = RaggedArray(codes, shingles.offsets)
    sizes = shingles.sizes
    roots = tile["root"].to_numpy()
    blocks = tile["block"].to_numpy()
    pending = blocks == tile["high"][0].as_py()
    clusters = roots.copy()
    edges = []
    for left in np.flatnonzero(blocks == tile["low"][0].as_py()):
        pending[left] = False
        in_left = np.zeros(len(unique_shingles), np.int32)
        in_left[encoded[left]] = 1
        max_sizes = np.maximum(sizes, sizes[left])
        min_edits = max_sizes - np.add.reduceat(
            in_left.take(codes), encoded.offsets[:-1]
        )
        for right in np.flatnonzero(
            pending & (min_edits <= max_allowed_edits(max_sizes, threshold))
        ):
            if clusters[right] != clusters[left] and is_similar(
                encoded[left], encoded[right], threshold
            ):
                clusters[clusters == clusters[right]] = clusters[left]
                edges.append((roots[left], roots[right]))
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"node": endpoints[:, 0], "root": endpoints[:, 1]})
