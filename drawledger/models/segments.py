"""Cluster Beijing stations into four segments by game mix, so audits can compare similar stations.

Uses k-means with one-hot initial centroids, one per game. MLlib's initialization is random and
depends on partitioning; fixed initial centroids and exact sums make the segments reproducible
across Spark clusters and reruns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    sqrt,
    struct,
)

from drawledger import schemas
from drawledger.games import TERMINAL_GAMES, terminal_products
from drawledger.operators.dimensions import join_dimension
from drawledger.operators.terminal_tickets import station_sales
from drawledger.sinks.tables import replace_table
from drawledger.sources.tables import Source, read_table, read_warehouse_table
from drawledger.workspace import checkpoint_dataframe, make_scratch_path

SHARE_COLUMNS = [f"share_{game.name}" for game in TERMINAL_GAMES]
MIN_TICKETS = 10

GameMix = tuple[float, ...]


def compute_game_mixes(tickets: DataFrame) -> DataFrame:
    """Compute each station's total ``tickets`` across the four games and the share of each game.

    Stations with fewer than ``MIN_TICKETS`` tickets are excluded.
    """
    ticket_count = count(lit(1))
    shares = (
        (count_if(col("traprod") == game.product) / ticket_count).alias(name)
        for game, name in zip(TERMINAL_GAMES, SHARE_COLUMNS, strict=True)
    )
    return (
        station_sales(tickets.filter(col("traprod").isin(terminal_products())))
        .groupBy("station")
        .agg(ticket_count.alias("tickets"), *shares)
        .filter(col("tickets") >= MIN_TICKETS)
    )


def _squared_distance(centroid: Iterable[str]) -> Column:
    """Return the squared distance from a station's shares to a centroid given as SQL expressions."""
    terms = (
        f"pow({name} - {coord}, 2)"
        for name, coord in zip(SHARE_COLUMNS, centroid, strict=True)
    )
    return expr(" + ".join(terms))


def _exact_mean(share: str) -> Column:
    return avg(col(share).cast("decimal(16,15)")).cast("double")


def _assign_clusters(mixes: DataFrame, centroids: list[GameMix]) -> DataFrame:
    distances = array(
        *(
            _squared_distance(f"{coord}D" for coord in centroid)
            for centroid in centroids
        )
    )
    nearest_segment = "int(array_position(gaps, array_min(gaps)) - 1) AS segment"
    with_distances = mixes.withColumn("gaps", distances)
    return with_distances.selectExpr(
        *mixes.columns, "array_min(gaps) AS gap", nearest_segment
    )


def _summarize_clusters(mixes: DataFrame, centroids: list[GameMix]) -> list[Row]:
    """Return the mean and farthest member of each non-empty cluster, ordered by lowest station code."""
    clusters = _assign_clusters(mixes, centroids).groupBy("segment")
    summaries = clusters.agg(
        F.min("station").alias("least_station"),
        array(*map(_exact_mean, SHARE_COLUMNS)).alias("mean"),
        F.max(struct("gap", array(*SHARE_COLUMNS).alias("mix"))).alias("farthest"),
    )
    return sorted(summaries.collect(), key=lambda cluster: cluster["least_station"])


def fit_centroids(mixes: DataFrame) -> list[GameMix]:
    """Run k-means and return the centroids, ordered by each cluster's lowest station code.

    An empty cluster is reinitialized at the station farthest from its assigned centroid. Iteration
    stops when the centroids converge or, because of rounding, cycle back to an earlier state.
    """
    centroids = [
        tuple(float(name == hot_column) for name in SHARE_COLUMNS)
        for hot_column in SHARE_COLUMNS
    ]
    clusters, visited = _summarize_clusters(mixes, centroids), set()
    while clusters:
        visited.add(frozenset(centroids))
        new_centroids = [tuple(cluster["mean"]) for cluster in clusters]
        max_squared_distance, outlier = max(cluster["farthest"] for cluster in clusters)
        if len(new_centroids) < len(SHARE_COLUMNS) and max_squared_distance > 1e-18:
            new_centroids.append(tuple(outlier))
        if frozenset(new_centroids) in visited:
            break
        centroids, clusters = new_centroids, _summarize_clusters(mixes, new_centroids)
    return [centroids[cluster["segment"]] for cluster in clusters] or centroids


def segment_stations(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Return each station's ``segment`` and ``distance`` from the segment mean.

    The segment profiles are written to ``target``.
    """
    mixes = checkpoint_dataframe(
        compute_game_mixes(read_table(spark, source, schemas.TERMINAL_TICKETS))
    )
    stations = _assign_clusters(mixes, fit_centroids(mixes)).drop("gap")
    profiles = stations.groupBy("segment").agg(
        count(lit(1)).alias("stations"),
        *(_exact_mean(name).alias(f"mean_{name}") for name in SHARE_COLUMNS),
    )
    distance = sqrt(_squared_distance(f"mean_{name}" for name in SHARE_COLUMNS))
    with_profiles = join_dimension(
        stations, replace_table(profiles, target).read(), "segment"
    )
    return with_profiles.select(*stations.columns, distance.alias("distance"))


def station_segments(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the warehouse's Beijing stations with their game mix and segment."""
    tickets = read_warehouse_table(spark, warehouse, "terminal_tickets")
    return segment_stations(spark, tickets, make_scratch_path(spark, "segments"))
