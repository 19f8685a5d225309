"""Predict the cancellation probability of a sale to help detect unexpected cancellations.

A logistic regression on ticket-level features gives the base odds. These are then scaled per
station by the ratio of observed cancellations to those predicted by the regression.
To avoid data leakage, only features known at the time of sale are used.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    expr,
    floor,
    lit,
    log2,
    when,
)

from drawledger import schemas
from drawledger.arguments import resolve_run_date
from drawledger.functions.arithmetic import safe_divide
from drawledger.functions.codes import current_station_code
from drawledger.functions.parsing import is_valid_amount, truncate_to_yuan
from drawledger.functions.times import local_timestamp_literal, readable_time
from drawledger.games import terminal_products
from drawledger.operators.dimensions import join_dimension
from drawledger.operators.repeats import distinct_rows
from drawledger.session import run_concurrently
from drawledger.sinks.tables import replace_table
from drawledger.sources.tables import Source, read_table, read_warehouse_table
from drawledger.workspace import (
    checkpoint_dataframe,
    make_scratch_path,
    stage_to_parquet,
)

SCORE_FROM = "2020-01-01"
ENTRY_METHODS = (0, 1, 2)
FEATURES = (
    "double(size)",
    "double(quick_pick <=> true)",
    *(f"double(entry <=> {method})" for method in ENTRY_METHODS),
    *(f"double(product <=> '{product}')" for product in terminal_products()),
    *(f"double(hour <=> {hour})" for hour in range(24)),
)

# Smoothing prior: at this many expected cancellations, a station's own history has the same
# weight as the regression.
STATION_PRIOR = 5.0


class ScoredTickets(NamedTuple):
    """Per-ticket risk scores and a single row of evaluation metrics."""

    scores: DataFrame
    quality: DataFrame


def prepare_model_input(tickets: DataFrame) -> DataFrame:
    """Deduplicate tickets with a known outcome and derive low-cardinality features."""
    sold_at = readable_time("tratime")
    entry = col("entry")
    product = col("traprod")
    valid_tickets = tickets.filter(
        col("iscancel").isin(0, 1) & is_valid_amount("traamt") & sold_at.isNotNull()
    )
    return distinct_rows(
        valid_tickets,
        "trasn",
        "traagt",
        sold_at.alias("sold_at"),
        col("iscancel").alias("cancelled"),
        floor(log2(truncate_to_yuan("traamt") + 1) * 2).alias("size"),
        when(entry.isin(*ENTRY_METHODS), entry).alias("entry"),
        when(product.isin(terminal_products()), product).alias("product"),
        (col("qp") == 1).alias("quick_pick"),
    ).withColumns(
        {"station": current_station_code("traagt"), "hour": F.hour("sold_at")}
    )


def _odds(model: LogisticRegressionModel) -> Column:
    """Return the predicted odds as a column expression, which avoids building a vector per row."""
    weights = model.coefficients.toArray().tolist()
    terms = (
        f"{weight}D * {feature}"
        for feature, weight in zip(FEATURES, weights, strict=True)
    )
    return exp(expr(" + ".join(terms)) + model.intercept)


def _probability(odds: Column) -> Column:
    return 1 - 1 / (1 + odds)


def _fit_regression(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit the regression on distinct feature combinations (at most 200,000), weighted by count.

    Pre-aggregating avoids rescanning the tickets, and sorting makes the fit deterministic. A
    pseudocount of 0.5 per class keeps it defined when the training data is empty or has one class.
    """
    group_columns = ["size", "entry", "product", "quick_pick", "hour", "cancelled"]
    prior = train_df.sparkSession.range(2).selectExpr(
        "0L AS size", "int(id) AS cancelled", "0.5D AS count"
    )
    counts = (
        train_df.groupBy(group_columns)
        .count()
        .unionByName(prior, allowMissingColumns=True)
    )
    features = array_to_vector(array(*map(expr, FEATURES)))
    examples = checkpoint_dataframe(
        counts.repartition(1)
        .sortWithinPartitions(*group_columns, "count")
        .select(features.alias("features"), "cancelled", "count")
    )
    return LogisticRegression(
        labelCol="cancelled", weightCol="count", regParam=0.002
    ).fit(examples)


def train_cancel_model(train_df: DataFrame, model_dir: str) -> None:
    """Fit the model on :func:`prepare_model_input` rows and save it, overwriting any existing one."""
    model = _fit_regression(train_df)
    expected = F.sum(_probability(_odds(model)).cast("decimal(12,9)")).cast("double")
    station_factors = train_df.groupBy("station").agg(
        ((F.sum("cancelled") + STATION_PRIOR) / (expected + STATION_PRIOR)).alias(
            "factor"
        )
    )
    run_concurrently(
        train_df.sparkSession,
        lambda: model.write().overwrite().save(f"{model_dir}/regression"),
        lambda: replace_table(station_factors, f"{model_dir}/station_factors"),
    )


def score_tickets(tickets: DataFrame, model_dir: str) -> DataFrame:
    """Predict the ``risk`` of :func:`prepare_model_input` rows using a saved model."""
    model = LogisticRegressionModel.load(f"{model_dir}/regression")
    station_factors = tickets.sparkSession.read.parquet(f"{model_dir}/station_factors")
    risk = _probability(_odds(model) * coalesce("factor", lit(1.0)))
    return join_dimension(tickets, station_factors, "station", "left").select(
        "trasn", "traagt", "sold_at", "cancelled", F.round(risk, 6).alias("risk")
    )


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Compute calibration metrics and the ROC AUC, using at most 10,001 risk bins."""
    bins = scores.groupBy(F.round("risk", 4).alias("band")).agg(
        F.sum("cancelled").cast("double").alias("cancelled"),
        count_if(col("cancelled") == 0).alias("kept"),
        F.sum("risk").alias("risk"),
    )
    negatives_below = F.sum("kept").over(Window.orderBy("band")) - col("kept") / 2
    positives = F.sum("cancelled")
    negatives = F.sum("kept")
    return bins.withColumn("pairs_in_order", col("cancelled") * negatives_below).agg(
        (positives + negatives).cast("bigint").alias("tickets"),
        safe_divide(positives, positives + negatives).alias("cancelled_share"),
        safe_divide(F.sum("risk"), positives + negatives).alias("mean_risk"),
        safe_divide(F.sum("pairs_in_order"), positives * negatives).alias(
            "area_under_roc"
        ),
    )


def run_cancel_model(
    spark: SparkSession,
    source: Source,
    target: str,
    score_from: str | date = SCORE_FROM,
) -> ScoredTickets:
    """Train on the tickets sold before ``score_from`` and score the rest with the saved model.

    The model and its ``quality`` metrics for the scored period are written under ``target``.
    """
    tickets = stage_to_parquet(
        prepare_model_input(read_table(spark, source, schemas.TERMINAL_TICKETS)),
        "tickets",
    )
    is_train = col("sold_at") < local_timestamp_literal(resolve_run_date(score_from))
    train_cancel_model(tickets.filter(is_train), target)
    scores = score_tickets(tickets.filter(~is_train), target)
    return ScoredTickets(
        scores, replace_table(evaluate_scores(scores), f"{target}/quality").read()
    )


def ticket_cancel_model(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score the cancellation risk of the warehouse's tickets from 2020 on, training on earlier ones."""
    tickets = read_warehouse_table(spark, warehouse, "terminal_tickets")
    return run_cancel_model(
        spark, tickets, make_scratch_path(spark, "cancel_model")
    ).scores
