"""Assign national play codes using an ordered list of phrase-matching rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, min_by, struct

from drawledger.functions.arithmetic import sum_or_zero
from drawledger.operators.phrases import join_contained_phrases
from drawledger.sinks.tables import Written, replace_table
from drawledger.sources.deliveries import RULES_FOLDER, read_deliveries
from drawledger.sources.play_rules import get_latest_rules
from drawledger.sources.tables import Source, read_warehouse_table
from drawledger.workspace import checkpoint_dataframe, make_scratch_path


def _first_rule_per_phrase(rules: DataFrame) -> DataFrame:
    return rules.groupBy("phrase").agg(
        F.min("rule_no").alias("first_no"), min_by("code", "rule_no").alias("code")
    )


def with_shadowing(rules: DataFrame) -> DataFrame:
    """Add ``shadowed_by``: the first earlier rule that matches everything this rule matches."""
    rule_phrases = rules.select("rule_no", col("phrase").alias("own_phrase"))
    shadowed_rules = (
        join_contained_phrases(
            rule_phrases, "own_phrase", _first_rule_per_phrase(rules)
        )
        .filter(col("first_no") < col("rule_no"))
        .groupBy("rule_no")
        .agg(F.min("first_no").alias("shadowed_by"))
    )
    return rules.join(shadowed_rules, "rule_no", "left")


def with_play_codes(plays: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each play's first-match and longest-match codes."""
    longest_first = struct(-length("phrase"), "first_no")
    codes = (
        join_contained_phrases(plays, "cp_play_mode", _first_rule_per_phrase(rules))
        .groupBy("cp_pk")
        .agg(
            min_by("code", "first_no").alias("first_code"),
            min_by("code", longest_first).alias("longest_code"),
        )
    )
    return plays.join(codes, "cp_pk", "left")


def load_play_rules(
    spark: SparkSession,
    deliveries: Source | None,
    target: str,
    folder: str = RULES_FOLDER,
) -> Written:
    """Write the rules from the latest rule file in order, flagging the unreachable ones."""
    rules = checkpoint_dataframe(
        get_latest_rules(read_deliveries(spark, deliveries, [folder]))
    )
    return replace_table(with_shadowing(rules).orderBy("rule_no"), target)


def play_rules_load(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load the warehouse's current play rules into a scratch table and return them."""
    deliveries = read_warehouse_table(spark, warehouse, "landed_files")
    return load_play_rules(
        spark, deliveries, make_scratch_path(spark, "play_rules")
    ).read()


def play_code_lookup(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each play's first-match and longest-match codes, with the sales the choice affects."""
    deliveries = read_warehouse_table(spark, warehouse, "landed_files")
    rules = checkpoint_dataframe(
        get_latest_rules(read_deliveries(spark, deliveries, [RULES_FOLDER]))
    )
    plays = read_warehouse_table(spark, warehouse, "dim_play").select(
        "cp_pk", "cp_play_mode"
    )
    sales = (
        read_warehouse_table(spark, warehouse, "cs_fact")
        .groupBy(col("cs_cp_fk").alias("cp_pk"))
        .agg(
            count(lit(1)).alias("n_lines"),
            sum_or_zero("cs_ticket_price").alias("sales"),
        )
    )
    plays_with_codes = with_play_codes(plays, rules)
    return plays_with_codes.join(sales, "cp_pk", "left").fillna(0, ["n_lines", "sales"])
