"""Read play-code rules, an ordered JSON list that maps play label phrases to national codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    max_by,
    posexplode,
    struct,
    try_parse_json,
    when,
)

from drawledger.functions.labels import rule_phrase

# Read the code as a string so that one malformed code doesn't invalidate the whole document.
RULE_DOCUMENT_SCHEMA = "data array<struct<_c0: string, cp_play_mode: string>>"


def parse_rules(documents_df: DataFrame) -> DataFrame:
    """Parse ``body`` into one row per rule, with ``rule_no``, ``code``, ``label`` and ``phrase``.

    Invalid JSON, such as a truncated file, produces no rows.
    """
    is_valid_json = try_parse_json("body").isNotNull()
    rules = when(is_valid_json, from_json("body", RULE_DOCUMENT_SCHEMA)["data"])
    return documents_df.select(posexplode(rules).alias("position", "rule")).select(
        (col("position") + 1).alias("rule_no"),
        col("rule._c0").try_cast("bigint").alias("code"),
        col("rule.cp_play_mode").alias("label"),
        rule_phrase("rule.cp_play_mode").alias("phrase"),
    )


def get_latest_rules(rule_files_df: DataFrame) -> DataFrame:
    """Return the rules from the most recently modified rule file."""
    latest_body = max_by("body", struct("mtime", "file_id"))
    return parse_rules(rule_files_df.agg(latest_body.alias("body")))


def read_rule_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the rules from a single JSON file."""
    return parse_rules(
        spark.read.text(path, wholetext=True).withColumnRenamed("value", "body")
    )
