"""Parse ticket files, which have 34 unquoted, comma-separated fields per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, size, split, when

from drawledger.arguments import Selection, normalize_selection
from drawledger.functions.parsing import MONEY_PATTERN, WHOLE_NUMBER_PATTERN, matches
from drawledger.operators.projection import with_computed
from drawledger.schemas import INT, MONEY, TEXT, TICKET_FILE

LOADED = "loaded"
FIELD_PATTERNS = {
    TEXT: "[^,]*+",
    INT: f"(?:-?{WHOLE_NUMBER_PATTERN})?",
    MONEY: f"(?:-?{MONEY_PATTERN})?",
}
VALID_LINE_PATTERN = ",".join(FIELD_PATTERNS[field.dataType] for field in TICKET_FILE)
HEADER_LINE = ",".join(TICKET_FILE.names)


def classify_line(text_column: str = "text") -> Column:
    """Return 'loaded' for a valid line, or the rejection reason: 'field_count' or 'bad_number'."""
    return (
        when(matches(text_column, VALID_LINE_PATTERN), LOADED)
        .when(size(split(text_column, ",")) != len(TICKET_FILE), "field_count")
        .otherwise("bad_number")
    )


def parse_ticket_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``outcome`` and the typed fields parsed from ``text``. Invalid lines get null fields.

    Spark's CSV parser is too permissive for quarantining: it accepts '+5' and '1e3' as numbers and
    doesn't report why a line is corrupt. The schema is therefore applied field by field.
    """
    classified_df = with_computed(lines_df, outcome=classify_line())
    split_df = with_computed(
        classified_df, fields=when(col("outcome") == LOADED, split("text", ","))
    )
    return split_df.selectExpr(
        *classified_df.columns,
        *(
            f"CAST(nullif(get(fields, {index}), '') AS {field.dataType.simpleString()})"
            f" AS {field.name}"
            for index, field in enumerate(TICKET_FILE)
        ),
    )


def read_ticket_files(
    spark: SparkSession, paths: Selection, header: bool = False
) -> DataFrame:
    """Parse ticket files of any size directly from ``paths``, splitting each across tasks.

    Rows include ``file_path`` but no line number. Set ``header`` to skip header lines.
    """
    lines_df = spark.read.option("lineSep", "\n").text(normalize_selection(paths))
    lines_df = lines_df.select(
        col("_metadata.file_path").alias("file_path"),
        regexp_replace("value", r"\r\z", "").alias("text"),
    )
    ignored_lines = ["", HEADER_LINE] if header else [""]
    return parse_ticket_lines(lines_df.filter(~col("text").isin(ignored_lines)))
