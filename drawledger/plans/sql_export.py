"""Run a SQL statement from a file and export its result."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from drawledger import schemas
from drawledger.session import create_isolated_session
from drawledger.sinks.csv_files import export_file, read_export
from drawledger.sinks.tables import table_exists
from drawledger.sources.tables import get_table_location, read_warehouse_table
from drawledger.workspace import make_scratch_path

AREA_PLAY_SALES_PATH = Path(__file__).with_name("area_play_sales.sql")


def export_statement(
    spark: SparkSession, statement_file: str, target: str, warehouse: str | None = None
) -> DataFrame:
    """Run the single SQL statement in a UTF-8 file and export its result as one CSV file.

    The statement can query catalog tables. With ``warehouse``, it can also query that warehouse's
    standard tables by unqualified name, without leaving temporary views in the caller's session.
    Returns the rows read back from the exported file.
    """
    statement = Path(statement_file).read_text(encoding="utf-8-sig")
    session = spark
    if warehouse:
        session = create_isolated_session(spark)
        for name in schemas.WAREHOUSE_TABLES:
            if name in statement.lower() and table_exists(
                spark, get_table_location(warehouse, name)
            ):
                read_warehouse_table(session, warehouse, name).createTempView(name)
    result = session.sql(statement)
    export_file(result, target)
    return read_export(spark, target, result.schema)


def sql_file_export(spark: SparkSession, warehouse: str) -> DataFrame:
    """Export sales per area and play to a scratch directory and read the file back."""
    return export_statement(
        spark, str(AREA_PLAY_SALES_PATH), make_scratch_path(spark, "export"), warehouse
    )
