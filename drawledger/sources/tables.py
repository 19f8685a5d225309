"""Read tables by path or catalog name and validate them against their expected schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from drawledger import schemas
from drawledger.session import session_settings
from drawledger.sinks.versioned import VERSIONS_DIR, VersionedTable
from drawledger.storage import Folder, is_path

Source = str | DataFrame
"""The path of a Parquet or versioned table, the name of a catalog table, or a DataFrame."""

# Partition values such as issue '0019340' or game '10001' are codes and must remain strings.
STRING_PARTITION_SETTINGS = {
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false"
}

# (actual, expected) type pairs that are accepted because the cast is lossless.
ALLOWED_CASTS = {
    ("int", "bigint"),
    ("timestamp", "timestamp_ntz"),
    ("map<string,int>", "map<string,string>"),
    ("void", "string"),
}

# Map column names in the Yunnan and Fujian decoded ticket tables and the Beijing fact table to the
# standard names that jobs use.
DECODED_TICKET_ALIASES = {"raw_hash": "id", "ticket_id": "serial", "etl_date": "dt"}
FACT_ALIASES = {"cs_t_offset_fk": "cs_to_fk"}


@dataclass(frozen=True)
class Layout:
    """A mapping from an existing table's schema to the standard schema.

    ``columns`` maps source column names to standard names, and ``constants`` supplies values for
    standard columns that are missing from the source.
    """

    columns: Mapping[str, str] = field(default_factory=dict)
    constants: Mapping[str, str | int | None] = field(default_factory=dict)

    def apply(self, df: DataFrame, schema: StructType) -> DataFrame:
        """Rename columns to their standard names and add the constants, cast to their schema types."""
        renamed_columns = [self.columns.get(name, name) for name in df.columns]
        output_columns = [*renamed_columns, *self.constants]
        errors = [
            f"{name} is missing" for name in self.columns if name not in df.columns
        ]
        errors += [
            f"{name} is unknown" for name in self.constants if name not in schema.names
        ]
        errors += sorted(
            {
                f"{name} is given twice"
                for name in output_columns
                if output_columns.count(name) > 1
            }
        )
        if errors:
            raise schemas.SchemaMismatchError("; ".join(errors))
        literals = (
            lit(value).cast(schema[name].dataType)
            for name, value in self.constants.items()
        )
        return df.select("*", *literals).toDF(*output_columns)


def open_table(
    spark: SparkSession, source: Source, fallback_schema: StructType | None = None
) -> DataFrame:
    """Read a source without schema validation.

    An empty load leaves a directory with no data files, which is read with ``fallback_schema``.
    """
    if isinstance(source, DataFrame):
        return source
    if not is_path(source):
        return spark.table(source)
    folder = Folder(spark, source)
    if folder.exists(VERSIONS_DIR):
        return VersionedTable(spark, source).read()
    if fallback_schema and folder.exists() and folder.is_empty():
        return spark.read.schema(fallback_schema).parquet(source)
    with session_settings(spark, STRING_PARTITION_SETTINGS):
        return spark.read.parquet(source)


def validate_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate column names and types, applying allowed casts. Ignore order and extra columns."""
    actual_types = dict(df.dtypes)
    errors, casts = [], {}
    for column in schema:
        expected_type = column.dataType.simpleString()
        actual_type = actual_types.get(column.name)
        if actual_type is None:
            errors.append(f"{column.name} is missing")
        elif (actual_type, expected_type) in ALLOWED_CASTS:
            casts[column.name] = col(column.name).cast(column.dataType)
        elif actual_type != expected_type:
            errors.append(f"{column.name} is {actual_type}, not {expected_type}")
    if errors:
        raise schemas.SchemaMismatchError("; ".join(errors))
    return df.withColumns(casts) if casts else df


def read_table(spark: SparkSession, source: Source, schema: StructType) -> DataFrame:
    """Read and validate a source, returning only the schema's columns in schema order."""
    df = validate_columns(open_table(spark, source, schema), schema)
    return df if df.columns == schema.names else df.select(schema.names)


def read_decoded_tickets(
    spark: SparkSession, source: Source, schema_mapping: Layout | None = None
) -> DataFrame:
    """Read and validate any province's decoded ticket table, keeping extra columns."""
    df = open_table(spark, source, schemas.DECODED_TICKETS)
    if schema_mapping:
        df = schema_mapping.apply(df, schemas.DECODED_TICKETS)
    return validate_columns(
        _apply_aliases(df, DECODED_TICKET_ALIASES), schemas.DECODED_TICKETS
    )


def read_fact(spark: SparkSession, source: Source) -> DataFrame:
    """Read any province's fact table and conform it to the standard schema."""
    df = open_table(spark, source, schemas.FACT)
    return read_table(spark, _apply_aliases(df, FACT_ALIASES), schemas.FACT)


def _apply_aliases(df: DataFrame, aliases: dict[str, str]) -> DataFrame:
    renames = {old: new for old, new in aliases.items() if new not in df.columns}
    return df.withColumnsRenamed(renames) if renames else df


def get_table_location(warehouse: str, name: str) -> str:
    """Return a warehouse table's location: ``<folder>/<name>.parquet`` or ``<database>.<name>``."""
    if is_path(warehouse):
        return f"{warehouse.rstrip('/')}/{name}.parquet"
    return f"{warehouse}.{name}"


def read_warehouse_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read and validate a standard warehouse table, returning only its schema's columns."""
    location = get_table_location(warehouse, name)
    schema = schemas.WAREHOUSE_TABLES[name]
    if schema is schemas.FACT:
        return read_fact(spark, location)
    if schema is schemas.DECODED_TICKETS:
        return read_decoded_tickets(spark, location).select(schema.names)
    return read_table(spark, location, schema)


def read_warehouse_tables(
    spark: SparkSession, warehouse: str, *names: str
) -> list[DataFrame]:
    """Read multiple standard warehouse tables in the given order."""
    return [read_warehouse_table(spark, warehouse, name) for name in names]
