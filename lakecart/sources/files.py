"""Readers for landed files: Parquet tables and CSV event files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakecart.schemas import RAW_EVENT_SCHEMA


def read_shop_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_event_file(
    spark: SparkSession,
    path: str,
    fmt: str | None = None,
    schema: T.StructType = RAW_EVENT_SCHEMA,
) -> DataFrame:
    """Read a raw event file with its declared schema; nothing is parsed.

    CSV files are read with their header line; other paths are read as
    Parquet. Declaring the schema skips the inference pass over the data.
    """
    fmt = fmt or ("csv" if path.rstrip("/").endswith(".csv") else "parquet")
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    return reader.format(fmt).load(path)


def read_csv_positional(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV without a header: positional ``_c0..`` text columns, header counted as a row."""
    return spark.read.csv(path)


def read_csv_header(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with named text columns taken from the header line."""
    return spark.read.option("header", "true").csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header and column types inferred from a pass over the values."""
    return spark.read.option("header", "true").option("inferSchema", "true").csv(path)


def schema_rows(spark: SparkSession, df: DataFrame, with_nullable: bool = True) -> DataFrame:
    """The schema of ``df`` as rows: position, column name, type name, nullability."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.nullable)
        for i, f in enumerate(df.schema.fields)
    ]
    out = spark.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean"
    )
    return out if with_nullable else out.drop("nullable")
