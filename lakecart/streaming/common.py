"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakecart.schemas import EVENT_COLUMNS, RAW_EVENT_SCHEMA

# Columns after the (user_session, event_time) key, in table order: the silver tie rule.
TIE_COLUMNS = [c for c in EVENT_COLUMNS if c not in ("user_session", "event_time")]


def landed_files(spark: SparkSession, landing: str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the event files landing under ``landing`` (a folder or glob)."""
    reader = spark.readStream.schema(RAW_EVENT_SCHEMA).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing)


def with_batch_number(rows: DataFrame, manifest: DataFrame, out: str = "_batch_no") -> DataFrame:
    """Attach each row's landing order from the manifest, which has one row per landed file.

    A row of a file that the manifest doesn't list stops the run with an error.
    """
    order = manifest.select(F.col("file_name").alias("_file"), F.col("batch_no").cast("int").alias(out))
    joined = rows.join(order, rows["source_file"] == order["_file"], "left").drop("_file")
    unlisted = F.raise_error(F.concat(F.lit("file not in the manifest: "), F.coalesce("source_file", F.lit("NULL"))))
    return joined.withColumn(out, F.coalesce(F.col(out), unlisted.cast("int")))


def tie_order(first: Column) -> list[Column]:
    return [first] + [F.col(c).asc_nulls_first() for c in TIE_COLUMNS]


def run_until_idle(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
