"""Land event files in bronze as they arrive, each row exactly once."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakecart.streaming.common import landed_files


def start_bronze_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    table_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append landed rows to ``table`` with ``ingestion_timestamp``, the batch's run time.

    The file sink commits each micro-batch in its own log and the checkpoint
    records which files were read, so a restart neither loses nor repeats a
    file. ``table_path`` and ``checkpoint`` belong together: a sink folder
    must always be written with the same checkpoint.
    """
    stamped = landed_files(spark, landing, fmt, max_files_per_trigger).withColumn(
        "ingestion_timestamp", F.current_timestamp()
    )
    writer = (
        stamped.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.toTable(table)
