"""Upsert each landing event file into the strict silver table.

Silver rows carry ``_batch_no``, the landing order of the file they came
from (0 for the base load). For a session-time key the row of the latest
file wins, so applying a file again, or an older file after a newer one,
changes nothing. Rows without a session never match another file's rows:
they are keyed by their file and time instead.

A micro-batch only rewrites the ``event_date`` partitions its rows fall in,
found from the batch itself; all other partitions are untouched. Of the rewritten
rows only those whose key the batch and the table share are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakecart.functions import price_tier
from lakecart.operators.cleaning import silver_strict, strict_valid, type_events
from lakecart.operators.dedup import dedup_by_key
from lakecart.operators.merge import shared_hashes
from lakecart.operators.prefilter import mark_possible
from lakecart.session import write_unsorted
from lakecart.sources.tables import keep_as_files, overwrite_partitions, replace_table, table_exists
from lakecart.streaming.common import (
    landed_files,
    tie_order,
    with_batch_number,
)


def merge_key() -> Column:
    """Session of the row, or its file when the session is NULL."""
    return F.when(
        F.col("user_session").isNull(), F.concat(F.lit("file:"), F.col("source_file"))
    ).otherwise(F.concat(F.lit("session:"), F.col("user_session")))


def init_silver(base_raw: DataFrame, table: str, base_batch: int = 0) -> DataFrame:
    """Create the silver table from the base load, if it does not exist."""
    spark = base_raw.sparkSession
    if table_exists(spark, table):
        return spark.table(table)
    silver = silver_strict(base_raw, few_repeats=True).withColumn("_batch_no", F.lit(base_batch))
    # The rows stay where they are, as the coming files make most days be written again.
    with write_unsorted(spark):
        return replace_table(silver, table, ["event_date"], rebalance=False)


def clean_landed(batch: DataFrame, manifest: DataFrame) -> DataFrame:
    """One cleaned row per key from a micro-batch: the latest file's, by the tie rule."""
    valid = with_batch_number(strict_valid(type_events(batch)), manifest)
    keyed = valid.withColumn("_mkey", merge_key())
    best = dedup_by_key(keyed, ["_mkey", "event_time"], tie_order(F.col("_batch_no").desc_nulls_last()))
    return best.withColumns({"event_date": F.to_date("event_time"), "price_tier": price_tier("price")})


def split_by_match(current: DataFrame, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rows of both sides, parted into those that may share a key with the other side and the rest.

    Both have the same columns, ``_mkey`` among them, and each has a key only once. So
    the rest needs no comparing, and stays where it is.
    """
    keys = ["_mkey", "event_time"]
    rows = current.unionByName(incoming.select(*current.columns))
    marked = mark_possible(rows, F.xxhash64(*keys), shared_hashes(current, incoming, keys))
    contested, alone = (marked.filter(rule).drop("_possible") for rule in ("_possible", "NOT _possible"))
    return contested, alone


def upsert_batch(batch: DataFrame, manifest: DataFrame, table: str) -> None:
    """Apply one micro-batch to the silver table."""
    spark = batch.sparkSession
    incoming = keep_as_files(clean_landed(batch, manifest), "landed")
    dates = [r[0] for r in incoming.select("event_date").distinct().collect()]
    if not dates:
        return
    current = spark.table(table).filter(F.col("event_date").isin(dates)).withColumn("_mkey", merge_key())
    contested, alone = split_by_match(current, incoming)
    winners = dedup_by_key(contested, ["_mkey", "event_time"], tie_order(F.col("_batch_no").desc_nulls_last()))
    upserted = keep_as_files(alone.unionByName(winners).drop("_mkey"), "upserted")
    with write_unsorted(spark):
        overwrite_partitions(upserted, table)


def start_silver_upsert_stream(
    spark: SparkSession,
    landing: str,
    manifest: DataFrame,
    table: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Upsert every landed file into ``table`` (created beforehand by ``init_silver``)."""
    files = landed_files(spark, landing, fmt, max_files_per_trigger)
    return (
        files.writeStream.foreachBatch(lambda df, _epoch: upsert_batch(df, manifest, table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
