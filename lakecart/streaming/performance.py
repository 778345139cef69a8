"""Keep per-product performance current while update files stream in.

Three tables hold the state, each partitioned by the micro-batch (epoch)
that wrote its rows:

* first-seen rows: the first cleaned row of every (user_session,
  event_time) key, NULL sessions as one value, also partitioned by date;
* first pair events: the first time a user viewed or bought a product;
* product deltas: per epoch and product, new viewers, new buyers and added
  revenue.

A micro-batch keeps, per key, the row of its earliest file; drops keys seen
in earlier epochs (looking only at the dates it touches); records the rows,
the pair events that are new, and the resulting deltas under its own epoch;
and folds all deltas into the output table. State is only ever appended, so
no product's history is re-read or re-shuffled, and a repeated epoch
replaces its own partitions instead of counting twice. Late rows count
whenever they arrive.

Lookups probe the large state with the batch's small key set (a semi join
Spark can run by broadcasting the batch side, as adaptive execution decides
from measured sizes), so state is scanned, never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakecart.functions import percent
from lakecart.operators.cleaning import strict_valid, type_events
from lakecart.operators.dedup import dedup_by_key
from lakecart.session import checkpoint_dir
from lakecart.sources.tables import overwrite_partitions, replace_table, table_exists
from lakecart.streaming.common import landed_files, tie_order, with_batch_number

KEY = ["user_session", "event_time"]
PAIR = ["product_id", "user_id", "kind"]


def first_seen(batch: DataFrame, manifest: DataFrame) -> DataFrame:
    """Cleaned rows of a micro-batch, one per key: the earliest file's, by the tie rule."""
    valid = with_batch_number(strict_valid(type_events(batch)), manifest)
    best = dedup_by_key(valid, KEY, tie_order(F.col("_batch_no").asc_nulls_last()))
    return best.withColumn("event_date", F.to_date("event_time"))


def _write_epoch(df: DataFrame, table: str, partition_by: list[str]) -> None:
    if table_exists(df.sparkSession, table):
        overwrite_partitions(df, table)
    else:
        replace_table(df, table, partition_by)


def _earlier(spark: SparkSession, table: str, epoch: int) -> DataFrame | None:
    if not table_exists(spark, table):
        return None
    return spark.table(table).filter(F.col("_epoch") < epoch)


def update_batch(batch: DataFrame, epoch: int, manifest: DataFrame, tables: dict[str, str]) -> None:
    """Fold one micro-batch into the state and rewrite the output table."""
    spark = batch.sparkSession
    checkpoint_dir(spark)
    best = first_seen(batch, manifest).checkpoint(eager=True)
    dates = [r[0] for r in best.select("event_date").distinct().collect()]
    if not dates:
        return

    seen = _earlier(spark, tables["rows"], epoch)
    fresh = best
    if seen is not None:
        keys = best.select(*KEY)
        known = seen.filter(F.col("event_date").isin(dates)).select(*KEY).join(
            keys, [seen["user_session"].eqNullSafe(keys["user_session"]),
                   seen["event_time"] == keys["event_time"]], "left_semi")
        fresh = best.join(
            known, [best["user_session"].eqNullSafe(known["user_session"]),
                    best["event_time"] == known["event_time"]], "left_anti")
    fresh = fresh.withColumn("_epoch", F.lit(epoch)).checkpoint(eager=True)
    _write_epoch(fresh, tables["rows"], ["event_date", "_epoch"])

    kinds = F.when(F.col("event_type") == "view", "view").when(F.col("event_type") == "purchase", "purchase")
    pairs = fresh.select("product_id", "user_id", kinds.alias("kind")).filter(F.col("kind").isNotNull()).distinct()
    earlier_pairs = _earlier(spark, tables["pairs"], epoch)
    if earlier_pairs is not None:
        known_pairs = earlier_pairs.select(*PAIR).join(pairs, PAIR, "left_semi")
        pairs = pairs.join(known_pairs, PAIR, "left_anti")
    pairs = pairs.withColumn("_epoch", F.lit(epoch)).checkpoint(eager=True)
    _write_epoch(pairs, tables["pairs"], ["_epoch"])

    new_pairs = pairs.groupBy("product_id").agg(
        F.count_if(F.col("kind") == "view").alias("d_views"),
        F.count_if(F.col("kind") == "purchase").alias("d_purchases"),
    )
    added = fresh.groupBy("product_id").agg(
        F.sum(F.when(F.col("event_type") == "purchase", F.col("price"))).alias("d_revenue")
    )
    deltas = (
        added.join(new_pairs, "product_id", "left")
        .select(
            "product_id",
            F.coalesce("d_views", F.lit(0)).alias("d_views"),
            F.coalesce("d_purchases", F.lit(0)).alias("d_purchases"),
            "d_revenue",
            F.lit(epoch).alias("_epoch"),
        )
    )
    _write_epoch(deltas, tables["deltas"], ["_epoch"])

    totals = spark.table(tables["deltas"]).groupBy("product_id").agg(
        F.sum("d_views").alias("views"),
        F.sum("d_purchases").alias("purchases"),
        F.sum("d_revenue").alias("revenue"),
    )
    replace_table(totals.withColumn("conversion_rate", percent("purchases", "views")), tables["out"])


def state_tables(prefix: str) -> dict[str, str]:
    """Names of the state and output tables for a stream, from one prefix."""
    return {
        "rows": f"{prefix}_first_seen",
        "pairs": f"{prefix}_first_pairs",
        "deltas": f"{prefix}_deltas",
        "out": prefix,
    }


def start_performance_stream(
    spark: SparkSession,
    landing: str,
    manifest: DataFrame,
    table_prefix: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Keep ``table_prefix`` (product_id, views, purchases, revenue, conversion_rate) current.

    ``max_files_per_trigger`` bounds the size of a micro-batch, and so the
    key sets that probe the state.
    """
    tables = state_tables(table_prefix)
    files = landed_files(spark, landing, fmt, max_files_per_trigger)
    return (
        files.writeStream.foreachBatch(lambda df, epoch: update_batch(df, epoch, manifest, tables))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
