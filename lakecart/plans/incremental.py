"""The strict layers, kept current file by file.

A run takes the event files that landed since the last one through bronze, silver and
both gold tables. Silver is written only for the days that the files touch, and gold
takes over what changed (see ``operators.activity``), so the cost follows the new files
and the days they correct, not the history.

A load is named by the batch number of its last file. Its steps go in a fixed order,
and each is either done once or gives the same when repeated:

1. rows of files that bronze lacks are appended;
2. the load's change of activity is stored, unless an earlier attempt did;
3. silver's touched days are written; the latest file's row wins, so repeating is harmless;
4. the change of both gold tables is stored under the load's number, and gold follows from it;
5. the load is recorded as done.

A run that finds the second step done but not the fifth finishes that load first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecart.operators import activity as A
from lakecart.operators.performance import product_performance
from lakecart.plans.layers import (
    DAILY_GOLD_COLUMNS,
    DAILY_GOLD_TABLE,
    STRICT,
    MissingLayerInput,
    layered_run_strict_job,
    stamp,
)
from lakecart.plans.sql_parts import performance_sql
from lakecart.session import use_utc, write_unsorted
from lakecart.sources.files import read_event_file, read_shop_table
from lakecart.sources.tables import append_table, keep_as_files, overwrite_partitions, replace_table, table_exists
from lakecart.streaming.common import tie_order, with_batch_number
from lakecart.streaming.expected_sql import STREAM_SILVER_UPSERT_SQL
from lakecart.streaming.silver import clean_landed, merge_key, split_by_match

DAILY_KEYS = ["event_date", "category_code", "product_id"]
#: Signed activity and what it changed in gold, one partition a load.
ACTIVITY_TABLE = "gold.activity_changes"
PRODUCT_CHANGES = "gold.product_performance_changes"
DAILY_CHANGES = "gold.daily_performance_changes"
#: Batch numbers of the loads that are done.
LOADS_TABLE = "bronze.loads"


def _store_load(rows: DataFrame, table: str, load: int) -> None:
    """Write a load's partition, replacing what an earlier attempt left there."""
    rows = rows.withColumn("load_no", F.lit(load))
    if table_exists(rows.sparkSession, table):
        overwrite_partitions(rows, table)
    else:
        replace_table(rows, table, ["load_no"])


def _last(spark: SparkSession, table: str) -> int | None:
    return spark.table(table).agg(F.max("load_no")).first()[0] if table_exists(spark, table) else None


def _store_changes(spark: SparkSession, load: int) -> None:
    """Work out and store what a load's activity changes in the gold tables."""
    activity = spark.table(ACTIVITY_TABLE)
    change = activity.where(F.col("load_no") == load).drop("load_no")
    earlier = A.earlier_activity(activity.where(F.col("load_no") < load).drop("load_no"), change)
    _store_load(A.performance_change(earlier, change, ["product_id"]), PRODUCT_CHANGES, load)
    _store_load(A.performance_change(earlier, change, DAILY_KEYS), DAILY_CHANGES, load)


def start_incremental(spark: SparkSession, load: int = 0) -> None:
    """Record the stored silver table as load 0, from which later loads go on."""
    for table in (STRICT.silver, STRICT.gold, DAILY_GOLD_TABLE):
        if not table_exists(spark, table):
            raise MissingLayerInput(f"incremental runs go on from table {table}, which does not exist")
    _store_load(A.summarise_activity(spark.table(STRICT.silver).withColumn("_sign", F.lit(1))), ACTIVITY_TABLE, load)
    _store_changes(spark, load)
    append_table(spark.createDataFrame([(load,)], "load_no int"), LOADS_TABLE)


def _append_bronze(spark: SparkSession, rows: DataFrame, files: list[str]) -> None:
    """Append the files that bronze doesn't have; the files' statistics keep that look-up short."""
    known = spark.table(STRICT.bronze).where(F.col("source_file").isin(files)).select("source_file").distinct()
    missing = set(files) - {row[0] for row in known.collect()}
    if missing:
        append_table(stamp(rows.where(F.col("source_file").isin(*missing)), STRICT.stamp_column), STRICT.bronze)


def _load_files(spark: SparkSession, rows: DataFrame, manifest: DataFrame, load: int) -> None:
    incoming = keep_as_files(clean_landed(rows, manifest), "landed").withColumn("_in_silver", F.lit(False))
    days = [row[0] for row in incoming.select("event_date").distinct().collect()]
    current = with_batch_number(spark.table(STRICT.silver).where(F.col("event_date").isin(days)), manifest)
    current = current.withColumns({"_mkey": merge_key(), "_in_silver": F.lit(True)})
    # A session's row at one time gives way to that of a later file.
    order = Window.partitionBy("_mkey", "event_time").orderBy(*tie_order(F.col("_batch_no").desc()))
    contested, alone = split_by_match(current, incoming)
    ranked = contested.withColumn("_rank", F.row_number().over(order)).unionByName(alone.withColumn("_rank", F.lit(1)))
    ranked = keep_as_files(ranked.drop("_mkey"), "ranked")
    if (_last(spark, ACTIVITY_TABLE) or 0) < load:
        stays = F.col("_rank") == 1
        changed = ranked.where(stays != F.col("_in_silver"))
        _store_load(A.summarise_activity(changed.withColumn("_sign", F.when(stays, 1).otherwise(-1))), ACTIVITY_TABLE, load)
    if days:
        overwrite_partitions(ranked.where("_rank = 1"), STRICT.silver)

    _store_changes(spark, load)
    replace_table(A.performance_of_changes(spark.table(PRODUCT_CHANGES), ["product_id"]), STRICT.gold)
    if days:
        changes = spark.table(DAILY_CHANGES).where(F.col("event_date").isin(days))
        overwrite_partitions(A.performance_of_changes(changes, DAILY_KEYS), DAILY_GOLD_TABLE)


def run_incremental(spark: SparkSession, source_path: str, manifest: DataFrame) -> DataFrame:
    """Load the files that landed at ``source_path`` since the last run; returns daily gold.

    ``manifest`` lists the landed files (file_name, batch_no) in the order of landing.
    Without new files nothing is written.
    """
    use_utc(spark)
    if not table_exists(spark, LOADS_TABLE):
        start_incremental(spark)
    done = _last(spark, LOADS_TABLE)
    landed = manifest.where(F.col("batch_no") > done).select("batch_no", "file_name").orderBy("batch_no").collect()
    unfinished = _last(spark, ACTIVITY_TABLE)
    for files in (
        [row for row in landed if row.batch_no <= unfinished],
        [row for row in landed if row.batch_no > unfinished],
    ):
        if files:
            names = [row.file_name for row in files]
            rows = read_event_file(spark, source_path).where(F.col("source_file").isin(names))
            _append_bronze(spark, rows, names)
            with write_unsorted(spark):
                _load_files(spark, rows, manifest, files[-1].batch_no)
            append_table(spark.createDataFrame([(files[-1].batch_no,)], "load_no int"), LOADS_TABLE)
    return spark.table(DAILY_GOLD_TABLE)


def store_base_month(spark: SparkSession, data_dir: str) -> None:
    """Store the layers of the base month afresh and forget all later loads."""
    for table in (LOADS_TABLE, ACTIVITY_TABLE, PRODUCT_CHANGES, DAILY_CHANGES):
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    layered_run_strict_job(spark, data_dir)
    daily = product_performance(spark.table(STRICT.silver), keys=DAILY_KEYS)
    replace_table(daily, DAILY_GOLD_TABLE, ["event_date"])


def incremental_layered_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily gold after the update files were loaded onto the stored base month."""
    with write_unsorted(spark):
        store_base_month(spark, data_dir)
    manifest = read_shop_table(spark, data_dir, "load_batches")
    return run_incremental(spark, f"{data_dir.rstrip('/')}/shop_events_update.parquet", manifest).select(
        *DAILY_GOLD_COLUMNS
    )


# Daily performance over silver after all files were upserted.
INCREMENTAL_LAYERED_RUN_SQL = performance_sql(STREAM_SILVER_UPSERT_SQL, "event_date, category_code, product_id")
INCREMENTAL_PRODUCT_SQL = performance_sql(STREAM_SILVER_UPSERT_SQL, "product_id")
