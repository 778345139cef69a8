"""Streaming jobs: micro-batch functions applied directly, and a restarted file stream."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from lakecart.schemas import EVENT_COLUMNS, RAW_EVENT_SCHEMA
from lakecart.session import use_utc
from lakecart.streaming import silver
from lakecart.streaming.bronze import start_bronze_stream
from lakecart.streaming.common import run_until_idle
from lakecart.streaming.silver import init_silver, split_by_match, upsert_batch


def _inputs(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    use_utc(spark)
    base = spark.read.parquet(f"{d}/shop_events.parquet")
    updates = spark.read.parquet(f"{d}/shop_events_update.parquet")
    manifest = spark.read.parquet(f"{d}/load_batches.parquet")
    files = [r.file_name for r in manifest.orderBy("batch_no").collect()][1:]
    return base, updates, manifest, files


def _bag(spark, table):
    return Counter(tuple(r) for r in spark.table(table).drop("_batch_no").collect())


def test_silver_upsert_is_idempotent_and_order_safe(spark, data_root):
    base, updates, manifest, files = _inputs(spark, data_root)
    batch = {f: updates.filter(F.col("source_file") == f) for f in files[:3]}

    spark.sql("DROP TABLE IF EXISTS silver.upsert_in_order")
    init_silver(base, "silver.upsert_in_order")
    for f in files[:3]:
        upsert_batch(batch[f], manifest, "silver.upsert_in_order")
    in_order = _bag(spark, "silver.upsert_in_order")

    upsert_batch(batch[files[1]], manifest, "silver.upsert_in_order")
    assert _bag(spark, "silver.upsert_in_order") == in_order

    spark.sql("DROP TABLE IF EXISTS silver.upsert_mixed")
    init_silver(base, "silver.upsert_mixed")
    upsert_batch(batch[files[0]].unionByName(batch[files[2]]), manifest, "silver.upsert_mixed")
    upsert_batch(batch[files[1]], manifest, "silver.upsert_mixed")
    assert _bag(spark, "silver.upsert_mixed") == in_order


def test_bronze_stream_restarts_without_loss_or_repeat(spark, data_root):
    _, updates, _, files = _inputs(spark, data_root)
    root = tempfile.mkdtemp(prefix="stream-")
    landing, table = f"{root}/landing", "bronze.stream_restart"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql("CREATE SCHEMA IF NOT EXISTS bronze")
    for i, f in enumerate(files[:3]):
        updates.filter(F.col("source_file") == f).write.parquet(f"{landing}/{f}")
        if i != 1:
            run_until_idle(start_bronze_stream(spark, f"{landing}/*", table, f"{root}/table", f"{root}/ckpt"))
    run_until_idle(start_bronze_stream(spark, f"{landing}/*", table, f"{root}/table", f"{root}/ckpt"))
    spark.catalog.refreshTable(table)
    got = Counter(tuple(r) for r in spark.table(table).select(*EVENT_COLUMNS).collect())
    want = Counter(tuple(r) for r in updates.filter(F.col("source_file").isin(files[:3])).collect())
    assert got == want


def test_only_rows_of_shared_keys_are_compared(spark):
    current = spark.createDataFrame([("a", 1, "old"), ("b", 1, "old"), (None, 1, "old")], "_mkey string, event_time int, v string")
    incoming = spark.createDataFrame([("new", "a", 1), ("new", "a", 2), ("new", None, 1)], "v string, _mkey string, event_time int")
    contested, alone = split_by_match(current, incoming)
    assert Counter(tuple(row) for row in contested.collect()) == Counter(
        [("a", 1, "old"), ("a", 1, "new"), (None, 1, "old"), (None, 1, "new")]
    )
    assert Counter(tuple(row) for row in alone.collect()) == Counter([("b", 1, "old"), ("a", 2, "new")])


def test_silver_days_are_written_without_sorting_each_task(spark, monkeypatch):
    """A sort by day before the write would hold or spill all rows of a task."""
    use_utc(spark)
    table, plans = "silver.upsert_unsorted", []

    def explained(write):
        def run(rows, name, *args, **kwargs):
            if spark.catalog.tableExists(name):
                rows.select(*spark.table(name).columns).createOrReplaceTempView("_to_write")
                plans.append(spark.sql(f"EXPLAIN INSERT INTO {name} SELECT * FROM _to_write").first()[0])
            else:
                plans.append(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            return write(rows, name, *args, **kwargs)
        return run

    for step in ("replace_table", "overwrite_partitions"):
        monkeypatch.setattr(silver, step, explained(getattr(silver, step)))

    def events(file, *rows):
        # Made up for this test.
        return spark.createDataFrame(
            [(f"2025-03-{day:02d} 10:00:00 UTC", "view", 1, 1, None, None, price, 7, session, file)
             for day, session, price in rows], RAW_EVENT_SCHEMA)

    manifest = spark.createDataFrame([("base", 0), ("next", 1)], "file_name string, batch_no int")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    init_silver(events("base", (1, "a", "1"), (1, "a", "2"), (2, "b", "1"), (3, None, "1"), (4, "d", None)), table)
    upsert_batch(events("next", (1, "a", "5"), (3, None, "6"), (3, None, "6"), (9, "e", "7")), manifest, table)

    assert plans[0] != "0" and "WriteFiles" in plans[1] and "Sort [event_date" not in plans[1]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    got = Counter((r.event_date.day, r.user_session, r.price) for r in spark.table(table).collect())
    assert got == Counter([(1, "a", 5.0), (2, "b", 1.0), (3, None, 1.0), (3, None, 6.0), (9, "e", 7.0)])
