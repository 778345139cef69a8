"""Incremental runs against a full recomputation, repeated and interrupted."""

from __future__ import annotations

import os

import pytest

from lakecart.plans import incremental as I
from lakecart.plans.layers import DAILY_GOLD_COLUMNS, DAILY_GOLD_TABLE, STRICT, STRICT_SILVER_COLUMNS
from lakecart.streaming.expected_sql import STREAM_SILVER_UPSERT_SQL
from tests.conftest import assert_same_rows


def check_tables(spark, data_dir):
    assert_same_rows(spark.table(STRICT.silver).select(*STRICT_SILVER_COLUMNS), data_dir, STREAM_SILVER_UPSERT_SQL)
    assert_same_rows(spark.table(STRICT.gold), data_dir, I.INCREMENTAL_PRODUCT_SQL)
    daily = spark.table(DAILY_GOLD_TABLE).select(*DAILY_GOLD_COLUMNS)
    assert_same_rows(daily, data_dir, I.INCREMENTAL_LAYERED_RUN_SQL)
    files = ("shop_events", "shop_events_update")
    landed = sum(spark.read.parquet(f"{data_dir}/{name}.parquet").count() for name in files)
    assert spark.table(STRICT.bronze).count() == landed


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_all_files_in_one_run(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(I.incremental_layered_run_job(spark, data_dir), data_dir, I.INCREMENTAL_LAYERED_RUN_SQL)
    check_tables(spark, data_dir)


def test_runs_of_few_files_with_failures_give_the_same(spark, data_root, monkeypatch):
    data_dir = os.path.join(data_root, "sf0.001")
    path = f"{data_dir}/shop_events_update.parquet"
    manifest = spark.read.parquet(f"{data_dir}/load_batches.parquet")
    I.store_base_month(spark, data_dir)
    I.run_incremental(spark, path, manifest.where("batch_no <= 1"))

    real = I.overwrite_partitions

    def fail(*_):
        raise OSError("made up for this test")

    def unless_silver(rows, table):
        fail() if table == STRICT.silver else real(rows, table)

    # Stop once before silver is written and once after it, each time with newer files landing meanwhile.
    for upto, step in ((3, "overwrite_partitions"), (5, "_store_changes")):
        with monkeypatch.context() as patch:
            patch.setattr(I, step, fail if step == "_store_changes" else unless_silver)
            with pytest.raises(OSError):
                I.run_incremental(spark, path, manifest.where(f"batch_no <= {upto}"))
    I.run_incremental(spark, path, manifest)
    check_tables(spark, data_dir)

    # Nothing new: nothing is written.
    files = {t: spark.table(t).inputFiles() for t in (STRICT.bronze, STRICT.silver, STRICT.gold, DAILY_GOLD_TABLE)}
    I.run_incremental(spark, path, manifest)
    for table, before in files.items():
        assert sorted(spark.table(table).inputFiles()) == sorted(before)


def test_silver_days_are_written_without_sorting_each_task(spark, data_root, monkeypatch):
    """A sort by day before the write would hold or spill all rows of a task."""
    real, plans = I.overwrite_partitions, []

    def explained(rows, table):
        if table == STRICT.silver:
            rows.select(*spark.table(table).columns).createOrReplaceTempView("_to_write")
            plans.append(spark.sql(f"EXPLAIN INSERT INTO {table} SELECT * FROM _to_write").first()[0])
        real(rows, table)

    monkeypatch.setattr(I, "overwrite_partitions", explained)
    data_dir = os.path.join(data_root, "odd")
    I.incremental_layered_run_job(spark, data_dir)
    assert plans and all("WriteFiles" in plan and "Sort [event_date" not in plan for plan in plans)
    check_tables(spark, data_dir)
