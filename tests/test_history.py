"""Merges against DuckDB; replayed versions against a plain-Python replay."""

from __future__ import annotations

import os
import re
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.operators import history as H
from lakecart.operators import prefilter
from lakecart.operators.dedup import dedup_by_key
from lakecart.operators.merge import  rows_of_keys
from lakecart.schemas import EVENT_COLUMNS
from lakecart.sources.tables import replace_table


def _bytes(*folders: str) -> int:
    files = (file for folder in folders for file in Path(folder.removeprefix("file:")).rglob("*"))
    return sum(file.stat().st_size for file in files if file.is_file())


def _events(spark, rows: int, price: float, file_name: str, step: int = 1):
    """Every ``step``-th event of 20 days, made up for the test."""
    return spark.range(0, rows, step).select(
        F.timestamp_seconds(1740787200 + F.col("id") * (20 * 86400 // rows)).alias("event_time"),
        F.lit("view").alias("event_type"), F.col("id").alias("product_id"), F.lit(1).cast("long").alias("category_id"),
        F.lit(None).cast("string").alias("category_code"), F.lit("b").alias("brand"), F.lit(price).alias("price"),
        F.col("id").alias("user_id"), F.sha2(F.col("id").cast("string"), 256).alias("user_session"),
        F.lit(file_name).alias("source_file"),
    )


def test_a_versions_changes_are_written_without_a_sort(spark):
    changes = _events(spark, 100, 1.0, "base").withColumn("_version", F.col("product_id") % 3)
    table = "ecommerce.changes_by_version"
    replace_table(changes, table, ["_version"])
    parts = [H.one_version(changes, version) for version in range(3)]
    for rows, sorts in [(changes, True), *((part, False) for part in parts)]:
        rows.createOrReplaceTempView("changes_to_write")
        assert ("Sort [" in spark.sql(f"EXPLAIN INSERT INTO {table} TABLE changes_to_write").first()[0]) == sorts
    written = replace_table(parts[0], table, ["_version"], rebalance=False, then=parts[1:])
    assert _bag(written.select(*changes.columns)) == _bag(changes)


def _sort_key(row):
    return tuple((0,) if v is None else (1, v) for v in row)


def _bag(df):
    return Counter(tuple(r) for r in df.select(*EVENT_COLUMNS).collect())


def test_reading_a_version_deals_out_no_untouched_rows(spark, capsys):
    rows = [(i, 1) for i in range(50)] + [(7, 1), (7, -1), (8, -1)]
    changes = spark.createDataFrame(rows, "a int, _sign int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = H.fold(changes)
        left.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert sorted(row.a for row in left.collect()) == [i for i in range(50) if i != 8]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("bits", [64, 1 << 26])
def test_few_repeats_keep_the_same_rows(spark, monkeypatch, bits):
    monkeypatch.setattr(prefilter, "BITS", bits)
    rows = spark.createDataFrame([(i % 90 or None, i % 7, i) for i in range(100)] + [(None, 0, -1)], "a int, b int, c int")
    kept = dedup_by_key(rows, ["a"], few_repeats=True)
    assert Counter(map(tuple, kept.collect())) == Counter(map(tuple, dedup_by_key(rows, ["a"]).collect()))


@pytest.mark.parametrize("bits", [64, 1 << 26])
def test_rows_marked_without_need_change_nothing(spark, monkeypatch, bits):
    monkeypatch.setattr(prefilter, "BITS", bits)
    target = spark.createDataFrame([(i % 40 or None, str(i % 3)) for i in range(200)], "a int, b string")
    source = spark.createDataFrame([(i, "1") for i in range(30, 60)] + [(None, "1")], "a int, b string")
    wanted = target.join(source.distinct(), ["a", "b"], "left_semi")
    found = Counter(map(tuple, rows_of_keys(target, source, ["a", "b"]).collect()))
    assert found == Counter(map(tuple, wanted.collect())) != Counter()
    signed = target.withColumn("_sign", F.lit(1)).unionByName(source.withColumn("_sign", F.lit(-1)))
    left = Counter(map(tuple, target.collect())) - Counter(map(tuple, source.collect()))
    assert Counter(map(tuple, H.fold(signed).collect())) == left
