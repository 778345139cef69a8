"""Layered jobs, table writes and catalog jobs against DuckDB and their laws."""

from __future__ import annotations

import os

import pytest

from lakecart.plans import catalog as C
from lakecart.plans import layers as L
from lakecart.plans import reports as P
from tests.conftest import assert_same_rows

CASES = [
    ("silver_strict", L.silver_strict_job, L.SILVER_STRICT_SQL),
    ("silver_lenient", L.silver_lenient_job, L.SILVER_LENIENT_SQL),
    ("gold_product_performance", L.gold_product_performance_job, L.GOLD_PRODUCT_PERFORMANCE_SQL),
    ("gold_product_revenue", L.gold_product_revenue_job, L.GOLD_PRODUCT_REVENUE_SQL),
    ("gold_daily_performance", L.gold_daily_performance_job, L.GOLD_DAILY_PERFORMANCE_SQL),
    ("layered_run_strict", L.layered_run_strict_job, L.GOLD_PRODUCT_PERFORMANCE_SQL),
    ("layered_run_lenient", L.layered_run_lenient_job, L.GOLD_PRODUCT_REVENUE_SQL),
    ("typed_table_insert", C.typed_table_insert_job, C.TYPED_TABLE_INSERT_SQL),
    ("top_revenue_products_view", C.top_revenue_products_view_job, C.TOP_REVENUE_PRODUCTS_VIEW_SQL),
    ("ctas_if_absent", C.ctas_if_absent_job, C.CTAS_IF_ABSENT_SQL),
    ("drop_recreate", C.drop_recreate_job, C.DROP_RECREATE_SQL),
    ("user_join_inner", P.user_join_inner_job, P.USER_JOIN_INNER_SQL),
    ("user_join_left", P.user_join_left_job, P.USER_JOIN_LEFT_SQL),
    ("user_join_right", P.user_join_right_job, P.USER_JOIN_RIGHT_SQL),
    ("user_join_full", P.user_join_full_job, P.USER_JOIN_FULL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, name, job, sql):
    data_dir = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_bronze_append_is_not_idempotent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    first = L.bronze_append_ingest_job(spark, data_dir)
    n = first.count()
    assert first.select("ingestion_timestamp").distinct().count() == 1
    second = L.bronze_append(spark, f"{data_dir}/shop_events.parquet")
    assert second.count() == 2 * n
    assert second.select("ingestion_timestamp").distinct().count() == 2


def test_strict_rerun_leaves_silver_and_gold(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    gold1 = sorted(map(tuple, L.layered_run_strict_job(spark, data_dir).collect()), key=str)
    silver1 = spark.table(L.STRICT.silver).drop("ingestion_timestamp").collect()
    gold2 = sorted(map(tuple, L.run_layers(spark, f"{data_dir}/shop_events.parquet", L.STRICT).collect()), key=str)
    silver2 = spark.table(L.STRICT.silver).drop("ingestion_timestamp").collect()
    assert gold1 == gold2
    assert sorted(map(str, silver1)) == sorted(map(str, silver2))
    assert spark.table(L.STRICT.bronze).count() == 2 * spark.read.parquet(f"{data_dir}/shop_events.parquet").count()


def test_single_layer_needs_its_input(spark, data_root):
    spark.sql(f"DROP TABLE IF EXISTS {L.LENIENT.silver}")
    with pytest.raises(L.MissingLayerInput):
        L.run_layers(spark, "unused", L.LENIENT, layers="gold")


def test_schema_report(spark, data_root):
    rows = L.schema_report_job(spark, os.path.join(data_root, "sf0.001")).collect()
    assert [r.column_name for r in rows][-1] == "ingestion_timestamp"
    assert [r.data_type for r in rows][:3] == ["string", "string", "bigint"]
    assert all(r.nullable for r in rows)
