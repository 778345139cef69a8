"""Dashboard reports, set-aside events and purchase propensity."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakecart.operators.cleaning import silver_strict
from lakecart.operators.quarantine import REASONS, label_events
from lakecart.plans import dashboard as D
from lakecart.plans import propensity as P
from lakecart.plans.layers import DAILY_GOLD_TABLE, STRICT, MissingLayerInput
from lakecart.sources.tables import replace_table
from tests.conftest import assert_same_rows


def test_reports_come_from_stored_tables_alone(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    assert_same_rows(D.dashboard_refresh_job(spark, data_dir), data_dir, D.DASHBOARD_REFRESH_SQL)
    tables = [spark.table(name) for name in (STRICT.silver, STRICT.gold, DAILY_GOLD_TABLE)]
    stored = {file for table in tables for file in table.inputFiles()}
    assert set(D.dashboard_reports(*tables).inputFiles()) <= stored
    # A product that is deleted from gold is missing from the reports.
    total = D.refresh_dashboard(spark).where("report = 'total_purchases'").first().value
    gold = spark.table(STRICT.gold)
    best = gold.orderBy(F.desc("purchases")).first()
    replace_table(gold.where(F.col("product_id") != best.product_id), STRICT.gold)
    again = D.refresh_dashboard(spark).where("report = 'total_purchases'").collect()
    assert [row.value for row in again] == [total - best.purchases]
    spark.sql(f"DROP TABLE {STRICT.gold}")
    with pytest.raises(MissingLayerInput):
        D.refresh_dashboard(spark)


def test_set_aside_rows_match_sql_and_add_up(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    assert_same_rows(D.silver_quarantine_job(spark, data_dir), data_dir, D.SILVER_QUARANTINE_SQL)
    raw = spark.read.parquet(f"{data_dir}/shop_events.parquet")
    labelled = label_events(raw)
    kept = labelled.where("reason IS NULL").drop("reason")
    assert labelled.count() == raw.count()
    assert {row[0] for row in labelled.select("reason").distinct().collect()} <= {None, *REASONS}
    assert silver_strict(kept).exceptAll(silver_strict(raw)).isEmpty()
    assert kept.count() == silver_strict(raw).count()


def test_propensity_ranks_held_out_buyers_first(spark, data_root):
    rows = P.purchase_propensity_job(spark, os.path.join(data_root, "sf0.1")).where("in_test").collect()
    bought = [row.probability for row in rows if row.bought]
    others = [row.probability for row in rows if not row.bought]
    wins = sum((a > b) + (a == b) / 2 for a in bought for b in others)
    assert wins / len(bought) / len(others) >= 0.6


def test_later_events_change_no_feature(spark, data_root):
    silver = silver_strict(spark.read.parquet(os.path.join(data_root, "odd", "shop_events.parquet")))
    cutoff = P.CUTOFF.replace(month=3, day=15)
    before = silver.where(F.col("event_time") < F.lit(cutoff))
    with_later = P.user_features(silver, cutoff).join(before.select("user_id").distinct(), "user_id", "left_semi")
    features = sorted(map(tuple, P.user_features(before, cutoff).collect()))
    for a, b in zip(sorted(map(tuple, with_later.collect())), features, strict=True):
        assert a == pytest.approx(b)
