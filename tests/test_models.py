"""Model jobs: SQL where the result is fixed, laws and bars where it is not."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakecart.plans import models as M
from lakecart.plans import text as X
from tests.conftest import assert_same_rows

SQL_CASES = [
    ("train_test_split", M.train_test_split_job, M.TRAIN_TEST_SPLIT_SQL),
    ("purchase_linear_regression", M.purchase_linear_regression_job, M.PURCHASE_LINEAR_REGRESSION_SQL),
    ("batch_predict", M.batch_predict_job, M.BATCH_PREDICT_SQL),
    ("r2_holdout", M.r2_holdout_job, M.R2_HOLDOUT_SQL),
    ("score_saved_model", M.score_saved_model_job, M.SCORE_SAVED_MODEL_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_model_job_matches_sql(spark, data_root, name, job, sql):
    data_dir = os.path.join(data_root, "sf0.01")
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_split_share_and_independence(spark, data_root):
    gold = M.gold_performance(spark, os.path.join(data_root, "sf0.01"))
    a = {r.product_id: r.split for r in M.split_products(gold).collect()}
    b = {r.product_id: r.split for r in M.split_products(gold.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b
    n = len(a)
    n_test = sum(v == "test" for v in a.values())
    assert abs(n_test - 0.2 * n) <= 3 * math.sqrt(n * 0.2 * 0.8)
    c = {r.product_id: r.split for r in M.split_products(gold, seed=7).collect()}
    assert c != a


@pytest.mark.parametrize("job", [M.purchase_decision_tree_job, M.purchase_random_forest_job])
def test_tree_laws(spark, data_root, job):
    rows = job(spark, os.path.join(data_root, "sf0.01")).collect()
    train = [r.purchases for r in rows if r.split == "train"]
    by_views = {}
    for r in rows:
        by_views.setdefault(r.views, set()).add(round(r.prediction, 9))
        assert min(train) - 1e-9 <= r.prediction <= max(train) + 1e-9
    assert all(len(v) == 1 for v in by_views.values())
    if job is M.purchase_decision_tree_job:
        assert len({round(r.prediction, 9) for r in rows}) <= 32
    test = [r for r in rows if r.split == "test"]
    mean = sum(r.purchases for r in test) / len(test)
    sse = sum((r.purchases - r.prediction) ** 2 for r in test)
    sst = sum((r.purchases - mean) ** 2 for r in test)
    assert 1 - sse / sst > 0


def test_compare_models_names_one_best(spark, data_root):
    rows = M.compare_models_job(spark, os.path.join(data_root, "sf0.01")).collect()
    assert [r.model_type for r in rows] == ["linear", "decision_tree", "random_forest"]
    assert sum(r.is_best for r in rows) == 1
    best = max(rows, key=lambda r: r.r2)
    assert best.is_best
    assert spark.table(M.RUNS_TABLE).count() >= 3


def test_signature_check_names_the_column(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    M.purchase_linear_regression_job(spark, data_dir).count()
    gold = M.gold_performance(spark, data_dir)
    with pytest.raises(M.SignatureMismatch, match="views"):
        M.score_saved_model(spark, M.model_dir(spark, "purchase_linear"), gold.drop("views"))
    with pytest.raises(M.SignatureMismatch, match="views"):
        M.score_saved_model(spark, M.model_dir(spark, "purchase_linear"),
                            gold.withColumn("views", F.lit("x")))


def test_sentiment_bar_and_laws(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    metrics = X.review_sentiment_train_job(spark, data_dir).first()
    assert metrics.accuracy >= 0.75 and metrics.n_train > metrics.n_test > 0
    reviews = spark.read.parquet(f"{data_dir}/product_reviews.parquet")
    labels = X.review_sentiment_classify_job(spark, data_dir)
    joined = labels.join(reviews, "review_id")
    agree = joined.filter(F.col("sentiment").isNotNull()).agg(
        F.avg((F.col("label") == F.col("sentiment")).cast("double"))).first()[0]
    assert agree >= 0.75
    assert labels.count() == reviews.count()
    bad = joined.filter((F.col("score") < 0.5) | (F.col("score") > 1)).count()
    assert bad == 0
    # Upper-cased and padded copies of real reviews must score the same.
    variants = reviews.select(
        "review_id", F.concat(F.lit(" \t"), F.upper("review_text"), F.lit("  ")).alias("review_text")
    )
    model, _ = X.train_classifier(reviews)
    a = {r.review_id: (r.label, r.score) for r in X.classify(model, reviews).collect()}
    b = {r.review_id: (r.label, r.score) for r in X.classify(model, variants).collect()}
    for k, (la, sa) in a.items():
        lb, sb = b[k]
        assert la == lb and (sa is None or abs(sa - sb) < 1e-9)


def test_sentiment_run_record(spark, data_root):
    rows = X.sentiment_run_record_job(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len(rows) == 1 and rows[0].run_name == "sentiment_v1" and 0 <= rows[0].accuracy <= 1


def test_pretrained_weights_are_applied_as_given(spark):
    # A made-up model of two words, one pair and the intercept.
    model = spark.createDataFrame(
        [("<intercept>", -0.5), ("good", 1.0), ("not", 0.0), ("not good", -2.0)], "term string, weight double"
    )
    texts = ["Good!", "not  GOOD", "good good", "unknown", " 12 ", "", None]
    reviews = spark.createDataFrame(list(enumerate(texts)), "review_id long, review_text string")
    got = {r.review_id: r for r in X.score_with_term_weights(reviews, model).collect()}
    assert [got[i].label for i in range(7)] == ["POSITIVE", "NEGATIVE", "POSITIVE", "NEGATIVE", None, None, None]
    assert abs(got[2].score - 1 / (1 + np.exp(-1.5))) < 1e-12 and got[5].score is None


def test_pretrained_scores_match_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    assert_same_rows(X.pretrained_sentiment_scoring_job(spark, folder), folder, X.PRETRAINED_SENTIMENT_SCORING_SQL)
