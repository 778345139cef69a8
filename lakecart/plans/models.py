"""Purchase models: predict a product's buyers from its viewers.

Every model trains on the same repeatable 80/20 split of the product
performance table and is an MLlib ``Pipeline`` (a ``VectorAssembler`` and a
regressor), so fitting aggregates on the executors and only the small model
returns to the driver. Fitted models are saved with the list and types of
their input columns, which ``score_saved_model`` checks before scoring.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecart.operators.sampling import SPLIT_SEED, TEST_SHARE, split_by_key, split_sql
from lakecart.plans.reports import gold_performance
from lakecart.plans.sql_parts import GOLD_PERFORMANCE_SQL
from lakecart.session import checkpoint_dir, warehouse_dir
from lakecart.sources.tables import append_table

FEATURES = ["views"]
LABEL = "purchases"
TREE_DEPTH = 5
FOREST_TREES = 100
# MLlib's largest tree depth, standing in for "no depth limit".
FOREST_DEPTH = 30
# Values of a feature that a forest may split between; more cost memory and time.
FOREST_BINS = 1024
EXPERIMENT = "multi_model_comparison"
RUNS_TABLE = "ml.model_runs"


class SignatureMismatch(ValueError):
    """A table lacks an input column a saved model needs, or has the wrong type."""


def model_dir(spark: SparkSession, name: str) -> str:
    return f"{warehouse_dir(spark)}/ml_models/{name}"


def split_products(gold: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Products with ``split`` 'train' or 'test', by product id and seed only."""
    return split_by_key(gold.select("product_id", "views", "purchases"), "product_id", test_share, seed)


def _estimator(kind: str):
    if kind == "linear":
        return LinearRegression(featuresCol="features", labelCol=LABEL, regParam=0.0,
                                elasticNetParam=0.0, solver="normal")
    if kind == "decision_tree":
        return DecisionTreeRegressor(featuresCol="features", labelCol=LABEL,
                                     maxDepth=TREE_DEPTH, seed=SPLIT_SEED)
    if kind == "random_forest":
        return RandomForestRegressor(featuresCol="features", labelCol=LABEL, numTrees=FOREST_TREES,
                                     maxDepth=FOREST_DEPTH, maxBins=FOREST_BINS,
                                     featureSubsetStrategy="all", seed=SPLIT_SEED)
    raise ValueError(f"unknown model type {kind}")


def fit_model(train: DataFrame, kind: str, features: Sequence[str] = FEATURES) -> PipelineModel:
    """Fit ``VectorAssembler -> regressor`` on the training rows."""
    labelled = train.withColumn(LABEL, F.col(LABEL).cast("double"))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return Pipeline(stages=[assembler, _estimator(kind)]).fit(labelled)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).drop("features")


def r2_on(predictions: DataFrame) -> DataFrame:
    """One row: ``r2 = 1 - SSE/SST`` and ``n_test``; NULL when SST is 0.

    SST is the population variance of the label times the row count, so one
    partially aggregated pass computes everything.
    """
    n = F.count(F.lit(1))
    sst = F.var_pop(F.col(LABEL).cast("double")) * n
    sse = F.sum((F.col(LABEL) - F.col("prediction")) ** 2)
    return predictions.agg(
        (F.lit(1.0) - F.try_divide(sse, F.when(sst != 0, sst))).alias("r2"),
        n.alias("n_test"),
    )


def save_model(model: PipelineModel, path: str, features: Sequence[str], schema: T.StructType) -> None:
    """Save the model and, beside it, the names and types of its input columns."""
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    model.write().overwrite().save(path)
    signature = [{"name": c, "type": schema[c].dataType.simpleString()} for c in features]
    spark.createDataFrame([(json.dumps(signature),)], "signature string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{path}_signature")


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, list[dict]]:
    model = PipelineModel.load(path)
    signature = json.loads(spark.read.text(f"{path}_signature").first()[0])
    return model, signature


_NUMERIC = {"tinyint", "smallint", "int", "bigint", "float", "double"}


def check_signature(df: DataFrame, signature: Sequence[dict]) -> None:
    """Fail, naming the column, when ``df`` lacks a recorded input or its type is not numeric."""
    types = dict(df.dtypes)
    for col in signature:
        name = col["name"]
        if name not in types:
            raise SignatureMismatch(f"input column {name} is missing")
        if types[name] not in _NUMERIC:
            raise SignatureMismatch(f"input column {name} has type {types[name]}, expected numeric")


def _split_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_products(gold_performance(spark, data_dir))


def train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products split 80/20 by a hash of seed 42 and product id."""
    return _split_gold(spark, data_dir)


_SPLIT = f"""
SELECT product_id, views, purchases, {split_sql("product_id")} AS split
FROM ({GOLD_PERFORMANCE_SQL}) g"""

# Each product with its side of the 80/20 split.
TRAIN_TEST_SPLIT_SQL = _SPLIT

# Least-squares line on the train rows, applied to every product.
PURCHASE_LINEAR_REGRESSION_SQL = f"""
WITH s AS ({_SPLIT}),
c AS (SELECT regr_slope(purchases, views) AS b, regr_intercept(purchases, views) AS a
      FROM s WHERE split = 'train')
SELECT product_id, split, views, purchases, a + b * views AS prediction FROM s, c"""


def _fit_and_predict(spark: SparkSession, data_dir: str, kind: str, save_as: str | None = None) -> DataFrame:
    checkpoint_dir(spark)
    split = _split_gold(spark, data_dir).checkpoint()
    model = fit_model(split.filter(F.col("split") == "train"), kind)
    if save_as is not None:
        save_model(model, model_dir(spark, save_as), FEATURES, split.schema)
    return predict(model, split).select("product_id", "split", "views", "purchases", "prediction")


def purchase_linear_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the line on train rows, save it with its inputs, predict every product."""
    return _fit_and_predict(spark, data_dir, "linear", save_as="purchase_linear")


def purchase_decision_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_predict(spark, data_dir, "decision_tree", save_as="purchase_decision_tree")


def purchase_random_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_and_predict(spark, data_dir, "random_forest", save_as="purchase_random_forest")


def batch_predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the held-out products with the line fitted on the rest."""
    checkpoint_dir(spark)
    split = _split_gold(spark, data_dir).checkpoint()
    model = fit_model(split.filter(F.col("split") == "train"), "linear")
    test = split.filter(F.col("split") == "test")
    return predict(model, test).select("product_id", "views", "purchases", "prediction")


# Held-out products scored by the train-row line.
BATCH_PREDICT_SQL = f"""
SELECT product_id, views, purchases, prediction
FROM ({PURCHASE_LINEAR_REGRESSION_SQL}) p WHERE split = 'test'"""


def r2_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """R-squared of the line's predictions on the held-out products."""
    return r2_on(purchase_linear_regression_job(spark, data_dir).filter(F.col("split") == "test"))


# 1 - SSE/SST over the test rows, and their number.
R2_HOLDOUT_SQL = f"""
WITH t AS (SELECT * FROM ({PURCHASE_LINEAR_REGRESSION_SQL}) p WHERE split = 'test')
SELECT 1 - sum((purchases - prediction) ^ 2)
           / NULLIF(sum((purchases - (SELECT avg(purchases) FROM t)) ^ 2), 0) AS r2,
       count(*) AS n_test
FROM t"""


MODEL_KINDS = ("linear", "decision_tree", "random_forest")


def compare_models(split: DataFrame, experiment: str = EXPERIMENT, save: bool = True) -> DataFrame:
    """Fit the three models on one split; one row per run with its test R²."""
    spark = split.sparkSession
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    rows = []
    for kind in MODEL_KINDS:
        model = fit_model(train, kind)
        if save:
            save_model(model, model_dir(spark, f"{experiment}/{kind}_model"), FEATURES, split.schema)
        r2 = r2_on(predict(model, test)).first()["r2"]
        rows.append((
            experiment, f"{kind}_model", kind,
            TREE_DEPTH if kind == "decision_tree" else None,
            FOREST_TREES if kind == "random_forest" else None,
            ",".join(FEATURES), r2,
        ))
    best = max(range(len(rows)), key=lambda i: (rows[i][6] is not None, rows[i][6] or 0.0, -i))
    out = [r + (i == best,) for i, r in enumerate(rows)]
    return spark.createDataFrame(
        out,
        "experiment string, run_name string, model_type string, max_depth int, n_estimators int, "
        "features string, r2 double, is_best boolean",
    )


def compare_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three models, append the runs to the results table, return them."""
    split = _split_gold(spark, data_dir).cache()
    try:
        runs = compare_models(split)
    finally:
        split.unpersist()
    append_table(runs.withColumn("recorded_at", F.current_timestamp()), RUNS_TABLE)
    return runs


def score_saved_model(spark: SparkSession, path: str, df: DataFrame) -> DataFrame:
    """Load a saved model, check ``df`` against its signature and score it."""
    model, signature = load_model(spark, path)
    check_signature(df, signature)
    return predict(model, df)


def score_saved_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the line, then load it and score every product."""
    gold = purchase_linear_regression_job(spark, data_dir).drop("split", "prediction")
    scored = score_saved_model(spark, model_dir(spark, "purchase_linear"), gold)
    return scored.select("product_id", "views", "prediction")


# The saved line applied to every product.
SCORE_SAVED_MODEL_SQL = f"""
SELECT product_id, views, prediction FROM ({PURCHASE_LINEAR_REGRESSION_SQL}) p"""
