"""Review sentiment: train, apply and record a text classifier.

The classifier is an MLlib pipeline: a tokenizer that lower-cases and splits
on anything that is not a letter or digit (so case and padding never matter),
hashed term frequencies, IDF weights and logistic regression. All stages run
on the executors; the driver only holds the fitted coefficients.

A pretrained model from elsewhere is a table of terms and weights, which
``score_with_term_weights`` applies as it is.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.operators.sampling import SPLIT_SEED, TEST_SHARE, split_by_key
from lakecart.plans.models import model_dir
from lakecart.sources.files import read_shop_table
from lakecart.sources.tables import append_table

POSITIVE = "POSITIVE"
NEGATIVE = "NEGATIVE"
HASH_FEATURES = 1 << 18
TOKEN_PATTERN = r"[^\p{L}\p{N}]+"
EXPERIMENT = "review_sentiment"
RUN_NAME = "sentiment_v1"
MODEL_TYPE = "logistic_regression"
RUNS_TABLE = "ml.sentiment_runs"


def clean_text(c: str | Column) -> Column:
    """Text without surrounding white space and case; NULL when nothing is left.

    Upper case comes first: some letters, such as ß, have none of their own, and a text
    must read the same whether it was written in upper case or not.
    """
    col = F.col(c) if isinstance(c, str) else c
    # Stripped in between, since Spark reads lower(upper(x)) as lower(x).
    stripped = F.lower(F.regexp_replace(F.upper(col), r"^\s+|\s+$", ""))
    return F.when(F.length(stripped) > 0, stripped)


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with a label and some text, with ``label`` 1.0 for positive."""
    return (
        reviews.withColumn("text", clean_text("review_text"))
        .filter(F.col("sentiment").isNotNull() & F.col("text").isNotNull())
        .withColumn("label", (F.col("sentiment") == POSITIVE).cast("double"))
    )


def sentiment_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=TOKEN_PATTERN,
                           gaps=True, toLowercase=True, minTokenLength=1),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=HASH_FEATURES),
            IDF(inputCol="tf", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )


def train_classifier(reviews: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE):
    """Fit on the train share of labelled reviews (split by review id).

    Returns the model and one row of ``n_train``, ``n_test`` and ``accuracy``
    on the held-out share.
    """
    data = split_by_key(labelled_reviews(reviews), "review_id", test_share, seed).cache()
    train = data.filter(F.col("split") == "train")
    test = data.filter(F.col("split") == "test")
    try:
        model = sentiment_pipeline().fit(train)
        scored = model.transform(test)
        stats = scored.agg(
            F.count(F.lit(1)).alias("n_test"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        ).first()
        n_train = train.count()
    finally:
        data.unpersist()
    spark = reviews.sparkSession
    metrics = spark.createDataFrame(
        [(n_train, stats["n_test"], stats["accuracy"])], "n_train bigint, n_test bigint, accuracy double"
    )
    return model, metrics


def classify(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """``review_id, label, score`` per review; NULL label and score without text."""
    prepared = reviews.select("review_id", clean_text("review_text").alias("text"))
    scored = model.transform(prepared.withColumn("text", F.coalesce("text", F.lit(""))))
    has_text = F.length(F.col("text")) > 0
    prob = vector_to_array("probability")
    return scored.select(
        "review_id",
        F.when(has_text, F.when(F.col("prediction") == 1.0, POSITIVE).otherwise(NEGATIVE)).alias("label"),
        F.when(has_text, F.array_max(prob)).alias("score"),
    )


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_shop_table(spark, data_dir, "product_reviews")


def review_sentiment_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of labelled reviews, save the classifier, report held-out accuracy."""
    model, metrics = train_classifier(_reviews(spark, data_dir))
    model.write().overwrite().save(model_dir(spark, f"{EXPERIMENT}/{RUN_NAME}"))
    return metrics


def review_sentiment_classify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, then label every review with the saved one."""
    review_sentiment_train_job(spark, data_dir)
    saved = PipelineModel.load(model_dir(spark, f"{EXPERIMENT}/{RUN_NAME}"))
    return classify(saved, _reviews(spark, data_dir))


def sentiment_run_record_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save the classifier with the run and append the run's measured metrics."""
    model, metrics = train_classifier(_reviews(spark, data_dir))
    model.write().overwrite().save(model_dir(spark, f"{EXPERIMENT}/{RUN_NAME}"))
    record = metrics.select(
        F.lit(EXPERIMENT).alias("experiment"),
        F.lit(RUN_NAME).alias("run_name"),
        F.lit(MODEL_TYPE).alias("model_type"),
        "n_train",
        "n_test",
        "accuracy",
    )
    row = record.first()
    fixed = spark.createDataFrame([tuple(row)], record.schema)
    append_table(fixed.withColumn("recorded_at", F.current_timestamp()), RUNS_TABLE)
    return fixed


def score_with_term_weights(reviews: DataFrame, model: DataFrame) -> DataFrame:
    """Label reviews with a pretrained linear model given as (term, weight).

    Terms are lower-case words, pairs of neighbouring words joined by one space, and
    ``<intercept>``. Each occurrence of a term adds its weight. Reviews without a word
    get NULL label and score. ``review_id`` is unique.
    """
    words = F.regexp_extract_all(F.lower("review_text"), F.lit(r"\p{L}+"), F.lit(0))
    texts = reviews.select("review_id", words.alias("words"))
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.concat(a, F.lit(" "), b))
    terms = texts.select("review_id", F.explode(F.concat("words", pairs)).alias("term"))
    sums = terms.join(model, "term").groupBy("review_id").agg(F.sum("weight").alias("sum"))
    intercept = model.filter(F.col("term") == "<intercept>").agg(F.sum("weight").alias("intercept"))
    z = F.coalesce("sum", F.lit(0.0)) + F.coalesce(F.lit(intercept.first()["intercept"]).cast("double"), F.lit(0.0))
    has_words = F.size("words") > 0
    return texts.join(sums, "review_id", "left").select(
        "review_id",
        F.when(has_words, F.when(z >= 0, POSITIVE).otherwise(NEGATIVE)).alias("label"),
        F.when(has_words, 1 / (1 + F.exp(-F.abs(z)))).alias("score"),
    )


def pretrained_sentiment_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every review with the user's pretrained model; it fails if there is none."""
    return score_with_term_weights(_reviews(spark, data_dir), spark.read.parquet(f"{data_dir}/text_model.parquet"))


# The weights of each review's words and neighbouring pairs, added to the intercept.
PRETRAINED_SENTIMENT_SCORING_SQL = r"""
WITH t AS (SELECT review_id, coalesce(regexp_extract_all(lower(review_text), '\p{L}+'), []) AS w FROM product_reviews),
terms AS (
  SELECT review_id, unnest(list_concat(w, list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1]))) AS term FROM t),
sums AS (SELECT review_id, sum(weight) AS s FROM terms JOIN text_model USING (term) GROUP BY review_id),
z AS (
  SELECT review_id, len(w) > 0 AS has_words,
         coalesce(s, 0) + (SELECT weight FROM text_model WHERE term = '<intercept>') AS z
  FROM t LEFT JOIN sums USING (review_id))
SELECT review_id,
       CASE WHEN has_words THEN CASE WHEN z >= 0 THEN 'POSITIVE' ELSE 'NEGATIVE' END END AS label,
       CASE WHEN has_words THEN 1 / (1 + exp(-abs(z))) END AS score
FROM z"""
