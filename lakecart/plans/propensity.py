"""Which users buy in the two weeks after a cut-off, learnt from what they did before it."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.operators.cleaning import silver_strict
from lakecart.operators.sampling import TEST_SHARE, unit_hash
from lakecart.plans.models import model_dir, save_model
from lakecart.schemas import EVENT_TYPES
from lakecart.session import use_utc
from lakecart.sources.files import read_shop_table
from lakecart.sources.tables import replace_table

FEATURE_TABLE = "ml.user_features"
MODEL = "purchase_propensity"
#: The first moment that isn't known when users are scored.
CUTOFF = datetime(2025, 4, 1, tzinfo=timezone.utc)
#: Counts and days enter the model by their logarithm: the tenth view tells less than the first.
FEATURES = [*(f"{name}_events" for name in EVENT_TYPES), "active_days", "products", "spent", "days_since_last"]
#: Users who were last active longer ago than this, or never, count as this many days away.
LONGEST_DAYS = 60


def user_features(silver: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """One row per user of ``silver``: FEATURES over the user's events before the cut-off.

    Events are summed per user, product and day first, so a busy user's are spread
    over tasks, and distinct products and days need no sets.
    """
    known = F.col("event_time") < F.lit(cutoff)
    count = {name: F.count_if(known & (F.col("event_type") == name)) for name in EVENT_TYPES}
    spent = F.sum(F.when(known & (F.col("event_type") == "purchase"), F.col("price")).otherwise(0.0))
    parts = silver.groupBy("user_id", "product_id", "event_date").agg(
        *(value.alias(f"{name}_events") for name, value in count.items()),
        spent.alias("spent"),
        F.max(F.when(known, F.col("event_time"))).alias("last"),
    )
    sums = [F.sum(f"{name}_events").alias(f"{name}_events") for name in EVENT_TYPES]
    products = parts.groupBy("user_id", "product_id").agg(
        *sums, F.sum("spent").alias("spent"), F.max("last").alias("last")
    )
    days = parts.where("last IS NOT NULL").select("user_id", "event_date").distinct()
    days = days.groupBy("user_id").agg(F.count("*").alias("active_days"))
    away = F.date_diff(F.lit(cutoff), "last")
    return (
        products.groupBy("user_id")
        .agg(*sums, F.sum("spent").alias("spent"), F.max("last").alias("last"), F.count("last").alias("products"))
        .join(days, "user_id", "left")
        .withColumn("active_days", F.coalesce("active_days", F.lit(0)))
        .withColumn("days_since_last", F.least(F.coalesce(away, F.lit(LONGEST_DAYS)), F.lit(LONGEST_DAYS)))
        .select("user_id", *(F.log1p(F.col(name)).alias(name) for name in FEATURES))
    )


def buyers_after(silver: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Users with a purchase at the cut-off or later."""
    bought = (F.col("event_type") == "purchase") & (F.col("event_time") >= F.lit(cutoff))
    return silver.where(bought).select("user_id").distinct()


def score_propensity(features: DataFrame, buyers: DataFrame, model_path: str) -> DataFrame:
    """Each user's chance to buy, learnt from a repeatable 80 % of users: (user_id, bought, in_test, probability)."""
    labelled = (
        features.join(buyers.withColumn("bought", F.lit(True)), "user_id", "left")
        .withColumn("bought", F.coalesce("bought", F.lit(False)))
        .withColumn("in_test", unit_hash("user_id") < TEST_SHARE)
    )
    steps = [
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(regParam=0.001),
    ]
    train = labelled.where("NOT in_test").withColumn("label", F.col("bought").cast("double"))
    model = Pipeline(stages=steps).fit(train)
    save_model(model, model_path, FEATURES, features.schema)
    scored = model.transform(labelled)
    return scored.select("user_id", "bought", "in_test", vector_to_array("probability")[1].alias("probability"))


def purchase_propensity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of each base-month user to buy in the two weeks after, and whether the user did."""
    use_utc(spark)
    base, later = (silver_strict(read_shop_table(spark, data_dir, name)) for name in ("shop_events", "shop_events_update"))
    features = replace_table(user_features(base), FEATURE_TABLE)
    return score_propensity(features, buyers_after(later), model_dir(spark, MODEL))
