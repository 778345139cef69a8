"""Product performance that takes corrections without a recount.

Distinct counts can't be lowered from their own value: whether a product loses a
viewer depends on the user's other views. So the rows behind each count are kept as
signed sums per day, category, product and user, one set per load. A load's own sums,
added to the earlier ones of the same users and products, show which users began or
ceased to count, and only that is added to the totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.functions import percent
from lakecart.operators.performance import PURCHASE, VIEW

ACTIVITY_KEYS = ["event_date", "category_code", "product_id", "user_id"]
SUMS = ["events", "view_events", "purchase_events", "revenue"]


def summarise_activity(signed: DataFrame) -> DataFrame:
    """Signed sums of silver rows per day, category, product and user; ``_sign`` is 1 or -1."""
    sign = F.col("_sign")
    bought = F.col("event_type") == PURCHASE
    return signed.groupBy(*ACTIVITY_KEYS).agg(
        F.sum(sign).alias("events"),
        F.sum(F.when(F.col("event_type") == VIEW, sign).otherwise(0)).alias("view_events"),
        F.sum(F.when(bought, sign).otherwise(0)).alias("purchase_events"),
        F.sum(F.when(bought, sign * F.col("price")).otherwise(0.0)).alias("revenue"),
    )


def earlier_activity(activity: DataFrame, change: DataFrame) -> DataFrame:
    """The earlier sums of users and products that a change touches; the others aren't shuffled."""
    touched = change.select("product_id", "user_id").distinct()
    return activity.join(touched, ["product_id", "user_id"], "left_semi")


def performance_change(earlier: DataFrame, change: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What a change adds to each key's totals: viewers, buyers, revenue and rows, all signed."""
    both = earlier.withColumn("_new", F.lit(0)).unionByName(change.withColumn("_new", F.lit(1)))
    before = [F.sum(F.when(F.col("_new") == 0, F.col(c)).otherwise(0)).alias(f"_old_{c}") for c in SUMS[1:3]]
    own = [F.sum(F.when(F.col("_new") == 1, F.col(c)).otherwise(0)).alias(c) for c in SUMS]
    users = both.groupBy(*keys, "user_id").agg(*before, *own)

    def joined(c: str):
        return (F.col(f"_old_{c}") + F.col(c) > 0).cast("int") - (F.col(f"_old_{c}") > 0).cast("int")

    return users.groupBy(*keys).agg(
        F.sum(joined("view_events")).alias("views"),
        F.sum(joined("purchase_events")).alias("purchases"),
        *(F.sum(c).alias(c) for c in ("events", "purchase_events", "revenue")),
    )


def performance_of_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Product performance from the changes of all loads; keys without rows left have none."""
    totals = changes.groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in ("views", "purchases", "revenue", "events", "purchase_events"))
    )
    return totals.where("events > 0").select(
        *keys,
        "views",
        "purchases",
        F.when(F.col("purchase_events") > 0, F.col("revenue")).alias("revenue"),
        percent("purchases", "views").alias("conversion_rate"),
    )
