"""Gold aggregates: product performance and product revenue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.functions import percent

VIEW = "view"
PURCHASE = "purchase"


def product_performance(
    silver: DataFrame,
    keys: Sequence[str] = ("product_id",),
    user: str = "user_id",
) -> DataFrame:
    """Distinct viewers and buyers, purchase revenue and conversion per key.

    ``views`` and ``purchases`` count distinct users with a row whose type is
    exactly 'view' or 'purchase'; ``revenue`` sums purchase prices (NULL with
    no purchase); ``conversion_rate`` is purchases / views * 100 (NULL with no
    viewers).

    The distinct counts are computed in two partially aggregated steps rather
    than with ``count(DISTINCT ...)``: first one row per (key, user), which
    spreads a hot product over its many users, then one row per key from
    those flags. Both steps combine on the map side, so no task receives all
    rows of a popular product.
    """
    keys = list(keys)
    is_view = (F.col("event_type") == VIEW) & F.col(user).isNotNull()
    is_buy = (F.col("event_type") == PURCHASE) & F.col(user).isNotNull()
    per_user = silver.groupBy(*keys, user).agg(
        F.bool_or(is_view).alias("_viewed"),
        F.bool_or(is_buy).alias("_bought"),
        F.sum(F.when(F.col("event_type") == PURCHASE, F.col("price"))).alias("_revenue"),
    )
    per_key = per_user.groupBy(*keys).agg(
        F.count_if(F.col("_viewed")).alias("views"),
        F.count_if(F.col("_bought")).alias("purchases"),
        F.sum("_revenue").alias("revenue"),
    )
    return per_key.withColumn("conversion_rate", percent("purchases", "views"))


def product_revenue(
    silver: DataFrame,
    keys: Sequence[str] = ("product_id", "product_name"),
    event_types: Sequence[str] | None = None,
) -> DataFrame:
    """Sum of prices per key as ``total_revenue``.

    By default every event type counts, views included, as the lenient job
    defines it; pass ``event_types=["purchase"]`` for sales only.
    """
    df = silver if event_types is None else silver.filter(F.col("event_type").isin(*event_types))
    return df.groupBy(*keys).agg(F.sum("price").alias("total_revenue"))
