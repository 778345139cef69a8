"""Approximate aggregates for very large event tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches: two standard
# errors stay within 6%, and each sketch is about 1.5 KB.
REACH_RSD = 0.03

# Quantiles reported per category, and the accuracy of their sketches
# (rank error about 1 / accuracy of the group size).
QUANTILES = (0.25, 0.5, 0.75, 0.95)
QUANTILE_ACCURACY = 10000


def approx_reach(silver: DataFrame, key: str = "product_id") -> DataFrame:
    """Estimated distinct viewers and buyers per key.

    HyperLogLog++ sketches merge on the map side, so a popular product costs
    one small sketch per task instead of a shuffle of its distinct users.
    Small groups are estimated by linear counting, which is near exact, and a
    group with no qualifying user is estimated as 0.
    """
    viewer = F.when(F.col("event_type") == "view", F.col("user_id"))
    buyer = F.when(F.col("event_type") == "purchase", F.col("user_id"))
    return silver.groupBy(key).agg(
        F.approx_count_distinct(viewer, REACH_RSD).alias("approx_viewers"),
        F.approx_count_distinct(buyer, REACH_RSD).alias("approx_buyers"),
    )


def price_quantiles(
    silver: DataFrame,
    key: str = "category_code",
    quantiles: Sequence[float] = QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Exact row count and estimated price quantiles per key (NULL key a group)."""
    est = F.percentile_approx("price", list(quantiles), accuracy)
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    agg = silver.groupBy(key).agg(F.count(F.lit(1)).alias("n"), est.alias("_q"))
    return agg.select(key, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
