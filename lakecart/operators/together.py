"""Products that are viewed in the same sessions: an exact top-k set-similarity join.

Two products are as similar as the sessions that viewed both are many among those that
viewed either. Most sessions view few products, so their pairs are simply counted. A
long session has pairs in the square of its products. Its products are dealt into
blocks, and each pair of blocks is a piece of work of its own. Before they are counted,
pairs of long sessions are left out if even meeting in all of them couldn't bring either
product into the other's top k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Products of a session, or of a block of a long one.
BLOCK_PRODUCTS = 100


def _similarity(both, first, second):
    return both / (first + second - both)


def _best(pairs: DataFrame, k: int) -> DataFrame:
    """Each product's k most similar others, from pairs in both directions, with their rank."""
    order = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "other_product_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _both_directions(pairs: DataFrame) -> DataFrame:
    sides = F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id")),
    )
    return pairs.withColumn("side", F.explode(sides)).select("side.*", "sessions_both", "similarity")


def viewed_together(
    views: DataFrame,
    k: int = 10,
    session: str = "user_session",
    block_products: int = BLOCK_PRODUCTS,
) -> DataFrame:
    """For each product its k most similar others: (product_id, rank, other_product_id, sessions_both, similarity).

    ``views`` are view events; repeated views of a session count once, and rows
    without a session don't count. Equal similarities rank by product. ``views``
    is read several times, so store it first if it is costly to compute.
    """
    seen = views.where(F.col(session).isNotNull()).select(F.col(session).alias("s"), F.col("product_id").alias("p")).distinct()
    blocks = F.ceil(F.col("size") / block_products).cast("int")
    sized = seen.join(seen.groupBy("s").agg(F.count("*").alias("size")), "s").withColumn("blocks", blocks)
    totals = sized.groupBy("p").agg(
        F.count("*").alias("n"), F.count_if(F.col("blocks") > 1).alias("n_long")
    )

    short = sized.where("blocks = 1").select("s", "p")
    met = short.withColumnRenamed("p", "a").join(short.withColumnRenamed("p", "b"), "s").where("a < b")
    counted = met.groupBy("a", "b").agg(F.count("*").alias("sessions_both"))

    def with_totals(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(totals.select(F.col("p").alias(side), F.col("n").alias(f"n_{side}")), side)
        return pairs.withColumn("similarity", _similarity(F.col("sessions_both"), F.col("n_a"), F.col("n_b")))

    # What short sessions alone give is the least that a pair reaches in the end.
    sure = _best(_both_directions(with_totals(counted)), k).where(F.col("rank") == k)
    least = totals.join(sure.select(F.col("product_id").alias("p"), F.col("similarity").alias("least")), "p", "left")
    long = sized.where("blocks > 1").join(least.fillna(0.0, ["least"]), "p")
    own = F.pmod(F.xxhash64("p"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    # A product goes to each pair of blocks that has its own as the first or as the second.
    dealt = long.withColumn("own", own).withColumn("other", F.explode(every))
    key = [F.col("s"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), F.col("own")]
    sides = [
        dealt.select(*key, *(F.col(c).alias(f"{c}_{side}") for c in ("p", "n", "n_long", "least")))
        .withColumnRenamed("own", f"own_{side}")
        for side in ("a", "b")
    ]
    most = F.least(F.col("n_a") - F.col("n_long_a"), F.col("n_b") - F.col("n_long_b")) + F.least("n_long_a", "n_long_b")
    reach = _similarity(most, F.col("n_a"), F.col("n_b"))
    met_long = (
        sides[0]
        .join(sides[1], ["s", "i", "j"])
        # Within a block each pair meets once; across blocks only if the products are from different ones.
        .where("p_a < p_b AND (i = j OR own_a != own_b)")
        .where((reach >= F.col("least_a")) | (reach >= F.col("least_b")))
        .groupBy(F.col("p_a").alias("a"), F.col("p_b").alias("b"))
        .agg(F.count("*").alias("sessions_both"))
    )
    all_counted = counted.unionByName(met_long).groupBy("a", "b").agg(F.sum("sessions_both").alias("sessions_both"))
    return _best(_both_directions(with_totals(all_counted)), k).select(
        "product_id", "rank", "other_product_id", "sessions_both", "similarity"
    )
