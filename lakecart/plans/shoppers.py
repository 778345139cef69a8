"""Jobs about what shoppers do over time: shared views, retention, carts left behind and reach.

Those over "all events" read the base month and the update files together, upserted
and cleaned as the refreshed gold table sees them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.functions import percent
from lakecart.operators.cleaning import silver_strict, strict_rules
from lakecart.operators.merge import merge_upsert
from lakecart.operators.together import viewed_together
from lakecart.plans.history import MERGE_UPSERT_SQL, typed_inputs
from lakecart.plans.sql_parts import STRICT_SILVER_SQL, strict_rules_sql
from lakecart.session import checkpoint_dir, use_utc
from lakecart.sources.files import read_shop_table
from lakecart.sources.tables import replace_table

REACH_TABLE = "gold.daily_reach"
#: Days that reach is asked for by default: a week, a month, and four weeks over its end.
PERIODS = (("2025-03-03", "2025-03-09"), ("2025-03-01", "2025-03-31"), ("2025-03-17", "2025-04-13"))
#: Log2 of a sketch's buckets: 4,096 of them keep errors near 2 %.
SKETCH_BITS = 12


def all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict silver rows of the base month with the update files upserted."""
    return strict_rules(merge_upsert(*typed_inputs(spark, data_dir)))


_ALL_EVENTS_SQL = strict_rules_sql(MERGE_UPSERT_SQL)


def viewed_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the ten products most strongly viewed in the same sessions."""
    use_utc(spark)
    checkpoint_dir(spark)
    views = silver_strict(read_shop_table(spark, data_dir, "shop_events")).where("event_type = 'view'")
    return viewed_together(views.select("user_session", "product_id").checkpoint())


# All pairs of products with a common session, ranked by the share of sessions that viewed both.
VIEWED_TOGETHER_SQL = f"""
WITH seen AS (SELECT DISTINCT user_session, product_id FROM ({STRICT_SILVER_SQL}) s
              WHERE event_type = 'view' AND user_session IS NOT NULL),
totals AS (SELECT product_id, count(*) AS n FROM seen GROUP BY product_id),
pairs AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS sessions_both
          FROM seen a JOIN seen b ON a.user_session = b.user_session AND a.product_id != b.product_id
          GROUP BY ALL),
scored AS (SELECT p.*, sessions_both / CAST(x.n + y.n - sessions_both AS DOUBLE) AS similarity
            FROM pairs p JOIN totals x ON x.product_id = p.product_id
            JOIN totals y ON y.product_id = p.other_product_id)
SELECT product_id,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_product_id) AS INTEGER) AS rank,
       other_product_id, sessions_both, similarity
FROM scored
QUALIFY rank <= 10"""


def weekly_retention(events: DataFrame) -> DataFrame:
    """Per week of users' first events: how many of them were active in each week from then on.

    Events are reduced to one row per user and week first. A user's first week is joined
    back to these, so no task holds all events of a user.
    """
    weeks = events.select("user_id", F.to_date(F.date_trunc("week", "event_time")).alias("week")).distinct()
    first = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    active = (
        weeks.join(first, "user_id")
        .groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
        .agg(F.count("*").alias("active_users"))
    )
    sizes = active.where("weeks_later = 0").select("cohort_week", F.col("active_users").alias("cohort_size"))
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "weeks_later", "active_users", "cohort_size", percent("active_users", "cohort_size").alias("retention")
    )


def weekly_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_retention(all_events(spark, data_dir))


# Users per first week and week of activity.
WEEKLY_RETENTION_SQL = f"""
WITH weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week FROM ({_ALL_EVENTS_SQL}) e),
first AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM first GROUP BY cohort_week)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) / 7 AS INTEGER) AS weeks_later,
       count(*) AS active_users, any_value(cohort_size) AS cohort_size,
       count(*) / CAST(any_value(cohort_size) AS DOUBLE) * 100 AS retention
FROM weeks JOIN first USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY ALL"""


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Products in users' carts that were neither removed nor bought since: (user, product, carted_at, price).

    Only the latest time of each kind of event matters, so partial sums per user and
    product are enough. Of cart events at the latest time, the highest price counts.
    """
    settles = F.col("event_type").isin("remove_from_cart", "purchase")
    latest = events.groupBy("user_id", "product_id").agg(
        F.max(F.when(F.col("event_type") == "cart", F.struct("event_time", "price"))).alias("cart"),
        F.max(F.when(settles, F.col("event_time"))).alias("settled_at"),
    )
    open_carts = latest.where("cart IS NOT NULL AND (settled_at IS NULL OR settled_at < cart.event_time)")
    return open_carts.select("user_id", "product_id", F.col("cart.event_time").alias("carted_at"), "cart.price")


def abandoned_carts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return abandoned_carts(all_events(spark, data_dir))


# Latest cart event per user and product without a removal or purchase at its time or later.
ABANDONED_CARTS_SQL = f"""
WITH e AS (SELECT user_id, product_id, event_type, event_time, price FROM ({_ALL_EVENTS_SQL}) x),
carts AS (SELECT user_id, product_id, max(event_time) AS carted_at FROM e WHERE event_type = 'cart' GROUP BY ALL)
SELECT c.user_id, c.product_id, c.carted_at,
       (SELECT max(price) FROM e WHERE e.event_type = 'cart' AND e.user_id = c.user_id
          AND e.product_id = c.product_id AND e.event_time = c.carted_at) AS price
FROM carts c
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.user_id = c.user_id AND e.product_id = c.product_id
                  AND e.event_type IN ('remove_from_cart', 'purchase') AND e.event_time >= c.carted_at)"""


def store_daily_reach(events: DataFrame, table: str = REACH_TABLE) -> DataFrame:
    """Store one sketch of viewers and one of buyers per product and day.

    Sketches have a bounded size and can be merged, so a user who comes back on
    another day is still counted once.
    """

    def sketch(event_type: str):
        return F.hll_sketch_agg(F.when(F.col("event_type") == event_type, F.col("user_id")), SKETCH_BITS)

    daily = events.groupBy("event_date", "product_id").agg(
        sketch("view").alias("viewers"), sketch("purchase").alias("buyers")
    )
    return replace_table(daily, table, ["event_date"])


def period_reach(daily: DataFrame, periods: Sequence[tuple[str, str]] = PERIODS) -> DataFrame:
    """Estimated distinct viewers and buyers per product in each period, from stored sketches alone.

    Periods are first and last day, both included, and may overlap.
    """
    days = daily.sparkSession.createDataFrame(list(dict.fromkeys(periods)), "first_day string, last_day string")
    days = days.select(F.col("first_day").cast("date"), F.col("last_day").cast("date"))
    within = F.col("event_date").between(F.col("first_day"), F.col("last_day"))
    return (
        daily.join(F.broadcast(days), within)
        .groupBy("first_day", "last_day", "product_id")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("viewers")).alias("approx_viewers"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )


def period_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach per product in three overlapping periods, after the daily sketches were stored."""
    return period_reach(store_daily_reach(all_events(spark, data_dir)))


# Exact distinct viewers and buyers, which the estimates come near to.
EXACT_REACH_SQL = f"""
SELECT CAST(p.a AS DATE) AS first_day, CAST(p.b AS DATE) AS last_day, product_id,
       count(DISTINCT CASE WHEN event_type = 'view' THEN user_id END) AS viewers,
       count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS buyers
FROM ({_ALL_EVENTS_SQL}) e JOIN (VALUES {", ".join(map(str, PERIODS))}) p(a, b)
  ON event_date BETWEEN CAST(p.a AS DATE) AND CAST(p.b AS DATE)
GROUP BY ALL"""
