"""Report jobs over the base-month event file and the product list.

Each job cleans ``shop_events`` through strict silver in the same plan, with
no table written, and computes its report. Catalyst prunes the columns a
report does not need down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.functions import parse_number
from lakecart.operators import reports as R
from lakecart.operators.cleaning import silver_strict
from lakecart.operators.performance import product_performance
from lakecart.plans.sql_parts import (
    GOLD_DAILY_SQL,
    GOLD_PERFORMANCE_SQL,
    STRICT_SILVER_SQL,
    round2_sql,
)
from lakecart.session import use_utc
from lakecart.sources.files import read_shop_table

DAILY_KEYS = ("event_date", "category_code", "product_id")


def strict_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict silver rows of the base-month events, computed in the plan."""
    use_utc(spark)
    return silver_strict(read_shop_table(spark, data_dir, "shop_events"))


def gold_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_performance(strict_events(spark, data_dir))


def gold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_performance(strict_events(spark, data_dir), keys=DAILY_KEYS)


# Five (product, brand) pairs with the highest purchase revenue.
TOP_PURCHASED_SQL = f"""
SELECT product_id, brand, sum(price) AS revenue
FROM ({STRICT_SILVER_SQL}) s
WHERE event_type = 'purchase'
GROUP BY product_id, brand
ORDER BY revenue DESC, product_id ASC, brand ASC NULLS FIRST
LIMIT 5"""


def top_purchased_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_purchased(strict_events(spark, data_dir), k=5)


# Per category, event counts by type (zero as NULL) and purchase per view events.
CATEGORY_CONVERSION_SQL = f"""
SELECT category_code,
       CAST(NULLIF(count(CASE WHEN event_type = 'view' THEN 1 END), 0) AS BIGINT) AS "view",
       CAST(NULLIF(count(CASE WHEN event_type = 'cart' THEN 1 END), 0) AS BIGINT) AS cart,
       CAST(NULLIF(count(CASE WHEN event_type = 'remove_from_cart' THEN 1 END), 0) AS BIGINT) AS remove_from_cart,
       CAST(NULLIF(count(CASE WHEN event_type = 'purchase' THEN 1 END), 0) AS BIGINT) AS purchase,
       CAST(NULLIF(count(CASE WHEN event_type = 'purchase' THEN 1 END), 0) AS DOUBLE)
         / NULLIF(count(CASE WHEN event_type = 'view' THEN 1 END), 0) * 100 AS conversion_rate
FROM ({STRICT_SILVER_SQL}) s
GROUP BY category_code"""


def category_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_conversion(strict_events(spark, data_dir))


# Total purchase revenue, rounded to cents.
TOTAL_REVENUE_SQL = f"""
SELECT {round2_sql("sum(revenue)")} AS total_revenue
FROM ({GOLD_PERFORMANCE_SQL}) g"""


def total_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.total_revenue(gold_performance(spark, data_dir))


# Ten products with the highest revenue rounded to cents.
REVENUE_RANKING_SQL = f"""
SELECT product_id, {round2_sql("revenue")} AS revenue
FROM ({GOLD_PERFORMANCE_SQL}) g
ORDER BY revenue DESC NULLS LAST, product_id ASC
LIMIT 10"""


def revenue_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.revenue_ranking(gold_performance(spark, data_dir), label="product_id", k=10)


# Ten products with the largest percentage of total revenue.
REVENUE_SHARE_SQL = f"""
WITH g AS ({GOLD_PERFORMANCE_SQL})
SELECT product_id, {round2_sql("revenue / (SELECT sum(revenue) FROM g) * 100")} AS revenue_percentage
FROM g
ORDER BY revenue_percentage DESC NULLS LAST, product_id ASC
LIMIT 10"""


def revenue_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.revenue_share(gold_performance(spark, data_dir), label="product_id", k=10)


# Daily revenue with the mean over the current and six preceding days present.
DAILY_REVENUE_MA7_SQL = f"""
SELECT event_date, rev,
       avg(rev) OVER (ORDER BY event_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7
FROM (SELECT event_date, sum(revenue) AS rev FROM ({GOLD_DAILY_SQL}) g GROUP BY event_date) d
ORDER BY event_date"""


def daily_revenue_ma7_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_revenue_ma7(gold_daily(spark, data_dir))


# Per category, summed daily viewers and buyers and their rounded ratio.
CATEGORY_FUNNEL_SQL = f"""
SELECT category_code, views, purchases,
       {round2_sql("CAST(purchases * 100 AS DOUBLE) / NULLIF(views, 0)")} AS conversion_rate
FROM (SELECT category_code, CAST(sum(views) AS BIGINT) AS views,
             CAST(sum(purchases) AS BIGINT) AS purchases
      FROM ({GOLD_DAILY_SQL}) g GROUP BY category_code) c
ORDER BY conversion_rate DESC NULLS LAST, category_code ASC NULLS FIRST"""


def category_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_funnel(gold_daily(spark, data_dir))


# Event counts by weekend flag and exact type.
WEEKEND_ACTIVITY_SQL = f"""
SELECT dayofweek(event_time) IN (0, 6) AS is_weekend, event_type, count(*) AS count
FROM ({STRICT_SILVER_SQL}) s
GROUP BY 1, 2
ORDER BY 1, 2"""


def weekend_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weekend_activity(strict_events(spark, data_dir))


# Per event: hour, weekday, log price and seconds since the user's first event.
EVENT_FEATURES_SQL = f"""
SELECT user_session, event_time, user_id, price, ln(price + 1) AS price_log,
       CAST(hour(event_time) AS INTEGER) AS hour,
       CAST(dayofweek(event_time) + 1 AS INTEGER) AS day_of_week,
       CAST(epoch(event_time) - epoch(min(event_time) OVER (PARTITION BY user_id)) AS BIGINT)
         AS time_since_first_view
FROM ({STRICT_SILVER_SQL}) s"""


def event_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.event_features(strict_events(spark, data_dir))


# Five products with the highest conversion rate, NULL rates last.
TOP_CONVERSION_SQL = f"""
SELECT product_id, conversion_rate
FROM ({GOLD_PERFORMANCE_SQL}) g
ORDER BY conversion_rate DESC NULLS LAST, product_id ASC
LIMIT 5"""


def top_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_conversion(gold_performance(spark, data_dir), k=5)


# Sum of per-product buyer counts.
TOTAL_PURCHASES_SQL = f"""
SELECT CAST(sum(purchases) AS BIGINT) AS total_purchases FROM ({GOLD_PERFORMANCE_SQL}) g"""


def total_purchases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.total_purchases(gold_performance(spark, data_dir))


# Per day, summed buyer counts of the daily gold table.
DAILY_PURCHASE_TREND_SQL = f"""
SELECT event_date, CAST(sum(purchases) AS BIGINT) AS total_purchases
FROM ({GOLD_DAILY_SQL}) g GROUP BY event_date ORDER BY event_date"""


def daily_purchase_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.total_purchases(gold_daily(spark, data_dir), by=["event_date"])


# Users with a view and no purchase.
VIEWED_NEVER_PURCHASED_SQL = f"""
SELECT user_id FROM ({STRICT_SILVER_SQL}) s
GROUP BY user_id
HAVING count(CASE WHEN event_type = 'view' THEN 1 END) > 0
   AND count(CASE WHEN event_type = 'purchase' THEN 1 END) = 0"""


def viewed_never_purchased_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.viewed_never_purchased(strict_events(spark, data_dir))


# Per event, the user's number of events at or before its time.
RUNNING_EVENT_COUNT_SQL = f"""
SELECT user_session, event_time, user_id,
       count(*) OVER (PARTITION BY user_id ORDER BY event_time
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_events
FROM ({STRICT_SILVER_SQL}) s"""


def running_event_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.running_event_count(strict_events(spark, data_dir))


def latest_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.latest_events(strict_events(spark, data_dir), k=5)


# Raw counts per exact event type text.
EVENT_TYPE_COUNTS_SQL = """
SELECT event_type, count(*) AS count FROM shop_events GROUP BY event_type"""


def event_type_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.group_count(read_shop_table(spark, data_dir, "shop_events"), "event_type")


# Rows in the raw event file.
EVENT_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM shop_events"


def event_row_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.row_count(read_shop_table(spark, data_dir, "shop_events"))


# Count, mean, sample standard deviation, minimum and maximum of clean prices.
PRICE_DESCRIBE_SQL = f"""
SELECT count(price) AS count, avg(price) AS mean, stddev_samp(price) AS stddev,
       min(price) AS min, max(price) AS max
FROM ({STRICT_SILVER_SQL}) s"""


def price_describe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.describe_column(strict_events(spark, data_dir), "price")


# Pearson correlation of price and user id over clean events.
PRICE_USER_CORRELATION_SQL = f"""
SELECT CASE WHEN stddev_samp(price) > 0 AND stddev_samp(CAST(user_id AS DOUBLE)) > 0
            THEN corr(price, CAST(user_id AS DOUBLE)) END AS correlation
FROM ({STRICT_SILVER_SQL}) s
WHERE price IS NOT NULL AND user_id IS NOT NULL"""


def price_user_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.pearson(strict_events(spark, data_dir), "price", "user_id")


def approx_product_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct viewers and buyers per product (HyperLogLog++ sketches)."""
    from lakecart.operators.approx import approx_reach

    return approx_reach(strict_events(spark, data_dir))


def approx_price_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles and 95th percentile per category."""
    from lakecart.operators.approx import price_quantiles

    return price_quantiles(strict_events(spark, data_dir))


# ---- the product list export ----

CATALOG_COLUMNS_SQL = "SELECT product_id, product_name, product_category FROM product_catalog"


def catalog_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_shop_table(spark, data_dir, "product_catalog").select(
        "product_id", "product_name", "product_category"
    )


_CATALOG_PRICE_SQL = (
    "CASE WHEN regexp_matches(price, '^\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?\\s*$') "
    "THEN TRY_CAST(trim(price, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END"
)

# Listed products priced above 300.
CATALOG_PRICE_FILTER_SQL = f"""
SELECT product_id, product_name, product_category, price
FROM product_catalog WHERE {_CATALOG_PRICE_SQL} > 300"""


def catalog_price_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = read_shop_table(spark, data_dir, "product_catalog")
    return catalog.filter(parse_number("price") > 300)


# Ten dearest listed products by numeric price.
CATALOG_TOP_PRICES_SQL = f"""
SELECT product_id, product_name, product_category, price, {_CATALOG_PRICE_SQL} AS price_value
FROM product_catalog
ORDER BY price_value DESC NULLS LAST, product_id ASC NULLS FIRST, product_name ASC NULLS FIRST,
         product_category ASC NULLS FIRST, price ASC NULLS FIRST
LIMIT 10"""


def catalog_top_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = read_shop_table(spark, data_dir, "product_catalog")
    return (
        catalog.withColumn("price_value", parse_number("price"))
        .orderBy(
            F.col("price_value").desc_nulls_last(),
            *[F.col(c).asc_nulls_first() for c in ("product_id", "product_name", "product_category", "price")],
        )
        .limit(10)
    )


# Listed products per category text.
CATALOG_CATEGORY_COUNTS_SQL = """
SELECT product_category, count(*) AS count FROM product_catalog GROUP BY product_category"""


def catalog_category_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.group_count(read_shop_table(spark, data_dir, "product_catalog"), "product_category")


def preview_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten rows of the landed base-month file, for a first look."""
    return read_shop_table(spark, data_dir, "shop_events").limit(10)


# ---- the update period joined to the base month on the user ----

_UPD = ", ".join(
    f"u.{c} AS upd_{c}" for c in ("event_time", "event_type", "product_id", "category_id",
                                  "category_code", "brand", "price", "user_id", "user_session",
                                  "source_file")
)
_BASE = ", ".join(
    f"b.{c} AS base_{c}" for c in ("event_time", "event_type", "product_id", "category_id",
                                   "category_code", "brand", "price", "user_id", "user_session",
                                   "source_file")
)


def _user_join_sql(how: str) -> str:
    return (f"SELECT {_UPD}, {_BASE} FROM shop_events_update u {how} JOIN shop_events b "
            f"ON u.user_id = b.user_id")


# Every update-period event paired with every base-month event of its user.
USER_JOIN_INNER_SQL = _user_join_sql("INNER")
USER_JOIN_LEFT_SQL = _user_join_sql("LEFT")
USER_JOIN_RIGHT_SQL = _user_join_sql("RIGHT")
USER_JOIN_FULL_SQL = _user_join_sql("FULL OUTER")


def _user_join(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    from lakecart.operators.joins import join_periods

    later = read_shop_table(spark, data_dir, "shop_events_update")
    earlier = read_shop_table(spark, data_dir, "shop_events")
    return join_periods(later, earlier, how)


def user_join_inner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _user_join(spark, data_dir, "inner")


def user_join_left_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _user_join(spark, data_dir, "left")


def user_join_right_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _user_join(spark, data_dir, "right")


def user_join_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _user_join(spark, data_dir, "full")
