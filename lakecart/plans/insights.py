"""Further shop reports: revenue per listed category, session funnel, late rows.

``catalog_category_revenue`` joins events to the product list. The list grows
with the product range, not with event volume, but is not bounded, so the
join carries no broadcast hint: adaptive execution broadcasts it when its
measured size is under the session's threshold and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.operators.cleaning import type_events
from lakecart.plans.reports import strict_events
from lakecart.plans.sql_parts import STRICT_SILVER_SQL, typed_events_sql
from lakecart.session import use_utc
from lakecart.sources.files import read_shop_table

UNCATEGORISED = "Uncategorised"
UNLISTED = "Unlisted"


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """One row per numeric product id with one category.

    Ids are trimmed and read as numbers, so ' 1002906 ' and '01001091' match
    the events' ids. A product listed several times takes its smallest named
    category; NULL and 'uncategorised' count as no category.
    """
    named = F.when(F.lower(F.trim("product_category")) != "uncategorised", F.col("product_category"))
    return (
        catalog.select(F.trim("product_id").try_cast("bigint").alias("product_id"), named.alias("_cat"))
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.coalesce(F.min("_cat"), F.lit(UNCATEGORISED)).alias("product_category"))
    )


def category_revenue(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Purchase events, distinct buyers and revenue per listed product category."""
    purchases = silver.filter(F.col("event_type") == "purchase").select("product_id", "user_id", "price")
    listed = purchases.join(clean_catalog(catalog), "product_id", "left").withColumn(
        "product_category", F.coalesce("product_category", F.lit(UNLISTED))
    )
    per_user = listed.groupBy("product_category", "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_rev")
    )
    return per_user.groupBy("product_category").agg(
        F.sum("_n").alias("purchase_events"),
        F.count(F.lit(1)).alias("buyers"),
        F.sum("_rev").alias("revenue"),
    )


def catalog_category_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase revenue per listed category of the product list, unlisted products apart."""
    return category_revenue(strict_events(spark, data_dir), read_shop_table(spark, data_dir, "product_catalog"))


# Purchases of strict silver per category of the cleaned product list.
CATALOG_CATEGORY_REVENUE_SQL = f"""
WITH cat AS (
  SELECT TRY_CAST(trim(product_id) AS BIGINT) AS product_id,
         coalesce(min(CASE WHEN lower(trim(product_category)) <> 'uncategorised' THEN product_category END),
                  '{UNCATEGORISED}') AS product_category
  FROM product_catalog WHERE TRY_CAST(trim(product_id) AS BIGINT) IS NOT NULL
  GROUP BY 1),
p AS (SELECT s.user_id, s.price, coalesce(c.product_category, '{UNLISTED}') AS product_category
      FROM ({STRICT_SILVER_SQL}) s LEFT JOIN cat c ON c.product_id = s.product_id
      WHERE s.event_type = 'purchase')
SELECT product_category, CAST(count(*) AS BIGINT) AS purchase_events,
       CAST(count(DISTINCT user_id) AS BIGINT) AS buyers, sum(price) AS revenue
FROM p GROUP BY product_category"""


def session_funnel(silver: DataFrame) -> DataFrame:
    """Per day: sessions, and how many of them viewed, carted and purchased.

    Each session counts on every UTC day it has events. Rows without a
    session are left out.
    """
    per_session = (
        silver.filter(F.col("user_session").isNotNull())
        .groupBy("event_date", "user_session")
        .agg(
            F.bool_or(F.col("event_type") == "view").alias("_v"),
            F.bool_or(F.col("event_type") == "cart").alias("_c"),
            F.bool_or(F.col("event_type") == "purchase").alias("_p"),
        )
    )
    return (
        per_session.groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if("_v").alias("viewing_sessions"),
            F.count_if("_c").alias("carting_sessions"),
            F.count_if("_p").alias("purchasing_sessions"),
        )
        .withColumn("purchase_share", F.try_divide(F.col("purchasing_sessions") * 100.0, F.col("sessions")))
        .orderBy("event_date")
    )


def session_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sessions and the share that reached a purchase."""
    return session_funnel(strict_events(spark, data_dir))


# Per day: sessions and those with a view, cart and purchase event.
SESSION_FUNNEL_SQL = f"""
WITH s AS (
  SELECT event_date, user_session,
         bool_or(event_type = 'view') AS v, bool_or(event_type = 'cart') AS c,
         bool_or(event_type = 'purchase') AS p
  FROM ({STRICT_SILVER_SQL}) x WHERE user_session IS NOT NULL GROUP BY 1, 2)
SELECT event_date, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE v) AS BIGINT) AS viewing_sessions,
       CAST(count(*) FILTER (WHERE c) AS BIGINT) AS carting_sessions,
       CAST(count(*) FILTER (WHERE p) AS BIGINT) AS purchasing_sessions,
       count(*) FILTER (WHERE p) * 100.0 / count(*) AS purchase_share
FROM s GROUP BY event_date ORDER BY event_date"""

# Days each update file is meant to cover, from the date in its name.
FILE_PERIOD_DAYS = 2
FILE_DATE_PATTERN = r"(\d{4})_(\d{2})_(\d{2})"


def late_rows(updates: DataFrame, base: DataFrame) -> DataFrame:
    """Per update file: rows, rows dated before its period, resent base keys, unreadable times.

    A file's period starts on the date in its name and lasts two days. A row
    is resent when its complete (user_session, event_time) is a key of the
    base month. Repeats are counted.
    """
    typed = type_events(updates)
    start = F.to_date(
        F.concat_ws("-", *[F.regexp_extract("source_file", FILE_DATE_PATTERN, i) for i in (1, 2, 3)])
    )
    base_keys = (
        type_events(base)
        .select("user_session", "event_time")
        .filter(F.col("user_session").isNotNull() & F.col("event_time").isNotNull())
        .distinct()
        .withColumn("_resent", F.lit(True))
    )
    flagged = typed.withColumn("_start", start).join(base_keys, ["user_session", "event_time"], "left")
    return (
        flagged.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.to_date("event_time") < F.col("_start")).alias("late_rows"),
            F.count_if(F.col("_resent")).alias("resent_base_rows"),
            F.count_if(F.col("event_time").isNull()).alias("bad_time_rows"),
        )
        .orderBy("source_file")
    )


def late_row_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late and how repeated each landed update file is."""
    use_utc(spark)
    return late_rows(read_shop_table(spark, data_dir, "shop_events_update"),
                     read_shop_table(spark, data_dir, "shop_events"))


# Per update file: rows, rows before its period, resent base-month keys, unparsable times.
LATE_ROW_REPORT_SQL = f"""
WITH u AS ({typed_events_sql("shop_events_update")}),
b AS (SELECT DISTINCT user_session, event_time FROM ({typed_events_sql("shop_events")}) t
      WHERE user_session IS NOT NULL AND event_time IS NOT NULL)
SELECT u.source_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE CAST(u.event_time AS DATE) <
            CAST(strptime(regexp_extract(u.source_file, '(\\d{{4}}_\\d{{2}}_\\d{{2}})', 1), '%Y_%m_%d') AS DATE))
            AS BIGINT) AS late_rows,
       CAST(count(b.user_session) AS BIGINT) AS resent_base_rows,
       CAST(count(*) FILTER (WHERE u.event_time IS NULL) AS BIGINT) AS bad_time_rows
FROM u LEFT JOIN b ON b.user_session = u.user_session AND b.event_time = u.event_time
GROUP BY u.source_file ORDER BY u.source_file"""


def brand_spellings(events: DataFrame) -> DataFrame:
    """Brands written in more than one way, with the rows per spelling.

    Spellings are grouped by their trimmed lower-case form; a group is
    reported when it holds at least two different spellings.
    """
    per_spelling = (
        events.filter(F.col("brand").isNotNull())
        .groupBy(F.lower(F.trim("brand")).alias("brand_key"), F.col("brand").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    mixed = per_spelling.groupBy("brand_key").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return per_spelling.join(mixed.select("brand_key"), "brand_key", "left_semi")


def brand_case_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands of the base-month file that occur in several spellings, to pick one per brand."""
    return brand_spellings(read_shop_table(spark, data_dir, "shop_events"))


# Spellings of brands whose trimmed lower-case form has more than one spelling.
BRAND_CASE_REPORT_SQL = """
WITH s AS (SELECT lower(trim(brand)) AS brand_key, brand AS spelling, CAST(count(*) AS BIGINT) AS rows
           FROM shop_events WHERE brand IS NOT NULL GROUP BY 1, 2)
SELECT * FROM s WHERE brand_key IN (SELECT brand_key FROM s GROUP BY brand_key HAVING count(*) > 1)"""
