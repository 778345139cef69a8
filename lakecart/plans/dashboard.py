"""The sales dashboard's reports from stored tables, and the rows that never reached them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.operators import reports as R
from lakecart.operators.quarantine import label_events
from lakecart.plans import reports as P
from lakecart.plans.incremental import store_base_month
from lakecart.plans.layers import DAILY_GOLD_TABLE, STRICT, MissingLayerInput
from lakecart.plans.sql_parts import typed_events_sql
from lakecart.session import use_utc
from lakecart.sources.files import read_shop_table
from lakecart.sources.tables import replace_table, table_exists

REPORT_TABLE = "gold.dashboard_reports"
QUARANTINE_TABLE = "silver.quarantined_events"


def dashboard_reports(silver: DataFrame, gold: DataFrame, daily: DataFrame) -> DataFrame:
    """All reports as rows (report, label, value), from stored silver, product gold and daily gold."""
    never_bought = R.viewed_never_purchased(silver).agg(F.count("*").alias("users"))
    day = F.date_format("event_date", "yyyy-MM-dd")
    reports: list[tuple[str, DataFrame, Column | None, str]] = [
        ("total_revenue", R.total_revenue(gold), None, "total_revenue"),
        ("total_purchases", R.total_purchases(gold), None, "total_purchases"),
        ("revenue_ranking", R.revenue_ranking(gold), F.col("product_id"), "revenue"),
        ("revenue_share", R.revenue_share(gold), F.col("product_id"), "revenue_percentage"),
        ("top_conversion", R.top_conversion(gold), F.col("product_id"), "conversion_rate"),
        ("daily_revenue_ma7", R.daily_revenue_ma7(daily), day, "ma7"),
        ("daily_purchase_trend", R.total_purchases(daily, by=["event_date"]), day, "total_purchases"),
        ("category_funnel", R.category_funnel(daily), F.col("category_code"), "conversion_rate"),
        ("viewed_never_purchased", never_bought, None, "users"),
    ]
    rows = None
    for name, report, label, value in reports:
        label = F.lit(None) if label is None else label
        some = report.select(
            F.lit(name).alias("report"), label.cast("string").alias("label"), F.col(value).cast("double").alias("value")
        )
        rows = some if rows is None else rows.unionByName(some)
    return rows


def refresh_dashboard(spark: SparkSession, table: str = REPORT_TABLE) -> DataFrame:
    """Replace the stored reports by new ones. Reads only stored tables, and fails if one is missing."""
    use_utc(spark)
    sources = (STRICT.silver, STRICT.gold, DAILY_GOLD_TABLE)
    missing = [name for name in sources if not table_exists(spark, name)]
    if missing:
        raise MissingLayerInput(f"the dashboard needs these tables, which don't exist: {', '.join(missing)}")
    return replace_table(dashboard_reports(*map(spark.table, sources)), table)


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's reports after the base month was stored in silver and gold."""
    store_base_month(spark, data_dir)
    return refresh_dashboard(spark)


def _report_sql(name: str, sql: str, label: str, value: str) -> str:
    return f"SELECT '{name}' AS report, {label} AS label, CAST({value} AS DOUBLE) AS value FROM ({sql}) r"


# Each report's own statement, brought into one form.
DASHBOARD_REFRESH_SQL = "\nUNION ALL\n".join(
    _report_sql(*parts)
    for parts in (
        ("total_revenue", P.TOTAL_REVENUE_SQL, "CAST(NULL AS VARCHAR)", "total_revenue"),
        ("total_purchases", P.TOTAL_PURCHASES_SQL, "NULL", "total_purchases"),
        ("revenue_ranking", P.REVENUE_RANKING_SQL, "CAST(product_id AS VARCHAR)", "revenue"),
        ("revenue_share", P.REVENUE_SHARE_SQL, "CAST(product_id AS VARCHAR)", "revenue_percentage"),
        ("top_conversion", P.TOP_CONVERSION_SQL, "CAST(product_id AS VARCHAR)", "conversion_rate"),
        ("daily_revenue_ma7", P.DAILY_REVENUE_MA7_SQL, "CAST(event_date AS VARCHAR)", "ma7"),
        ("daily_purchase_trend", P.DAILY_PURCHASE_TREND_SQL, "CAST(event_date AS VARCHAR)", "total_purchases"),
        ("category_funnel", P.CATEGORY_FUNNEL_SQL, "category_code", "conversion_rate"),
        ("viewed_never_purchased", f"SELECT count(*) AS n FROM ({P.VIEWED_NEVER_PURCHASED_SQL}) u", "NULL", "n"),
    )
)


def silver_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw event that strict cleaning drops, with the reason, in a table of its own."""
    use_utc(spark)
    labelled = label_events(read_shop_table(spark, data_dir, "shop_events"))
    return replace_table(labelled.where("reason IS NOT NULL"), QUARANTINE_TABLE)


# Rows with their first fault, and valid rows that another one of their key was preferred to.
SILVER_QUARANTINE_SQL = f"""
WITH raw AS (SELECT *, row_number() OVER () AS n FROM shop_events),
typed AS ({typed_events_sql("raw").replace("source_file\nFROM", "source_file, n\nFROM")}),
faults AS (
  SELECT n, event_time AS t, price AS p,
         CASE WHEN event_time IS NULL THEN 'event_time' WHEN event_type IS NULL THEN 'event_type'
              WHEN user_id IS NULL THEN 'user_id'
              WHEN price IS NULL OR NOT isfinite(price) OR price <= 0 OR price >= 10000 THEN 'price' END AS fault
  FROM typed),
ranked AS (
  SELECT raw.*, fault, row_number() OVER (
           PARTITION BY fault IS NULL, user_session, t
           ORDER BY event_type NULLS FIRST, product_id NULLS FIRST, category_id NULLS FIRST,
                    category_code NULLS FIRST, brand NULLS FIRST, p NULLS FIRST, user_id NULLS FIRST,
                    source_file NULLS FIRST, event_time, price) AS place
  FROM raw JOIN faults USING (n))
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
       source_file, coalesce(fault, 'duplicate') AS reason
FROM ranked WHERE fault IS NOT NULL OR place > 1"""
