"""Business reports over silver and gold tables.

Top-k reports order by the measure and then by the key, so ties resolve the
same way on every run; Spark plans them as a per-partition top-k followed by
one small merge, never a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecart.functions import percent, round_half_up, weekend_flag
from lakecart.operators.timeline import first_event_time, running_count
from lakecart.schemas import EVENT_TYPES


def top_purchased(silver: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` (product_id, brand) groups with the highest purchase revenue."""
    return (
        silver.filter(F.col("event_type") == "purchase")
        .groupBy("product_id", "brand")
        .agg(F.sum("price").alias("revenue"))
        .orderBy(
            F.col("revenue").desc_nulls_last(),
            F.col("product_id").asc(),
            F.col("brand").asc_nulls_first(),
        )
        .limit(k)
    )


def category_conversion(silver: DataFrame, types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Event counts per category and type, and purchase events per view event in percent.

    The pivot values are given, which fixes the schema and avoids the extra
    job that discovers them. A zero count is NULL, and the rate is NULL when
    either count is.
    """
    counts = silver.groupBy("category_code").pivot("event_type", list(types)).count()
    return counts.withColumn("conversion_rate", percent("purchase", "view"))


def total_revenue(gold: DataFrame) -> DataFrame:
    """One row: the sum of ``revenue``, rounded half up to cents."""
    return gold.agg(round_half_up(F.sum("revenue"), 2).alias("total_revenue"))


def revenue_ranking(gold: DataFrame, label: str = "product_id", k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest revenue rounded to cents, NULL last."""
    return (
        gold.select(label, round_half_up("revenue", 2).alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col(label).asc_nulls_first())
        .limit(k)
    )


def revenue_share(gold: DataFrame, label: str = "product_id", k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest percentage of total revenue.

    The total is a scalar subquery, aggregated once with partial sums and
    used as a value, which avoids an unpartitioned ``SUM() OVER ()`` window
    that would move every row into a single task.
    """
    total = gold.agg(F.sum("revenue")).scalar()
    return (
        gold.select(label, round_half_up(percent("revenue", total), 2).alias("revenue_percentage"))
        .orderBy(F.col("revenue_percentage").desc_nulls_last(), F.col(label).asc_nulls_first())
        .limit(k)
    )


def daily_revenue_ma7(gold_daily: DataFrame, rows: int = 7) -> DataFrame:
    """Daily revenue and its mean over the current and ``rows - 1`` preceding days present.

    The window runs after grouping by day, so it holds one row per day: a
    single partition is right for a series that grows by one row a day.
    """
    daily = gold_daily.groupBy("event_date").agg(F.sum("revenue").alias("rev"))
    w = Window.orderBy("event_date").rowsBetween(-(rows - 1), Window.currentRow)
    return daily.withColumn("ma7", F.avg("rev").over(w)).orderBy("event_date")


def category_funnel(gold_daily: DataFrame) -> DataFrame:
    """Summed viewers and buyers per category and their rounded ratio, best first."""
    sums = gold_daily.groupBy("category_code").agg(
        F.sum("views").alias("views"), F.sum("purchases").alias("purchases")
    )
    rate = round_half_up(F.try_divide(F.col("purchases") * 100, F.col("views")), 2)
    return sums.withColumn("conversion_rate", rate.cast("double")).orderBy(
        F.col("conversion_rate").desc_nulls_last(), F.col("category_code").asc_nulls_first()
    )


def weekend_activity(silver: DataFrame) -> DataFrame:
    """Event counts by weekend flag and exact event type."""
    return (
        silver.groupBy(weekend_flag("event_time").alias("is_weekend"), "event_type")
        .count()
        .orderBy("is_weekend", "event_type")
    )


def event_features(silver: DataFrame) -> DataFrame:
    """Behavioural features per event: hour, weekday, log price, seconds since first event."""
    with_first = first_event_time(silver)
    return with_first.select(
        "user_session",
        "event_time",
        "user_id",
        "price",
        F.ln(F.col("price") + 1).alias("price_log"),
        F.hour("event_time").alias("hour"),
        F.dayofweek("event_time").alias("day_of_week"),
        (F.unix_timestamp("event_time") - F.unix_timestamp("first_event_time")).alias(
            "time_since_first_view"
        ),
    )


def top_conversion(gold: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest conversion rate, NULL rates last."""
    return (
        gold.select("product_id", "conversion_rate")
        .orderBy(F.col("conversion_rate").desc_nulls_last(), F.col("product_id").asc())
        .limit(k)
    )


def total_purchases(gold: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum of per-product buyer counts, overall or per ``by`` columns."""
    agg = F.sum("purchases").alias("total_purchases")
    if not by:
        return gold.agg(agg)
    return gold.groupBy(*by).agg(agg).orderBy(*by)


def viewed_never_purchased(silver: DataFrame) -> DataFrame:
    """Every user with a 'view' row and no 'purchase' row."""
    per_user = silver.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_if(F.col("event_type") == "view").alias("_views"),
        F.count_if(F.col("event_type") == "purchase").alias("_buys"),
    )
    return per_user.filter((F.col("_views") > 0) & (F.col("_buys") == 0)).select("user_id")


def running_event_count(silver: DataFrame) -> DataFrame:
    """Per event, the user's number of events up to and including its time."""
    return running_count(silver).select(
        "user_session", "event_time", "user_id", "cumulative_events"
    )


def latest_events(silver: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows with the latest event time."""
    order: list[Column] = [F.col("event_time").desc_nulls_last()]
    order += [F.col(c).asc_nulls_first() for c in silver.columns if c != "event_time"]
    return silver.orderBy(*order).limit(k)


def describe_column(df: DataFrame, c: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of one column."""
    return df.agg(
        F.count(c).alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("stddev"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
    )


def pearson(df: DataFrame, a: str, b: str, out: str = "correlation") -> DataFrame:
    """Pearson correlation over rows where both columns are non-NULL.

    NULL for fewer than two such rows or a constant column, where a plain
    division would fail under ANSI mode.
    """
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x = F.when(both, F.col(a).cast("double"))
    y = F.when(both, F.col(b).cast("double"))
    return df.agg(
        F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias(out)
    )


def row_count(df: DataFrame, out: str = "row_count") -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(out))


def group_count(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per key; NULL is a group of its own."""
    return df.groupBy(*keys).count()
