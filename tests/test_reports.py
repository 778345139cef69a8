"""Report jobs against DuckDB running the check SQL beside each job."""

from __future__ import annotations

import os

import pytest

from lakecart.plans import reports as P
from lakecart.plans.sql_parts import GOLD_DAILY_SQL, GOLD_PERFORMANCE_SQL, STRICT_SILVER_SQL
from tests.conftest import assert_same_rows

CASES = [
    ("strict_events", P.strict_events, STRICT_SILVER_SQL, False),
    ("gold_performance", P.gold_performance, GOLD_PERFORMANCE_SQL, False),
    ("gold_daily", P.gold_daily, GOLD_DAILY_SQL, False),
    ("top_purchased", P.top_purchased_job, P.TOP_PURCHASED_SQL, True),
    ("category_conversion", P.category_conversion_job, P.CATEGORY_CONVERSION_SQL, False),
    ("total_revenue", P.total_revenue_job, P.TOTAL_REVENUE_SQL, False),
    ("revenue_ranking", P.revenue_ranking_job, P.REVENUE_RANKING_SQL, True),
    ("revenue_share", P.revenue_share_job, P.REVENUE_SHARE_SQL, True),
    ("daily_revenue_ma7", P.daily_revenue_ma7_job, P.DAILY_REVENUE_MA7_SQL, True),
    ("category_funnel", P.category_funnel_job, P.CATEGORY_FUNNEL_SQL, True),
    ("weekend_activity", P.weekend_activity_job, P.WEEKEND_ACTIVITY_SQL, False),
    ("event_features", P.event_features_job, P.EVENT_FEATURES_SQL, False),
    ("top_conversion", P.top_conversion_job, P.TOP_CONVERSION_SQL, True),
    ("total_purchases", P.total_purchases_job, P.TOTAL_PURCHASES_SQL, False),
    ("daily_purchase_trend", P.daily_purchase_trend_job, P.DAILY_PURCHASE_TREND_SQL, True),
    ("viewed_never_purchased", P.viewed_never_purchased_job, P.VIEWED_NEVER_PURCHASED_SQL, False),
    ("running_event_count", P.running_event_count_job, P.RUNNING_EVENT_COUNT_SQL, False),
    ("event_type_counts", P.event_type_counts_job, P.EVENT_TYPE_COUNTS_SQL, False),
    ("event_row_count", P.event_row_count_job, P.EVENT_ROW_COUNT_SQL, False),
    ("price_describe", P.price_describe_job, P.PRICE_DESCRIBE_SQL, False),
    ("price_user_correlation", P.price_user_correlation_job, P.PRICE_USER_CORRELATION_SQL, False),
    ("catalog_columns", P.catalog_columns_job, P.CATALOG_COLUMNS_SQL, False),
    ("catalog_price_filter", P.catalog_price_filter_job, P.CATALOG_PRICE_FILTER_SQL, False),
    ("catalog_top_prices", P.catalog_top_prices_job, P.CATALOG_TOP_PRICES_SQL, True),
    ("catalog_category_counts", P.catalog_category_counts_job, P.CATALOG_CATEGORY_COUNTS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, job, sql, ordered):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql, ordered=ordered)
