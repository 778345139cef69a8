"""Physical plans: no Python in the hot path, pushdown and pruning, no single-partition windows."""

from __future__ import annotations

import io
import os
from contextlib import redirect_stdout

import pytest
from lakecart.plans import reports as P


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


REPORT_JOBS = [
    P.top_purchased_job, P.category_conversion_job, P.total_revenue_job, P.revenue_ranking_job,
    P.revenue_share_job, P.daily_revenue_ma7_job, P.category_funnel_job, P.weekend_activity_job,
    P.event_features_job, P.top_conversion_job, P.total_purchases_job, P.daily_purchase_trend_job,
    P.viewed_never_purchased_job, P.running_event_count_job, P.latest_events_job,
    P.price_describe_job, P.price_user_correlation_job, P.approx_product_reach_job,
    P.approx_price_quantiles_job, P.user_join_full_job,
]


@pytest.mark.parametrize("job", REPORT_JOBS, ids=lambda j: j.__name__)
def test_no_python_udf(spark, data_root, job):
    text = plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text


@pytest.mark.parametrize("job", [P.running_event_count_job, P.event_features_job,
                                 P.viewed_never_purchased_job])
def test_event_rows_never_meet_in_one_partition(spark, data_root, job):
    text = plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    assert "SinglePartition" not in text


def test_grand_total_is_a_scalar_subquery_not_a_window(spark, data_root):
    text = plan_text(P.revenue_share_job(spark, os.path.join(data_root, "sf0.001")))
    window_args = [line for line in text.splitlines() if "windowspecdefinition" in line]
    assert all("row_number()" in line for line in window_args)
    assert "Subquery" in text and "Join" not in text.split("===== Subqueries =====")[0]


def test_strict_filters_reach_the_scan(spark, data_root):
    text = plan_text(P.strict_events(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(event_type), IsNotNull(user_id)]" in text


def test_projection_reaches_the_scan(spark, data_root):
    text = plan_text(P.event_type_counts_job(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<event_type:string>" in text
    text = plan_text(P.user_join_inner_job(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(user_id)]" in text


def test_product_counts_use_no_expand(spark, data_root):
    text = plan_text(P.gold_performance(spark, os.path.join(data_root, "sf0.001")))
    assert "Expand" not in text
