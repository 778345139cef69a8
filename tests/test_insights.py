"""Further shop reports against DuckDB."""

from __future__ import annotations

import os

import pytest

from lakecart.plans import insights as I
from tests.conftest import assert_same_rows

CASES = [
    ("catalog_category_revenue", I.catalog_category_revenue_job, I.CATALOG_CATEGORY_REVENUE_SQL),
    ("session_funnel", I.session_funnel_job, I.SESSION_FUNNEL_SQL),
    ("late_row_report", I.late_row_report_job, I.LATE_ROW_REPORT_SQL),
    ("brand_case_report", I.brand_case_report_job, I.BRAND_CASE_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, job, sql):
    d = os.path.join(data_root, folder)
    assert_same_rows(job(spark, d), d, sql)


def test_catalog_ids_are_cleaned(spark):
    # Made-up product list rows with padded and zero-led ids.
    cat = spark.createDataFrame(
        [(" 1002906 ", "A", "Home", "1.00"), ("01001091", "B", None, "2.00"),
         ("1001091", "B", "uncategorised", "3.00"), ("x1", "C", "Toys", "1.00")],
        "product_id string, product_name string, product_category string, price string")
    got = {r.product_id: r.product_category for r in I.clean_catalog(cat).collect()}
    assert got == {1002906: "Home", 1001091: "Uncategorised"}
