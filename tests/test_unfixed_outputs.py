"""Queries whose output is not fixed, checked against exact answers computed here."""

from __future__ import annotations

import bisect
import os
from collections import Counter, defaultdict

from lakecart.plans import layers as L
from lakecart.plans import reports as P
from lakecart.plans.sql_parts import STRICT_SILVER_SQL
from tests.conftest import duck_rows


def test_approx_reach_within_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    exact = {r.product_id: (r.views, r.purchases) for r in P.gold_performance(spark, d).collect()}
    approx = {r.product_id: (r.approx_viewers, r.approx_buyers) for r in P.approx_product_reach_job(spark, d).collect()}
    assert approx.keys() == exact.keys()
    good = 0
    for pid, (views, buys) in exact.items():
        ok = True
        for true, est in zip((views, buys), approx[pid]):
            if true == 0:
                assert est == 0
            elif true < 20:
                ok &= abs(est - true) <= 2
            else:
                ok &= abs(est - true) <= 0.1 * true
        good += ok
    assert good >= 0.95 * len(exact)


def test_approx_quantiles_are_prices_at_allowed_ranks(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    _, rows = duck_rows(d, f"SELECT category_code, price FROM ({STRICT_SILVER_SQL}) s")
    prices = defaultdict(list)
    for cat, price in rows:
        prices[cat].append(price)
    for values in prices.values():
        values.sort()
    out = P.approx_price_quantiles_job(spark, d).collect()
    assert len(out) == len(prices)
    for r in out:
        values = prices[r.category_code]
        n = len(values)
        assert r.n == n
        for q, est in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            lo = bisect.bisect_left(values, est) + 1
            hi = bisect.bisect_right(values, est)
            assert lo <= hi, (r.category_code, q, est)
            nearest = min(abs(rank - q * n) for rank in (lo, hi, min(max(round(q * n), lo), hi)))
            assert nearest <= 0.01 * n + 1


def test_latest_events_times(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = sorted(r.event_time for r in P.latest_events_job(spark, d).collect())
    _, rows = duck_rows(d, f"SELECT event_time FROM ({STRICT_SILVER_SQL}) s ORDER BY event_time DESC LIMIT 5")
    assert got == sorted(r[0] for r in rows)


def test_preview_rows_come_from_the_file(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = Counter(tuple(r) for r in P.preview_rows_job(spark, d).collect())
    _, rows = duck_rows(d, "SELECT * FROM shop_events")
    source = Counter(rows)
    assert sum(got.values()) == 10
    assert all(source[row] >= n for row, n in got.items())


def test_bronze_refresh_keeps_one_copy(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    first = L.bronze_refresh_ingest_job(spark, d)
    n = first.count()
    stamp1 = first.select("ingestion_ts").distinct().collect()
    second = L.bronze_refresh_ingest_job(spark, d)
    stamps = second.select("ingestion_ts").distinct().collect()
    assert second.count() == n and len(stamps) == 1 and stamps[0][0] >= stamp1[0][0]
