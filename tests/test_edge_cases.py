"""Edge cases on small hand-built rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakecart.functions import category_leaf, parse_event_time, parse_number, price_tier
from lakecart.operators import reports as R
from lakecart.operators.cleaning import silver_lenient, silver_strict
from lakecart.operators.merge import merge_insert_only, merge_upsert
from lakecart.operators.performance import product_performance
from lakecart.operators.timeline import running_count
from lakecart.schemas import RAW_EVENT_SCHEMA, TYPED_EVENT_SCHEMA

T0 = "2025-03-04 13:22:51 UTC"


def raw(spark, rows):
    full = []
    for r in rows:
        base = {"event_time": T0, "event_type": "view", "product_id": 1, "category_id": 7,
                "category_code": "a.b.c", "brand": "x", "price": "20.00", "user_id": 10,
                "user_session": "s1", "source_file": "f.csv"}
        base.update(r)
        full.append(tuple(base[f.name] for f in RAW_EVENT_SCHEMA.fields))
    return spark.createDataFrame(full, RAW_EVENT_SCHEMA)


def test_time_forms(spark):
    df = spark.createDataFrame(
        [("2025-03-04 13:22:51 UTC",), ("2025-03-04T13:22:51Z",), ("2025-03-04 13:22:51",),
         ("2025-02-30 10:00:00 UTC",), ("not a time",), ("",), (None,), ("2025-03-04",),
         ("1970-01-01 00:00:00 UTC",)], "s string")
    got = [r[0] for r in df.select(parse_event_time("s")).collect()]
    t = dt.datetime(2025, 3, 4, 13, 22, 51)
    assert got[:3] == [t, t, t]
    assert got[3:8] == [None] * 5
    assert got[8] == dt.datetime(1970, 1, 1)


def test_number_forms(spark):
    texts = ["1,299.00", " 12.50 ", "1e3", "n/a", "", "NaN", "Infinity", "-5", "1.5d", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_number("s")).collect()]
    assert got == [None, 12.5, 1000.0, None, None, None, None, -5.0, None, None]


@pytest.mark.parametrize("price,strict_kept,lenient_kept", [
    ("0", False, False), ("-5", False, False), ("n/a", False, False), (None, False, False),
    ("NaN", False, False), ("Infinity", False, False), ("10000", False, True), ("9999.99", True, True),
])
def test_price_bounds(spark, price, strict_kept, lenient_kept):
    df = raw(spark, [{"price": price}])
    assert silver_strict(df).count() == int(strict_kept)
    assert silver_lenient(df).count() == int(lenient_kept)


def test_tiers_and_leaves(spark):
    df = spark.createDataFrame([(9.99, "a.b.c"), (10.0, "a"), (49.99, None), (50.0, "a.")], "p double, c string")
    rows = df.select(price_tier("p"), category_leaf("c")).collect()
    assert [r[0] for r in rows] == ["budget", "mid", "mid", "premium"]
    assert [r[1] for r in rows] == ["c", "a", "Other", ""]


def test_required_fields(spark):
    df = raw(spark, [{"user_id": None}, {"event_type": None, "user_session": "s2"},
                     {"event_time": "junk", "user_session": "s3"}])
    assert silver_strict(df).count() == 0
    assert silver_lenient(df).count() == 3


def test_filter_before_dedup(spark):
    df = raw(spark, [{"price": "n/a", "brand": "a"}, {"price": "30.00", "brand": "b"}])
    rows = silver_strict(df).collect()
    assert len(rows) == 1 and rows[0].price == 30.0


def test_dedup_tie_rule_nulls_first(spark):
    df = raw(spark, [{"brand": "b"}, {"brand": None}, {"brand": "a"}])
    assert silver_strict(df).collect()[0].brand is None
    nulls = raw(spark, [{"user_session": None, "brand": "b"}, {"user_session": None, "brand": "a"}])
    assert [r.brand for r in silver_strict(nulls).collect()] == ["a"]


def test_performance_cases(spark):
    df = raw(spark, [
        {"product_id": 1, "event_type": "view", "user_session": "a"},
        {"product_id": 2, "event_type": "purchase", "user_session": "b", "price": "5.00"},
        {"product_id": 3, "event_type": "view", "user_id": 1, "user_session": "c"},
        {"product_id": 3, "event_type": "purchase", "user_id": 1, "user_session": "d", "price": "3.00"},
        {"product_id": 3, "event_type": "purchase", "user_id": 2, "user_session": "e", "price": "4.00"},
        {"product_id": 3, "event_type": "purchase", "user_id": 2, "user_session": "f", "price": "6.00"},
        {"product_id": 4, "event_type": "PURCHASE", "user_session": "g"},
    ])
    got = {r.product_id: r for r in product_performance(silver_strict(df)).collect()}
    assert (got[1].views, got[1].purchases, got[1].revenue, got[1].conversion_rate) == (1, 0, None, 0.0)
    assert (got[2].views, got[2].purchases, got[2].conversion_rate) == (0, 1, None)
    assert (got[3].views, got[3].purchases, got[3].revenue, got[3].conversion_rate) == (1, 2, 13.0, 200.0)
    assert (got[4].views, got[4].purchases, got[4].revenue, got[4].conversion_rate) == (0, 0, None, None)


def test_running_counts_share_ties(spark):
    t = dt.datetime(2025, 3, 4, 23, 59, 59)
    df = spark.createDataFrame(
        [(1, t, "a"), (1, t, "b"), (1, t + dt.timedelta(seconds=1), "c"),
         (1, t - dt.timedelta(days=2), "d"), (2, t, "e")],
        "user_id long, event_time timestamp, s string")
    got = {r.s: r.cumulative_events for r in running_count(df).collect()}
    assert got == {"d": 1, "a": 3, "b": 3, "c": 4, "e": 1}


def test_moving_average_spans_rows(spark):
    days = [dt.date(2025, 3, d) for d in (1, 2, 3, 5, 6, 7, 8, 9)]
    df = spark.createDataFrame([(d, float(i + 1)) for i, d in enumerate(days)], "event_date date, revenue double")
    rows = R.daily_revenue_ma7(df).collect()
    assert rows[-1].ma7 == pytest.approx(sum(range(2, 9)) / 7)
    assert rows[0].ma7 == 1.0


def typed(spark, rows):
    full = []
    for r in rows:
        base = {"event_time": dt.datetime(2025, 3, 4, 13, 0), "event_type": "view", "product_id": 1,
                "category_id": 7, "category_code": "a", "brand": "x", "price": 20.0, "user_id": 10,
                "user_session": "s1", "source_file": "f.csv"}
        base.update(r)
        full.append(tuple(base[f.name] for f in TYPED_EVENT_SCHEMA.fields))
    return spark.createDataFrame(full, TYPED_EVENT_SCHEMA)


def test_upsert_null_overwrites_and_duplicates_update(spark):
    target = typed(spark, [{"brand": "x"}, {"brand": "x"}])
    source = typed(spark, [{"brand": None, "price": 30.0}])
    rows = merge_upsert(target, source).collect()
    assert len(rows) == 2 and all(r.brand is None and r.price == 30.0 for r in rows)


def test_null_key_inserted_every_run(spark):
    target = typed(spark, [{}])
    source = typed(spark, [{"user_session": None}])
    once = merge_upsert(target, source)
    twice = merge_upsert(once, source)
    assert twice.filter(F.col("user_session").isNull()).count() == 2
    ins = merge_insert_only(target, typed(spark, [{"user_id": None}]))
    assert merge_insert_only(ins, typed(spark, [{"user_id": None}])).count() == 3


def test_insert_only_keeps_repeated_new_keys(spark):
    target = typed(spark, [{}])
    source = typed(spark, [{"user_id": 99, "brand": "a"}, {"user_id": 99, "brand": "b"}, {"brand": "z"}])
    out = merge_insert_only(target, source).collect()
    assert sorted(r.brand for r in out) == ["a", "b", "x"]


def test_null_safe_merges_match_null_keys(spark):
    target = typed(spark, [{"user_session": None, "brand": "old"}])
    source = typed(spark, [{"user_session": None, "brand": "new"}])
    once = merge_upsert(target, source, null_safe=True)
    assert [r.brand for r in once.collect()] == ["new"]
    assert merge_upsert(once, source, null_safe=True).count() == 1
    ins = merge_insert_only(target, typed(spark, [{"user_id": None}, {"user_id": None}]), null_safe=True)
    assert ins.count() == 3
    t2 = typed(spark, [{"user_id": None}])
    assert merge_insert_only(t2, typed(spark, [{"user_id": None}]), null_safe=True).count() == 1


def test_zorder_text_numbers_keep_order_beyond_a_common_beginning(spark):
    from lakecart.operators.layout import with_sortable_number

    words = ["", "a", "electronics.audio", "electronics.phone", "electronics.video", "view", "view ", "é", "ü", None]
    df = spark.createDataFrame([(w,) for w in words + words], "w string")
    rows = with_sortable_number(df, "w", "k").collect()
    numbers = {r.w: r.k for r in rows}
    ordered = sorted((w for w in numbers if w is not None), key=lambda w: w.encode("utf-8"))
    keys = [numbers[w] for w in ordered]
    assert len(rows) == 20 and keys == sorted(set(keys)) and numbers[None] is None


def test_time_with_a_line_end_is_no_time(spark):
    from lakecart.functions.parse import parse_event_time

    df = spark.createDataFrame([("2025-03-04 13:22:51 UTC",), ("2025-03-04 13:22:51 UTC\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_event_time("t")).collect()] == [False, True]


def test_outer_joins_need_no_full_outer_join(spark):
    from lakecart.operators.joins import join_periods

    a = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z"), (None, "n")], "user_id int, v string")
    b = spark.createDataFrame([(1, "p"), (3, "q"), (None, "m")], "user_id int, v string")
    sizes = {how: join_periods(a, b, how).count() for how in ("inner", "left", "right", "full")}
    assert sizes == {"inner": 2, "left": 4, "right": 4, "full": 6}
    assert "FullOuter" not in join_periods(a, b, "full")._jdf.queryExecution().optimizedPlan().toString()


def test_only_rows_that_may_lack_a_partner_are_compared(spark):
    from lakecart.operators.joins import may_lack_partner

    a = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z"), (2, "w"), (None, "n")], "user_id int, v string")
    b = spark.createDataFrame([(1,), (1,), (3,), (None,)], "other_id long")
    left = may_lack_partner(a, "user_id", b, "other_id").collect()
    assert sorted(tuple(row) for row in left) == [(2, "w"), (2, "z")]
