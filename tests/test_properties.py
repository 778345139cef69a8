"""Properties over generated small tables."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakecart.operators.dedup import dedup_by_key
from lakecart.operators.merge import merge_upsert

SCHEMA = "k1 string, k2 int, a string, b double"
rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["s1", "s2", None]),
        st.sampled_from([1, 2, None]),
        st.sampled_from(["x", "y", None]),
        st.sampled_from([1.0, 2.5, None]),
    ),
    max_size=25,
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_dedup_ignores_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA)
    a = Counter(tuple(r) for r in dedup_by_key(df, ["k1", "k2"]).collect())
    shuffled = df.repartition(parts).orderBy(F.rand(parts))
    b = Counter(tuple(r) for r in dedup_by_key(shuffled, ["k1", "k2"]).collect())
    assert a == b
    keys = Counter((r[0], r[1]) for r in rows)
    assert sum(a.values()) == len(keys)


@SETTINGS
@given(target=rows_strategy, source=rows_strategy)
def test_upsert_is_idempotent_on_complete_keys(spark, target, source):
    complete = [r for r in source if r[0] is not None and r[1] is not None]
    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame(complete, SCHEMA)
    once = merge_upsert(t, s, ["k1", "k2"])
    twice = merge_upsert(once, s, ["k1", "k2"])
    assert Counter(tuple(r) for r in once.collect()) == Counter(tuple(r) for r in twice.collect())


@SETTINGS
@given(target=rows_strategy, source=rows_strategy, null_safe=st.booleans())
def test_probing_the_target_changes_nothing(spark, target, source, null_safe):
    from lakecart.operators.merge import merge_insert_only

    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame(source, SCHEMA)
    keys = ["k1", "k2"]
    for merge in (merge_upsert, merge_insert_only):
        plain = merge(t, s, keys, null_safe=null_safe)
        probed = merge(t, s, keys, null_safe=null_safe, probe_target=True)
        assert Counter(tuple(r) for r in plain.collect()) == Counter(tuple(r) for r in probed.collect())
