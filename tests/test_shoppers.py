"""Jobs about shoppers over time, against SQL and on small made-up events."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from lakecart.operators.together import viewed_together
from lakecart.plans import shoppers as S
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    ("viewed_together", S.viewed_together_job, S.VIEWED_TOGETHER_SQL),
    ("weekly_retention", S.weekly_retention_job, S.WEEKLY_RETENTION_SQL),
    ("abandoned_carts", S.abandoned_carts_job, S.ABANDONED_CARTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, name, job, sql):
    data_dir = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("block", [3, 7, 100])
def test_long_sessions_in_blocks_lose_no_pair(spark, block):
    pick = random.Random(block)
    views = [(f"s{i}", pick.randrange(12)) for i in range(60) for _ in range(3)]
    views += [(f"long{i}", pick.randrange(30)) for i in range(4) for _ in range(25)] + [(None, 1), (None, 2)]
    sessions = defaultdict(set)
    for session, product in views:
        if session:
            sessions[product].add(session)
    expected = []
    for product, own in sessions.items():
        others = [(-len(own & more) / len(own | more), other, len(own & more)) for other, more in sessions.items()
                  if other != product and own & more]
        expected += [(product, rank, other, both, -s) for rank, (s, other, both) in enumerate(sorted(others)[:4], 1)]
    events = spark.createDataFrame(views, "user_session string, product_id long")
    got = viewed_together(events, k=4, block_products=block).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_reach_comes_from_sketches_within_the_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    _, exact = duck_rows(data_dir, S.EXACT_REACH_SQL)
    got = {tuple(row[:3]): row[3:] for row in S.period_reach_job(spark, data_dir).collect()}
    assert got.keys() == {row[:3] for row in exact}
    wrong = 0
    for *key, viewers, buyers in exact:
        for real, estimate in zip((viewers, buyers), got[tuple(key)], strict=True):
            assert (real == 0) == (estimate == 0)
            wrong += abs(real - estimate) > (2 if real < 20 else real / 10)
    assert wrong <= len(exact) / 100
    # The stored sketches alone answer any other period.
    day = S.period_reach(spark.table(S.REACH_TABLE), [("2025-03-05", "2025-03-05")])
    assert day.count() == spark.table(S.REACH_TABLE).where("event_date = '2025-03-05'").count()
