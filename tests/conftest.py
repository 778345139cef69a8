"""Shared fixtures: a local Spark session, the test-data folder and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession

SHOP_TABLES = [
    "shop_events",
    "shop_events_update",
    "product_reviews",
    "product_catalog",
    "load_batches",
    "stray_upload",
    "text_model",
]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lakecart-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("lakecart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.9e}")
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def duck_rows(data_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SHOP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_same_rows(df, data_dir: str, sql: str, ordered: bool = False, rel: float = 1e-6):
    """Compare a Spark result with DuckDB's answer to ``sql``, as bags of rows."""
    names, expected = duck_rows(data_dir, sql)
    assert list(df.columns) == names, (df.columns, names)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    g = [tuple(_norm(v) for v in r) for r in got]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if ordered:
        for a, b in zip(g, e):
            _close(a, b, rel)
        return
    cg, ce = Counter(g), Counter(e)
    if cg == ce:
        return
    key = lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 2)) for x in r)
    for a, b in zip(sorted(g, key=key), sorted(e, key=key)):
        _close(a, b, rel)


def _close(a, b, rel):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (a, b)
        else:
            assert x == y, (a, b)
