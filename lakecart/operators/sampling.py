"""Repeatable train/test splits keyed by a column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_SEED = 42
TEST_SHARE = 0.2


def unit_hash(key: str | Column, seed: int = SPLIT_SEED) -> Column:
    """A number in [0, 1) from the MD5 of ``'<seed>:<key>'``.

    It depends only on the seed and the key, never on partitioning or row
    order, and any engine with MD5 can repeat it.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def split_by_key(
    df: DataFrame,
    key: str,
    test_share: float = TEST_SHARE,
    seed: int = SPLIT_SEED,
    out: str = "split",
) -> DataFrame:
    """Add ``out``: 'test' for about ``test_share`` of keys, else 'train'."""
    return df.withColumn(out, F.when(unit_hash(key, seed) < test_share, "test").otherwise("train"))


def split_sql(key: str, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED) -> str:
    """The same split as a DuckDB expression."""
    h = f"CAST(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0"
    return f"CASE WHEN {h} < {test_share} THEN 'test' ELSE 'train' END"
