"""Joins of two event periods on the user.

Both sides keep all their columns under a side prefix, so the result can be
written. Rows pair when ``user_id`` is equal and non-NULL; a user with m rows
on one side and n on the other gives m * n rows, which is the requested
output. Outer joins are an inner join plus the rows without a partner, since
adaptive execution can split a hot user on either side of an inner join only.
Rows without a user have no partner and take part in no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.operators.prefilter import mark_possible

JOIN_TYPES = ("inner", "left", "right", "full")


def prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


def may_lack_partner(rows: DataFrame, key: str, others: DataFrame, other_key: str) -> DataFrame:
    """The rows whose key isn't among the other rows' keys, and perhaps a few more; none without a key.

    Only the distinct keys are compared, so the rows stay where they are.
    """
    keys = others.select(other_key).distinct()
    lonely = rows.select(key).distinct().join(keys, F.col(key) == F.col(other_key), "left_anti")
    marked = mark_possible(rows.filter(F.col(key).isNotNull()), F.xxhash64(key), lonely.select(F.xxhash64(key)))
    return marked.filter("_possible").select(*rows.columns)


def unmatched(rows: DataFrame, key: str, others: DataFrame, other_key: str) -> DataFrame:
    """Rows whose key is NULL or not among the other rows' keys."""
    keys = others.select(other_key).distinct()
    lonely = may_lack_partner(rows, key, others, other_key)
    keyed = lonely.join(keys, F.col(key) == F.col(other_key), "left_anti")
    return keyed.unionByName(rows.filter(F.col(key).isNull()))


def join_periods(
    later: DataFrame,
    earlier: DataFrame,
    how: str = "inner",
    key: str = "user_id",
    later_prefix: str = "upd_",
    earlier_prefix: str = "base_",
) -> DataFrame:
    """Pair rows of two periods on ``key`` with join type ``how``."""
    if how not in JOIN_TYPES:
        raise ValueError(f"join type must be one of {JOIN_TYPES}")
    left = prefixed(later, later_prefix)
    right = prefixed(earlier, earlier_prefix)
    later_key, earlier_key = later_prefix + key, earlier_prefix + key
    pairs = left.join(right, F.col(later_key) == F.col(earlier_key))
    if how in ("left", "full"):
        pairs = pairs.unionByName(unmatched(left, later_key, right, earlier_key), allowMissingColumns=True)
    if how in ("right", "full"):
        pairs = pairs.unionByName(unmatched(right, earlier_key, left, later_key), allowMissingColumns=True)
    return pairs
