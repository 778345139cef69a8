"""Deterministic removal of rows that repeat a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecart.operators.prefilter import mark_possible


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column] | None = None,
    few_repeats: bool = False,
) -> DataFrame:
    """Keep one row per key; NULL key parts count as one value.

    The kept row is the first in ascending order of ``order`` (by default every
    non-key column in table order, NULLs first), so reruns and other
    partitionings keep the same row. Spark plans the ``row_number() == 1``
    filter with a partial group limit before the shuffle, so repeated keys
    are thinned on the map side.

    ``few_repeats`` suits a stored table most of whose keys occur once. It is read
    again to find the others by their hashes, and only rows that may repeat a key
    are shuffled.
    """
    if few_repeats:
        key = F.xxhash64(*keys)
        repeated = df.groupBy(key.alias("_key")).count().filter("count > 1").select("_key")
        marked = mark_possible(df, key, repeated)
        once, others = (marked.filter(rule).select(*df.columns) for rule in ("NOT _possible", "_possible"))
        return once.unionByName(dedup_by_key(others, keys, order))
    if order is None:
        order = [c for c in df.columns if c not in keys]
    sort_cols = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    if not sort_cols:
        sort_cols = [F.lit(1)]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*sort_cols)
    return df.withColumn("_dedup_rank", F.row_number().over(w)).filter(
        F.col("_dedup_rank") == 1
    ).drop("_dedup_rank")
