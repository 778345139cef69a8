"""Merging an incremental batch into an event table.

Keys match with ``=``: a row whose key has a NULL part never matches, so it is
inserted on every run, while deduplication of the source treats NULL parts as
equal. Rows with a NULL key part are routed around the join rather than
through it, so they cannot pile up in one shuffle partition. With
``null_safe=True`` NULL key parts match each other instead (``<=>``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecart.operators.dedup import dedup_by_key
from lakecart.operators.prefilter import mark_possible
from lakecart.schemas import SESSION_TIME_KEY, USER_TIME_KEY


def _all_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _key_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str,
              null_safe: bool = False) -> DataFrame:
    """Join on equal ``keys``; with ``null_safe`` NULL parts are equal too."""
    renamed = right.select(*[F.col(k).alias("_r_" + k) for k in keys])
    cond = None
    for k in keys:
        eq = F.col(k).eqNullSafe(F.col("_r_" + k)) if null_safe else F.col(k) == F.col("_r_" + k)
        cond = eq if cond is None else cond & eq
    return left.join(renamed, cond, how)


def shared_hashes(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hashes of the keys that both sides have. Only hashes are dealt out, not whole rows."""
    key = F.xxhash64(*keys).alias("_key")
    return target.select(key).join(source.select(key).distinct(), "_key", "left_semi")


def rows_of_keys(target: DataFrame, source: DataFrame, keys: Sequence[str] = SESSION_TIME_KEY) -> DataFrame:
    """Target rows whose key is complete and among the source's keys, which have the same types."""
    target, source = (rows.filter(_all_present(keys)) for rows in (target, source))
    shared = shared_hashes(target, source, keys)
    found, wanted = (
        mark_possible(rows, F.xxhash64(*keys), shared).filter("_possible").drop("_possible")
        for rows in (target, source.select(*keys))
    )
    return _key_join(found, wanted.distinct(), keys, "left_semi")


def new_rows(target: DataFrame, source: DataFrame, keys: Sequence[str] = USER_TIME_KEY,
             null_safe: bool = False, probe_target: bool = False) -> DataFrame:
    """Every source row matching no target key.

    The source is not deduplicated: repeats of a new key are all returned.
    Only the target's key columns take part in the anti join. With
    ``probe_target`` (for a batch much smaller than the table) the target is
    first probed with the batch's keys in a semi join whose small side
    adaptive execution can broadcast, so target keys absent from the batch
    never leave the scan.
    """
    keys = list(keys)
    known = target.select(*keys)
    if not null_safe:
        known = known.filter(_all_present(keys))
    if probe_target:
        probe = source.select(*keys)
        if not null_safe:
            probe = probe.filter(_all_present(keys))
        known = _key_join(known, probe.distinct(), keys, "left_semi", null_safe)
    return _key_join(source, known, keys, "left_anti", null_safe)


def merge_insert_only(target: DataFrame, source: DataFrame, keys: Sequence[str] = USER_TIME_KEY,
                      null_safe: bool = False, probe_target: bool = False) -> DataFrame:
    """Target rows unchanged plus the source's ``new_rows``."""
    fresh = new_rows(target, source, keys, null_safe, probe_target)
    return target.unionByName(fresh.select(*target.columns))


@dataclass
class UpsertPlan:
    """The outcome of an upsert, as two DataFrames over one join.

    ``merged``: the table after the upsert. ``changes``: the data columns plus
    ``_sign``: each updated target row once at -1 with its old values and once
    at +1 with its new values, and each inserted row at +1.
    """

    merged: DataFrame
    changes: DataFrame
    joined: DataFrame


def plan_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = SESSION_TIME_KEY,
    tie_order: Sequence[str] | None = None,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
    null_safe: bool = False,
    probe_target: bool = False,
) -> UpsertPlan:
    """Upsert ``source`` into ``target`` on ``keys``.

    The source is first reduced to one row per key (NULL parts as one value,
    first row in ``tie_order``, by default the other columns in table order).
    A target row whose key is complete and equal to a source row's takes all
    of that source row's values, NULLs included; repeated target rows are
    each updated. Source rows matching nothing are inserted.

    By default the target's rows with complete keys and the source meet in
    one full outer join, one shuffle of each side, which suits a batch of
    any size. ``probe_target`` suits a batch that matches few of the table's
    rows: hashes of the keys are compared first, and only the rows that may
    match are joined and shuffled. Keys must then have the same types on both sides.

    ``materialize``, if given, is applied to the join (for example a
    checkpoint) before both outputs are derived from it, so the join runs once.
    """
    keys = list(keys)
    cols = list(target.columns)
    src = dedup_by_key(source.select(*cols), keys, tie_order)
    present = F.lit(True) if null_safe else _all_present(keys)
    partial = F.lit(False) if null_safe else _any_null(keys)

    if probe_target:
        # Only target rows whose key occurs in the source can change, so only
        # those that may are joined; the rest stays where it is.
        known = target.filter(present)
        shared = shared_hashes(known, source.filter(present), keys)
        marked = mark_possible(known, F.xxhash64(*keys), shared)
        touched = marked.filter("_possible").select(*cols)
        untouched = marked.filter(~F.col("_possible")).select(*cols)
    else:
        touched = target.filter(present)
        untouched = None
    t = touched.select(*[F.col(c).alias("t_" + c) for c in cols], F.lit(True).alias("_in_t"))
    s = src.filter(present).select(*[F.col(c).alias("s_" + c) for c in cols], F.lit(True).alias("_in_s"))
    cond = None
    for k in keys:
        t_k, s_k = F.col("t_" + k), F.col("s_" + k)
        eq = t_k.eqNullSafe(s_k) if null_safe else t_k == s_k
        cond = eq if cond is None else cond & eq
    joined = t.join(s, cond, "full")
    if materialize is not None:
        joined = materialize(joined)

    in_t = F.col("_in_t").isNotNull()
    in_s = F.col("_in_s").isNotNull()
    take_src = [F.when(in_s, F.col("s_" + c)).otherwise(F.col("t_" + c)).alias(c) for c in cols]
    merged = joined.select(*take_src)
    if untouched is not None:
        merged = merged.unionByName(untouched.select(*cols))
    merged = (
        merged
        .unionByName(target.filter(partial).select(*cols))
        .unionByName(src.filter(partial).select(*cols))
    )

    old = joined.filter(in_t & in_s).select(*[F.col("t_" + c).alias(c) for c in cols], F.lit(-1).alias("_sign"))
    new = joined.filter(in_s).select(*[F.col("s_" + c).alias(c) for c in cols], F.lit(1).alias("_sign"))
    inserted_null = src.filter(partial).select(*cols, F.lit(1).alias("_sign"))
    changes = old.unionByName(new).unionByName(inserted_null)
    return UpsertPlan(merged=merged, changes=changes, joined=joined)


def _any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str] = SESSION_TIME_KEY,
                 null_safe: bool = False, probe_target: bool = False) -> DataFrame:
    """The table after upserting ``source`` into ``target`` on ``keys``."""
    return plan_upsert(target, source, keys, null_safe=null_safe, probe_target=probe_target).merged
