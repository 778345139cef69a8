"""Derived values: price tiers, category leaves, percentages, calendar flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price tier bounds and labels: below 10 is 'budget', below 50 is 'mid',
# everything else (NULL included) is 'premium'.
TIER_BOUNDS = (10, 50)
TIER_LABELS = ("budget", "mid", "premium")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_tier(
    c: str | Column,
    bounds: Sequence[float] = TIER_BOUNDS,
    labels: Sequence[str] = TIER_LABELS,
) -> Column:
    """Label a price by the first bound it lies below; the last label otherwise."""
    if len(labels) != len(bounds) + 1:
        raise ValueError("need one more label than bounds")
    x = _col(c)
    expr = None
    for bound, label in zip(bounds, labels):
        expr = F.when(x < bound, label) if expr is None else expr.when(x < bound, label)
    return expr.otherwise(labels[-1]) if expr is not None else F.lit(labels[-1])


def category_leaf(c: str | Column, default: str = "Other") -> Column:
    """Text after the last '.' of a dotted category path; ``default`` for NULL.

    A path without a dot is its own leaf, and a path ending in '.' has an
    empty leaf.
    """
    return F.coalesce(F.substring_index(_col(c), ".", -1), F.lit(default))


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator * 100`` as a double; NULL when the denominator is 0."""
    return F.try_divide(_col(numerator), _col(denominator)) * F.lit(100.0)


def round_half_up(c: str | Column, scale: int = 2) -> Column:
    """Round half up to ``scale`` places."""
    return F.round(_col(c), scale)


def weekend_flag(c: str | Column) -> Column:
    """True when the timestamp's day (session zone) is a Saturday or Sunday."""
    return F.dayofweek(_col(c)).isin(1, 7)
