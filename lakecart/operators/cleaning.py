"""Bronze to silver: typing, validation, deduplication and derived columns.

Two recipes exist. The strict one parses times, requires time, type and user,
bounds prices to (0, 10000), deduplicates on (user_session, event_time) and
adds ``event_date`` and ``price_tier``. The lenient one only requires a
positive finite price, deduplicates on the raw time text and names products
by their category leaf. Both filter before they deduplicate, so a bad row
never hides a good row with the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.functions import category_leaf, parse_event_time, parse_number, price_tier
from lakecart.operators.dedup import dedup_by_key
from lakecart.schemas import LOAD_STAMP_COLUMNS, SESSION_TIME_KEY

# Strict price bounds, both exclusive.
STRICT_PRICE_LOW = 0
STRICT_PRICE_HIGH = 10000


def _drop_stamps(df: DataFrame, drop: Sequence[str]) -> DataFrame:
    present = [c for c in drop if c in df.columns]
    return df.drop(*present) if present else df


def type_events(raw: DataFrame) -> DataFrame:
    """Parse ``event_time`` to a UTC timestamp and ``price`` to a double.

    Unparsable values become NULL; no row is dropped. Already typed columns
    are left as they are.
    """
    cols = {}
    if dict(raw.dtypes).get("event_time") == "string":
        cols["event_time"] = parse_event_time("event_time")
    if dict(raw.dtypes).get("price") == "string":
        cols["price"] = parse_number("price")
    return raw.withColumns(cols) if cols else raw


def strict_valid(typed: DataFrame) -> DataFrame:
    """Typed events that fit the strict row rules, repeats included."""
    # The open range also drops NaN and infinities: NaN sorts above every
    # number in Spark, so it fails the upper bound.
    return typed.filter(
        F.col("event_time").isNotNull()
        & F.col("event_type").isNotNull()
        & F.col("user_id").isNotNull()
        & (F.col("price") > STRICT_PRICE_LOW)
        & (F.col("price") < STRICT_PRICE_HIGH)
    )


def strict_rules(typed: DataFrame, keys: Sequence[str] = SESSION_TIME_KEY, few_repeats: bool = False) -> DataFrame:
    """Apply the strict row rules to typed events, then derive date and tier.

    ``few_repeats`` saves shuffling a stored table (see ``dedup_by_key``).
    """
    return dedup_by_key(strict_valid(typed), keys, few_repeats=few_repeats).withColumns(
        {"event_date": F.to_date("event_time"), "price_tier": price_tier("price")}
    )


def silver_strict(
    bronze: DataFrame,
    keys: Sequence[str] = SESSION_TIME_KEY,
    drop: Sequence[str] = LOAD_STAMP_COLUMNS,
    few_repeats: bool = False,
) -> DataFrame:
    """Strict silver events from raw or bronze events.

    Output: the event columns with ``event_time`` a timestamp and ``price`` a
    double, plus ``event_date`` (UTC day) and ``price_tier``. Requires the
    session zone to be UTC for ``event_date`` (see ``session.use_utc``).
    ``few_repeats`` saves shuffling a stored table (see ``dedup_by_key``).
    """
    return strict_rules(type_events(_drop_stamps(bronze, drop)), keys, few_repeats)


def silver_lenient(
    bronze: DataFrame,
    keys: Sequence[str] = SESSION_TIME_KEY,
    drop: Sequence[str] = LOAD_STAMP_COLUMNS,
) -> DataFrame:
    """Lenient silver events: positive finite prices, one row per raw key.

    ``event_time`` stays text and is compared as text. ``product_name`` is the
    last segment of ``category_code`` or 'Other'.
    """
    df = _drop_stamps(bronze, drop)
    if dict(df.dtypes).get("price") == "string":
        df = df.withColumn("price", parse_number("price"))
    # Below +Infinity also excludes NaN, which sorts above every number.
    valid = df.filter((F.col("price") > 0) & (F.col("price") < F.lit(float("inf"))))
    return dedup_by_key(valid, keys).withColumn(
        "product_name", category_leaf("category_code")
    )
