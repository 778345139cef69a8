"""Labels every raw event as kept by strict cleaning or with its first fault."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecart.functions import parse_event_time, parse_number
from lakecart.operators.cleaning import STRICT_PRICE_HIGH, STRICT_PRICE_LOW
from lakecart.schemas import EVENT_COLUMNS, SESSION_TIME_KEY

#: Why a row is set aside, in the order in which the reasons are tried.
REASONS = ("event_time", "event_type", "user_id", "price", "duplicate")


def label_events(raw: DataFrame) -> DataFrame:
    """The raw rows, unchanged, with ``reason``: one of REASONS, or NULL for rows that strict silver keeps.

    One pass labels all rows, so kept rows and set-aside rows add up to the input.
    Of valid rows with one session and time the same row is kept as in strict
    silver; where rows differ only in how time or price is written, the first text.
    """
    typed = raw.select(
        *EVENT_COLUMNS, parse_event_time("event_time").alias("_time"), parse_number("price").alias("_price")
    )
    in_range = (F.col("_price") > STRICT_PRICE_LOW) & (F.col("_price") < STRICT_PRICE_HIGH)
    fault = (
        F.when(F.col("_time").isNull(), "event_time")
        .when(F.col("event_type").isNull(), "event_type")
        .when(F.col("user_id").isNull(), "user_id")
        .when(~F.coalesce(in_range, F.lit(False)), "price")
    )
    # Faulty rows compete with none. Their hash spreads them, so they don't meet in one task.
    checked = typed.withColumn("_fault", fault).withColumn(
        "_apart", F.when(F.col("_fault").isNotNull(), F.xxhash64(*EVENT_COLUMNS))
    )
    typed_names = {"event_time": "_time", "price": "_price"}
    order = [typed_names.get(c, c) for c in EVENT_COLUMNS if c not in SESSION_TIME_KEY]
    same_key = Window.partitionBy("_apart", "user_session", "_time").orderBy(
        *(F.asc_nulls_first(c) for c in (*order, "event_time", "price"))
    )
    repeated = F.when(F.row_number().over(same_key) > 1, "duplicate")
    return checked.withColumn("_repeated", repeated).select(
        *EVENT_COLUMNS, F.coalesce("_fault", "_repeated").alias("reason")
    )
