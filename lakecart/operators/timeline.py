"""Per-user timelines: running event counts and time since the first event.

A window partitioned by user puts every row of a user into one task, which
stalls when one user holds a large share of the events. These operators first
reduce the rows to counts per (user, time) with partial aggregation, run the
ordered windows over those counts split by calendar day, add a per-user day
prefix, and join the result back. Every window then sees at most one user-day
of distinct times, and the final join on (user, time) is one that adaptive
execution can split when a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_count(
    df: DataFrame,
    user: str = "user_id",
    time: str = "event_time",
    out: str = "cumulative_events",
) -> DataFrame:
    """Add ``out``: the number of the user's rows at or before this row's time.

    Rows of one user at the same time share one count (a RANGE frame), so
    events at t, t, t+1 give 2, 2, 3. Rows with a NULL time get the count of
    the user's NULL-time rows, as an ascending sort puts them first.
    """
    per_time = df.groupBy(user, time).agg(F.count(F.lit(1)).alias("_n"))
    per_time = per_time.withColumn("_day", F.to_date(F.col(time)))
    within_day = Window.partitionBy(user, "_day").orderBy(F.col(time).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    per_time = per_time.withColumn("_in_day", F.sum("_n").over(within_day))
    per_day = per_time.groupBy(user, "_day").agg(F.sum("_n").alias("_day_n"))
    before_day = Window.partitionBy(user).orderBy(F.col("_day").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_day = per_day.select(
        F.col(user).alias("_du"),
        F.col("_day").alias("_dd"),
        F.coalesce(F.sum("_day_n").over(before_day), F.lit(0)).alias("_before"),
    )
    counts = per_time.join(
        per_day,
        F.col(user).eqNullSafe(F.col("_du")) & F.col("_day").eqNullSafe(F.col("_dd")),
    ).select(
        F.col(user).alias("_u"),
        F.col(time).alias("_t"),
        (F.col("_in_day") + F.col("_before")).alias(out),
    )
    joined = df.join(
        counts, df[user].eqNullSafe(counts["_u"]) & df[time].eqNullSafe(counts["_t"])
    )
    return joined.drop("_u", "_t")


def first_event_time(
    df: DataFrame,
    user: str = "user_id",
    time: str = "event_time",
    out: str = "first_event_time",
) -> DataFrame:
    """Add ``out``: the user's earliest non-NULL time, over rows of any type.

    The minimum is a partially aggregated group-by rather than a window, so a
    very active user is reduced on the map side before any shuffle.
    """
    firsts = df.groupBy(user).agg(F.min(time).alias(out)).withColumnRenamed(user, "_u")
    return df.join(firsts, df[user].eqNullSafe(firsts["_u"]), "left").drop("_u")
