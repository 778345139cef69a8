"""A table's history kept as signed change rows.

A change table holds the data columns plus ``_version``, ``_changed_at``,
``_operation`` and ``_sign``. An insert is a +1 row; an update is the old row
at -1 and the new row at +1. The table as of version v is the bag of data
rows whose signs, summed over versions up to v, are positive, each repeated
that many times. Signed rows need no key, so one history serves merges on
any key. A version that changed nothing is recorded by one row without data
whose sign is 0.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.operators.prefilter import mark_possible

META_COLUMNS = ["_version", "_changed_at", "_operation", "_sign"]


class VersionNotAvailable(LookupError):
    """The requested version or time is not covered by the retained history."""


def data_columns(changes: DataFrame) -> list[str]:
    return [c for c in changes.columns if c not in META_COLUMNS]


def stamp_changes(changes: DataFrame, version: int, changed_at: datetime, operation: str) -> DataFrame:
    """Add the version columns to signed data rows."""
    return changes.select(
        *[c for c in changes.columns if c != "_sign"],
        F.lit(int(version)).cast("bigint").alias("_version"),
        F.lit(changed_at).cast("timestamp").alias("_changed_at"),
        F.lit(operation).alias("_operation"),
        F.col("_sign").cast("int").alias("_sign"),
    )


def recorded_versions(changes: DataFrame) -> list[int]:
    """The versions that can be read, in order."""
    return sorted(row[0] for row in changes.select("_version").distinct().collect())


def one_version(changes: DataFrame, version: int) -> DataFrame:
    """The changes of one version, whose number is a constant.

    Writing them to a table partitioned by version needs no sort, as all go to one partition.
    """
    number = F.lit(int(version)).cast("bigint").alias("_version")
    rows = changes.filter(F.col("_version") == version)
    return rows.select(*[number if c == "_version" else F.col(c) for c in changes.columns])


def require_version(changes: DataFrame, version: int) -> None:
    """Fail if ``version`` was never recorded or was folded away."""
    known = recorded_versions(changes)
    if version not in known:
        raise VersionNotAvailable(f"version {version} is not in the retained history {known}")


def as_of_version(changes: DataFrame, version: int) -> DataFrame:
    """The table's rows at ``version``; an error if it isn't recorded."""
    require_version(changes, version)
    return fold(changes.filter(F.col("_version") <= F.lit(version)))


def difference(changes: DataFrame, version: int) -> DataFrame:
    """Signed data rows that turn the latest version back into ``version``.

    They undo the later versions, so only those are read, and rows that later
    versions added and removed again cancel out.
    """
    require_version(changes, version)
    cols = data_columns(changes)
    undone = changes.filter(F.col("_version") > version).groupBy(*cols).agg((-F.sum("_sign")).alias("_n"))
    copies = F.explode(F.sequence(F.lit(1), F.abs("_n").cast("int")))
    return (
        undone.filter(F.col("_n") != 0)
        .withColumn("_copy", copies)
        .select(*cols, F.signum("_n").cast("int").alias("_sign"))
    )


def fold(changes: DataFrame) -> DataFrame:
    """The data rows that the signed changes leave.

    Only rows that some version removed need counting; all others pass as they are and
    stay where they are, however often they repeat. They are told apart by a hash of the
    row. Rows that are counted without need come out the same.
    """
    cols = data_columns(changes)
    row = F.xxhash64(*cols)
    changes = changes.filter(F.col("_sign") != 0)
    marked = mark_possible(changes, row, changes.filter(F.col("_sign") < 0).select(row), "_removed")
    untouched = marked.filter(~F.col("_removed")).select(*cols)
    counts = marked.filter("_removed").groupBy(*cols).agg(F.sum("_sign").alias("_n"))
    left = counts.filter(F.col("_n") > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
    return untouched.unionByName(left.select(*cols))


def version_at(changes: DataFrame, ts: datetime) -> int:
    """The latest version recorded at or before ``ts``."""
    row = changes.agg(
        F.max(F.when(F.col("_changed_at") <= F.lit(ts).cast("timestamp"), F.col("_version"))).alias("v"),
        F.min("_changed_at").alias("first"),
    ).first()
    if row["v"] is None:
        raise VersionNotAvailable(f"{ts} precedes the retained history (first {row['first']})")
    return int(row["v"])


def as_of_timestamp(changes: DataFrame, ts: datetime) -> DataFrame:
    """The table's rows as they stood at time ``ts``."""
    return as_of_version(changes, version_at(changes, ts))


def change_history(changes: DataFrame) -> DataFrame:
    """One row per version that changed something: time, operation, rows added and removed."""
    return (
        changes.groupBy("_version", "_changed_at", "_operation")
        .agg(
            F.count_if(F.col("_sign") == 1).alias("rows_added"),
            F.count_if(F.col("_sign") == -1).alias("rows_removed"),
        )
        .filter("rows_added + rows_removed > 0")
        .select(
            F.col("_version").alias("version"),
            F.col("_changed_at").alias("changed_at"),
            F.col("_operation").alias("operation"),
            "rows_added",
            "rows_removed",
        )
        .orderBy("version")
    )


def retain(changes: DataFrame, now: datetime, horizon_hours: float = 168) -> DataFrame:
    """Fold history older than ``now - horizon`` into one baseline version.

    The baseline is the table as of B, the latest version at or before the
    cutoff, written as +1 rows stamped with B's version, time and operation.
    Change rows after B are kept unchanged, so reads from B on are the same.
    With no version before the cutoff the history is returned as it is.
    """
    cutoff = now - timedelta(hours=horizon_hours)
    row = (
        changes.filter(F.col("_changed_at") <= F.lit(cutoff).cast("timestamp"))
        .groupBy("_version", "_changed_at", "_operation")
        .count()
        .orderBy(F.col("_version").desc())
        .first()
    )
    if row is None:
        return changes
    base_version = int(row["_version"])
    baseline = fold(changes.filter(F.col("_version") <= base_version)).select(
        *data_columns(changes),
        F.lit(base_version).cast("bigint").alias("_version"),
        F.lit(row["_changed_at"]).cast("timestamp").alias("_changed_at"),
        F.lit(row["_operation"]).alias("_operation"),
        F.lit(1).alias("_sign"),
    )
    later = changes.filter(F.col("_version") > base_version).select(*baseline.columns)
    return baseline.unionByName(later)
