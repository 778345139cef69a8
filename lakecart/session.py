"""Session helpers: time zone, checkpoint folder and a builder for local runs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

UTC = "UTC"
#: Files that one task may have open while it writes. Each buffers the ends of its columns, a few MB at most.
OPEN_FILES = 64


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Event times are stored as UTC text. Calendar days, hours and weekdays are
    derived in the session zone, so every job sets it before it plans.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder comes from the running context or from ``spark.checkpoint.dir``.
    Only when neither is set (a bare local session) a folder beside the
    warehouse is used, which is shared storage whenever the warehouse is.
    Sessions without a local context (Spark Connect) read the setting only.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is not None and sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc is not None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = warehouse_dir(spark) + "/_checkpoints"
    if sc is not None:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    return configured.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of the session catalog's tables."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def free_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query in the block as soon as the query ends.

    Otherwise they stay until the driver happens to forget the query's plan, so the files
    of a job's finished steps add up. A query that runs again makes them anew.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def write_unsorted(spark: SparkSession) -> Iterator[None]:
    """Let a task that writes rows of several partition values keep a file open for each.

    Otherwise Spark first sorts all rows of the task by these values, which holds them in
    memory or spills them. A task that meets more than ``OPEN_FILES`` values sorts the
    rows that are left then.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def build_session(
    master: str = "local[*]",
    app_name: str = "lakecart",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    Adaptive execution stays on so that shuffle partitions coalesce and skewed
    join partitions are split at run time.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark
