"""Catalog tables stored as Parquet, each version in a folder of its own.

* ``replace_table`` writes the new contents to a new folder below the schema's
  location and only then gives the table's name to them. A failed write leaves the
  old table as it was, a table may be replaced by a query over itself, and sessions
  that share a warehouse don't touch each other's files. Folders of replaced tables
  stay for readers that still use them; their owner may remove them later.
* ``append_table`` appends, creating the table if absent.
* ``append_checked`` appends only when the incoming schema fits.
* ``keep_as_files`` keeps rows between two steps of a job, ``kept_meanwhile`` only as
  long as these steps take.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecart.session import free_shuffles, scratch_path


class SchemaMismatchError(ValueError):
    """An append was refused because the incoming columns do not fit the table."""


def split_name(spark: SparkSession, name: str) -> tuple[str, str]:
    """``schema.table`` or ``table`` to (schema, table); the current schema by default."""
    parts = name.split(".")
    if len(parts) == 1:
        return spark.catalog.currentDatabase(), parts[0]
    return parts[-2], parts[-1]


def create_schema(spark: SparkSession, schema: str) -> None:
    """Create a schema if it does not exist."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")


def new_location(spark: SparkSession, name: str) -> str:
    """A new folder for a table's files, below its schema's location."""
    schema, table = split_name(spark, name)
    create_schema(spark, schema)
    root = spark.catalog.getDatabase(schema).locationUri.rstrip("/")
    return f"{root}/{table}-{uuid.uuid4().hex}"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _write(df: DataFrame, name: str, mode: str, partition_by: Sequence[str], path: str | None,
           rebalance: bool = True):
    # Rebalance before writing to partitions: adaptive execution then cuts the
    # rows into output partitions of the advisory size, instead of every task
    # writing a small file for every partition value it holds. Layout rewrites
    # that arrange rows themselves skip it, and so do tables without partitions.
    if rebalance and partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format("parquet").mode(mode)
    if path is not None:
        writer = writer.option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with free_shuffles(df.sparkSession):
        writer.saveAsTable(name)


def replace_table(df: DataFrame, name: str, partition_by: Sequence[str] = (),
                  rebalance: bool = True, then: Iterable[DataFrame] = ()) -> DataFrame:
    """Overwrite (or create) table ``name`` with ``df`` and return the table.

    ``then`` has more rows for it, in frames that are written one after the other.

    ``rebalance=False`` keeps the partitioning ``df`` already has, for
    rewrites that place rows into files on purpose.
    """
    spark = df.sparkSession
    path = new_location(spark, name)
    schema, _ = split_name(spark, name)
    written = f"`{schema}`.`{path.rsplit('/', 1)[1].replace('-', '_')}`"
    _write(df, written, "errorifexists", partition_by, path, rebalance)
    for more in then:
        _write(more, written, "append", partition_by, None, rebalance)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {written} RENAME TO {name if '.' in name else f'`{schema}`.`{name}`'}")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def keep_as_files(df: DataFrame, label: str) -> DataFrame:
    """Write rows as Parquet to a new folder below the checkpoint folder and read them from there.

    It cuts the lineage as a checkpoint does, but column files take much less room.
    """
    return _write_scratch(df, scratch_path(df.sparkSession, label))


def _write_scratch(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    with free_shuffles(df.sparkSession):
        df.write.parquet(path, partitionBy=list(partition_by), compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def kept_meanwhile(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Gives a function like ``keep_as_files`` whose rows are gone after the block.

    It also takes columns to partition the files by, for steps that each read a part of them.
    What is read from them must be written before the block ends. Their folders stay, empty.
    """
    paths: list[str] = []

    def keep(df: DataFrame, label: str, partition_by: Sequence[str] = ()) -> DataFrame:
        paths.append(scratch_path(spark, label))
        return _write_scratch(df, paths[-1], partition_by)

    yield keep
    for path in paths:
        spark.range(0).write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Append ``df`` to table ``name``, creating it if absent; return the table."""
    spark = df.sparkSession
    if table_exists(spark, name):
        existing = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
        _write(df, name, "append", existing, None)
        spark.catalog.refreshTable(name)
        return spark.table(name)
    return replace_table(df, name, partition_by)


def overwrite_partitions(df: DataFrame, name: str) -> None:
    """Replace only the partitions of table ``name`` that ``df`` has rows for.

    Other partitions are left as they are. ``df`` must not read the
    partitions it replaces; checkpoint it first when it does.
    """
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(key, before)
    spark.catalog.refreshTable(name)


# Types that hold every value of a type.
_WIDER = {
    "tinyint": {"smallint", "int", "bigint", "float", "double"},
    "smallint": {"int", "bigint", "float", "double"},
    "int": {"bigint", "double"},
    "float": {"double"},
    "date": {"timestamp"},
}
# Decimal digits that whole numbers can have.
_DIGITS = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}


def _fits(src: T.DataType, dst: T.DataType) -> bool:
    """Whether every value of type ``src`` converts to ``dst`` without loss."""
    if src == dst or isinstance(src, T.NullType):
        return True
    name = src.simpleString()
    if isinstance(dst, T.DecimalType):
        if isinstance(src, T.DecimalType):
            return dst.scale >= src.scale and dst.precision - dst.scale >= src.precision - src.scale
        return name in _DIGITS and dst.precision - dst.scale >= _DIGITS[name]
    return dst.simpleString() in _WIDER.get(name, ())


def check_append_schema(incoming: T.StructType, table: T.StructType) -> list[str]:
    """Problems that forbid appending ``incoming`` rows to a table of schema ``table``."""
    target = {f.name: f.dataType for f in table.fields}
    problems = []
    for f in incoming.fields:
        if f.name not in target:
            problems.append(f"column {f.name} does not exist in the table")
        elif not _fits(f.dataType, target[f.name]):
            problems.append(
                f"column {f.name} has type {f.dataType.simpleString()}, "
                f"which does not convert to {target[f.name].simpleString()} without loss"
            )
    return problems


def append_checked(df: DataFrame, name: str) -> DataFrame:
    """Append ``df`` to an existing table only if its schema fits.

    Every incoming column must exist in the table with a type that converts
    to the table's without loss; table columns missing from ``df`` become
    NULL. A misfit raises ``SchemaMismatchError`` before anything is written.
    """
    spark = df.sparkSession
    table_schema = spark.table(name).schema
    problems = check_append_schema(df.schema, table_schema)
    if problems:
        raise SchemaMismatchError(f"append to {name} refused: " + "; ".join(problems))
    have = set(df.columns)
    aligned = df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in table_schema.fields
        ]
    )
    return append_table(aligned, name)
