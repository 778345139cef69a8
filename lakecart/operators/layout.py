"""File layout of stored tables: compaction and Z-order clustering.

Both rewrite a table's files and keep its bag of rows. Compaction picks the
number of output files from the table's size on storage, so files come out
near a target size. Z-order maps each clustering column to an equal-width
bucket number (from approximate quantiles, so buckets hold similar row
counts), interleaves the buckets' bits into one key and range-partitions on
it: rows close in every column land in the same file, and each file's min-max
statistics then cover a narrow range of each column for Parquet to skip on.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecart.session import checkpoint_dir
from lakecart.sources.tables import replace_table

TARGET_FILE_BYTES = 128 * 1024 * 1024
ZORDER_BITS = 10
# Most distinct texts whose numbers are copied to every task instead of dealing the rows by text.
COPIED_VALUES = 100_000


def table_size_bytes(spark: SparkSession, name: str) -> int:
    """Bytes a table occupies on storage, from catalog statistics (no data scan)."""
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS NOSCAN")
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter(F.col("col_name") == "Statistics").collect()
    if not rows:
        return 0
    return int(rows[0]["data_type"].split(" ")[0])


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def file_count(spark: SparkSession, name: str, target_bytes: int, min_files: int = 1) -> int:
    return max(min_files, math.ceil(table_size_bytes(spark, name) / max(1, target_bytes)))


def _row_hash(df: DataFrame, skip: Sequence[str] = ()) -> Column:
    return F.xxhash64(*[F.col(c) for c in df.columns if c not in skip])


def compact_table(spark: SparkSession, name: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite a table into files of about ``target_bytes``, rows unchanged.

    Each partition is cut on its own: all its files come near the target, but for the
    last one, which has the rest. Every file is a task of its own, so a large
    partition spreads over many.
    """
    df = spark.table(name)
    parts = partition_columns(spark, name)
    size = table_size_bytes(spark, name)
    if not parts or not size:
        return replace_table(df.repartition(file_count(spark, name, target_bytes)), name, parts, rebalance=False)
    # One small row per partition: its rows, its files and how many files come before them.
    rows_per_file = max(1, df.count() * target_bytes // size)
    sizes = df.groupBy(*[F.col(p).alias(f"_{p}") for p in parts]).agg(F.count("*").alias("_rows"))
    sizes = sizes.withColumn("_files", F.ceil(F.col("_rows") / rows_per_file))
    before = Window.orderBy(*[f"_{p}" for p in parts]).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_files").over(before), F.lit(0)))
    n_files = sizes.agg(F.sum("_files")).first()[0]
    same = reduce(lambda a, b: a & b, [F.col(p).eqNullSafe(F.col(f"_{p}")) for p in parts])
    # A row's hash is its place in its partition.
    place = F.pmod(_row_hash(df, parts), F.lit(2**31)) / 2**31 * F.col("_rows")
    file = (F.col("_before") + F.floor(place / rows_per_file)).cast("int")
    dealt = df.join(F.broadcast(sizes), same).repartitionById(int(n_files), file)
    return replace_table(dealt.select(*df.columns), name, parts, rebalance=False)


def with_sortable_number(df: DataFrame, c: str, out: str) -> DataFrame:
    """Add an order-preserving double for a column: numbers as they are, text by the order of its values.

    Text values get increasing numbers from a distributed sort of the distinct ones. Where
    these are few, one may have most of the rows, so the rows stay where they are.
    """
    if dict(df.dtypes)[c] != "string":
        return df.withColumn(out, F.col(c).cast("double"))
    checkpoint_dir(df.sparkSession)
    values = df.select(F.col(c).alias("_value")).where(F.col(c).isNotNull()).distinct().orderBy("_value")
    numbered = values.withColumn(out, F.monotonically_increasing_id().cast("double")).checkpoint()
    if numbered.count() <= COPIED_VALUES:
        numbered = F.broadcast(numbered)
    return df.join(numbered, F.col(c) == F.col("_value"), "left").drop("_value")


def z_key(df: DataFrame, columns: Sequence[str], bits: int = ZORDER_BITS, rel_error: float = 0.001) -> DataFrame:
    """Add ``_z``: the interleaved bits of each column's quantile bucket."""
    buckets = 1 << bits
    probs = [i / buckets for i in range(1, buckets)]
    out = df
    names = []
    for i, c in enumerate(columns):
        num, bucket = f"_zn{i}", f"_zb{i}"
        out = with_sortable_number(out, c, num).fillna(-1e308, [num])
        cuts = sorted(set(x for x in out.stat.approxQuantile(num, probs, rel_error) if x is not None))
        splits = [-math.inf] + [x for x in cuts if math.isfinite(x)] + [math.inf]
        splits = sorted(set(splits))
        out = Bucketizer(splits=splits, inputCol=num, outputCol=bucket, handleInvalid="keep").transform(out)
        # Stretch the buckets over the full bit width, so a column with few
        # distinct values weighs as much in the key as one with many.
        width = len(splits) - 1
        scaled = F.floor(F.col(bucket) * F.lit(buckets / width)).cast("long")
        out = out.withColumn(bucket, F.least(scaled, F.lit(buckets - 1).cast("long"))).drop(num)
        names.append(bucket)
    z = F.lit(0).cast("long")
    k = len(names)
    for b in range(bits):
        for j, name in enumerate(names):
            bit = F.shiftright(F.col(name), b).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, b * k + j))
    return out.withColumn("_z", z).drop(*names)


def zorder_table(
    spark: SparkSession,
    name: str,
    columns: Sequence[str] = ("event_type", "user_id"),
    target_bytes: int = TARGET_FILE_BYTES,
    min_files: int = 1,
) -> DataFrame:
    """Recluster a table on ``columns`` together; rows, columns and types unchanged.

    ``min_files`` is a floor on the files written per partition value, so
    small partitions are still split finely enough for statistics to skip.
    """
    parts = partition_columns(spark, name)
    df = spark.table(name)
    groups = df.select(*parts).distinct().count() if parts else 1
    n = file_count(spark, name, target_bytes, min_files * groups)
    keyed = z_key(df, columns)
    out = (
        keyed.repartitionByRange(n, *[F.col(p) for p in parts], F.col("_z"))
        .sortWithinPartitions(*[F.col(p) for p in parts], F.col("_z"))
        .drop("_z")
    )
    return replace_table(out, name, parts, rebalance=False)


def file_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per data file: row count and min and max of each column."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.groupBy(F.input_file_name().alias("file")).agg(*aggs)
