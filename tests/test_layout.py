"""Files of compacted tables, and reviews in upper case."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from lakecart.operators.layout import compact_table, table_size_bytes, with_sortable_number
from lakecart.plans.text import clean_text
from lakecart.sources.tables import replace_table


def test_each_partition_has_full_files_and_one_rest(spark):
    rows = spark.range(40_000).select("id", F.md5(F.col("id").cast("string")).alias("text"))
    # One day has most rows, one has few, and one has no date.
    day = F.when(F.col("id") < 30_000, "a").when(F.col("id") < 39_990, "b").when(F.col("id") < 39_995, "c")
    table = replace_table(rows.withColumn("day", day).repartition(16), "files_test", ["day"], rebalance=False)
    before = Counter(table.collect())
    target = table_size_bytes(spark, "files_test") // 8
    compacted = compact_table(spark, "files_test", target)
    assert Counter(compacted.collect()) == before
    files = compacted.groupBy("day", F.input_file_name()).count().collect()
    for name, n in (("a", 30_000), ("b", 9_990), ("c", 5), (None, 5)):
        sizes = sorted((row["count"] for row in files if row.day == name), reverse=True)
        # Rounding may leave a few rows for one file more.
        assert sum(sizes) == n and -(-n // 5000) <= len(sizes) <= n // 5000 + 2
        assert all(abs(size - 5000) < 300 for size in sizes[: n // 5000])


def test_reviews_read_the_same_in_upper_case(spark):
    texts = ["Große Maße, süß!", "  İyi ürün ", "ﬁne", "plain"]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    for row in rows.select(clean_text("text"), clean_text(F.upper("text"))).collect():
        assert row[0] == row[1]


def test_rows_of_a_frequent_text_stay_where_they_are(spark):
    rows = spark.range(0, 1000, 1, 4).select(F.when(F.col("id") == 7, "a").otherwise("b").alias("text"))
    numbered = with_sortable_number(rows, "text", "number")
    assert "BroadcastHashJoin" in numbered._jdf.queryExecution().executedPlan().toString()
    by_part = numbered.groupBy(F.spark_partition_id()).count().collect()
    assert sorted(row["count"] for row in by_part) == [250] * 4
    least = {row.text: row.number for row in numbered.distinct().collect()}
    assert least["a"] < least["b"]
