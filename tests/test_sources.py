"""File readers and table helpers on small files the tests write."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakecart.plans import catalog as C
from lakecart.sources import files as S
from lakecart.sources import tables as T

# Made-up event lines, including a junk time, a thousands separator and padding.
CSV = """event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session,source_file
2025-03-01 08:57:27 UTC,view,1004263,2098732467275785523,home.smart,galpelgal,395.86,5137006993,s-1,f.csv
not a time,PURCHASE,1003536,2125290631156802590,,boveltri,"1,299.00",,s-2,f.csv
2025-03-01T00:06:20Z,view ,1002493,2060655306149769404,kitchen.video, , 12.50 ,5136445585,,f.csv
"""


@pytest.fixture()
def csv_path():
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "events.csv")
    with open(path, "w") as fh:
        fh.write(CSV)
    return path


def test_positional_read_counts_header(spark, csv_path):
    df = S.read_csv_positional(spark, csv_path)
    assert df.count() == 4 and df.columns[:2] == ["_c0", "_c1"]
    row = C.csv_first_look(spark, csv_path).first()
    assert (row.row_count, row.column_count) == (4, 10)


def test_header_read_is_text(spark, csv_path):
    df = S.read_csv_header(spark, csv_path)
    assert all(t == "string" for _, t in df.dtypes) and df.count() == 3


def test_inferred_and_declared_types(spark, csv_path):
    types = {r.column_name: r.data_type for r in C.csv_inferred_types(spark, csv_path).collect()}
    assert types["event_time"] == "string" and types["price"] == "string"
    assert types["product_id"] == "int" and types["category_id"] == "bigint"
    declared = S.read_event_file(spark, csv_path)
    assert dict(declared.dtypes)["user_id"] == "bigint"
    assert declared.filter(F.col("price") == " 12.50 ").count() == 1


def test_checked_append_refuses_misfits(spark):
    spark.sql("DROP TABLE IF EXISTS ecommerce.append_probe")
    base = spark.createDataFrame([(1, "a")], "id bigint, name string")
    T.replace_table(base, "ecommerce.append_probe")
    T.append_checked(spark.createDataFrame([(2,)], "id int"), "ecommerce.append_probe")
    with pytest.raises(T.SchemaMismatchError, match="col1"):
        T.append_checked(spark.createDataFrame([("x", 1)], "col1 string, col2 bigint"), "ecommerce.append_probe")
    with pytest.raises(T.SchemaMismatchError, match="name"):
        T.append_checked(spark.createDataFrame([(3, 4.5)], "id bigint, name double"), "ecommerce.append_probe")
    rows = sorted(tuple(r) for r in spark.table("ecommerce.append_probe").collect())
    assert rows == [(1, "a"), (2, None)]


def test_table_helpers(spark):
    C.create_schemas(spark)
    spark.range(3).createOrReplaceTempView("scratch_view")
    T.replace_table(spark.range(2), "gold.helper_probe")
    names = {r.tableName for r in C.list_tables(spark, "gold").collect()}
    assert "helper_probe" in names and "scratch_view" not in names
    first = C.create_table_as(spark, "gold.helper_copy", "SELECT id FROM gold.helper_probe")
    kept = C.create_table_as(spark, "gold.helper_copy", "SELECT id * 10 AS id FROM range(5)", if_absent=True)
    assert first.count() == kept.count() == 2
    replaced = C.create_table_as(spark, "gold.helper_copy", "SELECT id FROM gold.helper_copy WHERE id > 0")
    assert [r.id for r in replaced.collect()] == [1]


def test_failed_write_leaves_the_old_table(spark):
    T.replace_table(spark.range(3), "kept_table")
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stop"):
        T.replace_table(broken, "kept_table")
    assert spark.table("kept_table").count() == 3


def test_table_is_replaced_by_a_query_over_itself(spark):
    table = T.replace_table(spark.range(6).withColumn("part", F.col("id") % 2), "own_table", ["part"])
    before = table.filter("id > 2")
    assert T.replace_table(before, "own_table", ["part"]).count() == 3
    assert sorted(r.id for r in spark.table("own_table").collect()) == [3, 4, 5]


def test_tables_of_two_sessions_keep_apart(spark):
    ours = T.replace_table(spark.range(4), "shared_name")
    T.replace_table(spark.newSession().range(9), "shared_name")
    assert ours.count() == 4


@pytest.mark.parametrize(
    ("source", "target", "fits"),
    [
        ("tinyint", "bigint", True), ("smallint", "int", True), ("int", "double", True), ("float", "double", True),
        ("decimal(10,2)", "decimal(12,2)", True), ("int", "decimal(10,0)", True), ("date", "timestamp", True),
        ("bigint", "int", False), ("bigint", "double", False), ("decimal(10,2)", "decimal(10,1)", False),
        ("int", "decimal(9,0)", False), ("string", "int", False), ("int", "float", False),
    ],
)
def test_appends_fit_only_without_loss(spark, source, target, fits):
    schemas = [spark.createDataFrame([], f"c {kind}").schema for kind in (source, target)]
    assert (T.check_append_schema(*schemas) == []) == fits
