"""Catalog jobs: schemas, tables created from queries, typed inserts and views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.operators.cleaning import silver_strict
from lakecart.operators.performance import product_performance
from lakecart.plans.layers import STRICT, layered_run_strict_job
from lakecart.plans.sql_parts import GOLD_PERFORMANCE_SQL
from lakecart.schemas import GOLD_PRODUCTS_SCHEMA
from lakecart.session import use_utc
from lakecart.sources.files import read_shop_table
from lakecart.sources.tables import create_schema, replace_table, table_exists

LAYER_SCHEMAS = ("bronze", "silver", "gold")
GOLD_PRODUCTS_TABLE = "gold.products"
TOP_PRODUCTS_VIEW = "gold.top_revenue_products"
COPY_TABLE = "events_copy"


def create_schemas(spark: SparkSession, names: Sequence[str] = LAYER_SCHEMAS) -> None:
    """Create the layer schemas if they do not exist."""
    for name in names:
        create_schema(spark, name)


def list_tables(spark: SparkSession, schema: str) -> DataFrame:
    """Tables and views stored in ``schema``, without session-local views."""
    return spark.sql(f"SHOW TABLES IN `{schema}`").filter(~F.col("isTemporary"))


def create_table_as(spark: SparkSession, name: str, query: str, if_absent: bool = False) -> DataFrame:
    """Create table ``name`` from the SQL ``query``, replacing it if it exists.

    With ``if_absent`` an existing table is left untouched, without error.
    The query runs through the DataFrame writer, which works for Parquet
    tables where ``CREATE OR REPLACE TABLE ... AS`` is not supported.
    """
    if if_absent and table_exists(spark, name):
        return spark.table(name)
    return replace_table(spark.sql(query), name)


def drop_and_create_as(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Drop table ``name`` if it exists, then create it from ``query``."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return replace_table(spark.sql(query), name)


def replace_with_empty(spark: SparkSession, name: str, schema=GOLD_PRODUCTS_SCHEMA) -> DataFrame:
    """Replace table ``name`` by an empty table of the declared schema."""
    return replace_table(spark.createDataFrame([], schema), name)


def insert_by_columns(spark: SparkSession, name: str, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Insert ``rows`` into ``name`` naming the target columns, as SQL does."""
    view = f"_insert_{name.replace('.', '_')}"
    rows.createOrReplaceTempView(view)
    cols = ", ".join(columns)
    spark.sql(f"INSERT INTO {name} ({cols}) SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def create_top_revenue_view(spark: SparkSession, source: str = STRICT.gold,
                            view: str = TOP_PRODUCTS_VIEW, k: int = 100) -> DataFrame:
    """Stored view of the ``k`` products with the highest revenue, read at query time."""
    schema = view.split(".")[0] if "." in view else None
    if schema:
        create_schema(spark, schema)
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS "
        f"SELECT product_id, revenue, conversion_rate FROM {source} "
        f"ORDER BY revenue DESC NULLS LAST, product_id ASC LIMIT {int(k)}"
    )
    return spark.table(view)


def typed_table_insert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace gold.products with an empty typed table, then insert product performance."""
    use_utc(spark)
    gold = product_performance(silver_strict(read_shop_table(spark, data_dir, "shop_events")))
    rows = gold.select(
        F.col("product_id").cast("string").alias("product_name"), "revenue", "conversion_rate"
    )
    replace_with_empty(spark, GOLD_PRODUCTS_TABLE)
    return insert_by_columns(spark, GOLD_PRODUCTS_TABLE, rows, ["product_name", "revenue", "conversion_rate"])


# gold.products after the insert: one row per product, its id as text.
TYPED_TABLE_INSERT_SQL = f"""
SELECT CAST(product_id AS VARCHAR) AS product_name, revenue, conversion_rate
FROM ({GOLD_PERFORMANCE_SQL}) g"""


def top_revenue_products_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the strict gold table, then store and read the top-100 revenue view."""
    use_utc(spark)
    gold = product_performance(silver_strict(read_shop_table(spark, data_dir, "shop_events")))
    replace_table(gold, STRICT.gold)
    return create_top_revenue_view(spark)


# The 100 products with the highest revenue.
TOP_REVENUE_PRODUCTS_VIEW_SQL = f"""
SELECT product_id, revenue, conversion_rate FROM ({GOLD_PERFORMANCE_SQL}) g
ORDER BY revenue DESC NULLS LAST, product_id ASC LIMIT 100"""


def _register_event_views(spark: SparkSession, data_dir: str) -> None:
    read_shop_table(spark, data_dir, "shop_events").createOrReplaceTempView("shop_events")
    read_shop_table(spark, data_dir, "shop_events_update").createOrReplaceTempView("shop_events_update")


def ctas_if_absent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create events_copy from the base month, then try again from the updates: kept."""
    _register_event_views(spark, data_dir)
    spark.sql(f"DROP TABLE IF EXISTS {COPY_TABLE}")
    create_table_as(spark, COPY_TABLE, "SELECT * FROM shop_events", if_absent=True)
    return create_table_as(spark, COPY_TABLE, "SELECT * FROM shop_events_update", if_absent=True)


CTAS_IF_ABSENT_SQL = "SELECT * FROM shop_events"


def drop_recreate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and create events_copy twice; the updates' rows remain."""
    _register_event_views(spark, data_dir)
    drop_and_create_as(spark, COPY_TABLE, "SELECT * FROM shop_events")
    return drop_and_create_as(spark, COPY_TABLE, "SELECT * FROM shop_events_update")


DROP_RECREATE_SQL = "SELECT * FROM shop_events_update"


def csv_to_tables(spark: SparkSession, csv_path: str, table_path: str, table_name: str = "events_table") -> DataFrame:
    """Convert a raw event CSV into Parquet at ``table_path`` and the table ``table_name``.

    The CSV is read with its header and the declared event column types;
    both targets are replaced.
    """
    from lakecart.sources.files import read_event_file

    read_event_file(spark, csv_path, fmt="csv").write.mode("overwrite").parquet(table_path)
    return replace_table(spark.read.parquet(table_path), table_name)


def csv_first_look(spark: SparkSession, csv_path: str) -> DataFrame:
    """Rows and columns of a CSV read without a header (the header line counts as a row)."""
    from lakecart.sources.files import read_csv_positional

    raw = read_csv_positional(spark, csv_path)
    return raw.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "column_count", F.lit(len(raw.columns)).cast("int")
    )


def csv_inferred_types(spark: SparkSession, csv_path: str) -> DataFrame:
    """Column positions, names and inferred type names of a CSV with a header."""
    from lakecart.sources.files import read_csv_inferred, schema_rows

    return schema_rows(spark, read_csv_inferred(spark, csv_path), with_nullable=False)


def list_layer_tables(spark: SparkSession, schemas: Sequence[str] = LAYER_SCHEMAS) -> DataFrame:
    """Stored tables and views of the schemas: (schema_name, table_name, kind)."""
    create_schemas(spark, schemas)
    rows = [
        (schema, table.name, "view" if table.tableType == "VIEW" else "table")
        for schema in schemas
        for table in spark.catalog.listTables(schema)
        if not table.isTemporary
    ]
    return spark.createDataFrame(rows, "schema_name string, table_name string, kind string")


def layer_table_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a strict layered run and the stored product view leave in the layer schemas."""
    layered_run_strict_job(spark, data_dir)
    top_revenue_products_view_job(spark, data_dir)
    return list_layer_tables(spark)
