"""The layered jobs: raw file to bronze, silver and gold tables.

Two recipes exist, as the shop runs two versions of the job:

* strict: bronze appends with ``ingestion_timestamp``; silver is strict
  silver, partitioned by ``event_date``; gold is product performance.
* lenient: bronze is replaced with ``ingestion_ts``; silver is lenient
  silver; gold is product revenue over all event types.

``run_layers`` runs one layer or all three in order; a single layer reads the
table the previous layer wrote and fails if that table is missing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.operators.cleaning import silver_lenient, silver_strict
from lakecart.operators.performance import product_performance, product_revenue
from lakecart.plans.sql_parts import GOLD_DAILY_SQL, GOLD_PERFORMANCE_SQL, STRICT_SILVER_SQL
from lakecart.session import use_utc
from lakecart.sources.files import read_event_file, read_shop_table, schema_rows
from lakecart.sources.tables import append_table, replace_table, table_exists

LAYERS = ("bronze", "silver", "gold")

STRICT_SILVER_COLUMNS = [
    "event_time", "event_type", "product_id", "category_id", "category_code", "brand",
    "price", "user_id", "user_session", "source_file", "event_date", "price_tier",
]
DAILY_GOLD_COLUMNS = [
    "event_date", "category_code", "product_id", "views", "purchases", "revenue", "conversion_rate",
]


@dataclass(frozen=True)
class Recipe:
    """Table names and load-stamp column of one version of the layered job."""

    bronze: str
    silver: str
    gold: str
    stamp_column: str
    strict: bool


STRICT = Recipe(
    bronze="bronze.ecommerce_events",
    silver="silver.ecommerce_events",
    gold="gold.product_performance",
    stamp_column="ingestion_timestamp",
    strict=True,
)
LENIENT = Recipe(
    bronze="bronze.events",
    silver="silver.events",
    gold="gold.product_revenue",
    stamp_column="ingestion_ts",
    strict=False,
)
DAILY_GOLD_TABLE = "gold.daily_product_performance"


class MissingLayerInput(RuntimeError):
    """A layer's input table does not exist."""


def stamp(raw: DataFrame, column: str, at: datetime | None = None) -> DataFrame:
    """Add a load-time column, one value for the whole run.

    ``current_timestamp()`` is evaluated once per query, so every row of a run
    gets the same stamp; pass ``at`` to fix it.
    """
    value = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return raw.withColumn(column, value)


def bronze_append(spark: SparkSession, source_path: str, table: str = STRICT.bronze,
                  stamp_column: str = STRICT.stamp_column, at: datetime | None = None) -> DataFrame:
    """Append the raw file, read with its declared schema, to bronze with a load stamp."""
    return append_table(stamp(read_event_file(spark, source_path), stamp_column, at), table)


def bronze_refresh(spark: SparkSession, source_path: str, table: str = LENIENT.bronze,
                   stamp_column: str = LENIENT.stamp_column, at: datetime | None = None) -> DataFrame:
    """Replace bronze by the raw file, read with its declared schema, plus a load stamp."""
    return replace_table(stamp(read_event_file(spark, source_path), stamp_column, at), table)


def _require(spark: SparkSession, table: str, layer: str) -> DataFrame:
    if not table_exists(spark, table):
        raise MissingLayerInput(f"layer {layer} needs table {table}, which does not exist")
    return spark.table(table)


def run_layers(
    spark: SparkSession,
    source_path: str,
    recipe: Recipe = STRICT,
    layers: str | Sequence[str] = LAYERS,
    at: datetime | None = None,
) -> DataFrame:
    """Run the named layers in order and return the last table written."""
    use_utc(spark)
    wanted = [layers] if isinstance(layers, str) else list(layers)
    unknown = [x for x in wanted if x not in LAYERS]
    if unknown:
        raise ValueError(f"unknown layers {unknown}; choose from {LAYERS}")
    result = None
    for layer in LAYERS:
        if layer not in wanted:
            continue
        if layer == "bronze":
            if recipe.strict:
                result = bronze_append(spark, source_path, recipe.bronze, recipe.stamp_column, at)
            else:
                result = bronze_refresh(spark, source_path, recipe.bronze, recipe.stamp_column, at)
        elif layer == "silver":
            bronze = _require(spark, recipe.bronze, layer)
            if recipe.strict:
                result = replace_table(silver_strict(bronze, few_repeats=True), recipe.silver, ["event_date"])
            else:
                result = replace_table(silver_lenient(bronze), recipe.silver)
        else:
            silver = _require(spark, recipe.silver, layer)
            gold = product_performance(silver) if recipe.strict else product_revenue(silver)
            result = replace_table(gold, recipe.gold)
    return result


def _drop(spark: SparkSession, *tables: str) -> None:
    for t in tables:
        spark.sql(f"DROP TABLE IF EXISTS {t}")


def _events_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/shop_events.parquet"


def bronze_append_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One strict bronze run into an absent table."""
    _drop(spark, STRICT.bronze)
    return bronze_append(spark, _events_path(data_dir))


def bronze_refresh_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One lenient bronze run, replacing the table."""
    return bronze_refresh(spark, _events_path(data_dir))


def schema_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict bronze table's columns, types and nullability."""
    bronze = bronze_append_ingest_job(spark, data_dir)
    return schema_rows(spark, bronze)


def silver_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the strict silver table from the base-month file."""
    use_utc(spark)
    raw = read_shop_table(spark, data_dir, "shop_events")
    table = replace_table(silver_strict(raw), STRICT.silver, ["event_date"])
    return table.select(*STRICT_SILVER_COLUMNS)


SILVER_STRICT_SQL = STRICT_SILVER_SQL


def silver_lenient_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the lenient silver table from the base-month file."""
    raw = read_shop_table(spark, data_dir, "shop_events")
    return replace_table(silver_lenient(raw), LENIENT.silver)


# Lenient silver: positive finite prices, one row per raw (session, time) text.
SILVER_LENIENT_SQL = r"""
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
       user_session, source_file,
       CASE WHEN category_code IS NULL THEN 'Other'
            ELSE regexp_extract(category_code, '([^.]*)$', 1) END AS product_name
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_session, event_time ORDER BY
           event_type ASC NULLS FIRST, product_id ASC NULLS FIRST, category_id ASC NULLS FIRST,
           category_code ASC NULLS FIRST, brand ASC NULLS FIRST, price ASC NULLS FIRST,
           user_id ASC NULLS FIRST, source_file ASC NULLS FIRST) AS rn
  FROM (
    SELECT event_time, event_type, product_id, category_id, category_code, brand,
           CASE WHEN regexp_matches(price, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
                THEN TRY_CAST(trim(price, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE)
           END AS price,
           user_id, user_session, source_file
    FROM shop_events) t
  WHERE isfinite(price) AND price > 0) r
WHERE rn = 1"""


def gold_product_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the strict gold table: product performance of strict silver."""
    use_utc(spark)
    raw = read_shop_table(spark, data_dir, "shop_events")
    return replace_table(product_performance(silver_strict(raw)), STRICT.gold)


GOLD_PRODUCT_PERFORMANCE_SQL = GOLD_PERFORMANCE_SQL


def gold_product_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the lenient gold table: summed prices per product and name."""
    raw = read_shop_table(spark, data_dir, "shop_events")
    return replace_table(product_revenue(silver_lenient(raw)), LENIENT.gold)


# Summed prices of lenient silver per (product_id, product_name).
GOLD_PRODUCT_REVENUE_SQL = f"""
SELECT product_id, product_name, sum(price) AS total_revenue
FROM ({SILVER_LENIENT_SQL}) s GROUP BY product_id, product_name"""


def gold_daily_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily gold table, partitioned by event_date."""
    use_utc(spark)
    raw = read_shop_table(spark, data_dir, "shop_events")
    daily = product_performance(silver_strict(raw), keys=("event_date", "category_code", "product_id"))
    return replace_table(daily, DAILY_GOLD_TABLE, ["event_date"]).select(*DAILY_GOLD_COLUMNS)


GOLD_DAILY_PERFORMANCE_SQL = GOLD_DAILY_SQL


def layered_run_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All strict layers once on an empty catalog; returns the gold table."""
    _drop(spark, STRICT.bronze, STRICT.silver, STRICT.gold)
    return run_layers(spark, _events_path(data_dir), STRICT)


def layered_run_lenient_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lenient layers once; returns the gold table."""
    return run_layers(spark, _events_path(data_dir), LENIENT)


def zorder_cluster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write strict silver, then recluster it on (event_type, user_id)."""
    from lakecart.operators.layout import zorder_table

    silver_strict_job(spark, data_dir)
    return zorder_table(spark, STRICT.silver, ("event_type", "user_id"), min_files=8).select(
        *STRICT_SILVER_COLUMNS
    )
