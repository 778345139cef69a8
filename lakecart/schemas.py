"""Column names and declared schemas of the shop's tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten columns of a raw event file, in file order.
EVENT_COLUMNS = [
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
    "source_file",
]

# Raw event files keep time and price as text.
RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Typed events: time parsed to a timestamp and price to a double.
TYPED_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Keys the jobs use: events of one session at one time, and of one user at one time.
SESSION_TIME_KEY = ["user_session", "event_time"]
USER_TIME_KEY = ["user_id", "event_time"]

# Load-stamp columns that bronze adds and silver drops.
LOAD_STAMP_COLUMNS = ["ingestion_timestamp", "ingestion_ts"]

# The product list export, all text.
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("price", T.StringType()),
    ]
)

# The declared schema of the gold products table.
GOLD_PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_name", T.StringType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("conversion_rate", T.DoubleType()),
    ]
)

# Event types the analyses test for, in the order reports show them.
EVENT_TYPES = ["view", "cart", "remove_from_cart", "purchase"]

# Columns of a change table, after the data columns.
CHANGE_COLUMNS = ["_version", "_changed_at", "_operation", "_sign"]
