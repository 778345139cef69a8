"""DuckDB statements of what the streaming jobs hold after every file has landed."""

from __future__ import annotations

from lakecart.plans.sql_parts import performance_sql, strict_rules_sql, typed_events_sql

_TIE = (
    "event_type ASC NULLS FIRST, product_id ASC NULLS FIRST, category_id ASC NULLS FIRST, "
    "category_code ASC NULLS FIRST, brand ASC NULLS FIRST, price ASC NULLS FIRST, "
    "user_id ASC NULLS FIRST, source_file ASC NULLS FIRST"
)
_COLS = (
    "event_time, event_type, product_id, category_id, category_code, brand, price, "
    "user_id, user_session, source_file"
)

_UPDATE_ROWS = f"""
SELECT t.*, b.batch_no FROM ({typed_events_sql("shop_events_update")}) t
LEFT JOIN load_batches b ON b.file_name = t.source_file
WHERE t.event_time IS NOT NULL AND t.event_type IS NOT NULL AND t.user_id IS NOT NULL
  AND isfinite(t.price) AND t.price > 0 AND t.price < 10000"""

# Per product, over the first cleaned row of every session-time key across the update files.
STREAM_PRODUCT_PERFORMANCE_SQL = performance_sql(
    f"""SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY user_session, event_time
                                   ORDER BY batch_no ASC NULLS LAST, {_TIE}) AS rn
      FROM ({_UPDATE_ROWS}) u) r WHERE rn = 1""",
    "product_id",
)

# Strict silver after every update file was upserted in landing order.
STREAM_SILVER_UPSERT_SQL = f"""
WITH base AS (SELECT {_COLS}, 0 AS batch_no FROM ({strict_rules_sql(typed_events_sql("shop_events"))}) s),
upd AS (SELECT {_COLS}, batch_no FROM ({_UPDATE_ROWS}) u),
allrows AS (SELECT * FROM base UNION ALL SELECT * FROM upd),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY CASE WHEN user_session IS NULL THEN 'file:' || source_file
                      ELSE 'session:' || user_session END, event_time
    ORDER BY batch_no DESC NULLS LAST, {_TIE}) AS rn
  FROM allrows)
SELECT {_COLS}, CAST(event_time AS DATE) AS event_date,
       CASE WHEN price < 10 THEN 'budget' WHEN price < 50 THEN 'mid' ELSE 'premium' END AS price_tier
FROM ranked WHERE rn = 1"""
