"""DuckDB SQL fragments shared by the check queries of the jobs.

They restate the cleaning rules in SQL over views named like the tables
(``shop_events``, ``shop_events_update``, ...), so a job's result can be
checked against an independent engine.
"""

from __future__ import annotations

from lakecart.functions.parse import EVENT_TIME_PATTERN, NUMBER_PATTERN

# Columns after key removal, in table order, for the silver tie rule.
_TIE_ORDER = (
    "event_type ASC NULLS FIRST, product_id ASC NULLS FIRST, category_id ASC NULLS FIRST, "
    "category_code ASC NULLS FIRST, brand ASC NULLS FIRST, price ASC NULLS FIRST, "
    "user_id ASC NULLS FIRST, source_file ASC NULLS FIRST"
)

_DATA_COLUMNS = (
    "event_time, event_type, product_id, category_id, category_code, brand, price, "
    "user_id, user_session, source_file"
)


def typed_events_sql(relation: str) -> str:
    """Events of ``relation`` with time and price parsed, no row dropped."""
    return f"""
SELECT
  CASE WHEN regexp_matches(event_time, '{EVENT_TIME_PATTERN}')
       THEN try_strptime(substr(event_time, 1, 10) || ' ' || substr(event_time, 12, 8),
                         '%Y-%m-%d %H:%M:%S') END AS event_time,
  event_type, product_id, category_id, category_code, brand,
  CASE WHEN regexp_matches(price, '{NUMBER_PATTERN}')
       THEN TRY_CAST(trim(price, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END AS price,
  user_id, user_session, source_file
FROM {relation}"""


def strict_rules_sql(typed: str) -> str:
    """Strict silver rows from a typed-events subquery."""
    return f"""
SELECT {_DATA_COLUMNS},
       CAST(event_time AS DATE) AS event_date,
       CASE WHEN price < 10 THEN 'budget' WHEN price < 50 THEN 'mid' ELSE 'premium' END AS price_tier
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_session, event_time ORDER BY {_TIE_ORDER}) AS rn
  FROM ({typed}) t
  WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND user_id IS NOT NULL
    AND isfinite(price) AND price > 0 AND price < 10000
) r
WHERE rn = 1"""


def performance_sql(silver: str, keys: str) -> str:
    """Per-key distinct viewers and buyers, purchase revenue and conversion."""
    views = "count(DISTINCT CASE WHEN event_type = 'view' THEN user_id END)"
    buys = "count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END)"
    return f"""
SELECT {keys},
       CAST({views} AS BIGINT) AS views,
       CAST({buys} AS BIGINT) AS purchases,
       sum(CASE WHEN event_type = 'purchase' THEN price END) AS revenue,
       CAST({buys} AS DOUBLE) / NULLIF({views}, 0) * 100 AS conversion_rate
FROM ({silver}) s
GROUP BY {keys}"""


def round2_sql(expr: str) -> str:
    """Half-up rounding to cents, on the decimal text of a double, as Spark rounds."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)"


STRICT_SILVER_SQL = strict_rules_sql(typed_events_sql("shop_events"))
GOLD_PERFORMANCE_SQL = performance_sql(STRICT_SILVER_SQL, "product_id")
GOLD_DAILY_SQL = performance_sql(STRICT_SILVER_SQL, "event_date, category_code, product_id")
