"""Column-level functions: parsing raw text and deriving values.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` so
that it runs inside whole-stage code generation, with no Python per row.
"""

from lakecart.functions.derive import (
    category_leaf,
    percent,
    price_tier,
    round_half_up,
    weekend_flag,
)
from lakecart.functions.parse import is_finite, parse_event_time, parse_number

__all__ = [
    "category_leaf",
    "is_finite",
    "parse_event_time",
    "parse_number",
    "percent",
    "price_tier",
    "round_half_up",
    "weekend_flag",
]
