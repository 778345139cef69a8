"""Parsing of the raw event file's text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event time forms: 'yyyy-MM-dd HH:mm:ss', the same with ' UTC', and
# 'yyyy-MM-ddTHH:mm:ssZ'. All are UTC.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}( UTC)?|T\d{2}:\d{2}:\d{2}Z)\z"

# A decimal number with an optional sign and exponent, white space around it
# allowed. Words, thousands separators, 'NaN' and 'Infinity' do not match.
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: str | Column) -> Column:
    """Text to a UTC timestamp; NULL for other forms and impossible dates.

    The text is rewritten to the explicit-zone form 'yyyy-MM-ddTHH:mm:ssZ'
    before the cast, so the result does not depend on the session zone.
    """
    s = _col(c)
    zoned = F.concat(F.substring(s, 1, 10), F.lit("T"), F.substring(s, 12, 8), F.lit("Z"))
    return F.when(s.rlike(EVENT_TIME_PATTERN), zoned.try_cast("timestamp"))


def parse_number(c: str | Column) -> Column:
    """Text to a double; NULL unless the text is a plain decimal number."""
    s = _col(c)
    return F.when(s.rlike(NUMBER_PATTERN), F.trim(s).try_cast("double"))


def is_finite(c: str | Column) -> Column:
    """True for a number that is neither NaN nor infinite; NULL for NULL."""
    x = _col(c)
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
