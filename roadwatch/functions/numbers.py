"""Lenient number parsing of coordinate texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest leading decimal number after leading spaces: sign, digits, point, exponent.
LEADING_NUMBER = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"


def leading_number(text: Column, default: float = 0.0) -> Column:
    """The leading decimal number of a text as a double; ``default`` when there is none.

    ``-33.4abc`` gives -33.4; ``NaN``, ``''`` and null give the default.
    """
    num = F.regexp_extract(F.coalesce(text, F.lit("")), LEADING_NUMBER, 1)
    return F.coalesce(F.nullif(num, F.lit("")).try_cast("double"), F.lit(default))
