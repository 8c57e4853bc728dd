"""Text predicates and defaults.

Two kinds of default occur in the data's history. The collector replaced any falsy
value (null, missing or ``''``) by a default; the exporter replaced only null.
``falsy_default`` and ``F.coalesce`` express the two.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The literal text a JavaScript writer leaves for a missing value.
UNDEFINED = "undefined"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """``''`` becomes null; everything else is unchanged."""
    return F.nullif(_col(c), F.lit(""))


def is_missing(c: str | Column) -> Column:
    """Null or the empty text."""
    c = _col(c)
    return c.isNull() | (c == "")


def is_filled(c: str | Column) -> Column:
    """Not null, not ``''`` and not ``undefined`` (exact, case-sensitive)."""
    c = _col(c)
    return c.isNotNull() & (c != "") & (c != UNDEFINED)


def not_undefined(c: str | Column) -> Column:
    """Null, or any text but ``undefined``."""
    c = _col(c)
    return c.isNull() | (c != UNDEFINED)


def falsy_default(c: str | Column, default: str) -> Column:
    """The value, or ``default`` when it is null or ``''``."""
    return F.coalesce(blank_to_null(c), F.lit(default))


def double_text(c: str | Column) -> Column:
    """Shortest decimal text that reads back as the same double, such as ``-70.5731``."""
    return _col(c).cast("string")
