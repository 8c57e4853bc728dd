"""Time texts. Every hour of day and every ISO text here is UTC; the jobs set the
session time zone to UTC before using these."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

# Date, T, two-digit hour and a colon anywhere in the text; group 1 is the hour.
HOUR_IN_TEXT = r"\d{4}-\d{2}-\d{2}T(\d{2}):"

# The ISO forms accepted for a seed time: date, T or space, time, optional fraction,
# optional Z or +-HH:MM offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"


def iso_utc_millis(ts: Column) -> Column:
    """``2025-06-02T20:35:36.242Z`` text of a timestamp."""
    return F.date_format(ts, ISO_MILLIS_FORMAT)


def hour_of_text(text: Column) -> Column:
    """The hour digits after ``T`` in the first date-time-like match, or null."""
    return F.nullif(F.regexp_extract(text, HOUR_IN_TEXT, 1), F.lit(""))


def parse_iso_instant(text: Column) -> Column:
    """Timestamp of an ISO date-time text with optional fraction and offset.

    Text without an offset is UTC. Anything else, including impossible dates such as
    month 13 or hour 24, gives null.
    """
    canonical = F.regexp_replace(text, " ", "T")
    return F.when(text.rlike(ISO_INSTANT), canonical.try_cast("timestamp"))
