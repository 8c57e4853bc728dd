"""Hour of day and positional parts of timestamp texts.

The hour is read from the text alone: quotes are removed and the two digits after
``T`` in the first ``dddd-dd-ddTdd:`` are taken. No calendar check and no time-zone
conversion happen, so ``2025-13-45T07:00:00Z`` gives 7 and an offset is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import hour_of_text


def with_hour(flat: DataFrame) -> DataFrame:
    """Add ``clean_timestamp``, ``hour_str`` (null when no match) and ``hour_int``
    (-1 when no match)."""
    clean = F.replace(F.col("timestamp"), F.lit('"'), F.lit(""))
    hour_str = hour_of_text(clean)
    return flat.select(
        "*",
        clean.alias("clean_timestamp"),
        hour_str.alias("hour_str"),
        F.coalesce(hour_str.try_cast("int"), F.lit(-1)).alias("hour_int"),
    )


def valid_hours(df: DataFrame) -> DataFrame:
    """Rows whose textual hour lies in 0..23."""
    return df.filter(F.col("hour_int").between(0, 23))


def timestamp_parts(flat: DataFrame) -> DataFrame:
    """Length, date (characters 1-10), time (12-19) and hour (12-13) of the text."""
    ts = F.col("timestamp")
    return flat.select(
        "*",
        F.length(ts).alias("timestamp_length"),
        F.substring(ts, 1, 10).alias("date_part"),
        F.substring(ts, 12, 8).alias("time_part"),
        F.substring(ts, 12, 2).alias("hour_part"),
    )
