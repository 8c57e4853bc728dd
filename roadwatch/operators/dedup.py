"""Keeping one row per key.

``first_per_key`` keeps, per key, the row that sorts first. It is planned as a
``row_number() = 1`` window, which Spark executes with a partial group limit on
each map task before the shuffle and a final one after it. A hot key - one alert
polled thousands of times - therefore reaches the shuffle as at most one row per
map task, not as all of its copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One whole row per distinct ``keys``: the first by ``order`` (ascending)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__first_rank"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def dedup_flat_events(valid: DataFrame, order: Sequence[Column | str] = ("ingest_seq",)) -> DataFrame:
    """The clean events: per id, the valid row that arrived first.

    ``no-id`` is an ordinary id, so rows without an alert id collapse into one.
    """
    return first_per_key(valid, ["id"], list(order))
