"""Report figures over already aggregated counts.

These operators take count tables (one row per type, commune, hour...), so their
windows without a partition key run over a number of rows bounded by the number of
distinct keys, never over events. Ties are broken by the key in code-point order, so
rankings are total and repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTOGRAM_WIDTH = 23


def ranked(counts: DataFrame, key: str, count_col: str = "count") -> DataFrame:
    """Every row with ``rank``: 1-based position by count descending, then key."""
    w = Window.orderBy(F.desc(count_col), F.asc(key))
    return counts.select(key, count_col, F.row_number().over(w).alias("rank"))


def top_k(counts: DataFrame, key: str, k: int, count_col: str = "count") -> DataFrame:
    """The first ``k`` rows of ``ranked``; planned as a top-k without a full sort."""
    head = counts.orderBy(F.desc(count_col), F.asc(key)).limit(k)
    return ranked(head, key, count_col)


def type_distribution(type_counts: DataFrame) -> DataFrame:
    """Each type's share, truncated (not rounded) to one decimal, plus a ``TOTAL`` row
    fixed at 100.0 even when the truncated shares add up to less."""
    total = type_counts.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total"))
    shares = (type_counts.crossJoin(F.broadcast(total))  # total: one row
              .select("event_type", "count",
                      (F.expr("(count * 1000) div total") / 10.0).alias("percentage")))
    total_row = total.select(F.lit("TOTAL").alias("event_type"), F.col("total").alias("count"),
                             F.lit(100.0).alias("percentage"))
    return shares.unionByName(total_row)


def hourly_histogram(hour_counts: DataFrame, width: int = HISTOGRAM_WIDTH) -> DataFrame:
    """Text bars scaled so the busiest hour gets ``width`` characters."""
    top = hour_counts.agg(F.max("count").alias("top"))
    bar_length = F.expr(f"(count * {int(width)}) div top").cast("int")
    return (hour_counts.crossJoin(F.broadcast(top))  # top: one row
            .select("hour", "count", bar_length.alias("bar_length"))
            .select("hour", F.concat(F.col("hour").cast("string"), F.lit(":00")).alias("label"),
                    "count", "bar_length", F.repeat(F.lit("#"), F.col("bar_length")).alias("bar")))
