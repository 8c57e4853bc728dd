"""Counts over the clean events.

Every count is a hash aggregation, so Spark combines rows on each map task before the
shuffle: a type or hour that owns most of the events costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions import is_filled, iso_utc_millis, parse_iso_instant

NONE_SUBTYPE = "NONE"


def type_subtype_label() -> Column:
    """``type-subtype``, with ``NONE`` standing for a null subtype."""
    return F.concat(F.col("type"), F.lit("-"), F.coalesce(F.col("subtype"), F.lit(NONE_SUBTYPE)))


def count_by_type(clean: DataFrame) -> DataFrame:
    return clean.groupBy(F.col("type").alias("event_type")).agg(F.count(F.lit(1)).alias("count"))


def count_by_commune(clean: DataFrame) -> DataFrame:
    """Per commune that is filled (not null, ``''`` or ``undefined``)."""
    return (clean.filter(is_filled("commune"))
            .groupBy("commune").agg(F.count(F.lit(1)).alias("count")))


def count_by_city(clean: DataFrame) -> DataFrame:
    return (clean.filter(is_filled("city"))
            .groupBy("city").agg(F.count(F.lit(1)).alias("count")))


def count_by_type_subtype(clean: DataFrame) -> DataFrame:
    return (clean.groupBy(type_subtype_label().alias("type_subtype"))
            .agg(F.count(F.lit(1)).alias("count")))


def count_by_hour(hour_rows: DataFrame) -> DataFrame:
    """Per hour of day, over rows that already passed the 0..23 hour filter."""
    return (hour_rows.groupBy(F.col("hour_int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("count")))


def count_rows(df: DataFrame) -> DataFrame:
    """Exactly one row, ``count``; 0 on empty input."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def count_distinct_communes(commune_counts: DataFrame) -> DataFrame:
    """Number of rows of ``count_by_commune``; each row is one distinct commune."""
    return commune_counts.agg(F.count(F.lit(1)).alias("count"))


def count_by_type_hour(hour_rows: DataFrame) -> DataFrame:
    return (hour_rows.groupBy("type", F.col("hour_int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("count")))


def count_by_commune_hour(hour_rows: DataFrame) -> DataFrame:
    return (hour_rows.filter(is_filled("commune"))
            .groupBy("commune", F.col("hour_int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("count")))


# Names of the six counted result tables, in report order.
RESULT_TABLES = [
    "event_counts", "comuna_analysis", "city_analysis",
    "type_subtype_analysis", "hourly_analysis", "valid_hour_count",
]


def result_keys() -> Column:
    """The group that a clean event with its hour belongs to in each counted result table, as
    ``array<struct<t, k>>``; ``k`` is null where its commune, city or hour is not countable.

    ``hourly_analysis`` keys are hours as unpadded decimal text; ``valid_hour_count`` has the
    one key ``ALL``."""
    valid_hour = F.col("hour_int").between(0, 23)
    def key(table: str, k):
        return F.struct(F.lit(table).alias("t"), k.alias("k"))

    return F.array(
        key("event_counts", F.col("type")),
        key("comuna_analysis", F.when(is_filled("commune"), F.col("commune"))),
        key("city_analysis", F.when(is_filled("city"), F.col("city"))),
        key("type_subtype_analysis", type_subtype_label()),
        key("hourly_analysis", F.when(valid_hour, F.col("hour_int").cast("string"))),
        key("valid_hour_count", F.when(valid_hour, F.lit("ALL"))),
    )


def no_valid_hours(spark: SparkSession) -> DataFrame:
    """A row of zero for ``valid_hour_count``, which is there even without events."""
    return spark.range(1).select(F.lit("valid_hour_count").alias("result_table"),
                                 F.lit("ALL").alias("group_key"), F.lit(0).cast("long").alias("count"))


def result_counts(clean_with_hour: DataFrame) -> DataFrame:
    """All six counted result tables in one pass, as ``result_table, group_key, count``.

    Each clean event contributes one key per table or none; a single aggregation then counts
    every table at once, so the clean events are read and shuffled once rather than six times.
    """
    counted = (clean_with_hour.select(F.explode(result_keys()).alias("g"))
               .filter(F.col("g.k").isNotNull())
               .groupBy(F.col("g.t").alias("result_table"), F.col("g.k").alias("group_key"))
               .agg(F.count(F.lit(1)).alias("count")))
    return (counted.unionByName(no_valid_hours(clean_with_hour.sparkSession))
            .groupBy("result_table", "group_key").agg(F.sum("count").cast("long").alias("count")))


# A date and hour in a timestamp text; group 1 is the date.
DATE_IN_TEXT = r"(\d{4}-\d{2}-\d{2})T\d{2}:"


def count_by_day_type(clean_with_hour: DataFrame) -> DataFrame:
    """Clean events per UTC day (the date written in the timestamp text) and type, for
    events whose text carries a real date and a valid hour of day."""
    day = F.regexp_extract(F.col("clean_timestamp"), DATE_IN_TEXT, 1)
    return (clean_with_hour.filter(F.col("hour_int").between(0, 23) & day.try_cast("date").isNotNull())
            .groupBy(day.alias("day"), "type").agg(F.count(F.lit(1)).alias("count")))


def reporter_activity(clean_with_hour: DataFrame, anonymous: str = "guest") -> DataFrame:
    """Per named reporter: clean events reported, distinct filled communes, and the
    first and last report as ISO UTC text, among reports whose text is a real time."""
    timed = parse_iso_instant(F.col("clean_timestamp"))
    return (clean_with_hour.filter(F.col("user").isNotNull() & (F.col("user") != anonymous))
            .groupBy("user")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.count_distinct(F.when(is_filled("commune"), F.col("commune"))).alias("communes"),
                 iso_utc_millis(F.min(timed)).alias("first_report"), iso_utc_millis(F.max(timed)).alias("last_report")))
