"""Jobs over the exported flat events (``flat_alerts``): validation, the clean events,
hours of day, counts and report figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import counts, dedup, hours, reports, validate
from roadwatch.schemas import FLAT_COLUMNS
from roadwatch.session import join, run_dir, use_utc
from roadwatch.tables import read_table

TOP_K = 15
SAMPLE_ROWS = 5


def flat_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "flat_alerts").select("ingest_seq", *FLAT_COLUMNS)


def valid_flat_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid flat events, with empty texts turned into nulls."""
    return validate.valid_flat_events(flat_alerts(spark, tables_dir))


def rejected_flat_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows with the first rule each breaks, written to a quarantine dataset
    (the whole rejected row plus its reason) and returned as ``ingest_seq, reason``."""
    flat = flat_alerts(spark, tables_dir)
    quarantine = flat.select("*", validate.rejection_reason().alias("reason")).filter(F.col("reason").isNotNull())
    path = join(run_dir(spark, "quarantine"), "rejected_flat_events")
    quarantine.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("ingest_seq", "reason")


def typed_flat_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat events whose type is usable for counting (not missing, empty or a header)."""
    return validate.typed_flat_events(flat_alerts(spark, tables_dir)).select("ingest_seq")


def dedup_flat_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean events: first valid row per id."""
    return dedup.dedup_flat_events(valid_flat_events(spark, tables_dir))


def _with_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hours.with_hour(dedup_flat_events(spark, tables_dir))


def events_with_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean events with their cleaned timestamp text and textual hour of day."""
    return _with_hour(spark, tables_dir).select("id", "clean_timestamp", "hour_str", "hour_int")


def timestamp_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, date, time and hour parts of each clean event's timestamp text, by position."""
    return (hours.timestamp_parts(dedup_flat_events(spark, tables_dir))
            .select("id", "timestamp", "timestamp_length", "date_part", "time_part",
                    F.col("hour_part").alias("hour_str")))


def valid_hour_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean events whose textual hour of day lies in 0..23."""
    return hours.valid_hours(events_with_hour(spark, tables_dir))


def count_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean events per type."""
    return counts.count_by_type(dedup_flat_events(spark, tables_dir))


def count_by_commune(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean events per filled commune."""
    return counts.count_by_commune(dedup_flat_events(spark, tables_dir))


def count_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean events per filled city."""
    return counts.count_by_city(dedup_flat_events(spark, tables_dir))


def count_by_type_subtype(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean events per type-subtype label (NONE for no subtype)."""
    return counts.count_by_type_subtype(dedup_flat_events(spark, tables_dir))


def count_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean events per UTC hour of day, from the timestamp text."""
    return counts.count_by_hour(hours.valid_hours(_with_hour(spark, tables_dir)))


def count_valid_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of clean events with a valid hour of day (one row)."""
    return counts.count_rows(hours.valid_hours(_with_hour(spark, tables_dir)))


def count_distinct_communes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct filled communes among the clean events (one row)."""
    return counts.count_distinct_communes(count_by_commune(spark, tables_dir))


def commune_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean events per commune and UTC hour of day."""
    return counts.count_by_commune_hour(hours.valid_hours(_with_hour(spark, tables_dir)))


def type_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean events per type and UTC hour of day."""
    return counts.count_by_type_hour(hours.valid_hours(_with_hour(spark, tables_dir)))


def type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each type's share of the clean events, truncated to one decimal, plus a TOTAL row."""
    return reports.type_distribution(count_by_type(spark, tables_dir))


def hourly_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-of-day counts drawn as text bars 23 characters wide at most."""
    return reports.hourly_histogram(count_by_hour(spark, tables_dir))


def top_communes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 communes with the most clean events, ranked."""
    return reports.top_k(count_by_commune(spark, tables_dir), "commune", TOP_K)


def top_type_subtypes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 type-subtype labels with the most clean events, ranked."""
    return reports.top_k(count_by_type_subtype(spark, tables_dir), "type_subtype", TOP_K)


def ranked_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every type's count with its rank."""
    return reports.ranked(count_by_type(spark, tables_dir), "event_type")


def ranked_commune_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every commune's count with its rank."""
    return reports.ranked(count_by_commune(spark, tables_dir), "commune")


def daily_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean events per UTC day and type: the daily trend of each alert type."""
    return counts.count_by_day_type(_with_hour(spark, tables_dir))


def reporter_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per named reporter: reports, communes reported in, first and last report time."""
    return counts.reporter_activity(_with_hour(spark, tables_dir))


def hour_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five clean events with the smallest ids, with their extracted hours."""
    return (_with_hour(spark, tables_dir).orderBy("id").limit(SAMPLE_ROWS)
            .select("clean_timestamp", "hour_str", "hour_int"))


# Reference SQL (DuckDB dialect) stating what the jobs above return, over a view
# ``flat_alerts``. Tests run it beside the Spark jobs and compare the results.

_REQUIRED = ["id", "type", "commune", "country", "timestamp"]
_OPTIONAL = [c for c in FLAT_COLUMNS if c not in _REQUIRED]
_VALID_WHERE = " AND ".join(
    [f"{c} IS NOT NULL AND {c} <> '' AND {c} <> 'undefined'" for c in _REQUIRED]
    + [f"({c} IS NULL OR {c} <> 'undefined')" for c in _OPTIONAL]
    + ["id <> 'ID'", "type <> 'TYPE'"])
_BLANKED = ", ".join(f"nullif({c}, '') AS {c}" for c in FLAT_COLUMNS)

VALID_FLAT_EVENTS_SQL = f"SELECT ingest_seq, {_BLANKED} FROM flat_alerts WHERE {_VALID_WHERE}"

CLEAN_EVENTS_SQL = f"""
SELECT * FROM ({VALID_FLAT_EVENTS_SQL}) v
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_seq) = 1"""

EVENTS_WITH_HOUR_SQL = f"""
SELECT id, replace(timestamp, '"', '') AS clean_timestamp,
       nullif(regexp_extract(replace(timestamp, '"', ''), '\\d{{4}}-\\d{{2}}-\\d{{2}}T(\\d{{2}}):', 1), '') AS hour_str,
       coalesce(try_cast(nullif(regexp_extract(replace(timestamp, '"', ''),
                '\\d{{4}}-\\d{{2}}-\\d{{2}}T(\\d{{2}}):', 1), '') AS INTEGER), -1) AS hour_int
FROM ({CLEAN_EVENTS_SQL}) c"""

VALID_HOUR_EVENTS_SQL = f"SELECT * FROM ({EVENTS_WITH_HOUR_SQL}) h WHERE hour_int BETWEEN 0 AND 23"

_HOURLY_JOINED = f"""SELECT c.*, h.hour_int FROM ({CLEAN_EVENTS_SQL}) c
JOIN ({VALID_HOUR_EVENTS_SQL}) h USING (id)"""

_FILLED = "{0} IS NOT NULL AND {0} <> '' AND {0} <> 'undefined'"

REJECTED_FLAT_EVENTS_SQL = "SELECT ingest_seq, CASE WHEN id = 'ID' OR type = 'TYPE' THEN 'header' " + " ".join(
    (f"WHEN {c} IS NULL OR {c} = '' THEN '{c}:missing' WHEN {c} = 'undefined' THEN '{c}:undefined'"
     if c in _REQUIRED else f"WHEN {c} = 'undefined' THEN '{c}:undefined'")
    for c in FLAT_COLUMNS) + f" END AS reason FROM flat_alerts WHERE NOT coalesce({_VALID_WHERE}, false)"

TYPED_FLAT_EVENTS_SQL = "SELECT ingest_seq FROM flat_alerts WHERE type IS NOT NULL AND type <> '' AND type <> 'TYPE'"

TIMESTAMP_PARTS_SQL = f"""
SELECT id, timestamp, CAST(length(timestamp) AS INTEGER) AS timestamp_length,
       substring(timestamp, 1, 10) AS date_part, substring(timestamp, 12, 8) AS time_part,
       substring(timestamp, 12, 2) AS hour_str
FROM ({CLEAN_EVENTS_SQL}) c"""

COUNT_BY_TYPE_SQL = f"SELECT type AS event_type, count(*) AS count FROM ({CLEAN_EVENTS_SQL}) c GROUP BY type"

COUNT_BY_COMMUNE_SQL = f"""SELECT commune, count(*) AS count FROM ({CLEAN_EVENTS_SQL}) c
WHERE {_FILLED.format('commune')} GROUP BY commune"""

COUNT_BY_CITY_SQL = f"""SELECT city, count(*) AS count FROM ({CLEAN_EVENTS_SQL}) c
WHERE {_FILLED.format('city')} GROUP BY city"""

COUNT_BY_TYPE_SUBTYPE_SQL = f"""SELECT type || '-' || coalesce(subtype, 'NONE') AS type_subtype, count(*) AS count
FROM ({CLEAN_EVENTS_SQL}) c GROUP BY 1"""

COUNT_BY_HOUR_SQL = f"SELECT hour_int AS hour, count(*) AS count FROM ({VALID_HOUR_EVENTS_SQL}) h GROUP BY 1"

COUNT_VALID_HOURS_SQL = f"SELECT count(*) AS count FROM ({VALID_HOUR_EVENTS_SQL}) h"

COUNT_DISTINCT_COMMUNES_SQL = f"SELECT count(*) AS count FROM ({COUNT_BY_COMMUNE_SQL}) c"

COMMUNE_HOUR_COUNTS_SQL = f"""SELECT commune, hour_int AS hour, count(*) AS count FROM ({_HOURLY_JOINED}) j
WHERE {_FILLED.format('commune')} GROUP BY 1, 2"""

TYPE_HOUR_COUNTS_SQL = f"SELECT type, hour_int AS hour, count(*) AS count FROM ({_HOURLY_JOINED}) j GROUP BY 1, 2"

TYPE_DISTRIBUTION_SQL = f"""
WITH t AS ({COUNT_BY_TYPE_SQL}), s AS (SELECT CAST(coalesce(sum(count), 0) AS BIGINT) AS total FROM t)
SELECT event_type, count, CAST((count * 1000) // total AS DOUBLE) / 10 AS percentage FROM t, s
UNION ALL SELECT 'TOTAL', total, 100.0 FROM s"""

HOURLY_HISTOGRAM_SQL = f"""
WITH h AS ({COUNT_BY_HOUR_SQL}), m AS (SELECT max(count) AS top FROM h)
SELECT hour, CAST(hour AS VARCHAR) || ':00' AS label, count,
       CAST((count * 23) // top AS INTEGER) AS bar_length, repeat('#', CAST((count * 23) // top AS INTEGER)) AS bar
FROM h, m"""

TOP_COMMUNES_SQL = f"""SELECT commune, count, CAST(row_number() OVER (ORDER BY count DESC, commune) AS INTEGER) AS rank
FROM ({COUNT_BY_COMMUNE_SQL}) c QUALIFY rank <= 15"""

TOP_TYPE_SUBTYPES_SQL = f"""SELECT type_subtype, count,
       CAST(row_number() OVER (ORDER BY count DESC, type_subtype) AS INTEGER) AS rank
FROM ({COUNT_BY_TYPE_SUBTYPE_SQL}) c QUALIFY rank <= 15"""

RANKED_TYPE_COUNTS_SQL = f"""SELECT event_type, count,
       CAST(row_number() OVER (ORDER BY count DESC, event_type) AS INTEGER) AS rank FROM ({COUNT_BY_TYPE_SQL}) c"""

RANKED_COMMUNE_COUNTS_SQL = f"""SELECT commune, count,
       CAST(row_number() OVER (ORDER BY count DESC, commune) AS INTEGER) AS rank FROM ({COUNT_BY_COMMUNE_SQL}) c"""

HOUR_SAMPLE_SQL = f"""SELECT clean_timestamp, hour_str, hour_int FROM ({EVENTS_WITH_HOUR_SQL}) h
ORDER BY id LIMIT 5"""

_WITH_HOUR_ROWS = f"""SELECT c.*, h.clean_timestamp, h.hour_int FROM ({CLEAN_EVENTS_SQL}) c
JOIN ({EVENTS_WITH_HOUR_SQL}) h USING (id)"""

DAILY_TYPE_COUNTS_SQL = f"""
SELECT regexp_extract(clean_timestamp, '(\\d{{4}}-\\d{{2}}-\\d{{2}})T\\d{{2}}:', 1) AS day, type, count(*) AS count
FROM ({_WITH_HOUR_ROWS}) j WHERE hour_int BETWEEN 0 AND 23
  AND try_cast(regexp_extract(clean_timestamp, '(\\d{{4}}-\\d{{2}}-\\d{{2}})T\\d{{2}}:', 1) AS DATE) IS NOT NULL
GROUP BY 1, 2"""

_REPORT_TIME = """CASE WHEN regexp_full_match(clean_timestamp,
  '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})?') THEN try_cast(clean_timestamp AS TIMESTAMPTZ) END"""
_REPORT_TEXT = "strftime({} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ')"

REPORTER_ACTIVITY_SQL = f"""
SELECT user, count(*) AS reports,
  count(DISTINCT CASE WHEN {_FILLED.format('commune')} THEN commune END) AS communes,
  {_REPORT_TEXT.format(f"min({_REPORT_TIME})")} AS first_report,
  {_REPORT_TEXT.format(f"max({_REPORT_TIME})")} AS last_report
FROM ({_WITH_HOUR_ROWS}) j WHERE user IS NOT NULL AND user <> 'guest' GROUP BY 1"""
