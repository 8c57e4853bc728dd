"""Jobs over seed and export CSV text (``seed_lines``): glued-record repair, junk
lines, per-line parsing, multi-line seed records and their conversion to alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import normalize, textrepair
from roadwatch.session import use_utc
from roadwatch.sources import seedcsv
from roadwatch.tables import read_table

# Ingest time stamped on every imported seed record.
SEED_INGEST_TIME = dt.datetime(2025, 9, 2, 0, 0, 0)
ALERT_COLUMNS = ["id", "type", "subtype", "city", "country", "street", "reportDescription", "x", "y",
                 "reportBy", "pubMillis"]


def seed_ingest_ts() -> Column:
    return F.lit(SEED_INGEST_TIME.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def seed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "seed_lines")


def split_glued_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed and export lines cut where appended records ran together."""
    return textrepair.split_glued(seed_lines(spark, tables_dir))


def drop_junk_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of split lines without headers, empty lines or undefined markers."""
    return textrepair.drop_junk(split_glued_lines(spark, tables_dir))


def read_flat_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-empty line parsed on its own as a flat event."""
    return textrepair.read_flat_lines(seed_lines(spark, tables_dir))


def repair_export_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines repaired (split, junk dropped) and parsed as flat events."""
    return textrepair.repair_export_text(seed_lines(spark, tables_dir))


def read_seed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed files parsed as CSV records that may span lines, headers dropped."""
    return seedcsv.read_seed_records(seed_lines(spark, tables_dir))


def seed_records_to_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed records as feed-shaped alerts with generated ids and parsed times."""
    alerts = normalize.seed_records_to_alerts(read_seed_records(spark, tables_dir), seed_ingest_ts(),
                                              keep=("file_name", "line_no"))
    return alerts.select("file_name", "line_no", *ALERT_COLUMNS)


# Reference SQL (DuckDB dialect) over a view ``seed_lines``. A control character that
# never occurs in the text marks the cut points.

SPLIT_GLUED_LINES_SQL = """
SELECT line_id, CAST(piece - 1 AS INTEGER) AS piece, parts[piece] AS value FROM (
  SELECT line_id, parts, generate_subscripts(parts, 1) AS piece FROM (
    SELECT line_id, string_split(replace(line, 'Zalert-', 'Z' || chr(1) || 'alert-'), chr(1)) AS parts
    FROM seed_lines) s) p"""

DROP_JUNK_LINES_SQL = f"""
SELECT * FROM ({SPLIT_GLUED_LINES_SQL}) s
WHERE NOT starts_with(value, 'ID,TYPE') AND value <> '' AND NOT contains(value, 'undefined')"""
