"""Loading alerts into the event store: feed bodies and seed CSV files.

Each call writes one load (``load_id``) and replaces it if it was written before, so a
retried load never duplicates documents. Documents get a ``doc_id`` hashed from the
load and their origin (body and position, or file and line), and keep that origin.
Rejected feed bodies are written beside the store with their reason; they never stop
the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.operators import normalize
from roadwatch.schemas import STORE_DOC
from roadwatch.session import join, path_exists, shared_dir
from roadwatch.sources import feed, seedcsv, store


def _doc_id(load_id: str, *origin: Column) -> Column:
    return F.abs(F.xxhash64(F.lit(load_id), *origin))


def feed_documents(bodies: DataFrame, load_id: str, x_is_longitude: bool = False) -> DataFrame:
    """Store documents for every alert element of every usable body; the ingest time is
    the body's landed time."""
    alerts = feed.parse_feed_alerts(bodies, keep=("body_id", "landed_ts"))
    docs = normalize.normalize_alerts(alerts, F.col("landed_ts"), keep=("body_id", "alert_pos"),
                                      x_is_longitude=x_is_longitude)
    return docs.select(
        _doc_id(load_id, F.col("body_id"), F.col("alert_pos")).alias("doc_id"),
        "ingest_ts", "type", "data",
        F.struct(F.col("body_id"), F.col("alert_pos"), F.lit(None).cast("string").alias("file_name"),
                 F.lit(None).cast("int").alias("line_no")).alias("origin"))


def load_feed_bodies(bodies: DataFrame, store_path: str, rejects_path: str, load_id: str) -> str:
    """Append the bodies' alerts to the store as load ``load_id`` and write the rejected
    bodies (``body_id, file_name, reason``) to ``rejects_path/load_id=<id>``."""
    feed.feed_body_rejects(bodies, keep=("body_id", "file_name")).write.mode("overwrite").parquet(
        join(rejects_path, f"load_id={load_id}"))
    return store.append_load(feed_documents(bodies, load_id), store_path, load_id)


def seed_documents(records: DataFrame, ingest_ts: Column, load_id: str) -> DataFrame:
    """Store documents for seed records (``file_name, line_no`` and the flat fields)."""
    alerts = normalize.seed_records_to_alerts(records, ingest_ts, keep=("file_name", "line_no"))
    docs = normalize.normalize_alerts(alerts, ingest_ts, keep=("file_name", "line_no"))
    return docs.select(
        _doc_id(load_id, F.col("file_name"), F.col("line_no")).alias("doc_id"),
        "ingest_ts", "type", "data",
        F.struct(F.lit(None).cast("long").alias("body_id"), F.lit(None).cast("int").alias("alert_pos"),
                 F.col("file_name"), F.col("line_no")).alias("origin"))


def import_seed_lines(lines: DataFrame, store_path: str, registry_path: str, ingest_ts: Column,
                      load_id: str | None = None) -> str | None:
    """Import the seed files among ``lines`` (``file_name, line_no, line``) that the
    registry does not list yet, as one seed load, then record them in the registry. Unless
    given, the load's id comes from the files' names, so that later files get another load and a
    retry replaces its own.
    Returns the load's directory, or None when every file was imported before."""
    spark = lines.sparkSession
    files = lines.select("file_name").distinct()
    if path_exists(spark, registry_path):
        done = spark.read.parquet(registry_path).select("file_name")
        files = files.join(done, "file_name", "left_anti")
    shared_dir(spark)
    new_files = files.checkpoint()
    if new_files.isEmpty():
        return None
    if load_id is None:
        load_id = "seed-" + new_files.agg(F.lower(F.hex(F.bit_xor(F.xxhash64("file_name"))))).first()[0]
    new_lines = lines.join(new_files, "file_name", "left_semi")
    path = store.append_load(seed_documents(seedcsv.read_seed_records(new_lines), ingest_ts, load_id),
                             store_path, load_id)
    new_files.withColumn("load_id", F.lit(load_id)).write.mode("append").parquet(registry_path)
    return path


def load_documents(spark, load_path: str) -> DataFrame:
    """The documents of one written load, read back; none if the load held none."""
    return spark.read.schema(STORE_DOC).parquet(load_path).drop("load_id")
