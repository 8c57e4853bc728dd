"""Running aggregates over the feed stream.

Each aggregate keeps its state in the checkpoint (a RocksDB state store when the
session configures one) and emits, per micro-batch, only the keys that changed
(update mode). The changed rows go to an upsert log (``roadwatch.streaming.sinks``);
the current table is the latest row per key. Restarting from the checkpoint neither
loses nor double-counts an alert, and batch sizes do not change the result.

No watermark is set: every alert counts whatever its age, so the state is one row per
key (type, hour of day, or alert id) and is never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.operators import normalize
from roadwatch.sources import feed
from roadwatch.streaming.sinks import read_upsert_log, upsert_log_writer


def stream_documents(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming documents (with ``body_id``, ``alert_pos``, ``landed_ts``) of landed bodies."""
    bodies = feed.stream_landed_bodies(spark, landing, max_files_per_trigger, spread=True)
    alerts = feed.parse_feed_alerts(bodies, keep=("body_id", "landed_ts"))
    docs = normalize.normalize_alerts(alerts, F.col("landed_ts"), keep=("body_id", "alert_pos", "landed_ts"))
    return normalize.document_fields(docs, keep=("body_id", "alert_pos", "landed_ts"))


def type_counts(docs: DataFrame) -> DataFrame:
    return (docs.filter(F.col("alertType").isNotNull())
            .groupBy(F.col("alertType").alias("alert_type")).agg(F.count(F.lit(1)).alias("count")))


def hour_counts(docs: DataFrame) -> DataFrame:
    """Per UTC hour of day of the publication time (the session time zone is UTC)."""
    return (docs.filter(F.col("timestamp").isNotNull())
            .groupBy(F.hour("timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("count")))


def first_sightings(docs: DataFrame) -> DataFrame:
    """Per alert id: first and last landed time, number of sightings, and the type and
    time of the first sighting (smallest landed time, body id, position)."""
    first = F.min(F.struct("landed_ts", "body_id", "alert_pos", "alertType", "timestamp"))
    return (docs.filter(F.col("idEvent").isNotNull())
            .groupBy("idEvent")
            .agg(F.min("landed_ts").alias("first_landed_ts"), F.max("landed_ts").alias("last_landed_ts"),
                 F.count(F.lit(1)).alias("sightings"), first.alias("first")))


def rejected_bodies(bodies: DataFrame) -> DataFrame:
    """Per reject reason and polled map point, the landed bodies that yielded no alert:
    a running view of how the collector is doing (rate limits, empty areas, broken
    responses)."""
    return (feed.feed_body_rejects(bodies, keep=("point_id",))
            .groupBy("reason", "point_id").agg(F.count(F.lit(1)).alias("bodies")))


# Running aggregate -> (function, key columns, input: documents or raw bodies).
RUNNING = {
    "type_counts": (type_counts, ["alert_type"], "documents"),
    "hour_counts": (hour_counts, ["hour"], "documents"),
    "first_sightings": (first_sightings, ["idEvent"], "documents"),
    "rejected_bodies": (rejected_bodies, ["reason", "point_id"], "bodies"),
}


def start_running(spark: SparkSession, kind: str, landing: str, output: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, available_now: bool = False,
                  interval: str | None = None) -> StreamingQuery:
    """Start the running aggregate ``kind`` (``type_counts``, ``hour_counts``,
    ``first_sightings`` or ``rejected_bodies``) over a landing folder, writing its upsert
    log to ``output``."""
    agg, _, source = RUNNING[kind]
    if source == "documents":
        rows = stream_documents(spark, landing, max_files_per_trigger)
    else:
        rows = feed.stream_landed_bodies(spark, landing, max_files_per_trigger, spread=True)
    w = (agg(rows).writeStream
         .queryName(kind).outputMode("update")
         .foreachBatch(upsert_log_writer(output)).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval or "30 seconds")
    return w.start()


def read_running(spark: SparkSession, kind: str, output: str) -> DataFrame:
    """The current table of a running aggregate."""
    table = read_upsert_log(spark, output, RUNNING[kind][1])
    if kind == "first_sightings":
        table = table.select("idEvent", "first_landed_ts", "last_landed_ts", "sightings",
                             F.col("first.alertType").alias("alert_type"), F.col("first.timestamp").alias("timestamp"))
    return table
