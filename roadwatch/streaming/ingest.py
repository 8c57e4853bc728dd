"""Continuous ingestion into the event store.

``stream_feed_bodies`` reads a landing folder of captured-body files as they arrive,
parses and normalises every body, and appends each micro-batch to the store as its own
load ``<name>-<query id>-<batch id>``. Bad bodies yield no documents and are written beside the
store with their reason; they never stop the stream. Progress is in the checkpoint, so
a restarted stream resumes after the last committed batch, and a replayed batch
overwrites its own load. Alerts are not deduplicated here: the same alert polled many
times is stored many times and deduplicated by the batch analysis. (A streaming
deduplication with a watermark would silently drop an old alert seen for the first
time.)

``stream_seed_files`` imports each seed file that appears in a folder exactly once:
the stream's file log records every imported file, so a rerun with the same checkpoint
imports nothing and source files are never deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.plans import ingest
from roadwatch.sources import feed, seedcsv, store, textfiles


def _load_id(batch: DataFrame, name: str, batch_id: int) -> str:
    """The load of a micro-batch. The query's own id is part of it, because every stream, and
    every new checkpoint of one, counts its batches from 0."""
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{name}-{query}-{batch_id:012d}"


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "30 seconds")


def stream_feed_bodies(spark: SparkSession, landing: str, store_path: str, checkpoint: str,
                       name: str = "feed", max_files_per_trigger: int | None = None,
                       available_now: bool = False, interval: str | None = None,
                       rejects_path: str | None = None) -> StreamingQuery:
    """Start ingesting landed bodies; returns the running query. Rejected bodies go to
    ``rejects_path`` (default: beside the store)."""
    rejects = rejects_path or store_path.rstrip("/") + "_rejected_bodies"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds two writes (documents and rejected bodies); keep it for both.
        batch.persist()
        try:
            ingest.load_feed_bodies(batch, store_path, rejects, _load_id(batch, name, batch_id))
        finally:
            batch.unpersist()

    bodies = feed.stream_landed_bodies(spark, landing, max_files_per_trigger)
    w = bodies.writeStream.queryName(name).foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


def stream_seed_files(spark: SparkSession, seed_folder: str, store_path: str, checkpoint: str,
                      ingest_ts: Column, name: str = "seed",
                      file_name_of_path: Callable[[Column], Column] | None = None,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Start importing seed files as they appear in ``seed_folder``; each micro-batch's
    files become one seed load ``<name>-<query id>-<batch id>``. ``file_name_of_path`` maps a file's
    path to the name recorded for its documents (default: the path itself)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.option("lineSep", "\n").text(seed_folder)
    path = F.col("_metadata.file_path")
    ident = file_name_of_path(path) if file_name_of_path else path
    raw = raw.select(ident.alias("__file"), F.col("_metadata.file_path").alias("file_name"),
                     F.col("_metadata.file_block_start").alias("split_start"), F.col("value").alias("line"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = textfiles.number_lines(batch).select(F.col("__file").alias("file_name"), "line_no", "line")
        load_id = _load_id(batch, name, batch_id)
        store.append_load(ingest.seed_documents(seedcsv.read_seed_records(lines), ingest_ts, load_id), store_path, load_id)

    w = raw.writeStream.queryName(name).foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()
