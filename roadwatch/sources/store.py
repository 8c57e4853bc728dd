"""The event store: an append-only Parquet dataset of documents.

Layout: ``<store>/load_id=<id>/event_date=<date>/part-*.parquet``. Every write owns
exactly one ``load_id`` directory and replaces it as a whole, so re-running a load (or
a replayed streaming micro-batch) overwrites its own documents and never duplicates
them, while loads written by other writers are untouched. Readers discover both
partition columns; filters on ``event_date`` or ``load_id`` prune directories.

Many small loads make many small files. ``compact_store`` writes all documents anew as a
version of its own, ``<store>/_versions/<number>/documents/event_date=<date>``, with few
files per date. An empty file ``complete`` beside them, written last, switches readers and
writers to that version at once; from then on, loads go to ``loads/`` in the version's
folder, and a load written there again hides its documents from the compacted ones; an empty
folder there withdraws a load. Earlier
files are never touched, and may be deleted once nobody reads them any more. No load may be
written while a compaction runs, since the new version would miss it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.schemas import DOC_DATA, ORIGIN, STORE_DOC
from roadwatch.session import join, path_exists

STORE_COLUMNS = ["doc_id", "ingest_ts", "type", "data", "createdAt", "origin", "event_date"]

#: Folder of compacted versions (Spark passes over names that begin with ``_``), and the file
#: that makes one of them valid.
VERSIONS = "_versions"
COMPLETE = "complete"


def scan_event_store(docs: DataFrame, keep: tuple[str, ...] = ("doc_id", "ingest_ts")) -> DataFrame:
    """Every document projected to its ``keep`` columns, alert fields and creation time, values
    unchanged."""
    d = "data."
    return docs.select(
        *keep,
        *[F.col(d + c).alias(c) for c in ["country", "commune", "city", "streetName", "alertType",
                                          "alertSubtype", "description"]],
        F.col("data.location.lat").alias("lat"), F.col("data.location.lon").alias("lon"),
        *[F.col(d + c).alias(c) for c in ["idEvent", "timestamp", "user"]],
        "createdAt",
    )


def _folder(spark: SparkSession, path: str) -> tuple:
    """The file system of a folder and its Hadoop path."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none if there is no such folder."""
    files, p = _folder(spark, path)
    return [f.getPath().getName() for f in files.listStatus(p)] if files.exists(p) else []


def _versions(spark: SparkSession, store: str) -> list[int]:
    """Numbers of all compacted versions, unfinished ones too."""
    return sorted(int(n) for n in _names(spark, join(store, VERSIONS)) if n.isdigit())


def latest_version(spark: SparkSession, store: str) -> str | None:
    """Folder of the latest complete compacted version; None before the first compaction."""
    for number in reversed(_versions(spark, store)):
        path = join(store, VERSIONS, f"{number:06d}")
        if path_exists(spark, join(path, COMPLETE)):
            return path
    return None


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """All documents of a store written by ``append_load``, compacted or not."""
    def documents(path: str) -> DataFrame:
        return spark.read.schema(STORE_DOC).option("basePath", path).parquet(path).select(STORE_DOC.names)

    version = latest_version(spark, store)
    if version is None:
        return documents(store)
    compacted = documents(join(version, "documents"))
    later = [n.removeprefix("load_id=") for n in _names(spark, join(version, "loads")) if n.startswith("load_id=")]
    if not later:
        return compacted
    # Only the loads since the last compaction are listed here.
    rewritten = spark.createDataFrame([(n,) for n in later], "load_id string")
    return compacted.join(F.broadcast(rewritten), "load_id", "left_anti").select(STORE_DOC.names).unionAll(documents(join(version, "loads")))


def write_version(docs: DataFrame, store: str, rows_per_file: int = 1_000_000, gather: bool = True) -> str:
    """Make ``docs``, with the columns of ``STORE_DOC``, all that the store holds, in few files
    per event date. Returns the new version's folder. Also starts a store from documents that
    already belong to loads; without ``gather``, they aren't moved between tasks, and each task
    writes files of its own.

    An interrupted run leaves the store as it was; the next one starts afresh."""
    spark = docs.sparkSession
    if gather:
        # One row per date. A date with many documents is spread over several tasks and files.
        dates = docs.groupBy("event_date").agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("__files"))
        placed = docs.join(F.broadcast(dates), "event_date").withColumn("__file", F.pmod(F.xxhash64("doc_id"), "__files"))
        docs = placed.repartition("event_date", "__file")
    version = join(store, VERSIONS, f"{max(_versions(spark, store), default=0) + 1:06d}")
    (docs.sortWithinPartitions("event_date", "load_id").select(STORE_DOC.names)
     .write.option("maxRecordsPerFile", rows_per_file).partitionBy("event_date").parquet(join(version, "documents")))
    files, marker = _folder(spark, join(version, COMPLETE))
    files.create(marker).close()
    return version


def compact_store(spark: SparkSession, store: str, rows_per_file: int = 1_000_000) -> bool:
    """Rewrite the store's documents into few files per event date: one, and one more for
    every ``rows_per_file`` documents. Returns whether there was anything to compact."""
    version = latest_version(spark, store)
    if version and not _names(spark, join(version, "loads")):
        return False
    write_version(read_store(spark, store), store, rows_per_file)
    return True


def withdraw_loads(spark: SparkSession, store: str, chosen: Column) -> int:
    """Take the loads whose ``load_id`` fulfils ``chosen`` out of the store, and return their number.

    Compacted documents aren't written again: an empty folder hides each load. A store that was never
    compacted is compacted without the loads. A run that was interrupted can be repeated.
    """
    docs = read_store(spark, store)
    # Names of loads, not their documents.
    loads = [r["load_id"] for r in docs.where(chosen).select("load_id").distinct().collect()]
    version = latest_version(spark, store)
    if version is None:
        if loads:
            write_version(docs.where(~chosen), store)
        return len(loads)
    own = set(_names(spark, join(version, "loads")))
    for load_id in loads:
        if f"load_id={load_id}" in own:
            append_load(docs.drop("load_id", "event_date").limit(0), store, load_id)
        else:
            files, folder = _folder(spark, join(version, "loads", f"load_id={load_id}"))
            files.mkdirs(folder)
    return len(loads)


def with_event_date(docs: DataFrame) -> DataFrame:
    """``event_date``: UTC date of the alert's time, else of the ingest time."""
    return docs.withColumn("event_date", F.to_date(F.coalesce(F.col("data.timestamp"), F.col("ingest_ts"))))


def append_load(docs: DataFrame, store: str, load_id: str) -> str:
    """Write ``docs`` as load ``load_id`` of the store, partitioned by event date.

    ``docs`` carries ``doc_id, ingest_ts, type, data, createdAt`` and optionally
    ``origin``. Replaces an earlier write of the same load; returns its directory.
    """
    version = latest_version(docs.sparkSession, store)
    if "origin" not in docs.columns:
        docs = docs.withColumn("origin", F.lit(None).cast(ORIGIN))
    if "createdAt" not in docs.columns:
        docs = docs.withColumn("createdAt", F.lit(None).cast("timestamp"))
    docs = with_event_date(docs.withColumn("data", F.col("data").cast(DOC_DATA)))
    path = join(*([version, "loads"] if version else [store]), f"load_id={load_id}")
    # No shuffle by date: a date can hold a large share of a load, so every task writes
    # its own files per date, sorted so that it keeps one file open at a time.
    (docs.select(*STORE_COLUMNS)
     .sortWithinPartitions("event_date")
     .write.mode("overwrite").partitionBy("event_date").parquet(path))
    return path
