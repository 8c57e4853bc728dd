"""Keeping the clean events current from new store loads, without a full rebuild.

The clean table holds, per alert id, the valid flattened copy that was stored first
(ingest time, then doc id). Merging new documents is an upsert by id that keeps the
earlier copy, so merging is associative, commutative and idempotent: merging loads one
at a time, in waves, twice, or in any order gives the same table as a rebuild from the
whole store.

``merge_loads`` keeps the table as a log of changes: the rows that each load put into it, in
the order of the loads. A merge only adds rows for its own loads and never rewrites the
table, which can be read as it was after any load. A merge that is repeated, wholly or in
part, adds rows that make no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.operators import dedup, flatten, validate
from roadwatch.schemas import FLAT_COLUMNS
from roadwatch.session import path_exists

CLEAN_COLUMNS = ["doc_id", "ingest_ts", *FLAT_COLUMNS]


def valid_store_rows(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flattened, validated rows of documents (``doc_id, ingest_ts``, the 12 columns and
    the ``keep`` columns)."""
    flat = flatten.flatten_documents(validate.require_commune(docs), keep=("doc_id", "ingest_ts", *keep))
    return validate.valid_flat_events(flat).select(*CLEAN_COLUMNS, *keep)


def merge_rows(clean: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Upsert valid rows into the clean table (None for an empty one): per id, the copy
    stored first survives."""
    rows = rows.select(*CLEAN_COLUMNS)
    if clean is not None:
        rows = clean.select(*CLEAN_COLUMNS).unionByName(rows)
    return dedup.first_per_key(rows, ["id"], ["ingest_ts", "doc_id"])


def merge_into_clean(clean: DataFrame | None, new_docs: DataFrame) -> DataFrame:
    """The clean table after upserting the documents ``new_docs`` into ``clean``."""
    return merge_rows(clean, valid_store_rows(new_docs))


def load_order(docs: DataFrame) -> DataFrame:
    """Per load, its earliest ingest time: the order in which loads are merged."""
    return docs.groupBy("load_id").agg(F.min("ingest_ts").alias("first_ingest_ts"))


def merge_waves(docs: DataFrame, clean_root: str, wave_unit: str = "month") -> tuple[DataFrame, list[str]]:
    """Merge the loads of ``docs`` into a clean table under ``clean_root`` wave by wave,
    in order of each load's earliest ingest time truncated to ``wave_unit``; each wave
    is one upsert and writes ``clean_root/version=<n>``. Returns the final table and the
    written version paths.

    The documents are flattened and validated once and staged by wave
    (``clean_root/staged/wave=<w>``), so each wave reads only its own partition.
    """
    spark = docs.sparkSession
    order = load_order(docs).select(
        "load_id", F.date_format(F.date_trunc(wave_unit, "first_ingest_ts"), "yyyy-MM-dd'T'HH").alias("wave"))
    staged_path = f"{clean_root.rstrip('/')}/staged"
    (valid_store_rows(docs, keep=("load_id",)).join(order, "load_id").drop("load_id")
     .write.mode("overwrite").partitionBy("wave").parquet(staged_path))
    # One row per wave (a handful per year of data), in order.
    waves = [r["wave"] for r in order.select("wave").distinct().orderBy("wave").collect()]
    staged = spark.read.parquet(staged_path)
    clean, paths = None, []
    for n, wave in enumerate(waves):
        path = f"{clean_root.rstrip('/')}/version={n:05d}"
        merge_rows(clean, staged.filter(F.col("wave") == wave)).write.mode("overwrite").parquet(path)
        clean = spark.read.parquet(path)
        paths.append(path)
    if clean is None:
        clean = spark.createDataFrame([], valid_store_rows(docs).schema)
    return clean, paths


def changed_copies(valid: DataFrame, order: DataFrame, merged: DataFrame | None = None) -> DataFrame:
    """``id, load_id, load_ts, doc_id`` of the ``valid`` rows that change the clean table when their loads
    are merged in ``order``; ``merged`` are the changes logged so far.

    A load changes the row of an id if its own copy was stored before those of all earlier
    loads. One id can have a row in every load, so the earliest copy so far is found day by
    day first and then among the loads of a day.
    """
    copy = F.struct("ingest_ts", "doc_id")
    rows = valid.groupBy("id", "load_id").agg(F.min(copy).alias("__copy")).join(order, "load_id").withColumn("__new", F.lit(1))
    if merged is not None:
        known = merged.select("id", "load_id", "load_ts", copy.alias("__copy")).join(rows.select("id").distinct(), "id", "left_semi")
        rows = rows.unionByName(known.withColumn("__new", F.lit(0)))
    rows = rows.withColumn("__day", F.to_date("load_ts"))

    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("id", "__day").agg(F.min("__copy").alias("__least")).select(
        "id", "__day", F.min("__least").over(earlier(Window.partitionBy("id").orderBy("__day"))).alias("__before_day"))
    own_day = earlier(Window.partitionBy("id", "__day").orderBy("load_ts", "load_id", "__new"))
    found = rows.withColumn("__before", F.min("__copy").over(own_day)).join(days, ["id", "__day"])
    least = F.least("__before", "__before_day")
    changes = found.where((F.col("__new") == 1) & (least.isNull() | (F.col("__copy") < least)))
    return changes.select("id", "load_id", "load_ts", "__copy.doc_id")


def merge_loads(docs: DataFrame, table: str) -> None:
    """Upsert every load of ``docs`` into the clean table at ``table``, one after another in
    order of the loads' earliest ingest time, and log each load's inserted or replaced rows.

    Only keys and times are compared; whole rows are fetched for the copies that change the table.
    """
    spark = docs.sparkSession
    valid = valid_store_rows(docs, keep=("load_id",))
    merged = spark.read.parquet(table) if path_exists(spark, table) else None
    changes = changed_copies(valid, load_order(docs).withColumnRenamed("first_ingest_ts", "load_ts"), merged)
    key = ["id", "load_id", "doc_id"]
    rows = dedup.first_per_key(valid.join(changes, key), key, ["ingest_ts"])  # a document may come twice
    rows.select("load_ts", "load_id", *CLEAN_COLUMNS).write.mode("append").parquet(table)


def read_clean(spark: SparkSession, table: str, load_id: str | None = None, load_ts=None) -> DataFrame:
    """The clean table after all merged loads, or as it was after the load ``load_id`` whose
    earliest ingest time is ``load_ts``."""
    changes = spark.read.parquet(table)
    if load_id is not None:
        changes = changes.where(F.struct("load_ts", "load_id") <= F.struct(F.lit(load_ts).alias("load_ts"), F.lit(load_id).alias("load_id")))
    return merge_rows(None, changes)
