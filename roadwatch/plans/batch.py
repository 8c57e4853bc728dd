"""The batch analysis: export, clean, count and store the result tables.

    store -> require commune -> flatten -> export CSV
                                        -> validate -> first copy per id -> clean events
    clean events -> hour of day -> six counted tables (one aggregation) + hour sample

Every output directory is replaced as a whole, so re-running gives the same datasets.
The clean events are written once and read back, which cuts the lineage and lets every
result table come from that one written dataset.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import counts, dedup, flatten, hours, validate
from roadwatch.schemas import FLAT_COLUMNS
from roadwatch.session import join, shared_dir
from roadwatch.sources import exports, store

HOUR_SAMPLE_TABLE = "hour_debug_sample"
SAMPLE_ROWS = 5
_SCHEMAS = {
    "hourly_analysis": "group_key STRING, count BIGINT",
    HOUR_SAMPLE_TABLE: "clean_timestamp STRING, hour_str STRING, hour_int INT",
}


def write_clean_events(clean: DataFrame, path: str) -> DataFrame:
    """Replace the clean-events dataset at ``path`` and return it read back."""
    clean.write.mode("overwrite").parquet(path)
    return clean.sparkSession.read.parquet(path)


def clean_flat_events(flat: DataFrame, path: str) -> DataFrame:
    """Validate flat events (with ``ingest_seq``), keep the first valid copy of each id
    and store the result at ``path``."""
    return write_clean_events(dedup.dedup_flat_events(validate.valid_flat_events(flat)), path)


def write_count_tables(long_counts: DataFrame, root: str) -> DataFrame:
    """Write ``result_table, group_key, count`` as one headerless CSV folder per table under
    ``root``, replacing earlier ones, and return all of them read back."""
    for t in counts.RESULT_TABLES:
        table = long_counts.filter(F.col("result_table") == t).select("group_key", "count")
        # Count tables are sorted most frequent first; the hourly table by hour.
        order = ([F.col("group_key").cast("int")] if t == "hourly_analysis"
                 else [F.desc("count"), F.asc("group_key")])
        exports.write_table_csv(table, join(root, t), order)
    return read_count_tables(long_counts.sparkSession, root)


def read_count_tables(spark: SparkSession, root: str) -> DataFrame:
    """The six counted tables under ``root`` as ``result_table, group_key, count``."""
    back = [exports.read_table_csv(spark, join(root, t), "group_key STRING, count BIGINT")
            .select(F.lit(t).alias("result_table"), "group_key", "count") for t in counts.RESULT_TABLES]
    return reduce(DataFrame.unionByName, back)


def write_result_tables(clean: DataFrame, root: str) -> DataFrame:
    """Write the six counted tables and the hour sample under ``root`` (one headerless
    CSV folder each, replaced) and return the counted tables read back as
    ``result_table, group_key, count``.

    The long-form counts come from a single aggregation and are checkpointed (they are
    small: one row per key), so the six writes read the checkpoint, not the events.
    """
    spark = clean.sparkSession
    shared_dir(spark)  # checkpoints go to the shared folder
    with_hour = hours.with_hour(clean)
    tables = write_count_tables(counts.result_counts(with_hour).checkpoint(), root)
    # No id of the sample is above the highest of any ``SAMPLE_ROWS`` ids. Clean events are stored in order of
    # id within each file, so Parquet skips nearly all others.
    some = [r["id"] for r in clean.select("id").head(SAMPLE_ROWS)]
    highest = max((i for i in some if i is not None), default=None)
    first = with_hour.filter(F.col("id").isNull() | (F.col("id") <= F.lit(highest)))
    sample = first.orderBy("id").limit(SAMPLE_ROWS).select("clean_timestamp", "hour_str", "hour_int")
    exports.write_table_csv(sample, join(root, HOUR_SAMPLE_TABLE), ["clean_timestamp"])
    return tables


def store_to_results(docs: DataFrame, root: str, order: tuple[str, ...] = ("ingest_ts", "doc_id")) -> DataFrame:
    """The whole batch analysis from store documents; writes ``export/``,
    ``clean_events/`` and ``results/<table>/`` under ``root``.

    Per id the valid copy stored first survives, which is the first by the columns ``order``.
    """
    flat = flatten.flatten_documents(validate.require_commune(docs), keep=tuple(dict.fromkeys(("doc_id", "ingest_ts", *order))))
    exports.export_events_csv(flat.select(*FLAT_COLUMNS), join(root, "export"))
    clean = dedup.first_per_key(validate.valid_flat_events(flat), ["id"], list(order))
    clean = write_clean_events(clean, join(root, "clean_events"))
    return write_result_tables(clean, join(root, "results"))


def withdraw_loads(spark: SparkSession, root: str, chosen: Column) -> DataFrame:
    """Take the loads whose ``load_id`` fulfils ``chosen`` out of the store at ``root/store`` and bring
    export, clean events and result tables under ``root`` up to date; returns the counted tables.

    An alert whose first valid copy is gone counts by its earliest remaining one. All is derived from the
    store again, so a run that was interrupted anywhere is made good by repeating it.
    """
    store.withdraw_loads(spark, join(root, "store"), chosen)
    return store_to_results(store.read_store(spark, join(root, "store")), root)
