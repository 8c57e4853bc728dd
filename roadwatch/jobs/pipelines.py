"""Jobs that write: loading feed bodies and seed files into an event store, exporting
the store, cleaning, result tables, the whole batch analysis, incremental merging and
appending seed files. Each run returns what it wrote, read back. It writes into its own
folder under the session's shared checkpoint folder; jobs that take a ``root`` write there
instead, and a later run with the same ``root`` builds on the earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.jobs import feed as feed_jobs
from roadwatch.jobs import flat as flat_jobs
from roadwatch.jobs import seed as seed_jobs
from roadwatch.jobs import store as store_jobs
from roadwatch.operators import flatten, normalize, validate
from roadwatch.plans import batch, collect, incremental, ingest
from roadwatch.schemas import FLAT_COLUMNS
from roadwatch.session import join, run_dir
from roadwatch.sources import exports, seedcsv, textfiles

FEED_LOAD_ID = "feed-landed-bodies"


def _load_fields(docs: DataFrame, keys: list[str]) -> DataFrame:
    return normalize.document_fields(docs.select(*[F.col("origin." + k).alias(k) for k in keys], "type", "data"),
                                     keep=tuple(keys))


def ingest_feed_bodies(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land every feed body into the event store as one load; returns the load's
    documents read back from the store."""
    run = root or run_dir(spark, "ingest_feed_bodies")
    path = ingest.load_feed_bodies(feed_jobs.feed_bodies(spark, tables_dir), join(run, "store"),
                                   join(run, "rejected_bodies"), FEED_LOAD_ID)
    return _load_fields(ingest.load_documents(spark, path), ["body_id", "alert_pos"])


def import_seed_files(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Import every new seed file once into the event store as one seed load; returns the
    imported documents read back (none when every file was imported before)."""
    run = root or run_dir(spark, "import_seed_files")
    path = ingest.import_seed_lines(seed_jobs.seed_lines(spark, tables_dir), join(run, "store"),
                                    join(run, "imported_files"), seed_jobs.seed_ingest_ts())
    if path is None:
        return _load_fields(spark.createDataFrame([], ingest.seed_documents(
            seedcsv.read_seed_records(seed_jobs.seed_lines(spark, tables_dir)), seed_jobs.seed_ingest_ts(),
            "none").schema), ["file_name", "line_no"])
    return _load_fields(ingest.load_documents(spark, path), ["file_name", "line_no"])


def export_store_csv(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Export the store's documents that have a commune as one quoted CSV dataset and
    return it read back."""
    run = root or run_dir(spark, "export_store_csv")
    docs = store_jobs.alert_docs(spark, tables_dir)
    flat = flatten.flatten_documents(validate.require_commune(docs)).select(*FLAT_COLUMNS)
    path = exports.export_events_csv(flat, join(run, "export"))
    return exports.read_export_csv(spark, path)


def clean_dedup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the flat events, keep the first valid copy per id, and store the clean events."""
    run = run_dir(spark, "clean_dedup_events")
    return batch.clean_flat_events(flat_jobs.flat_alerts(spark, tables_dir), join(run, "clean_events"))


def build_result_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the clean events, store the seven result tables and return the six counted ones."""
    run = run_dir(spark, "build_result_tables")
    clean = batch.clean_flat_events(flat_jobs.flat_alerts(spark, tables_dir), join(run, "clean_events"))
    return batch.write_result_tables(clean, join(run, "results"))


def store_to_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch analysis from the store: export, clean events and result tables."""
    run = run_dir(spark, "store_to_results")
    return batch.store_to_results(store_jobs.alert_docs(spark, tables_dir), run)


def collect_and_analyze(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Everything from raw input to result tables: store new seed files and feed bodies, then
    analyse the whole store. With the same ``root``, a later run stores only what is new."""
    return collect.collect_and_analyze(seed_jobs.seed_lines(spark, tables_dir), feed_jobs.feed_bodies(spark, tables_dir),
                                       root or run_dir(spark, "collect_and_analyze"), seed_jobs.seed_ingest_ts())


def merge_new_loads_into_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the store's loads into a clean table load by load, in load order, and return it."""
    table = join(run_dir(spark, "merge_new_loads_into_clean"), "clean")
    incremental.merge_loads(store_jobs.alert_docs(spark, tables_dir), table)
    return incremental.read_clean(spark, table).select("doc_id", *FLAT_COLUMNS)


def append_seed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the feed's alerts, as flat rows, to an empty seed folder in two appends
    (bodies below and from the median body id) and read the folder back as seed
    records."""
    run = run_dir(spark, "append_seed_csv")
    folder = join(run, "seed")
    rows = feed_jobs.feed_alerts_to_flat(spark, tables_dir)
    median = rows.agg(F.percentile_approx("body_id", 0.5).alias("m")).first()["m"]
    first = rows.filter(F.col("body_id") < median) if median is not None else rows
    exports.append_seed_csv(first.select(*FLAT_COLUMNS), folder)
    if median is not None:
        exports.append_seed_csv(rows.filter(F.col("body_id") >= median).select(*FLAT_COLUMNS), folder)
    return seedcsv.read_seed_records(textfiles.read_numbered_lines(spark, folder)).select(*FLAT_COLUMNS)


# Reference SQL (DuckDB dialect): what each job returns, stated over the input tables.

def _blank_to_null(sql: str, cols: list[str]) -> str:
    return f"SELECT {', '.join(f'nullif({c}, {chr(39)}{chr(39)}) AS {c}' for c in cols)} FROM ({sql}) x"


INGEST_FEED_BODIES_SQL = feed_jobs.NORMALIZE_FEED_ALERTS_SQL
EXPORT_STORE_CSV_SQL = _blank_to_null(store_jobs.FLATTEN_STORE_DOCUMENTS_SQL, FLAT_COLUMNS)
CLEAN_DEDUP_EVENTS_SQL = flat_jobs.CLEAN_EVENTS_SQL
MERGE_NEW_LOADS_INTO_CLEAN_SQL = store_jobs.STORE_CLEAN_EVENTS_SQL
APPEND_SEED_CSV_SQL = _blank_to_null(feed_jobs.FEED_ALERTS_TO_FLAT_SQL, FLAT_COLUMNS)


def _result_tables_sql(clean_sql: str) -> str:
    hour = ("coalesce(try_cast(nullif(regexp_extract(replace(timestamp, '\"', ''), "
            "'\\d{4}-\\d{2}-\\d{2}T(\\d{2}):', 1), '') AS INTEGER), -1)")
    filled = "{0} IS NOT NULL AND {0} <> '' AND {0} <> 'undefined'"
    return f"""
WITH c AS (SELECT *, {hour} AS h FROM ({clean_sql}) x)
SELECT 'event_counts' AS result_table, type AS group_key, count(*) AS count FROM c GROUP BY 2
UNION ALL SELECT 'comuna_analysis', commune, count(*) FROM c WHERE {filled.format('commune')} GROUP BY 2
UNION ALL SELECT 'city_analysis', city, count(*) FROM c WHERE {filled.format('city')} GROUP BY 2
UNION ALL SELECT 'type_subtype_analysis', type || '-' || coalesce(subtype, 'NONE'), count(*) FROM c GROUP BY 2
UNION ALL SELECT 'hourly_analysis', CAST(h AS VARCHAR), count(*) FROM c WHERE h BETWEEN 0 AND 23 GROUP BY 2
UNION ALL SELECT 'valid_hour_count', 'ALL', count(*) FROM c WHERE h BETWEEN 0 AND 23"""


BUILD_RESULT_TABLES_SQL = _result_tables_sql(flat_jobs.CLEAN_EVENTS_SQL)
STORE_TO_RESULTS_SQL = _result_tables_sql(store_jobs.STORE_CLEAN_EVENTS_SQL)
