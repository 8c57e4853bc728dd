"""Jobs over the event store (``alert_docs``): scans, flattening, stage sizes, sightings,
load summaries, approximate distinct counts and the clean events taken from the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.operators import flatten, patterns, storestats, validate
from roadwatch.schemas import FLAT_COLUMNS
from roadwatch.session import use_utc
from roadwatch.sources import store
from roadwatch.tables import read_table


def alert_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "alert_docs")


def require_commune(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of store documents that name a commune."""
    return validate.require_commune(alert_docs(spark, tables_dir)).select("doc_id")


def scan_event_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every store document projected to its alert fields and creation time."""
    return store.scan_event_store(alert_docs(spark, tables_dir))


def flatten_store_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store documents with a commune as the twelve flat text columns."""
    return flatten.flatten_documents(validate.require_commune(alert_docs(spark, tables_dir)))


def preview_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three flattened documents by id, type and commune."""
    return storestats.preview_flat(flatten_store_documents(spark, tables_dir))


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows at each batch stage: store, exported, valid, clean."""
    return storestats.stage_row_counts(alert_docs(spark, tables_dir))


def store_clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per alert id, the valid flattened copy stored first."""
    return storestats.store_clean_events(alert_docs(spark, tables_dir)).select("doc_id", *FLAT_COLUMNS)


def street_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When and for how long did each kind of alert persist on each street?"""
    return patterns.street_episodes(alert_docs(spark, tables_dir))


def unusual_commune_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On which days did a commune have far more distinct alerts than usual?"""
    return patterns.unusual_commune_days(store_clean_events(spark, tables_dir))


def alert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How did each alert's subtype and description change while it was on the map?"""
    return patterns.alert_history(alert_docs(spark, tables_dir))


def alert_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per alert id: copies, loads, first and last ingest time, first timestamp, variants."""
    return storestats.alert_sightings(alert_docs(spark, tables_dir))


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store load: documents, alerts, documents without a commune, time range, dates."""
    return storestats.load_summary(alert_docs(spark, tables_dir))


def approx_distinct_alerts_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct alerts per alert type (exact for small types)."""
    return storestats.approx_distinct_alerts_by_type(alert_docs(spark, tables_dir))


def approx_distinct_alerts_by_commune(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct alerts per commune (exact for small communes)."""
    return storestats.approx_distinct_alerts_by_commune(alert_docs(spark, tables_dir))


# Reference SQL (DuckDB dialect) over a view ``alert_docs``; tests compare the jobs with it.

_HAS_COMMUNE = "data.commune IS NOT NULL AND data.commune <> '' AND data.commune <> 'undefined'"
_ISO = "strftime({} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ')"

FLATTEN_STORE_DOCUMENTS_SQL = f"""
SELECT doc_id,
  coalesce(data.idEvent, 'no-id') AS id, coalesce(data.alertType, 'alert') AS type,
  coalesce(data.alertSubtype, '') AS subtype, data.commune AS commune,
  coalesce(data.city, data.commune) AS city, coalesce(data.country, 'CL') AS country,
  coalesce(data.streetName, '') AS street_name, coalesce(data.description, '') AS description,
  coalesce(CAST(data.location.lat AS VARCHAR), '0') AS latitude,
  coalesce(CAST(data.location.lon AS VARCHAR), '0') AS longitude,
  coalesce(data.user, 'guest') AS user,
  coalesce({_ISO.format('data.timestamp')}, {_ISO.format('createdAt')}, '') AS timestamp
FROM alert_docs WHERE {_HAS_COMMUNE}"""

REQUIRE_COMMUNE_SQL = f"SELECT doc_id FROM alert_docs WHERE {_HAS_COMMUNE}"

SCAN_EVENT_STORE_SQL = """
SELECT doc_id, ingest_ts, data.country AS country, data.commune AS commune, data.city AS city,
  data.streetName AS streetName, data.alertType AS alertType, data.alertSubtype AS alertSubtype,
  data.description AS description, data.location.lat AS lat, data.location.lon AS lon,
  data.idEvent AS idEvent, data.timestamp AS timestamp, data.user AS user, createdAt
FROM alert_docs"""

PREVIEW_EVENTS_SQL = f"SELECT id, type, commune FROM ({FLATTEN_STORE_DOCUMENTS_SQL}) f ORDER BY id, type, commune LIMIT 3"

_FLAT_REQUIRED = ["id", "type", "commune", "country", "timestamp"]
_STORE_VALID = " AND ".join(
    [f"nullif({c}, '') IS NOT NULL AND {c} <> 'undefined'" for c in _FLAT_REQUIRED]
    + [f"({c} IS NULL OR {c} <> 'undefined')" for c in FLAT_COLUMNS if c not in _FLAT_REQUIRED]
    + ["id <> 'ID'", "type <> 'TYPE'"])

_STORE_FLAT_ALL = FLATTEN_STORE_DOCUMENTS_SQL.replace(f"FROM alert_docs WHERE {_HAS_COMMUNE}",
                                                      "FROM alert_docs").replace("SELECT doc_id,", "SELECT doc_id, ingest_ts,")

STORE_CLEAN_EVENTS_SQL = f"""
SELECT doc_id, {", ".join(f"nullif({c}, '') AS {c}" for c in FLAT_COLUMNS)}
FROM ({_STORE_FLAT_ALL}) f
WHERE commune IS NOT NULL AND commune <> '' AND commune <> 'undefined' AND {_STORE_VALID}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_ts, doc_id) = 1"""

STAGE_ROW_COUNTS_SQL = f"""
WITH f AS (SELECT *, (commune IS NOT NULL AND commune <> '' AND commune <> 'undefined') AS exported
           FROM ({_STORE_FLAT_ALL}) x),
     v AS (SELECT *, exported AND coalesce({_STORE_VALID}, false) AS valid FROM f)
SELECT 'store' AS stage, count(*) AS rows FROM v
UNION ALL SELECT 'exported', count(*) FILTER (WHERE exported) FROM v
UNION ALL SELECT 'valid', count(*) FILTER (WHERE valid) FROM v
UNION ALL SELECT 'clean', count(DISTINCT id) FILTER (WHERE valid) FROM v"""

ALERT_SIGHTINGS_SQL = """
SELECT data.idEvent AS idEvent, count(*) AS copies, count(DISTINCT load_id) AS loads,
  min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts,
  min(data.timestamp) AS first_timestamp,
  count(DISTINCT struct_pack(a := data.alertType, s := data.alertSubtype, d := data.description)) AS variants
FROM alert_docs WHERE data.idEvent IS NOT NULL GROUP BY 1"""

LOAD_SUMMARY_SQL = f"""
SELECT load_id, count(*) AS documents, count(DISTINCT data.idEvent) AS alerts,
  count(*) FILTER (WHERE NOT coalesce({_HAS_COMMUNE}, false)) AS no_commune,
  min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts,
  count(DISTINCT event_date) AS event_dates
FROM alert_docs GROUP BY 1"""

STREET_EPISODES_SQL = f"""
WITH s AS (SELECT data."alertType" AS alert_type, data.commune AS commune, data."streetName" AS street_name,
    data."idEvent" AS alert, ingest_ts,
    lag(ingest_ts) OVER (PARTITION BY data."alertType", data.commune, data."streetName" ORDER BY ingest_ts) AS before
  FROM alert_docs WHERE {_HAS_COMMUNE} AND NOT starts_with(load_id, 'seed-') AND data."alertType" IS NOT NULL
    AND data."streetName" <> ''),
e AS (SELECT *, sum(CASE WHEN before IS NULL OR ingest_ts > before + INTERVAL 60 MINUTE THEN 1 ELSE 0 END) OVER (
    PARTITION BY alert_type, commune, street_name ORDER BY ingest_ts) AS episode FROM s)
SELECT alert_type, commune, street_name, min(ingest_ts) AS started, max(ingest_ts) AS ended, count(*) AS sightings,
  count(DISTINCT alert) AS alerts FROM e GROUP BY alert_type, commune, street_name, episode"""

UNUSUAL_COMMUNE_DAYS_SQL = f"""
WITH c AS (SELECT commune, type, CAST(substr(timestamp, 1, 10) AS DATE) AS day FROM ({STORE_CLEAN_EVENTS_SQL}) x),
d AS (SELECT commune, day, count(*) AS count FROM c GROUP BY 1, 2),
m AS (SELECT commune, count(*) AS total, (SELECT count(DISTINCT day) FROM c) AS days FROM c GROUP BY 1),
t AS (SELECT commune, day, type, row_number() OVER (PARTITION BY commune, day ORDER BY count(*) DESC, type) AS r
  FROM c GROUP BY 1, 2, 3)
SELECT commune, day, count, total / days AS daily_mean, type AS top_type
FROM d JOIN m USING (commune) JOIN t USING (commune, day) WHERE r = 1 AND count >= 5 AND count * days >= 3 * total"""

ALERT_HISTORY_SQL = """
WITH d AS (SELECT data."idEvent" AS id, coalesce(data."alertSubtype", '') AS s, coalesce(data.description, '') AS t, ingest_ts, doc_id
  FROM alert_docs WHERE data."idEvent" IS NOT NULL),
c AS (SELECT *, lag(s) OVER w IS DISTINCT FROM s OR lag(t) OVER w IS DISTINCT FROM t AS changed
  FROM d WINDOW w AS (PARTITION BY id ORDER BY ingest_ts, doc_id)),
v AS (SELECT *, count(*) FILTER (WHERE changed) OVER (PARTITION BY id ORDER BY ingest_ts, doc_id ROWS UNBOUNDED PRECEDING) AS version FROM c),
g AS (SELECT id, version, s, t, min(ingest_ts) AS valid_from, count(*) AS n FROM v GROUP BY ALL)
SELECT id AS "idEvent", CAST(version AS INTEGER) AS version, s AS alert_subtype, t AS description, valid_from,
  lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to, n AS sightings FROM g"""
