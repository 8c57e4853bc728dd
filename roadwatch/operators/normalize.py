"""Alerts to store documents and to flat text rows.

Feed alerts become documents by renaming and nesting fields and filling the store's
defaults: an empty or missing subtype or description becomes ``''``, an anonymous
reporter ``guest``, a zero coordinate null, and a missing publication time the ingest
time. Seed records become feed-shaped alerts first (``seed_records_to_alerts``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import (
    blank_to_null, double_text, falsy_default, iso_utc_millis, leading_number, parse_iso_instant,
)
from roadwatch.schemas import FLAT_COLUMNS

# The last epoch millisecond that fits into a timestamp of 64-bit microseconds.
_MOST_MILLIS = (2**63 - 1) // 1000


def publication_time(pub_millis: Column, ingest_ts: Column) -> Column:
    """The instant ``pubMillis`` after the epoch, or the ingest time when it is null or 0,
    or too large for any timestamp."""
    usable = pub_millis.isNotNull() & (pub_millis != 0) & pub_millis.between(-_MOST_MILLIS, _MOST_MILLIS)
    return F.when(usable, F.timestamp_millis(pub_millis)).otherwise(ingest_ts)


def _nonzero(c: Column) -> Column:
    return F.when(c != 0, c)


def document_data(alerts: DataFrame, ingest_ts: Column, x_is_longitude: bool = False) -> Column:
    """The ``data`` struct of a store document for each feed alert row.

    The feed's ``x`` is stored as ``lat`` and ``y`` as ``lon`` by default, as the store's
    history does; ``x_is_longitude`` swaps them.
    """
    lat, lon = (F.col("y"), F.col("x")) if x_is_longitude else (F.col("x"), F.col("y"))
    location = F.when(F.col("has_location"), F.struct(_nonzero(lat).alias("lat"), _nonzero(lon).alias("lon")))
    return F.struct(
        F.col("country").alias("country"),
        F.col("city").alias("commune"),
        F.lit(None).cast("string").alias("city"),
        F.col("street").alias("streetName"),
        F.col("type").alias("alertType"),
        F.coalesce(blank_to_null("subtype"), F.lit("")).alias("alertSubtype"),
        F.coalesce(blank_to_null("reportDescription"), F.lit("")).alias("description"),
        location.alias("location"),
        F.col("id").alias("idEvent"),
        publication_time(F.col("pubMillis"), ingest_ts).alias("timestamp"),
        falsy_default("reportBy", "guest").alias("user"),
    )


def normalize_alerts(alerts: DataFrame, ingest_ts: Column, keep: tuple[str, ...] = (),
                     x_is_longitude: bool = False) -> DataFrame:
    """Store documents (``type``, ``data``, ``ingest_ts``) for feed alert rows, with the
    ``keep`` columns carried along."""
    return alerts.select(*keep, F.col("type").alias("type"),
                         document_data(alerts, ingest_ts, x_is_longitude).alias("data"),
                         ingest_ts.alias("ingest_ts"))


def document_fields(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """A document's alert fields as flat columns: type, country, commune, streetName,
    alertType, alertSubtype, description, lat, lon, idEvent, timestamp, user."""
    d = "data."
    return docs.select(
        *keep, "type",
        *[F.col(d + c).alias(c) for c in ["country", "commune", "streetName", "alertType", "alertSubtype",
                                          "description"]],
        F.col("data.location.lat").alias("lat"), F.col("data.location.lon").alias("lon"),
        *[F.col(d + c).alias(c) for c in ["idEvent", "timestamp", "user"]],
    )


def alerts_to_flat(alerts: DataFrame, ingest_ts: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Feed alerts straight to the twelve flat text columns: ``city`` fills both commune
    and city; id, type, country and street keep their nulls; a zero or missing coordinate
    is ``''``; the time is the ISO text of ``pubMillis``, else of the ingest time."""
    def coord(c: Column) -> Column:
        return F.coalesce(double_text(_nonzero(c)), F.lit(""))
    return alerts.select(
        *keep,
        F.col("id").alias("id"), F.col("type").alias("type"),
        F.coalesce(blank_to_null("subtype"), F.lit("")).alias("subtype"),
        F.col("city").alias("commune"), F.col("city").alias("city"),
        F.col("country").alias("country"), F.col("street").alias("street_name"),
        F.coalesce(blank_to_null("reportDescription"), F.lit("")).alias("description"),
        coord(F.col("x")).alias("latitude"), coord(F.col("y")).alias("longitude"),
        falsy_default("reportBy", "guest").alias("user"),
        iso_utc_millis(publication_time(F.col("pubMillis"), ingest_ts)).alias("timestamp"),
    )


def generated_id() -> Column:
    """``auto_`` and a SHA-256 of the record's other eleven fields: equal content gives an
    equal id, so a re-imported record without an id keeps the same one."""
    content = F.to_json(F.struct(*[F.col(c) for c in FLAT_COLUMNS if c != "id"]))
    return F.concat(F.lit("auto_"), F.sha2(content, 256))


def seed_records_to_alerts(records: DataFrame, ingest_ts: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Seed CSV records (flat columns, empty fields already null) to feed-shaped alerts.

    Missing ids are generated from content, the commune falls back to the city, a
    coordinate is the leading number of its text (0 when there is none), and the time is
    parsed from ISO text (``T`` or space, optional fraction and offset, UTC when none);
    an unparseable time becomes the ingest time.
    """
    return records.select(
        *keep,
        F.coalesce(F.col("id"), generated_id()).alias("id"),
        F.col("type").alias("type"),
        F.coalesce(F.col("subtype"), F.lit("")).alias("subtype"),
        F.coalesce(F.col("commune"), F.col("city"), F.lit("")).alias("city"),
        F.coalesce(F.col("country"), F.lit("Chile")).alias("country"),
        F.coalesce(F.col("street_name"), F.lit("")).alias("street"),
        F.coalesce(F.col("description"), F.lit("")).alias("reportDescription"),
        leading_number(F.col("latitude")).alias("x"),
        leading_number(F.col("longitude")).alias("y"),
        F.coalesce(F.col("user"), F.lit("guest")).alias("reportBy"),
        F.lit(True).alias("has_location"),
        F.unix_millis(F.coalesce(parse_iso_instant(F.col("timestamp")), ingest_ts)).alias("pubMillis"),
    )
