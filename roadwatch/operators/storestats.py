"""Statistics over the event store: stage sizes, per-alert sightings, per-load
summaries and approximate distinct alert counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import is_filled
from roadwatch.operators import dedup, flatten, validate


def flat_with_stage_flags(docs: DataFrame) -> DataFrame:
    """Every document flattened, with ``exported`` (has a commune) and ``valid`` flags."""
    flat = flatten.flatten_documents(docs, keep=("doc_id", "ingest_ts"))
    exported = is_filled("commune")
    return flat.select("*", exported.alias("exported"),
                       (exported & F.coalesce(validate.valid_flat_condition(), F.lit(False))).alias("valid"))


def stage_row_counts(docs: DataFrame) -> DataFrame:
    """Rows at each batch stage - store, exported, valid, clean - in one pass."""
    f = flat_with_stage_flags(docs)
    agg = f.agg(
        F.count(F.lit(1)).alias("store"),
        F.count_if(F.col("exported")).alias("exported"),
        F.count_if(F.col("valid")).alias("valid"),
        F.count_distinct(F.when(F.col("valid"), F.col("id"))).alias("clean"),
    )
    return agg.select(F.expr(
        "stack(4, 'store', store, 'exported', exported, 'valid', valid, 'clean', CAST(clean AS BIGINT))"
        " AS (stage, rows)"))


def store_clean_events(docs: DataFrame) -> DataFrame:
    """Per alert id, the valid flattened copy that was stored first (ingest time, then
    doc id): ``doc_id``, ``ingest_ts`` and the twelve flat columns."""
    flat = flatten.flatten_documents(validate.require_commune(docs), keep=("doc_id", "ingest_ts"))
    valid = validate.valid_flat_events(flat)
    return dedup.first_per_key(valid, ["id"], ["ingest_ts", "doc_id"])


def alert_sightings(docs: DataFrame) -> DataFrame:
    """How often, in how many loads and over what period each alert id was stored."""
    variant = F.struct(F.col("data.alertType"), F.col("data.alertSubtype"), F.col("data.description"))
    return (docs.filter(F.col("data.idEvent").isNotNull())
            .groupBy(F.col("data.idEvent").alias("idEvent"))
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("load_id").alias("loads"),
                 F.min("ingest_ts").alias("first_ingest_ts"),
                 F.max("ingest_ts").alias("last_ingest_ts"),
                 F.min("data.timestamp").alias("first_timestamp"),
                 F.count_distinct(variant).alias("variants")))


def load_summary(docs: DataFrame) -> DataFrame:
    """Per load: documents, distinct alerts, documents without a commune, time range and
    number of event dates."""
    return (docs.groupBy("load_id")
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.count_distinct("data.idEvent").alias("alerts"),
                 F.count_if(~is_filled(F.col("data.commune"))).alias("no_commune"),
                 F.min("ingest_ts").alias("first_ingest_ts"),
                 F.max("ingest_ts").alias("last_ingest_ts"),
                 F.count_distinct("event_date").alias("event_dates")))


def approx_distinct_per_group(df: DataFrame, group: Column, group_name: str, item: Column,
                              exact_below: int = 1000, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``item`` per group, exact for small groups.

    Every group gets a HyperLogLog++ estimate (relative standard deviation ``rsd``, so a
    5% error is five standard deviations away). Groups whose estimate is small - at most
    twice ``exact_below`` - are then counted exactly, which touches only their rows; the
    large groups, where an exact count would need a full distinct shuffle, keep the
    estimate. Copies of one item never raise either figure.
    """
    keyed = df.select(group.alias(group_name), item.alias("__item"))
    est = keyed.groupBy(group_name).agg(F.approx_count_distinct("__item", rsd).alias("approx"))
    small = est.filter(F.col("approx") <= 2 * exact_below).select(group_name)
    exact = (keyed.join(small, group_name, "left_semi")
             .groupBy(group_name).agg(F.count_distinct("__item").alias("exact")))
    return (est.join(exact, group_name, "left")
            .select(group_name, F.coalesce(F.col("exact"), F.col("approx")).cast("long").alias("approx_alerts")))


def approx_distinct_alerts_by_type(docs: DataFrame) -> DataFrame:
    typed = docs.filter(F.col("data.alertType").isNotNull())
    return approx_distinct_per_group(typed, F.col("data.alertType"), "alert_type", F.col("data.idEvent"))


def approx_distinct_alerts_by_commune(docs: DataFrame) -> DataFrame:
    return approx_distinct_per_group(validate.require_commune(docs), F.col("data.commune"), "commune",
                                     F.col("data.idEvent"))


def preview_flat(flat: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` flat events by id, type and commune."""
    return flat.orderBy("id", "type", "commune").limit(n).select("id", "type", "commune")

