"""Patterns in time and place: how long alerts persist on a street and how they change, days with
unusually many alerts, and what each polled map point contributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.validate import require_commune
from roadwatch.sources import feed

SEED_LOADS = "seed-"


def street_episodes(docs: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """When and for how long each kind of alert persisted on each street.

    Sightings of a type in a commune and street belong to one episode until more than
    ``gap_minutes`` pass without one. Imported seed files are no sightings, nor are documents
    without a type, commune or street. One row per episode with its first and last sighting,
    their number and the distinct alert ids among them.

    Sightings within half a gap always belong together, so they are summed up by such spans
    first; a street then has a row per span of time, however many sightings it has.
    """
    street = ["alert_type", "commune", "street_name"]
    seen = require_commune(docs.filter(~F.col("load_id").startswith(SEED_LOADS))).filter(
        F.col("data.alertType").isNotNull() & (F.col("data.streetName") != ""))
    at, gap = F.unix_micros("ingest_ts"), gap_minutes * 60_000_000
    spans = (seen.select(F.col("data.alertType").alias("alert_type"), F.col("data.commune").alias("commune"),
                         F.col("data.streetName").alias("street_name"), F.floor(at / (gap / 2)).alias("span"),
                         F.col("data.idEvent").alias("alert"), at.alias("at"))
             .groupBy(*street, "span", "alert").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n")))
    in_order = Window.partitionBy(*street).orderBy("span")
    starts = (spans.groupBy(*street, "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
              .withColumn("pause", F.col("first") - F.lag("last").over(in_order))
              .withColumn("started", F.max(F.when(F.col("pause").isNull() | (F.col("pause") > gap), F.col("first"))).over(in_order))
              .select(*street, "span", "started"))
    return (spans.join(starts, [*street, "span"]).groupBy(*street, F.timestamp_micros("started").alias("started"))
            .agg(F.timestamp_micros(F.max("last")).alias("ended"), F.sum("n").alias("sightings"),
                 F.count_distinct("alert").alias("alerts")))


def unusual_commune_days(clean: DataFrame, least: int = 5, times: int = 3) -> DataFrame:
    """Days on which a commune had at least ``least`` clean events and ``times`` its daily mean.

    The mean is taken over all days on which any commune had an event. ``top_type`` is the day's
    most frequent type there, of equally frequent ones the first by its characters.
    """
    day = F.substring("timestamp", 1, 10).try_cast("date")
    types = clean.groupBy("commune", day.alias("day"), "type").agg(F.count(F.lit(1)).alias("n")).where("day is not null")
    days = types.groupBy("commune", "day").agg(F.sum("n").alias("count"), F.min_by("type", F.struct(-F.col("n"), "type")).alias("top_type"))
    # One row; a commune has a row per day at most.
    all_days = types.agg(F.count_distinct("day").alias("__days"))
    totals = days.withColumn("__total", F.sum("count").over(Window.partitionBy("commune"))).crossJoin(F.broadcast(all_days))
    return (totals.where((F.col("count") >= least) & (F.col("count") * F.col("__days") >= times * F.col("__total")))
            .select("commune", "day", "count", (F.col("__total") / F.col("__days")).alias("daily_mean"), "top_type"))


def feed_point_yield(bodies: DataFrame) -> DataFrame:
    """What each polled map point contributes: its bodies, those without alerts, the distinct alert
    ids it delivered, those that no other point delivered, and those it delivered first.

    The first sighting of an id is in the body with the smallest landed time, then body id.
    """
    reason = feed.reject_reason(F.col("__payload"))
    points = feed.with_payload(bodies).groupBy("point_id").agg(F.count(F.lit(1)).alias("bodies"), F.count(reason).alias("bodies_without_alerts"))
    alerts = feed.parse_feed_alerts(bodies, keep=("body_id", "landed_ts", "point_id")).where("id is not null")
    # Per id, one entry for each point that delivered it; the map has a fixed number of points.
    sources = (alerts.groupBy("id", "point_id").agg(F.min(F.struct("landed_ts", "body_id")).alias("seen"))
               .groupBy("id").agg(F.array_sort(F.collect_list(F.struct("seen", "point_id"))).alias("points")))
    delivered = sources.select(F.size("points").alias("n"), F.posexplode("points").alias("pos", "point")).groupBy("point.point_id").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if(F.col("n") == 1).alias("only_here"), F.count_if(F.col("pos") == 0).alias("first_here"))
    return points.join(delivered, "point_id", "left").na.fill(0, ["alerts", "only_here", "first_here"])


def alert_history(docs: DataFrame, span_minutes: int = 60) -> DataFrame:
    """How each alert changed while it was on the map: one row per version of its subtype and description.

    A version starts at the alert's first document and wherever one of the two differs from the document
    before it, in order of ingest time and doc id; null counts as ``''``. ``valid_to`` is null for the
    latest version. Documents without an alert id are left out.

    An alert can own a large share of the store, so its documents are first reduced to stretches without a
    change within spans of ``span_minutes``. Only one row per alert and span is looked at in sequence, to
    find how many versions began before the span and whether its first stretch goes on with an earlier one.
    """
    span, value = ["idEvent", "span"], ["alert_subtype", "description"]
    seen = docs.where("data.idEvent is not null").select(
        F.col("data.idEvent").alias("idEvent"), F.floor(F.unix_micros("ingest_ts") / (span_minutes * 60_000_000)).alias("span"),
        "ingest_ts", "doc_id", F.coalesce("data.alertSubtype", F.lit("")).alias("alert_subtype"),
        F.coalesce("data.description", F.lit("")).alias("description"))
    in_span = Window.partitionBy(*span).orderBy("ingest_ts", "doc_id")
    changed = F.coalesce(F.struct(*value) != F.lag(F.struct(*value)).over(in_span), F.lit(True))
    stretches = (seen.withColumn("changed", changed.cast("int")).withColumn("stretch", F.sum("changed").over(in_span))
                 .groupBy(*span, "stretch", *value).agg(F.min("ingest_ts").alias("since"), F.count(F.lit(1)).alias("n")))
    in_order = Window.partitionBy("idEvent").orderBy("span")
    spans = (stretches.groupBy(*span).agg(F.max("stretch").alias("started"), F.min_by(F.struct(*value), "stretch").alias("first"),
                                          F.max_by(F.struct(*value), "stretch").alias("last"))
             .withColumn("goes_on", F.coalesce(F.col("first") == F.lag("last").over(in_order), F.lit(False)).cast("int"))
             .withColumn("before", F.sum(F.col("started") - F.col("goes_on")).over(in_order) - F.col("started"))
             .select(*span, "goes_on", "before"))
    version = F.col("before") + F.col("stretch")
    starts = (F.col("stretch") > 1) | (F.col("goes_on") == 0)
    # Where a version starts, the one before it ends.
    part = F.struct(version.alias("version"), *value, F.col("since").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"), "n")
    end = F.struct((version - 1).alias("version"), *[F.lit(None).cast("string").alias(c) for c in value],
                   F.lit(None).cast("timestamp").alias("valid_from"), F.col("since").alias("valid_to"), F.lit(0).cast("long").alias("n"))
    parts = stretches.join(spans, span).select("idEvent", F.inline(F.array_compact(F.array(part, F.when(starts, end)))))
    return parts.where("version > 0").groupBy("idEvent", F.col("version").cast("int").alias("version")).agg(
        *[F.max(c).alias(c) for c in value], F.min("valid_from").alias("valid_from"),
        F.max("valid_to").alias("valid_to"), F.sum("n").alias("sightings"))
