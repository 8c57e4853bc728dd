"""Result tables that stay current while feed bodies stream in.

An alert counts once, by its earliest valid copy, and copies arrive in any order. So the stream
keeps the earliest copy of every alert id in its state, with the groups it counts in. Each
micro-batch logs the copies that became the earliest ones. A new alert adds one to each of its
groups; an earlier copy of a known one also takes one back from the groups of the copy before it,
which the log still has. These changes are logged too, in a folder that a replay overwrites, and
the tables are their sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.operators import counts, dedup, flatten, hours, normalize, validate
from roadwatch.plans import batch as analysis
from roadwatch.session import join, path_exists, shared_dir
from roadwatch.sources import feed

_RANK = ["at", "body_id", "alert_pos"]
_FIRST = "id string, at long, body_id long, alert_pos int, groups string, known boolean, batch long"
_GROUPS = "array<struct<t: string, k: string>>"


def alert_copies(bodies: DataFrame) -> DataFrame:
    """``id``, rank (``at``, ``body_id``, ``alert_pos``) and result-table ``groups`` of every valid
    alert of the landed bodies."""
    alerts = feed.parse_feed_alerts(bodies, keep=("body_id", "landed_ts"))
    docs = normalize.normalize_alerts(alerts, F.col("landed_ts"), keep=("body_id", "alert_pos"))
    docs = validate.require_commune(docs.withColumn("createdAt", F.lit(None).cast("timestamp")))
    flat = flatten.flatten_documents(docs, keep=("ingest_ts", "body_id", "alert_pos"))
    valid = hours.with_hour(validate.valid_flat_events(flat))
    groups = F.to_json(F.filter(counts.result_keys(), lambda g: g["k"].isNotNull()))
    return valid.select("id", F.unix_micros("ingest_ts").alias("at"), "body_id", "alert_pos", groups.alias("groups"))


def new_firsts(copies: DataFrame) -> DataFrame:
    """The copies of a stream that became the earliest ones of their alerts in this micro-batch, and
    whether the alert was ``known`` before.

    The state keeps when each alert and its earliest copy came; all rows of a micro-batch, and of its
    replay, have the same current time."""
    first = F.min(F.struct(*_RANK, "groups", "came")).alias("first")
    kept = copies.withColumn("came", F.current_timestamp()).groupBy("id").agg(first, F.min("came").alias("known_since"))
    return kept.where(F.col("first.came") == F.current_timestamp()).select(
        "id", *[F.col("first." + c).alias(c) for c in [*_RANK, "groups"]],
        (F.col("known_since") < F.current_timestamp()).alias("known"))


def group_changes(firsts: DataFrame, batch_id: int) -> DataFrame:
    """What the new earliest copies of a micro-batch change in the log ``firsts``: ``groups`` that gain an
    alert, and groups that lose it."""
    new = firsts.where(F.col("batch") == batch_id)
    gained = new.select("groups", F.lit(1).alias("change"))
    moved = new.where("known").select("id")
    if moved.isEmpty():  # nearly always: then the log needn't be searched
        return gained
    before = dedup.first_per_key(firsts.where(F.col("batch") < batch_id).join(moved, "id", "left_semi"), ["id"], [*_RANK, "groups"])
    return gained.unionAll(before.select("groups", F.lit(-1).alias("change")))


def stream_result_tables(spark: SparkSession, landing: str, output: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = False,
                         interval: str | None = None) -> StreamingQuery:
    """Start keeping the result tables under ``output/results`` current with the bodies landing in
    ``landing``. Bad bodies and invalid alerts add nothing.

    The result depends neither on batch sizes nor on the order of arrival, and a restart from the
    checkpoint neither loses nor repeats an alert. A new checkpoint starts counting afresh."""
    shared_dir(spark)

    def write_batch(firsts: DataFrame, batch_id: int) -> None:
        session = firsts.sparkSession
        query = f"query={session.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        copies, log = join(output, "firsts", query), join(output, "changes", query)
        firsts.write.mode("overwrite").parquet(join(copies, f"batch={batch_id:012d}"))
        moves = group_changes(session.read.schema(_FIRST).parquet(copies), batch_id)
        (moves.select(F.explode(F.from_json("groups", _GROUPS)).alias("g"), "change")
         .groupBy(F.col("g.t").alias("result_table"), F.col("g.k").alias("group_key")).agg(F.sum("change").alias("count"))
         .where("count != 0").write.mode("overwrite").parquet(join(log, f"batch={batch_id:012d}")))
        changes = session.read.schema("result_table string, group_key string, count long").parquet(log)
        current = (changes.select("result_table", "group_key", "count").unionByName(counts.no_valid_hours(session))
                   .groupBy("result_table", "group_key").agg(F.sum("count").alias("count"))
                   .where("count > 0 OR result_table = 'valid_hour_count'"))
        analysis.write_count_tables(current.checkpoint(), join(output, "results"))

    copies = alert_copies(feed.stream_landed_bodies(spark, landing, max_files_per_trigger, spread=True))
    w = (new_firsts(copies).writeStream.queryName("result_tables").outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint))
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval or "30 seconds")).start()


def read_result_tables(spark: SparkSession, output: str) -> DataFrame:
    """The current result tables as ``result_table, group_key, count``."""
    results = join(output, "results")
    return analysis.read_count_tables(spark, results) if path_exists(spark, results) else counts.no_valid_hours(spark)
