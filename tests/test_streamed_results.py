"""Streamed result tables against the batch analysis of the same bodies, all made up for the test."""

import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F

from roadwatch.plans import batch, ingest
from roadwatch.schemas import FEED_BODY
from roadwatch.streaming import results

T0 = dt.datetime(2025, 6, 2, 20)


def bodies(spark, seed):
    rng, rows = random.Random(seed), []
    for i in range(40):
        alerts = [{"id": f"a{rng.randint(0, 9)}", "type": rng.choice(["JAM", "HAZARD"]), "city": rng.choice(["Buin", "Ñuñoa", ""]),
                   "pubMillis": 1748896536242 + 3_600_000 * rng.randint(0, 30)} for _ in range(rng.randint(0, 4))]
        text = "<html>" if i % 9 == 0 else json.dumps({"alerts": alerts})
        # Landed times repeat, so that the body id and the position decide as well.
        rows.append((i, "f", 0, T0 + dt.timedelta(hours=rng.randint(0, 12)), text))
    return spark.createDataFrame(rows, FEED_BODY)


def rows_of(table):
    return sorted((r["result_table"], r["group_key"], r["count"]) for r in table.collect())


def test_streamed_tables_equal_the_batch_analysis(spark, scratch_dir):
    landing, output, checkpoint = (os.path.join(scratch_dir, n) for n in ("landing", "out", "checkpoint"))
    os.makedirs(landing)
    table = bodies(spark, 3)
    assert rows_of(results.read_result_tables(spark, output)) == [("valid_hour_count", "ALL", 0)]
    # Later bodies arrive first; every part is a run of its own that goes on from the checkpoint.
    for part in ("landed_ts >= '2025-06-03 02:00:00'", "landed_ts < '2025-06-03 02:00:00'", "false"):
        table.where(part).repartition(2).write.mode("append").parquet(landing)
        results.stream_result_tables(spark, landing, output, checkpoint, max_files_per_trigger=1, available_now=True).awaitTermination()
    docs = ingest.feed_documents(table, "x").withColumn("createdAt", F.lit(None).cast("timestamp"))
    docs = docs.withColumn("doc_id", F.col("origin.body_id") * 1000 + F.col("origin.alert_pos"))
    expected = rows_of(batch.store_to_results(docs, os.path.join(scratch_dir, "batch")))
    assert rows_of(results.read_result_tables(spark, output)) == expected and len(expected) > 10
    # A new checkpoint over the same folders counts afresh.
    results.stream_result_tables(spark, landing, output, checkpoint + "-2", available_now=True).awaitTermination()
    assert rows_of(results.read_result_tables(spark, output)) == expected


def test_an_alert_leaves_the_groups_of_its_latest_first_copy(spark):
    log = spark.createDataFrame([("a", 9, 1, 0, "old", False, 0), ("b", 9, 1, 1, "other", False, 0), ("a", 5, 2, 0, "middle", True, 1),
                                 ("a", 3, 3, 0, "new", True, 2), ("c", 3, 3, 1, "fresh", False, 2)], results._FIRST)
    changes = lambda n: sorted(map(tuple, results.group_changes(log, n).collect()))
    assert changes(0) == [("old", 1), ("other", 1)]
    assert changes(1) == [("middle", 1), ("old", -1)]
    assert changes(2) == [("fresh", 1), ("middle", -1), ("new", 1)]


def test_conditions_on_alerts_do_not_parse_them_again(spark):
    plan = results.alert_copies(bodies(spark, 1))._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if line.strip(" :+-").startswith("Filter")]
    assert filters and not any("from_json" in line for line in filters)
