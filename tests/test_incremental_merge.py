"""Merging loads one by one against a plain upsert, on random loads made up for the test."""

import datetime as dt
import os
import random
import re

from pyspark.sql import functions as F

from roadwatch.plans import incremental
from roadwatch.schemas import DOC_DATA

T0 = dt.datetime(2025, 6, 2, 20)


def documents(spark, rows):
    """Documents of (doc_id, load_id, hours after T0, alert id); alerts without a commune are invalid."""
    table = spark.createDataFrame([(i, load, T0 + dt.timedelta(hours=h), alert) for i, load, h, alert in rows],
                                  "doc_id long, load_id string, ingest_ts timestamp, alert string")
    values = {"idEvent": F.col("alert"), "alertType": F.lit("JAM"), "country": F.lit("CL"), "timestamp": F.col("ingest_ts"),
              "commune": F.when(F.col("alert") != "nowhere", "Buin")}
    data = F.struct(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in DOC_DATA.fields])
    return table.select("doc_id", "load_id", "ingest_ts", F.lit("").alias("type"), data.alias("data"),
                        F.lit(None).cast("timestamp").alias("createdAt"))


def upserts(rows):
    """The clean table after each load, by load, in load order."""
    first, table, after = {}, {}, {}
    for _, load, h, _ in rows:
        first[load] = min(first.get(load, h), h)
    for load in sorted(first, key=lambda x: (first[x], x)):
        for doc_id, own, h, alert in rows:
            if own == load and alert != "nowhere" and (alert not in table or (h, doc_id) < table[alert]):
                table[alert] = (h, doc_id)
        after[load] = (first[load], {a: i for a, (_, i) in table.items()})
    return after


def test_the_table_is_readable_as_of_every_load(spark, scratch_dir):
    rng = random.Random(5)
    rows = [(i, f"load-{rng.randint(0, 11):02d}", rng.randint(0, 90), rng.choice(["a", "b", "c", "d", "e", "nowhere"])) for i in range(120)]
    late = {"load-03", "load-07"}
    table = os.path.join(scratch_dir, "clean")
    read = lambda *at: {r["id"]: r["doc_id"] for r in incremental.read_clean(spark, table, *at).collect()}
    # Two loads turn up after the others were merged; in the end their order makes no difference.
    incremental.merge_loads(documents(spark, [r for r in rows if r[1] not in late]), table)
    assert read() == list(upserts([r for r in rows if r[1] not in late]).values())[-1][1]
    incremental.merge_loads(documents(spark, [r for r in rows if r[1] in late]), table)
    after = upserts(rows)
    assert read() == list(after.values())[-1][1]
    for load, (hours, expected) in after.items():
        assert read(load, T0 + dt.timedelta(hours=hours)) == expected, load


def test_merging_again_adds_nothing(spark, scratch_dir):
    table = os.path.join(scratch_dir, "clean")
    docs = documents(spark, [(1, "x", 5, "a"), (2, "x", 3, "a"), (3, "y", 9, "a"), (4, "y", 9, "b"), (5, "w", 1, "nowhere")])
    incremental.merge_loads(docs, table)
    before = sorted(map(tuple, spark.read.parquet(table).collect()))
    assert len(before) == 2
    incremental.merge_loads(docs, table)
    incremental.merge_loads(docs.limit(0), table)
    assert sorted(map(tuple, spark.read.parquet(table).collect())) == before


def test_only_keys_and_times_are_compared(spark):
    docs = documents(spark, [(1, "x", 5, "a"), (2, "x", 3, "a"), (3, "y", 9, "a"), (4, "y", 9, "b")])
    order = incremental.load_order(docs).withColumnRenamed("first_ingest_ts", "load_ts")
    changes = incremental.changed_copies(incremental.valid_store_rows(docs, keep=("load_id",)), order)
    assert sorted((r["id"], r["load_id"], r["doc_id"]) for r in changes.collect()) == [("a", "x", 2), ("b", "y", 4)]
    execution = changes._jdf.queryExecution()
    plan = execution.explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moved = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert moved and not any(c in columns for columns in moved for c in ("commune", "street", "description", "latitude"))
