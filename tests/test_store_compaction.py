"""Compaction of the event store, on small loads made up for the test."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from roadwatch.schemas import DOC_DATA
from roadwatch.sources import store

T0 = dt.datetime(2025, 6, 2, 20)


def load(spark, path, load_id, ids, city=None):
    schema = "doc_id long, ingest_ts timestamp, type string, city string"
    rows = spark.createDataFrame([(i, T0 + dt.timedelta(days=i % 3), "", city) for i in ids], schema)
    data = F.struct(*[(F.col("city") if f.name == "city" else F.lit(None)).cast(f.dataType).alias(f.name) for f in DOC_DATA.fields])
    return store.append_load(rows.withColumn("data", data), path, load_id)


def documents(spark, path):
    return sorted((r["load_id"], r["doc_id"], r["type"], r["data"]["city"], r["event_date"]) for r in store.read_store(spark, path).collect())


def files_read(spark, path):
    return {f.rsplit("/", 2)[-2]: 1 for f in store.read_store(spark, path).inputFiles()}, len(store.read_store(spark, path).inputFiles())


def test_compaction_keeps_documents_and_leaves_few_files(spark, scratch_dir):
    path = os.path.join(scratch_dir, "store")
    for k in range(6):
        load(spark, path, f"poll-{k}", range(10 * k, 10 * k + 6), "x" if k % 2 else "x" * k)
    before = documents(spark, path)
    assert store.compact_store(spark, path) and documents(spark, path) == before
    dates, files = files_read(spark, path)
    assert len(dates) == 3 and files == 3
    # Nothing new: nothing is written.
    assert not store.compact_store(spark, path)
    assert len(os.listdir(os.path.join(path, store.VERSIONS))) == 1


def test_a_load_written_again_replaces_only_itself(spark, scratch_dir):
    path = os.path.join(scratch_dir, "store")
    for load_id, ids in {"a": [1, 2], "b": [3, 4], "c": [5]}.items():
        load(spark, path, load_id, ids)
    store.compact_store(spark, path)
    load(spark, path, "b", [3], "again")
    load(spark, path, "c", [])
    load(spark, path, "d", [7])
    expected = [("a", 1, None), ("a", 2, None), ("b", 3, "again"), ("d", 7, None)]
    short = lambda: [(l, i, c) for l, i, _, c, _ in documents(spark, path)]
    assert short() == expected
    assert store.compact_store(spark, path) and short() == expected
    load(spark, path, "a", [1])
    assert short() == [expected[0], *expected[2:]]


def test_an_interrupted_compaction_changes_nothing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "store")
    load(spark, path, "a", range(9))
    before = documents(spark, path)
    store.compact_store(spark, path)
    load(spark, path, "b", [20])
    after = documents(spark, path)
    # A second version whose files are only partly written: the first one stays valid.
    part = glob.glob(os.path.join(path, store.VERSIONS, "000001", "documents", "event_date=*", "*.parquet"))[0]
    broken = os.path.join(path, store.VERSIONS, "000002", "documents", "event_date=2025-06-02")
    os.makedirs(broken)
    with open(part, "rb") as source, open(os.path.join(broken, "part-0.parquet"), "wb") as target:
        target.write(source.read())
    assert len(after) == len(before) + 1 and documents(spark, path) == after
    assert store.compact_store(spark, path) and documents(spark, path) == after
    assert store.latest_version(spark, path).endswith("000003")


def test_large_dates_are_spread_over_files(spark, scratch_dir):
    path = os.path.join(scratch_dir, "store")
    load(spark, path, "a", range(0, 300, 3))
    store.compact_store(spark, path, rows_per_file=10)
    assert len(documents(spark, path)) == 100
    placed = spark.read.parquet(os.path.join(store.latest_version(spark, path), "documents"))
    assert placed.select(F.input_file_name()).distinct().count() > 1


def test_withdrawn_loads_leave_the_store(spark, scratch_dir):
    chosen = F.col("load_id").startswith("seed-")
    for compacted in (False, True):
        path = os.path.join(scratch_dir, str(compacted))
        load(spark, path, "seed-1", [1, 2])
        load(spark, path, "poll-seed-1", [3])
        if compacted:
            store.compact_store(spark, path)
            load(spark, path, "seed-2", [4])
        left = [("poll-seed-1", 3, None)]
        assert store.withdraw_loads(spark, path, chosen) == 1 + compacted
        assert store.withdraw_loads(spark, path, chosen) == 0
        assert [(l, i, c) for l, i, _, c, _ in documents(spark, path)] == left
        # The next compaction leaves them out for good, and a load may return.
        store.compact_store(spark, path)
        load(spark, path, "seed-1", [9])
        assert [(l, i, c) for l, i, _, c, _ in documents(spark, path)] == [*left, ("seed-1", 9, None)]


def test_hiding_loads_moves_no_documents(spark, scratch_dir):
    path = os.path.join(scratch_dir, "store")
    for load_id, ids in {"a": [1, 2], "b": [3, 4]}.items():
        load(spark, path, load_id, ids)
    store.compact_store(spark, path)
    store.withdraw_loads(spark, path, F.col("load_id") == "a")
    plan = store.read_store(spark, path)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert [i for _, i, *_ in documents(spark, path)] == [3, 4]
