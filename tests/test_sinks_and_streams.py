"""Writers and streams: round trips, replacement, once-only imports, and streams that
stop and resume from their checkpoints. Inputs are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
from collections import Counter

from pyspark.sql import functions as F

from roadwatch.plans import incremental, ingest
from roadwatch.schemas import CSV_HEADER, FEED_BODY, FLAT_COLUMNS
from roadwatch.operators import textrepair
from roadwatch.sources import exports, seedcsv, store, textfiles
from roadwatch.streaming import ingest as stream_ingest
from roadwatch.streaming import running

T0 = dt.datetime(2025, 6, 2, 21, 0, 0)


def flat_rows(spark, values):
    return spark.createDataFrame([tuple(v) for v in values], ", ".join(f"`{c}` STRING" for c in FLAT_COLUMNS))


def header_of(path):
    first = sorted(f for f in os.listdir(path) if f.endswith(".csv"))[0]
    with open(os.path.join(path, first), newline="") as fh:
        return next(csv.reader(fh))


def test_export_round_trip_keeps_awkward_values(spark, scratch_dir):
    vals = [["a", "JAM", "", "Río Claro, Las Vertientes", " lead", "CL", "trail ", 'say "hi"\nnext line', "0", "0",
             "u", "2025-06-02T20:35:36.242Z"]]
    path = exports.export_events_csv(flat_rows(spark, vals), os.path.join(scratch_dir, "export"))
    back = exports.read_export_csv(spark, path).collect()
    expected = [None if v == "" else v for v in vals[0]]
    assert [list(r) for r in back] == [expected]
    assert header_of(path) == CSV_HEADER


def test_empty_export_is_header_only(spark, scratch_dir):
    path = exports.export_events_csv(flat_rows(spark, []), os.path.join(scratch_dir, "export"))
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert list(csv.reader(io.StringIO(text))) == [CSV_HEADER]


def test_appended_seed_files_read_back_intact(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "seed")
    a = [["a1", "JAM", "", "Buin", "Buin", "CL", "s", "hoyo grande, cuidado", "-70.1", "", "guest", "t1"]]
    b = [["a2", "HAZARD", "x", "Buin", "Buin", "CL", "s", 'lento, pista "2"\nsegunda', "", "", "u", "t2"]]
    exports.append_seed_csv(flat_rows(spark, a), folder)
    first_files = sorted(os.listdir(folder))
    exports.append_seed_csv(flat_rows(spark, b), folder)
    assert set(first_files) <= set(os.listdir(folder))
    for f in os.listdir(folder):
        if f.endswith(".csv"):
            data = open(os.path.join(folder, f), "rb").read()
            assert data == b"" or data.endswith(b"\n")
    back = seedcsv.read_seed_records(textfiles.read_numbered_lines(spark, folder)).select(*FLAT_COLUMNS).collect()
    expected = [tuple(None if v == "" else v for v in r) for r in a + b]
    assert Counter(tuple(r) for r in back) == Counter(expected)


def test_numbered_lines_across_splits(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "text")
    os.makedirs(folder)
    lines = [f"line {i:05d}" for i in range(4000)]
    with open(os.path.join(folder, "big.txt"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = textfiles.read_numbered_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r["line_no"], r["line"]) for r in got) == list(enumerate(lines, start=1))


def bodies(spark, rows):
    return spark.createDataFrame(rows, FEED_BODY)


def body(ids, pub=1748896536242):
    alerts = ",".join(f'{{"id":"{i}","type":"JAM","city":"Buin","pubMillis":{pub}}}' for i in ids)
    return '{"alerts":[' + alerts + "]}"


def test_feed_load_rerun_replaces(spark, scratch_dir):
    b = bodies(spark, [(1, "f1", 0, T0, body(["a", "b"])), (2, "f2", 0, T0, "<html>rate limited</html>")])
    st = os.path.join(scratch_dir, "store")
    rej = os.path.join(scratch_dir, "rejects")
    ingest.load_feed_bodies(b, st, rej, "load-1")
    ingest.load_feed_bodies(b, st, rej, "load-1")
    ingest.load_feed_bodies(b.limit(1), st, rej, "load-2")
    docs = store.read_store(spark, st)
    assert Counter(r["load_id"] for r in docs.collect()) == {"load-1": 2, "load-2": 2}
    assert docs.select("doc_id").distinct().count() == 4
    assert [r["reason"] for r in spark.read.parquet(rej).collect()] == ["not_json"]


def test_seed_import_runs_once_per_file(spark, scratch_dir):
    lines = spark.createDataFrame([("f1", 1, "a,JAM,,Buin,,CL,s,,1,2,u,2025-06-02T20:00:00Z"), ("f1", 2, "b,JAM")],
                                  "file_name STRING, line_no INT, line STRING")
    st, reg = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "registry")
    t = F.lit("2025-09-02 00:00:00").cast("timestamp")
    assert ingest.import_seed_lines(lines, st, reg, t, "seed-1") is not None
    assert ingest.import_seed_lines(lines, st, reg, t, "seed-2") is None
    more = lines.unionByName(spark.createDataFrame([("f2", 1, "c,HAZARD")], "file_name STRING, line_no INT, line STRING"))
    assert ingest.import_seed_lines(more, st, reg, t, "seed-3") is not None
    assert Counter(r["load_id"] for r in store.read_store(spark, st).collect()) == {"seed-1": 2, "seed-3": 1}


def test_incremental_merge_equals_rebuild(spark, scratch_dir):
    b1 = bodies(spark, [(1, "f", 0, T0, body(["a", "b"]))])
    b2 = bodies(spark, [(2, "f", 0, T0 - dt.timedelta(days=40), body(["a", "c"], pub=1740000000000))])
    st = os.path.join(scratch_dir, "store")
    ingest.load_feed_bodies(b1, st, os.path.join(scratch_dir, "r"), "late")
    ingest.load_feed_bodies(b2, st, os.path.join(scratch_dir, "r"), "early")
    docs = store.read_store(spark, st)
    clean, versions = incremental.merge_waves(docs, os.path.join(scratch_dir, "clean"))
    rebuild = incremental.merge_into_clean(None, docs)
    assert sorted(clean.collect()) == sorted(rebuild.collect())
    assert len(versions) == 2
    twice = incremental.merge_into_clean(clean, docs)
    assert sorted(twice.collect()) == sorted(clean.collect())
    assert {r["id"]: r["timestamp"][:7] for r in clean.collect()}["a"] == "2025-02"


def land(spark, landing, rows):
    bodies(spark, rows).coalesce(1).write.mode("append").parquet(landing)


def test_running_counts_survive_restarts(spark, scratch_dir):
    landing, out, ck = (os.path.join(scratch_dir, n) for n in ("landing", "out", "ck"))
    land(spark, landing, [(1, "f1", 0, T0, body(["a", "b"]))])
    for kind in running.RUNNING:
        running.start_running(spark, kind, landing, os.path.join(out, kind), os.path.join(ck, kind),
                              available_now=True).awaitTermination()
    land(spark, landing, [(2, "f2", 0, T0 + dt.timedelta(hours=1), body(["a"], pub=0))])
    for kind in running.RUNNING:
        running.start_running(spark, kind, landing, os.path.join(out, kind), os.path.join(ck, kind),
                              available_now=True).awaitTermination()
    types = {r["alert_type"]: r["count"] for r in running.read_running(spark, "type_counts", os.path.join(out, "type_counts")).collect()}
    assert types == {"JAM": 3}
    hours = {r["hour"]: r["count"] for r in running.read_running(spark, "hour_counts", os.path.join(out, "hour_counts")).collect()}
    assert hours == {20: 2, 22: 1}
    first = {r["idEvent"]: r for r in running.read_running(spark, "first_sightings", os.path.join(out, "first_sightings")).collect()}
    assert first["a"]["sightings"] == 2 and first["a"]["first_landed_ts"] == T0
    assert first["a"]["last_landed_ts"] == T0 + dt.timedelta(hours=1)
    assert first["a"]["timestamp"] == dt.datetime(2025, 6, 2, 20, 35, 36, 242000)
    assert running.read_running(spark, "rejected_bodies", os.path.join(out, "rejected_bodies")).count() == 0


def test_bodies_of_one_landed_file_are_parsed_by_many_tasks(spark, scratch_dir):
    landing, found = os.path.join(scratch_dir, "landing"), []
    land(spark, landing, [(i, "f", 0, T0, body([f"a{i}"])) for i in range(40)])

    def tasks(batch, _):
        found.append(batch.select(F.spark_partition_id().alias("task")).distinct().count())

    (running.stream_documents(spark, landing).writeStream.foreachBatch(tasks).trigger(availableNow=True)
     .option("checkpointLocation", os.path.join(scratch_dir, "ck")).start().awaitTermination())
    assert len(found) == 1 and found[0] >= spark.sparkContext.defaultParallelism


def test_running_rejected_bodies(spark, scratch_dir):
    landing, out, ck = (os.path.join(scratch_dir, n) for n in ("landing", "out", "ck"))
    land(spark, landing, [(1, "f1", 3, T0, "<html>rate limited</html>"), (2, "f2", 3, T0, "{}"),
                          (3, "f3", 4, T0, body(["a"]))])
    running.start_running(spark, "rejected_bodies", landing, out, ck, available_now=True).awaitTermination()
    land(spark, landing, [(4, "f4", 3, T0, ""), (5, "f5", 4, T0, '{"alerts":[]}')])
    running.start_running(spark, "rejected_bodies", landing, out, ck, available_now=True).awaitTermination()
    got = {(r["reason"], r["point_id"]): r["bodies"] for r in running.read_running(spark, "rejected_bodies", out).collect()}
    assert got == {("not_json", 3): 2, ("no_alert_array", 3): 1, ("empty_alerts", 4): 1}


def test_seed_stream_imports_each_file_once(spark, scratch_dir):
    folder, st, ck = (os.path.join(scratch_dir, n) for n in ("seed", "store", "ck"))
    os.makedirs(folder)
    with open(os.path.join(folder, "one.csv"), "w") as fh:
        fh.write('ID,TYPE\na,JAM,,Buin,,CL,s,"two\nlines",1,2,u,2025-06-02T20:00:00Z\n')
    t = F.lit("2025-09-02 00:00:00").cast("timestamp")
    stream_ingest.stream_seed_files(spark, folder, st, ck, t).awaitTermination()
    with open(os.path.join(folder, "two.csv"), "w") as fh:
        fh.write("b,HAZARD\n")
    stream_ingest.stream_seed_files(spark, folder, st, ck, t).awaitTermination()
    stream_ingest.stream_seed_files(spark, folder, st, ck, t).awaitTermination()
    docs = store.read_store(spark, st)
    got = sorted((r["origin"]["file_name"].rsplit("/", 1)[-1], r["origin"]["line_no"], r["data"]["description"])
                 for r in docs.collect())
    assert got == [("one.csv", 2, "two\nlines"), ("two.csv", 1, "")]


def test_file_readers(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "files")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write('ID,TYPE\nx,JAM,,"Río Claro, Las Vertientes"\ny,HAZARD,,Buin,,CL,s,,1,2,u,2025-06-02T20:00:00Zalert-3,JAM\n')
    seed_rows = seedcsv.read_seed_folder(spark, folder).collect()
    assert sorted((r["line_no"], r["id"], r["commune"]) for r in seed_rows) == [
        (2, "x", "Río Claro, Las Vertientes"), (3, "y", "Buin")]
    assert seedcsv.read_seed_folder(spark, os.path.join(scratch_dir, "missing")).count() == 0
    plain = textrepair.read_flat_files(spark, folder).collect()
    assert sorted(r["line_no"] for r in plain) == [1, 2, 3]
    repaired = textrepair.read_flat_files(spark, folder, repair=True).collect()
    assert sorted((r["line_no"], r["piece"], r["id"]) for r in repaired) == [(2, 0, "x"), (3, 0, "y"), (3, 1, "alert-3")]


def test_hourly_result_table_is_written_in_hour_order(spark, scratch_dir):
    from roadwatch.plans import batch
    rows = [(i, f"a{i}", "JAM", None, "Buin", "Buin", "CL", None, None, "0", "0", "u", f"2025-06-02T{h:02d}:00:00Z")
            for i, h in enumerate([9, 10, 10, 10, 2])]
    clean = spark.createDataFrame(rows, "ingest_seq BIGINT, " + ", ".join(f"`{c}` STRING" for c in FLAT_COLUMNS))
    batch.write_result_tables(clean, os.path.join(scratch_dir, "results"))
    path = os.path.join(scratch_dir, "results", "hourly_analysis")
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert text.split() == ["2,1", "9,1", "10,3"]


def test_hour_sample_has_the_lowest_ids(spark, scratch_dir):
    """Whatever the order of the events; missing ids come first, and few or no events are fine."""
    from roadwatch.plans import batch

    def sample(name, ids):
        clean = flat_rows(spark, [(i, "JAM", None, "Buin", "Buin", "CL", None, None, "0", "0", "u", f"2025-06-02T{n:02d}:00:00Z")
                                  for n, i in enumerate(ids)])
        batch.write_result_tables(clean, os.path.join(scratch_dir, name))
        path = os.path.join(scratch_dir, name, batch.HOUR_SAMPLE_TABLE)
        return [int(r["hour"]) for r in exports.read_table_csv(spark, path, "time STRING, hour STRING").collect()]

    assert sample("many", ["z", "y", "x", "w", "é", "b", None, "a", "ñ", "c"]) == [3, 5, 6, 7, 9]
    assert sample("missing", [None] * 5 + ["a"]) == [0, 1, 2, 3, 4]
    assert sample("few", ["b", "a"]) == [0, 1] and sample("none", []) == []


def test_small_table_is_written_by_one_job(spark, scratch_dir):
    """The task that writes the file also sorts it."""
    table = spark.createDataFrame([(str(i % 7), i) for i in range(50)], "group_key STRING, count BIGINT").repartition(3).checkpoint()
    spark.sparkContext.setJobGroup("small table", "")
    exports.write_table_csv(table, os.path.join(scratch_dir, "table"), [F.desc("count")])
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("small table")) == 1
    files = [f for f in os.listdir(os.path.join(scratch_dir, "table")) if f.endswith(".csv")]
    text = open(os.path.join(scratch_dir, "table", *files)).read()
    assert [int(line.split(",")[1]) for line in text.split()] == [*range(49, -1, -1)]
