"""The whole way from raw input to result tables, run again and again on rows made up for the test."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadwatch.plans import collect
from roadwatch.schemas import FEED_BODY
from roadwatch.sources import store

T0 = dt.datetime(2025, 6, 2, 20)


def seed_lines(spark, *files):
    return spark.createDataFrame([(f, 1, f"{f}-a,JAM,,Buin,,CL,s,,1,2,u,2025-06-02T20:00:00Z") for f in files]
                                 + [(f, 2, "both,HAZARD,,Paine,,CL,s,,1,2,u,2025-06-02T20:00:00Z") for f in files],
                                 "file_name STRING, line_no INT, line STRING")


def bodies(spark, *ids):
    text = '{{"alerts":[{{"id":"b{}","type":"JAM","city":"Buin","pubMillis":1748896536242}},{{"id":"both","type":"JAM","city":"Buin"}}]}}'
    return spark.createDataFrame([(i, "f", 0, T0, "<html>" if i == 9 else text.format(i)) for i in ids], FEED_BODY)


def rows_of(table):
    return sorted((r["result_table"], r["group_key"], r["count"]) for r in table.collect())


def test_later_runs_store_only_what_is_new(spark, scratch_dir):
    root, fresh = os.path.join(scratch_dir, "root"), os.path.join(scratch_dir, "fresh")
    run = lambda files, ids, to: rows_of(collect.collect_and_analyze(seed_lines(spark, *files), bodies(spark, *ids), to, F.lit("2025-09-02").cast("timestamp")))
    first = run(["f1"], [1, 9], root)
    assert ("event_counts", "JAM", 3) in first and ("comuna_analysis", "Buin", 3) in first
    held = lambda: Counter(r["load_id"].split("-")[0] for r in store.read_store(spark, os.path.join(root, "store")).collect())
    assert held() == {"seed": 2, "feed": 2}
    assert run(["f1"], [1, 9], root) == first and held() == {"seed": 2, "feed": 2}
    later = run(["f1", "f2"], [1, 2, 9], root)
    assert held() == {"seed": 4, "feed": 4} and later == run(["f1", "f2"], [1, 2, 9], fresh)


def test_an_interrupted_load_is_written_again_as_it_was(spark, scratch_dir):
    register, written = os.path.join(scratch_dir, "register"), []

    def write(own, load_id):
        written.append((load_id, sorted(r["body_id"] for r in own.collect())))
        if len(written) == 1:
            raise OSError("made up for the test")

    with pytest.raises(OSError):
        collect.store_new(bodies(spark, 1, 2), "body_id", register, "feed", write)
    assert collect.store_new(bodies(spark, 1, 2, 3), "body_id", register, "feed", write) == 2
    assert written[0] == written[1] and written[1][1] == [1, 2] and written[2][1] == [3]
    assert collect.store_new(bodies(spark, 1, 2, 3), "body_id", register, "feed", write) == 0
