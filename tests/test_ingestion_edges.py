"""Feed bodies with damaged alerts, far times, very long lines, and streams that share a store."""

import json

import pytest
from pyspark.sql import functions as F

from roadwatch import session
from roadwatch.functions.tokens import tokens
from roadwatch.operators import normalize, search
from roadwatch.plans import ingest
from roadwatch.schemas import FEED_BODY
from roadwatch.sources import seedcsv, store
from roadwatch.streaming.ingest import stream_feed_bodies

# All bodies and alerts here are made up for these tests.
ALERT = {"id": "alert-1", "type": "JAM", "city": "Ñuñoa", "country": "CL", "pubMillis": 1748896536242}


def bodies(spark, *texts):
    rows = [(i, f"body-{i}", 0, None, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, FEED_BODY).withColumn("landed_ts", F.timestamp_seconds(F.lit(1748900000)))


def test_far_publication_times_are_kept(spark):
    far = 1748896536242000
    time = spark.range(1).select(F.unix_millis(normalize.publication_time(F.lit(far), F.current_timestamp()))).first()[0]
    assert time == far


def test_a_load_of_bad_bodies_only_is_empty(spark, scratch_dir):
    path = ingest.load_feed_bodies(bodies(spark, "<html>", "{}"), f"{scratch_dir}/store", f"{scratch_dir}/rejects", "load-1")
    assert ingest.load_documents(spark, path).count() == 0


def test_streams_that_share_a_store_keep_their_loads(spark, scratch_dir):
    for name in ("one", "two"):
        bodies(spark, json.dumps({"alerts": [{**ALERT, "id": name}]})).write.parquet(f"{scratch_dir}/landing-{name}")
        stream_feed_bodies(spark, f"{scratch_dir}/landing-{name}", f"{scratch_dir}/store", f"{scratch_dir}/progress-{name}",
                           available_now=True).awaitTermination()
    found = store.read_store(spark, f"{scratch_dir}/store").select("data.idEvent").collect()
    assert sorted(r[0] for r in found) == ["one", "two"]


def test_long_lines_and_names_are_read(spark):
    line = "a" + "," * 200_000
    lines = spark.createDataFrame([("f", 1, line), ("f", 2, '"x","y')], "file_name string, line_no int, line string")
    states = seedcsv.quote_state(lines).orderBy("line_no").collect()
    assert [r["ends_in_quote"] for r in states] == [False, True]
    name = ".".join(["av"] * 200_000)
    assert spark.createDataFrame([(name,)], "t string").select(F.size(tokens(F.col("t")))).first()[0] == 1


def test_a_cluster_needs_a_shared_folder(monkeypatch):
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()

        class conf:
            get = staticmethod(lambda key, default: default)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_dir(Session())


def test_search_documents_rejects_unknown_parameters(spark):
    docs = spark.createDataFrame([], "doc_id long")
    with pytest.raises(ValueError, match="street"):
        search.search_documents(docs, street="los peumos")
