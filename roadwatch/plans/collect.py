"""From raw input to result tables in one lasting folder that later runs extend.

A register lists which seed file or feed body belongs to which load. It is written before the
load itself, and the load is marked as stored afterwards. So a run that is interrupted in between
is made good by the next one: it writes that load again, from the same items, before it stores
anything new.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.plans import batch, ingest
from roadwatch.session import join, path_exists
from roadwatch.sources import seedcsv, store

#: Of copies with equal ingest time, seed records come first, then feed alerts, each as they lie.
ORDER = ("ingest_ts", "from_feed", "file_name", "line_no", "body_id", "alert_pos")


def store_new(items: DataFrame, key: str, register: str, name: str, write: Callable[[DataFrame, str], object]) -> int:
    """Give the items whose ``key`` the register doesn't list to ``write``, with the id of a new
    load, and list them. Returns how many loads were written, interrupted ones included."""
    spark = items.sparkSession
    planned, stored = join(register, "planned"), join(register, "stored")
    left, keys = [], items.select(key).distinct()
    if path_exists(spark, planned):
        listed = spark.read.parquet(planned)
        loads = listed.select("load_id").distinct()
        if path_exists(spark, stored):
            loads = loads.join(spark.read.parquet(stored), "load_id", "left_anti")
        # At most the loads of interrupted runs.
        left = [r["load_id"] for r in loads.collect()]
        keys = keys.join(listed, key, "left_anti")
    if not keys.isEmpty():
        left.append(f"{name}-{uuid.uuid4().hex[:12]}")
        keys.select(key, F.lit(left[-1]).alias("load_id")).write.mode("append").parquet(planned)
    for load_id in left:
        own = spark.read.parquet(planned).where(F.col("load_id") == load_id).select(key)
        write(items.join(own, key, "left_semi"), load_id)
        spark.createDataFrame([(load_id,)], "load_id string").write.mode("append").parquet(stored)
    return len(left)


def collect_and_analyze(lines: DataFrame, bodies: DataFrame, root: str, seed_ingest_ts: Column) -> DataFrame:
    """Store the seed files among ``lines`` and the ``bodies`` that ``root`` doesn't hold yet, then
    export, clean and count the whole store. Returns the counted result tables.

    Rejected bodies are listed in ``root/rejected_bodies`` with the reason."""
    path = join(root, "store")

    def write_seed(own: DataFrame, load_id: str) -> None:
        store.append_load(ingest.seed_documents(seedcsv.read_seed_records(own), seed_ingest_ts, load_id), path, load_id)

    store_new(lines, "file_name", join(root, "register", "seed"), "seed", write_seed)
    store_new(bodies, "body_id", join(root, "register", "feed"), "feed",
              lambda own, load_id: ingest.load_feed_bodies(own, path, join(root, "rejected_bodies"), load_id))
    origin = {c: F.col(f"origin.{c}") for c in ("file_name", "line_no", "body_id", "alert_pos")}
    docs = store.read_store(lines.sparkSession, path).withColumns({**origin, "from_feed": F.col("origin.body_id").isNotNull()})
    return batch.store_to_results(docs, root, ORDER)
