"""Idempotent micro-batch sinks.

``foreachBatch`` may run a micro-batch again after a failure. Every sink here writes
batch ``n`` to a location owned by ``n`` and replaces it, so a replay overwrites its
own output and never duplicates it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import dedup
from roadwatch.session import join, path_exists

BATCH_COLUMN = "batch_id"


def upsert_log_writer(path: str):
    """A ``foreachBatch`` function writing each batch's updated rows to
    ``path/batch_id=<n>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(join(path, f"{BATCH_COLUMN}={batch_id:012d}"))
    return write


def read_upsert_log(spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """The current value of every key: its row from the latest batch that updated it."""
    if not path_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    rows = spark.read.option("basePath", path).parquet(path)
    latest = dedup.first_per_key(rows, list(keys), [F.desc(BATCH_COLUMN)])
    return latest.drop(BATCH_COLUMN)
