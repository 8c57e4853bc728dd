"""Reading the input tables of a table folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.session import join


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(join(tables_dir, f"{name}.parquet"))
