"""Numbered lines of text files.

Spark's text reader yields a file's lines split by split, in order within each split,
but without line numbers. A line's number is the number of lines in the earlier splits
of its file plus its position within its own split. Positions come from
``monotonically_increasing_id``, which counts rows consecutively within a task, and the
per-split line counts are prefix-summed per file over a small table of splits, so no
task ever holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def raw_lines(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """``file_name, split_start, line`` of every line of the text files in ``folder``.

    Only line feeds end a line, so carriage returns inside quoted values survive."""
    reader = spark.readStream if stream else spark.read
    return reader.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"))


def number_lines(raw: DataFrame) -> DataFrame:
    """Add ``line_no`` (1-based, per file) to lines read by ``raw_lines``; other columns
    are kept and ``split_start`` is dropped.

    ``raw`` must come straight from the file scan, so that rows of a split are still
    consecutive and in file order within their task."""
    x = raw.withColumn("__pos", F.monotonically_increasing_id())
    splits = (x.groupBy("file_name", "split_start")
              .agg(F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("__n")))
    w = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("__before", F.coalesce(F.sum("__n").over(w), F.lit(0))).drop("__n")
    numbered = x.join(splits, ["file_name", "split_start"]).withColumn(
        "line_no", (F.col("__before") + F.col("__pos") - F.col("__first") + 1).cast("int"))
    return numbered.drop("__pos", "__first", "__before", "split_start")


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, line_no, line`` of every line of the text files in ``folder``."""
    return number_lines(raw_lines(spark, folder)).select("file_name", "line_no", "line")
