"""CSV sinks: the flat export, appended seed files and the result tables.

Values are written exactly: line breaks, commas and quotes inside values are quoted
(``""`` for a quote), leading and trailing spaces are kept, and an empty value is
written as ``""``. Reading any of these back turns an empty value into null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.schemas import CSV_HEADER, FLAT, FLAT_COLUMNS

_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_WRITE = {"quote": '"', "escape": '"', **_KEEP_SPACES}
CSV_READ = {"quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE", **_KEEP_SPACES}


def export_events_csv(flat: DataFrame, path: str) -> str:
    """Write the twelve flat columns as one quoted CSV dataset with the fixed upper-case
    header, replacing any earlier export at ``path``. An empty input writes the header
    alone."""
    out = flat.select(*[F.col(c).alias(h) for c, h in zip(FLAT_COLUMNS, CSV_HEADER)])
    out.write.mode("overwrite").options(**CSV_WRITE, quoteAll="true", header="true").csv(path)
    return path


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """An export written by ``export_events_csv``, as the twelve flat columns."""
    return spark.read.schema(FLAT).options(**CSV_READ, header="true").csv(path)


def append_seed_csv(flat: DataFrame, folder: str) -> None:
    """Append flat rows to a seed folder as new headerless CSV files, quoting where
    needed; earlier files are never touched and every file ends with a line break."""
    flat.select(*FLAT_COLUMNS).write.mode("append").options(**CSV_WRITE, header="false").csv(folder)


def write_table_csv(df: DataFrame, path: str, order: list) -> None:
    """Replace a small result table at ``path`` with one headerless, sorted CSV file."""
    # One task writes the file, so it can sort the rows as well: no shuffle, and no sample for its ranges.
    df.coalesce(1).orderBy(*order).write.mode("overwrite").options(**CSV_WRITE, header="false").csv(path)


def read_table_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ, header="false").csv(path)
