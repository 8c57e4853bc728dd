"""Repairs of raw CSV text before it is parsed.

Records appended without a final line break run together (``...36.242Zalert-2,...``);
``split_glued`` cuts them apart after the ``Z``, keeping it. ``drop_junk`` removes
header lines, empty lines and any line that contains ``undefined`` (the text a
JavaScript writer leaves for a missing value) anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions import UNDEFINED
from roadwatch.schemas import FLAT_COLUMNS
from roadwatch.sources.textfiles import read_numbered_lines

GLUE = "(?<=Z)(?=alert-)"
FLAT_DDL = ", ".join(f"`{c}` STRING" for c in FLAT_COLUMNS)
HEADER_PREFIX = "ID,TYPE"

# CSV with '"' quoting and '""' as an escaped quote; empty fields read as null and
# extra fields are dropped. Spaces are kept.
CSV_READ = {
    "sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def split_glued(lines: DataFrame, text: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per piece of each line: ``keep``, ``piece`` (0-based) and ``value``."""
    return lines.select(*keep, F.posexplode(F.split(F.col(text), GLUE, -1)).alias("piece", "value"))


def drop_junk(pieces: DataFrame, text: str = "value") -> DataFrame:
    v = F.col(text)
    return pieces.filter(~v.startswith(HEADER_PREFIX) & (v != "") & ~v.contains(UNDEFINED))


def parse_csv_text(df: DataFrame, text: str, keep: tuple[str, ...]) -> DataFrame:
    """Parse one CSV record per row of ``text`` into the twelve flat columns."""
    rec = F.from_csv(F.col(text), FLAT_DDL, CSV_READ)
    return df.select(*keep, rec.alias("__r")).select(
        *keep, *[F.nullif(F.col("__r." + c), F.lit("")).alias(c) for c in FLAT_COLUMNS])


def read_flat_lines(lines: DataFrame, text: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Each non-empty line parsed on its own: a quote left open runs to the end of its
    line and never reaches the next one. Header lines are kept as ordinary rows."""
    return parse_csv_text(lines.filter(F.col(text) != ""), text, keep)


def repair_export_text(lines: DataFrame) -> DataFrame:
    """Split glued records, drop junk lines, then parse each remaining piece."""
    return parse_csv_text(drop_junk(split_glued(lines)), "value", ("line_id", "piece"))


def read_flat_files(spark: SparkSession, path: str, repair: bool = False) -> DataFrame:
    """Headerless flat CSV files, one record per line, as ``file_name, line_no`` and the
    twelve columns. With ``repair``, glued records are split and junk lines dropped first
    (then ``piece`` numbers the records of a line)."""
    lines = read_numbered_lines(spark, path)
    if repair:
        pieces = drop_junk(split_glued(lines, keep=("file_name", "line_no")))
        return parse_csv_text(pieces, "value", ("file_name", "line_no", "piece"))
    return read_flat_lines(lines, keep=("file_name", "line_no"))
