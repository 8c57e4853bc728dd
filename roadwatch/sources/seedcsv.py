"""Seed CSV files, given as numbered lines, parsed into records.

A quoted field may contain line breaks, so a record can span several lines, and
whether a line starts inside a quoted field depends on every line before it in its
file. Each line is classified by two regular expressions: does it end inside quotes
when it starts outside, and when it starts inside? Lines that end the same way either
way reset the state; the others either keep it (a line without quotes) or flip it. The
state at each line is then a prefix scan over the file.

Files can be very large and one file can hold a large share of all lines, so the scan
never puts a whole file in one task: lines are cut into fixed chunks of consecutive
line numbers, each chunk is scanned by a window bounded by the chunk size, and a small
per-chunk summary is scanned per file and joined back. Only lines of multi-line records
are regrouped into one text per record; single-line records, the common case, are
parsed in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.operators.textrepair import parse_csv_text
from roadwatch.schemas import FLAT_COLUMNS
from roadwatch.session import path_exists
from roadwatch.sources.textfiles import read_numbered_lines

# One CSV field when the field starts outside quotes: a quoted field (with "" escapes),
# possibly followed by unquoted text, or an unquoted field, or nothing. Possessive
# quantifiers match a line of any length without using the stack.
_FIELD = r'(?:"(?:[^"]|"")*+"[^,]*+|(?:[^,"][^,]*+)?)'
# The whole line parses and ends outside quotes, starting outside / starting inside.
CLOSED_FROM_OUTSIDE = rf'^{_FIELD}(?:,{_FIELD})*+$'
CLOSED_FROM_INSIDE = rf'^(?:[^"]|"")*+"[^,]*+(?:,{_FIELD})*+$'

CHUNK_LINES = 1 << 16


def _exclusive(keys: list[str], order: str) -> Window:
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def quote_state(lines: DataFrame, file: str = "file_name", pos: str = "line_no",
                text: str = "line", chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Add ``starts_in_quote`` and ``ends_in_quote`` to every line of every file."""
    a = ~F.col(text).rlike(CLOSED_FROM_OUTSIDE)
    b = ~F.col(text).rlike(CLOSED_FROM_INSIDE)
    x = lines.select("*", F.floor(F.col(pos) / chunk_lines).alias("__chunk"), a.alias("__a"), b.alias("__b"))
    x = x.withColumn("__reset", F.col("__a") == F.col("__b")).withColumn(
        "__flip", (F.col("__a") & ~F.col("__b")).cast("int"))
    w = _exclusive([file, "__chunk"], pos)
    x = x.withColumn("__n", F.coalesce(F.sum("__flip").over(w), F.lit(0)))
    reset = F.when(F.col("__reset"), F.struct(F.col(pos).alias("pos"), F.col("__a").alias("val"),
                                               F.col("__n").alias("n")))
    x = x.withColumn("__last", F.max(reset).over(w))

    wc = _exclusive([file], "__chunk")
    summary = (x.groupBy(file, "__chunk")
               .agg(F.sum("__flip").alias("__flips"), F.max(reset).alias("__clast"))
               .withColumn("__off", F.coalesce(F.sum("__flips").over(wc), F.lit(0))))
    summary = summary.withColumn("__glast", F.when(
        F.col("__clast").isNotNull(),
        F.struct(F.col("__clast.pos").alias("pos"), F.col("__clast.val").alias("val"),
                 (F.col("__off") + F.col("__clast.n")).alias("n"))))
    summary = summary.withColumn("__carry", F.max("__glast").over(wc)).select(file, "__chunk", "__off", "__carry")

    x = x.join(summary, [file, "__chunk"])
    n = F.col("__off") + F.col("__n")
    last = F.coalesce(
        F.when(F.col("__last").isNotNull(),
               F.struct(F.col("__last.pos").alias("pos"), F.col("__last.val").alias("val"),
                        (F.col("__off") + F.col("__last.n")).alias("n"))),
        F.col("__carry"))
    starts_in = F.when(last.isNull(), n % 2 == 1).otherwise(last.getField("val") != ((n - last.getField("n")) % 2 == 1))
    x = x.withColumn("starts_in_quote", starts_in)
    x = x.withColumn("ends_in_quote", F.when(F.col("starts_in_quote"), F.col("__b")).otherwise(F.col("__a")))
    return x.drop("__a", "__b", "__reset", "__flip", "__n", "__last", "__off", "__carry")


def record_starts(states: DataFrame, file: str = "file_name", pos: str = "line_no") -> DataFrame:
    """Add ``record_start``: the line number of the first line of the record a line
    belongs to (lines starting outside quotes begin a record)."""
    start = F.when(~F.col("starts_in_quote"), F.col(pos))
    w = _exclusive([file, "__chunk"], pos)
    x = states.withColumn("__prev", F.max(start).over(w))
    wc = _exclusive([file], "__chunk")
    summary = (x.groupBy(file, "__chunk").agg(F.max(start).alias("__cmax"))
               .withColumn("__carry", F.max("__cmax").over(wc)).select(file, "__chunk", "__carry"))
    x = x.join(summary, [file, "__chunk"])
    return (x.withColumn("record_start", F.coalesce(start, F.col("__prev"), F.col("__carry")))
            .drop("__prev", "__carry", "__chunk"))


def assemble_records(lines: DataFrame, file: str = "file_name", pos: str = "line_no", text: str = "line",
                     chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """``file, pos, record``: the text of every record, identified by its first line.
    Empty lines outside quotes are not records."""
    x = record_starts(quote_state(lines, file, pos, text, chunk_lines), file, pos)
    single = (x.filter(~F.col("starts_in_quote") & ~F.col("ends_in_quote") & (F.col(text) != ""))
              .select(file, pos, F.col(text).alias("record")))
    multi = (x.filter(F.col("starts_in_quote") | F.col("ends_in_quote"))
             .groupBy(file, "record_start")
             .agg(F.array_sort(F.collect_list(F.struct(F.col(pos).alias("p"), F.col(text).alias("t")))).alias("parts"))
             .select(file, F.col("record_start").alias(pos),
                     F.array_join(F.transform("parts", lambda p: p.getField("t")), "\n").alias("record")))
    return single.unionByName(multi)


def is_header_record(first: Column, second: Column) -> Column:
    return F.coalesce((first == "ID") & (second == "TYPE"), F.lit(False))


def read_seed_records(lines: DataFrame, file: str = "file_name", pos: str = "line_no",
                      text: str = "line") -> DataFrame:
    """Flat records of seed CSV files: ``file``, ``pos`` of the record's first line and the
    twelve fields (empty fields null, missing ones null, extra ones dropped). Header
    records (``ID``, ``TYPE``, ...) are dropped."""
    recs = parse_csv_text(assemble_records(lines, file, pos, text), "record", (file, pos))
    return recs.filter(~is_header_record(F.col("id"), F.col("type")))


def read_seed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Seed records of every CSV file in ``folder`` (``file_name`` is the file's path).
    A folder that does not exist holds no records."""
    if not path_exists(spark, folder):
        schema = "file_name STRING, line_no INT, " + ", ".join(f"`{c}` STRING" for c in FLAT_COLUMNS)
        return spark.createDataFrame([], schema)
    return read_seed_records(read_numbered_lines(spark, folder))
