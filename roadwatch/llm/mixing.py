"""Mixing sources to target weights with a low-discrepancy schedule.

Every source gets a target share of words and is laid out as a shuffled, repeating stream that
is cut into blocks of equal size. The training order is a list of slots: slot i maps to the
point ``i * step mod slots``, a lattice whose step is the golden ratio of its length, and the
point falls into one source's stretch of the cumulated targets. So each source is drawn evenly
from start to end and exactly as often as its target asks. The r-th slot of a source takes the
r-th block of its stream.

A source may hold any share of the documents: running totals are taken within bounded chunks of
its stream and carried over from chunk to chunk, never over a whole source at once.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.session import run_dir

#: Weights of the sources in order of their names, repeating; sources without a name come last.
WEIGHTS = (5.0, 2.0, 1.0)

#: Words of the mix per word of input, and how often a source may be repeated in it.
VOLUME = 1.5
MOST_EPOCHS = 2

BLOCK_WORDS = 2048
ROWS_PER_CHUNK = 20_000
GOLDEN = (5 ** 0.5 - 1) / 2

#: Products of two slot numbers fit into 64 bits up to here; larger mixes get larger blocks.
MOST_SLOTS = 3_000_000_000


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, volume: float = VOLUME,
            most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """One row per source key with its ``source_size`` and ``target`` in words.

    Targets share ``volume`` times all words by weight. No target exceeds ``most_epochs`` times
    its source; what is cut off goes to the others by weight. Sorting sources by how soon they
    are full finds those that are cut off in one pass.
    """
    by_name, all_rows = Window.orderBy(F.isnull("source"), "source"), Window.partitionBy()
    by_fill = Window.orderBy("fills_at", "key")
    before, rest = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    sources = (sizes.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
               .withColumn("weight", weight)
               .withColumn("most", F.col("source_size") * F.lit(float(most_epochs)))
               .withColumn("fills_at", F.col("most") / F.col("weight"))
               .withColumn("budget", F.sum("source_size").over(all_rows) * F.lit(volume)))
    reached = F.coalesce(F.sum("most").over(before), F.lit(0.0)) + F.col("fills_at") * F.sum("weight").over(rest)
    full = sources.withColumn("full", reached <= F.col("budget"))
    spare = F.col("budget") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(all_rows)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(all_rows)
    share = F.when(F.col("full"), F.col("most")).otherwise(F.least("most", F.col("weight") * spare / open_weight))
    return full.select("key", "source_size", share.alias("target"))


def running_total(rows: DataFrame, key: str, chunk: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add the total of ``value`` over all earlier rows of the same key, chunk after chunk."""
    valued = rows.withColumn("_value", value)
    chunks = valued.groupBy(key, chunk).agg(F.sum("_value").alias("_total"))
    carried = F.sum("_total").over(Window.partitionBy(key).orderBy(chunk)) - F.col("_total")
    within = Window.partitionBy(key, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (valued.join(chunks.select(key, chunk, carried.alias("_carried")), [key, chunk])
            .withColumn(name, F.col("_carried") + F.sum("_value").over(within) - F.col("_value"))
            .drop("_value", "_carried"))


def schedule(sources: DataFrame, slots: int) -> DataFrame:
    """``slot``, ``key`` and ``rank``: which source each slot draws from, and its how-manieth slot that is.

    ``sources`` has ``key`` and ``n_slots``, which add up to ``slots``.
    """
    spark = sources.sparkSession
    step = max(1, round(slots * GOLDEN))
    while gcd(step, slots) > 1:
        step += 1
    # Stretches of the cumulated targets, cut at the borders of equal cells, so that points meet
    # only the sources of their own cell.
    width = max(1, slots // 1024)
    upto = F.sum("n_slots").over(Window.orderBy("key"))
    stretches = (sources.where("n_slots > 0").select("key", (upto - F.col("n_slots")).alias("low"), upto.alias("high"))
                 .withColumn("cell", F.explode(F.sequence(F.expr(f"low div {width}"), F.expr(f"(high - 1) div {width}")))))
    points = spark.range(slots).select(F.col("id").alias("slot"), (F.col("id") * step % slots).alias("point"))
    drawn = (points.withColumn("cell", F.expr(f"point div {width}")).join(stretches, "cell")
             .where("point >= low and point < high")
             .select("slot", "key", F.expr(f"slot div {ROWS_PER_CHUNK}").alias("chunk")))
    return running_total(drawn, "key", "chunk", ["slot"], F.lit(1), "rank").select("slot", "key", "rank")


def mix(docs: DataFrame, size: Column, weights: tuple[float, ...] = WEIGHTS, volume: float = VOLUME,
        most_epochs: int = MOST_EPOCHS, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Mix documents (``doc_id``, ``source``) of the given size in words.

    Returns the documents, each with ``row`` (its own number), ``source``, ``size``, ``source_size``
    and ``target``, and the mix: for every slot the documents' stretches in it (``slot``, ``row``,
    ``first_word``, ``words``). Repeated rows are documents of their own, a null source is a
    source, and documents without words are never drawn. Reruns give the same mix.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "sizes")
    key = F.when(F.isnull("source"), F.lit("none")).otherwise(F.concat(F.lit("="), "source"))
    docs.select("doc_id", F.col("source").cast("string"), size.cast("long").alias("size")).select(
        "*", key.alias("key"), F.xxhash64(F.lit("shuffle"), "doc_id", "size").alias("shuffled")).write.parquet(folder)
    sizes = spark.read.schema("doc_id long, source string, size long, key string, shuffled long").parquet(folder)

    chunks = max(1, (sizes.count() // ROWS_PER_CHUNK)).bit_length()
    wanted = targets(sizes, weights, volume, most_epochs)
    words = wanted.agg(F.sum("target")).first()[0] or 0
    block = max(block_words, int(words // MOST_SLOTS) + 1)
    n_slots = F.ceil(F.round("target") / block).cast("long")
    slots = wanted.agg(F.sum(n_slots)).first()[0] or 0

    spread = sizes.withColumn("chunk", F.shiftrightunsigned("shuffled", 64 - chunks))
    number = F.row_number().over(Window.partitionBy("key", "chunk").orderBy("shuffled", "doc_id", "size"))
    placed = (running_total(spread, "key", "chunk", ["shuffled", "doc_id", "size"], F.col("size"), "begin")
              .withColumn("row", F.struct("key", "chunk", number.alias("number")))
              .join(wanted, "key").select("row", "doc_id", "source", "key", "size", "source_size", "target", "begin"))

    # A document's words lie once in every epoch of its source's stream, which ends at the target.
    epoch = F.explode(F.sequence(F.lit(0), F.lit(most_epochs - 1))).alias("epoch")
    streamed = (placed.where("size > 0").select("row", "key", "size", "source_size", "begin", "target", epoch)
                .withColumn("low", F.col("begin") + F.col("epoch") * F.col("source_size"))
                .withColumn("high", F.least(F.col("low") + F.col("size"), F.round("target").cast("long")))
                .where("high > low")
                .withColumn("rank", F.explode(F.sequence(F.expr(f"low div {block}"), F.expr(f"(high - 1) div {block}"))))
                .withColumn("from", F.greatest("low", F.col("rank") * block))
                .withColumn("to", F.least("high", (F.col("rank") + 1) * block)))
    drawn = schedule(wanted.select("key", n_slots.alias("n_slots")), slots)
    mixed = streamed.join(drawn, ["key", "rank"]).select(
        "slot", "row", (F.col("from") - F.col("low")).alias("first_word"), (F.col("to") - F.col("from")).alias("words"))
    return placed.drop("key", "begin"), mixed


def taken(docs: DataFrame, size: Column, **options) -> DataFrame:
    """``mix`` summed up by document: ``taken`` words, repeats counted, beside its size and target.

    ``first_slot`` is where the mix draws on the document first, null if it never does; sorted by
    it, the documents come in the order of the mix.
    """
    placed, mixed = mix(docs, size, **options)
    words = mixed.groupBy("row").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    return placed.join(words, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_slot")


def repeat(docs: DataFrame, size: Column, **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, to the nearest whole number of times.

    A document that alone makes up its source's share of the mix is kept at least once, however
    little of it the mix takes, so that no source is lost by rounding.
    Rows that share id, source and size are repeated alike.
    """
    row = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"),
                      F.col("source").cast("string").alias("of"), size.cast("long").alias("words"))
    placed, mixed = mix(docs, size, **options)
    words = mixed.groupBy("row").agg(F.sum("words").alias("taken"))
    times = (placed.join(words, "row").groupBy("doc_id", "source", "size")
             .agg(F.greatest(F.round(F.max("taken") / F.col("size")), (F.max("taken") >= F.round(F.max("target"))).cast("int"))
                  .cast("int").alias("times")).where("times > 0"))
    same = (F.col("id").eqNullSafe(F.col("doc_id")) & F.col("of").eqNullSafe(F.col("source")) & (F.col("words") == F.col("size")))
    return row.join(times, same).select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
