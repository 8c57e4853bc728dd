"""A manifest of a dataset: hash trees that prove what each record held when they were built.

Every source has a tree over its records' digests in ascending order of their ids, and one more
tree lies over the sources' roots. Each inner node is the digest of up to three nodes below it, so
a record together with its siblings on the way up gives the root, and a changed record doesn't.

Trees are cut into aligned blocks of bounded height, built by one task each; the roots of a tree's
blocks are the leaves of the blocks above. Within a block the nodes lie in van Emde Boas order:
the tree is split at half its height, the upper part comes first, then each lower part, all in the
same order again. So a way from leaf to root touches few pages, whatever their size, and a node's
place follows from its depth and number alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.session import join, path_exists, run_dir, share_package

#: Nodes below each node.
FANOUT = 3

#: Levels of a block above its leaves.
HEIGHT = 7
BLOCK_LEAVES = FANOUT ** HEIGHT

_SIBLINGS = "array<struct<before: string, after: string>>"
_BLOCK = "tree string, block long, total long, digest string, nodes binary"


def digest(*fields: Column) -> Column:
    """Lower-case hex SHA-256 of a record: ``-`` for a null, else the UTF-8 length, ``:`` and the value."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a digest leads to with the siblings on its way up."""
    return F.aggregate(siblings, leaf, lambda d, s: F.sha2(F.concat(s["before"], d, s["after"]), 256))


def height_of(total: int) -> int:
    """Levels above the leaves in a block of a tree with so many leaves."""
    height = 0
    while FANOUT ** height < min(total, BLOCK_LEAVES):
        height += 1
    return height


def size_of(levels: int) -> int:
    """Nodes of a complete tree with so many levels."""
    return (FANOUT ** levels - 1) // (FANOUT - 1)


def address(depth: int, number: np.ndarray, levels: int) -> np.ndarray:
    """Where nodes of one depth (0 at the root) lie in a tree of ``levels`` levels, by their
    number from the left."""
    place = np.zeros_like(number)
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
        else:
            width = FANOUT ** (depth - upper)
            place = place + size_of(upper) + number // width * size_of(levels - upper)
            number, depth, levels = number % width, depth - upper, levels - upper
    return place


def grow(leaves: np.ndarray, height: int) -> np.ndarray:
    """The nodes of a block over hex digests; places without a node stay empty."""
    tree, nodes = np.zeros(size_of(height + 1), "S64"), leaves
    for depth in range(height, -1, -1):
        tree[address(depth, np.arange(len(nodes)), height + 1)] = nodes
        below, step = nodes.tobytes(), 64 * FANOUT
        if depth:
            nodes = np.array([sha256(below[i:i + step]).hexdigest() for i in range(0, len(below), step)], "S64")
    return tree


def ways_up(tree: np.ndarray, n: int, height: int) -> tuple[list[str], list[str], np.ndarray]:
    """The siblings before and after each node below the root, and for each of ``n`` leaves the
    entries of these lists on its way up."""
    before, after, ways = [], [], np.zeros((n, height), np.int64)
    leaf = np.arange(n)
    for step, depth in enumerate(range(height, 0, -1)):
        ways[:, step] = len(before) + leaf // FANOUT ** step
        nodes = tree[address(depth, np.arange(-(-n // FANOUT ** step)), height + 1)].astype(str).tolist()
        for i in range(len(nodes)):
            first = i - i % FANOUT
            before.append("".join(nodes[first:i]))
            after.append("".join(nodes[i + 1:first + FANOUT]))
    return before, after, ways


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _numbered(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """Add each row's ``place`` in its ``tree`` by ascending ``order``, and the tree's ``total``.

    Rows are parted by value ranges, so a tree of any size is spread over many tasks.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order)
    # The id counts up within a partition and holds the partition's number above bit 33.
    rows = _written(ranged.withColumn("at", F.monotonically_increasing_id()), path).withColumn("part", F.shiftright("at", 33))
    own = Window.partitionBy("tree")
    earlier = own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts_of = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).select(
        F.col("tree").alias("of"), F.col("part").alias("in"), F.sum("n").over(own).alias("total"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    found = rows.join(parts_of, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
    return found.withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "of", "in", "shift")


def _grow_trees(leaves: DataFrame, folder: str) -> DataFrame:
    """Write the blocks of all trees over ``leaves`` (``tree``, ``place``, ``total``, ``digest``,
    ``record``) by level, and return ``tree`` and ``digest`` of their roots."""
    spark = leaves.sparkSession

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [grow(np.array(own, "S64"), height_of(total))
                     for own, total in zip(batch.column("digests").to_pylist(), batch.column("total").to_pylist())]
            built = [pa.array([str(t[0], "ascii") for t in trees], pa.string()), pa.array([t.tobytes() for t in trees], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("tree", "block", "total")] + built + [batch.column("records")],
                                             names=["tree", "block", "total", "digest", "nodes", "records"])

    most = leaves.agg(F.max("total")).first()[0] or 0
    level, roots = 0, []
    while True:
        own = F.array_sort(F.collect_list(F.struct("place", "digest", "record")))
        blocks = (leaves.groupBy("tree", F.expr(f"place div {BLOCK_LEAVES}").alias("block"), "total").agg(own.alias("own"))
                  .select("tree", "block", "total", "own.digest", "own.record").toDF("tree", "block", "total", "digests", "records"))
        kept = blocks.schema["records"].dataType.simpleString()
        blocks = _written(blocks.mapInArrow(build, f"{_BLOCK}, records {kept}"), join(folder, f"level={level}"))
        roots.append(blocks.where(F.col("total") <= BLOCK_LEAVES).select("tree", "digest"))
        if most <= BLOCK_LEAVES:
            break
        leaves = blocks.where(F.col("total") > BLOCK_LEAVES).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK_LEAVES).alias("total"), "digest",
            F.lit(None).cast("struct<doc_id: long>").alias("record"))
        level, most = level + 1, -(-most // BLOCK_LEAVES)
    found = roots[0]
    for more in roots[1:]:
        found = found.unionAll(more)
    return found


def write_manifest(records: DataFrame, folder: str) -> None:
    """Build the trees over ``records`` and write them to ``folder``.

    ``records`` has ``source``, ``doc_id``, ``leaf`` (see ``digest``) and any further columns, which
    stay with their record. Records of a source are ordered by ``doc_id``, nulls first, then by
    leaf, so repeated ids and rows each have a leaf. Sources are ordered by their bytes, null first.
    An empty table gives a manifest without a root.
    """
    share_package(records.sparkSession)
    staged = run_dir(records.sparkSession, "manifest")
    own = F.struct(*[F.col(f"`{c}`") for c in records.columns]).alias("record")
    leaves = records.select(F.col("source").alias("tree"), F.col("doc_id").alias("key"), F.col("leaf").alias("digest"), own)
    roots = _grow_trees(_numbered(leaves, ["key", "digest"], join(staged, "records")), join(folder, "sources"))
    tops = roots.select(F.lit(None).cast("string").alias("tree"), F.col("tree").alias("key"), "digest",
                        F.struct(F.col("tree").alias("source")).alias("record"))
    _grow_trees(_numbered(tops, ["key"], join(staged, "roots")), join(folder, "top"))


def _levels(spark: SparkSession, folder: str) -> list[DataFrame]:
    """The blocks of each level, the records' level first."""
    levels = []
    # Each level is smaller by a power, so even the largest tables have few.
    while path_exists(spark, path := join(folder, f"level={len(levels)}")):
        levels.append(spark.read.parquet(path))
    return levels


def _ways_down(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``record``, ``subroot`` and ``siblings`` for each leaf of the lowest level.

    ``roots`` has ``of`` (the tree), ``subroot`` and the ``siblings`` above each tree's root.
    """

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1)
                records, upper, total = row.column("records").flatten(), row.column("siblings").flatten(), row.column("total")[0].as_py()
                n, height = len(records), height_of(total)
                before, after, ways = ways_up(np.frombuffer(row.column("nodes")[0].as_py(), "S64"), n, height)
                pairs = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
                ways = np.hstack([ways, np.tile(len(before) + np.arange(len(upper)), (n, 1))])
                found = pa.concat_arrays([pairs, upper.cast(pairs.type)]).take(pa.array(ways.reshape(-1)))
                ends = pa.array(ways.shape[1] * np.arange(n + 1), pa.int32())
                same = pa.array(np.zeros(n, np.int64))
                yield pa.record_batch([row.column("tree").take(same), pa.array(row.column("block")[0].as_py() * BLOCK_LEAVES + np.arange(n)),
                                       row.column("subroot").take(same), pa.ListArray.from_arrays(ends, found), records],
                                      names=["of", "at", "subroot", "siblings", "record"])

    upper = None
    for blocks in reversed(levels):
        # A tree's highest block hangs below the tree's root, every other one below a block above.
        above = roots.withColumn("at", F.lit(0).cast("long")).withColumn("single", F.lit(True))
        if upper is not None:
            above = above.unionByName(upper.drop("record").withColumn("single", F.lit(False)))
        own = blocks.withColumn("alone", F.col("total") <= BLOCK_LEAVES).join(
            above, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")) & (F.col("alone") == F.col("single")))
        kept = blocks.schema["records"].dataType.elementType.simpleString()
        upper = own.select("tree", "block", "total", "nodes", "records", "subroot", "siblings").mapInArrow(
            unfold, f"of string, at long, subroot string, siblings {_SIBLINGS}, record {kept}")
    return upper


def prove(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of a manifest with ``subroot`` (its source's root), ``root`` and ``siblings``.

    ``siblings`` has an entry per level, from the record up to the root: the digests ``before`` and
    ``after`` the node among those that form one digest with it. ``folded`` checks a record by them.
    """
    share_package(spark)
    sources, top = _levels(spark, join(folder, "sources")), _levels(spark, join(folder, "top"))
    root = top[-1].select("digest").first()
    none = F.array().cast(_SIBLINGS)
    whole = spark.range(1).select(F.lit(None).cast("string").alias("of"), F.lit(None).cast("string").alias("subroot"), none.alias("siblings"))
    heads = _ways_down(top, whole).select(F.col("record.source").alias("of"), "siblings")
    roots = sources[0].where(F.col("total") <= BLOCK_LEAVES).select("tree", "digest")
    for blocks in sources[1:]:
        roots = roots.unionAll(blocks.where(F.col("total") <= BLOCK_LEAVES).select("tree", "digest"))
    heads = heads.join(roots, F.col("tree").eqNullSafe(F.col("of"))).select("of", F.col("digest").alias("subroot"), "siblings")
    return _ways_down(sources, heads).select("record.*", "subroot", F.lit(root and root[0]).cast("string").alias("root"), "siblings")
