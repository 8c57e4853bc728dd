"""Near-duplicate documents by compressed MinHash sketches, confirmed on full shingle sets.

Documents with equal shingle sets form a class and are looked at once. Each class has a sketch
(``shingles.sketch``), and classes whose sketches agree in all registers of a band may be alike:
at a similarity of 0.8 all bands miss a pair about three times in a million. The smallest class of
a band's bucket gathers the others. Within such a group, pairs whose estimated similarity comes
near the limit are confirmed by the exact sizes of intersection and union.

Groups are compared in blocks of bounded size, and a block reports only enough links to connect
what is connected, so a large group neither fills one task nor emits its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.components import connected_components
from roadwatch.llm.shingles import REGISTERS, shingle_sets, similarity, sketch
from roadwatch.llm.tokens import forget
from roadwatch.session import join, run_dir, share_package

WIDTH = 5
PERCENT = 80

#: Registers that must all agree for two sketches to meet.
BAND = 6

#: How far below the limit an estimate may lie for the pair to be confirmed: five standard errors.
MARGIN = 0.13

CLASSES_PER_BLOCK = 512
CHARS_AT_ONCE = 8_000_000

_SKETCH = "doc_id long, n_shingles long, class binary, registers binary"


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows with a bounded amount of text."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64))
        starts = np.flatnonzero(np.diff(size // CHARS_AT_ONCE, prepend=-1))
        for a, b in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(a, b - a)


def _class_of(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Each document's set size, class and registers; class and registers are null without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for rows in _slices(batches):
            sets = shingle_sets(rows.column("text"), width)
            yield pa.record_batch([
                rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_class_of(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([sketch(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                names=["doc_id", "n_shingles", "class", "registers"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _SKETCH)


def bands(classes: DataFrame) -> DataFrame:
    """``class_id`` and ``band``, a hash of the registers of each band of its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, n = 2 * BAND, REGISTERS // BAND
        for batch in batches:
            keys = [xxhash.xxh3_64_intdigest(r[i * size:(i + 1) * size], seed=i) for r in batch.column("registers").to_pylist()
                    for i in range(n)]
            yield pa.record_batch([pa.array(np.repeat(batch.column("class_id").to_numpy(), n)),
                                   pa.array(np.array(keys, np.uint64).view(np.int64))], names=["class_id", "band"])

    return classes.select("class_id", "registers").mapInArrow(run, "class_id long, band long")


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every two sets, whether ``100 * intersection >= percent * union``."""
    registers, n = np.stack([sketch(s) for s in sets]), len(sets)
    alike = np.stack([similarity(registers, r) for r in registers]) >= percent / 100 - MARGIN
    np.fill_diagonal(alike, False)
    chosen = np.flatnonzero(alike.any(axis=1))
    if len(chosen):
        sizes = np.array([len(sets[i]) for i in chosen])
        values, inverse, counts = np.unique(np.concatenate([sets[i] for i in chosen]), return_inverse=True, return_counts=True)
        # Only shingles of two sets or more can meet; their incidence matrix gives all intersections.
        shared = np.cumsum(counts > 1) - 1
        owner, use = np.repeat(np.arange(len(chosen)), sizes), counts[inverse] > 1
        column, both = shared[inverse], np.zeros((len(chosen), len(chosen)))
        for start in range(0, int(shared[-1]) + 1, 8192):
            part = use & (column >= start) & (column < start + 8192)
            has = np.zeros((len(chosen), 8192), np.float32)
            has[owner[part], column[part] - start] = 1
            both += has @ has.T
        alike[np.ix_(chosen, chosen)] &= 100 * both >= percent * (sizes[:, None] + sizes - both)
    return alike


def spanning_links(ids: np.ndarray, alike: np.ndarray) -> list[tuple[int, int]]:
    """Links from each id to the smallest one that it is connected with in this matrix."""
    links, left = [], np.ones(len(ids), bool)
    for i in np.argsort(ids, kind="stable"):
        if left[i]:
            left[i], front = False, [i]
            while front:
                near = np.flatnonzero(alike[front].any(axis=0) & left)
                left[near] = False
                links += [(int(ids[j]), int(ids[i])) for j in near]
                front = near.tolist()
    return links


def find(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    Two documents are linked if the intersection of their sets of ``width``-word shingles has at
    least ``percent`` % of the size of the union. Null and blank texts have no shingles and are
    linked with nothing, like rows without an id. Repeated rows give a row each.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "near-duplicates")
    share_package(spark)

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(join(folder, name))
        return spark.read.schema(rows.schema).parquet(join(folder, name))

    sketched = written(sketches(docs, width), "sketches")
    classes = written(sketched.where("doc_id is not null and class is not null").groupBy("class").agg(
        F.min("doc_id").alias("class_id"), F.first("registers").alias("registers")), "classes")

    banded = bands(classes)
    buckets = banded.groupBy("band").agg(F.min("class_id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = written(banded.join(buckets.select("band", "hub"), "band").select("hub", "class_id").distinct(), "members")

    # The full sets of all classes that may be alike, from the text of the class's first document.
    wanted = (members.select("class_id").distinct().join(classes.select("class_id", "class"), "class_id")
              .withColumnRenamed("class_id", "doc_id"))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _slices(batches):
            # Another document may bear the same id, so the class is compared as well.
            found = [(i, s.tobytes()) for i, c, s in zip(rows.column("doc_id").to_pylist(), rows.column("class").to_pylist(),
                                                         shingle_sets(rows.column("text"), width)) if _class_of(s) == c]
            yield pa.record_batch([pa.array([i for i, _ in found], pa.int64()), pa.array([s for _, s in found], pa.binary())],
                                  names=["class_id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id")
    sets = texts.mapInArrow(full_sets, "class_id long, shingles binary")

    # A group of more than one block is compared block by block; a class goes wherever its block does.
    blocks = members.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / CLASSES_PER_BLOCK).cast("int").alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    placed = (members.join(blocks, "hub").withColumn("own", F.pmod(F.xxhash64("class_id"), "blocks").cast("int"))
              .select("hub", "class_id", "own", other)
              .select("hub", "class_id", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")))

    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("class_id")
        shingles = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        found = spanning_links(rows["class_id"].to_numpy(), linked(shingles, percent)) if len(rows) > 1 else []
        return pd.DataFrame(found, columns=["node", "root"])

    links = placed.join(sets, "class_id").groupBy("hub", "one", "two").applyInPandas(confirm, "node long, root long")
    roots = connected_components(links)

    components = classes.select("class", "class_id").join(roots, F.col("class_id") == F.col("node"), "left").select(
        "class", F.coalesce("root", "class_id").alias("component_id"))
    return (sketched.select("doc_id", "n_shingles", "class").join(components, "class", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id")))


def keep_first(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` without near copies of documents with a smaller id.

    Of rows that repeat both id and text one stays.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "kept")
    found = find(docs, width, percent)
    found.where("doc_id != component_id").select("doc_id").distinct().write.parquet(join(folder, "copies"))
    docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id").write.parquet(
        join(folder, "repeated"))
    # Both lists are written down, so that Spark knows their sizes and broadcasts short ones.
    copies, repeated = (spark.read.schema("doc_id long").parquet(join(folder, name)) for name in ("copies", "repeated"))
    firsts = docs.join(copies, "doc_id", "left_anti")
    return (firsts.join(repeated, "doc_id", "left_anti")
            .unionByName(firsts.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns))
