"""Nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned on a sample turns each vector into a code of one bit per dimension, so that
near vectors differ in few bits. Codes are cut into bytes and every byte has an index of its own.
If two codes differ in at most r bits, some byte differs in at most r / bytes of them; probing
each index with all values that close finds every code within the radius. The vectors found are
ranked by their exact distance.

The radius is learned too: it covers nearly all true neighbours in the sample. Rows and queries
meet in blocks, so no task holds the table and only the best rows of a block leave it. Where a
block has too few codes within the radius, all its vectors are ranked.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.session import share_package

#: Vectors on which rotation and radius are learned, the same ones in every run.
SAMPLE = 10_000
SAMPLE_QUERIES = 500

#: Share of the sample's true neighbours that lie within the radius.
COVERED = 0.98

MOST_BITS = 64
ROWS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 4_096

#: Bits set in each byte, and the distance between any two bytes.
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)
_APART = _ONES[np.arange(256)[:, None] ^ np.arange(256)]


class Codes(NamedTuple):
    """What turns vectors into codes, and how far apart neighbours' codes may be."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bytes per vector."""
        return np.packbits((vectors - self.mean) @ self.rotation > 0, axis=1)


def nearest(query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances of the k nearest vectors; of equals the smaller ids."""
    distances = np.sqrt(((vectors - query) ** 2).sum(axis=1))
    if len(distances) > k:
        close = np.flatnonzero(distances <= np.partition(distances, k - 1)[k - 1])
    else:
        close = np.arange(len(distances))
    order = close[np.lexsort((ids[close], distances[close]))][:k]
    return order, distances[order]


def learn_codes(sample: np.ndarray, k: int, rounds: int = 30) -> Codes:
    """Principal directions, rotated until their signs lose the least, and the radius for k neighbours."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    bits = min(MOST_BITS, sample.shape[1])
    directions = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :bits]
    reduced = centred @ directions
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(reduced @ turn).T @ reduced)
        turn = (left @ right).T
    codes = Codes(mean, directions @ turn, bits)
    packed, numbers, apart = codes.of(sample), np.arange(len(sample)), []
    for i in range(min(SAMPLE_QUERIES, len(sample))):
        found, _ = nearest(sample[i], sample, numbers, k + 1)
        apart.extend(_ONES[packed[found[found != i]] ^ packed[i]].sum(axis=1))
    return codes._replace(radius=int(np.quantile(apart, COVERED)) if apart else bits)


class MultiIndex:
    """An index over each byte of a block's codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = [np.argsort(column, kind="stable") for column in codes.T]
        self.ends = [np.searchsorted(column[rows], np.arange(257)) for column, rows in zip(codes.T, self.rows)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """The rows of every code at most ``radius`` bits from this one."""
        least, spare = divmod(radius, len(code))
        found = np.zeros(len(self.codes), bool)
        for i, byte in enumerate(code):
            # Were all bytes further away than this, the distances would add up to more than radius.
            reach = least if i <= spare else least - 1
            for value in np.flatnonzero(_APART[byte] <= reach) if reach >= 0 else ():
                found[self.rows[i][self.ends[i][value]:self.ends[i][value + 1]]] = True
        rows = np.flatnonzero(found)
        return rows[_ONES[self.codes[rows] ^ code].sum(axis=1) <= radius]


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """``vec_id`` and ``vector`` as doubles, of vectors that have a direction, one row per id.

    Left out are null ids, null, empty and zero vectors, vectors with null or non-finite
    components, and lengths other than the most common one. Of rows that share an id the
    smallest vector stays.
    """
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col(vector).cast("array<double>").alias("vector"))
            .where("vec_id is not null and size(vector) > 0").where(finite & F.exists(v, lambda x: x != 0)))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return (rows.where(F.size("vector") == (common["n"] if common else 0))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def search(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest ``vectors`` of each query: ``query_id``, ``rank``, ``vec_id`` and ``score``, the distance.

    Both have ``vec_id`` and ``vector`` as ``usable`` returns them. A vector of the query's own
    id is no neighbour. Equal distances rank by smaller ``vec_id``; with fewer than k other
    vectors all of them are returned.
    """
    share_package(vectors.sparkSession)
    n_rows, n_queries = vectors.count(), queries.count()
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < F.lit(1e6 * min(1.0, SAMPLE / max(1, n_rows)))
    sample = vectors.where(chosen).orderBy("vec_id").select("vector").toPandas()["vector"]
    if not len(sample):  # a handful of vectors, or none
        sample = vectors.orderBy("vec_id").limit(SAMPLE).select("vector").toPandas()["vector"]
    codes = learn_codes(np.stack(sample), k) if len(sample) else None

    def compare(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            ids, block = rows["vec_id"].to_numpy(), np.stack(rows["vector"])
            index, points = MultiIndex(codes.of(block)), np.stack(asked["vector"])
            for query, point, code in zip(asked["vec_id"], points, codes.of(points)):
                near = index.within(code, codes.radius)
                if len(near) <= k:
                    near = np.arange(len(ids))
                near = near[ids[near] != query]
                best, distances = nearest(point, block[near], ids[near], k)
                found += zip([query] * k, ids[near[best]].tolist(), distances.tolist())
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    row_blocks, query_blocks = -(-n_rows // ROWS_PER_BLOCK) or 1, -(-n_queries // QUERIES_PER_BLOCK) or 1
    own = lambda blocks: F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = vectors.select("*", own(row_blocks).alias("rows"), every(query_blocks).alias("queries"))
    right = queries.select("*", own(query_blocks).alias("queries"), every(row_blocks).alias("rows"))
    best = left.groupBy("rows", "queries").cogroup(right.groupBy("rows", "queries")).applyInPandas(
        compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
