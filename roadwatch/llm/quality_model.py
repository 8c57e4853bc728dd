"""A quality classifier: logistic regression on hashed word n-grams, learned online.

A text's features are its words and word pairs, hashed into a fixed number of slots. Several
shards of labelled rows each follow the regularised leader (FTRL-proximal) on their own, and
their weights are averaged. A score is the sparse dot product of a text with the weights.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.tokens import forget
from roadwatch.session import share_package

#: Weights of the model; the last one is the intercept.
SLOTS = 1 << 18

#: The model is learned from at most so many labelled rows, the same ones in every run.
MOST_EXAMPLES = 20_000

SHARDS = 8
PASSES = 5

#: Euclidean length of a text's feature values; longer rows learn faster.
ROW_LENGTH = 8.0

#: Characters of text worked on at once.
CHARS_AT_ONCE = 2_000_000


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slots of all texts one after another, and where each text's slots begin and end.

    A word pair is hashed by the difference of its words' hashes, so that all immediate
    repetitions of a word are one feature, whatever the word is.
    """
    cut = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, ends = cut.flatten().dictionary_encode(), cut.offsets.to_numpy().astype(np.int64)
    hashes = np.array([zlib.crc32(w.encode()) for w in words.dictionary.to_pylist()], np.uint64)
    word = hashes[words.indices.to_numpy()]
    pair = np.append(word[1:] - word[:-1], np.uint64(0)) if len(word) else word
    # Word i of the texts fills slots 2i and 2i + 1; a text's last word begins no pair.
    both = np.stack([word * np.uint64(0x9E3779B97F4A7C15), (pair + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)], axis=1)
    slots = (both.reshape(-1) >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64) % (SLOTS - 1)
    slots[2 * ends[1:][np.diff(ends) > 0] - 1] = SLOTS - 1
    return slots, 2 * ends


class FollowTheLeader:
    """FTRL-proximal logistic regression over sparse rows.

    The intercept is the labels' own odds and isn't learned: a text of few or unknown words is
    then as good as most.
    """

    def __init__(self, odds: float, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.01, l2: float = 0.01):
        self.base, self.alpha, self.beta, self.l1, self.l2 = np.log(odds), alpha, beta, l1, l2
        self.z, self.n = np.zeros(SLOTS), np.zeros(SLOTS)

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0,
                        (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, slots: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(slots)
        slope = (1 / (1 + np.exp(-np.clip(self.base + w @ values, -30, 30))) - label) * values
        n = self.n[slots]
        self.z[slots] += slope - (np.sqrt(n + slope ** 2) - np.sqrt(n)) / self.alpha * w
        self.n[slots] = n + slope ** 2


def sparse_row(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different slots and their counts, scaled to ``ROW_LENGTH``."""
    at, counts = np.unique(slots[slots < SLOTS - 1], return_counts=True)
    return at, counts * (ROW_LENGTH / max(1.0, np.sqrt((counts ** 2.0).sum())))


def train(docs: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES) -> np.ndarray:
    """Learn weights from ``labels`` (``doc_id``, ``label`` 0 or 1) and the texts of ``docs``.

    Null labels and labels without a document are left out; without any example, all weights are
    0 and every score is one half.
    """
    spark = docs.sparkSession
    share_package(spark)
    chosen = (labels.where("doc_id is not null and label is not null").select("doc_id", F.col("label").cast("int"))
              .groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples))

    def learn(rows):
        forget()
        texts = rows.sort_values(["order", "doc_id"])
        slots, ends = features(pa.array(texts["text"], pa.string()))
        examples = [(*sparse_row(slots[a:b]), y) for a, b, y in zip(ends, ends[1:], texts["label"])]
        positive = sum(y for *_, y in examples)
        model = FollowTheLeader(odds=(positive + 1) / (len(examples) - positive + 1))
        for _ in range(PASSES):
            for example in examples:
                model.learn(*example)
        weights = model.weights()
        weights[SLOTS - 1] = model.base
        used = np.flatnonzero(weights)
        return pd.DataFrame({"slot": used, "weight": weights[used]})

    # At most most_examples label rows are broadcast, so no text is shuffled to find its label.
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("order", F.xxhash64("doc_id", F.lit(1)))
    shards = examples.withColumn("shard", F.pmod("order", F.lit(SHARDS))).groupBy("shard")
    learned = shards.applyInPandas(learn, "slot long, weight double").groupBy("slot").agg(F.sum("weight")).collect()
    weights = np.zeros(SLOTS, np.float32)
    for slot, weight in learned:
        weights[slot] = weight / SHARDS
    return weights


def scorer(spark: SparkSession, weights: np.ndarray) -> Callable[[Column], Column]:
    """A column function that scores whole texts from 0 to 1; null texts count as empty."""
    share_package(spark)
    shared = spark.sparkContext.broadcast(weights)

    def scores(texts: pa.Array) -> pa.Array:
        forget()
        size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64))
        starts = np.flatnonzero(np.diff(size // CHARS_AT_ONCE, prepend=-1))
        out = np.full(len(texts), shared.value[SLOTS - 1], np.float64)
        for a, b in zip(starts, [*starts[1:], len(texts)]):
            slots, ends = features(texts.slice(a, b - a))
            for i in np.flatnonzero(np.diff(ends)):
                at, values = sparse_row(slots[ends[i]:ends[i + 1]])
                out[a + i] += shared.value[at] @ values
        return pa.array(1 / (1 + np.exp(-out)))

    return F.arrow_udf(scores, "double")


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and the ``score`` of each whole text."""
    return docs.select(F.col("doc_id").cast("long"), scorer(docs.sparkSession, weights)(F.col("text")).alias("score"))
