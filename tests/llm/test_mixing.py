"""Source mixing: targets against a plain water-filling, and words taken against the targets."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from roadwatch.llm import mixing


def plain_targets(sizes, weights=(5, 2, 1), volume=1.5, most=2):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, full = {s: weights[i % 3] for i, s in enumerate(order)}, set()
    while True:
        spare = volume * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        rest = sum(weight[s] for s in order if s not in full)
        target = {s: most * sizes[s] if s in full else weight[s] * spare / rest for s in order}
        over = {s for s in order if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, s, (i * 37) % 90) for i, s in enumerate(["hot"] * 400 + ["b", "Z", None, "é", "tiny"] * 30 + ["empty"])]
    rows += [(7, "hot", 50), (7, "hot", 50), (None, None, 10)]
    rows[550] = (550, "empty", 0)
    return spark.createDataFrame(rows, "doc_id long, source string, words int").repartition(5)


def test_each_source_meets_its_target(docs):
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in docs.collect():
        sizes[r["source"]] += r["words"]
    result = mixing.taken(docs, F.col("words"), block_words=64).collect()
    assert len(result) == docs.count() and all(0 <= r["taken"] <= 2 * r["size"] for r in result)
    for r in result:
        taken[r["source_size"]] += r["taken"]
        targets[r["source_size"]] = r["target"]
    assert sorted(targets.values()) == pytest.approx(sorted(set(plain_targets(sizes).values())))
    per_size = defaultdict(float)
    for source, target in plain_targets(sizes).items():
        per_size[sizes[source]] += target
    assert all(abs(taken[s] - t) <= 2 for s, t in per_size.items())


def test_reruns_agree_and_sources_alternate(docs):
    first, again = (sorted(mixing.mix(docs, F.col("words"), block_words=64)[1].collect()) for _ in range(2))
    assert first == again
    slots = mixing.schedule(docs.sparkSession.createDataFrame([("a", 60), ("b", 40)], "key string, n_slots long"), 100)
    rows = slots.orderBy("slot").collect()
    assert [r["slot"] for r in rows] == list(range(100))
    for n in range(10, 101, 10):  # never far from the share, from the start on
        assert abs(sum(r["key"] == "a" for r in rows[:n]) - 0.6 * n) <= 2
    assert sorted(r["rank"] for r in rows if r["key"] == "b") == list(range(40))


def test_rounding_loses_no_source(spark):
    rows = [(i, "big", 100) for i in range(20)] + [(100, "one", 5000), (200, "two", 4000), (201, "two", 4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words int")
    taken = {r["doc_id"]: r for r in mixing.taken(docs, F.col("words"), weights=(5.0, 1.0, 1.0), volume=0.3).collect()}
    assert 0 < taken[100]["taken"] < 2500 and 0 < taken[200]["taken"] + taken[201]["taken"] < 2000
    repeated = [r["doc_id"] for r in mixing.repeat(docs, F.col("words"), weights=(5.0, 1.0, 1.0), volume=0.3).collect()]
    assert repeated.count(100) == 1 and repeated.count(200) + repeated.count(201) == 1


def test_rows_are_repeated_as_taken(docs):
    extra = docs.withColumn("taken", F.lit("kept"))
    repeated = mixing.repeat(extra, F.col("words"))
    assert repeated.columns == extra.columns and {r["taken"] for r in repeated.collect()} == {"kept"}
    assert mixing.repeat(docs.limit(0), F.col("words")).count() == 0


def test_documents_come_in_the_order_of_the_mix(docs):
    """By their first slot, drawn documents of a source with many slots lie all along the mix."""
    rows = mixing.taken(docs, F.col("words"), block_words=64).collect()
    assert all((r["first_slot"] is None) == (r["taken"] == 0) for r in rows)
    hot = max(r["source_size"] for r in rows)
    first = sorted(r["first_slot"] for r in rows if r["taken"] and r["source_size"] == hot)
    last = max(r["first_slot"] for r in rows if r["taken"])
    assert first[0] < last / 10 and max(b - a for a, b in zip(first, first[1:])) < last / 10
