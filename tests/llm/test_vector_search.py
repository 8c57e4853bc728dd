"""Vector search against exact distances to all vectors."""

import numpy as np
from pyspark.sql import functions as F

from roadwatch.llm import vector_search


def table(spark, rows):
    return vector_search.usable(spark.createDataFrame(rows, "vec_id long, v array<float>"), "v")


def test_most_true_neighbours_are_found_in_order(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "ROWS_PER_BLOCK", 500)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 32))
    points = (centres[rng.integers(0, 20, 2000)] + rng.normal(size=(2000, 32)) / 2).astype(np.float32)
    vectors = table(spark, [(i, p.tolist()) for i, p in enumerate(points)])
    rows = vector_search.search(vectors, vectors.where("vec_id % 50 = 0")).toPandas()
    exact, found = points.astype(float), 0
    for query, own in rows.groupby("query_id"):
        own = own.sort_values("rank")
        distances = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        assert own["rank"].tolist() == list(range(1, 11)) and query not in set(own["vec_id"])
        assert np.allclose(own["score"], distances[own["vec_id"]], rtol=1e-12) and own["score"].is_monotonic_increasing
        found += len(set(np.argsort(distances)[1:11]) & set(own["vec_id"]))
    assert found >= 0.9 * 10 * rows["query_id"].nunique()


def test_every_code_within_the_radius_is_found():
    codes = np.random.default_rng(1).integers(0, 256, (3000, 4), dtype=np.uint8)
    index = vector_search.MultiIndex(codes)
    for radius in range(0, 17, 3):
        apart = np.unpackbits(codes ^ codes[7], axis=1).sum(axis=1)
        assert index.within(codes[7], radius).tolist() == np.flatnonzero(apart <= radius).tolist()


def test_odd_vectors_take_no_part_and_ties_rank_by_id(spark):
    nan, rows = float("nan"), [(i, [1.0, 0.0]) for i in (5, 3, 9, 9)]
    rows += [(1, None), (2, []), (4, [0.0, 0.0]), (6, [nan, 1.0]), (7, [None, 1.0]), (8, [float("inf"), 1.0]), (None, [1.0, 1.0]),
             (10, [1.0, 2.0, 3.0]), (0, [1.0, 0.0])]
    vectors = table(spark, rows)
    found = vector_search.search(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found] == [(1, 3, 0.0), (2, 5, 0.0), (3, 9, 0.0)]
    none = vectors.where(F.lit(False))
    assert vector_search.search(none, none).count() == 0
