"""Manifests against hash trees built node by node."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadwatch.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*fields):
    return h(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def plain_tree(leaves):
    """The root over the leaves, and each leaf's siblings (before, after) level by level."""
    ways, under, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        for i, below in enumerate(under):
            first = i - i % 3
            for leaf in below:
                ways[leaf].append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 3])))
        under = [sum(under[i:i + 3], []) for i in range(0, len(nodes), 3)]
        nodes = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], ways


@pytest.mark.parametrize("levels", range(1, 8))
def test_every_node_has_its_own_address(levels):
    found = np.concatenate([manifest.address(d, np.arange(3 ** d), levels) for d in range(levels)])
    assert sorted(found.tolist()) == list(range(manifest.size_of(levels)))
    # Every lower part lies in one piece.
    upper = levels // 2
    if upper:
        first = [manifest.address(upper + d, np.arange(3 ** d), levels) for d in range(levels - upper)]
        assert sorted(np.concatenate(first).tolist()) == list(range(manifest.size_of(upper), manifest.size_of(upper) + manifest.size_of(levels - upper)))


def test_records_prove_the_root(spark, scratch_dir, monkeypatch):
    # 6 000 records need a second level of blocks; the others are small trees of every shape.
    sizes = {"big": 6000, None: 1, "": 2, "é": 3, "z": 4, "a": 28}
    rows = [(source, i if i else None, leaf_of(source, i), "kept") for source, n in sizes.items() for i in range(n)] + [("a", 5, leaf_of("a", 5), "kept")]
    records = spark.createDataFrame(rows, "source string, doc_id long, leaf string, root_note string").repartition(5)
    manifest.write_manifest(records, os.path.join(scratch_dir, "m"))
    found = manifest.prove(spark, os.path.join(scratch_dir, "m")).withColumn("up", manifest.folded(F.col("leaf"), F.col("siblings"))).collect()
    assert len(found) == len(rows)
    by_source = {}
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted((r for r in rows if r[0] == source), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        by_source[source] = (own, *plain_tree([r[2] for r in own]))
    root, tops = plain_tree([v[1] for v in by_source.values()])
    expected = []
    for (own, subroot, ways), top in zip(by_source.values(), tops):
        expected += [(*r, subroot, root, tuple(way + top)) for r, way in zip(own, ways)]
    got = [(r["source"], r["doc_id"], r["leaf"], r["root_note"], r["subroot"], r["root"], tuple(tuple(s) for s in r["siblings"])) for r in found]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))
    assert {r["up"] for r in found} == {root}


def test_digests_tell_nulls_from_texts(spark):
    rows = [(None, "-", ""), (12, "é\n", None)]
    table = spark.createDataFrame(rows, "a long, b string, c string")
    assert [r[0] for r in table.select(manifest.digest(F.col("a"), F.col("b"), F.col("c"))).collect()] == [leaf_of(*r) for r in rows]


def test_one_record_is_its_own_root_and_none_gives_no_proof(spark, scratch_dir):
    one = spark.createDataFrame([("s", 1, "ab" * 32)], "source string, doc_id long, leaf string")
    manifest.write_manifest(one, os.path.join(scratch_dir, "one"))
    assert [tuple(r) for r in manifest.prove(spark, os.path.join(scratch_dir, "one")).collect()] == [("s", 1, "ab" * 32, "ab" * 32, "ab" * 32, [])]
    manifest.write_manifest(one.limit(0), os.path.join(scratch_dir, "none"))
    assert manifest.prove(spark, os.path.join(scratch_dir, "none")).count() == 0
