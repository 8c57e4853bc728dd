"""Near duplicates against a comparison of all pairs."""

import random

import pytest

from roadwatch.llm import near_duplicates
from roadwatch.llm.components import connected_components


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def smallest_reachable(texts, width, percent=80):
    sets, root = {i: shingles(t, width) for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:
        before = dict(root)
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root
    return root


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    found = [None, "", " \n", "one", "ONE", "one two", "one two three four five", "Ä", "ä"]
    for size in (30, 60, 400):
        base = [word() for _ in range(size)]
        for edits in (0, 0, 1, 1, 2, 3, 5, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = word()
            found.append(" ".join(copy))
        found.append("\n".join(base[:size // 2]))
    return dict(enumerate(found, 100))


@pytest.mark.parametrize("width", [4, 5])
@pytest.mark.parametrize("block", [512, 3])
def test_components_equal_those_of_all_pairs(spark, texts, width, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CLASSES_PER_BLOCK", block)
    docs = spark.createDataFrame([(i, t, "c") for i, t in texts.items()], "doc_id long, text string, class string")
    found = {r["doc_id"]: r for r in near_duplicates.find(docs, width).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == smallest_reachable(texts, width)
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(shingles(t, width)) for i, t in texts.items()}


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(5, text), (5, text), (9, text + " end"), (None, text), (None, "x"), (7, None), (8, "other words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_duplicates.keep_first(docs)
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["5", "7", "8", "None", "None"]
    assert near_duplicates.keep_first(docs.limit(0)).count() == 0


def test_long_chains_are_one_component(spark):
    edges = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (600, 600)]
    roots = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in roots} == {**{i: 0 for i in range(1, 201)}, 501: 500}
