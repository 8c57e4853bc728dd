"""Periodic runs against definitions applied word by word, on small random and odd texts."""

import random
import re

import numpy as np
import pytest

from roadwatch.llm import periodic_runs


def longest_lyndon_words(symbols):
    found = []
    for i, symbol in enumerate(symbols):
        end = symbols.index(0, i) if 0 in symbols[i:] else len(symbols)
        words = [symbols[i:j] for j in range(i + 1, end + 1)]
        found.append(max((len(w) for w in words if all(w < w[k:] for k in range(1, len(w)))), default=0) if symbol else 0)
    return found


def plain_runs(words, min_length):
    found, n = [], len(words)
    for period in range(1, n // 2 + 1):
        i = 0
        while i < n - period:
            start = i
            while i < n - period and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if length >= max(min_length, 2 * period) and not any(
                    all(words[k] == words[k + q] for k in range(start, start + length - q)) for q in range(1, period)):
                found.append((start, length, period))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def random_words(rng):
    n = rng.randint(0, 40)
    words = [rng.randint(1, rng.randint(1, 5)) for _ in range(n)]
    if n and rng.random() < 0.6:
        start = rng.randrange(n)
        period = rng.randint(1, max(1, (n - start) // 2))
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
    return words


def test_places_are_grouped_by_their_longest_lyndon_word():
    rng = random.Random(1)
    for _ in range(400):
        symbols = [0] + [rng.randint(0, 3) for _ in range(rng.randint(0, 14))]
        assert periodic_runs.lyndon_lengths(np.array(symbols)).tolist() == longest_lyndon_words(symbols)


@pytest.mark.parametrize("min_length", [2, 7, 12])
def test_all_runs_of_all_texts_are_found(min_length):
    rng = random.Random(min_length)
    for _ in range(300):
        texts = [random_words(rng) for _ in range(rng.randint(1, 3))]
        ends = np.append(0, np.cumsum([len(t) for t in texts]))
        owner, runs = periodic_runs.runs_of_texts(np.array(sum(texts, []), np.int64), ends, min_length)
        assert [[tuple(r) for r in runs[owner == i].tolist()] for i in range(len(texts))] == [plain_runs(t, min_length) for t in texts]


def test_texts_collapse_to_their_first_periods(spark):
    texts = [None, "", " \n\t ", "one", "go " * 12, "go " * 11, "a b\x0bc " * 5 + "d", "x\xa0y z " * 7, "é ü " * 3000 + "end",
             "head " + "a a b " * 6 + "c " * 20, "go " * 12]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1), (3, "one", 1)],
                                 "doc_id long, text string, runs int")
    rows = periodic_runs.detect(docs.repartition(2)).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = "no id" if r["doc_id"] is None else texts[r["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(x) for x in r["runs"]]
        if len(words) < 100:
            assert runs == plain_runs(words, 12)
        assert r["collapsed"] == collapse(words, runs)
    assert {r["doc_id"]: [tuple(x) for x in r["runs"]] for r in rows}[8] == [(0, 6000, 2)]
    assert periodic_runs.detect(docs.limit(0)).count() == 0
