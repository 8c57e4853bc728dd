"""Suggested search words against comparing every pair; all words are made up."""

import random
import unicodedata

from pyspark.sql import functions as F

from roadwatch.operators import spelling
from roadwatch.schemas import SEARCH_REQUEST


def plain(word):
    return "".join(c for c in unicodedata.normalize("NFD", word) if not unicodedata.combining(c))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_suggestions_equal_comparing_all_words(spark):
    rng = random.Random(3)
    word = lambda most: "".join(rng.choice("abñé") for _ in range(rng.randint(1, most)))
    streets = [word(9) for _ in range(150)] + ["ñandú", "x" * 5000]
    asked = sorted({word(9) for _ in range(150)} | {"nandu", "nandu1", "Ñ", "zzzzzz"})
    docs = spark.createDataFrame([(s,) for s in streets], "street string").select(
        F.lit("").alias("type"), F.struct(F.lit(None).cast("string").alias("alertType"), F.col("street").alias("streetName"),
                                          F.lit(None).cast("string").alias("commune")).alias("data"))
    requests = spark.createDataFrame([(i, None, None, None, a, None, []) for i, a in enumerate(asked)], SEARCH_REQUEST)
    found = {r["word"]: r["suggestion"] for r in spelling.suggest_words(docs, requests).collect()}
    expected = {}
    for a in {a.lower() for a in asked} - set(streets):
        most = 0 if len(a) <= 2 else 1 if len(a) <= 5 else 2
        near = [(edits(plain(a), plain(s)), -streets.count(s), s) for s in set(streets) if abs(len(s) - len(a)) <= 2 and len(s) < 100]
        near = sorted(n for n in near if n[0] <= most and "1" not in a)
        expected[a] = near[0][2] if near else None
    assert found == expected and found["nandu"] == "ñandú" and found["nandu1"] is None
    assert spelling.suggest_words(docs.limit(0), requests).where("suggestion is not null").count() == 0
