"""Credential scans against plain matching, on texts and credentials made up for the test."""

import hashlib
import re

from roadwatch.llm import credentials, queries
from tests.conftest import data_dir

HEX = "0f3a9c1b7e5d2468ace013579bdf2468"
GITHUB = "ghp_" + "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5P6q7R8"


def plain_spans(text):
    """Spans of the kinds that are always reported, by start, then kind."""
    found = []
    for m in re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text or "", re.I | re.A):
        found += [(m.start(), 0, f"assign:{m.start()}:{m.end()}")] if len(m[2]) >= 6 else []
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
    return [s for _, _, s in sorted(found)]


def scanned(docs):
    return sorted((-1 if r["doc_id"] is None else r["doc_id"], [(s["kind"], s["start"], s["end"], s["owners"], s["repositories"], s["live"]) for s in r["secrets"]])
                  for r in credentials.scan(docs).collect())


def test_values_of_many_owners_are_examples(spark):
    rows = [(1, f"é my {GITHUB} key", "a"), (2, f"again {GITHUB}", "a"),
            *[(10 + i, f'token = "{HEX}" and ghp_{"Zz9Yy8Xx7Ww6" * 3}', f"s{i}") for i in range(3)], (20, "password: changeme-now", None)]
    found = dict(scanned(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert found[1] == [("github", 5, 5 + len(GITHUB), 1, 2, True)] and found[2][0][0] == "github"
    # Copied examples stay where they are always reported, and go where they are not.
    assert found[10] == found[12] == [("assign", 0, 41, 3, 3, False), ("hex", 9, 41, 3, 3, False)]
    assert found[20] == [("assign", 0, 22, 1, 1, False)]


def test_odd_texts_give_what_plain_matching_gives(spark):
    texts = [None, "", "secret:token:abcdefgh", "TOKEN=abc token = 'abcdef'", "paſsword=abcdef", "toKen=abcdef", "api_key\":\"x/y+z=.-",
             "AKIA" + "A" * 15, "AKIAAKIA" + "9" * 12, "\U0001f600 AKIA" + "B" * 16, HEX * 3000, "x" + HEX[:23] + "g", "password  =\tabcdef",
             ("token=" + HEX + " ") * 500]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)] + [(3, texts[3], "s", 1), (None, texts[3], None, 1)],
                                 "doc_id long, text string, source string, owner int").repartition(3)
    found = scanned(docs)
    assert len(found) == len(texts) + 2
    for doc_id, secrets in found:
        text = texts[3] if doc_id == -1 else texts[doc_id]
        assert [f"{k}:{a}:{b}" for k, a, b, *_ in secrets if k in credentials.ALWAYS] == plain_spans(text)
    assert credentials.scan(docs.limit(0)).count() == 0


def test_the_job_reports_every_document(spark):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").collect()}
    found = queries.scan_secrets(spark, data_dir("sf0.01")).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(docs) and any(r["spans"] for r in found)
    for r in found:
        spans = plain_spans(docs[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [s for s in r["spans"].split(",") if s.split(":")[0] in credentials.ALWAYS] == spans
        assert (r["n_assign"], r["n_access"], r["n_hex"]) == tuple(sum(s.startswith(k) for s in spans) for k in credentials.ALWAYS)
