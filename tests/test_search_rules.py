"""Word matching, filters and ranking on hand-built documents (names made up for the
tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadwatch.operators import search

DOC_SCHEMA = ("doc_id BIGINT, type STRING, data STRUCT<alertType: STRING, streetName: STRING, commune: STRING>")


def docs(spark, rows):
    return spark.createDataFrame([(i, t, {"alertType": t, "streetName": s, "commune": c})
                                  for i, (t, s, c) in enumerate(rows, start=1)], DOC_SCHEMA)


def ids(df):
    return sorted(r["doc_id"] for r in df.collect())


def test_word_match(spark):
    d = docs(spark, [("JAM", "Av. Grecia", "San Miguel"), ("JAM", "x", "San José de Maipo"),
                     ("JAM", "x", "Santiago"), ("ROAD_CLOSED", "x", "Ñuñoa"), ("JAM", "x", None)])
    assert ids(search.match_events(d, "data.commune", "san miguel")) == [1, 2]
    assert ids(search.match_events(d, "type", "ROAD")) == []
    assert ids(search.match_events(d, "type", "road_closed")) == [4]
    assert ids(search.match_events(d, "data.commune", "Nunoa")) == []
    assert ids(search.match_events(d, "data.commune", "ÑUÑOA")) == [4]
    assert ids(search.match_events(d, "data.commune", "  !! ")) == []


def test_filter_all_parameters(spark):
    d = docs(spark, [("JAM", "Av. Grecia", "San Miguel"), ("HAZARD", "Av. Grecia", "San Miguel")])
    assert ids(search.filter_events(d)) == [1, 2]
    assert ids(search.filter_events(d, alertType="jam", commune="", streetName=None)) == [1]
    assert ids(search.filter_events(d, alertType="jam", streetName="grecia")) == [1]
    with pytest.raises(ValueError):
        search.filter_events(d, alerttype="JAM")


def test_ranking_prefers_fuller_match(spark):
    d = docs(spark, [("POLICE", "x", "San José de Maipo"), ("POLICE", "x", "San Miguel"), ("JAM", "x", "San Miguel"),
                     ("POLICE", "x", "San Miguel")])
    got = search.search_events(d, commune="san miguel", alertType="POLICE").orderBy("rank").collect()
    assert [r["doc_id"] for r in got] == [2, 4, 1]
    assert got[0]["score"] == got[1]["score"] > got[2]["score"]
    none = search.search_events(d, limit=2).orderBy("rank").collect()
    assert [(r["doc_id"], r["rank"], r["score"]) for r in none] == [(1, 1, 0.0), (2, 2, 0.0)]


def test_limit_cuts_inside_ties_by_doc_id(spark):
    rows = [("JAM", "x", "Buin")] * 5 + [("JAM", "y", "Buin")] * 5
    d = docs(spark, rows)
    got = search.search_events(d, limit=7, alertType="jam").orderBy("rank").collect()
    assert [r["doc_id"] for r in got] == [1, 2, 3, 4, 5, 6, 7]


def test_request_log_counts(spark):
    d = docs(spark, [("JAM", "Av. Grecia", "San Miguel"), ("HAZARD", "x", "San Miguel"), ("JAM", None, None)])
    reqs = spark.createDataFrame(
        [(1, None, None, None, None, "san", []), (2, None, None, None, None, None, []),
         (3, None, None, "JAM", None, None, ["alerttype"]), (4, None, None, None, "nowhere", None, [])],
        "request_id BIGINT, requested_ts TIMESTAMP, type STRING, alertType STRING, streetName STRING, "
        "commune STRING, other_params ARRAY<STRING>")
    hits = {r["request_id"]: r["hits"] for r in search.hit_counts(d, reqs).collect()}
    assert hits == {1: 2, 2: 3, 4: 0}
    by_type = {(r["request_id"], r["alert_type"]): r["count"] for r in search.type_counts(d, reqs).collect()}
    assert by_type == {(1, "JAM"): 1, (1, "HAZARD"): 1, (2, "JAM"): 2, (2, "HAZARD"): 1}
    bad = search.invalid_requests(reqs).collect()
    assert [(r["request_id"], r["unknown_params"]) for r in bad] == [(3, ["alerttype"])]
    answers = search.search_requests(d, reqs).groupBy("request_id").agg(F.count(F.lit(1)).alias("n")).collect()
    assert {r["request_id"]: r["n"] for r in answers} == {1: 2, 2: 3}


def test_relaxed_searches(spark):
    d = docs(spark, [("JAM", "Av. Grecia", "San Miguel"), ("JAM", "Av. Grecia", None), ("HAZARD", "Los Peumos", "Buin"),
                     ("HAZARD", "Av. Grecia", "Buin")])
    reqs = spark.createDataFrame(
        [(1, None, "jam", "peumos", None, []),  # each word exists, the combination does not
         (2, None, "JAM", "peumos", None, []),  # the same again
         (3, None, None, None, "nowhere", []),  # its only parameter finds nothing
         (4, None, "jam", "nowhere", "miguel", []),  # one unknown word
         (5, "nothing", "jam", "nowhere", None, []),  # two unknown words: leaving out one doesn't help
         (6, None, "jam", "peumos", "san buin", []),  # each remaining pair, one of them by two words
         (7, None, "jam", None, None, []), (8, None, None, None, None, []), (9, None, "jam", "peumos", None, ["limit"]),
         (10, None, "jam", "!!", "", [])],  # given, but without a word
        "request_id BIGINT, type STRING, alertType STRING, streetName STRING, commune STRING, other_params ARRAY<STRING>")
    got = {(r["request_id"], r["dropped"]): r["hits"] for r in search.relaxed_counts(d, reqs).collect()}
    assert got == {(1, "alertType"): 1, (1, "streetName"): 2, (2, "alertType"): 1, (2, "streetName"): 2, (3, "commune"): 4,
                   (4, "alertType"): 0, (4, "streetName"): 1, (4, "commune"): 0,
                   (5, "type"): 0, (5, "alertType"): 0, (5, "streetName"): 0,
                   (6, "alertType"): 1, (6, "streetName"): 1, (6, "commune"): 0,
                   (10, "alertType"): 0, (10, "streetName"): 2}
    assert search.relaxed_counts(d.limit(0), reqs).filter("hits > 0").count() == 0


def test_repeated_and_broad_searches(spark):
    """Equal words in any order and case get equal answers, each under its own request."""
    d = docs(spark, [("JAM", "Av. Grecia", "San Miguel"), ("JAM", "Av. Grecia", "San Bernardo")])
    reqs = spark.createDataFrame([(1, None, "jam", None, "san miguel", []), (2, None, "JAM", "", "Miguel SAN san", [])],
                                 "request_id BIGINT, type STRING, alertType STRING, streetName STRING, commune STRING, "
                                 "other_params ARRAY<STRING>")
    rows = search.search_requests(d, reqs).collect()
    answers = {i: sorted((r["rank"], r["doc_id"], r["score"]) for r in rows if r["request_id"] == i) for i in (1, 2)}
    assert answers[1] == answers[2] and [a[1] for a in answers[1]] == [1, 2]


def test_log_answers_equal_single_answers(spark):
    """Also with missing values, repeated ids, equal scores at the limit, and no documents at all."""
    streets = ["Av. Grecia", "Los Peumos", "Grecia Grecia", None, ""]
    d = docs(spark, [(t, s, c) for t in ("JAM", "HAZARD", None) for s in streets for c in ("San Miguel", "Buin", None)] * 2)
    d = d.unionAll(d.filter("doc_id % 7 = 0"))
    asked = [(None, "jam", None, None), (None, None, "grecia", "san buin"), ("hazard", None, "av. grecia los", None),
             (None, None, None, "miguel"), (None, "jam", "nowhere", None), (None, "!!", None, ""), (None, None, None, None)]
    reqs = spark.createDataFrame([(i, *a, []) for i, a in enumerate(asked)] + [(0, None, None, "peumos", None, [])],
                                 "request_id BIGINT, type STRING, alertType STRING, streetName STRING, commune STRING, "
                                 "other_params ARRAY<STRING>")

    def answers(rows):
        return sorted((r["doc_id"], r["rank"], round(r["score"], 4)) for r in rows)

    for limit in (4, 1000):
        found = search.search_requests(d, reqs, limit).collect()
        for i, a in enumerate(asked):
            one = answers(search.search_events(d, limit, **dict(zip(search.FIELDS, a))).collect())
            if i == 0:  # two requests have this id
                one = sorted(one + answers(search.search_events(d, limit, streetName="peumos").collect()))
            assert answers(r for r in found if r["request_id"] == i) == one
    assert search.search_requests(d.limit(0), reqs).count() == 0


def test_log_answers_match_requests_once(spark):
    """Documents are ranked by finished scores, under numbers instead of texts."""
    d = docs(spark, [("JAM", "Av. Grecia", "San Miguel"), ("JAM", "Los Peumos", "Buin")])
    reqs = spark.createDataFrame([(1, None, "jam", "grecia", None, [])],
                                 "request_id BIGINT, type STRING, alertType STRING, streetName STRING, commune STRING, "
                                 "other_params ARRAY<STRING>")
    plan = search.search_requests(d, reqs)._jdf.queryExecution().optimizedPlan().toString()
    assert "arrays_overlap" not in plan and "to_json(struct" not in plan.lower()


def test_relaxed_searches_match_requests_once(spark):
    """One search finds what each request and its parts match; repeated ids and documents count each."""
    d = docs(spark, [("JAM", "Av. Grecia", "San Miguel"), ("HAZARD", "Los Peumos", None), (None, None, "Buin")])
    reqs = spark.createDataFrame([(1, None, "jam", "peumos", None, []), (1, None, None, "grecia", "buin", []), (2, None, "", None, "buin", [])],
                                 "request_id BIGINT, type STRING, alertType STRING, streetName STRING, commune STRING, "
                                 "other_params ARRAY<STRING>")
    relaxed = search.relaxed_counts(d.unionAll(d.filter("doc_id = 1")), reqs)
    assert sorted((r["request_id"], r["dropped"], r["hits"]) for r in relaxed.collect()) == [
        (1, "alertType", 1), (1, "commune", 2), (1, "streetName", 1), (1, "streetName", 2)]
    assert "arrays_overlap" not in relaxed._jdf.queryExecution().optimizedPlan().toString()
