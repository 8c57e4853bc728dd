"""Episodes, unusual days and point yields with results written out by hand; all rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from roadwatch.operators import patterns
from roadwatch.schemas import FEED_BODY

T0 = dt.datetime(2025, 6, 2, 23, 10)


def test_episodes_end_after_an_hour_without_sightings(spark):
    rows = [("poll-1", 0, "JAM", "Buin", "A", "x"), ("poll-1", 60, "JAM", "Buin", "A", "y"), ("poll-2", 60, "JAM", "Buin", "A", "x"),
            ("poll-3", 121, "JAM", "Buin", "A", None), ("poll-3", 121, "HAZARD", "Buin", "A", "z"), ("seed-1", 90, "JAM", "Buin", "A", "s"),
            ("poll-3", 5, "JAM", "Buin", "", "x"), ("poll-3", 5, None, "Buin", "A", "x"), ("poll-3", 5, "JAM", None, "A", "x")]
    table = spark.createDataFrame([(load, T0 + dt.timedelta(minutes=m), *rest) for load, m, *rest in rows],
                                  "load_id string, ingest_ts timestamp, alertType string, commune string, streetName string, idEvent string")
    docs = table.select("load_id", "ingest_ts", F.struct("alertType", "commune", "streetName", "idEvent").alias("data"))
    found = sorted((r["alert_type"], (r["started"] - T0).seconds // 60, (r["ended"] - T0).seconds // 60, r["sightings"], r["alerts"])
                   for r in patterns.street_episodes(docs).collect())
    assert found == [("HAZARD", 121, 121, 1, 1), ("JAM", 0, 60, 3, 2), ("JAM", 121, 121, 1, 0)]
    assert patterns.street_episodes(docs.limit(0)).count() == 0


def test_unusual_days_have_three_times_the_daily_mean(spark):
    events = [("Buin", "2025-06-01", "JAM")] * 3 + [("Buin", "2025-06-01", "HAZARD")] * 3 + [("Ñuñoa", f"2025-06-0{d}", "JAM") for d in (1, 2, 3)]
    events += [("Paine", "2025-06-02", "JAM")] * 4
    clean = spark.createDataFrame([(c, d + "T10:00:00.000Z", t) for c, d, t in events], "commune string, timestamp string, type string")
    rows = [(r["commune"], str(r["day"]), r["count"], r["daily_mean"], r["top_type"]) for r in patterns.unusual_commune_days(clean).collect()]
    assert rows == [("Buin", "2025-06-01", 6, 2.0, "HAZARD")]
    assert patterns.unusual_commune_days(clean.limit(0)).count() == 0


def test_points_own_the_alerts_that_no_other_delivers(spark):
    body = lambda *ids: '{"alerts":[' + ",".join(f'{{"id":"{i}"}}' for i in ids) + ',{"city":"Buin"}]}'
    rows = [(1, "f", 0, T0, body("a", "b")), (2, "f", 1, T0, body("b", "c")), (3, "f", 0, T0, body("a", "b")), (4, "f", 2, T0, "{}"),
            (5, "f", 1, T0 - dt.timedelta(hours=1), body("a"))]
    found = sorted(map(tuple, patterns.feed_point_yield(spark.createDataFrame(rows, FEED_BODY)).collect()))
    assert found == [(0, 2, 0, 2, 0, 1), (1, 2, 0, 3, 1, 2), (2, 1, 1, 0, 0, 0)]


def test_a_version_lasts_until_subtype_or_description_changes(spark):
    rows = [(1, 0, "a", "", None), (2, 1, "a", None, ""), (3, 130, "a", None, None), (4, 131, "a", "HEAVY", ""), (5, 131, "a", "", ""),
            (6, 200, "a", "", " "), (7, 201, "a", "", " "), (8, 0, None, "", ""), (9, 5, "", "x", "y")]
    docs = spark.createDataFrame([(i, T0 + dt.timedelta(minutes=m), *rest) for i, m, *rest in rows],
                                 "doc_id long, ingest_ts timestamp, idEvent string, alertSubtype string, description string")
    docs = docs.select("doc_id", "ingest_ts", F.struct("idEvent", "alertSubtype", "description").alias("data"))
    minutes = lambda t: t and (t - T0).seconds // 60
    expected = [("", 1, "x", "y", 5, None, 1), ("a", 1, "", "", 0, 131, 3), ("a", 2, "HEAVY", "", 131, 131, 1), ("a", 3, "", "", 131, 200, 1),
                ("a", 4, "", " ", 200, None, 2)]
    for span in (1, 60, 100_000):
        found = sorted((r[0], r[1], r[2], r[3], minutes(r[4]), minutes(r[5]), r[6]) for r in patterns.alert_history(docs, span).collect())
        assert found == expected
    assert patterns.alert_history(docs.limit(0)).count() == 0
