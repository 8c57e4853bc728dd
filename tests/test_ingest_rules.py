"""Feed parsing, normalisation, seed conversion and text repair on hand-built input.
All bodies, lines and names below are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roadwatch.operators import flatten, normalize, textrepair
from roadwatch.schemas import FLAT_COLUMNS
from roadwatch.sources import seedcsv

LANDED = dt.datetime(2025, 6, 2, 21, 0, 0)


def bodies(spark, *texts):
    return spark.createDataFrame([(i, f"f{i}", 0, LANDED, t) for i, t in enumerate(texts)],
                                 "body_id BIGINT, file_name STRING, point_id INT, landed_ts TIMESTAMP, body STRING")


def seed_records(spark, *rows):
    full = [tuple(r.get(c) for c in FLAT_COLUMNS) for r in rows]
    return spark.createDataFrame([(f"s{i}", i + 1, *r) for i, r in enumerate(full)],
                                 "file_name STRING, line_no INT, " + ", ".join(f"`{c}` STRING" for c in FLAT_COLUMNS))


def test_seed_records_to_alerts(spark):
    t = F.lit("2025-09-02 00:00:00").cast("timestamp")
    recs = seed_records(spark,
                        {"id": "a", "latitude": "-33.4abc", "longitude": "NaN", "timestamp": "2025-06-02T20:35:36.242Z"},
                        {"city": "Buin", "country": None, "latitude": None, "timestamp": "not-a-date"},
                        {"city": "Buin", "timestamp": "2025-06-02 12:00:00-04:00"},
                        {"id": "b", "timestamp": "2025-13-45T07:00:00Z"},
                        {"id": "c", "timestamp": "  2.5e1x", "latitude": " +2.5e1x"})
    rows = {r["line_no"]: r for r in normalize.seed_records_to_alerts(recs, t, keep=("line_no",)).collect()}
    assert (rows[1]["x"], rows[1]["y"], rows[1]["pubMillis"]) == (-33.4, 0.0, 1748896536242)
    assert rows[2]["id"].startswith("auto_") and rows[2]["city"] == "Buin" and rows[2]["country"] == "Chile"
    assert rows[2]["pubMillis"] == 1756771200000 and rows[2]["reportBy"] == "guest"
    assert rows[3]["pubMillis"] == 1748880000000
    assert rows[4]["pubMillis"] == 1756771200000
    assert rows[5]["x"] == 25.0
    again = normalize.seed_records_to_alerts(recs, t, keep=("line_no",)).filter("line_no = 2").first()
    assert again["id"] == rows[2]["id"]


def test_flatten_defaults(spark):
    docs = spark.createDataFrame(
        [(1, None, {"country": None, "commune": "Buin", "city": None, "streetName": None, "alertType": None,
                    "alertSubtype": None, "description": None, "location": None, "idEvent": None,
                    "timestamp": None, "user": None}, None),
         (2, None, {"country": "", "commune": "Buin", "city": "X", "streetName": "s", "alertType": "JAM",
                    "alertSubtype": "", "description": "d", "location": {"lat": -70.5731, "lon": None},
                    "idEvent": "e", "timestamp": LANDED, "user": "u"}, None)],
        "doc_id BIGINT, type STRING, data STRUCT<country: STRING, commune: STRING, city: STRING, streetName: STRING,"
        " alertType: STRING, alertSubtype: STRING, description: STRING, location: STRUCT<lat: DOUBLE, lon: DOUBLE>,"
        " idEvent: STRING, timestamp: TIMESTAMP, user: STRING>, createdAt TIMESTAMP")
    rows = {r["doc_id"]: r for r in flatten.flatten_documents(docs).collect()}
    assert [rows[1][c] for c in FLAT_COLUMNS] == ["no-id", "alert", "", "Buin", "Buin", "CL", "", "", "0", "0",
                                                  "guest", ""]
    assert rows[2]["country"] == "" and rows[2]["latitude"] == "-70.5731" and rows[2]["longitude"] == "0"
    assert rows[2]["timestamp"] == "2025-06-02T21:00:00.000Z"


def test_split_glued_and_junk(spark):
    lines = spark.createDataFrame([(1, "a,1,2025-06-02T20:35:36.242Zalert-2,b"), (2, ""), (3, "ID,TYPE,x"),
                                   (4, "x,cause undefined"), (5, "x,Undefined")], "line_id BIGINT, line STRING")
    pieces = textrepair.split_glued(lines).orderBy("line_id", "piece").collect()
    assert [(r["line_id"], r["piece"], r["value"]) for r in pieces][:2] == [
        (1, 0, "a,1,2025-06-02T20:35:36.242Z"), (1, 1, "alert-2,b")]
    kept = textrepair.drop_junk(textrepair.split_glued(lines)).collect()
    assert sorted((r["line_id"], r["piece"]) for r in kept) == [(1, 0), (1, 1), (5, 0)]


def test_flat_line_parsing(spark):
    lines = spark.createDataFrame([(1, '"a","Río Claro, Las Vertientes","x ""q""",,""'), (2, 'a,b,"open, field'),
                                   (3, ",".join(str(i) for i in range(15)))], "line_id BIGINT, line STRING")
    rows = {r["line_id"]: r for r in textrepair.read_flat_lines(lines).collect()}
    assert (rows[1]["type"], rows[1]["subtype"], rows[1]["commune"], rows[1]["city"]) == (
        "Río Claro, Las Vertientes", 'x "q"', None, None)
    assert rows[2]["subtype"] == "open, field" and rows[2]["commune"] is None
    assert rows[3]["timestamp"] == "11"


def test_seed_records_span_lines_and_drop_headers(spark):
    lines = ['ID,TYPE,SUB_TYPE', '"a","JAM","","Buin","Buin","CL","s","line one', 'line two",1,2,u,t', '',
             'b,HAZARD', 'ID,TYPE']
    df = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(lines)], "file_name STRING, line_no INT, line STRING")
    rows = {r["line_no"]: r for r in seedcsv.read_seed_records(df).collect()}
    assert sorted(rows) == [2, 5]
    assert rows[2]["description"] == "line one\nline two" and rows[2]["user"] == "u"
    assert rows[2]["subtype"] is None and rows[5]["type"] == "HAZARD" and rows[5]["subtype"] is None
