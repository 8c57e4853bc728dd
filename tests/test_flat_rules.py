"""Validation, deduplication, hour extraction and counting rules on hand-built rows."""

from __future__ import annotations

from roadwatch.operators import counts, dedup, hours, reports, validate
from roadwatch.schemas import FLAT_COLUMNS

BASE = {"id": "alert-1", "type": "JAM", "subtype": "JAM_HEAVY_TRAFFIC", "commune": "Ñuñoa", "city": "Ñuñoa",
        "country": "CL", "street_name": "Av. Grecia", "description": "", "latitude": "-70.6",
        "longitude": "-33.4", "user": "guest", "timestamp": "2025-06-02T20:35:36.242Z"}


def flat_rows(spark, *changes):
    rows = []
    for seq, change in enumerate(changes, start=1):
        r = dict(BASE, **change)
        rows.append((seq, *[r[c] for c in FLAT_COLUMNS]))
    schema = "ingest_seq BIGINT, " + ", ".join(f"`{c}` STRING" for c in FLAT_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_validation_rules(spark):
    df = flat_rows(spark,
                   {},                                   # 1 valid
                   {"subtype": None},                    # 2 valid: optional null
                   {"subtype": ""},                      # 3 valid: optional empty
                   {"street_name": "undefined"},         # 4 rejected
                   {"street_name": "Undefined"},         # 5 valid: exact comparison
                   {"description": "cause undefined"},   # 6 valid: only the exact text counts
                   {"country": ""},                      # 7 rejected: required empty
                   {"id": "ID"},                         # 8 header
                   {"commune": None},                    # 9 rejected
                   {"timestamp": "undefined"},           # 10 rejected
                   {"id": " undefined"})                 # 11 valid: no trimming
    valid = {r["ingest_seq"] for r in validate.valid_flat_events(df).collect()}
    assert valid == {1, 2, 3, 5, 6, 11}
    reasons = {r["ingest_seq"]: r["reason"] for r in validate.rejected_flat_events(df).collect()}
    assert reasons == {4: "street_name:undefined", 7: "country:missing", 8: "header",
                       9: "commune:missing", 10: "timestamp:undefined"}


def test_valid_rows_blank_to_null_and_idempotent(spark):
    df = flat_rows(spark, {"subtype": "", "description": ""})
    once = validate.valid_flat_events(df)
    row = once.first()
    assert row["subtype"] is None and row["description"] is None
    assert sorted(once.collect()) == sorted(validate.valid_flat_events(once).collect())


def test_first_reason_in_column_order(spark):
    df = flat_rows(spark, {"type": None, "user": "undefined"}, {"subtype": "undefined", "commune": ""})
    reasons = dict((r["ingest_seq"], r["reason"]) for r in validate.rejected_flat_events(df).collect())
    assert reasons == {1: "type:missing", 2: "subtype:undefined"}


def test_invalid_copy_never_hides_a_valid_one(spark):
    df = flat_rows(spark, {"country": ""}, {"user": "second"}, {"user": "third"})
    clean = dedup.dedup_flat_events(validate.valid_flat_events(df)).collect()
    assert [(r["ingest_seq"], r["user"]) for r in clean] == [(2, "second")]


def test_no_id_is_one_id(spark):
    df = flat_rows(spark, {"id": "no-id"}, {"id": "no-id", "type": "HAZARD"}, {"id": "alert-2"})
    clean = dedup.dedup_flat_events(validate.valid_flat_events(df))
    assert sorted(r["id"] for r in clean.collect()) == ["alert-2", "no-id"]


def test_hour_from_text(spark):
    texts = ['"2025-06-02T05:06:36.000Z"', "2025-13-45T07:00:00Z", "2025-06-02T20:00:00-04:00",
             "2025-06-02 12:00:00", "2025-06-02T24:00:00Z", "not-a-date"]
    df = flat_rows(spark, *[{"id": f"a{i}", "timestamp": t} for i, t in enumerate(texts)])
    got = {r["id"]: (r["clean_timestamp"], r["hour_str"], r["hour_int"]) for r in hours.with_hour(df).collect()}
    assert got["a0"] == ("2025-06-02T05:06:36.000Z", "05", 5)
    assert got["a1"][2] == 7 and got["a2"][2] == 20
    assert got["a3"] == ("2025-06-02 12:00:00", None, -1)
    assert got["a4"][2] == 24 and got["a5"][2] == -1
    kept = {r["id"] for r in hours.valid_hours(hours.with_hour(df)).collect()}
    assert kept == {"a0", "a1", "a2"}


def test_timestamp_parts_by_position(spark):
    df = flat_rows(spark, {"timestamp": "2025-06-02T20:35:36.242Z"}, {"id": "b", "timestamp": "2025"})
    got = {r["id"]: r for r in hours.timestamp_parts(df).collect()}
    a = got["alert-1"]
    assert (a["timestamp_length"], a["date_part"], a["time_part"], a["hour_part"]) == (24, "2025-06-02", "20:35:36", "20")
    assert (got["b"]["date_part"], got["b"]["time_part"], got["b"]["hour_part"]) == ("2025", "", "")


def test_type_subtype_label(spark):
    df = flat_rows(spark, {"type": "POLICE", "subtype": None}, {"id": "b", "type": "POLICE", "subtype": "NONE"},
                   {"id": "c", "type": "JAM", "subtype": "JAM_HEAVY_TRAFFIC"})
    got = {r["type_subtype"]: r["count"] for r in counts.count_by_type_subtype(df).collect()}
    assert got == {"POLICE-NONE": 2, "JAM-JAM_HEAVY_TRAFFIC": 1}


def test_counts_on_empty_input(spark):
    empty = flat_rows(spark).limit(0)
    assert counts.count_rows(empty).collect()[0]["count"] == 0
    assert counts.count_distinct_communes(counts.count_by_commune(empty)).collect()[0]["count"] == 0
    dist = reports.type_distribution(counts.count_by_type(empty)).collect()
    assert [(r["event_type"], r["count"], r["percentage"]) for r in dist] == [("TOTAL", 0, 100.0)]
    assert reports.hourly_histogram(counts.count_by_hour(hours.valid_hours(hours.with_hour(empty)))).count() == 0


def test_type_distribution_truncates(spark):
    rows = [("JAM", 3996), ("HAZARD", 1351), ("POLICE", 1154), ("ACCIDENT", 355), ("ROAD_CLOSED", 141),
            ("CHIT_CHAT", 108), ("TYPE", 1)]
    df = spark.createDataFrame(rows, "event_type STRING, count BIGINT")
    got = {r["event_type"]: r["percentage"] for r in reports.type_distribution(df).collect()}
    assert got == {"JAM": 56.2, "HAZARD": 19.0, "POLICE": 16.2, "ACCIDENT": 4.9, "ROAD_CLOSED": 1.9,
                   "CHIT_CHAT": 1.5, "TYPE": 0.0, "TOTAL": 100.0}


def test_hourly_histogram_scales_to_width(spark):
    df = spark.createDataFrame([(20, 6927), (21, 110), (7, 1)], "hour INT, count BIGINT")
    got = {r["hour"]: (r["label"], r["bar_length"], r["bar"]) for r in reports.hourly_histogram(df).collect()}
    assert got[20] == ("20:00", 23, "#" * 23)
    assert got[21] == ("21:00", 0, "") and got[7] == ("7:00", 0, "")


def test_rank_ties_break_by_code_point(spark):
    df = spark.createDataFrame([("Renca", 150), ("Recoleta", 150), ("Ñuñoa", 150), ("Zeta", 151)],
                               "commune STRING, count BIGINT")
    got = [(r["commune"], r["rank"]) for r in reports.ranked(df, "commune").orderBy("rank").collect()]
    assert got == [("Zeta", 1), ("Recoleta", 2), ("Renca", 3), ("Ñuñoa", 4)]
    top = [r["commune"] for r in reports.top_k(df, "commune", 2).orderBy("rank").collect()]
    assert top == ["Zeta", "Recoleta"]


def test_result_counts_match_single_counts(spark):
    df = flat_rows(spark, {}, {"id": "b", "commune": "undefined", "timestamp": "x"},
                   {"id": "c", "city": None, "type": "HAZARD"})
    long = {(r["result_table"], r["group_key"]): r["count"]
            for r in counts.result_counts(hours.with_hour(df)).collect()}
    assert long[("event_counts", "JAM")] == 2 and long[("event_counts", "HAZARD")] == 1
    assert long[("comuna_analysis", "Ñuñoa")] == 2 and ("comuna_analysis", "undefined") not in long
    assert long[("city_analysis", "Ñuñoa")] == 2
    assert long[("hourly_analysis", "20")] == 2 and long[("valid_hour_count", "ALL")] == 2
    empty = counts.result_counts(hours.with_hour(df.limit(0))).collect()
    assert [(r["result_table"], r["group_key"], r["count"]) for r in empty] == [("valid_hour_count", "ALL", 0)]


def test_dedup_plan_limits_before_the_shuffle(spark):
    df = flat_rows(spark, {}, {"user": "x"})
    plan = dedup.dedup_flat_events(df)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_hot_id_keeps_its_first_copy(spark):
    hot = [{"id": "alert-hot", "user": f"u{i}"} for i in range(3000)]
    others = [{"id": f"alert-{i}"} for i in range(20)]
    df = flat_rows(spark, *(hot[::-1] + others)).repartition(8)
    clean = dedup.dedup_flat_events(validate.valid_flat_events(df))
    got = {r["id"]: r["ingest_seq"] for r in clean.collect()}
    assert len(got) == 21 and got["alert-hot"] == 1
