"""Checks on the test tables without reference SQL: seed records against a plain CSV
parse of each file, approximate distinct counts against exact ones, and invariants
between the jobs."""

from __future__ import annotations

import csv
import io
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from roadwatch.jobs import flat, search, seed, store
from roadwatch.sources import seedcsv
from tests.conftest import data_dir


def csv_records(tables_dir):
    """Seed records by Python's csv module over each file's text (lines joined by line
    breaks), with the line number of each record's first line."""
    rows = duckdb.connect().execute(
        f"SELECT file_name, line_no, line FROM '{tables_dir}/seed_lines.parquet' ORDER BY file_name, line_no").fetchall()
    files = {}
    for f, n, line in rows:
        files.setdefault(f, []).append((n, line))
    out = []
    for f, lines in files.items():
        numbers = [n for n, _ in lines]
        reader = csv.reader(io.StringIO("\n".join(t for _, t in lines), newline=""), strict=False)
        consumed = 0
        for rec in reader:
            start, consumed = numbers[consumed], reader.line_num
            if not rec:
                continue
            vals = [v if v != "" else None for v in (rec + [None] * 12)[:12]]
            if vals[0] == "ID" and vals[1] == "TYPE":
                continue
            out.append((f, start, *vals))
    return Counter(out)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_seed_records_match_a_plain_csv_parse(spark, tables):
    got = Counter(tuple(r) for r in seed.read_seed_records(spark, data_dir(tables)).collect())
    assert got == csv_records(data_dir(tables))


def test_seed_records_do_not_depend_on_chunk_size(spark):
    lines = seed.seed_lines(spark, data_dir("odd"))
    whole = Counter(tuple(r) for r in seedcsv.assemble_records(lines).collect())
    for chunk in (3, 50):
        assert Counter(tuple(r) for r in seedcsv.assemble_records(lines, chunk_lines=chunk).collect()) == whole


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_approximate_distinct_alerts(spark, tables):
    d = data_dir(tables)
    docs = store.alert_docs(spark, d)
    exact_type = {r[0]: r[1] for r in docs.filter(F.col("data.alertType").isNotNull())
                  .groupBy("data.alertType").agg(F.count_distinct("data.idEvent")).collect()}
    approx_type = {r["alert_type"]: r["approx_alerts"] for r in store.approx_distinct_alerts_by_type(spark, d).collect()}
    assert set(approx_type) == set(exact_type)
    for k, exact in exact_type.items():
        if exact <= 1000:
            assert approx_type[k] == exact
        else:
            assert abs(approx_type[k] - exact) <= 0.05 * exact
    exact_commune = {r[0]: r[1] for r in docs.filter(
        F.col("data.commune").isNotNull() & ~F.col("data.commune").isin("", "undefined"))
        .groupBy("data.commune").agg(F.count_distinct("data.idEvent")).collect()}
    approx_commune = {r["commune"]: r["approx_alerts"]
                      for r in store.approx_distinct_alerts_by_commune(spark, d).collect()}
    assert approx_commune.keys() == exact_commune.keys()
    assert all(abs(approx_commune[k] - v) <= max(0.05 * v, 0) if v > 1000 else approx_commune[k] == v
               for k, v in exact_commune.items())


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_count_invariants(spark, tables):
    d = data_dir(tables)
    clean = flat.dedup_flat_events(spark, d)
    n = clean.count()
    assert clean.select("id").distinct().count() == n
    for job in (flat.count_by_type, flat.count_by_type_subtype):
        assert job(spark, d).agg(F.sum("count")).first()[0] == n
    valid_hours = flat.count_valid_hours(spark, d).first()["count"]
    assert (flat.count_by_hour(spark, d).agg(F.sum("count")).first()[0] or 0) == valid_hours
    stages = {r["stage"]: r["rows"] for r in store.stage_row_counts(spark, d).collect()}
    assert stages["store"] >= stages["exported"] >= stages["valid"] >= stages["clean"]
    assert stages["clean"] == store.store_clean_events(spark, d).count()


def test_clean_events_do_not_depend_on_partitioning(spark):
    d = data_dir("odd")
    base = sorted(flat.dedup_flat_events(spark, d).collect())
    from roadwatch.operators import dedup, validate
    shuffled = flat.flat_alerts(spark, d).repartition(7, "user")
    assert sorted(dedup.dedup_flat_events(validate.valid_flat_events(shuffled)).collect()) == base


def test_search_plans_have_no_python(spark):
    d = data_dir("sf0.001")
    for df in (search.answer_search_log(spark, d), flat.count_by_type(spark, d), seed.read_seed_records(spark, d)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark):
    df = store.load_summary(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    schema = plan[plan.index("ReadSchema"):].splitlines()[0]
    assert "load_id" in schema and "idEvent" in schema
    assert "streetName" not in schema and "description" not in schema
