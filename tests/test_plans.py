"""Plan shapes that the design relies on at scale."""

from __future__ import annotations

from roadwatch.jobs import flat, search, store
from roadwatch.operators import counts, hours
from tests.conftest import data_dir


def plan_of(df) -> str:
    """The executed plan after adaptive re-planning (its final part only)."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_result_tables_read_the_clean_events_once(spark):
    clean = flat.dedup_flat_events(spark, data_dir("sf0.001"))
    plan = plan_of(counts.result_counts(hours.with_hour(clean)))
    assert plan.count("FileScan parquet") == 1


def test_single_search_scans_once_and_takes_a_top_k(spark):
    plan = plan_of(search.search_events(spark, data_dir("sf0.001")))
    assert plan.count("FileScan parquet") == 1
    assert "TakeOrderedAndProject" in plan


def test_store_dedup_limits_each_id_before_the_shuffle(spark):
    plan = plan_of(store.store_clean_events(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
