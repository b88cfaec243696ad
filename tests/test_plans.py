"""Physical plans: no Python UDF, no Cartesian product, no nested-loop join,
and every window partitioned except the numbering of an already limited top-k."""

import re

import pytest

from conftest import data_dir
from proscenium.operators import accounting
from proscenium.sources.tables import Tables
from proscenium import jobs

READ_ONLY = [
    name for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name)) and getattr(jobs, name).__module__ == jobs.__name__
    and not name.startswith(("stream_", "ingest_", "load_", "append_", "full_", "record_", "build_", "refresh_", "validate_"))
    and name not in ("booking_acceptance_sequential", "hall_booking_pressure", "reject_summary")
]

TOP_K = {"top_shows_by_performances", "top_shows_by_capacity", "top_shows_by_seats_sold", "top_shows_by_seats_sold_literal"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(READ_ONLY))
def test_plan_shape(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"
    for window in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert window or name in TOP_K, f"{name} has an unpartitioned window"


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(jobs.average_load_factor(spark, data_dir("sf0.001")))
    assert "recorded_at" not in re.search(r"ReadSchema: struct<[^>]*>", plan[plan.index("admissions"):]).group(0)


def test_date_filter_reaches_the_scan(spark):
    plan = plan_of(jobs.top_shows_by_seats_sold(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(perf_date", plan)


@pytest.mark.parametrize("balance", [accounting.actual_home_literal, accounting.actual_touring_literal, accounting.actual_host_literal])
def test_balances_of_one_night_read_only_its_seats(spark, balance, capsys):
    t = Tables(spark, data_dir("sf0.001"))
    tables = (t.admissions, t.performances, t.halls, t.shows, t.companies)
    every = balance(*tables).where("show_name is not null").collect()
    night = every[0]
    one = balance(*tables, show=night["show_name"], company=night["company_name"], day=str(night["perf_date"]))
    assert one.collect() == [r for r in every if r[:3] == night[:3]]
    one.explain("formatted")
    assert f"EqualTo(perf_date,{night['perf_date']})" in capsys.readouterr().out
