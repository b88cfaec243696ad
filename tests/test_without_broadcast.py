"""The plans large tables get: with broadcast joins switched off every join
is a sort-merge join, and the results must not change."""

import pytest

from compare import assert_same_rows, duck_rows, duckdb_over, spark_rows
from conftest import data_dir
from test_duckdb_agreement import CASES

JOIN_HEAVY = [
    "tariff_distribution", "actual_host", "actual_home_literal", "actual_host_literal", "dynamic_ticket_prices",
    "theatre_red_report", "foreign_key_violations", "ingest_admissions", "ingest_tickets", "tour_cities",
    "top_shows_by_seats_sold", "donor_dependency",
]


@pytest.fixture
def no_broadcast(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


@pytest.mark.parametrize("name", JOIN_HEAVY)
def test_sort_merge_plans_give_the_same_rows(no_broadcast, name):
    job, sql = CASES[name]
    path = data_dir("odd")
    df = job(no_broadcast, path)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan
    assert_same_rows(spark_rows(df), duck_rows(duckdb_over(path), sql), name)
