"""Repairs and removal of personal data: hand-worked cases and the laws they keep."""

import datetime as dt
import tempfile

import pytest

from compare import assert_same_rows, spark_rows
from conftest import data_dir
from proscenium.plans.upkeep import forget_inactive_customers, repair_theatre_tables
from proscenium.schema import SCHEMAS
from proscenium.sources.store import TableStore
from proscenium.sources.tables import load_tables

REPAIRED = ("halls", "companies", "shows", "customers", "tickets", "performances", "admissions", "donors")


def table(spark, name, *rows):
    """Rows given as dicts, with nulls for all other columns."""
    return spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[name].names) for r in rows], SCHEMAS[name])


def day(text):
    return dt.date.fromisoformat(text)


def test_repairs_by_hand(spark):
    night = {"show_id": 1, "company_id": 2, "hall_id": 3}
    played = [dict(night, perf_date=day(d), capacity=c) for d, c in
              [("2020-01-01", 50), ("2020-01-03", 50), ("2020-02-01", 60), ("2020-03-01", 70), ("2020-03-01", 80)]]
    filed = [dict(night, perf_date=d and day(d), capacity=c, ticket_id=i) for i, (d, c) in enumerate(
        [("2020-01-02", 50), ("2020-02-02", 10), ("2020-01-31", None), ("2020-03-01", 10), (None, 10), ("2020-02-01", 60), ("2020-02-02", 10)])]
    delivered = {
        "halls": table(spark, "halls", {"city": "Paris"}, {"city": "PARIS "}, {"city": "Paris"}, {"city": "lyon"}, {"city": "Lyon"}, {"city": None}),
        "tickets": table(spark, "tickets", {"status": "Child"}, {"status": "child"}),
        "customers": table(spark, "customers", {"status": " child", "customer_name": "René  Roy"}, {"status": "", "customer_name": " "}),
        "performances": table(spark, "performances", *played),
        "admissions": table(spark, "admissions", *filed),
    }
    store = TableStore(spark, tempfile.mkdtemp())
    changes = repair_theatre_tables(delivered, store)
    assert_same_rows(spark_rows(changes), [
        ("halls", "city", "PARIS ", "Paris", 1), ("halls", "city", "lyon", "Lyon", 1),
        ("tickets", "status", "Child", "child", 1), ("customers", "status", " child", "child", 1),
        ("customers", "customer_name", "René  Roy", "René Roy", 1), ("customers", "customer_name", " ", "", 1),
        ("admissions", "perf_date", "2020-02-02", "2020-02-01", 2), ("admissions", "perf_date", "2020-01-31", "2020-02-01", 1),
        ("admissions", "capacity", "10", "60", 2),
    ])
    seats = {r["ticket_id"]: (r["perf_date"] and str(r["perf_date"]), r["capacity"]) for r in store.read("admissions").collect()}
    assert seats == {0: ("2020-01-02", 50), 1: ("2020-02-01", 60), 2: ("2020-02-01", None), 3: ("2020-03-01", 10),
                     4: (None, 10), 5: ("2020-02-01", 60), 6: ("2020-02-01", 60)}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_repaired_tables_need_no_repair(spark, folder):
    delivered = load_tables(spark, data_dir(folder), names=REPAIRED)
    store = TableStore(spark, tempfile.mkdtemp())
    assert repair_theatre_tables(delivered, store).count() > 0
    repaired = {name: store.read(name) for name in REPAIRED}
    assert {n: df.count() for n, df in repaired.items()} == {n: df.count() for n, df in delivered.items()}
    assert repair_theatre_tables(repaired, TableStore(spark, tempfile.mkdtemp())).count() == 0
