"""Batches admitted into tables that already hold rows. All rows are made up for the test."""

import datetime as dt
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from proscenium import jobs
from proscenium.operators import rules
from proscenium.schema import SCHEMAS
from proscenium.sources.store import TableStore
from proscenium.sources.tables import load_tables

DAY = dt.date(2020, 6, 1)
STAMP = dt.datetime(2020, 5, 1)
PRICE = Decimal("20.00")


def frame(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def booking(seq, hall, show, day=DAY):
    return (day, show, 1, hall, 100, None, Decimal("5.00"), None, None, seq)


def seat(ticket, seconds=0, hall=1):
    return (DAY, ticket, PRICE, 1, 1, hall, 100, STAMP + dt.timedelta(seconds=seconds))


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


@pytest.fixture
def known(spark):
    return {
        "shows": frame(spark, "shows", [(s, f"Show {s}", 1) for s in range(1, 6)]),
        "halls": frame(spark, "halls", [(h, f"Hall {h}", 100, None) for h in range(1, 6)]),
        "tickets": frame(spark, "tickets", [(t, "normal", PRICE, 1, 1, 1, None) for t in range(1, 10)]),
        "payments": frame(spark, "payments", [(DAY, t, PRICE, 1, 1) for t in range(1, 10)]),
    }


def test_double_booking_rules_take_existing_bookings(spark):
    old, new = frame(spark, "performances", [booking(9, 1, 1)]), frame(spark, "performances", [booking(1, 1, 2), booking(2, 2, 1), booking(3, 3, 3)])
    assert [r["arrival_seq"] for r in rules.hall_double_bookings(new, old).collect()] == [1]
    assert [r["arrival_seq"] for r in rules.show_double_bookings(new, old).collect()] == [2]
    assert rules.hall_double_bookings(new).count() == 0


def test_second_delivery_of_the_given_tables(spark):
    """Prices against a loop over the seats in the order of their payments."""
    t = load_tables(spark, data_dir("odd"))
    got = jobs.ingest_next_delivery(spark, data_dir("odd")).collect()
    assert len(got) == t["performances"].where("hall_id <> company_id or hall_id is null or company_id is null").count() + t["admissions"].where(
        "recorded_at >= '2017-01-01' or recorded_at is null").count()
    tickets = {(r.ticket_id, r.price, r.show_id, r.company_id) for r in t["tickets"].collect()}
    halls = {(r.hall_id, r.capacity) for r in t["halls"].collect()}
    paid = {r.ticket_id: r.paid for r in t["payments"].groupBy("ticket_id").agg(F.min("paid_date").alias("paid")).collect()}
    first, second = {}, {}
    complete = t["admissions"].dropna().orderBy("recorded_at").collect()
    for r in complete:
        s = tuple(r)[:7]
        if (r.ticket_id, r.price, r.show_id, r.company_id) in tickets and (r.hall_id, r.capacity) in halls and s not in first:
            (first if r.recorded_at < dt.datetime(2017, 1, 1) else second).setdefault(s, r)
    sold = Counter((r.perf_date, r.show_id, r.company_id, r.hall_id) for r in first.values())
    order = sorted(second.values(), key=lambda r: (paid.get(r.ticket_id) or dt.date.max, r.ticket_id))
    ahead, expected = Counter(), {}
    for r in order:
        key = (r.perf_date, r.show_id, r.company_id, r.hall_id)
        tied = ahead[key, r.ticket_id]
        before = sold[key] - tied
        lead = (r.perf_date - paid[r.ticket_id]).days if paid.get(r.ticket_id) else -1
        factor = "0.5" if lead == 0 and before < Decimal("0.03") * r.capacity else "0.7" if lead == 0 and before < Decimal("0.5") * r.capacity else "0.8" if 0 <= lead <= 15 else "1"
        expected[r.ticket_id, r.recorded_at, (r.price * Decimal(factor)).quantize(Decimal("0.01"), ROUND_HALF_UP)] = True
        sold[key] += 1
        ahead[key, r.ticket_id] += 1
    assert {(r.row_id, r.recorded_at, r.final_price) for r in got if r.table_name == "admissions" and r.accepted} == set(expected)
