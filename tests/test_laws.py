"""Laws the results must obey, on the generated tables and on random rows."""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_dir
from proscenium.functions.columns import distinct_admissions
from proscenium.operators import accounting, ledger, reports, rules
from proscenium.schema import SCHEMAS
from proscenium.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark, data_dir("sf0.01"))


def scalar(df, expr):
    return df.agg(expr.alias("v")).first()["v"]


def test_seat_counts_are_conserved(t):
    matched = (
        distinct_admissions(t.admissions)
        .join(t.shows.select("show_id", "company_id").distinct(), ["show_id", "company_id"], "left_semi")
        .join(t.companies.select("company_id"), "company_id", "left_semi")
    )
    assert scalar(reports.price_distribution(t.admissions, t.shows, t.companies), F.sum("tickets")) == matched.count()
    revenue = scalar(ledger.box_office_postings(t.admissions), F.sum("revenue"))
    assert revenue == scalar(distinct_admissions(t.admissions), F.sum("price"))


def test_yearly_nets_add_up_to_the_last_balance(t):
    lg = ledger.build_ledger(t.performances, t.donations, t.admissions, t.companies)
    nets = ledger.company_yearly_accounts(t.companies, lg).groupBy("company_id").agg(F.sum("net").alias("nets"))
    last = ledger.running_balance(t.companies, lg).groupBy("company_id").agg(F.max_by("balance", "balance_date").alias("last"))
    rows = nets.join(last, "company_id").join(t.companies.select("company_id", "budget"), "company_id").collect()
    assert rows and all(r["budget"] + r["nets"] == r["last"] for r in rows)


def test_touring_fees_cancel_across_the_network(t):
    posts = ledger.performance_postings(t.performances)
    fees = (
        posts.join(rules.normalized_performances(t.performances).select("arrival_seq", "global_price", "hall_id", "company_id"),
                   "arrival_seq")
        .filter("hall_id <> company_id")
    )
    producer_fees = scalar(fees.filter(F.col("role") == "producer"), F.sum(F.coalesce("global_price", F.lit(0))))
    host = scalar(fees.filter(F.col("role") == "host"), F.sum("amount"))
    assert producer_fees + host == 0


def test_permanent_red_never_precedes_first_red(t):
    b = accounting.balance_without_tickets(t.companies, t.performances, t.donations)
    red = {r["company_id"]: r["first_red_date"] for r in accounting.first_red_date(b).collect()}
    for revenue in (0, 2000):
        for r in accounting.first_permanent_red_date(b, revenue).collect():
            assert r["company_id"] in red and r["first_permanent_red_date"] >= red[r["company_id"]]


money = st.decimals(min_value=-5000, max_value=5000, places=2, allow_nan=False, allow_infinity=False)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(1, 4), money, st.one_of(st.none(), money), money, money),
                min_size=1, max_size=12))
def test_sign_normalisation_is_idempotent(spark, rows):
    perf = spark.createDataFrame(
        [(dt.date(2020, 1, 1), 1, c, h, 10, tr, fe, gp, pr, i) for i, (c, h, tr, fe, gp, pr) in enumerate(rows)],
        SCHEMAS["performances"],
    )
    once = rules.normalized_performances(perf)
    def by_seq(rows):
        return sorted(rows, key=lambda r: r["arrival_seq"])

    assert by_seq(once.collect()) == by_seq(rules.normalized_performances(once).collect())
    for r in once.collect():
        assert r["fees"] is None or r["fees"] <= 0
        assert r["global_price"] >= 0 and r["travel"] <= 0 and r["production"] <= 0


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 40), st.integers(1, 28), st.integers(1, 12)),
                min_size=1, max_size=8))
def test_donations_credit_amount_times_duration(spark, pledges):
    companies = spark.createDataFrame([(c, f"Company {c}", 10, Decimal(0), dt.date(2012, 1, 1)) for c in (1, 2, 3)],
                                      SCHEMAS["companies"])
    donations = spark.createDataFrame(
        [(i, c, Decimal("100.00"), n, dt.date(2020, m, d)) for i, (c, n, d, m) in enumerate(pledges)], SCHEMAS["donations"]
    )
    total = scalar(ledger.donation_postings(donations, companies), F.sum("amount")) or 0
    assert total == sum(Decimal("100.00") * n for _, n, _, _ in pledges)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_meet_their_error_bound(spark, folder):
    t = Tables(spark, data_dir(folder))
    k, eps = 10, 0.0001
    seats = distinct_admissions(t.admissions)
    n = seats.count()
    exact = {(r["show_id"], r["company_id"]): r["c"] for r in seats.groupBy("show_id", "company_id").agg(F.count("*").alias("c")).collect()}
    kth = sorted(exact.values(), reverse=True)[min(k, len(exact)) - 1]
    got = reports.approx_top_shows_by_seats_sold(t.admissions, k, eps).collect()
    assert len(got) == min(k, len(exact))
    for r in got:
        true = exact[(r["show_id"], r["company_id"])]
        assert abs(r["seats_est"] - true) <= eps * n
        assert true >= kth - 2 * eps * n
    returned = {(r["show_id"], r["company_id"]) for r in got}
    assert all(key in returned for key, c in exact.items() if c > kth + 2 * eps * n)
