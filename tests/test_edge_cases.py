"""Hand-worked answers on small tables built here, covering the edge cases the
generated tables may lack. All names and figures are made up for the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from proscenium.operators import accounting, ledger, reports, rules
from proscenium.schema import SCHEMAS

D = dt.date


def frame(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def company(cid, budget, day=D(2012, 1, 1)):
    return (cid, f"Company {cid}", 100, Decimal(budget), day)


def home_perf(seq, day, cid, fees, production=Decimal("0.00")):
    return (day, seq, cid, cid, 100, Decimal("0.00"), Decimal(fees), Decimal("0.00"), Decimal(production), seq)


def balances_of(spark, nets):
    """A company with opening 100 whose performances net the given amounts on successive days."""
    companies = frame(spark, "companies", [company(1, "100.00")])
    perfs = frame(spark, "performances", [home_perf(i + 1, D(2020, 1, i + 1), 1, n) for i, n in enumerate(nets)])
    donations = frame(spark, "donations", [])
    return companies, perfs, donations, accounting.balance_without_tickets(companies, perfs, donations)


def test_running_balance_and_red_dates(spark):
    # Opening 100, then daily nets of -150, +200, -300 and +50.
    companies = frame(spark, "companies", [company(1, "100.00")])
    nets = [("-150.00", 1), ("200.00", 2), ("-300.00", 3), ("50.00", 4)]
    lg = spark.createDataFrame(
        [(1, D(2020, 1, d), "producer", Decimal(n)) for n, d in nets],
        "theatre_id long, posting_date date, kind string, amount decimal(18,2)",
    )
    b = ledger.running_balance(companies, lg).orderBy("balance_date")
    assert [r["balance"] for r in b.collect()] == [Decimal(x) for x in ("-50.00", "150.00", "-150.00", "-100.00")]
    assert accounting.first_red_date(b).first()["first_red_date"] == D(2020, 1, 1)
    assert accounting.first_permanent_red_date(b, 0).first()["first_permanent_red_date"] == D(2020, 1, 3)
    assert accounting.first_permanent_red_date(b, 100).count() == 0


def test_balance_of_exactly_zero_is_not_red_and_is_profitable(spark):
    companies, perfs, donations, b = balances_of(spark, ["-100.00"])
    assert b.first()["balance"] == Decimal("0.00")
    assert accounting.first_red_date(b).count() == 0
    sold = accounting.sold_out_home(frame(spark, "performances", [home_perf(1, D(2020, 1, 1), 1, "-2500.00")]))
    assert sold.first()["balance"] == Decimal("0.00") and sold.first()["profitable"] is True


def test_seats_to_avoid_red(spark):
    companies, perfs, donations, b = balances_of(spark, ["-150.00"])
    row = accounting.seats_to_avoid_red(b, companies, perfs).first()
    assert row["shortfall"] == Decimal("50.00")
    assert row["tickets_needed"] == 2
    assert row["enough"] is True


def seat(ticket, day, hall=1, capacity=100, price="20.00"):
    return (day, ticket, Decimal(price), 1, 1, hall, capacity, dt.datetime(2020, 1, 1))


def test_same_day_tiers_in_a_hundred_seat_hall(spark):
    show = D(2020, 6, 1)
    adm = frame(spark, "admissions", [seat(t, show) for t in range(1, 52)])
    # Tickets 1..48 paid long before; ticket t = 49.. paid on the day, after t-1 seats.
    pays = [(D(2020, 1, 1), t, Decimal("20.00"), 1, 1) for t in range(1, 49)]
    pays += [(show, t, Decimal("20.00"), 1, 1) for t in range(49, 52)]
    priced = rules.dynamic_ticket_prices(adm, frame(spark, "payments", pays))
    got = {r["ticket_id"]: r["factor"] for r in priced.collect()}
    assert got[49] == Decimal("0.70") and got[50] == Decimal("0.70") and got[51] == Decimal("0.80")
    small = frame(spark, "admissions", [seat(t, show) for t in range(1, 5)])
    pays = [(D(2020, 1, 1), t, Decimal("20.00"), 1, 1) for t in (1, 2)] + [(show, t, Decimal("20.00"), 1, 1) for t in (3, 4)]
    got = {r["ticket_id"]: r["factor"] for r in rules.dynamic_ticket_prices(small, frame(spark, "payments", pays)).collect()}
    assert got[3] == Decimal("0.50") and got[4] == Decimal("0.70")


def test_fifteen_and_sixteen_days_ahead_and_late_payment(spark):
    show = D(2020, 6, 30)
    adm = frame(spark, "admissions", [seat(1, show), seat(2, show), seat(3, show), seat(4, show)])
    pays = frame(spark, "payments", [
        (show - dt.timedelta(days=15), 1, Decimal("20.00"), 1, 1),
        (show - dt.timedelta(days=16), 2, Decimal("20.00"), 1, 1),
        (show + dt.timedelta(days=3), 3, Decimal("20.00"), 1, 1),
    ])
    got = {r["ticket_id"]: (r["factor"], r["final_price"]) for r in rules.dynamic_ticket_prices(adm, pays).collect()}
    assert got[1] == (Decimal("0.80"), Decimal("16.00"))
    assert got[2] == (Decimal("1.00"), Decimal("20.00"))
    assert got[3] == (Decimal("1.00"), Decimal("20.00"))
    assert got[4] == (Decimal("1.00"), Decimal("20.00"))


def test_tariff_status_case_unknown_and_null(spark):
    tickets = frame(spark, "tickets", [
        (1, "normal", Decimal("25.00"), 1, 1, 1, "NORMAL"),
        (2, "normal", Decimal("25.00"), 1, 1, 2, "vip"),
        (3, "normal", Decimal("25.00"), 1, 1, 3, None),
        (4, "reduced", Decimal("15.00"), 1, 1, 4, " student"),
        (5, "reduced", Decimal("11.00"), 1, 1, 5, "child"),
    ])
    assert sorted(r["ticket_id"] for r in rules.tariff_violations(tickets).collect()) == [2, 4, 5]


def test_debuts_home_and_away_on_first_date_and_idle_company(spark):
    companies = frame(spark, "companies", [company(1, "1000.00"), company(2, "1000.00")])
    day = D(2015, 3, 1)
    perfs = frame(spark, "performances", [
        (day, 1, 1, 1, 100, Decimal(0), Decimal(-1), Decimal(0), Decimal(-1), 1),
        (day, 2, 1, 3, 100, Decimal(-1), Decimal(-1), Decimal(5), Decimal(-1), 2),
    ])
    assert [r["company_id"] for r in reports.debut_at_home(perfs, companies).collect()] == [1]
    assert [r["company_id"] for r in reports.debut_away(perfs, companies).collect()] == [1]
    assert reports.never_at_home(perfs, companies).count() == 0
    lg = ledger.build_ledger(perfs, frame(spark, "donations", []), None, companies)
    budgets = {r["company_id"]: r["budget"] for r in ledger.theatre_budgets(companies, lg).collect()}
    assert budgets[2] == Decimal("1000.00")


def test_shared_title_merges_by_title_but_not_by_production(spark):
    shows = frame(spark, "shows", [(1, "Same Title", 1), (2, "Same Title", 2), (3, "Other", 1)])
    day = D(2015, 3, 1)
    perfs = frame(spark, "performances", [
        (day, 1, 1, 1, 10, Decimal(0), Decimal(0), Decimal(0), Decimal(0), 1),
        (day, 2, 2, 2, 10, Decimal(0), Decimal(0), Decimal(0), Decimal(0), 2),
        (day, 3, 1, 3, 10, Decimal(0), Decimal(0), Decimal(0), Decimal(0), 3),
    ])
    top = reports.top_shows_by_performances(perfs, shows, k=3).collect()
    assert [(r["rank"], r["show_name"], r["performances"]) for r in top] == [(1, "Same Title", 2), (2, "Other", 1)]
    adm = frame(spark, "admissions", [(day, 10, Decimal(1), 1, 1, 1, 10, dt.datetime(2015, 1, 1)),
                                      (day, 11, Decimal(1), 2, 2, 2, 10, dt.datetime(2015, 1, 1))])
    companies = frame(spark, "companies", [company(1, "0"), company(2, "0")])
    sold = reports.top_shows_by_seats_sold(adm, shows, companies).collect()
    assert [(r["show_id"], r["company_id"]) for r in sold] == [(1, 1), (2, 2)]


def test_load_factor_rounds_half_up_and_skips_empty_halls(spark):
    halls = frame(spark, "halls", [(1, "Big", 200, "Lyon"), (2, "Shut", 0, None)])
    adm = [(D(2019, 1, 1), t, Decimal("10.00"), 1, 1, 1, 200, dt.datetime(2019, 1, 1)) for t in range(57)]
    adm += [(D(2019, 1, 1), 900, Decimal("10.00"), 1, 1, 2, 0, dt.datetime(2019, 1, 1))]
    got = {r["hall_id"]: r["average_load_factor"] for r in reports.average_load_factor(frame(spark, "admissions", adm), halls).collect()}
    assert got == {1: Decimal("0.29"), 2: None}


def test_donation_months_from_month_end_and_zero_duration(spark):
    companies = frame(spark, "companies", [company(1, "0")])
    donations = frame(spark, "donations", [
        (1, 1, Decimal("100.00"), 3, D(2021, 1, 31)),
        (2, 1, Decimal("50.00"), 0, D(2021, 1, 31)),
    ])
    got = sorted((r["posting_date"], r["amount"]) for r in ledger.donation_postings(donations, companies).collect())
    assert got == [(D(2021, 1, 31), Decimal("100.00")), (D(2021, 2, 28), Decimal("100.00")), (D(2021, 3, 31), Decimal("100.00"))]
    literal = ledger.donation_postings_literal(donations, companies).collect()
    assert [(r["posting_date"], r["amount"]) for r in literal] == [(D(2021, 1, 31), Decimal("150.00"))]


def test_normalize_is_idempotent_and_touring_fees_cancel(spark):
    perfs = frame(spark, "performances", [
        (D(2020, 1, 1), 1, 1, 2, 50, Decimal("250.00"), Decimal("-10.00"), Decimal("-900.00"), None, 1),
        (D(2020, 1, 2), 1, 1, 1, 50, Decimal("99.00"), Decimal("10.00"), Decimal("5.00"), Decimal("7.00"), 2),
    ])
    once = rules.normalized_performances(perfs)
    twice = rules.normalized_performances(once)
    assert once.collect() == twice.collect()
    posts = ledger.performance_postings(perfs)
    fee = posts.join(perfs.filter("hall_id <> company_id").select("arrival_seq"), "arrival_seq")
    # producer gets +fee in its total, host gets -fee: the fee part cancels.
    host = fee.filter(F.col("role") == "host").first()["amount"]
    assert host == Decimal("-900.00")
    home = posts.filter(F.col("arrival_seq") == 2).first()
    assert home["amount"] == Decimal("-17.00")


def test_mean_fill_exactly_between_two_results_rounds_up(spark):
    """Capacity 300 with 1 and 2 seats sold is a mean of exactly 0.005."""
    from proscenium.operators.reports import average_load_factor

    seats = spark.createDataFrame([(1, 1), (2, 2), (2, 3)], "day int, ticket_id long").selectExpr(
        "date_add(date'2015-01-01', day) perf_date", "ticket_id", "cast(10 as decimal(15,2)) price", "1L show_id", "1L company_id",
        "1L hall_id", "300 capacity", "timestamp'2015-01-01 00:00:00' recorded_at")
    halls = spark.sql("select 1L hall_id, 'A' hall_name, 300 capacity, 'B' city")
    assert [str(r.average_load_factor) for r in average_load_factor(seats, halls).collect()] == ["0.01"]
