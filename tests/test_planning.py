"""Rescheduling, outlook, recommendations, settlement and forecasts against plain loops over small and dirty tables."""

import collections
import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from proscenium import jobs
from proscenium.operators import recommendation
from proscenium.operators.forecasting import advance_sales, forecast_final_sales
from proscenium.operators.outlook import budget_outlook, drawn_sums
from proscenium.operators.recommendation import audience_likeness, recommend_shows
from proscenium.operators.rescheduling import reschedule_clashes
from proscenium.operators.settlement import settle_touring_fees, touring_debts, touring_positions, unpaid_fee_cascade
from proscenium.schema import SCHEMAS
from proscenium.sources.tables import Tables

DAY = dt.date(2020, 1, 1)


def bookings(spark, rows):
    """Performances from (date, show, company, hall) in order of arrival."""
    full = [(d, s, c, h, 100, None, None, Decimal(5), None, i) for i, (d, s, c, h) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["performances"])


def one_at_a_time(performances, decisions, calendar):
    """New days in arrival order, with a plain set of taken slots."""
    rule = {r.arrival_seq: (r.accepted, r.rule) for r in decisions}
    once = {}
    for r in sorted(performances, key=lambda r: r.arrival_seq):
        once.setdefault(tuple(v for k, v in r.asDict().items() if k != "arrival_seq"), r)
    rows = list(once.values())
    taken = {x for r in rows if rule[r.arrival_seq][0] for x in ((r.hall_id, r.perf_date), (r.show_id, r.company_id, r.perf_date))}
    out = {}
    for r in rows:
        if rule[r.arrival_seq][1] in ("hall_double_booking", "show_double_booking"):
            free = [d for d in calendar if (r.hall_id, d) not in taken and (r.show_id, r.company_id, d) not in taken]
            new = min(free, key=lambda d: (abs(d - r.perf_date), r.perf_date - d), default=None)
            taken |= {(r.hall_id, new), (r.show_id, r.company_id, new)} if new else set()
            out[r.arrival_seq] = (r.perf_date, new, (new - r.perf_date).days if new else None)
    return out


def rescheduled(performances, shows, halls, calendar):
    return {r.arrival_seq: (r.perf_date, r.new_date, r.days_moved) for r in reschedule_clashes(performances, shows, halls, calendar).collect()}


def test_recommendations_equal_a_loop(spark):
    draw = random.Random(5)
    sold = [(draw.randint(1, 30), draw.choice([1, 1, 2, 3, 4, 5, 6, 7, 8]), draw.randint(1, 2)) for _ in range(260)] + [(99, s, c) for s in range(1, 9) for c in (1, 2)]
    tickets = [(i, "normal", Decimal(25), s, c, None if i % 50 == 0 else b, "normal") for i, (b, s, c) in enumerate(sold)]
    customers = [(b, "x", 1, status, 1) for b in [*range(1, 29), 99] for status in ("normal", "child")]
    later = bookings(spark, [(dt.date(2021, 8, 1), s, 1, 1) for s in range(1, 6)] + [(dt.date(2021, 1, 1), 7, 1, 1), (dt.date(2021, 7, 1), 8, 2, 1)])
    found = recommend_shows(spark.createDataFrame(tickets, SCHEMAS["tickets"]), spark.createDataFrame(customers, SCHEMAS["customers"]), later)
    bought = collections.defaultdict(set)
    for _, _, _, s, c, b, _ in tickets:
        if b in {*range(1, 29), 99}:
            bought[b].add((s, c))
    buyers = collections.defaultdict(set)
    for b, own in bought.items():
        for p in own:
            buyers[p].add(b)
    upcoming = {(s, 1) for s in range(1, 6)} | {(8, 2)}
    expected = {}
    for b, own in bought.items():
        scores = {u: max(len(buyers[u] & buyers[p]) / len(buyers[u] | buyers[p]) for p in own) for u in upcoming - own if buyers[u]}
        for rank, (u, score) in enumerate(sorted(((u, s) for u, s in scores.items() if s), key=lambda x: (-x[1], x[0]))[:3], 1):
            expected[b, rank] = (*u, score)
    assert {(r.customer_id, r["rank"]): (r.show_id, r.company_id, r.score) for r in found.collect()} == expected


def test_only_candidates_that_can_be_recommended_are_sent_on(spark, monkeypatch):
    # Customer b bought productions b to b + 19 of 40, all upcoming.
    tickets = [(40 * b + s, "normal", Decimal(25), (b + s) % 40, 1, b, "normal") for b in range(40) for s in range(20)]
    customers = [(b, "x", 1, "normal", 1) for b in range(40)]
    sent = []
    candidates = recommendation._candidates

    def counted(*args):
        sent.append(candidates(*args).count())
        return candidates(*args)

    monkeypatch.setattr(recommendation, "_candidates", counted)
    later = bookings(spark, [(dt.date(2021, 8, 1), s, 1, 1) for s in range(40)])
    found = recommend_shows(spark.createDataFrame(tickets, SCHEMAS["tickets"]), spark.createDataFrame(customers, SCHEMAS["customers"]), later).collect()
    assert sent == [3 * len(tickets)]
    # The two neighbours of what was bought share 19 of 21 buyers, the next 18 of 22.
    best = {b: sorted((r["rank"], r.show_id, r.score) for r in found if r.customer_id == b) for b in (5,)}[5]
    assert best == [(1, 4, 19 / 21), (2, 25, 19 / 21), (3, 3, 18 / 22)]


def test_split_buyers_count_the_same(spark):
    rows = [(b, p) for b in range(6) for p in range(30) if (b * p) % 4 < 2]
    bought = spark.createDataFrame(rows, "customer_id long, production long")
    upcoming = spark.range(10).withColumnRenamed("id", "production")
    whole, split = ({tuple(r) for r in audience_likeness(bought, upcoming, n).collect()} for n in (1000, 3))
    assert whole == split and whole


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_settlement_brings_every_theatre_to_zero(spark, folder):
    performances = Tables(spark, data_dir(folder)).performances
    left = collections.Counter()
    open_theatres = collections.Counter()
    for r in touring_positions(performances).collect():
        left[r.year, r.theatre_id] = r.position
        open_theatres[r.year] += r.position != 0
    position, transfers = dict(left), collections.Counter()
    for r in settle_touring_fees(performances).collect():
        assert r.amount > 0 and position[r.year, r.payer_id] < 0 < position[r.year, r.payee_id]
        left[r.year, r.payer_id] += r.amount
        left[r.year, r.payee_id] -= r.amount
        transfers[r.year] += 1
    assert transfers and not any(left.values())
    assert all(n <= open_theatres[year] - 1 for year, n in transfers.items())


def test_settlement_by_hand(spark):
    # Theatre 1 owes 5 to theatre 2 and 10 to theatre 3; theatre 2 owes theatre 3 five.
    rows = [(DAY, 1, 2, 1), (DAY, 1, 3, 1), (DAY + dt.timedelta(1), 1, 3, 1), (DAY, 2, 3, 2), (DAY, 2, 3, 2), (DAY, 9, 9, 9)]
    assert [tuple(r) for r in settle_touring_fees(bookings(spark, rows)).collect()] == [(2020, 1, 3, Decimal(15))]


def test_outlook_of_a_small_case(spark):
    """Two past nights earned 0 and 100; two nights of the year cost nothing, so the chances are those of two coins."""
    companies = spark.createDataFrame([(1, "x", 100, Decimal(-50), None), (2, "y", 100, Decimal(7), None), (3, "z", 100, Decimal(-1), None)], SCHEMAS["companies"])
    nights = [dt.date(2019, 1, 1), dt.date(2019, 1, 2), dt.date(2021, 1, 5), dt.date(2021, 11, 5), dt.date(2021, 12, 5)]
    rows = [(d, 1, 1, 1, 100, None, None, None, None, i) for i, d in enumerate(nights)]
    seats = [(nights[0], 1, Decimal(100), 1, 1, 1, 100, dt.datetime(2019, 1, i)) for i in (1, 2)]
    found = budget_outlook(companies, spark.createDataFrame(rows, SCHEMAS["performances"]), spark.createDataFrame([], SCHEMAS["donations"]), spark.createDataFrame(seats, SCHEMAS["admissions"]))
    got = {r.company_id: r for r in found.collect()}
    assert got[1].known_balance == 50 and got[1].red_chance == 0 and (got[1].low_balance, got[1].high_balance) == (50, 250)
    assert (got[2].known_balance, got[2].red_chance, got[2].low_balance, got[2].high_balance) == (7, 0, 7, 7)
    assert got[3].red_chance == 1
    short = companies.withColumn("budget", F.col("budget") - 100)
    got = {r.company_id: r for r in budget_outlook(short, spark.createDataFrame(rows, SCHEMAS["performances"]), spark.createDataFrame([], SCHEMAS["donations"]), spark.createDataFrame(seats, SCHEMAS["admissions"])).collect()}
    # In the red from January on, whatever comes later.
    assert got[1].known_balance == -50 and got[1].red_chance == 1 and (got[1].low_balance, got[1].high_balance) == (-50, 150)


def test_drawn_sums_have_the_right_spread():
    incomes, times = np.array([0, 10, 50]), np.array([1, 2, 1])
    for nights in (2, 40):
        sums = drawn_sums(np.random.default_rng(1), incomes, times, nights, 20_000)
        assert abs(sums.mean() - 17.5 * nights) < 0.5 * nights**0.5
        assert abs(sums.std() / nights**0.5 - 368.75**0.5 * 1.0) < 1.5


def test_outlook_is_the_same_on_every_run(spark):
    one, two = (sorted(map(tuple, jobs.budget_outlook(spark, data_dir("sf0.01")).collect())) for _ in range(2))
    assert one == two and one


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_the_mean_and_reads_no_later_sales(spark, folder):
    t = Tables(spark, data_dir(folder))
    rows = jobs.forecast_final_sales(spark, data_dir(folder)).collect()
    assert len(rows) == t.performances.where("perf_date >= '2019-01-01'").select("perf_date", "show_id", "company_id", "hall_id", "capacity").distinct().count()
    assert all(r.seats_forecast is not None and r.seats_forecast >= r.advance_seats for r in rows)
    mean = advance_sales(t.performances, t.admissions, t.payments).where("perf_date < '2019-01-01'").agg(F.avg("seats_sold")).first()[0]
    assert sum(abs(r.seats_forecast - r.seats_sold) for r in rows) <= sum(abs(mean - r.seats_sold) for r in rows) / 3
    paid = t.payments.groupBy("ticket_id").agg(F.min("paid_date").alias("paid"))
    known = t.admissions.join(paid, "ticket_id", "left").where("perf_date < '2019-01-01' or datediff(perf_date, paid) > 15").select(*t.admissions.columns)
    key = lambda r: tuple(r)[:6] + (r.seats_forecast,)
    assert sorted(map(str, map(key, rows))) == sorted(map(str, map(key, forecast_final_sales(t.performances, known, t.payments).collect())))


def test_unpaid_fees_by_hand(spark):
    """Theatre 1 owes 2 its 100 and has 40; 2 owes 3 and 9 fifty each and has 20; 3 owes 2 ten; 9 has no company and owes 3 seven."""
    fees = {(1, 2): 100, (2, 3): 50, (2, 9): 50, (3, 2): 10, (9, 3): 7}
    rows = [(dt.date(2021, 3, i + 1), 1, payee, payer, 100, None, None, Decimal(fee), None, i) for i, ((payer, payee), fee) in enumerate(fees.items())]
    companies = spark.createDataFrame([(i, "x", 100, Decimal(budget), None) for i, budget in ((1, 40), (2, 20), (3, -5), (4, 1))], SCHEMAS["companies"])
    found = unpaid_fee_cascade(companies, spark.createDataFrame(rows + rows[:1], SCHEMAS["performances"]), spark.createDataFrame([], SCHEMAS["donations"]))
    got = {r.company_id: (r.funds, r.owed, round(r.paid, 3), r.due, round(r.received, 3), r.dragged_down) for r in found.collect()}
    # 2 receives 40 and 10, so it can pay 70 of 100, and 3 gets 35 and 7.
    assert got == {1: (40, 100, 40, 0, 0, False), 2: (20, 100, 70, 110, 50, True), 3: (0, 10, 10, 57, 42, False), 4: (1, 0, 0, 0, 0, False)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unpaid_fees_fit_together(spark, folder):
    t = Tables(spark, data_dir(folder))
    rows = {r.company_id: r for r in jobs.unpaid_fee_cascade(spark, data_dir(folder)).collect()}
    debts = [tuple(r) for r in touring_debts(t.performances, 2021).collect()]
    paid = {k: float(r.owed) for k, r in rows.items()}
    for _ in range(3000):
        came = collections.Counter()
        for payer, payee, debt in debts:
            came[payee] += paid[payer] * float(debt) / float(rows[payer].owed) if payer in rows else float(debt)
        paid = {k: min(float(r.owed), float(r.funds) + came[k]) for k, r in rows.items()}
    assert len(rows) == t.companies.select("company_id").distinct().count()
    assert all(abs(r.paid - paid[k]) < 0.01 and abs(r.received - came[k]) < 0.01 for k, r in rows.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_return_visits_go_to_the_most_profitable(spark, folder):
    """Against a loop that places one visit after the other."""
    t = Tables(spark, data_dir(folder))
    income = collections.Counter()
    for r in {tuple(r)[:7] for r in t.admissions.collect()}:
        income[r[0], r[3], r[4], r[5]] += r[2] or 0
    rows = {tuple(v for k, v in r.asDict().items() if k != "arrival_seq"): r for r in t.performances.collect()}.values()
    results = collections.defaultdict(list)
    for r in rows:
        if r.perf_date and r.perf_date < dt.date(2021, 12, 1) and r.fees is not None and r.production is not None and (r.travel is not None or r.hall_id == r.company_id):
            costs = (abs(r.travel) if r.hall_id != r.company_id else 0) + abs(r.fees) + abs(r.production)
            results[r.show_id, r.company_id, r.hall_id].append(income[r.perf_date, r.show_id, r.company_id, r.hall_id] - costs)
    shows, halls = {(r.show_id, r.company_id) for r in t.shows.collect()}, {r.hall_id for r in t.halls.collect()}
    means = {k: (sum(v) / len(v)).quantize(Decimal("0.01"), "ROUND_HALF_UP") for k, v in results.items() if k[:2] in shows and k[2] in halls}
    days = sorted(r.day for r in t.calendar.collect() if r.day and (r.day.year, r.day.month) == (2021, 12))
    taken = {x for r in rows for x in ((r.hall_id, r.perf_date), (r.show_id, r.company_id, r.perf_date))}
    expected = {}
    for (show, company, hall), mean in sorted(means.items(), key=lambda x: (-x[1], x[0])):
        day = next((d for d in days if (hall, d) not in taken and (show, company, d) not in taken), None)
        if mean > 0 and day:
            expected[show, company, hall] = (day, mean)
            taken |= {(hall, day), (show, company, day)}
    assert {(r.show_id, r.company_id, r.hall_id): (r.perf_date, r.expected_result) for r in jobs.plan_return_visits(spark, data_dir(folder)).collect()} == expected
    assert expected
