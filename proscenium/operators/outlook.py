"""How likely each company is to go into the red next year, given its booked programme."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proscenium.functions.columns import PERF, amount, perf_sales
from proscenium.operators.ledger import build_ledger

ENTRY = "company_id long, kind string, month int, day int, cents long, times long"
OUTLOOK = "company_id long, known long, red_chance double, low long, high long"


def _cents(column: str) -> F.Column:
    return (F.col(column) * 100).cast("long")


def _entries(df: DataFrame, company: str, kind: str, **columns) -> DataFrame:
    """Rows of the shape ``ENTRY``; columns not given are null."""
    given = {"company_id": F.col(company), "kind": F.lit(kind), **columns}
    types = dict(field.split() for field in ENTRY.split(", "))
    return df.select(*[given.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in types.items()])


def night_incomes(performances: DataFrame, admissions: DataFrame) -> DataFrame:
    """(hall_id, perf_date, income) of every night on the programme, 0 if it sold nothing."""
    nights = performances.where("perf_date is not null").select(*PERF).distinct()
    return nights.join(perf_sales(admissions), PERF, "left").select("hall_id", "perf_date", F.coalesce("ticket_income", F.lit(0)).alias("income"))


def drawn_sums(draw: np.random.Generator, incomes: np.ndarray, times: np.ndarray, nights: int, draws: int) -> np.ndarray:
    """Sums of ``nights`` incomes, each drawn as often as its ``times`` say, ``draws`` times over."""
    out = np.zeros(draws, np.int64)
    if not nights or not len(incomes):
        return out
    chance = times / times.sum()
    if nights <= len(incomes):
        for _ in range(nights):
            out += draw.choice(incomes, draws, p=chance)
        return out
    # Many nights: draw how often each income occurs instead.
    for at in range(0, draws, 1000):
        out[at : at + 1000] = draw.multinomial(nights, chance, min(1000, draws - at)) @ incomes
    return out


def _outlook(year: int, draws: int):
    days = pd.date_range(f"{year}-01-01", f"{year}-12-31")
    starts = np.flatnonzero(days.day == 1)

    def run(key: tuple, entries: pd.DataFrame) -> pd.DataFrame:
        of = {kind: rows for kind, rows in entries.groupby("kind")}
        if "opening" not in of:
            return pd.DataFrame({"company_id": [], "known": [], "red_chance": [], "low": [], "high": []})
        none = entries.iloc[:0]
        net = np.zeros(len(days), np.int64)
        posted = of.get("posted", none)
        np.add.at(net, posted["day"].to_numpy(int) - 1, posted["cents"].to_numpy(np.int64))
        known = int(of["opening"]["cents"].iloc[0]) + int(of.get("before", none)["cents"].sum()) + np.cumsum(net)
        lowest = np.minimum.reduceat(known, starts)
        earlier, booked = of.get("income", none), of.get("night", none)
        nights = dict(zip(booked["month"].astype(int), booked["times"].astype(int)))
        order = np.argsort(earlier["cents"].to_numpy(np.int64))
        incomes, times = (earlier[c].to_numpy(np.int64)[order] for c in ("cents", "times"))
        draw = np.random.default_rng([int(key[0]) % 2**63, year])  # the same on every run
        credit, red = np.zeros(draws, np.int64), np.zeros(draws, bool)
        for month in range(1, 13):
            # A month's tickets are credited on the first day of the next one.
            credit += drawn_sums(draw, incomes, times, nights.get(month - 1, 0), draws)
            red |= credit + lowest[month - 1] < 0
        low, high = np.quantile(credit, [0.05, 0.95], method="nearest") + known[-1]
        return pd.DataFrame({"company_id": [key[0]], "known": [known[-1]], "red_chance": [red.mean()], "low": [int(low)], "high": [int(high)]})

    return run


def budget_outlook(companies: DataFrame, performances: DataFrame, donations: DataFrame, admissions: DataFrame, year: int = 2021, draws: int = 40_000) -> DataFrame:
    """(company_id, known_balance, red_chance, low_balance, high_balance) for each company.

    Costs, fees and donations of ``year`` are known, its ticket sales are not:
    each of its nights earns what a past night of the same hall earned, all past
    nights being equally likely, or 0 without any. ``known_balance`` is the balance at
    the end of the year without these sales. ``red_chance`` is the chance that
    the balance is below 0 on some day of the year, and nine in ten outcomes at its end
    lie between ``low_balance`` and ``high_balance``. A missing opening budget counts as 0.

    Past incomes are counted per hall and nights per month first. A company's
    simulation therefore reads its distinct incomes, twelve months and a year of daily
    balances, however many seats it sold.
    """
    first, last = F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-31").cast("date")
    ledger = build_ledger(performances, donations, admissions.where(F.col("perf_date") < first), companies).where(F.col("posting_date") <= last)
    net = lambda df, *by: df.groupBy("theatre_id", *by).agg(amount(F.sum("amount")).alias("net"))
    nights = night_incomes(performances, admissions.where(F.col("perf_date") < first))
    past = nights.where(F.col("perf_date") < first).groupBy("hall_id", "income").agg(F.count(F.lit(1)).alias("n"))
    booked = nights.where(F.col("perf_date").between(first, last)).groupBy("hall_id", F.month("perf_date").alias("m")).agg(F.count(F.lit(1)).alias("n"))
    entries = [
        _entries(companies.dropDuplicates(["company_id"]), "company_id", "opening", cents=F.coalesce(_cents("budget"), F.lit(0))),
        _entries(net(ledger.where(F.col("posting_date") < first)), "theatre_id", "before", cents=_cents("net")),
        _entries(net(ledger.where(F.col("posting_date") >= first), "posting_date"), "theatre_id", "posted", day=F.dayofyear("posting_date"), cents=_cents("net")),
        _entries(past, "hall_id", "income", cents=_cents("income"), times=F.col("n")),
        _entries(booked, "hall_id", "night", month=F.col("m"), times=F.col("n")),
    ]
    every = entries[0]
    for more in entries[1:]:
        every = every.unionByName(more)
    money = lambda column: (F.col(column).cast("decimal(20,0)") / 100).cast("decimal(18,2)")
    return every.where("company_id is not null").groupBy("company_id").applyInPandas(_outlook(year, draws), OUTLOOK).select(
        "company_id", money("known").alias("known_balance"), "red_chance", money("low").alias("low_balance"), money("high").alias("high_balance"))
