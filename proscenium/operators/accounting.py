"""Profitability of performances and the financial health of theatres.

The per-performance balances come in three views: the producer at home, the
producer on tour and the host of a visiting show, each either as if every
seat sold at full price or with the seats actually sold. Amounts are read as
stored; a missing amount makes the balance and ``profitable`` null, and a
balance of exactly 0 counts as profitable.

The ``*_literal`` variants are the hall-level balances: they match seats to
performances on the hall alone, whatever the date, and keep one cost line per
title, company and date. Both sides are aggregated per hall before that join,
so it pairs aggregates rather than rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proscenium.functions.columns import (
    FULL_PRICE,
    PERF,
    amount,
    distinct_admissions,
    is_home,
    normalized_amounts,
    perf_sales,
)
from proscenium.operators.ledger import build_ledger, running_balance

BALANCE_COLUMNS = ["arrival_seq", "show_id", "company_id", "hall_id", "perf_date",
                   "ticket_income", "costs", "balance", "profitable"]


def _filtered(performances: DataFrame, home: bool, show=None, company=None, day=None) -> DataFrame:
    df = performances.filter(is_home() if home else ~is_home())
    if show is not None:
        df = df.filter(F.col("show_id") == show)
    if company is not None:
        df = df.filter(F.col("company_id") == company)
    if day is not None:
        df = df.filter(F.col("perf_date") == F.lit(day).cast("date"))
    return df


def _balance(df: DataFrame, income, costs, extra: list | None = None, balance=None) -> DataFrame:
    inc = amount(income)
    cst = amount(costs)
    bal = amount(inc + cst) if balance is None else amount(balance)
    out = df.select(
        "arrival_seq", "show_id", "company_id", "hall_id", "perf_date",
        inc.alias("ticket_income"), cst.alias("costs"), bal.alias("balance"), *(extra or []),
    )
    return out.withColumn("profitable", F.col("balance") >= 0).select(*BALANCE_COLUMNS, *[c for c in out.columns if c not in BALANCE_COLUMNS])


def _host_names(companies: DataFrame) -> DataFrame:
    return companies.select(F.col("company_id").alias("hall_id"), F.col("company_name").alias("host_name")).dropDuplicates(["hall_id"])


def sold_out_home(performances: DataFrame, price=FULL_PRICE, show=None, company=None, day=None) -> DataFrame:
    """Producer's balance of each home performance if every seat sold at ``price``."""
    df = _filtered(performances, True, show, company, day)
    return _balance(df, F.col("capacity") * F.lit(price), F.col("fees") + F.col("production"))


def sold_out_touring(performances: DataFrame, show=None, company=None, day=None) -> DataFrame:
    """Producer's balance of each touring performance; ticket sales play no part."""
    df = _filtered(performances, False, show, company, day)
    costs = F.col("travel") + F.col("fees") + F.col("production")
    return _balance(df, F.lit(0), costs, balance=costs + F.col("global_price"))


def sold_out_host(performances: DataFrame, companies: DataFrame, price=FULL_PRICE, show=None, company=None, day=None) -> DataFrame:
    """Host's balance of each visiting performance if every seat sold at ``price``."""
    df = _filtered(performances, False, show, company, day).join(_host_names(companies), "hall_id", "left")
    return _balance(df, F.col("capacity") * F.lit(price), -F.col("global_price"), extra=["host_name"])


def actual_home(performances: DataFrame, admissions: DataFrame, show=None, company=None, day=None) -> DataFrame:
    """Producer's real balance of each home performance: revenue of seats sold plus costs."""
    df = _filtered(performances, True, show, company, day).join(perf_sales(admissions), PERF, "left")
    return _balance(df, F.coalesce(F.col("ticket_income"), F.lit(0)), F.col("fees") + F.col("production"))


def actual_touring(performances: DataFrame, show=None, company=None, day=None) -> DataFrame:
    """Producer's real balance on tour; the host keeps the ticket revenue, so it
    equals the sold-out figure."""
    return sold_out_touring(performances, show, company, day)


def actual_host(performances: DataFrame, admissions: DataFrame, companies: DataFrame, show=None, company=None, day=None) -> DataFrame:
    """Host's real balance of each visiting performance: seats sold minus the visitor's fee."""
    df = (
        _filtered(performances, False, show, company, day)
        .join(perf_sales(admissions), PERF, "left")
        .join(_host_names(companies), "hall_id", "left")
    )
    return _balance(df, F.coalesce(F.col("ticket_income"), F.lit(0)), -F.col("global_price"), extra=["host_name"])


def performance_balances(performances: DataFrame, admissions: DataFrame) -> DataFrame:
    """Every performance with seats sold, revenue and the balances of producer and host.

    Amounts are sign-normalised first. Home rows have no host balance.
    """
    norm = performances.withColumns(normalized_amounts())
    df = norm.join(perf_sales(admissions), PERF, "left")
    income = amount(F.coalesce(F.col("ticket_income"), F.lit(0)))
    home = is_home()
    producer = F.when(home, income + F.col("fees") + F.col("production")).otherwise(
        F.col("travel") + F.col("global_price") + F.col("fees") + F.col("production")
    )
    host = F.when(~home, income - F.col("global_price"))
    return df.select(
        "arrival_seq",
        F.when(home, "home").otherwise("away").alias("kind"),
        F.coalesce(F.col("seats_sold"), F.lit(0)).cast("long").alias("seats_sold"),
        income.alias("ticket_income"),
        amount(producer).alias("producer_balance"),
        amount(host).alias("host_balance"),
    )


# -- hall-level balances -----------------------------------------------------

LITERAL_COLUMNS = ["show_name", "company_name", "perf_date", "ticket_income", "costs", "balance", "profitable"]


def _chosen(balances: DataFrame, show: str | None, company: str | None, day) -> DataFrame:
    """Balances of one show title, producing company or date; None leaves that open.

    Spark moves these conditions down to the scans, since balances are grouped by all three.
    """
    for column, value in (("show_name", show), ("company_name", company), ("perf_date", day)):
        if value is not None:
            balances = balances.where(F.col(column) == F.lit(value).cast(balances.schema[column].dataType))
    return balances


def _named_performances(performances: DataFrame, shows: DataFrame, companies: DataFrame, home: bool) -> DataFrame:
    return (
        performances.filter(is_home() if home else ~is_home())
        .join(shows.select("show_id", "company_id", "show_name"), ["show_id", "company_id"])
        .join(companies.select("company_id", "company_name"), "company_id")
    )


def _hall_day_revenue(admissions: DataFrame) -> DataFrame:
    """Revenue of distinct seats per hall and date: the admissions side of the hall-only join."""
    return distinct_admissions(admissions).groupBy("hall_id", "perf_date").agg(F.sum("price").alias("rev"))


def _cheapest_in_hall(lines: DataFrame) -> DataFrame:
    """The lines with the lowest ``costs`` of each title in a hall, ties included.

    On any date on which a dearer line could count, its hall's cheapest line counts
    too and wins, so the others need not meet the sale dates.
    """
    own = Window.partitionBy("hall_id", "show_name", "company_name")
    least = F.min(F.struct(F.col("costs").isNull().alias("missing"), F.col("costs").alias("costs"))).over(own)
    return lines.withColumn("_least", least).where("costs <=> _least.costs").drop("_least")


def _cheapest(groups: DataFrame, order: list[str], payload: list[str]) -> DataFrame:
    """Per (show_name, company_name, perf_date), the group first in ``order``.

    Null costs sort last. ``min`` over a struct is a partial aggregate, so a
    title with many candidate groups is reduced before any shuffle.
    """
    key = ["show_name", "company_name", "perf_date"]
    best = F.min(F.struct(F.col("costs").isNull().alias("_null_costs"), *[F.col(c) for c in order], *[F.col(c) for c in payload]))
    picked = groups.groupBy(*key).agg(best.alias("b"))
    cols = list(dict.fromkeys(order + payload))
    return picked.select(*key, *[F.col(f"b.{c}").alias(c) for c in cols])


def actual_home_literal(admissions: DataFrame, performances: DataFrame, halls: DataFrame, shows: DataFrame, companies: DataFrame,
                        show: str | None = None, company: str | None = None, day=None) -> DataFrame:
    """The hall-level home balance.

    Every distinct seat in a hall is paired with every home performance of
    that hall (any date) and every listing of the hall; per title, company
    and seat date the cost line with the lowest costs wins, ties by lowest
    balance. Seat revenue is summed per (hall, date) and performances are
    counted per (hall, title, company, costs) before the pairing.
    """
    listings = halls.groupBy("hall_id").agg(F.count(F.lit(1)).alias("nh"))
    lines = (
        _named_performances(performances, shows, companies, True)
        .groupBy("hall_id", "show_name", "company_name", "fees", "production")
        .agg(F.count(F.lit(1)).alias("nr"))
        .join(listings, "hall_id")
        .withColumn("costs", amount(F.col("fees") + F.col("production")))
    )
    groups = (
        _cheapest_in_hall(lines).join(_hall_day_revenue(admissions), "hall_id")
        .groupBy("show_name", "company_name", "perf_date", "fees", "production")
        .agg(F.sum(F.col("rev") * F.col("nr") * F.col("nh")).alias("ticket_income"))
        .withColumn("ticket_income", amount("ticket_income"))
        .withColumn("costs", amount(F.col("fees") + F.col("production")))
        .withColumn("balance", amount(F.col("ticket_income") + F.col("costs")))
    )
    best = _cheapest(groups, ["costs", "balance"], ["ticket_income"])
    return _chosen(best.withColumn("profitable", F.col("balance") >= 0).select(*LITERAL_COLUMNS), show, company, day)


def actual_touring_literal(admissions: DataFrame, performances: DataFrame, halls: DataFrame, shows: DataFrame, companies: DataFrame,
                           show: str | None = None, company: str | None = None, day=None) -> DataFrame:
    """The hall-level touring balance of the producer.

    A touring line only counts on a date when its hall sold a seat that day,
    and the cheapest line wins. Since the costs do not depend on the date,
    the cheapest line is picked per hall before pairing with sale dates.
    """
    listed = halls.select("hall_id").distinct()
    costs = F.col("travel") + F.col("global_price") + F.col("fees") + F.col("production")
    lines = (
        _named_performances(performances, shows, companies, False)
        .join(listed, "hall_id", "left_semi")
        .withColumn("costs", amount(costs))
        .groupBy("hall_id", "show_name", "company_name")
        .agg(F.min(F.struct(F.col("costs").isNull().alias("_n"), F.col("costs"))).alias("c"))
        .select("hall_id", "show_name", "company_name", F.col("c.costs").alias("costs"))
    )
    sale_days = distinct_admissions(admissions).select("hall_id", "perf_date").distinct()
    groups = lines.join(sale_days, "hall_id").withColumn("balance", F.col("costs")).withColumn(
        "ticket_income", F.lit(0).cast("decimal(18,2)")
    )
    best = _cheapest(groups, ["costs"], ["balance", "ticket_income"])
    return _chosen(best.withColumn("profitable", F.col("balance") >= 0).select(*LITERAL_COLUMNS), show, company, day)


def actual_host_literal(admissions: DataFrame, performances: DataFrame, halls: DataFrame, shows: DataFrame, companies: DataFrame,
                        show: str | None = None, company: str | None = None, day=None) -> DataFrame:
    """The hall-level host balance of a visiting show: revenue of the whole
    hall that day minus the largest fee of that show there."""
    lines = (
        _named_performances(performances, shows, companies, False)
        .join(halls.select("hall_id", "hall_name"), "hall_id")
        .groupBy("hall_id", "show_name", "company_name", "hall_name", "global_price")
        .agg(F.count(F.lit(1)).alias("mult"))
        .withColumn("costs", amount(-F.col("global_price")))
    )
    groups = (
        _cheapest_in_hall(lines).join(_hall_day_revenue(admissions), "hall_id")
        .groupBy("show_name", "company_name", "perf_date", "hall_name", "global_price")
        .agg(amount(F.sum(F.col("rev") * F.col("mult"))).alias("ticket_income"))
        .withColumn("costs", amount(-F.col("global_price")))
        .withColumn("balance", amount(F.col("ticket_income") + F.col("costs")))
    )
    best = _cheapest(groups, ["costs", "hall_name", "balance"], ["ticket_income"])
    return _chosen(best.withColumn("profitable", F.col("balance") >= 0).select(*LITERAL_COLUMNS, "hall_name"), show, company, day)


# -- health of theatres --------------------------------------------------------

def balance_without_tickets(companies: DataFrame, performances: DataFrame, donations: DataFrame) -> DataFrame:
    """Daily closing balances of each company if no ticket were sold."""
    return running_balance(companies, build_ledger(performances, donations, None, companies))


def first_red_date(balances: DataFrame, theatre=None) -> DataFrame:
    """Per company, the first day its balance is below zero (0 is not red)."""
    b = balances if theatre is None else balances.filter(F.col("company_id") == theatre)
    return b.filter(F.col("balance") < 0).groupBy("company_id").agg(F.min("balance_date").alias("first_red_date"))


def first_permanent_red_date(balances: DataFrame, expected_revenue=2000, theatre=None) -> DataFrame:
    """Per company, the first day from which balance + ``expected_revenue`` stays below zero.

    A running maximum taken backwards from the last date says whether every
    later balance is red; the window is bounded by the company's posting days.
    """
    b = balances if theatre is None else balances.filter(F.col("company_id") == theatre)
    w = Window.partitionBy("company_id").orderBy("balance_date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ahead = b.withColumn("_best_ahead", F.max(F.col("balance") + F.lit(expected_revenue)).over(w))
    return ahead.filter(F.col("_best_ahead") < 0).groupBy("company_id").agg(
        F.min("balance_date").alias("first_permanent_red_date")
    )


def seats_to_avoid_red(balances: DataFrame, companies: DataFrame, performances: DataFrame, price=FULL_PRICE, theatre=None) -> DataFrame:
    """For each company that would go red without tickets: the shortfall, the
    tickets needed to cover it, and whether selling out its hosted
    performances would keep every balance at or above zero."""
    if theatre is not None:
        balances = balances.filter(F.col("company_id") == theatre)
    short = balances.groupBy("company_id").agg(F.min("balance").alias("_min")).filter(F.col("_min") < 0)
    postings = balances.select("company_id", F.col("balance_date").alias("d"), "net", F.lit(0).cast("decimal(18,2)").alias("sales"))
    hosted = performances.filter(F.col("hall_id").isNotNull()).groupBy(
        F.col("hall_id").alias("company_id"), F.col("perf_date").alias("d")
    ).agg(F.lit(0).cast("decimal(18,2)").alias("net"), amount(F.sum(F.col("capacity") * F.lit(price))).alias("sales"))
    daily = postings.unionByName(hosted).join(short.select("company_id"), "company_id", "left_semi").groupBy("company_id", "d").agg(
        F.sum("net").alias("net"), F.sum("sales").alias("sales")
    )
    opening = companies.select("company_id", "budget").dropDuplicates(["company_id"])
    w = Window.partitionBy("company_id").orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_sales = daily.join(opening, "company_id").withColumn(
        "_b", F.col("budget") + F.sum(F.col("net") + F.col("sales")).over(w)
    )
    enough = with_sales.groupBy("company_id").agg((F.min("_b") >= 0).alias("enough"))
    shortfall = amount(-F.col("_min"))
    return short.join(enough, "company_id", "left").select(
        "company_id",
        shortfall.alias("shortfall"),
        F.ceil(shortfall / F.lit(price)).cast("long").alias("tickets_needed"),
        F.coalesce(F.col("enough"), F.lit(False)).alias("enough"),
    )

