"""The network's budget ledger.

Budgets are never updated in place. Every event that moves money becomes a
posting (theatre, date, kind, amount) and every balance is derived from the
postings:

* a performance posts its costs and touring fee to the producer, and the fee
  as a cost to the host hall;
* a donation pledge credits its monthly amount for each month of its duration;
* box office credits each host hall with a month's ticket revenue on the
  first day of the next month.

Postings are netted per theatre and day before any running total, so the
order of postings within a day cannot matter and each theatre's window holds
at most one row per calendar day however many events the day had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proscenium.functions.columns import amount, distinct_admissions, is_home, normalized_amounts
from proscenium.schema import AMOUNT

LEDGER_KINDS = ("producer", "host", "donation", "box_office")


def performance_postings(performances: DataFrame) -> DataFrame:
    """Budget postings of each performance.

    Rows equal in every column but ``arrival_seq`` post once, under their
    smallest ``arrival_seq``. Amounts are sign-normalised first and a missing
    amount counts as 0. Home: the producer gets fees + production. Away: the
    producer gets travel + fees + global price + production and the host
    hall gets minus the global price.
    """
    others = [c for c in performances.columns if c != "arrival_seq"]
    once = performances.groupBy(*others).agg(F.min("arrival_seq").alias("arrival_seq"))
    norm = normalized_amounts()
    z = {k: F.coalesce(v, F.lit(0)) for k, v in norm.items()}
    producer_home = z["fees"] + z["production"]
    producer_away = z["travel"] + z["fees"] + z["global_price"] + z["production"]

    def posting(role: str, theatre: str, value) -> F.Column:
        return F.struct(F.lit(role).alias("role"), F.col(theatre).alias("theatre_id"), value.cast(AMOUNT).alias("amount"))

    postings = F.when(is_home(), F.array(posting("producer", "company_id", producer_home))).otherwise(
        F.array(posting("producer", "company_id", producer_away), posting("host", "hall_id", -z["global_price"]))
    )
    return once.select("arrival_seq", F.col("perf_date").alias("posting_date"), F.explode(postings).alias("p")).select(
        "arrival_seq", "p.role", "p.theatre_id", "posting_date", "p.amount"
    )


def _donation_starts(donations: DataFrame, companies: DataFrame) -> DataFrame:
    opening = companies.select("company_id", F.col("budget_date").alias("_opening_date")).dropDuplicates(["company_id"])
    return donations.join(opening, "company_id", "left").withColumn(
        "start", F.coalesce(F.col("start_date"), F.col("_opening_date"))
    )


def donation_postings(donations: DataFrame, companies: DataFrame) -> DataFrame:
    """One credit per month of each pledge's duration, summed per company and day.

    Instalment ``i`` is dated ``start + i months``, always counted from the
    start so that a pledge starting on the 31st lands on each month's last
    day when the month is shorter. ``start`` is the pledge's start date, or
    the company's budget date when missing.
    """
    rows = _donation_starts(donations, companies).filter(
        F.col("amount").isNotNull() & (F.col("duration") > 0) & F.col("start").isNotNull()
    )
    months = rows.select(
        "company_id", "amount", "start", F.explode(F.sequence(F.lit(0), F.col("duration") - 1)).alias("i")
    )
    return (
        months.groupBy("company_id", F.add_months("start", F.col("i")).alias("posting_date"))
        .agg(amount(F.sum("amount")).alias("amount"))
    )


def donation_postings_literal(donations: DataFrame, companies: DataFrame) -> DataFrame:
    """Each pledge credited once on its start, whatever its duration."""
    rows = _donation_starts(donations, companies).filter(F.col("amount").isNotNull() & F.col("start").isNotNull())
    return rows.groupBy("company_id", F.col("start").alias("posting_date")).agg(amount(F.sum("amount")).alias("amount"))


def box_office_postings(admissions: DataFrame) -> DataFrame:
    """Each hall's monthly ticket revenue, posted on the first day of the next month."""
    return monthly_revenue(distinct_admissions(admissions))


def monthly_revenue(seats: DataFrame) -> DataFrame:
    """The postings of :func:`box_office_postings` for seats that are already distinct."""
    return (
        seats.groupBy("hall_id", F.trunc("perf_date", "month").alias("month"))
        .agg(amount(F.sum("price")).alias("revenue"))
        .withColumn("posting_date", F.add_months("month", 1))
        .select("hall_id", "month", "posting_date", "revenue")
    )


def build_ledger(performances: DataFrame, donations: DataFrame, admissions: DataFrame | None, companies: DataFrame) -> DataFrame:
    """Every credit and debit per theatre, day and kind.

    With ``admissions=None`` the box office is left out, which gives the
    ledger of a network that sold no ticket.
    """
    parts = [
        performance_postings(performances).select(
            "theatre_id", "posting_date", F.col("role").alias("kind"), "amount"
        ),
        donation_postings(donations, companies).select(
            F.col("company_id").alias("theatre_id"), "posting_date", F.lit("donation").alias("kind"), "amount"
        ),
    ]
    if admissions is not None:
        parts.append(
            box_office_postings(admissions).select(
                F.col("hall_id").alias("theatre_id"), "posting_date", F.lit("box_office").alias("kind"), F.col("revenue").alias("amount")
            )
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("theatre_id", "posting_date", "kind").agg(amount(F.sum("amount")).alias("amount"))


def theatre_budgets(companies: DataFrame, ledger: DataFrame, as_of="2022-01-01") -> DataFrame:
    """Each company's budget as of ``as_of``: opening budget plus postings so far.

    ``budget_date`` is the date of the last counted posting, or the stored
    one when there is none.
    """
    moved = (
        ledger.filter(F.col("posting_date") <= F.lit(as_of).cast("date"))
        .groupBy(F.col("theatre_id").alias("company_id"))
        .agg(F.sum("amount").alias("_moved"), F.max("posting_date").alias("_last"))
    )
    return companies.join(moved, "company_id", "left").select(
        "company_id",
        "company_name",
        amount(F.col("budget") + F.coalesce(F.col("_moved"), F.lit(0))).alias("budget"),
        F.coalesce(F.col("_last"), F.col("budget_date")).alias("budget_date"),
    )


def refresh_company_budgets(companies: DataFrame, ledger: DataFrame, as_of="2022-01-01") -> DataFrame:
    """The companies table with budget and budget date taken from the ledger.

    Budgets always start from the opening values given here, never from an
    earlier refresh, so running it twice gives the same table.
    """
    b = theatre_budgets(companies, ledger, as_of).select(
        "company_id", F.col("budget").alias("_b"), F.col("budget_date").alias("_d")
    ).dropDuplicates(["company_id"])
    return companies.join(b, "company_id", "left").select(
        "company_id", "company_name", "capacity", F.col("_b").alias("budget"), F.col("_d").alias("budget_date")
    )


def running_balance(companies: DataFrame, ledger: DataFrame) -> DataFrame:
    """Closing balance of each company on every day it has postings.

    The window is partitioned by company and holds one row per posting day,
    so its size is bounded by the calendar, not by the number of events.
    """
    daily = ledger.groupBy(F.col("theatre_id").alias("company_id"), F.col("posting_date").alias("balance_date")).agg(
        amount(F.sum("amount")).alias("net")
    )
    opening = companies.select("company_id", "budget").dropDuplicates(["company_id"])
    w = Window.partitionBy("company_id").orderBy("balance_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.join(opening, "company_id").select(
        "company_id",
        "balance_date",
        "net",
        amount(F.col("budget") + F.sum("net").over(w)).alias("balance"),
    )


def company_yearly_accounts(companies: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each company's yearly results by kind of posting, and the year's net."""
    known = ledger.join(companies.select(F.col("company_id").alias("theatre_id")).distinct(), "theatre_id", "left_semi")
    sums = {k: F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("amount"))), F.lit(0)) for k in LEDGER_KINDS}
    yearly = known.groupBy(F.col("theatre_id").alias("company_id"), F.year("posting_date").alias("year")).agg(
        *[amount(v).alias(k) for k, v in sums.items()]
    )
    net = sum((F.col(k) for k in LEDGER_KINDS[1:]), F.col(LEDGER_KINDS[0]))
    return yearly.select(
        "company_id", F.col("year").cast("int"), "producer", "host", "donation", "box_office", amount(net).alias("net")
    )


def donor_dependency(companies: DataFrame, performances: DataFrame, donations: DataFrame, admissions: DataFrame) -> DataFrame:
    """How much each company lives on donations, per year.

    Credits are donation instalments, box office posted to the company's hall
    and touring fees the company received as a visiting producer (bookings
    sent twice count once). ``donation_share`` is donations over all three,
    null when the company had no credit that year.
    """
    others = [c for c in performances.columns if c != "arrival_seq"]
    fees = (
        performances.dropDuplicates(others)
        .filter(~is_home())
        .select(
            "company_id",
            F.year("perf_date").alias("year"),
            F.lit(0).cast(AMOUNT).alias("donation"),
            F.lit(0).cast(AMOUNT).alias("box_office"),
            F.coalesce(F.abs("global_price"), F.lit(0)).cast(AMOUNT).alias("touring_fees"),
        )
    )
    don = donation_postings(donations, companies).select(
        "company_id", F.year("posting_date").alias("year"), F.col("amount").alias("donation"),
        F.lit(0).cast(AMOUNT).alias("box_office"), F.lit(0).cast(AMOUNT).alias("touring_fees"),
    )
    box = box_office_postings(admissions).select(
        F.col("hall_id").alias("company_id"), F.year("posting_date").alias("year"), F.lit(0).cast(AMOUNT).alias("donation"),
        F.col("revenue").alias("box_office"), F.lit(0).cast(AMOUNT).alias("touring_fees"),
    )
    known = companies.select("company_id").distinct()
    sums = (
        fees.unionByName(don).unionByName(box)
        .join(known, "company_id", "left_semi")
        .groupBy("company_id", "year")
        .agg(*[amount(F.sum(c)).alias(c) for c in ("donation", "box_office", "touring_fees")])
    )
    total = F.col("donation") + F.col("box_office") + F.col("touring_fees")
    return sums.select(
        "company_id", F.col("year").cast("int"), "donation", "box_office", "touring_fees",
        F.when(total != 0, F.col("donation").cast("double") / total.cast("double")).alias("donation_share"),
    )
