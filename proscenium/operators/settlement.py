"""Settles a year's touring fees between theatres, and shows who could not pay them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proscenium.functions.columns import amount
from proscenium.operators.ledger import build_ledger
from proscenium.session import checkpointed


def touring_positions(performances: DataFrame) -> DataFrame:
    """(year, theatre_id, position): what each theatre is owed for its tours less what it owes its visitors.

    Bookings sent twice count once. The positions of a year sum to 0.
    """
    others = [c for c in performances.columns if c != "arrival_seq"]
    tours = performances.where("hall_id <> company_id").dropDuplicates(others)
    fee = amount(F.coalesce(F.abs("global_price"), F.lit(0)))
    side = lambda theatre, value: F.struct(F.col(theatre).alias("theatre_id"), amount(value).alias("amount"))
    sides = F.array(side("company_id", fee), side("hall_id", -fee))
    return (
        tours.select(F.year("perf_date").alias("year"), F.explode(sides).alias("side"))
        .groupBy("year", "side.theatre_id").agg(amount(F.sum("side.amount")).alias("position"))
    )


def settle_touring_fees(performances: DataFrame) -> DataFrame:
    """Transfers (year, payer_id, payee_id, amount) that bring every theatre's position of a year to 0.

    All debts of a year are laid end to end on one line and all claims on
    another. Where a debt and a claim lie side by side, the debtor pays the
    claimant that length. With n theatres off 0 this gives at most n - 1
    transfers; debtors receive nothing and claimants pay nothing. The windows hold
    one row for each theatre of a year, however many performances there were.
    """
    open_positions = touring_positions(performances).where("position <> 0").withColumn("owes", F.col("position") < 0)
    along = Window.partitionBy("year", "owes").orderBy("theatre_id")
    ends = open_positions.select("year", "owes", "theatre_id", amount(F.sum(F.abs("position")).over(along)).alias("end"))
    # Seen from the far end, the last debt and the last claim met so far are those that lie side by side.
    back = Window.partitionBy("year").orderBy(F.desc("end"), F.desc("owes"))
    met = lambda owes: F.last(F.when(F.col("owes") == owes, F.col("theatre_id")), ignorenulls=True).over(back)
    length = F.col("end") - F.coalesce(F.lead("end").over(back), F.lit(0))
    return ends.select("year", met(True).alias("payer_id"), met(False).alias("payee_id"), amount(length).alias("amount")).where("amount > 0")


def touring_debts(performances: DataFrame, year: int) -> DataFrame:
    """(payer_id, payee_id, debt): what each hall owes each visiting company for a year; bookings sent twice count once."""
    others = [c for c in performances.columns if c != "arrival_seq"]
    tours = performances.where(F.year("perf_date") == year).where("hall_id <> company_id").dropDuplicates(others)
    return tours.groupBy(F.col("hall_id").alias("payer_id"), F.col("company_id").alias("payee_id")).agg(
        amount(F.sum(F.coalesce(F.abs("global_price"), F.lit(0)))).alias("debt")).where("debt > 0")


def unpaid_fee_cascade(companies: DataFrame, performances: DataFrame, donations: DataFrame, year: int = 2021, precision: float = 1e-5) -> DataFrame:
    """(company_id, funds, owed, paid, due, received, dragged_down) for each company, if no ticket were ever sold.

    ``funds`` is what a company has at the end of ``year`` without that year's
    touring fees, at least 0. It pays what it owes as far as its funds and the
    fees it receives reach, to its creditors in proportion. Theatres without a
    company pay in full. ``dragged_down`` marks those that would have paid had
    others paid them.

    Everyone starts by paying in full; then payments fall to what each can
    afford, round by round, until no round lowers them by more than
    ``precision`` in all. This reaches the greatest payments that fit together.
    A round reads one row per company and pair of theatres.
    """
    debts = touring_debts(performances, year)
    owed = debts.groupBy(F.col("payer_id").alias("company_id")).agg(amount(F.sum("debt")).alias("owed"))
    due = debts.groupBy(F.col("payee_id").alias("company_id")).agg(amount(F.sum("debt")).alias("due"))
    ledger = build_ledger(performances, donations, None, companies).where(F.col("posting_date") <= F.lit(f"{year}-12-31").cast("date"))
    net = ledger.groupBy(F.col("theatre_id").alias("company_id")).agg(F.sum("amount").alias("net"))
    zero = lambda column: F.coalesce(column, F.lit(0))
    theatres = checkpointed(
        companies.dropDuplicates(["company_id"]).join(net, "company_id", "left").join(owed, "company_id", "left").join(due, "company_id", "left")
        .select("company_id", amount(F.greatest(zero("budget") + zero("net") + zero("owed") - zero("due"), F.lit(0))).alias("funds"),
                amount(zero("owed")).alias("owed"), amount(zero("due")).alias("due"))
    )
    shares = checkpointed(
        debts.join(theatres.select(F.col("company_id").alias("payer_id"), "owed"), "payer_id", "left")
        .select("payer_id", F.col("payee_id").alias("company_id"), F.col("debt").cast("double").alias("debt"), (F.col("debt").cast("double") / F.col("owed").cast("double")).alias("share"))
    )

    def received(paid: DataFrame) -> DataFrame:
        payers = paid.select(F.col("company_id").alias("payer_id"), "paid")
        fees = F.coalesce(F.col("share") * F.col("paid"), F.col("debt"))
        return shares.join(payers, "payer_id", "left").groupBy("company_id").agg(F.sum(fees).alias("received"))

    paid = theatres.withColumn("paid", F.col("owed").cast("double"))
    while True:
        able = F.col("funds").cast("double") + zero("received")
        lower = checkpointed(paid.join(received(paid), "company_id", "left").select(
            *theatres.columns, F.least("paid", able).alias("paid"), (F.col("paid") - F.least("paid", able)).alias("fall")))
        fall = lower.agg(F.sum("fall")).first()[0]
        paid = lower.drop("fall")
        if not fall or fall <= precision:
            break
    short = (F.col("owed").cast("double") - F.col("paid") > 0.01) & (F.col("funds") + F.col("due") >= F.col("owed"))
    return paid.join(received(paid), "company_id", "left").select(
        "company_id", "funds", "owed", "paid", "due", F.coalesce("received", F.lit(0.0)).alias("received"), short.alias("dragged_down"))
