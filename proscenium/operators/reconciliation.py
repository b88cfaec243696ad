"""Matches tickets with their payments and seats and lists what does not add up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proscenium.functions.columns import ADMISSION_COLUMNS, amount

TICKET, PAYMENT, SEAT = "ticket", "payment", "seat"


def reconcile_ticket_sales(tickets: DataFrame, payments: DataFrame, admissions: DataFrame) -> DataFrame:
    """One row (ticket_id, issue, due, paid) for each issue of a ticket id; ids without an issue have none.

    ``no_ticket``, ``unpaid`` and ``no_seat`` say that a table does not have the
    id, ``conflicting_ticket``, ``paid_again`` and ``several_seats`` that it has
    several different rows. ``late_payment``: first paid after the last
    performance. ``mixed_price`` and ``mixed_show``: the tables disagree.
    ``due`` sums the price of its seats and ``paid`` its payments.

    The three tables pass as one through a single shuffle. Repeated rows fall
    together before it, so a replay, however frequent, is one entry.
    """
    def rows(df: DataFrame, kind: str, day: str | None, others: list[str]) -> DataFrame:
        date = F.col(day) if day else F.lit(None).cast("date")
        rest = F.to_json(F.struct(*others)) if others else F.lit("{}")
        return df.where("ticket_id is not null").select(
            "ticket_id", F.struct(F.lit(kind).alias("kind"), date.alias("day"), "price", "show_id", "company_id", rest.alias("rest")).alias("row")
        )

    every = (
        rows(tickets, TICKET, None, ["tariff", "customer_id", "status"])
        .unionByName(rows(payments, PAYMENT, "paid_date", []))
        .unionByName(rows(admissions.select(*ADMISSION_COLUMNS), SEAT, "perf_date", ["hall_id", "capacity"]))
    )
    of = lambda kind: F.filter("rows", lambda r: r["kind"] == kind)
    total = lambda column: F.aggregate(column, F.lit(0).cast("decimal(18,2)"), lambda a, r: amount(a + F.coalesce(r["price"], F.lit(0))))
    values = lambda value: F.array_distinct(F.filter(F.transform("rows", value), lambda x: x.isNotNull()))
    production = lambda r: F.when(r["show_id"].isNotNull() & r["company_id"].isNotNull(), F.struct(r["show_id"], r["company_id"]))
    sold = (
        every.groupBy("ticket_id").agg(F.collect_set("row").alias("rows"))
        .select("ticket_id", *[of(kind).alias(kind) for kind in (TICKET, PAYMENT, SEAT)],
                F.size(values(lambda r: r["price"])).alias("prices"), F.size(values(production)).alias("productions"))
    )
    days = lambda column: F.transform(column, lambda r: r["day"])
    issues = {
        "no_ticket": F.size(TICKET) == 0, "conflicting_ticket": F.size(TICKET) > 1,
        "unpaid": F.size(PAYMENT) == 0, "paid_again": F.size(PAYMENT) > 1,
        "no_seat": F.size(SEAT) == 0, "several_seats": F.size(SEAT) > 1,
        "late_payment": F.array_min(days(PAYMENT)) > F.array_max(days(SEAT)),
        "mixed_price": F.col("prices") > 1, "mixed_show": F.col("productions") > 1,
    }
    found = F.array_compact(F.array(*[F.when(applies, F.lit(name)) for name, applies in issues.items()]))
    return sold.select("ticket_id", F.explode(found).alias("issue"), total(PAYMENT).alias("paid"), total(SEAT).alias("due")).select(
        "ticket_id", "issue", "due", "paid")
