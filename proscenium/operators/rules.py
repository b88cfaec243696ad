"""Booking, ticketing and pricing rules applied to whole batches.

Each rule that rejects rows returns the rejected rows with a ``rule`` name
and the ``error_code`` the booking system raises for it. Rules that depend on
arrival order use ``arrival_seq`` (bookings) or ``recorded_at`` (seats).

"The earliest arrival wins" is computed as a grouped minimum joined back to
the rows, not as a window: the grouped minimum is partially aggregated before
its shuffle, so a slot holding a large share of the rows does not end up in
a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proscenium.functions.columns import (
    AMOUNT_COLUMNS,
    PERF,
    TARIFF_PRICES,
    TICKET_KEY,
    distinct_admissions,
    factor,
    normalized_amounts,
)
from proscenium.schema import FACTOR, MONEY

HALL_DOUBLE_BOOKING = ("hall_double_booking", -20001)
SHOW_DOUBLE_BOOKING = ("show_double_booking", -20002)
COMPANY_DOUBLE_BOOKING = ("company_double_booking", -20002)
UNKNOWN_SHOW = ("unknown_show", -20002)
UNKNOWN_HALL = ("unknown_hall", -20003)
UNKNOWN_CUSTOMER = ("unknown_customer", -20000)
TARIFF = ("tariff", -20007)

PRICED_COLUMNS = ["ticket_id", "perf_date", "show_id", "company_id", "hall_id", "capacity", "price", "factor", "final_price"]

SLOT_KEYS: dict[str, list[str]] = {
    "hall_double_booking": ["hall_id", "perf_date"],
    "show_double_booking": ["show_id", "company_id", "perf_date"],
    "company_double_booking": ["company_id", "perf_date"],
}


def later_arrivals(df: DataFrame, keys: list[str], order: str = "arrival_seq", existing: DataFrame | None = None) -> DataFrame:
    """Rows of ``df`` that share ``keys`` with a row arriving earlier in ``order``,
    or with any of the ``existing`` rows, which were there before.

    Rows with a null key column are not compared.
    """
    comparable = df.filter(F.expr(" AND ".join(f"{k} IS NOT NULL" for k in keys + [order])))
    first = comparable.groupBy(*keys).agg(F.min(order).alias("_first"))
    later = F.col(order) > F.col("_first")
    compared = comparable.join(first, keys)
    if existing is not None:
        compared = compared.join(existing.select(*keys).distinct().withColumn("_held", F.lit(True)), keys, "left")
        later = later | F.col("_held")
    return compared.filter(later).drop("_first", "_held")


def _rejects(df: DataFrame, rule: tuple[str, int]) -> DataFrame:
    return df.select("arrival_seq", F.lit(rule[0]).alias("rule"), F.lit(rule[1]).cast("int").alias("error_code"))


def hall_double_bookings(performances: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Bookings of a hall on a date that an earlier or ``existing`` booking already holds (-20001)."""
    return _rejects(later_arrivals(performances, SLOT_KEYS["hall_double_booking"], existing=existing), HALL_DOUBLE_BOOKING)


def show_double_bookings(performances: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Bookings of a production on a date it is already booked for (-20002)."""
    return _rejects(later_arrivals(performances, SLOT_KEYS["show_double_booking"], existing=existing), SHOW_DOUBLE_BOOKING)


def company_double_bookings(performances: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """A company's second and later bookings on one date: the broader reading of the rule."""
    return _rejects(later_arrivals(performances, SLOT_KEYS["company_double_booking"], existing=existing), COMPANY_DOUBLE_BOOKING)


def unknown_show_performances(performances: DataFrame, shows: DataFrame) -> DataFrame:
    """Bookings of a show that the producing company does not have (-20002)."""
    known = shows.select("show_id", "company_id").distinct()
    return _rejects(performances.join(known, ["show_id", "company_id"], "left_anti"), UNKNOWN_SHOW)


def unknown_hall_performances(performances: DataFrame, halls: DataFrame) -> DataFrame:
    """Bookings in a hall that does not exist, whatever its capacity (-20003)."""
    known = halls.select("hall_id").distinct()
    return _rejects(performances.join(known, "hall_id", "left_anti"), UNKNOWN_HALL)


def expected_tariff_price() -> F.Column:
    """Full price for the lower-cased status; null for an unknown status.

    Case does not matter but spaces do: `` student`` is not a student.
    """
    s = F.lower(F.col("status"))
    expr = None
    for status, price in TARIFF_PRICES.items():
        expr = (F.when(s == status, F.lit(price)) if expr is None else expr.when(s == status, F.lit(price)))
    return expr.cast(MONEY)


def tariff_violation() -> F.Column:
    """True when the price does not fit the status, or the status is unknown."""
    expected = expected_tariff_price()
    known = F.col("status").isNull() | expected.isNotNull()
    wrong_price = F.col("price").isNotNull() & expected.isNotNull() & (F.col("price") != expected)
    return F.col("status").isNotNull() & (~known | wrong_price)


def tariff_violations(tickets: DataFrame) -> DataFrame:
    """Distinct tickets whose price does not match the buyer's status (-20007)."""
    return tickets.dropDuplicates().filter(tariff_violation()).withColumn("error_code", F.lit(TARIFF[1]).cast("int"))


def unknown_customer_tickets(tickets: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct tickets sold to a customer id that exists in no status (-20000)."""
    known = customers.select("customer_id").distinct()
    return (
        tickets.dropDuplicates()
        .filter(F.col("customer_id").isNotNull())
        .join(known, "customer_id", "left_anti")
        .select(*tickets.columns)
        .withColumn("error_code", F.lit(UNKNOWN_CUSTOMER[1]).cast("int"))
    )


def normalize_cost_signs(performances: DataFrame) -> DataFrame:
    """Each performance's amounts with the signs its situation implies."""
    norm = normalized_amounts()
    return performances.select("arrival_seq", *[norm[c].alias(c) for c in AMOUNT_COLUMNS])


def normalized_performances(performances: DataFrame) -> DataFrame:
    """The performances table with sign-normalised amounts and every other column unchanged."""
    return performances.withColumns(normalized_amounts())


def record_payments(tickets: DataFrame, payments: DataFrame, as_of="2022-01-01") -> DataFrame:
    """A payment dated ``as_of`` for every ticket that no payment row carries."""
    unpaid = (
        tickets.select(*TICKET_KEY)
        .filter(F.expr(" AND ".join(f"{k} IS NOT NULL" for k in TICKET_KEY)))
        .distinct()
        .join(payments.select(*TICKET_KEY), TICKET_KEY, "left_anti")
    )
    return unpaid.select(F.lit(as_of).cast("date").alias("paid_date"), *TICKET_KEY)


def calendar_with(calendar: DataFrame, day) -> DataFrame:
    """The calendar with ``day`` added when missing."""
    new = calendar.sparkSession.range(1).select(F.lit(day).cast("date").alias("day"))
    return calendar.unionByName(new.join(calendar, "day", "left_anti"))


def first_payments(payments: DataFrame) -> DataFrame:
    """(ticket_id, paid): the earliest payment of each ticket."""
    return payments.filter(F.col("ticket_id").isNotNull()).groupBy("ticket_id").agg(F.min("paid_date").alias("paid"))


def price_seats(seats: DataFrame, payments: DataFrame, stored: DataFrame | None = None, **tiers) -> DataFrame:
    """Add ``factor`` and ``final_price`` to seats that are already distinct; see :func:`price_paid_seats`."""
    return price_paid_seats(seats.join(first_payments(payments), "ticket_id", "left"), stored, **tiers)


def price_paid_seats(seats: DataFrame, stored: DataFrame | None = None, apart: Sequence[str] = (),
                     same_day_low: float = 0.03, same_day_high: float = 0.50, early_days: int = 15) -> DataFrame:
    """Replace ``paid``, the ticket's earliest payment, by ``factor`` and ``final_price``.

    Seats are distinct among those equal in ``apart``, and only these are
    counted together. Seats of a performance are
    taken in (paid, ticket) order with unpaid seats last; ``sold_before``
    counts the seats strictly ahead, and before them all distinct seats that
    ``stored`` has of the performance, however late these were paid. Same day and under 3% full pays half,
    same day and under 50% full pays 70%, a purchase up to 15 days ahead pays
    80%, and anything else (paid after the show, or unpaid) pays full price.
    The window is partitioned by performance, so it never holds more rows
    than a performance sold.
    """
    w = Window.partitionBy(*PERF, *apart).orderBy(F.col("paid").asc_nulls_last(), F.col("ticket_id").asc())
    lead = F.datediff(F.col("perf_date"), F.col("paid"))
    sold_before = F.rank().over(w) - 1
    if stored is not None:
        earlier = distinct_admissions(stored).groupBy(*PERF).agg(F.count(F.lit(1)).alias("_earlier"))
        seats = seats.join(earlier, PERF, "left")
        sold_before = sold_before + F.coalesce("_earlier", F.lit(0))
    low = F.lit(str(same_day_low)).cast("decimal(10,6)") * F.col("capacity")
    high = F.lit(str(same_day_high)).cast("decimal(10,6)") * F.col("capacity")
    f = (
        F.when((lead == 0) & (sold_before < low), factor(0.50))
        .when((lead == 0) & (sold_before < high), factor(0.70))
        .when((lead >= 0) & (lead <= early_days), factor(0.80))
        .otherwise(factor(1.00))
    )
    return (
        seats.withColumn("factor", f.cast(FACTOR))
        .withColumn("final_price", F.round(F.col("price") * F.col("factor"), 2).cast(MONEY))
        .drop("paid", "_earlier")
    )


def dynamic_ticket_prices(admissions: DataFrame, payments: DataFrame, **tiers) -> DataFrame:
    """Price each distinct seat by how early it was paid and how full its performance already was."""
    return price_seats(distinct_admissions(admissions), payments, **tiers).select(*PRICED_COLUMNS)


def dynamic_ticket_prices_literal(admissions: DataFrame, as_of="2022-01-01", window_days: int = 15) -> DataFrame:
    """Clock-based pricing: 20% off whenever ``as_of`` is at most 15 days after the performance.

    It compares the run day with the performance date and ignores payments,
    so every performance on or after ``as_of - 15 days`` is discounted.
    """
    recent = F.datediff(F.lit(as_of).cast("date"), F.col("perf_date")) <= window_days
    priced = distinct_admissions(admissions).withColumn("factor", F.when(recent, factor(0.80)).otherwise(factor(1.00)))
    return priced.withColumn("final_price", F.round(F.col("price") * F.col("factor"), 2).cast(MONEY)).select(*PRICED_COLUMNS)


def discount_tier_summary(priced: DataFrame) -> DataFrame:
    """Seats, list revenue and final revenue per host hall and discount tier."""
    return priced.groupBy("hall_id", "factor").agg(
        F.count(F.lit(1)).alias("seats"),
        F.sum("price").cast("decimal(18,2)").alias("list_revenue"),
        F.sum("final_price").cast("decimal(18,2)").alias("final_revenue"),
    )
