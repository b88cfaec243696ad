"""Scheduling, ticketing, network and popularity reports.

Each report takes the tables it reads as DataFrames and returns a DataFrame.
Name and date filters default to ``None``, meaning all theatres or all dates,
so one job answers for the whole network. Seat counts always work on distinct
admissions: a replayed seat assignment counts once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proscenium.functions.columns import (
    ADMISSION_COLUMNS,
    PERFORMANCE_KEY,
    between_dates,
    distinct_admissions,
    half_up_mean_hundredths,
    is_home,
    scaled_ratio,
)


def _ranked(top: DataFrame, order: list) -> DataFrame:
    """Number the rows of an already limited top-k frame 1..k."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def tour_cities(performances: DataFrame, halls: DataFrame, shows: DataFrame, companies: DataFrame,
                start="2012-02-29", end="2021-04-17", company: str | None = None) -> DataFrame:
    """Where each company played which show on which date, within an inclusive period.

    One row per distinct (company, city, date, show): repeated bookings and a
    hall listed twice collapse. ``company`` filters on the company name.
    """
    perf = performances.filter(between_dates("perf_date", start, end)).select("perf_date", "show_id", "company_id", "hall_id")
    comp = companies.select("company_id", "company_name")
    if company is not None:
        comp = comp.filter(F.col("company_name") == company)
    return (
        perf.join(halls.select("hall_id", "city"), "hall_id")
        .join(shows.select("show_id", "company_id", "show_name"), ["show_id", "company_id"])
        .join(comp, "company_id")
        .select("company_name", "city", "perf_date", "show_name")
        .distinct()
    )


def ticket_prices_on(admissions: DataFrame, day="2021-08-30") -> DataFrame:
    """The price of every seat sold for performances on ``day``, highest first."""
    return (
        distinct_admissions(admissions.filter(F.col("perf_date") == F.lit(day).cast("date")))
        .select("price")
        .orderBy(F.col("price").desc())
    )


def price_distribution(admissions: DataFrame, shows: DataFrame, companies: DataFrame) -> DataFrame:
    """Seats sold per show title, producing company, date and price.

    Shows of one company that share a title merge. Ordered by title then
    price, both descending with nulls first.
    """
    return (
        distinct_admissions(admissions)
        .groupBy("show_id", "company_id", "perf_date", "price")
        .agg(F.count(F.lit(1)).alias("tickets"))
        .join(shows.select("show_id", "company_id", "show_name"), ["show_id", "company_id"])
        .join(companies.select("company_id", "company_name"), "company_id")
        .groupBy("show_name", "company_name", "perf_date", "price")
        .agg(F.sum("tickets").cast("long").alias("tickets"))
        .orderBy(F.col("show_name").desc_nulls_first(), F.col("price").desc_nulls_first())
    )


def tariff_distribution(admissions: DataFrame, tickets: DataFrame, shows: DataFrame, companies: DataFrame) -> DataFrame:
    """Seats sold per show title, producing company, date and tariff label.

    A seat whose ticket rows carry several tariffs counts once under each;
    labels are kept as stored, so ``Normal`` and ``normal`` stay apart.
    """
    key = ["ticket_id", "price", "show_id", "company_id"]
    labels = tickets.select(*key, "tariff").distinct()
    return (
        distinct_admissions(admissions)
        .join(labels, key)
        .groupBy("show_id", "company_id", "perf_date", "tariff")
        .agg(F.count(F.lit(1)).alias("tickets"))
        .join(shows.select("show_id", "company_id", "show_name"), ["show_id", "company_id"])
        .join(companies.select("company_id", "company_name"), "company_id")
        .groupBy("show_name", "company_name", "perf_date", "tariff")
        .agg(F.sum("tickets").cast("long").alias("tickets"))
        .orderBy(F.col("show_name").desc_nulls_first(), F.col("tariff").desc_nulls_first())
    )


def _hall_mean_fill(sales: DataFrame, halls: DataFrame) -> DataFrame:
    """Per hall, the mean of ``sold / capacity`` rounded half up to 2 places.

    Seats are summed as whole numbers for each capacity of a hall before they
    are divided. The sum of these quotients keeps four digits more than it is then
    rounded to, so a mean that lies exactly between two results is seen as such.
    """
    per_capacity = sales.where("capacity <> 0").groupBy("hall_id", "capacity").agg(F.sum("sold").alias("sold"), F.count(F.lit(1)).alias("n"))
    per_hall = per_capacity.groupBy("hall_id").agg(
        F.sum(scaled_ratio(F.col("sold"), F.col("capacity"))).alias("fine"), F.sum("n").alias("n")
    )
    known = sales.select("hall_id").distinct().join(per_hall, "hall_id", "left")
    names = halls.select("hall_id", "hall_name").distinct()
    total = scaled_ratio(F.col("fine"), F.lit(10_000), 0)
    return (
        known.join(names, "hall_id")
        .select("hall_id", "hall_name", half_up_mean_hundredths(total, F.col("n")).alias("average_load_factor"))
        .orderBy(F.col("average_load_factor").desc_nulls_last(), "hall_id", "hall_name")
    )


def average_load_factor(admissions: DataFrame, halls: DataFrame) -> DataFrame:
    """Halls ranked by mean fill over performances that sold at least one seat.

    A performance's fill is its distinct seats over its capacity, and null
    for a capacity of 0.
    """
    sales = (
        distinct_admissions(admissions)
        .groupBy("show_id", "company_id", "perf_date", "capacity", "hall_id")
        .agg(F.count(F.lit(1)).alias("sold"))
    )
    return _hall_mean_fill(sales, halls)


def average_load_factor_with_unsold(performances: DataFrame, admissions: DataFrame, halls: DataFrame) -> DataFrame:
    """Halls ranked by mean fill, counting performances that sold nothing as empty."""
    perf = performances.select(*PERFORMANCE_KEY).distinct()
    sold = distinct_admissions(admissions).groupBy(*PERFORMANCE_KEY).agg(F.count(F.lit(1)).alias("sold"))
    sales = perf.join(sold, PERFORMANCE_KEY, "left").select("hall_id", "capacity", F.coalesce("sold", F.lit(0)).alias("sold"))
    return _hall_mean_fill(sales, halls)


def hall_yearly_utilization(performances: DataFrame, admissions: DataFrame) -> DataFrame:
    """Per hall and year: performances, booked days, seats offered and sold, fill."""
    perf = performances.select(*PERFORMANCE_KEY).distinct()
    sold = distinct_admissions(admissions).groupBy(*PERFORMANCE_KEY).agg(F.count(F.lit(1)).alias("sold"))
    return (
        perf.join(sold, PERFORMANCE_KEY, "left")
        .groupBy("hall_id", F.year("perf_date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("performances"),
            F.countDistinct("perf_date").alias("booked_days"),
            F.sum("capacity").cast("long").alias("seats_offered"),
            F.coalesce(F.sum("sold"), F.lit(0)).cast("long").alias("seats_sold"),
        )
        .withColumn("fill", F.try_divide(F.col("seats_sold").cast("double"), F.col("seats_offered").cast("double")))
        .withColumn("fill", F.when(F.col("seats_offered") != 0, F.col("fill")))
    )


def _company_activity(performances: DataFrame, companies: DataFrame) -> DataFrame:
    """Per known company: first date, first home date and first away date.

    One partial aggregation replaces the correlated ``MIN`` subqueries, so a
    company with most of the rows costs no more than any other.
    """
    home = is_home()
    return (
        performances.filter(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(
            F.min("perf_date").alias("first_date"),
            F.min(F.when(home, F.col("perf_date"))).alias("first_home"),
            F.min(F.when(~home, F.col("perf_date"))).alias("first_away"),
            F.max(home.cast("int")).alias("any_home"),
            F.max((~home).cast("int")).alias("any_away"),
        )
        .join(companies.select("company_id").distinct(), "company_id", "left_semi")
    )


def never_at_home(performances: DataFrame, companies: DataFrame) -> DataFrame:
    """Companies with at least one away performance and none in their own hall."""
    act = _company_activity(performances, companies).filter((F.col("any_away") == 1) & (F.coalesce(F.col("any_home"), F.lit(0)) == 0))
    return act.join(companies.select("company_id", "company_name"), "company_id").select("company_id", "company_name")


def debut_at_home(performances: DataFrame, companies: DataFrame) -> DataFrame:
    """Companies whose earliest performance date includes one in their own hall."""
    act = _company_activity(performances, companies)
    return act.filter(F.col("first_home") == F.col("first_date")).select("company_id", "first_date")


def debut_away(performances: DataFrame, companies: DataFrame) -> DataFrame:
    """Companies whose earliest performance date includes one in another hall."""
    act = _company_activity(performances, companies)
    return act.filter(F.col("first_away") == F.col("first_date")).select("company_id", "first_date")


def premiere_habit(performances: DataFrame, companies: DataFrame) -> DataFrame:
    """Classify each company by where it premieres its shows.

    A show's premiere performances are its rows on its first date. The
    company is ``always_home`` when every premiere performance of every show
    is at home, ``always_away`` when none is, and ``mixed`` otherwise.
    """
    home = is_home()
    per_show = (
        performances.filter(F.col("company_id").isNotNull())
        .join(companies.select("company_id").distinct(), "company_id", "left_semi")
        .groupBy("company_id", "show_id")
        .agg(
            F.min("perf_date").alias("first_date"),
            F.min(F.when(home, F.col("perf_date"))).alias("first_home"),
            F.min(F.when(~home, F.col("perf_date"))).alias("first_away"),
        )
    )
    per_company = per_show.groupBy("company_id").agg(
        F.max((F.col("first_home") == F.col("first_date")).cast("int")).alias("home_premiere"),
        F.max((F.col("first_away") == F.col("first_date")).cast("int")).alias("away_premiere"),
    )
    hp = F.coalesce(F.col("home_premiere"), F.lit(0)) == 1
    ap = F.coalesce(F.col("away_premiere"), F.lit(0)) == 1
    habit = F.when(hp & ~ap, "always_home").when(ap & ~hp, "always_away").otherwise("mixed")
    return per_company.select("company_id", habit.alias("habit"))


def _titles_in_period(performances: DataFrame, shows: DataFrame, start, end) -> DataFrame:
    return (
        performances.filter(between_dates("perf_date", start, end))
        .select("show_id", "company_id", "capacity")
        .join(shows.select("show_id", "company_id", "show_name"), ["show_id", "company_id"])
        .filter(F.col("show_name").isNotNull())
    )


def top_shows_by_performances(performances: DataFrame, shows: DataFrame, start="2012-02-29", end="2018-04-17", k: int = 3) -> DataFrame:
    """The k show titles performed most often in the period; titles merge across companies."""
    counts = _titles_in_period(performances, shows, start, end).groupBy("show_name").agg(F.count(F.lit(1)).alias("performances"))
    order = [F.col("performances").desc(), F.col("show_name").asc()]
    return _ranked(counts.orderBy(*order).limit(k), order).select("rank", "show_name", "performances")


def top_shows_by_capacity(performances: DataFrame, shows: DataFrame, start="2012-02-29", end="2018-04-17", k: int = 5) -> DataFrame:
    """The k show titles with the most seats offered in the period."""
    seats = _titles_in_period(performances, shows, start, end).groupBy("show_name").agg(F.sum("capacity").cast("long").alias("seats"))
    order = [F.col("seats").desc(), F.col("show_name").asc()]
    return _ranked(seats.orderBy(*order).limit(k), order).select("rank", "show_name", "seats")


def _top_productions(counts: DataFrame, shows: DataFrame, companies: DataFrame, k: int) -> DataFrame:
    named = (
        counts.join(shows.select("show_id", "company_id", "show_name").dropDuplicates(["show_id", "company_id"]), ["show_id", "company_id"])
        .join(companies.select("company_id", "company_name").dropDuplicates(["company_id"]), "company_id", "left")
    )
    order = [F.col("seats_sold").desc(), F.col("show_id").asc(), F.col("company_id").asc()]
    return _ranked(named.orderBy(*order).limit(k), order).select(
        "rank", "show_id", "company_id", "show_name", "company_name", "seats_sold"
    )


def top_shows_by_seats_sold(admissions: DataFrame, shows: DataFrame, companies: DataFrame,
                            start="2012-02-29", end="2018-04-17", k: int = 5) -> DataFrame:
    """The k productions (show of a company) with the most seats sold in the period."""
    counts = (
        distinct_admissions(admissions.filter(between_dates("perf_date", start, end)))
        .groupBy("show_id", "company_id")
        .agg(F.count(F.lit(1)).alias("seats_sold"))
    )
    return _top_productions(counts, shows, companies, k)


def top_shows_by_seats_sold_literal(performances: DataFrame, admissions: DataFrame, shows: DataFrame, companies: DataFrame,
                                    start="2012-02-29", end="2018-04-17", k: int = 5) -> DataFrame:
    """The product ranking: performances in the period times all-time seats
    sold, per production.

    Both factors are aggregated before the join, so the product never
    materialises the many-to-many rows.
    """
    p = (
        performances.filter(between_dates("perf_date", start, end))
        .groupBy("show_id", "company_id")
        .agg(F.count(F.lit(1)).alias("p"))
    )
    a = distinct_admissions(admissions).groupBy("show_id", "company_id").agg(F.count(F.lit(1)).alias("a"))
    counts = p.join(a, ["show_id", "company_id"]).select(
        "show_id", "company_id", (F.col("p") * F.col("a")).cast("long").alias("seats_sold")
    )
    return _top_productions(counts, shows, companies, k)


def approx_top_shows_by_seats_sold(admissions: DataFrame, k: int = 10, eps: float = 0.0001, groups: int = 64) -> DataFrame:
    """Heavy-hitter productions by seats sold over the whole history, in one
    aggregation pass with bounded memory.

    Distinct seats feed a frequent-items sketch (``approx_top_k``) keyed by
    production. Productions are dealt into ``groups`` with a sketch each, built
    partition by partition and merged in as many tasks; the last merge only sees
    one sketch per group. The sketch tracks
    ``2 * ceil(3.5 / eps)`` items, which bounds its count error by
    ``eps * N`` for ``N`` distinct seats; with fewer productions than that
    the counts are exact. More candidates than ``k`` are drawn so that ties
    at the k-th place are broken by production id.
    """
    tracked = 2 * math.ceil(3.5 / eps)
    if tracked > 1_000_000:
        raise ValueError(f"eps must be at least 7e-6 for a sketch of bounded size, not {eps}")
    candidates = min(tracked, max(100 * k, 1000))
    key = F.concat_ws(":", F.col("show_id").cast("string"), F.col("company_id").cast("string"))
    sketches = distinct_admissions(admissions).select(key.alias("production")).groupBy(F.pmod(F.xxhash64("production"), F.lit(groups)).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(production, {tracked})").alias("sketch"))
    sketch = sketches.agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch")).select(
        F.expr(f"approx_top_k_estimate(sketch, {candidates})").alias("top"))
    items = sketch.select(F.explode("top").alias("t")).select(
        F.split(F.col("t.item"), ":").alias("ids"), F.col("t.count").cast("long").alias("seats_est")
    )
    ranked = items.select(
        F.col("ids")[0].cast("long").alias("show_id"), F.col("ids")[1].cast("long").alias("company_id"), "seats_est"
    )
    return ranked.orderBy(F.col("seats_est").desc(), "show_id", "company_id").limit(k)


def show_touring_footprint(performances: DataFrame, halls: DataFrame) -> DataFrame:
    """Per production: performances, distinct halls and cities, away rows, first and last dates."""
    key = ["show_id", "company_id"]
    base = performances.groupBy(*key).agg(
        F.count(F.lit(1)).alias("performances"),
        F.countDistinct("hall_id").alias("halls"),
        F.sum((~is_home()).cast("long")).alias("away"),
        F.min("perf_date").alias("first_date"),
        F.max("perf_date").alias("last_date"),
    )
    cities = (
        performances.select(*key, "hall_id").distinct()
        .join(halls.select("hall_id", "city").filter(F.col("city").isNotNull()).distinct(), "hall_id")
        .groupBy(*key)
        .agg(F.countDistinct("city").alias("cities"))
    )
    return base.join(cities, key, "left").select(
        *key,
        "performances",
        "halls",
        F.coalesce(F.col("away"), F.lit(0)).cast("long").alias("away"),
        F.coalesce(F.col("cities"), F.lit(0)).cast("long").alias("cities"),
        "first_date",
        "last_date",
    )


def tickets_sold_if_funded(admissions: DataFrame, companies: DataFrame, expected_revenue=2000, theatre: int | None = None) -> DataFrame:
    """Seats sold per host theatre and date, for theatres whose stored budget covers ``expected_revenue``."""
    hosts = companies.filter(F.col("budget") >= F.lit(expected_revenue)).select(F.col("company_id").alias("hall_id"))
    if theatre is not None:
        hosts = hosts.filter(F.col("hall_id") == theatre)
    return (
        distinct_admissions(admissions)
        .join(hosts.distinct(), "hall_id", "left_semi")
        .groupBy("hall_id", "perf_date")
        .agg(F.count(F.lit(1)).alias("tickets_sold"))
    )


def first_unsold_date(performances: DataFrame, admissions: DataFrame, companies: DataFrame, budget_below=None) -> DataFrame:
    """Per host hall, the first date it hosted a performance that sold no seat."""
    key = ["perf_date", "show_id", "company_id", "hall_id"]
    sold = admissions.select(*key).distinct()
    unsold = performances.select(*key).join(sold, key, "left_anti")
    if budget_below is not None:
        poor = companies.filter(F.col("budget") < F.lit(budget_below)).select(F.col("company_id").alias("hall_id")).distinct()
        unsold = unsold.join(poor, "hall_id", "left_semi")
    return unsold.groupBy("hall_id").agg(F.min("perf_date").alias("first_unsold_date"))



def late_admission_lag(admissions: DataFrame) -> DataFrame:
    """How late seats are recorded, per hall and month of performance.

    A seat's lag is the days from its performance to its first recording
    (replays ignored). The counts by lag band size the lateness a streaming
    consumer of admissions must wait for before a month is complete.
    """
    first = admissions.groupBy(*ADMISSION_COLUMNS).agg(F.min("recorded_at").alias("first_recorded"))
    lag = F.datediff(F.to_date("first_recorded"), F.col("perf_date"))
    return first.groupBy("hall_id", F.trunc("perf_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("seats"),
        F.count_if(lag <= 0).alias("on_time"),
        F.count_if((lag > 0) & (lag <= 7)).alias("late_week"),
        F.count_if((lag > 7) & (lag <= 30)).alias("late_month"),
        F.count_if(lag > 30).alias("late_over_month"),
        F.max(F.greatest(lag, F.lit(0))).cast("int").alias("max_lag_days"),
    )
