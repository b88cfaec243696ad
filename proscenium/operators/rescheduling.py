"""Finds free days: new ones for turned-down bookings, and December nights for productions worth inviting again.

One at a time, each booking would take the nearest day that is free in its hall
and for its production, and hold it. Here all choose in each round, from the days
that earlier bookings hold at that point. When nothing changes any more, every
booking has the day that the one-at-a-time order gives it: the first one's choice
never changes, then the second one's, and so on. A round settles all that happens
within a hall, since a hall's bookings pass in order through one stream; another
round is only needed where a production's bookings in different halls collide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proscenium.functions.columns import PERF, normalized_amounts, perf_sales
from proscenium.operators.booking import booking_acceptance_sequential
from proscenium.session import checkpointed

MOVER = "arrival_seq long, hall_id long, show_id long, company_id long, wanted int, day int, hall_days array<int>, show_days array<int>"


def _mark(held: np.ndarray, calendar: np.ndarray, days) -> None:
    """Marks ``days`` in ``held``; days outside the calendar are never free anyway."""
    days = np.asarray(days, np.int64)
    held[np.searchsorted(calendar, days[np.isin(days, calendar)])] = True


def _held_by_production(calendar: np.ndarray):
    """Adds ``taken``, one bit per calendar day: those that the production's accepted and earlier moved bookings hold."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        production, held = None, None
        for frame in frames:
            taken = []
            for row in frame.itertuples(index=False):
                if (row.show_id, row.company_id) != production:
                    production, held = (row.show_id, row.company_id), np.zeros(len(calendar), bool)
                    if row.show_days is not None:
                        _mark(held, calendar, row.show_days)
                taken.append(np.packbits(held).tobytes())
                if not pd.isna(row.day):
                    _mark(held, calendar, [row.day])
            yield frame.assign(taken=taken)

    return run


def _nearest_free(calendar: np.ndarray):
    """Gives each booking the nearest day free in its hall and for its production; ``changed`` tells whether it is a new one."""

    def choose(free: np.ndarray, wanted: int) -> int | None:
        after = np.searchsorted(free, wanted)
        near = free[max(after - 1, 0) : after + 1].tolist()
        return min(near, key=lambda day: (abs(day - wanted), -day)) if near else None

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hall, held = None, None
        for frame in frames:
            days = []
            for row in frame.itertuples(index=False):
                if row.hall_id != hall:
                    hall, held = row.hall_id, np.zeros(len(calendar), bool)
                    if row.hall_days is not None:
                        _mark(held, calendar, row.hall_days)
                taken = np.unpackbits(np.frombuffer(row.taken, np.uint8), count=len(calendar)).astype(bool)
                days.append(choose(calendar[~held & ~taken], row.wanted))
                if days[-1] is not None:
                    _mark(held, calendar, days[-1:])
            day = pd.array(days, "Int32")
            changed = (day.fillna(-(2**31)) != pd.array(frame["day"], "Int32").fillna(-(2**31))).astype(bool)
            yield frame.drop(columns="taken").assign(day=day, changed=changed)

    return run


def _first_rows(movers: DataFrame, accepted: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Puts the days that ``accepted`` bookings of the same ``keys`` hold on the first mover of each; no more than the calendar has."""
    first = movers.groupBy(*keys).agg(F.min("arrival_seq").alias("arrival_seq"))
    days = accepted.join(first.select(*keys), keys, "left_semi").groupBy(*keys).agg(F.collect_set(F.unix_date("perf_date")).alias(name))
    return movers.join(first.join(days, keys).select("arrival_seq", name), "arrival_seq", "left")


def place_in_order(movers: DataFrame, holding: DataFrame, days: np.ndarray) -> DataFrame:
    """``movers`` (arrival_seq, hall_id, show_id, company_id, wanted) with ``day``, null where none is free.

    In order of ``arrival_seq``, each takes the day of the sorted ``days`` nearest
    to ``wanted``, the later of two, on which neither its hall nor its production has
    one of the ``holding`` bookings or an earlier mover. Days count from 1970-01-01.
    """
    movers = movers.withColumn("day", F.lit(None).cast("int"))
    movers = _first_rows(_first_rows(movers, holding, ["hall_id"], "hall_days"), holding, ["show_id", "company_id"], "show_days")
    production = ["show_id", "company_id", "arrival_seq"]
    while True:
        tagged = movers.repartition("show_id", "company_id").sortWithinPartitions(*production).mapInPandas(_held_by_production(days), f"{MOVER}, taken binary")
        chosen = tagged.repartition("hall_id").sortWithinPartitions("hall_id", "arrival_seq").mapInPandas(_nearest_free(days), f"{MOVER}, changed boolean")
        chosen = checkpointed(chosen)
        if chosen.where("changed").isEmpty():
            return chosen.select("arrival_seq", "wanted", "day")
        movers = chosen.drop("changed")


def _open_days(calendar: DataFrame) -> np.ndarray:
    """The calendar has one row a day, so it is small whatever the network's size."""
    return np.array(sorted(r[0] for r in calendar.where("day is not null").select(F.unix_date("day")).distinct().collect()), np.int64)


def reschedule_clashes(performances: DataFrame, shows: DataFrame, halls: DataFrame, calendar: DataFrame) -> DataFrame:
    """(arrival_seq, perf_date, new_date, days_moved) for every booking turned down for a taken hall or production.

    Bookings sent twice count once, under the smallest ``arrival_seq``.
    Accepted bookings keep their dates. The others move in arrival order to the
    nearest free calendar day, the later of two equally near ones. ``new_date`` is
    null when no day is free.
    """
    others = [c for c in performances.columns if c != "arrival_seq"]
    once = checkpointed(performances.groupBy(*others).agg(F.min("arrival_seq").alias("arrival_seq")).select(*performances.columns))
    decided = checkpointed(once.join(booking_acceptance_sequential(once, shows, halls), "arrival_seq"))
    accepted = decided.where("accepted")
    movers = decided.where(F.col("rule").isin("hall_double_booking", "show_double_booking")).select(
        "arrival_seq", "hall_id", "show_id", "company_id", F.unix_date("perf_date").alias("wanted"))
    chosen = place_in_order(movers, accepted, _open_days(calendar))
    return chosen.select(
        "arrival_seq", F.date_from_unix_date("wanted").alias("perf_date"), F.date_from_unix_date("day").alias("new_date"), (F.col("day") - F.col("wanted")).alias("days_moved"))


def plan_return_visits(performances: DataFrame, admissions: DataFrame, shows: DataFrame, halls: DataFrame, calendar: DataFrame, month: str = "2021-12-01") -> DataFrame:
    """(show_id, company_id, hall_id, perf_date, expected_result) for productions worth another night in a hall in ``month``.

    The expected result is the mean of ticket income and costs over the earlier
    performances of the production in that hall, without those that lack an amount.
    Visits that earned money are placed one after the other, the most profitable
    first, each once at most and on the first day that is free for its hall and
    production.
    """
    start = F.lit(month).cast("date")
    others = [c for c in performances.columns if c != "arrival_seq"]
    earlier = performances.where(F.col("perf_date") < start).dropDuplicates(others).withColumns(normalized_amounts()).join(perf_sales(admissions), PERF, "left")
    result = F.coalesce("ticket_income", F.lit(0)) + F.col("travel") + F.col("fees") + F.col("production")
    visit = ["show_id", "company_id", "hall_id"]
    means = (
        earlier.select(*visit, (result * 100).cast("long").alias("cents")).where("cents is not null")
        .groupBy(*visit).agg(F.sum("cents").alias("s"), F.count(F.lit(1)).alias("n")).where("s > 0")
        .select(*visit, F.expr("(2 * s + n) div (2 * n)").alias("cents")).where("cents > 0")
        .join(shows.select("show_id", "company_id").distinct(), ["show_id", "company_id"], "left_semi").join(halls.select("hall_id").distinct(), "hall_id", "left_semi")
    )
    # Numbered along the sorted partitions and saved, so that both passes of a round see the same order.
    ordered = checkpointed(means.orderBy(F.desc("cents"), *visit).withColumn("arrival_seq", F.monotonically_increasing_id()))
    in_month = lambda day: F.trunc(day, "month") == start
    movers = ordered.select("arrival_seq", "hall_id", "show_id", "company_id", F.unix_date(start).alias("wanted"))
    placed = place_in_order(movers, performances.where(in_month("perf_date")), _open_days(calendar.where(in_month("day")))).where("day is not null")
    return ordered.join(placed, "arrival_seq").select(
        *visit, F.date_from_unix_date("day").alias("perf_date"), (F.col("cents").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("expected_result"))
