"""Forecasts the final sales of a performance from its advance sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proscenium.functions.columns import PERFORMANCE_KEY, distinct_admissions


def advance_sales(performances: DataFrame, admissions: DataFrame, payments: DataFrame, days_ahead: int = 15) -> DataFrame:
    """Each distinct performance with ``seats_sold`` and ``advance_seats``, those first paid more than ``days_ahead`` days before."""
    paid = payments.where("ticket_id is not null").groupBy("ticket_id").agg(F.min("paid_date").alias("paid"))
    early = F.datediff("perf_date", "paid") > days_ahead
    sold = distinct_admissions(admissions).join(paid, "ticket_id", "left").groupBy(*PERFORMANCE_KEY).agg(
        F.count_if(early).alias("advance_seats"), F.count(F.lit(1)).alias("seats_sold"))
    return performances.select(*PERFORMANCE_KEY).distinct().join(sold, PERFORMANCE_KEY, "left").fillna(0, ["advance_seats", "seats_sold"])


def forecast_final_sales(performances: DataFrame, admissions: DataFrame, payments: DataFrame, since="2019-01-01", prior_seats: float = 200.0) -> DataFrame:
    """Every performance from ``since`` on with its advance seats, final sales and their forecast.

    The forecast adds to the advance seats the late seats that earlier
    performances sold for each advance seat. The rate is that of the hall and
    production as far as they have a history: ``prior_seats`` advance seats at the
    hall's own rate are added to it, and as many at the overall rate to the hall's. A
    performance without advance sales is given the mean of earlier ones like it.
    Forecasts never exceed the capacity nor fall below the advance seats, and read no
    sales on or after ``since`` but the advance seats of the performance itself.
    """
    sales = advance_sales(performances, admissions, payments)
    history = sales.where(F.col("perf_date") < F.lit(since).cast("date"))
    sums = [F.sum("advance_seats").alias("early"), F.sum(F.col("seats_sold") - F.col("advance_seats")).alias("late")]
    overall = history.agg(
        F.coalesce(F.sum(F.col("seats_sold") - F.col("advance_seats")) / F.nullif(F.sum("advance_seats"), F.lit(0)), F.lit(0.0)).alias("rate"),
        F.coalesce(F.avg(F.when(F.col("advance_seats") == 0, F.col("seats_sold"))), F.lit(0.0)).alias("without"),
    ).first()
    rate = lambda parent: (F.coalesce("late", F.lit(0)) + prior_seats * parent) / (F.coalesce("early", F.lit(0)) + prior_seats)
    halls = history.groupBy("hall_id").agg(*sums).select("hall_id", rate(F.lit(overall["rate"])).alias("hall_rate"))
    productions = history.groupBy("hall_id", "show_id", "company_id").agg(*sums)
    expected = F.when(F.col("advance_seats") == 0, F.lit(overall["without"])).otherwise(
        F.col("advance_seats") * (1 + rate(F.coalesce("hall_rate", F.lit(overall["rate"])))))
    return (
        sales.where(F.col("perf_date") >= F.lit(since).cast("date"))
        .join(halls, "hall_id", "left").join(productions, ["hall_id", "show_id", "company_id"], "left")
        .select(*PERFORMANCE_KEY, "advance_seats", "seats_sold",
                F.greatest(F.col("advance_seats").cast("double"), F.least(expected, F.col("capacity").cast("double"))).alias("seats_forecast"))
    )
