"""Customers who have not come for years, and tables without their personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def inactive_customers(customers: DataFrame, tickets: DataFrame, payments: DataFrame, admissions: DataFrame, cutoff) -> DataFrame:
    """Customers last seen before ``cutoff``: (customer_id, last_seen, tickets).

    A customer is seen when a ticket of theirs is paid and when its seat is
    played. One without any dated ticket is not listed. A ticket id whose rows
    name several customers counts for each.
    """
    days = payments.select("ticket_id", F.col("paid_date").alias("day")).unionByName(
        admissions.select("ticket_id", F.col("perf_date").alias("day")))
    return (
        tickets.select("customer_id", "ticket_id").where("customer_id is not null and ticket_id is not null").distinct()
        .join(days.groupBy("ticket_id").agg(F.max("day").alias("day")), "ticket_id", "left")
        .groupBy("customer_id").agg(F.max("day").alias("last_seen"), F.count(F.lit(1)).alias("tickets"))
        .where(F.col("last_seen") < F.lit(cutoff).cast("date"))
        .join(customers, "customer_id", "left_semi")
    )


def reassigned_tickets(tickets: DataFrame, forgotten: DataFrame, shared_id: int) -> DataFrame:
    """Tickets in which ``shared_id`` stands for every forgotten customer; nothing else changes."""
    gone = forgotten.select("customer_id", F.lit(True).alias("_gone"))
    owner = F.when(F.col("_gone"), F.lit(shared_id).cast("long")).otherwise(F.col("customer_id"))
    return tickets.join(gone, "customer_id", "left").withColumn("customer_id", owner).select(*tickets.columns)


def remaining_customers(customers: DataFrame, tickets: DataFrame, forgotten: DataFrame, shared_id: int) -> DataFrame:
    """Customers without the forgotten ones, and with a nameless row of ``shared_id`` for each status on its ``tickets``.

    ``status_id`` is the one that most customers of the status have.
    """
    kept = customers.join(forgotten, "customer_id", "left_anti").where(~F.col("customer_id").eqNullSafe(shared_id))
    ids = customers.groupBy("status").agg(F.mode("status_id", deterministic=True).alias("status_id")).alias("ids")
    statuses = tickets.where(F.col("customer_id") == shared_id).select("status").distinct().alias("held")
    shared = statuses.join(ids, F.col("held.status").eqNullSafe(F.col("ids.status")), "left").select(
        F.lit(shared_id).cast("long").alias("customer_id"), F.lit(None).cast("string").alias("customer_name"),
        F.lit(None).cast("int").alias("age"), "held.status", "ids.status_id")
    return kept.select(*customers.columns).unionByName(shared)
