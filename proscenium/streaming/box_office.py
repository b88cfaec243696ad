"""Monthly box office per hall, summed as seat assignments arrive.

A replay of a seat differs only in its arrival time. Streaming state remembers
which seats have arrived, so a replay counts once however late it comes, and a late
seat still counts in its own month. Month totals and ledger postings become visible
together under a token of the batch, so a batch that runs again after a restart
changes nothing. A month's first posting is its revenue so far, dated the first day
of the next month; later seats add to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proscenium.functions.columns import ADMISSION_COLUMNS
from proscenium.schema import AMOUNT, SCHEMAS
from proscenium.session import checkpointed
from proscenium.sources.store import TableStore, Transaction
from proscenium.streaming.arrivals import run_batches


def run_stream_box_office(spark: SparkSession, admissions_path: str, store: TableStore, checkpoint: str,
                          files_per_trigger: int | None = None) -> None:
    """Process every admissions file now available, then stop."""
    run_batches(spark, SCHEMAS["admissions"], admissions_path, checkpoint,
                lambda batch, token: add_seats(store, batch, token), files_per_trigger, once=ADMISSION_COLUMNS)


def add_seats(store: TableStore, seats: DataFrame, token: str) -> None:
    """Add one batch's seats, all of them new, to the month totals and post what they changed."""
    if any(r["token"] == token for r in store.commits("box_office_current")):
        return
    # Saved once: reading a batch again would go through the streaming state again.
    added = checkpointed(seats.groupBy("hall_id", F.trunc("perf_date", "month").alias("month")).agg(F.sum("price").cast(AMOUNT).alias("revenue")))
    totals = added
    if store.exists("box_office_current"):
        totals = store.read("box_office_current").unionByName(added).groupBy("hall_id", "month").agg(F.sum("revenue").cast(AMOUNT).alias("revenue"))
    postings = added.select(
        "hall_id", "month", F.add_months("month", 1).alias("posting_date"), F.col("revenue").alias("amount"),
        F.lit(int(token.rpartition(":")[2])).cast("long").alias("batch_id"),
    ).filter(F.col("amount") != 0)
    tx = Transaction(store)
    tx.write("box_office_ledger", postings, "append", token=token)
    tx.write("box_office_current", totals, "overwrite", token=token)
    tx.commit()


def box_office_ledger(store: TableStore) -> DataFrame:
    """Box-office postings as the stream posted them, corrections included."""
    return store.read("box_office_ledger")


def streamed_box_office(store: TableStore) -> DataFrame:
    """The latest published revenue per hall and month, with its posting date."""
    latest = store.read("box_office_current")
    return latest.select("hall_id", "month", F.add_months("month", 1).alias("posting_date"), "revenue")
