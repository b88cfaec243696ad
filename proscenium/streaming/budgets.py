"""Budgets kept current as performances and donations arrive.

Each source is a stream of its own. A micro-batch is turned into ledger postings
with the same functions as the batch ledger and added to one total per theatre.
Bookings sent twice, equal in every column but ``arrival_seq``, post once: streaming
state remembers which have arrived. Donations keep their repeats, as in the batch
ledger. Totals become visible under a token of checkpoint and batch, so a batch that
runs again after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proscenium.operators.ledger import donation_postings, performance_postings
from proscenium.schema import AMOUNT, SCHEMAS
from proscenium.sources.store import TableStore, Transaction
from proscenium.streaming.arrivals import run_batches


def run_stream_budgets(spark: SparkSession, performances_path: str, donations_path: str, companies: DataFrame,
                       store: TableStore, checkpoint: str, as_of="2022-01-01", files_per_trigger: int | None = None) -> None:
    """Process every file now available under both paths, then stop."""

    def performances(batch: DataFrame, token: str) -> None:
        postings = performance_postings(batch.withColumn("arrival_seq", F.lit(0).cast("long"))).select("theatre_id", "posting_date", "amount")
        add_postings(store, postings, token, as_of)

    def donations(batch: DataFrame, token: str) -> None:
        postings = donation_postings(batch, companies).select(F.col("company_id").alias("theatre_id"), "posting_date", "amount")
        add_postings(store, postings, token, as_of)

    booking = [c for c in SCHEMAS["performances"].names if c != "arrival_seq"]
    run_batches(spark, SCHEMAS["performances"], performances_path, f"{checkpoint}/performances", performances, files_per_trigger, once=booking)
    run_batches(spark, SCHEMAS["donations"], donations_path, f"{checkpoint}/donations", donations, files_per_trigger)


def add_postings(store: TableStore, postings: DataFrame, token: str, as_of) -> None:
    """Add one batch's postings up to ``as_of`` to ``budget_current``, a row for each theatre."""
    if any(r["token"] == token for r in store.commits("budget_current")):
        return
    posted = postings.filter(F.col("posting_date") <= F.lit(as_of).cast("date")).select("theatre_id", F.col("amount").alias("posted"))
    if store.exists("budget_current"):
        posted = store.read("budget_current").unionByName(posted)
    tx = Transaction(store)
    tx.write("budget_current", posted.groupBy("theatre_id").agg(F.sum("posted").cast(AMOUNT).alias("posted")), "overwrite", token=token)
    tx.commit()


def current_budgets(store: TableStore, companies: DataFrame) -> DataFrame:
    """Opening budget plus the latest streamed total of each company."""
    opening = companies.select("company_id", "budget")
    if not store.exists("budget_current"):
        return opening.select("company_id", F.col("budget").cast(AMOUNT).alias("budget"))
    latest = store.read("budget_current").withColumnRenamed("theatre_id", "company_id")
    return opening.join(latest, "company_id", "left").select(
        "company_id", (F.col("budget") + F.coalesce(F.col("posted"), F.lit(0))).cast(AMOUNT).alias("budget")
    )
