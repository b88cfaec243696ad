"""Accept or quarantine performance bookings as they arrive.

Bookings arrive in ``arrival_seq`` order. Each micro-batch is decided with
the sequential booking rules, seeded with every booking accepted by earlier
micro-batches, so the result does not depend on where batch boundaries fall.
The decisions, the accepted bookings and the quarantine of one micro-batch
are committed together under a token made of the checkpoint and batch id; a
batch replayed after a restart finds its token and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proscenium.operators.booking import BOOKING, booking_acceptance_sequential
from proscenium.schema import SCHEMAS
from proscenium.sources.store import TableStore, Transaction


def guard_batch(store: TableStore, batch: DataFrame, shows: DataFrame, halls: DataFrame, token: str) -> None:
    """Decide one micro-batch and commit its three outputs together."""
    if any(r["token"] == token for r in store.commits("guard_decisions")):
        return
    rows = batch.persist()
    prior = None
    if store.exists("guard_accepted"):
        # Bookings only clash on the same date, so earlier acceptances are
        # read for the batch's years and dates alone.
        span = rows.agg(F.min("perf_date").alias("lo"), F.max("perf_date").alias("hi")).first()
        if span["lo"] is not None:
            prior = store.read("guard_accepted", years=(span["lo"].year, span["hi"].year)).join(
                rows.select("perf_date").distinct(), "perf_date", "left_semi"
            )
    decisions = booking_acceptance_sequential(rows, shows, halls, prior_accepted=prior)
    tx = Transaction(store)
    tx.write("guard_decisions", decisions, "append", token=token)
    decided = tx.read_batch("guard_decisions", token)
    tagged = rows.join(decided, "arrival_seq")
    tx.write("guard_accepted", tagged.filter("accepted").select(*BOOKING), "append", token=token, year_col="perf_date")
    tx.write("guard_quarantine", tagged.filter(~F.col("accepted")).drop("accepted"), "append", token=token)
    tx.commit()
    rows.unpersist()


def run_stream_booking_guard(spark: SparkSession, performances_path: str, shows: DataFrame, halls: DataFrame,
                             store: TableStore, checkpoint: str, files_per_trigger: int | None = None) -> None:
    """Process every bookings file now available, then stop."""
    reader = spark.readStream.schema(SCHEMAS["performances"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(performances_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        guard_batch(store, batch, shows, halls, f"{checkpoint}:{batch_id}")

    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def guard_decisions(store: TableStore) -> DataFrame:
    return store.read("guard_decisions").select("arrival_seq", "accepted", "rule")
