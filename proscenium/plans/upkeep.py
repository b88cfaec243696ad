"""Upkeep of the stored tables: certain faults repaired, personal data of past customers removed."""

from __future__ import annotations

import uuid
import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proscenium.operators.cleaning import correct_seats, correct_texts, seat_changes, seat_corrections, text_corrections
from proscenium.operators.retention import inactive_customers, reassigned_tickets, remaining_customers
from proscenium.plans.parallel import run_together
from proscenium.session import checkpointed
from proscenium.sources.store import TableStore, Transaction

SHARED_CUSTOMER = T.StructType([T.StructField("customer_id", T.LongType())])


def repair_theatre_tables(delivered: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Write repaired copies of the ``delivered`` tables and the list of changes (``repairs``), and return that list.

    The delivered tables are only read, so ``store`` must be another one than
    theirs. Repairing the repaired tables changes nothing. ``delivered`` needs
    admissions and performances; every table given is written, all at once.
    """
    tx, token = Transaction(store), f"repair:{uuid.uuid4().hex}"
    seats = checkpointed(seat_corrections(delivered["admissions"], delivered["performances"]))
    tx.write("repairs", text_corrections(delivered).unionByName(seat_changes(seats)), "overwrite", token=token)
    changes = tx.read_batch("repairs", token)

    def repaired(name: str) -> DataFrame:
        return correct_seats(delivered[name], seats) if name == "admissions" else correct_texts(delivered[name], name, changes)

    run_together(*[(lambda n=name: tx.write(n, repaired(n), "overwrite")) for name in delivered])
    tx.commit()
    return store.read("repairs")


def _shared_customer(store: TableStore) -> int:
    """The id that stands for all forgotten customers: the stored one, else one above every id in use."""
    if store.exists("shared_customer"):
        return store.read("shared_customer").first()["customer_id"]
    used = store.read("customers").select("customer_id").unionByName(store.read("tickets").select("customer_id"))
    return used.agg(F.greatest(F.coalesce(F.max("customer_id"), F.lit(0)), F.lit(0)) + 1).first()[0]


def forget_inactive_customers(store: TableStore, cutoff="2019-01-01") -> DataFrame:
    """Remove customers last seen before ``cutoff`` from the stored tables and return who went: (customer_id, last_seen, tickets).

    Their tickets pass to one shared id, so seats, prices and revenue stay as
    they were. That id is never forgotten, and a second run finds nobody.
    Earlier versions of both tables are emptied where ``store`` wrote them
    itself; a warning names those of other runs, for you to remove.
    """
    shared_id = _shared_customer(store)
    customers, tickets = store.read("customers"), store.read("tickets")
    forgotten = checkpointed(
        inactive_customers(customers.where(F.col("customer_id") != shared_id), tickets, store.read("payments"), store.read("admissions"), cutoff))
    if not forgotten.isEmpty():
        tx, token = Transaction(store), f"forget:{uuid.uuid4().hex}"
        tx.write("tickets", reassigned_tickets(tickets, forgotten, shared_id), "overwrite", token=token)
        tx.write("customers", remaining_customers(customers, tx.read_batch("tickets", token), forgotten, shared_id), "overwrite")
        tx.write("shared_customer", store.spark.createDataFrame([(shared_id,)], SHARED_CUSTOMER), "overwrite")
        tx.commit()
    left = [folder for name in ("customers", "tickets") for folder in store.empty_replaced(name)]
    if left:
        warnings.warn(f"earlier runs left personal data in {', '.join(left)}; remove these folders")
    return forgotten
