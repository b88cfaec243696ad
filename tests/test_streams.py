"""Each stream equals its batch twin, also across micro-batches and after a
restart from its checkpoint."""

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from conftest import data_dir
from proscenium.operators.ledger import box_office_postings
from proscenium.schema import AMOUNT
from proscenium.sources.store import TableStore
from proscenium.sources.tables import Tables
from proscenium.streaming import booking_guard, box_office, budgets


def write_in_order(df, order: str, parts: int, folder: str, first: int = 0, last: int | None = None) -> None:
    """Write ``df`` as ``parts`` files, one write per slice of ``order``, so
    that the stream source sees them in that order."""
    ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(first + 1, (last or parts) + 1):
        ranked.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(folder)


def test_replayed_guard_batch_writes_nothing(spark):
    t = Tables(spark, data_dir("odd"))
    root = tempfile.mkdtemp()
    store = TableStore(spark, f"{root}/tables")
    booking_guard.guard_batch(store, t.performances, t.shows, t.halls, "batch-0")
    booking_guard.guard_batch(store, t.performances, t.shows, t.halls, "batch-0")
    assert store.read("guard_decisions").count() == t.performances.count()


def test_stream_budgets_equal_batch(spark):
    t = Tables(spark, data_dir("sf0.01"))
    perf_dir, don_dir, root = tempfile.mkdtemp(), tempfile.mkdtemp(), tempfile.mkdtemp()
    store, ckpt = TableStore(spark, f"{root}/tables"), f"{root}/checkpoint"
    write_in_order(t.performances, "arrival_seq", 3, perf_dir, 0, 2)
    write_in_order(t.donations, "donor_id", 2, don_dir, 0, 1)
    budgets.run_stream_budgets(spark, perf_dir, don_dir, t.companies, store, ckpt, files_per_trigger=1)
    write_in_order(t.performances, "arrival_seq", 3, perf_dir, 2, 3)
    write_in_order(t.donations, "donor_id", 2, don_dir, 1, 2)
    budgets.run_stream_budgets(spark, perf_dir, don_dir, t.companies, store, ckpt, files_per_trigger=1)
    got = spark_rows(budgets.current_budgets(store, t.companies))

    from proscenium.operators.ledger import build_ledger

    ledger = build_ledger(t.performances, t.donations, None, t.companies).filter(F.col("posting_date") <= "2022-01-01")
    moved = ledger.groupBy(F.col("theatre_id").alias("company_id")).agg(F.sum("amount").alias("m"))
    want_df = t.companies.join(moved, "company_id", "left").select(
        "company_id", (F.col("budget") + F.coalesce(F.col("m"), F.lit(0))).cast(AMOUNT).alias("budget"))
    assert_same_rows(got, spark_rows(want_df), "stream budgets")


def test_stream_box_office_equals_batch_with_restart(spark):
    t = Tables(spark, data_dir("sf0.01"))
    src, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    store, ckpt = TableStore(spark, f"{root}/tables"), f"{root}/checkpoint"
    write_in_order(t.admissions, "recorded_at", 4, src, 0, 3)
    box_office.run_stream_box_office(spark, src, store, ckpt, files_per_trigger=1)
    write_in_order(t.admissions, "recorded_at", 4, src, 3, 4)
    box_office.run_stream_box_office(spark, src, store, ckpt, files_per_trigger=1)
    got = spark_rows(box_office.streamed_box_office(store))
    want = spark_rows(box_office_postings(t.admissions))
    assert_same_rows(got, want, "stream box office")
    posted = box_office.box_office_ledger(store).groupBy("hall_id", "month", "posting_date").agg(
        F.sum("amount").cast(AMOUNT).alias("revenue"))
    assert_same_rows(spark_rows(posted.select("hall_id", "month", "posting_date", "revenue")), want, "box office ledger")
    assert box_office.box_office_ledger(store).select("batch_id").distinct().count() > 1


def test_pledges_late_seats_and_late_replays_count_once(spark):
    """Made-up rows: two pledges of one company and day, a seat and a replay that arrive months late."""
    root = tempfile.mkdtemp()
    store = TableStore(spark, f"{root}/tables")
    companies = spark.sql("select 1L company_id, 'A' company_name, 10 capacity, cast(0 as decimal(18,2)) budget, cast(null as date) budget_date")
    for donor in (1, 2):
        spark.sql(f"select {donor}L donor_id, 1L company_id, cast(100 as decimal(15,2)) amount, 1 duration, date'2015-01-01' start_date").write.mode("append").parquet(f"{root}/don")
    none = Tables(spark, data_dir("sf0.01")).performances.limit(0)
    none.write.parquet(f"{root}/perf")
    budgets.run_stream_budgets(spark, f"{root}/perf", f"{root}/don", companies, store, f"{root}/c1", files_per_trigger=1)
    assert [float(r.budget) for r in budgets.current_budgets(store, companies).collect()] == [200.0]
    for at, ticket in (("2015-01-05", 1), ("2015-06-01", 2), ("2015-02-01", 3), ("2016-03-01", 1)):
        seat = spark.sql(f"""select date'2015-01-05' perf_date, {ticket}L ticket_id, cast(10 as decimal(15,2)) price, 1L show_id, 1L company_id,
                             1L hall_id, 10 capacity, timestamp'{at} 10:00:00' recorded_at""")
        seat.write.mode("append").parquet(f"{root}/adm")
        box_office.run_stream_box_office(spark, f"{root}/adm", store, f"{root}/c2")
    assert [float(r.revenue) for r in box_office.streamed_box_office(store).collect()] == [30.0]
