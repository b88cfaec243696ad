"""Hot keys: one slot or one group of copies holding most of the rows.

The rows are made up for the test: 3,000 bookings of one hall on one day
beside 300 ordinary ones, and one seat recorded 5,000 times.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from proscenium.functions.columns import distinct_admissions
from proscenium.operators import ledger, rules
from proscenium.schema import SCHEMAS

HOT_DAY = dt.date(2020, 6, 1)


def bookings(spark):
    hot = [(HOT_DAY, 1 + i % 50, 1, 7, 100, None, None, None, None, i) for i in range(3000)]
    cold = [(HOT_DAY + dt.timedelta(days=1 + i), 1 + i % 50, 1, 1 + i % 20, 100, None, None, None, None, 5000 + i)
            for i in range(300)]
    return spark.createDataFrame(hot + cold, SCHEMAS["performances"])


def test_hot_slot_keeps_the_earliest_booking(spark):
    perf = bookings(spark)
    rejected = rules.hall_double_bookings(perf)
    assert rejected.count() == 2999
    assert rejected.agg(F.min("arrival_seq")).first()[0] == 1
    plan = rejected._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_replayed_seat_counts_once(spark):
    stamp = dt.datetime(2020, 5, 1)
    seat = (HOT_DAY, 42, Decimal("25.00"), 1, 1, 7, 100)
    rows = [seat + (stamp + dt.timedelta(seconds=i),) for i in range(5000)]
    rows += [(HOT_DAY, 100 + i, Decimal("20.00"), 1, 1, 7, 100, stamp) for i in range(50)]
    adm = spark.createDataFrame(rows, SCHEMAS["admissions"])
    assert distinct_admissions(adm).count() == 51
    box = ledger.box_office_postings(adm).first()
    assert box["revenue"] == Decimal("1025.00")
