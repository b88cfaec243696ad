"""Corrections of stored rows whose right value is certain: spellings, spaces, and seats filed under the wrong night.

Corrections are found on distinct values and distinct nights, which are few
beside the rows, and then joined to the tables.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proscenium.schema import PERF, string_columns

# Columns in which values that differ only by case mean the same.
CASELESS = ["show_name", "city", "tariff", "status"]

CHANGE_COLUMNS = ["table_name", "column_name", "old_value", "new_value", "rows"]


@F.pandas_udf(T.StringType())
def _tidy(values: pd.Series) -> pd.Series:
    """Composed Unicode with single spaces and none at the ends, which Spark has no function for."""
    return values.map(lambda v: " ".join(unicodedata.normalize("NFC", v).split()), na_action="ignore")


def text_corrections(tables: dict[str, DataFrame]) -> DataFrame:
    """One row (table_name, column_name, old_value, new_value, rows) for each text value to be replaced.

    Values are tidied first. In the ``CASELESS`` columns, values equal in lower
    case then take the spelling of most rows over all tables with that column,
    on a tie the one first in code points. Nulls stay. Each table is read once,
    and Python sees each distinct value once.
    """
    def values(name: str) -> DataFrame:
        cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value")) for c in string_columns(name)]
        return tables[name].select(F.lit(name).alias("table_name"), F.explode(F.array(*cells)).alias("cell")).select("table_name", "cell.*")

    found = (
        reduce(DataFrame.unionByName, [values(name) for name in tables if string_columns(name)])
        .where("old_value is not null")
        .groupBy("table_name", "column_name", "old_value").agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("tidy", _tidy("old_value"))
        .withColumn("meaning", F.when(F.col("column_name").isin(CASELESS), F.lower("tidy")).otherwise(F.col("tidy")))
    )
    spelling = Window.partitionBy("column_name", "meaning", "tidy")
    commonest = F.min(F.struct(-F.col("uses"), F.col("tidy").alias("value"))).over(Window.partitionBy("column_name", "meaning"))
    return (
        found.withColumn("uses", F.sum("rows").over(spelling))
        .withColumn("new_value", commonest["value"])
        .where("old_value <> new_value")
        .select(*CHANGE_COLUMNS)
    )


def correct_texts(df: DataFrame, name: str, changes: DataFrame) -> DataFrame:
    """``df``, the table ``name``, with the values that ``changes`` replaces; no row is added or dropped."""
    for column in string_columns(name):
        new = changes.where((F.col("table_name") == name) & (F.col("column_name") == column)).select(
            F.col("old_value").alias(column), F.col("new_value").alias("_new"))
        df = df.join(new, column, "left").withColumn(column, F.coalesce("_new", column)).drop("_new")
    return df


def seat_corrections(admissions: DataFrame, performances: DataFrame) -> DataFrame:
    """The (night, capacity) groups of seats to be refiled, with ``new_date``, ``new_capacity`` and their ``rows``.

    A seat without a performance on its day moves to the one a day earlier or
    later in the same hall; with one on both days it stays. A seat whose
    performances all name one capacity takes it. Nulls stay.
    """
    one_capacity = (F.count("capacity") == F.count(F.lit(1))) & (F.min("capacity") == F.max("capacity"))
    nights = (
        performances.groupBy(*PERF).agg(F.when(one_capacity, F.min("capacity")).alias("capacity"))
        .withColumn("shift", F.explode(F.array(*[F.lit(days) for days in (-1, 0, 1)])))
        .withColumn("night", F.struct("perf_date", "capacity"))
        .withColumn("perf_date", F.expr("date_add(perf_date, shift)"))
    )
    at = lambda days: F.max(F.when(F.col("shift") == days, F.col("night")))
    near = nights.groupBy(*PERF).agg(at(0).alias("same"), at(-1).alias("later"), at(1).alias("earlier"))
    only_one = F.col("later").isNull() != F.col("earlier").isNull()
    night = F.when(F.col("same").isNotNull(), F.col("same")).when(only_one, F.coalesce("later", "earlier"))
    return (
        admissions.groupBy(*PERF, "capacity").agg(F.count(F.lit(1)).alias("rows"))
        .join(near.select(*PERF, night.alias("night")), PERF)
        .where("night is not null")
        .withColumn("new_date", F.col("night.perf_date"))
        .withColumn("new_capacity", F.when(F.col("capacity").isNotNull(), F.coalesce("night.capacity", "capacity")))
        .where("new_date <> perf_date or new_capacity <> capacity")
        .select(*PERF, "capacity", "new_date", "new_capacity", "rows")
    )


def seat_changes(corrections: DataFrame) -> DataFrame:
    """The changes of :func:`seat_corrections` by column and value, as :func:`text_corrections` lists them."""
    change = lambda column, new: F.struct(
        F.lit(column).alias("column_name"), F.col(column).cast("string").alias("old_value"), F.col(new).cast("string").alias("new_value"))
    return (
        corrections.select("rows", F.explode(F.array(change("perf_date", "new_date"), change("capacity", "new_capacity"))).alias("c"))
        .where("c.old_value <> c.new_value")
        .groupBy("c.column_name", "c.old_value", "c.new_value").agg(F.sum("rows").alias("rows"))
        .withColumn("table_name", F.lit("admissions"))
        .select(*CHANGE_COLUMNS)
    )


def correct_seats(admissions: DataFrame, corrections: DataFrame) -> DataFrame:
    """Admissions with the nights and capacities of :func:`seat_corrections`; no row is added or dropped."""
    seats, new = admissions.alias("seats"), corrections.drop("rows").alias("new")
    same = [F.col(f"seats.{c}").eqNullSafe(F.col(f"new.{c}")) for c in [*PERF, "capacity"]]
    moved = seats.join(new, same, "left")
    taken = {"perf_date": F.coalesce("new_date", "seats.perf_date"), "capacity": F.coalesce("new_capacity", "seats.capacity")}
    return moved.select(*[taken.get(c, F.col(f"seats.{c}")).alias(c) for c in admissions.columns])
