"""Typed loads, stored tables and all-or-nothing writes."""

import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from conftest import data_dir
from proscenium.sources.store import TableStore, Transaction
from proscenium.sources.tables import load_tables, read_table


def test_stored_files_are_compressed_with_zstandard(spark, tmp_path):
    TableStore(spark, str(tmp_path)).write("calendar", spark.sql("select date'2020-01-01' as day"))
    codecs = {pq.read_metadata(f).row_group(0).column(0).compression for f in tmp_path.glob("calendar/*/*.parquet")}
    assert codecs == {"ZSTD"}


def test_day_first_text_dates(spark, tmp_path):
    # Made-up rows: a leap day that exists and one that does not.
    (tmp_path / "calendar.csv").write_text("day\n29-02-2012\n31-02-2012\n01-03-2012\n")
    days = [r["day"] for r in read_table(spark, str(tmp_path), "calendar", "csv").collect()]
    assert str(days[0]) == "2012-02-29" and days[1] is None and str(days[2]) == "2012-03-01"


def test_csv_tables_load_like_parquet(spark, tmp_path):
    raw = load_tables(spark, data_dir("odd"))
    for name in ("performances", "donations", "halls"):
        df = raw[name]
        for c, t in df.dtypes:
            if t == "date":
                df = df.withColumn(c, F.date_format(c, "dd-MM-yyyy"))
        df.coalesce(1).write.option("header", "true").csv(str(tmp_path / f"{name}.csv"))
        assert_same_rows(spark_rows(read_table(spark, str(tmp_path), name, "csv")), spark_rows(raw[name]), name)


def test_failed_write_leaves_table_as_it_was(spark):
    store = TableStore(spark, tempfile.mkdtemp())
    halls = read_table(spark, data_dir("odd"), "halls")
    store.write("halls", halls, "overwrite")
    broken = halls.withColumn("hall_name", F.raise_error(F.lit("disk full")))
    tx = Transaction(store)
    tx.write("calendar", read_table(spark, data_dir("odd"), "calendar"), "overwrite")
    with pytest.raises(Exception):
        tx.write("halls", broken, "overwrite")
    assert store.count("halls") == halls.count()
    assert not store.exists("calendar")


def test_replayed_token_writes_nothing(spark):
    store = TableStore(spark, tempfile.mkdtemp())
    halls = read_table(spark, data_dir("odd"), "halls")
    assert store.write("halls", halls, "append", token="b1") == halls.count()
    assert store.write("halls", halls, "append", token="b1") == 0
    assert store.read("halls").count() == halls.count()
