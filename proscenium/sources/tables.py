"""Typed reads of the eleven theatre tables.

Every read applies the declared schema; nothing is inferred. Delimited text
carries dates as ``DD-MM-YYYY``: a valid date such as ``29-02-2012`` parses
and an impossible one such as ``31-02-2012`` becomes null instead of failing
the load, so that the constraint jobs can report it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proscenium.schema import SCHEMAS, TABLES

DAY_FIRST = "dd-MM-yyyy"


def table_path(path: str, name: str, fmt: str = "parquet") -> str:
    ext = "csv" if fmt == "csv" else fmt
    return f"{path.rstrip('/')}/{name}.{ext}"


def _text_schema(name: str) -> T.StructType:
    """The declared schema with dates read as text, to be parsed day first."""
    return T.StructType(
        [
            T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.DateType) else f.dataType, True)
            for f in SCHEMAS[name].fields
        ]
    )


def parse_day_first(df: DataFrame, name: str) -> DataFrame:
    """Turn the table's text date columns into dates; unparsable ones become null."""
    exprs = []
    for f in SCHEMAS[name].fields:
        if isinstance(f.dataType, T.DateType):
            exprs.append(F.try_to_date(F.col(f.name), DAY_FIRST).alias(f.name))
        else:
            exprs.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*exprs)


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet", sep: str = ",") -> DataFrame:
    """One table under ``path`` (``{path}/{name}.parquet`` or ``.csv``)."""
    if fmt == "parquet":
        df = spark.read.schema(SCHEMAS[name]).parquet(table_path(path, name, fmt))
        return df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])
    if fmt == "csv":
        raw = (
            spark.read.schema(_text_schema(name))
            .option("header", "true")
            .option("sep", sep)
            .option("mode", "PERMISSIVE")
            .csv(table_path(path, name, fmt))
        )
        return parse_day_first(raw, name)
    raise ValueError(f"unsupported format {fmt!r}")


def load_tables(spark: SparkSession, path: str, fmt: str = "parquet", names: tuple[str, ...] = TABLES) -> dict[str, DataFrame]:
    """All (or the named) tables under ``path``, typed, without dropping any row."""
    return {name: read_table(spark, path, name, fmt) for name in names}


class Tables:
    """Lazy, cached-by-name access to the tables under one folder."""

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet"):
        self.spark = spark
        self.path = path
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.path, name, self.fmt)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)
