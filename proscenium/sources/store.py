"""A folder of stored tables with all-or-nothing writes.

Each write lands in its own ``snapshot=<id>`` folder (dated facts further
partitioned by ``year``) and only becomes visible once a row for it is
appended to the ``_commits`` log. A reader sees the snapshots committed since
the table's last overwrite, so a write that fails half way leaves the table
as it was, and several tables can be replaced together by committing their
snapshots in one log file. A write may carry a token (a batch id): a second
write with the same token is skipped, which makes replays idempotent.

The commit log holds one small row per write and is the only thing read on
the driver.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proscenium.schema import DATED_FACTS, SCHEMAS

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("snapshot", T.LongType()),
        T.StructField("mode", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("token", T.StringType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("year_col", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


@dataclass
class Pending:
    """A written but not yet committed snapshot."""

    table_name: str
    snapshot: int
    mode: str
    rows: int
    token: str | None
    schema_json: str
    year_col: str | None

    def __getitem__(self, key: str):
        return getattr(self, key)


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._last_snapshot = 0
        self._written: set[int] = set()
        self._log: list | None = None
        self._lock = threading.Lock()

    # commit log -----------------------------------------------------------
    def _commit_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self, name: str | None = None) -> list:
        """Committed writes, oldest first. The log is read once per store
        object and then kept current by this object's own commits, which is
        exact for the single writer the store assumes."""
        with self._lock:
            if self._log is None:
                self._load_log()
            return [r for r in self._log if name is None or r["table_name"] == name]

    def _load_log(self) -> None:
        if self._log is None:
            # Appending nothing creates the log folder when it is missing, so
            # that reading it never fails.
            self.spark.createDataFrame([], COMMIT_SCHEMA).write.mode("append").parquet(self._commit_path())
            rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(self._commit_path()).collect()
            self._log = sorted((r.asDict() for r in rows), key=lambda r: r["snapshot"])

    def refresh(self) -> None:
        """Forget the cached log, to see commits made by another writer."""
        self._log = None

    def _live(self, name: str) -> list:
        live: list = []
        for row in self.commits(name):
            if row["mode"] == "overwrite":
                live = [row]
            else:
                live.append(row)
        return live

    def exists(self, name: str) -> bool:
        return bool(self._live(name))

    def _next_snapshot(self) -> int:
        with self._lock:
            sid = max(time.time_ns(), self._last_snapshot + 1)
            self._last_snapshot = sid
            return sid

    # reads ----------------------------------------------------------------
    def _read_rows(self, name: str, rows: list, years: tuple[int, int] | None = None) -> DataFrame:
        """Read the snapshots described by commit (or pending) rows.

        ``years`` limits a year-partitioned table to an inclusive range of
        years, which prunes whole partition folders from the scan.
        """
        last = rows[-1]
        schema = T.StructType.fromJson(json.loads(last["schema_json"]))
        paths = [self._snapshot_path(name, r["snapshot"]) for r in rows if r["rows"] > 0]
        if not paths:
            return self.spark.createDataFrame([], schema)
        year_col = last["year_col"]
        read_schema = schema if year_col is None else T.StructType(schema.fields + [T.StructField("year", T.IntegerType())])
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", f"{self.root}/{name}")
            .parquet(*paths)
        )
        if years is not None and year_col is not None:
            df = df.filter(F.col("year").between(years[0], years[1]))
        return df.select(*[F.col(f.name) for f in schema.fields])

    def read(self, name: str, years: tuple[int, int] | None = None) -> DataFrame:
        live = self._live(name)
        if not live:
            if name in SCHEMAS:
                return self.spark.createDataFrame([], SCHEMAS[name])
            raise KeyError(f"table {name!r} has not been written")
        return self._read_rows(name, live, years)

    def read_batch(self, name: str, token: str) -> DataFrame:
        """The rows that the write carrying ``token`` added to ``name``."""
        rows = [r for r in self.commits(name) if r["token"] == token]
        if not rows:
            raise KeyError(f"no write of {name!r} carries {token!r}")
        return self._read_rows(name, rows)

    def count(self, name: str) -> int:
        return int(sum(r["rows"] for r in self._live(name)))

    # writes ---------------------------------------------------------------
    def _snapshot_path(self, name: str, snapshot: int) -> str:
        return f"{self.root}/{name}/snapshot={snapshot}"

    def stage(self, name: str, df: DataFrame, mode: str = "append", token: str | None = None,
              year_col: str | None = None) -> Pending | None:
        """Write ``df`` as an invisible snapshot; ``None`` when ``token`` was already committed.

        The theatre tables keep their declared schema, and dated facts are
        partitioned by year; other tables are partitioned by the year of
        ``year_col`` when it is given.
        Files are compressed with Zstandard, because a batch stores each of its
        rows several times: as decided, as accepted and with its price.
        """
        if mode not in ("append", "overwrite"):
            raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")
        if token is not None and any(r["token"] == token for r in self.commits(name)):
            return None
        schema = SCHEMAS.get(name, df.schema)
        data = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        year_col = DATED_FACTS.get(name) if name in SCHEMAS else year_col
        sid = self._next_snapshot()
        path = self._snapshot_path(name, sid)
        writer_df = data.withColumn("year", F.year(year_col)) if year_col else data
        counted = Observation(f"rows_{sid}")
        writer = writer_df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option("compression", "zstd")
        if year_col:
            writer = writer.partitionBy("year")
        self._written.add(sid)
        writer.parquet(path)
        rows = int(counted.get["rows"])
        return Pending(name, sid, mode, rows, token, schema.json(), year_col)

    def commit(self, pending: list[Pending | None]) -> None:
        """Make staged snapshots visible together, in one log file."""
        rows = [
            (p.table_name, p.snapshot, p.mode, p.rows, p.token, p.schema_json, p.year_col, dt.datetime.now(dt.timezone.utc))
            for p in pending
            if p is not None
        ]
        if rows:
            self.commits()
            with self._lock:
                self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self._commit_path())
                self._log.extend(dict(zip(COMMIT_SCHEMA.names, r)) for r in rows)
                self._log.sort(key=lambda r: r["snapshot"])

    def write(self, name: str, df: DataFrame, mode: str = "append", token: str | None = None,
              year_col: str | None = None) -> int:
        """Stage and commit one table; returns the rows written (0 for a replay)."""
        pending = self.stage(name, df, mode, token, year_col)
        self.commit([pending])
        return 0 if pending is None else pending.rows

    def empty_replaced(self, name: str) -> list[str]:
        """Empty the snapshots of ``name`` that an overwrite replaced, so that no older copy of its rows stays.

        Only snapshots that this object wrote are touched; the folders of
        others are returned.
        """
        live = {r["snapshot"] for r in self._live(name)}
        others = []
        for row in self.commits(name):
            path = self._snapshot_path(name, row["snapshot"])
            if row["snapshot"] in live or row["rows"] == 0:
                continue
            if row["snapshot"] in self._written:
                nothing = self.spark.createDataFrame([], T.StructType.fromJson(json.loads(row["schema_json"])))
                nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
            else:
                others.append(path)
        return others


class Transaction:
    """Writes staged into a store and made visible together by :meth:`commit`.

    Until then readers of the store see the tables as they were, so a job
    that fails half way changes nothing.
    """

    def __init__(self, store: TableStore):
        self.store = store
        self.spark = store.spark
        self.pending: list[Pending] = []
        self._lock = threading.Lock()

    def write(self, name: str, df: DataFrame, mode: str = "append", token: str | None = None,
              year_col: str | None = None) -> int:
        p = self.store.stage(name, df, mode, token, year_col)
        if p is None:
            return 0
        with self._lock:
            self.pending.append(p)
        return p.rows

    def read_batch(self, name: str, token: str) -> DataFrame:
        rows = [p for p in self.pending if p.table_name == name and p.token == token]
        if rows:
            return self.store._read_rows(name, rows)
        return self.store.read_batch(name, token)

    def rows_written(self, name: str) -> int:
        return sum(p.rows for p in self.pending if p.table_name == name)

    def commit(self) -> None:
        self.store.commit(sorted(self.pending, key=lambda p: p.snapshot))
        self.pending = []
