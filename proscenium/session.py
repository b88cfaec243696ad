"""Session construction and the shared working folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULTS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (deduplication keys, running sums) lives in RocksDB on
    # local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app: str = "proscenium", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and UTC time.

    ``spark.sql.shuffle.partitions`` and ``spark.sql.files.maxPartitionBytes``
    are left to the caller, since they depend on the cluster and data size.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set and the session runs in local mode, a fresh folder is made
    and registered as the checkpoint folder; on a cluster the setting is
    required, since a machine-local folder would not be visible to executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="proscenium-")
        sc.setCheckpointDir(path)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/proscenium/{job}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """``df`` computed once and saved to the shared checkpoint folder.

    Used where a plan would otherwise compute the same expensive frame
    several times (a frame joined back to its own aggregate, say). The saved
    copy cuts the lineage, so a lost executor does not recompute it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, job: str):
    """``df`` computed once, written as Parquet to a new shared folder, and read back.

    Used where several later steps read the same frame: compressed, with
    statistics for join planning, and safe when an executor is lost.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
