"""Micro-batches of files, with the rows that have not arrived before."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def run_batches(spark: SparkSession, schema: StructType, path: str, checkpoint: str, publish: Callable[[DataFrame, str], None],
                files_per_trigger: int | None = None, once: list[str] | None = None) -> None:
    """Hand every file now available to ``publish`` with a token of its batch, then stop.

    With ``once``, a batch has these columns only, and each distinct row of them
    just the first time that it arrives, nulls counting as equal. Which rows
    have arrived is streaming state: a batch reads the state of its own keys, never
    earlier rows. There is no watermark, so a row or its copy may come at any time,
    and the state holds one entry for each distinct row.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    rows = reader.parquet(path)
    if once:
        rows = rows.select(*once).dropDuplicates()
    query = (
        rows.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: publish(batch, f"{checkpoint}:{batch_id}"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
