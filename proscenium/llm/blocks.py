"""Blocks of texts: rows of a few megabytes that workers process as a whole.

Jobs that look up each distinct word or n-gram of a block in a corpus-wide table need
the same block twice, to ask and to place the answers. Blocks are therefore saved,
each with a number of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, functions as F

from proscenium.llm.storage import stored


def _packed(block_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.concat_arrays([batch.column("text").cast(pa.large_string()).fill_null("")])
            ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
            begin = np.flatnonzero(np.diff(ends // block_bytes, prepend=-1)).tolist()
            for a, b in zip(begin, [*begin[1:], len(texts)]):
                one = lambda column: pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), column)
                before = ends[a - 1] if a else 0
                columns = {name: one(batch.column(name)[a:b]) for name in batch.schema.names if name != "text"}
                columns["ends"] = one(pa.array(ends[a:b] - before, pa.int64()))
                columns["texts"] = pa.array([zstandard.compress("".join(texts[a:b].to_pylist()).encode(), 3)], pa.binary())
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def packed_texts(rows: DataFrame, block_bytes: int) -> DataFrame:
    """``rows`` in blocks of about ``block_bytes`` of ``text``; a longer text is a block of its own.

    The other columns become arrays with one entry for each text, and ``ends`` and
    ``texts`` hold the texts for ``unpacked_texts``. Null counts as empty.
    """
    arrays = ", ".join(f"`{name}` array<{kind}>" for name, kind in rows.dtypes if name != "text")
    return rows.mapInArrow(_packed(block_bytes), f"{arrays}, ends array<long>, texts binary")


def text_blocks(rows: DataFrame, block_bytes: int, job: str) -> DataFrame:
    """The blocks of ``packed_texts``, saved, with their numbers in ``block``."""
    return stored(packed_texts(rows, block_bytes).withColumn("block", F.monotonically_increasing_id()), job)


def unpacked_texts(ends: np.ndarray, packed: bytes) -> pa.LargeStringArray:
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(offsets.tobytes()), pa.py_buffer(zstandard.decompress(packed)))
