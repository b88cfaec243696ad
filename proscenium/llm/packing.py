"""Best-fit packing of documents into sequences of several permitted lengths.

Documents are dealt out to shards of a bounded number of pieces, so shards are
packed side by side and their number grows with the corpus. Within a shard,
pieces go longest first into the open sequence that they fill best. When none
has room, a sequence of the length that the pieces still to be packed fill at
least cost is opened; at the end each sequence shrinks to the shortest length
that holds its contents. Opening one length throughout is tried too, and the
cheapest packing of a shard is kept.
"""

from __future__ import annotations

import re
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, functions as F

from proscenium.llm.byte_pair import PATTERN

LONG_BLANK = re.compile(r"(\s{4096})")


def _cheapest(length: int, rest: list[int], there: int, capacities: list[int], overhead: int) -> int:
    """The capacity of least cost for each token, if ``length`` is joined by the longest of the rest that fit.

    ``rest`` counts the pieces left of each length; ``there`` has a bit for each length that is left.
    """
    best = None
    for capacity in capacities:
        if capacity < length:
            continue
        room, open_lengths = capacity - length, there
        while fitting := open_lengths & ((1 << (room + 1)) - 1):
            longest = fitting.bit_length() - 1
            room -= longest * min(rest[longest], room // longest)
            open_lengths = fitting ^ (1 << longest)
        cost = (capacity + overhead) / (capacity - room)
        if best is None or cost < best[0]:
            best = cost, capacity
    return best[1]


def _pack(lengths: np.ndarray, capacities: list[int], opened: int | None, overhead: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece (longest first), opening ``opened`` where it is long enough, or each time the cheapest for None."""
    rest = np.bincount(lengths, minlength=1).tolist()
    there = sum(1 << size for size, n in enumerate(rest) if n) if opened is None else 0
    room: dict[int, list[int]] = {}
    mask, used = 0, []
    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    size_of: list[int] = []
    for i, length in enumerate(lengths.tolist()):
        if opened is None:
            rest[length] -= 1
            if not rest[length]:
                there ^= 1 << length
        fitting = mask >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            at = room[left].pop()
            if not room[left]:
                mask ^= 1 << left
        else:
            if opened is None:
                left = _cheapest(length, rest, there, capacities, overhead)
            else:
                left = next(c for c in capacities if c >= max(length, opened))
            at = len(used)
            used.append(0)
            size_of.append(left)
        where[i], offset[i] = at, used[at]
        used[at] += length
        left -= length
        if left:
            if not room.get(left):
                room[left] = []
                mask |= 1 << left
            room[left].append(at)
    return where, offset


def _best(lengths: np.ndarray, capacities: list[int], overhead: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence, offset and capacity of each piece (longest first) in the cheapest packing found."""
    sizes = np.asarray(capacities)
    best = None
    for opened in (None, *capacities):
        where, offset = _pack(lengths, capacities, opened, overhead)
        filled = np.bincount(where, weights=lengths).astype(np.int64)
        capacity = sizes[np.searchsorted(sizes, filled)]
        cost = int(capacity.sum()) + overhead * len(capacity)
        if best is None or cost < best[0]:
            best = cost, where, offset, capacity
    _, where, offset, capacity = best
    return where, offset, capacity[where]


def _shard(capacities: list[int], overhead: int):
    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc", "piece"], ascending=[False, True, True], ignore_index=True)
        where, offset, capacity = _best(pieces["length"].to_numpy(), capacities, overhead)
        return pieces.assign(sequence=where, offset=offset, capacity=capacity)[
            ["doc", "piece", "start", "length", "shard", "sequence", "offset", "capacity"]
        ]

    return run


def pack_documents(
    documents: DataFrame, length: str, key: str = "doc_id", capacities: tuple[int, ...] = (512, 1024, 2048, 4096),
    overhead: int = 16, shard_rows: int = 50_000,
) -> DataFrame:
    """(key, piece, start, length, shard, sequence, offset, capacity) for every piece of a document.

    ``length`` names the column of document lengths in tokens. A document longer
    than the largest capacity is cut into pieces of that capacity and a rest.
    Null, zero and negative lengths have nothing to pack and give no row.
    ``overhead`` is what one more sequence costs, in tokens. Equal lengths are
    packed by key; repeated rows are packed each. An empty table gives an
    empty result.
    """
    sizes = sorted(set(capacities))
    most = sizes[-1]
    pieces = (
        documents.select(F.col(key).alias("doc"), F.col(length).cast("long").alias("total"))
        .where("total > 0")
        .select("doc", "total", F.explode(F.sequence(F.lit(0), F.floor((F.col("total") - 1) / most))).alias("piece"))
        .select("doc", F.col("piece").cast("int").alias("piece"), (F.col("piece") * most).alias("start"),
                F.least(F.lit(most), F.col("total") - F.col("piece") * most).alias("length"))
    )
    # The mean shard holds half of ``shard_rows``; hashes of piece and document spread rows evenly.
    total = documents.select(F.sum(F.ceil(F.greatest(F.lit(0), F.col(length).cast("long")) / most)).alias("n")).first()["n"] or 0
    shards = 1 + 2 * int(total) // shard_rows
    return (
        pieces.withColumn("shard", F.pmod(F.xxhash64("doc", "piece"), F.lit(shards)).cast("long"))
        .groupBy("shard")
        .applyInPandas(
            _shard(sizes, overhead),
            f"doc {documents.schema[key].dataType.simpleString()}, piece int, start long, length long, shard long, sequence long, offset long, capacity long",
        )
        .withColumnRenamed("doc", key)
    )


@lru_cache(maxsize=1)
def _encoding(ranks: str) -> tiktoken.Encoding:
    """The vocabulary of a file of base64 tokens with their ranks, without special tokens: their strings are text."""
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks={b64decode(token): int(rank) for token, rank in pairs}, special_tokens={})


def _tokens(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of ``text``. White space without end is cut, since the library fails on a million blanks in a row."""
    return np.concatenate([encoding.encode_to_numpy(part, disallowed_special=()) for part in LONG_BLANK.split(text)])


def _id_type(ranks: str) -> str:
    """Two bytes for an id where they are enough: these bytes are what is shuffled."""
    return "<u2" if ranks.count("\n") < 1 << 16 else "<u4"


def _token_pieces(ranks, most: int, batch_bytes: int = 4_000_000):
    """(doc, start, ids): the token ids of each text and its end mark, in pieces of at most ``most``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, kind = _encoding(ranks.value), _id_type(ranks.value)
        mark = [encoding.n_vocab]
        for batch in batches:
            texts = pa.concat_arrays([batch.column("text").cast(pa.large_string()).fill_null("")])
            ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
            begin = np.flatnonzero(np.diff(ends // batch_bytes, prepend=-1)).tolist()
            for a, b in zip(begin, [*begin[1:], len(texts)]):
                at, starts, ids = [], [], []
                for row in range(a, b):
                    own = np.concatenate([_tokens(encoding, texts[row].as_py()), mark]).astype(kind)
                    for start in range(0, len(own), most):
                        at.append(row)
                        starts.append(start)
                        ids.append(own[start : start + most].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(at, pa.int64())), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], ["doc", "start", "ids"])

    return run


def _sequences(capacities: list[int], overhead: int, kind: str, key: str):
    """One row for each sequence of a shard, with its token ids."""

    def run(pieces: pa.Table) -> pa.Table:
        size = np.dtype(kind).itemsize
        lengths = pc.binary_length(pieces["ids"]).to_numpy() // size
        # Ties are broken by content, so that a shard packs alike whatever order its pieces arrive in.
        order = pc.sort_indices(pieces.append_column("length", pa.array(lengths)), [("length", "descending"), ("doc", "ascending"), ("start", "ascending"), ("ids", "ascending")]).to_numpy()
        where, offset, capacity = _best(lengths[order], capacities, overhead)
        laid = np.lexsort((offset, where))
        rows = pieces.take(pa.array(order[laid]))
        where, lengths = where[laid], lengths[order][laid]
        first = np.flatnonzero(np.diff(where, prepend=-1))
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = np.frombuffer(b"".join(rows["ids"].to_pylist()), kind).astype(np.int32)
        by_piece = pa.array([*first, len(where)], pa.int32())
        lists = lambda values: pa.ListArray.from_arrays(by_piece, values)
        one = lambda column: pa.concat_arrays(rows[column].chunks)
        return pa.table({
            "shard": rows["shard"].take(pa.array(first)), "sequence": pa.array(where[first], pa.int64()), "capacity": pa.array(capacity[laid][first], pa.int32()),
            f"{key}s": lists(one("doc")), "starts": lists(one("start")), "lengths": lists(pa.array(lengths, pa.int32())),
            "ids": pa.ListArray.from_arrays(pa.array(ends[[*first, len(where)]], pa.int32()), pa.array(ids)),
        })

    return run


def pack_texts(
    documents: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text",
    capacities: tuple[int, ...] = (512, 1024, 2048, 4096), overhead: int = 16, shard_bytes: int = 16_000_000,
) -> DataFrame:
    """Training sequences: (shard, sequence, capacity, <key>s, starts, lengths, ids), one row for each.

    ``ranks_file`` is a byte-level vocabulary as ``tiktoken`` reads it. Every document
    ends with the first id after that vocabulary. ``ids`` holds the tokens of the
    sequence, ``capacity`` at most; padding is left to the reader. The three lists
    name the document of each piece in it, where the piece starts in that document's
    tokens, and its length. A document longer than the largest capacity is cut into
    pieces. Null counts as empty: only its end mark is packed. Repeated rows are
    packed each, and an empty table gives no sequence.

    A shard is the pieces of about ``shard_bytes`` of text. Tokens are shuffled once.
    """
    sizes = sorted(set(capacities))
    with open(ranks_file, encoding="ascii") as f:
        ranks = f.read()
    total = documents.select(F.sum(F.octet_length(text)).alias("n")).first()["n"] or 0
    doc = documents.schema[key].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary has a fixed size
    return (
        documents.select(F.col(key).alias("doc"), F.col(text).alias("text"))
        .mapInArrow(_token_pieces(shared, sizes[-1]), f"doc {doc}, start long, ids binary")
        .withColumn("shard", F.pmod(F.xxhash64("doc", "start", "ids"), F.lit(1 + int(total) // shard_bytes)))
        .groupBy("shard")
        .applyInArrow(_sequences(sizes, overhead, _id_type(ranks), key),
                      f"shard long, sequence long, capacity int, `{key}s` array<{doc}>, starts array<long>, lengths array<int>, ids array<int>")
    )
