"""Scores texts with a word n-gram model smoothed by deleted interpolation.

The model mixes the maximum-likelihood estimates of every n-gram order with a
uniform one. The weights of the mixture depend on how often the context has been
seen, in buckets that each span a factor of two. They are learned by expectation
maximisation on held-out counts: each training text in turn is deleted from the
counts and predicted from all the others.

Counting works on blocks of texts. A block sends each distinct n-gram once, dealt
by hash, and gets the corpus count of each back in the same order; so no task
holds the n-grams of the corpus, and a frequent one is a single entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from proscenium.llm.blocks import text_blocks, unpacked_texts
from proscenium.llm.storage import stored
from proscenium.llm.words import BASE, mix, word_table

START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
LEVELS = 64  # buckets of context counts for each order


@dataclass(frozen=True)
class Mixture:
    """What scoring needs besides the counts: corpus totals and the weights, by bucket and order (0: uniform)."""

    order: int
    tokens: int
    types: int
    texts: int
    weights: np.ndarray


def _pack(values: np.ndarray) -> bytes:
    """64-bit values, byte by byte: sorted keys share their first bytes, and counts are mostly zeros."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T).reshape(-1).view(kind)


def _tokens(ends: np.ndarray, packed: bytes, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, real, lengths): every text's words and an end mark, after ``order - 1`` start marks that are not real tokens."""
    _, _, _, words, first = word_table(unpacked_texts(ends, packed), lower=True)
    n = np.diff(first)
    out, real = np.full(len(words) + order * len(n), START), np.ones(len(words) + order * len(n), bool)
    out[np.arange(len(words)) + np.repeat(np.arange(len(n)) * order, n) + order - 1] = words
    begin = first[:-1] + np.arange(len(n)) * order
    out[begin + order - 1 + n] = END
    real[(begin[:, None] + np.arange(order - 1)).ravel()] = False
    return out, real, n + 1


def _grams(tokens: np.ndarray, real: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """For each order, the hash of the n-gram that ends at each real token."""
    grams = tokens
    for k in range(order):
        if k:
            grams = mix(np.concatenate([[START], grams[:-1]]) * BASE + tokens)
        yield grams[real]


def _keys(order: int, buckets: int):
    """(order, bucket, block, keys, counts): a block's distinct n-grams and how often its training texts hold them."""
    bounds = np.array([i * 2**64 // buckets for i in range(1, buckets)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block, learn, ends, texts = (batch.column(name)[row] for name in ("block", "learn", "ends", "texts"))
                tokens, real, n = _tokens(ends.values.to_numpy(), texts.as_py(), order)
                learned = np.repeat(learn.values.to_numpy(zero_copy_only=False), n)
                for k, grams in enumerate(_grams(tokens, real, order), 1):
                    keys = np.unique(grams)
                    known, times = np.unique(grams[learned], return_counts=True)
                    counts = np.zeros(len(keys), np.int64)
                    counts[np.searchsorted(keys, known)] = times
                    cuts = [0, *np.searchsorted(keys, bounds), len(keys)]
                    rows = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([k] * len(rows), pa.int32()), pa.array([i for i, _, _ in rows], pa.int32()), pa.array([block.as_py()] * len(rows), pa.int64()),
                        pa.array([_pack(keys[a:b]) for _, a, b in rows], pa.binary()), pa.array([_pack(counts[a:b]) for _, a, b in rows], pa.binary()),
                    ], ["order", "bucket", "block", "keys", "counts"])

    return run


def _totals(group: pa.Table) -> pa.Table:
    """Adds up the counts of one bucket over all blocks; each block gets the sums in the order of its keys."""
    keys = [_unpack(x.as_py(), np.uint64) for x in group["keys"]]
    every = np.concatenate(keys)
    at = np.argsort(every, kind="stable")  # quick, since the blocks are sorted
    new = np.diff(every[at], prepend=every[at[0]] + np.uint64(1)) != 0
    sums = np.add.reduceat(np.concatenate([_unpack(x.as_py(), np.int64) for x in group["counts"]])[at], np.flatnonzero(new))
    found = np.empty(len(every), np.int64)
    found[at] = sums[np.cumsum(new) - 1]
    parts = np.split(found, np.cumsum([len(x) for x in keys])[:-1])
    first = np.arange(len(parts)) == 0
    return pa.table({
        "block": group["block"], "order": group["order"], "bucket": group["bucket"], "totals": pa.array([_pack(x) for x in parts], pa.binary()),
        "types": pa.array(first * np.count_nonzero(sums), pa.int64()), "tokens": pa.array(first * sums.sum(), pa.int64()),
    })


def _own_counts(places: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How often each token's n-gram stands in its own text."""
    out, end = np.empty(len(places), np.int64), np.cumsum(n)
    for a, b in zip(end - n, end):
        _, at, times = np.unique(places[a:b], return_inverse=True, return_counts=True)
        out[a:b] = times[at]
    return out


def _counted(order: int):
    """(doc, learn, counts): for each order and token, its n-gram's count in the training texts and in its own text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                docs, learn, ends, texts, found = (batch.column(name)[row] for name in ("doc", "learn", "ends", "texts", "found"))
                tokens, real, n = _tokens(ends.values.to_numpy(), texts.as_py(), order)
                replies = sorted(found.as_py(), key=lambda x: (x["order"], x["bucket"]))
                counts = np.empty((2 * order, n.sum()), np.int64)
                for k, grams in enumerate(_grams(tokens, real, order)):
                    places = np.unique(grams, return_inverse=True)[1]
                    counts[2 * k] = np.concatenate([_unpack(x["totals"], np.int64) for x in replies if x["order"] == k + 1])[places]
                    counts[2 * k + 1] = _own_counts(places, n)
                end = np.cumsum(n)
                packed = [_pack(counts[:, a:b].ravel()) for a, b in zip(end - n, end)]
                yield pa.RecordBatch.from_arrays([docs.values, learn.values, pa.array(packed, pa.binary())], ["doc", "learn", "counts"])

    return run


def _slices(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, counts, lengths) of a few hundred texts at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            rows = batch.slice(at, 256)
            own = [_unpack(x.as_py(), np.int64).reshape(2 * order, -1) for x in rows.column("counts")]
            yield rows, np.concatenate(own, 1), np.array([x.shape[1] for x in own])


def _estimates(counted: np.ndarray, n: np.ndarray, totals: Mixture, deleted: bool) -> tuple[np.ndarray, np.ndarray]:
    """(estimates by order, bucket) of all tokens; ``deleted`` leaves each text out of the counts."""
    begin, bucket, last = np.cumsum(n) - n, np.zeros(n.sum(), np.int64), None
    out = [np.full(n.sum(), 1 / (totals.types + 1))]
    for k in range(totals.order):
        counts = counted[2 * k] - counted[2 * k + 1] * deleted
        if k == 0:
            context = np.repeat(totals.tokens - n * deleted, n)
        else:
            context = np.concatenate([[0], last[:-1]])
            context[begin] = totals.texts - deleted
            bucket = np.where(context > 0, k * LEVELS + np.log2(np.maximum(context, 1)).astype(np.int64), bucket)
        out.append(np.divide(counts, context, out=np.zeros(len(counts)), where=context > 0))
        last = counts
    return np.stack(out), bucket


def _cells(totals: Mixture):
    """(cell, n, p0, p1, ...): held-out tokens with about the same estimates, counted, with the sums of those."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, counted, lengths in _slices(batches, totals.order):
            estimates, cell = _estimates(counted, lengths, totals, deleted=True)
            for p in estimates[1:]:
                cell = cell * 128 + np.where(p > 0, np.rint(-2 * np.log2(np.maximum(p, 2.0**-60))), 127).astype(np.int64)
            cells, at, times = np.unique(cell, return_inverse=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells), pa.array(times), *[pa.array(np.bincount(at, p, len(cells))) for p in estimates]],
                ["cell", "n", *[f"p{k}" for k in range(totals.order + 1)]])

    return run


def learn_weights(bucket: np.ndarray, times: np.ndarray, estimates: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Weights by bucket and order that make the held-out tokens likeliest, by expectation maximisation.

    ``estimates`` has one row per order, the uniform one first. One token spread
    over the orders that a bucket can use keeps each of their weights above 0.
    """
    orders = len(estimates)
    usable = np.arange(orders) <= np.arange(LEVELS * (orders - 1))[:, None] // LEVELS + 1
    prior = usable / usable.sum(1, keepdims=True)
    weights = prior
    for _ in range(rounds):
        share = weights[bucket].T * estimates
        share = share * (times / np.maximum(share.sum(0), 1e-300))
        summed = np.stack([np.bincount(bucket, x, len(prior)) for x in share], 1) + prior
        weights = summed / summed.sum(1, keepdims=True)
    return weights


def _scores(model: Mixture):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, counted, n in _slices(batches, model.order):
            estimates, bucket = _estimates(counted, n, model, deleted=False)
            add = lambda x: pa.array(np.add.reduceat(x, np.cumsum(n) - n))
            base = np.log10((counted[0] + 0.1) / (model.tokens + 0.1 * (model.types + 1)))
            chance = (model.weights[bucket].T * estimates).sum(0)
            yield pa.RecordBatch.from_arrays([
                rows.column("doc"), rows.column("learn"), pa.array(n), add((counted[0] > 0).astype(np.int64)),
                pa.array(np.full(len(n), model.tokens)), add(base), add(np.log10(chance)),
            ], ["doc", "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return run


def score_texts(documents: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", order: int = 2, block_bytes: int = 8_000_000) -> DataFrame:
    """(key, learned, n_tokens, n_known, train_tokens, base_score, score), one row for each row of ``documents``.

    Tokens are the words of a text, A-Z lower-cased, and one end mark. ``score`` is
    the log10 probability of the whole text under a model of n-grams up to
    ``order`` words, learned from the rows where ``learn`` holds (null: not).
    ``base_score`` is that of single words with 0.1 added to each count,
    ``train_tokens`` the number of tokens learned from and ``n_known`` how many of
    the text's tokens are among them. Null texts count as empty, which leaves the
    end mark. Repeated rows each count and each give a row; keys may be null and of
    any type. Without a row to learn from, every score is 0.
    """
    doc = documents.schema[key].dataType.simpleString()
    own = documents.select(F.col(key).alias("doc"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).alias("text"))
    blocks = text_blocks(own, block_bytes, "model-texts")
    size = blocks.agg(F.count("*"), F.sum(F.size(F.filter("learn", lambda x: x)))).first()
    keys = blocks.mapInArrow(_keys(order, max(size[0], 1)), "order int, bucket int, block long, keys binary, counts binary")
    totals = stored(keys.groupBy("order", "bucket").applyInArrow(_totals, "block long, order int, bucket int, totals binary, types long, tokens long"), "model-counts")
    corpus = totals.where("order = 1").agg(F.sum("types"), F.sum("tokens")).first()
    replies = totals.groupBy("block").agg(F.collect_list(F.struct("order", "bucket", "totals")).alias("found"))
    counted = stored(blocks.join(replies, "block").mapInArrow(_counted(order), f"doc {doc}, learn boolean, counts binary"), "model-tokens")
    model = Mixture(order, corpus[1] or 0, corpus[0] or 0, size[1] or 0, np.zeros(0))
    sums = [f"p{k}" for k in range(order + 1)]
    # Few cells, however many texts: their number is bounded by the steps of the estimates.
    cells = counted.where("learn").mapInArrow(_cells(model), "cell long, n long, " + ", ".join(f"{p} double" for p in sums))
    cells = cells.groupBy("cell").agg(*[F.sum(x).alias(x) for x in ("n", *sums)]).toPandas()
    times = cells["n"].to_numpy(float)
    weights = learn_weights(cells["cell"].to_numpy(np.int64) // 128**order, times, cells[sums].to_numpy(float).T / times)
    if not model.tokens:
        weights = np.eye(1, order + 1).repeat(len(weights), 0)
    model = Mixture(order, model.tokens, model.types, model.texts, weights)
    scored = counted.mapInArrow(_scores(model), f"doc {doc}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("doc", key)
