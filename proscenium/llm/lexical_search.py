"""Ranks documents for text queries by sequential reads of impact-sorted lists (NRA).

Documents form shards. For each term of a query, a shard has a list of its
documents sorted by impact, which is what the term adds to a score. Lists are only
read from the top down. A document's score is therefore known as an interval: what
it was seen with, up to that plus the next impact of each list where it has not
turned up yet. Reading goes on until no document outside the best can reach them, and
those that still can, equal scores included, have turned up in every list or the
list has ended. Each task carries the best scores so far from shard to shard, so later
shards mostly stop after a few reads.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from proscenium.llm.storage import stored
from proscenium.llm.words import SYMBOLS, slices, word_table


@dataclass(frozen=True)
class Corpus:
    """Documents with a term, terms with repeats, and the weight of each query term."""

    documents: int
    terms: int
    weights: np.ndarray


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first term of each text)."""
    _, _, _, hashes, first = word_table(texts, lower=True, between=SYMBOLS)
    return hashes, first


def _shards(vocabulary: np.ndarray):
    """(docs, lengths, terms, places, times): where a shard's documents hold terms of the sorted ``vocabulary``, and how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found, lengths, begin = [], [], 0
            for part in slices(batch.column(1)):
                hashes, first = _terms(part)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[at] == hashes)
                place = begin + np.searchsorted(first, known, side="right") - 1
                found.append(at[known] * np.int64(batch.num_rows) + place)
                lengths.append(np.diff(first))
                begin += len(part)
            pairs, times = np.unique(np.concatenate(found), return_counts=True)
            one = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
            yield pa.RecordBatch.from_arrays([
                one(batch.column(0)), one(pa.array(np.concatenate(lengths))), one(pa.array((pairs // batch.num_rows).astype(np.int32))),
                one(pa.array((pairs % batch.num_rows).astype(np.int32))), one(pa.array(times.astype(np.int32))),
            ], ["docs", "lengths", "terms", "places", "times"])

    return run


def _document_counts(size: int):
    """(term, n): how many documents of a partition hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(counts)], ["term", "n"])

    return run


def read_until_resolved(lists: list[tuple[np.ndarray, np.ndarray]], size: int, best: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, scores) of the documents that may be among the ``best``, with exact scores above 0 and at least ``floor``.

    ``lists`` has (places, impacts) for each term, impacts falling. Ties with
    the last of the best are all returned.
    """
    lower, may = np.zeros(size, np.int64), np.ones(size, bool)
    read = np.zeros(len(lists), np.int64)
    upcoming = np.array([impacts[0] if len(impacts) else 0 for _, impacts in lists], np.int64)
    while upcoming.any():
        # Read every list down to the same impact: half of the highest one left.
        level = upcoming.max() // 2
        for i, (places, impacts) in enumerate(lists):
            if upcoming[i] > level:
                end = len(impacts) - np.searchsorted(impacts[::-1], level, side="right")
                lower[places[read[i] : end]] += impacts[read[i] : end]
                read[i] = end
                upcoming[i] = impacts[end] if end < len(impacts) else 0
        least = max(floor, int(np.partition(lower, -best)[-best]) if size >= best else 0, 1)
        # What a document may still gain: the next impact of each list in which it has not turned up.
        gain = np.full(size, upcoming.sum())
        for i in np.flatnonzero(upcoming):
            gain[lists[i][0][: read[i]]] -= upcoming[i]
        may &= lower + gain >= least
        if not gain[may].any():
            break
        if np.count_nonzero(may) * 8 < size:
            # Few are left: the rest of the lists only matters where it names them.
            for i in np.flatnonzero(upcoming):
                places, impacts = lists[i][0][read[i] :], lists[i][1][read[i] :]
                named = may[places]
                lower[places[named]] += impacts[named]
            break
    places = np.flatnonzero(may & (lower >= max(floor, 1)))
    return places, lower[places]


def _best(items: list[tuple[int, dict[int, int]]], corpus: Corpus, best: int):
    """(item, doc, score): the ``best`` documents of a partition for each item, from shard to shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {item: [] for item, _ in items}
        for batch in batches:
            for row in range(batch.num_rows):
                docs, lengths, terms, places, times = (batch.column(i)[row].values for i in range(5))
                terms, places, times = (x.to_numpy().astype(np.int64) for x in (terms, places, times))
                length = 25 + (75 * lengths.to_numpy() * corpus.documents) // max(corpus.terms, 1)
                impacts = corpus.weights[terms] * ((1_000_000_000 * times) // (1000 * times + 8 * length[places]))
                order = np.lexsort((-impacts, terms))
                places, impacts = places[order], impacts[order]
                begin = np.searchsorted(terms, np.arange(len(corpus.weights) + 1))
                docs = docs.to_pylist()
                for item, wanted in items:
                    lists = [(places[begin[t] : begin[t + 1]], impacts[begin[t] : begin[t + 1]] * n) for t, n in wanted.items()]
                    own = found[item]
                    at, scores = read_until_resolved(lists, len(docs), best, -own[-1][0] if len(own) == best else 1)
                    own += [(-score, docs[i] is None, docs[i] or 0) for i, score in zip(at.tolist(), scores.tolist())]
                    own.sort()
                    del own[best:]
        rows = [(item, None if missing else doc, -score) for item, own in found.items() for score, missing, doc in own]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["item", "doc", "score"])

    return run


def _search(own: DataFrame, texts: list[str], best: int) -> DataFrame:
    """(item, doc, score, rank) for the queries in ``texts``, by place."""
    hashes, first = _terms(pa.array(texts, pa.string()))
    vocabulary = np.unique(hashes)
    if not len(vocabulary):
        vocabulary = np.zeros(1, np.uint64)
    at = np.searchsorted(vocabulary, hashes).tolist()
    items = [(i, dict(Counter(at[a:b]))) for i, (a, b) in enumerate(zip(first, first[1:]))]
    shards = stored(own.mapInArrow(_shards(vocabulary), "docs array<long>, lengths array<long>, terms array<int>, places array<int>, times array<int>"), "search-shards")
    add = lambda column: F.aggregate(column, F.lit(0).cast("long"), lambda a, x: a + x)
    size = shards.agg(F.sum(F.size(F.filter("lengths", lambda x: x > 0))), F.sum(add("lengths"))).first()
    counts = shards.select("terms").mapInArrow(_document_counts(len(vocabulary)), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).orderBy("term").toPandas()
    documents = size[0] or 0
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * counts["n"].to_numpy() + 1))).astype(np.int64) if len(counts) else np.zeros(len(vocabulary), np.int64)
    found = shards.mapInArrow(_best(items, Corpus(documents, size[1] or 0, weights), best), "item long, doc long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def search(
    documents: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text",
    best: int = 10, queries_at_once: int = 2000,
) -> DataFrame:
    """(query_key, rank, key, score): the ``best`` documents of each query with a score above 0, best first.

    Terms are runs of letters and digits of ASCII and of any other characters, A-Z
    lower-cased. Rare terms weigh more, further occurrences in a document add less
    and less, and so does an occurrence in a long document; repeats in a query count.
    Equal scores are ordered by key, which is an integer, null last. Repeated
    documents each have a rank. A query repeated in all columns counts once; one
    without terms, or whose terms no document holds, gives no row.

    ``queries_at_once`` bounds the queries that every task holds; more are answered
    in several passes over the documents.
    """
    own = documents.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_key).alias("query"), F.col(query_text).alias("words")).distinct()
    passes = -(-asked.count() // queries_at_once)
    schema = f"item long, query {queries.schema[query_key].dataType.simpleString()}"
    result = None
    for i in range(max(passes, 1)):
        rows = asked.where(F.pmod(F.xxhash64("query", "words"), F.lit(max(passes, 1))) == i).collect()
        names = own.sparkSession.createDataFrame([(n, r["query"]) for n, r in enumerate(rows)], schema)
        found = _search(own, [r["words"] for r in rows], best).join(names, "item").select(F.col("query").alias(query_key), "rank", F.col("doc").alias(key), "score")
        result = found if result is None else result.unionByName(found)
    return result
