"""Ranked search against a loop that scores every made-up document for every query."""

import collections
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from proscenium.llm import lexical_search
from proscenium.llm.lexical_search import read_until_resolved, search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_loop(documents, queries, best):
    counted = [(k, collections.Counter(terms(t))) for k, t in documents]
    holding = collections.Counter(t for _, c in counted for t in c)
    many, length = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    out = set()
    for item, text in set(queries):
        ranked = []
        for k, c in counted:
            m = 25 + 75 * sum(c.values()) * many // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * many + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text)
            )
            if score > 0:
                ranked.append((-score, k is None, k or 0))
        out |= {(item, rank, None if none else k, -score) for rank, (score, none, k) in enumerate(sorted(ranked)[:best], 1)}
    return out


@pytest.mark.parametrize("at_once", [3, 2000])
@pytest.mark.parametrize("best", [1, 10])
def test_ranking_equals_a_loop(spark, best, at_once):
    draw = random.Random(best)
    words = ["the", "The", "of", "naïve", "x9", "Ωmega", "stage", "play", "seat", "row", "rare"]
    line = lambda n: draw.choice([" ", "-", "_"]).join(draw.choices(words, [30, 9, 20, 3, 3, 2, 5, 5, 4, 3, 1], k=draw.randint(0, n)))
    documents = [(i, line(40)) for i in range(300)] + [(i, "the stage play") for i in range(400, 440)] + [(500, None), (501, "?!"), (None, "rare seat"), (3, "seat row"), (3, "seat row"), (502, "stage of the " * 5000)]
    queries = [(i, line(12)) for i in range(12)] + [(20, "stage play"), (20, "stage play"), (21, None), (22, "unknown"), (23, "rare rare seat " * 30)]
    table = spark.createDataFrame(documents, "doc_id long, text string").withColumn("rank", F.lit("x")).repartition(4)
    asked = spark.createDataFrame(queries, "item_id long, text string").withColumn("doc_id", F.lit(1))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        found = search(table, asked, best=best, queries_at_once=at_once).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {tuple(r) for r in found} == by_loop(documents, queries, best)
    assert len(found) == len({(r.item_id, r.rank) for r in found})


def test_empty_tables(spark):
    table = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(table.where("false"), asked).collect() == []
    assert search(table, asked.where("false")).collect() == []


def test_reading_stops_before_the_ends_of_the_lists():
    size = 10_000
    impacts = np.sort(np.random.default_rng(0).pareto(1, size) * 1000).astype(np.int64)[::-1]
    places = np.random.default_rng(1).permutation(size)
    at, scores = read_until_resolved([(places, impacts)], size, 10, 1)
    assert set(places[:10]) <= set(at) and len(at) < size / 10
    assert (np.sort(scores)[::-1][:10] == impacts[:10]).all()


def test_long_batches_are_cut_into_words_in_parts(monkeypatch):
    # Made-up texts: 2 MB in one batch.
    texts = [f"Word{i} other word{i} " + "filler " * 1000 for i in range(300)]
    sizes = []
    table = lexical_search.word_table

    def measured(part, **options):
        sizes.append(sum(map(len, part.to_pylist())))
        return table(part, **options)

    monkeypatch.setattr(lexical_search, "word_table", measured)
    vocabulary = np.unique(table(pa.array(["word7 word299"]), lower=True)[3])
    batch = pa.RecordBatch.from_arrays([pa.array(range(300)), pa.array(texts)], ["doc", "text"])
    (shard,) = lexical_search._shards(vocabulary)(iter([batch]))
    row = shard.to_pylist()[0]
    assert max(sizes) < 600_000
    assert (sorted(row["places"]), row["times"], set(row["lengths"])) == ([7, 299], [2, 2], {1003})
