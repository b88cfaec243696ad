"""Links and groups of similar texts against all pairs of made-up documents."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from proscenium.llm import ngram_join
from proscenium.llm.ngram_join import link_similar


def by_pairs(rows, n, percent):
    sets = {}
    for k, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[k] = {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
    root = {k: k for k in sets}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {k: (len(s), top(k)) for k, s in sets.items()}


@pytest.mark.parametrize("n,percent", [(4, 85), (5, 80)])
def test_matches_all_pairs(spark, n, percent):
    rng = random.Random(n)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "Ab cd"), (4, "ab CD"), (5, "one"), (6, "a b c d"), (7, "É é"), (8, "é é")]
    for size in (6, 9, 20, 45, 60, 80, 150, 400, 900):
        for family in range(3):
            base = [f"w{rng.randrange(30 * size)}" for _ in range(size)]
            for _ in range(9):
                text = list(base)
                for _ in range(rng.randrange(0, 2 + size // 25)):
                    text[rng.randrange(len(text))] = f"x{rng.randrange(9)}"
                rows.append((len(rows), " ".join(text[rng.randrange(0, 1 + size // 12) :])))
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(frame, n=n, percent=percent).collect()}
    assert got == by_pairs(rows, n, percent)


def test_empty_table(spark):
    assert link_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_many_texts_just_below_the_threshold_of_each_other(spark):
    # Made-up texts: one base of 160 words, each copy with other words in several places.
    rng = random.Random(5)
    base = [f"w{i}" for i in range(160)]
    rows = []
    for doc in range(60):
        words = list(base)
        for at in rng.sample(range(160), rng.randint(1, 6)):
            words[at] = f"x{doc}y{at}"
        rows.append((doc, " ".join(words)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(spark.createDataFrame(rows, "doc_id long, text string"), n=4, percent=85).collect()}
    assert got == by_pairs(rows, 4, 85)
    assert 1 < len({component for _, component in got.values()}) < 60


def test_long_texts_with_one_passage_in_common_are_not_compared_in_full(spark, monkeypatch):
    # Made-up texts: 3,000 words each, 300 of them the same in all; the last is the first with a word more.
    passage = " ".join(f"w{i}" for i in range(300))
    rows = [(doc, passage + " " + " ".join(f"x{doc}y{i}" for i in range(2700))) for doc in range(12)]
    rows.append((12, rows[0][1] + " end"))
    compared = []
    linked = ngram_join._linked

    def counted(pairs, segments, percent):
        compared.append(pairs.count())
        return linked(pairs, segments, percent)

    monkeypatch.setattr(ngram_join, "_linked", counted)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(spark.createDataFrame(rows, "doc_id long, text string"), n=4, percent=85).collect()}
    assert got == by_pairs(rows, 4, 85)
    assert sum(compared) == 1


def test_near_copies_of_one_text_are_not_compared_in_pairs(spark, monkeypatch):
    # Made-up texts: one base of 150 words, each copy with another word in one or two places.
    rng = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    rows = [(0, " ".join(base))]
    for doc in range(1, 160):
        words = list(base)
        for at in rng.sample(range(5, 145), rng.randint(1, 2)):
            words[at] = f"x{doc}y{at}"
        rows.append((doc, " ".join(words)))
    compared = []
    linked = ngram_join._linked

    def counted(pairs, segments, percent):
        compared.append(pairs.count())
        return linked(pairs, segments, percent)

    monkeypatch.setattr(ngram_join, "_linked", counted)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(spark.createDataFrame(rows, "doc_id long, text string"), n=4, percent=85).collect()}
    assert got == by_pairs(rows, 4, 85)
    assert sum(compared) < 2 * len(rows)


def test_near_copies_that_are_not_similar_are_not_compared_in_pairs(spark, monkeypatch):
    # Made-up texts: one base of 200 words, each copy with other words in up to ten places; every ninth is a copy of the one before with a word more.
    rng = random.Random(7)
    base = [f"w{i}" for i in range(200)]
    rows = []
    for doc in range(300):
        words = list(base)
        for at in rng.sample(range(5, 195), rng.randint(1, 10)):
            words[at] = f"x{doc}y{at}"
        rows.append((doc, rows[-1][1] + f" end{doc}" if doc % 9 == 8 else " ".join(words)))
    compared = []
    alike = ngram_join._alike

    def counted(pairs, sketches, percent):
        compared.append(pairs.count())
        return alike(pairs, sketches, percent)

    monkeypatch.setattr(ngram_join, "_alike", counted)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(spark.createDataFrame(rows, "doc_id long, text string"), n=4, percent=85).collect()}
    assert got == by_pairs(rows, 4, 85)
    assert len({component for _, component in got.values()}) > 50
    assert sum(compared) < 10 * len(rows)


def test_sets_that_meet_are_found_across_batches():
    rng = np.random.default_rng(1)
    rows = sorted((int(a), int(b)) for a, b in zip(rng.integers(0, 60, 200), rng.integers(0, 5, 200)))
    for size in (1, 2, 3, 7, 200):
        batches = [pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows[at : at + size]]) for i in (0, 1)], ["point", "node"]) for at in range(0, 200, size)]
        got = [tuple(r.values()) for batch in ngram_join._shared(iter(batches)) for r in batch.to_pylist()]
        several = {p for p, n in rows if any(p == q and n != m for q, m in rows)}
        assert sorted(got) == sorted({r for r in rows if r[0] in several})


def test_repeated_rows_do_not_count_twice(spark):
    # Made-up texts: 96 of the 216 shingles in either long text are in both.
    head = " ".join(f"w{i}" for i in range(100))
    one, two = (head + " " + " ".join(f"{c}{i}" for i in range(60)) for c in "xy")
    rows = [(1, one), (1, one), (2, two), (2, two), (3, "short text"), (3, one + " end")]
    got = link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == [(1, 156, 1), (1, 156, 1), (2, 156, 2), (2, 156, 2), (3, 1, 3), (3, 157, 1)]


def test_pipeline_keeps_one_row_of_a_repeated_document(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text), (1, text), (2, "another text"), (2, "another text, longer"), (3, text + " end"), (4, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [(1, text), (2, "another text, longer"), (4, "alone")]
