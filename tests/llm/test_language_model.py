"""The n-gram model against a plain loop over made-up texts."""

import collections
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from proscenium.llm.language_model import score_texts


def by_loop(rows, order):
    """Counts of all n-grams and expectation maximisation over single tokens, one text deleted at a time."""
    grams = {}
    for i, (_, learn, text) in enumerate(rows):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        line = ["<s>"] * (order - 1) + words + ["</s>"]
        grams[i] = [tuple(tuple(line[j - k + 1 : j + 1]) for k in range(1, order + 1)) for j in range(order - 1, len(line))]
    own = {i: collections.Counter(g for token in grams[i] for g in token) for i in grams}
    total = collections.Counter()
    for i, (_, learn, _) in enumerate(rows):
        if learn:
            total.update(own[i])
    texts = sum(bool(learn) for _, learn, _ in rows)
    tokens = sum(c for g, c in total.items() if len(g) == 1)
    types = sum(len(g) == 1 for g in total)

    def estimates(i, token, deleted):
        out, bucket = [1 / (types + 1)], 0
        less = own[i] if deleted else {}
        for k, g in enumerate(token, 1):
            context = g[:-1]
            if k == 1:
                seen = tokens - (len(grams[i]) if deleted else 0)
            elif set(context) == {"<s>"}:
                seen = texts - deleted
            else:
                seen = total[context] - less.get(context, 0)
            if k > 1 and seen:
                bucket = (k - 1) * 64 + int(math.log2(seen))
            out.append((total[g] - less.get(g, 0)) / seen if seen else 0)
        return out, bucket

    held = [estimates(i, token, True) for i, (_, learn, _) in enumerate(rows) if learn for token in grams[i]]
    prior = lambda b: [1 / (b // 64 + 2) if k <= b // 64 + 1 else 0 for k in range(order + 1)]
    weights = {b: prior(b) for b in range(64 * order)}
    for _ in range(100):
        sums = {b: prior(b) for b in weights}
        for p, b in held:
            all_of_it = sum(w * x for w, x in zip(weights[b], p))
            sums[b] = [s + w * x / all_of_it for s, w, x in zip(sums[b], weights[b], p)]
        weights = {b: [x / sum(s) for x in s] for b, s in sums.items()}
    out = []
    for i in grams:
        base = sum(math.log10((total[t[0]] + 0.1) / (tokens + 0.1 * (types + 1))) for t in grams[i])
        found = [estimates(i, t, False) for t in grams[i]]
        score = sum(math.log10(sum(w * x for w, x in zip(weights[b], p))) for p, b in found)
        out.append((len(grams[i]), sum(total[t[0]] > 0 for t in grams[i]), tokens, base, score))
    return out


@pytest.mark.parametrize("order", [1, 2, 3])
@pytest.mark.parametrize("block_bytes", [40, 16_000_000])
def test_scores_equal_a_loop(spark, order, block_bytes):
    draw = random.Random(order)
    sentence = lambda: " ".join(draw.choices(["a", "B", "b", "cé", "dd", "the", "The", "of"], [9, 5, 3, 2, 2, 9, 1, 4], k=draw.randint(0, 14)))
    rows = [(i, draw.random() < 0.8, sentence()) for i in range(60)]
    rows += [(70, True, None), (None, True, " \t"), (None, False, "a b"), (71, None, "new words a"), (72, True, "a b of " * 300), (72, True, "a b of " * 300)]
    table = spark.createDataFrame(rows, "doc_id long, learn boolean, text string").withColumn("docs", F.lit("an extra column"))
    found = score_texts(table.repartition(3 if order > 1 else 1), F.col("learn"), order=order, block_bytes=block_bytes).collect()
    assert len(found) == len(rows)
    key = lambda r: (r[0] is None, r[0] or 0, r[1:4])
    expected = sorted(((rows[i][0], *x) for i, x in enumerate(by_loop(rows, order))), key=key)
    for a, b in zip(sorted(((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in found), key=key), expected):
        assert a[:4] == b[:4]
        assert a[4] == pytest.approx(b[4], abs=1e-9)
        assert a[5] == pytest.approx(b[5], rel=0.02)  # the loop does not group near-equal estimates


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert {(r.doc_id, r.n_known, r.train_tokens, r.base_score, round(r.score, 9)) for r in score_texts(table, F.lit(False)).collect()} == {(1, 0, 0, 0.0, 0.0), (2, 0, 0, 0.0, 0.0)}
    assert score_texts(table.where("false"), F.lit(True)).collect() == []
