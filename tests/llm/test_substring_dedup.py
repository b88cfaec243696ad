"""Repeated passages against a plain loop over all windows; every text is made up."""

import random
import re

from proscenium.llm.substring_dedup import remove_repeated_passages


def by_loop(rows, window):
    seen, out = {}, {}
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", t or "") for k, t in rows}
    for k in sorted(words):
        gone = set()
        for i in range(len(words[k]) - window + 1):
            if seen.setdefault(tuple(words[k][i : i + window]), (k, i)) != (k, i):
                gone.update(range(i, i + window))
        out[k] = (len(words[k]), len(gone), " ".join(w for i, w in enumerate(words[k]) if i not in gone))
    return out


def test_matches_a_loop_over_all_windows(spark):
    rng = random.Random(5)
    passages = [" ".join(rng.choice("ab cd é fgh ij klm".split()) + str(rng.randrange(60)) for _ in range(rng.randrange(18, 70))) for _ in range(12)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "x " * 70), (6, "x " * 25)]
    for k in range(7, 90):
        parts = [rng.choice(passages) if rng.random() < 0.6 else f"own{k} words{rng.random()}" for _ in range(rng.randrange(1, 6))]
        text = rng.choice([" ", "\n", " \x0b "]).join(parts)
        rows.append((k, text[rng.randrange(0, 40) :]))
    rows.append((90, rows[-1][1]))
    for window in (20, 7):
        frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_words) for r in remove_repeated_passages(frame, window=window).collect()}
        assert got == by_loop(rows, window)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
