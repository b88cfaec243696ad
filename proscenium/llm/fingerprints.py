"""Document fingerprints that survive edits: I-Match over randomised parts of a lexicon.

The lexicon holds the words of a middle band of inverse document frequency:
too rare words are noise, too frequent ones say nothing. A document's distinct
lexicon words, sorted, are hashed once for each of several random subsets of
the lexicon. An edit changes only the hashes of the subsets it touches, so the
share of equal hashes tells how alike two documents are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

SPACE = r"[\x20\x09-\x0D]+"
EMPTY = "----"


def distinct_words(text: Column) -> Column:
    return F.array_distinct(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), ""))


def build_lexicon(documents: DataFrame, text: str = "text", min_share: float = 0.01, max_share: float = 0.2) -> list[str]:
    """Words found in ``min_share`` to ``max_share`` of all distinct texts, so with an idf between -ln of the two.

    Copies of a text count once. The lexicon's size does not grow with the number of
    documents: at most the mean number of distinct words of a document, divided by
    ``min_share``. An empty table gives an empty lexicon.
    """
    return build_lexicons(documents, text, ((min_share, max_share),))[0]


def build_lexicons(documents: DataFrame, text: str = "text", bands: tuple[tuple[float, float], ...] = ((0.01, 0.2), (0.0025, 0.5))) -> list[list[str]]:
    """One lexicon for each of ``bands``, a lowest and a highest share of the distinct texts, counted together."""
    texts = documents.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    n = texts.select(F.xxhash64("text")).distinct().count()
    inside = [F.col("count").between(max(2, math.ceil(low * n)), high * n) for low, high in bands]
    rows = (
        texts.distinct().select(F.explode(distinct_words(F.col("text"))).alias("word"))
        .groupBy("word").count()
        .select("word", F.array(*inside).alias("inside")).where(F.array_contains("inside", True)).collect()
    )
    return [sorted(r["word"] for r in rows if r["inside"][i]) for i in range(len(bands))]


def add_fingerprint(
    documents: DataFrame, lexicon: list[str], text: str = "text", name: str = "fingerprint", subsets: int = 48, halvings: tuple[int, ...] = (2, 5, 6, 7, 8, 9),
    wider: list[str] | None = None,
) -> DataFrame:
    """``documents`` with a string column ``name``: four hex digits for each lexicon subset.

    Subsets hold one in ``2 ** halvings`` lexicon words, in turn, so that short and
    long documents both have subsets with one or a few of their words. A
    subset without a word of the document gives ``----``. A text with no lexicon
    word takes its words nearest to the lexicon's band: those in ``wider``, the
    lexicon of a wider band, or else all its words. Where no subset holds a word,
    all hashes are of all words taken. Null counts as empty; repeated rows get
    equal fingerprints.
    """
    words = f"_{name}_words"
    parts = F.array(*[F.struct(F.lit(j).alias("j"), F.lit(2 ** halvings[j % len(halvings)] - 1).cast("long").alias("m")) for j in range(subsets)])
    inside = lambda band: F.filter(f"{words}_all", lambda w: w.isin(band)) if band else F.array().cast("array<string>")
    or_else = lambda more: F.when(F.size(words) > 0, F.col(words)).otherwise(more)
    last4 = lambda h: F.substring(F.hex(F.shiftrightunsigned(h, 48) + 65536), -4, 4)

    def digest(part: Column) -> Column:
        # A word's own hash bits decide which subsets hold it.
        held = F.filter(words, lambda x: F.call_function("shiftright", x["h"], part["j"]).bitwiseAND(part["m"]) == 0)
        return F.when(F.size(held) > 0, last4(F.xxhash64(F.transform(held, lambda x: x["h"])))).otherwise(EMPTY)

    whole = F.transform(parts, lambda p: last4(F.xxhash64(F.transform(words, lambda x: x["h"]), p["j"])))
    return (
        documents.withColumn(f"{words}_all", distinct_words(F.col(text)))
        .withColumn(words, inside(lexicon)).withColumn(words, or_else(inside(wider))).withColumn(words, or_else(F.col(f"{words}_all")))
        .withColumn(words, F.transform(F.sort_array(words), lambda w: F.struct(F.xxhash64(w).alias("h"))))
        .withColumn(name, F.array_join(F.transform(parts, digest), ""))
        .withColumn(name, F.when(F.col(name) == EMPTY * subsets, F.array_join(whole, "")).otherwise(F.col(name)))
        .drop(words, f"{words}_all")
    )


def likeness(a: Column, b: Column, subsets: int = 48) -> Column:
    """Share of equal hashes among the subsets in which either document has a word (0 to 1)."""
    part = lambda c, j: F.substring(c, 4 * j + 1, 4)
    same = sum((F.when((part(a, j) == part(b, j)) & (part(a, j) != EMPTY), 1).otherwise(0) for j in range(subsets)), F.lit(0))
    used = sum((F.when((part(a, j) != EMPTY) | (part(b, j) != EMPTY), 1).otherwise(0) for j in range(subsets)), F.lit(0))
    return F.when(a == b, F.lit(1.0)).otherwise(F.coalesce(F.try_divide(same.cast("double"), used), F.lit(0.0)))
