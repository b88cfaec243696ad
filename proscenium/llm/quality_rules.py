"""Quality rules: repetition limits, then distance from typical text of a language.

A document that passes the base rules is compared with language references by
the Jensen-Shannon distance of two histograms: its character classes and its
common words. References are the pooled histograms of all documents of a
language, so a single odd document barely moves them. Short documents have
noisy histograms and are not judged by them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from proscenium.llm.storage import stored

# Frequent words per language; the reference shares are measured on the corpus.
COMMON_WORDS: dict[str, list[str]] = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "for", "was", "with"],
    "de": ["der", "die", "und", "das", "ist", "von", "zu", "den", "mit", "ein"],
    "fr": ["le", "la", "les", "et", "des", "une", "que", "dans", "est", "pour"],
    "es": ["el", "los", "las", "que", "una", "del", "por", "con", "para", "es"],
}
# Character classes as regular expressions, counted in this order; what is left over is a class too.
CHARACTER_CLASSES: list[str] = [r"\p{Ll}+", r"[\x20\x09-\x0D]+", r"\p{Lu}+", r"[0-9]+", r"[.,;:'()-]+"]
SPACE = r"[\x20\x09-\x0D]+"


def _divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of shares."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(F.lit(0.0))

    terms = F.zip_with(p, q, lambda x, y: (part(x, y) + part(y, x)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)))


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.when(total > 0, F.transform(counts, lambda x: x / total))


def _with_classes(documents: DataFrame) -> DataFrame:
    """Adds ``_classes``, the characters of ``_text`` per class, and ``_left5``, those of no class."""
    out = documents.withColumn("_left0", F.col("_text"))
    for i, pattern in enumerate(CHARACTER_CLASSES):
        out = out.withColumn(f"_left{i + 1}", F.regexp_replace(f"_left{i}", pattern, ""))
    lengths = [F.length(f"_left{i}") for i in range(len(CHARACTER_CLASSES) + 1)]
    return out.withColumn("_classes", F.array(*[a - b for a, b in zip(lengths, lengths[1:])], lengths[-1]))


def base_measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, with ``_words`` and ``_text``."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split("_text", "\n"), lambda x: F.length(F.translate(x, " \t\n\x0b\f\r", "")) > 0)
    phrases = F.transform(
        F.sequence(F.lit(0), F.size("_words") - 5),
        lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(5)]),
    )
    # Start of every phrase that stands elsewhere too, in order of the text.
    ranked = F.sort_array(F.transform("_phrases", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda a, b: F.coalesce(F.get("_ranked", a)["h"] == F.get("_ranked", b)["h"], F.lit(False))
    repeated = F.sort_array(F.transform(
        F.filter(F.transform("_ranked", lambda x, j: F.struct(x["i"].alias("i"), (same(j, j - 1) | same(j, j + 1)).alias("r"))), lambda x: x["r"]),
        lambda x: x["i"],
    ))
    covered = F.aggregate(
        F.transform("_starts", lambda s, j: F.least(F.lit(5), F.coalesce(F.get("_starts", j + 1) - s, F.lit(5)))),
        F.lit(0), lambda a, x: a + x,
    )
    return (
        _with_classes(documents.withColumn("_text", body))
        .withColumn("_words", F.array_remove(F.split("_text", SPACE), ""))
        .withColumn("_lines", lines)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", (F.length("_text") - F.get("_classes", F.lit(1))).cast("long"))
        .withColumn("n_symbols", F.regexp_count("_left5", F.lit(r"[#*$%&|<>]")).cast("long"))
        .withColumn("_caseless", F.regexp_count("_left5", F.lit(r"[\p{Lo}\p{M}]")))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("_phrases", F.when(F.size("_words") >= 5, phrases))
        .withColumn("_ranked", F.when(F.size(F.array_distinct("_phrases")) < F.size("_phrases"), ranked))
        .withColumn("_starts", repeated)
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
        .drop("_lines", "_phrases", "_ranked", "_starts", *[f"_left{i}" for i in range(len(CHARACTER_CLASSES) + 1)])
    )


def judge_quality(
    documents: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
    min_words: int = 10, max_repeat_percent: int = 20,
    max_class_distance: float = 0.26, max_word_distance: float = 0.7, min_chars: int = 200, min_common_words: int = 50,
) -> DataFrame:
    """(key, measures, base_failed, distances, kept) for every document.

    A document fails the base rules with fewer than ``min_words`` words or more
    than ``max_repeat_percent`` percent of its words in repeated five-word
    phrases. Else it is kept unless its character classes, or its common words,
    lie further than the limits from every language reference. Texts under
    ``min_chars`` characters, and those with fewer than ``min_common_words``
    common words, skip the respective test, and texts in a script without upper and
    lower case, which no reference has, skip that of the classes. Null text counts as empty, a null
    or unknown language adds to no reference; without any reference nothing is
    rejected by distance. Repeated rows are judged alike.
    """
    vocabulary = sorted({w for words in COMMON_WORDS.values() for w in words})
    # Common words joined with a space on both sides of each, so that one is counted by the length its removal saves.
    count_of = lambda v: ((F.length("_common") - F.length(F.replace("_common", F.lit(f" {v} "), F.lit("")))) / (len(v) + 2)).cast("int")
    measured = stored(
        base_measures(documents.select(key, F.col(text).alias("text"), F.col(lang).alias("_lang")))
        .withColumn("_common", F.concat(F.lit(" "), F.array_join(F.filter("_words", lambda w: w.isin(vocabulary)), "  "), F.lit(" ")))
        .withColumn("_hits", F.array(*[count_of(v) for v in vocabulary]))
        .drop("text", "_text", "_words", "_common"),
        "quality-rules",
    )
    pooled = lambda c, n: F.array(*[F.sum(F.get(c, F.lit(i))) for i in range(n)])
    references = (
        measured.where(F.col("_lang").isin(list(COMMON_WORDS)) & (F.col("n_words") >= min_words))
        .groupBy("_lang")
        .agg(pooled("_classes", len(CHARACTER_CLASSES) + 1).alias("c"), pooled("_hits", len(vocabulary)).alias("w"))
        .agg(F.collect_list(F.struct(_shares(F.col("c")).alias("c"), _shares(F.col("w")).alias("w"))).alias("refs"))
    ).first()["refs"]  # one row per language of COMMON_WORDS at most
    literal = lambda values: F.array(*[F.lit(float(v)) for v in values])
    nearest = lambda own, part: F.least(F.lit(1.0), F.lit(1.0), *[_divergence(_shares(F.col(own)), literal(r[part])) for r in references if r[part]])
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    far = F.lit(False)
    if references:
        n_chars = F.aggregate("_classes", F.lit(0.0), lambda a, x: a + x)
        n_common = F.aggregate("_hits", F.lit(0.0), lambda a, x: a + x)
        known_script = 2 * F.col("_caseless") <= F.col("word_chars")
        far = (known_script & (n_chars >= min_chars) & (F.col("class_distance") > max_class_distance)) | (
            (n_common >= min_common_words) & (F.col("word_distance") > max_word_distance)
        )
    return (
        measured.withColumn("base_failed", failed)
        .withColumn("class_distance", nearest("_classes", "c"))
        .withColumn("word_distance", nearest("_hits", "w"))
        .withColumn("kept", ~F.col("base_failed") & ~far)
        .select(key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance")
    )
