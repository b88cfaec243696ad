"""Fingerprints where copies or rare words fill the table; all texts are made up."""

from pyspark.sql import functions as F

from proscenium.llm import fingerprints


def test_copies_do_not_push_words_out_of_the_lexicon(spark):
    rows = [(f"shared{i % 10} own{i}",) for i in range(40)] + [("shared0 own0",)] * 30
    assert fingerprints.build_lexicon(spark.createDataFrame(rows, "text string")) == [f"shared{i}" for i in range(10)]


def test_edited_text_without_lexicon_words_stays_alike(spark):
    texts = [" ".join(f"rare{k}x{i}" for i in range(60)) for k in range(20)]
    frame = spark.createDataFrame([(t, t + " more", texts[k - 1]) for k, t in enumerate(texts)] + [("", None, "one")], "text string, edited string, other string")
    for wider in (None, ["rare3x1", "rare3x2"]):
        marked = frame
        for name in frame.columns:
            marked = fingerprints.add_fingerprint(marked, ["unseen"], name, f"{name}_mark", wider=wider)
        near = lambda c: fingerprints.likeness(F.col("text_mark"), F.col(c))
        got = marked.select("text", near("edited_mark").alias("edited"), near("other_mark").alias("other")).collect()
        assert all(r.edited > 0.5 and r.other < 0.1 for r in got)
