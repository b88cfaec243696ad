"""The whole corpus pipeline over small tables; all texts and credentials are made up."""

import random

import corpus_pipeline


def test_pipeline_packs_what_it_keeps(spark, tmp_path):
    draw = random.Random(8)
    words = [f"{a}{b}" for a in ("stage", "seat", "row", "play", "act") for b in ("s", "ed", "ing", "er", "", "y", "ly")]
    sentence = lambda: " ".join(draw.choices(words, k=9)).capitalize() + "."
    good = [" ".join(sentence() for _ in range(12)) for _ in range(60)]
    bad = ["#### | $$ | " * 30 + str(i) for i in range(20)]
    texts = [*good, good[0], f"{good[1]} token=ab12cd34ef56", *bad, None, ""]
    documents = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1 if i < 60 else 0) for i in [*range(0, 60, 2), *range(62, 82, 2)]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = {doc for r in corpus_pipeline.run(spark, str(tmp_path)).collect() for doc in r.doc_ids}
    assert set(range(60)) <= packed and not packed & {60, *range(62, 82)}
    empty = documents.where("false")
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, str(tmp_path))
        assert empty.count() == 0
