"""Documents without an id in the corpus pipeline; texts and credentials are made up for the test."""

import corpus_pipeline


def test_documents_without_an_id_are_kept(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text, "web", 9), (None, "token=ab12cd34ef56 end", "web", 9), (1, text, "web", 9), (2, text, "web", 9), (3, "order 1234567890123456 paid", "web", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.cut_repeated_passages, corpus_pipeline.hide_secrets):
        docs = stage(spark, docs, "")
    got = {(r.doc_id, r.text) for r in docs.collect()}
    assert got == {(None, text), (None, "token=[secret] end"), (1, text), (3, rows[4][1])}
