"""Small cases of the text operators, odd rows included; all texts, addresses and keys are made up."""

import random

from pyspark.sql import functions as F

from proscenium.llm import fingerprints, license_scan, packing, quality_ranking, secret_scan
from proscenium.llm.components import connected_components
from proscenium.llm.quality_rules import judge_quality
from proscenium.llm.url_filter import UrlRule, filter_urls

DOCS = "doc_id long, text string, lang string"


def test_components_of_chains_hubs_and_repeats(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (201, None), (160, 100), (100, 160)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 161)}}


def test_url_rules_and_aliases(spark):
    rules = [UrlRule("block", "bad.test/"), UrlRule("allow", "bad.test/ok/"), UrlRule("allow", "good.test/")]
    urls = ["http://BAD.test/x?q", "https://a.bad.test/ok/1", "http://alias.test/1", "http://alias.test/2", "http://notbad.test/", None, "no host", "http://bad.test"]
    links = [("http://alias.test/1", "http://bad.test/x"), ("http://alias.test/2", "http://bad.test/y"), ("http://good.test/", "http://alias.test/2#a"), (None, "x")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("clash"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, spark.createDataFrame(links, "from_url string, to_url string"), rules).collect()}
    assert got[0] == ("bad.test", "/x", "bad.test/", "block")
    assert got[1] == ("a.bad.test", "/ok/1", "bad.test/ok/", "allow")
    assert got[2][2:] == (None, "block")
    assert got[3][2:] == (None, "allow")  # an allowed address is among its aliases
    assert got[4][2:] == (None, "allow")
    assert got[5] == got[6] == ("", "", None, "allow")
    assert got[7] == ("bad.test", "", None, "allow")


def test_quality_rules(spark):
    good = " ".join(f"the word{i} of and to in place{i * 7}" for i in range(40))
    rows = [(1, good, "en"), (2, good, "en"), (3, good.upper(), "en"), (4, "a b c d e " * 9, "en"), (5, None, None), (6, "", "xx")]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows + [(i, good + str(i), "en") for i in range(10, 30)], DOCS)).collect()}
    assert got[1].kept and got[2].kept and not got[3].kept
    assert got[4].base_failed and got[4].n_repeat_words == 45
    assert got[5].base_failed and got[6].n_words == 0
    assert judge_quality(spark.createDataFrame([], DOCS)).count() == 0


def test_ranking_separates_held_out_text(spark):
    rows = [(i, " ".join(f"w{(i * 31 + j * j) % 997}" for j in range(60)), 1) for i in range(60)]
    rows += [(100 + i, "### $$$ " * 30 + str(i), 0) for i in range(20)] + [(200, None, None), (201, "", None)]
    frame = quality_ranking.add_features(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    ranking = quality_ranking.fit_ranking(frame.where("doc_id % 2 = 0"))
    got = quality_ranking.score_documents(frame, ranking)
    assert got.where("quality is not null and predicted <> quality").count() == 0
    assert got.where("score between 0 and 1").count() == len(rows)
    assert quality_ranking.score_documents(frame, quality_ranking.fit_ranking(frame.where("quality = 1"))).where("predicted = 0").count() == 0


def test_ranking_rejects_the_labelled_share_whatever_the_sample(spark):
    rng = random.Random(3)
    rows = [([rng.random() for _ in quality_ranking.FEATURES], int(i % 10 > 0)) for i in range(600)]
    frame = spark.createDataFrame(rows, "features array<double>, quality int")
    for max_rows in (20, 1000):
        scored = quality_ranking.score_documents(frame, quality_ranking.fit_ranking(frame, max_rows=max_rows))
        assert scored.where("predicted = 0").count() == 60


def test_packing_keeps_every_token_once(spark):
    lengths = [None, 0, -3, 1, 5, 8, 8, 9, 16, 17, 40, 3, 3]
    got = packing.pack_documents(spark.createDataFrame(list(enumerate(lengths)), "doc_id long, n int"), "n", capacities=(8, 16), overhead=0).collect()
    total, used = {}, {}
    for r in got:
        total[r.doc_id] = total.get(r.doc_id, 0) + r.length
        spans = used.setdefault((r.shard, r.sequence, r.capacity), [])
        assert r.offset + r.length <= r.capacity and all(r.offset >= b or r.offset + r.length <= a for a, b in spans)
        spans.append((r.offset, r.offset + r.length))
    assert total == {i: n for i, n in enumerate(lengths) if n and n > 0}
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, n int"), "n").count() == 0


def test_fingerprints_of_equal_and_edited_text(spark):
    text = [" ".join(f"t{(i * 37 + j * j) % 400}" for j in range(90)) for i in range(60)]
    rows = [(i, t) for i, t in enumerate(text)] + [(100, text[0]), (101, None), (102, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    lexicon = fingerprints.build_lexicon(frame, max_share=0.6)
    edited = F.concat(F.substring("text", 1, 240), F.lit(" " + text[7][:100]))
    marked = fingerprints.add_fingerprint(fingerprints.add_fingerprint(frame, lexicon).withColumn("edited", edited), lexicon, "edited", "other")
    got = {r.doc_id: r for r in marked.withColumn("near", fingerprints.likeness(F.col("fingerprint"), F.col("other"))).collect()}
    assert got[0].fingerprint == got[100].fingerprint and got[101].fingerprint == got[102].fingerprint
    assert sum(got[i].near for i in range(20)) / 20 > 0.2
    assert fingerprints.build_lexicon(frame.limit(0)) == []


def test_licences_by_notice_and_directory(spark):
    rows = [(1, "a/LICENSE", "The MIT License (MIT)\nmore"), (2, "a/b/c.py", "print(1)"), (3, "a/b/d.py", "# Licensed under the Apache License, Version 2.0.\n"),
            (4, "z/e.py", None), (5, None, ""), (6, "a/b/f.py", "this line only mentions that a license may be needed somewhere else")]
    got = {r.doc_id: (r.license, r.source) for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert got == {1: ("MIT", "notice"), 2: ("MIT", "directory"), 3: ("Apache-2.0", "notice"), 4: (None, None), 5: (None, None), 6: ("MIT", "directory")}


def test_secrets_are_found_and_hidden(spark):
    key = lambda i: f"{i * 7919 % 1000:03d}a9f{i}c07be1d24e{i}"
    rows = [(i, f"set password={key(i)} now" if i % 2 else f"order {10**15 + i} paid") for i in range(60)] + [(90, None), (91, ""), (92, "plain text")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = secret_scan.find_candidates(frame)
    judged = secret_scan.judge_findings(found, secret_scan.fit_forest(secret_scan.label_known_forms(found)))
    texts = {r.doc_id: r.text for r in secret_scan.redact_secrets(frame, judged).collect()}
    assert len(texts) == len(rows) and texts[1] == "set password=[secret] now" and texts[2] == rows[2][1]
    assert texts[90] is None and texts[91] == "" and texts[92] == "plain text"
    assert all(rows[r.doc_id][1][r.start :].startswith(r.candidate) for r in found.collect())
