"""Ids and decoded text against the tokenizer library on whole texts; all texts are made up."""

import hashlib
import os

import numpy as np
from tokenizers import Tokenizer

from proscenium.llm.byte_pair import encode_documents


def test_matches_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [None, "", " ", "  \n\n  x", "It's  we'll 'S don't", "a<|endoftext|>b <|endoftext|>", "<|endoftext|>", "naïve Ünï 日本語 🎭🎟  x  y", "tab\t\tend  ",
             "12345 3.14% --- !?", "word " * 3000, "é ​ zero\x00byte \x85 q", "\r\n\r\n a"]
    rows = list(enumerate(texts)) + [(99, texts[4]), (2**63 - 1, "large key"), (2**60, "large key")]
    got = {r.doc_id: r for r in encode_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), path, block_bytes=40).collect()}
    assert len(got) == len(rows)
    for k, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert got[k].ids == ids, repr(text)
        assert got[k].ids_sha256 == hashlib.sha256(np.asarray(ids, "<u4").tobytes()).hexdigest()
        assert got[k].decoded_sha256 == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_texts_are_shuffled_once_for_both_uses(spark):
    # Made-up texts; equal ones give equal blocks.
    rows = [(i, "some words of one text") for i in range(40)] + [(None, "no key"), (50, None)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), path, block_bytes=88)
    assert sorted(str(r.doc_id) for r in encoded.collect()) == sorted(str(k) for k, _ in rows)
    assert len({r.ids_sha256 for r in encoded.where("doc_id < 40").collect()}) == 1
    assert "ReusedExchange" in encoded._jdf.queryExecution().executedPlan().toString()
