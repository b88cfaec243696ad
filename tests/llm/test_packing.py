"""Choice of sequence lengths while packing, and token ids in sequences; all texts are made up."""

import os
from collections import defaultdict

from tokenizers import Tokenizer

from proscenium.llm import packing


def test_lengths_are_chosen_by_the_pieces_left(spark):
    frame = spark.createDataFrame(list(enumerate([9, 7, 5, 5, 5, 5])), "doc_id long, n int")
    got = packing.pack_documents(frame, "n", capacities=(10, 16), overhead=0).collect()
    assert sorted(size for _, size in {(r.sequence, r.capacity) for r in got}) == [10, 10, 16]


def test_sequences_hold_every_token_of_every_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    library.encode_special_tokens = True
    texts = [None, "", "a<|endoftext|>b", "naïve 日本語 🎭", "word " * 90, *[f"seat {i} " * (i % 9) for i in range(60)]]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(4, texts[4], "x"), (None, "no key", "x"), (2**62, "large key", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(3)
    for shard_bytes in (300, 10**6):
        parts = defaultdict(list)
        for r in packing.pack_texts(docs, path, capacities=(16, 40), shard_bytes=shard_bytes).collect():
            assert len(r.ids) == sum(r.lengths) <= r.capacity and (r.capacity == 16 or len(r.ids) > 16)
            at = 0
            for doc, start, length in zip(r.doc_ids, r.starts, r.lengths):
                parts[doc].append((start, r.ids[at : at + length]))
                at += length
        assert len(parts) == len(texts) + 2
        for doc, text, _ in rows:
            copies = 2 if doc == 4 else 1
            ids = library.encode(text or "", add_special_tokens=False).ids + [50256]
            want = [(start, ids[start : start + 40]) for start in range(0, len(ids), 40)] * copies
            assert sorted(parts[doc]) == sorted(want)
    assert packing.pack_texts(docs.where("false"), path).count() == 0


def test_a_million_blanks_are_packed(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    text = "a" + " " * 1_000_000 + "b\n" + "x" * 100_000
    rows = packing.pack_texts(spark.createDataFrame([(1, text)], "doc_id long, text string"), path).collect()
    pieces = sorted((start, r.ids[sum(r.lengths[:i]) :][:n]) for r in rows for i, (start, n) in enumerate(zip(r.starts, r.lengths)))
    ids = [i for _, piece in pieces for i in piece]
    assert Tokenizer.from_file(path.replace(".tiktoken", ".json")).decode(ids, skip_special_tokens=True) == text
