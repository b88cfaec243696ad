"""Byte-pair encoding by a table of distinct words.

Text splits into words that are encoded on their own, so each distinct word is
encoded once for the whole corpus. A block of documents sends its distinct words,
dealt by hash, and gets the ids of each back in the same places; every document's
ids are then joined word by word, in order. Decoding joins each id with its piece
of text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from proscenium.llm.blocks import packed_texts, unpacked_texts

# How byte-level vocabularies of this kind cut text into words.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _piece_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Bytes of each id. Vocabularies write bytes as printable characters: the others move up from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {i: t.content for i, t in tokenizer.get_added_tokens_decoder().items()}
    return [
        special[i].encode() if i in special else bytes(byte_of[c] for c in tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())
    ]


def _splitter(definition: str) -> regex.Pattern:
    """Words, with special tokens as words of their own."""
    special = sorted((t["content"] for t in json.loads(definition)["added_tokens"]), key=len, reverse=True)
    return regex.compile("|".join(regex.escape(s) for s in special)), regex.compile(PATTERN)


def _words(text: str, splitter: tuple[regex.Pattern, regex.Pattern]) -> list[str]:
    special, word = splitter
    if not special.pattern:
        return word.findall(text)
    out, at = [], 0
    for m in special.finditer(text):
        out += [*word.findall(text[at : m.start()]), m.group()]
        at = m.end()
    return out + word.findall(text[at:] if at else text)


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _pack(parts: list[bytes]) -> bytes:
    lengths = np.fromiter(map(len, parts), "<u4", len(parts))
    return zstandard.compress(np.uint32(len(parts)).tobytes() + lengths.tobytes() + b"".join(parts), 3)


def _unpack(packed: bytes) -> list[bytes]:
    data = zstandard.decompress(packed)
    n = int(np.frombuffer(data, "<u4", 1)[0])
    ends = np.cumsum(np.frombuffer(data, "<u4", n, 4), dtype=np.int64) + 4 * (n + 1)
    return [data[a:b] for a, b in zip([4 * (n + 1), *ends.tolist()], ends.tolist())]


def _block_words(row: dict, definition: str, buckets: int) -> tuple[list[list[str]], dict[int, list[str]]]:
    """(words of each text, distinct words of the block by bucket), the same whenever it is called."""
    splitter = _splitter(definition)
    texts = [_words(text, splitter) for text in unpacked_texts(np.array(row["ends"]), row["texts"]).to_pylist()]
    dealt: dict[int, list[str]] = {}
    for word in sorted(set().union(*texts)):
        dealt.setdefault(crc32(word.encode()) % buckets, []).append(word)
    return texts, dealt


def _word_lists(definition, buckets: int):
    """(bucket, block, words): each block's distinct words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                _, dealt = _block_words(row, definition.value, buckets)
                yield pa.RecordBatch.from_arrays([
                    pa.array(dealt.keys(), pa.int32()), pa.array([row["block"]] * len(dealt), pa.int64()),
                    pa.array([_pack([w.encode() for w in words]) for words in dealt.values()], pa.binary()),
                ], ["bucket", "block", "words"])

    return run


def _encoded(definition):
    """Encodes the distinct words of one bucket once; each block gets the ids of its own, in order."""

    def run(group: pa.Table) -> pa.Table:
        lists = [_unpack(x.as_py()) for x in group["words"]]
        distinct = sorted(set().union(*lists))
        found = _tokenizer(definition.value).encode_batch([w.decode() for w in distinct], add_special_tokens=False)
        ids = {w: np.asarray(x.ids, "<u4").tobytes() for w, x in zip(distinct, found)}
        return pa.table({"bucket": group["bucket"], "block": group["block"], "ids": pa.array([_pack([ids[w] for w in own]) for own in lists], pa.binary())})

    return run


def _joined(definition, buckets: int, doc: pa.DataType, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _piece_bytes(_tokenizer(definition.value))
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                texts, dealt = _block_words(row, definition.value, buckets)
                ids_of = {w: ids for reply in row["found"] for w, ids in zip(dealt[reply["bucket"]], _unpack(reply["ids"]))}
                text_of = {w: b"".join([pieces[i] for i in np.frombuffer(ids, "<u4").tolist()]) for w, ids in ids_of.items()}
                ids = [b"".join([ids_of[w] for w in words]) for words in texts]
                decoded = [sha256(b"".join([text_of[w] for w in words])).hexdigest() for words in texts]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc"], doc), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array([sha256(x).hexdigest() for x in ids]), pa.array(decoded),
                    pa.array([np.frombuffer(x, "<u4") if keep_ids else None for x in ids], pa.list_(pa.int64())),
                ], ["doc", "n_tokens", "ids_sha256", "decoded_sha256", "ids"])

    return run


def encode_documents(documents: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", block_bytes: int = 8_000_000, keep_ids: bool = True) -> DataFrame:
    """(key, n_tokens, ids_sha256, decoded_sha256, ids) for every document.

    ``tokenizer_file`` is a byte-level definition of the ``tokenizers`` library.
    The digests are of the ids as little-endian 32-bit integers and of the text
    decoded from them. Null counts as empty, with no ids. ``ids`` is null unless
    ``keep_ids``. Keys are integers or strings and may be null; repeated rows each
    give a row. Texts are processed in blocks of about ``block_bytes``.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary has a fixed size
    kind = documents.schema[key].dataType
    rows = documents.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    # One shuffle holds the blocks for both uses, so texts are on disk once. A block is known by its
    # texts: if a lost one is made again from rows in another order, it cannot get the ids of other words.
    blocks = packed_texts(rows, block_bytes).withColumn("block", F.xxhash64("texts", "ends")).repartition("block")
    buckets = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    words = blocks.mapInArrow(_word_lists(definition, buckets), "bucket int, block long, words binary")
    ids = words.groupBy("bucket").applyInArrow(_encoded(definition), "bucket int, block long, ids binary")
    replies = ids.groupBy("block").agg(F.collect_list(F.struct("bucket", "ids")).alias("found"))
    # A block of empty texts has no words and so no replies.
    asked = blocks.join(replies, "block", "left").withColumn("found", F.coalesce("found", F.array().cast("array<struct<bucket:int,ids:binary>>")))
    schema = f"doc {kind.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<long>"
    return asked.mapInArrow(_joined(definition, buckets, to_arrow_type(kind), keep_ids), schema).withColumnRenamed("doc", key)
