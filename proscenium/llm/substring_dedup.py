"""Removes passages that stand earlier in the corpus, found by phrase automata.

A window is a run of consecutive words. Every window is filed under an anchor,
the least hash among its inner phrases, so equal windows meet under the same
anchor wherever they stand. Windows found more than once are recurring passages;
enough of them to cover each repeat are read from their earliest document.
Aho-Corasick automata over these phrases, one for each batch of documents that may hold
them, then locate every occurrence in the texts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from proscenium.llm.storage import stored
from proscenium.llm.words import mix, phrases, word_table

INNER = 10
MARK_BYTES = 7  # of a window's hash: only windows under one anchor need telling apart


def _anchored(window: int, size: int):
    """Per anchor occurrence: its hash, document, first window and the fingerprints of its windows."""
    wide = window - size + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(ids), 256):
                _, _, _, words, first = word_table(batch.column(1).slice(at, 256))
                inner, whole = phrases(words, size), phrases(words, window)
                n = np.maximum(np.diff(first) - window + 1, 0)
                docs = np.repeat(np.arange(len(n)), n)
                begin = np.arange(len(docs)) - np.repeat(np.cumsum(n) - n, n)
                if not len(docs):
                    continue
                word = begin + first[docs]
                views = np.lib.stride_tricks.sliding_window_view(inner, wide)
                anchor = word + np.argmin(views, axis=1)[word]
                new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (docs[1:] != docs[:-1])]))
                marks = whole[word].view(np.uint8).reshape(-1, 8)[:, :MARK_BYTES]
                offsets = np.concatenate([new, [len(docs)]]).astype(np.int32) * MARK_BYTES
                yield pa.RecordBatch.from_arrays([
                    pa.array(inner[anchor[new]].view(np.int64)), pa.array(ids[at : at + 256][docs[new]].astype(np.int64)),
                    pa.array(begin[new].astype(np.int32)), pa.array((anchor[new] - word[new]).astype(np.int8)),
                    pa.Array.from_buffers(pa.binary(), len(new), [None, pa.py_buffer(offsets), pa.py_buffer(marks.tobytes())]),
                ], ["anchor", "doc", "start", "lead", "marks"])

    return run


def _recurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows whose anchor stands more than once, from rows sorted by anchor."""
    held = None
    for batch in _with_end(batches):
        if batch is not None:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        elif held is None:
            return
        else:
            table = held
        anchor = table["anchor"].to_numpy()
        same = anchor[1:] == anchor[:-1]
        keep = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        # The last row waits for the next batch, and the one before it stands in as its neighbour.
        skip = int(held is not None and len(held) == 2)
        until = len(anchor) if batch is None else len(anchor) - 1
        held = table.slice(max(0, len(anchor) - 2)) if batch is not None else None
        rows = np.flatnonzero(keep[skip:until]) + skip
        if not len(rows):
            continue
        part = table.take(pa.array(rows)).combine_chunks()
        n = part["marks"].combine_chunks() if isinstance(part["marks"], pa.ChunkedArray) else part["marks"]
        sizes = np.asarray([len(x) // MARK_BYTES for x in n.to_pylist()])
        marks = np.zeros((sizes.sum(), 8), np.uint8)
        marks[:, :MARK_BYTES] = np.frombuffer(b"".join(n.to_pylist()), np.uint8).reshape(-1, MARK_BYTES)
        marks = marks.view(np.uint64).ravel()
        row = np.repeat(np.arange(len(rows)), sizes)
        step = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        lead = part["lead"].to_numpy()[row].astype(np.int64) - step
        key = mix(part["anchor"].to_numpy()[row].view(np.uint64) + mix(marks * np.uint64(64) + lead.astype(np.uint64)))
        yield pa.RecordBatch.from_arrays([
            pa.array(key.view(np.int64)), pa.array(part["doc"].to_numpy()[row]), pa.array((part["start"].to_numpy()[row] + step).astype(np.int32)),
        ], ["window", "doc", "start"])


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    for batch in batches:
        if batch.num_rows:
            yield batch
    yield None


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window but its earliest, with the earliest's place, from rows sorted by window, document and start."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        window, doc, start = (batch.column(i).to_numpy() for i in range(3))
        if last is not None:
            window, doc, start = (np.concatenate([[a], b]) for a, b in zip(last, (window, doc, start)))
        new = np.concatenate([[True], window[1:] != window[:-1]])
        owner = np.flatnonzero(new)[np.cumsum(new) - 1]
        last = window[-1], doc[owner[-1]], start[owner[-1]]
        later = ~new
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (doc[later], start[later], doc[owner][later], start[owner][later])], ["doc", "start", "in_doc", "in_start"]
        )


def _phrase_texts(window: int):
    """Texts of the asked-for windows of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                raw, starts, ends, _, _ = word_table(batch.column("text").slice(i, 1))
                words = [raw[a:b].tobytes() for a, b in zip(starts, ends)]
                asked = batch.column("asked")[i].as_py()
                yield pa.RecordBatch.from_arrays([
                    pa.array([batch.column("doc")[i].as_py()] * len(asked), pa.int64()), pa.array(asked, pa.int32()),
                    pa.array([b" ".join(words[x : x + window]).decode() for x in asked], pa.string()),
                ], ["in_doc", "in_start", "phrase"])

    return run


def _cut(window: int):
    """Streams documents through an automaton of the phrases that each batch of them may hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 64):
                batch = whole.slice(at, 64)
                automaton, first = ahocorasick.Automaton(), {}
                for found in batch.column("found").to_pylist():
                    for x in found or ():
                        place = x["in_doc"], x["in_start"]
                        first[x["phrase"]] = min(first.get(x["phrase"], place), place)
                for phrase, place in first.items():
                    automaton.add_word(f" {phrase} ", (place, len(phrase) + 2))
                if first:
                    automaton.make_automaton()
                n_words, n_removed, kept, cleaned = [], [], [], []
                for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist()):
                    raw, starts, ends, _, _ = word_table(pa.array([text], pa.string()))
                    words = [raw[a:b].tobytes().decode() for a, b in zip(starts, ends)]
                    gone = np.zeros(len(words) + 1, np.int64)
                    if first and words:
                        line = f" {' '.join(words)} "
                        begins = np.cumsum([0, *(len(w) + 1 for w in words)])
                        for end, (place, size) in automaton.iter(line):
                            start = int(np.searchsorted(begins, end + 1 - size))
                            if (doc, start) > place:
                                gone[start] += 1
                                gone[start + window] -= 1
                    stay = np.cumsum(gone)[:-1] == 0 if len(words) else np.zeros(0, bool)
                    n_words.append(len(words))
                    n_removed.append(int(len(words) - stay.sum()))
                    kept.append(" ".join([w for w, s in zip(words, stay) if s]))
                    cleaned.append(_without(text, raw, starts, stay))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string()), pa.array(cleaned, pa.string()),
                ], ["doc", "n_words", "n_removed", "kept_words", "cleaned"])

    return run


def _without(text: str | None, raw: np.ndarray, starts: np.ndarray, stay: np.ndarray) -> str | None:
    """The text without removed words and the white space after each; untouched if none goes."""
    if stay.all():
        return text
    bounds = [*starts.tolist(), len(raw)]
    return b"".join([raw[a:b].tobytes() for a, b, s in zip(bounds, bounds[1:], stay) if s]).decode()


def remove_repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", window: int = 20) -> DataFrame:
    """(key, n_words, n_removed, kept_words, cleaned) for every document.

    A word goes if a window of ``window`` words over it also starts earlier: in a
    document with a smaller key, or before it in the same one. ``kept_words``
    joins what stays with single spaces; ``cleaned`` keeps its own white space.
    Keys are unique integers. Null and short texts stay as they are; an empty
    table gives an empty result.
    """
    own = documents.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    anchors = own.mapInArrow(_anchored(window, min(INNER, window)), "anchor long, doc long, start int, lead byte, marks binary")
    windows = anchors.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_recurring, "window long, doc long, start int")
    later = windows.sortWithinPartitions("window", "doc", "start").mapInArrow(_later, "doc long, start int, in_doc long, in_start int")
    # Of each unbroken run of repeated windows, every ``window``-th and the last cover all its words.
    runs = later.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "in_doc", "in_start"))).alias("w"))
    covering = stored(runs.select("doc", F.explode(F.filter("w", lambda x, i: (
        (F.pmod(x["start"], F.lit(window)) == 0)
        | F.coalesce(F.get("w", i + 1)["start"] != x["start"] + 1, F.lit(True))
        | F.coalesce(F.get("w", i - 1)["start"] != x["start"] - 1, F.lit(True))
    ))).alias("x")).select("doc", "x.in_doc", "x.in_start"), "passages")
    # A passage with any number of copies is read once, from its earliest document.
    asked = covering.groupBy(F.col("in_doc").alias("doc")).agg(F.collect_set("in_start").alias("asked"))
    phrases_at = own.join(asked, "doc").select("doc", "text", "asked").mapInArrow(_phrase_texts(window), "in_doc long, in_start int, phrase string")
    texts = covering.join(phrases_at, ["in_doc", "in_start"])
    found = texts.groupBy("doc").agg(F.collect_list(F.struct("phrase", "in_doc", "in_start")).alias("found"))
    return (
        own.join(found, "doc", "left").select("doc", "text", "found")
        .mapInArrow(_cut(window), "doc long, n_words long, n_removed long, kept_words string, cleaned string")
        .withColumnRenamed("doc", key)
    )
