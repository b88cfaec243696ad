"""Words of whole Arrow text columns as numpy arrays: bounds and 64-bit hashes.

A word is a run of bytes other than space and the controls 9 to 13. All work is
on the UTF-8 bytes of a whole batch at once, without a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
#: All of ASCII but letters and digits, for terms of a search.
SYMBOLS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array, most_bytes: int = 1 << 19) -> Iterator[pa.Array]:
    """``texts`` in parts of at most ``most_bytes``, since a word table needs many bytes for each byte of text; a longer text is a part of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        begin, full = at, (ends[at - 1] if at else 0) + most_bytes
        at = max(begin + 1, int(np.searchsorted(ends, full, "right")))
        yield texts.slice(begin, at - begin)


def word_table(texts: pa.Array, lower: bool = False, between: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, starts, ends, hashes, first word of each text) of a string column; null has no words. ``between`` marks the bytes that part words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = pa.concat_arrays([texts]).buffers()
    offsets = np.frombuffer(offsets, np.int64)[: len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~between[raw]
    # A text's first byte starts a word even if the text before ends in one.
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside])[: len(raw)] & ~edge[: len(raw)]
    after = np.concatenate([inside[1:], [False]])[: len(raw)] & ~edge[1:]
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    if lower:
        raw = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)
    # A word's hash is its part of a running sum, moved back to its start.
    sums = np.concatenate([[np.uint64(0)], np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(raw)), dtype=np.uint64)])
    hashes = mix((sums[ends] - sums[starts]) * _powers(INVERSE, len(raw) + 1)[starts])
    return raw, starts, ends, hashes, np.searchsorted(starts, offsets)


def phrases(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each word on; the last ``n - 1`` words start none."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        out = out * BASE + hashes[i : len(hashes) - n + 1 + i]
    return mix(out)
