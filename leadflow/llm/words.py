"""Words of whole texts as arrays: positions and 64-bit hashes for an Arrow batch at a time.

A word is a run of bytes other than the space and the characters from tab to carriage return. All
functions work on whole texts; a null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in groups of about this many bytes, which bounds the size of temporary arrays.
GROUP_BYTES = 500_000
#: Values that are hashed at a time, about. Longer texts and words are hashed in several steps.
STRETCH = 1 << 16

_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True

_MIX = np.random.default_rng(20_240_117)
_BYTE = _MIX.integers(1, 2**63, 256, dtype=np.uint64)
#: 3 modulo 8: words that differ only in the order of their letters then differ in at least 56 bits' worth.
_BASE = np.uint64(0x9E3779B97F4A7C13)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))

#: The byte values with A-Z mapped to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, 2 * STRETCH + 1), _powers(_BASE_INVERSE, 2 * STRETCH + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _long_run(values: np.ndarray, table: np.ndarray | None) -> int:
    total, scale = 0, 1
    for at in range(0, len(values), STRETCH):
        part = values[at : at + STRETCH]
        part = part if table is None else table[part]
        total += int(np.sum(part * _UP[: len(part)], dtype=np.uint64)) * scale
        scale = scale * pow(int(_BASE), STRETCH, 2**64) % 2**64
    return total % 2**64


def hash_runs(values: np.ndarray, start: np.ndarray, end: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """Rabin-Karp hash of ``values[start:end]`` for each run; both rise. ``table`` maps the values first."""
    out, i = np.zeros(len(start), np.uint64), 0
    while i < len(start):
        a = start[i]
        j = int(np.searchsorted(end, a + 2 * STRETCH, "right"))
        if j <= i:
            out[i] = _long_run(values[a : end[i]], table)
            i += 1
            continue
        part = values[a : end[j - 1]]
        part = part if table is None else table[part]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _UP[: len(part)], out=sums[1:])
        first = start[i:j] - a
        out[i:j] = (sums[end[i:j] - a] - sums[first]) * _DOWN[first]
        i = j
    return mix(out)


def sorting(keys: np.ndarray) -> np.ndarray:
    """The stable order that sorts 64-bit keys.

    Sorting plain numbers is many times as fast as sorting positions. The lowest bits of each key therefore
    give way to its position, and the few keys that differ only in those bits are put right afterwards.
    """
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    order = np.sort((keys & ~low) | np.arange(len(keys), dtype=np.uint64)) & low
    order = order.astype(np.int64)
    ordered = keys[order]
    if (ordered[1:] < ordered[:-1]).any():
        order = order[np.argsort(ordered, kind="stable")]
    return order


def distinct(keys: np.ndarray) -> np.ndarray:
    """The distinct keys in rising order."""
    keys = np.sort(keys)
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in rising order, the place of the first of each, and the number of each key's group."""
    if not len(keys):
        return keys, np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = sorting(keys)
    ordered = keys[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    group = np.empty(len(keys), np.int64)
    group[order] = np.cumsum(new) - 1
    return ordered[new], order[new], group


@dataclass
class Words:
    """Words of some texts in order: text number, first byte, byte after the last, and hash."""

    data: np.ndarray
    edges: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.edges) - 1

    @property
    def first(self) -> np.ndarray:
        """Number of the first word of each text, and at the end the number of words."""
        return np.searchsorted(self.text, np.arange(self.texts + 1))


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of texts end to end, and the edges between texts. A null text is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
    return data, edges - edges[0]


def find_words(texts: pa.Array, fold: np.ndarray | None = None, spaces: np.ndarray = _SPACES,
               cuts: Callable[[np.ndarray], np.ndarray] | None = None) -> Words:
    """Find and hash the words of texts.

    fold maps byte values first; spaces marks the separating bytes; cuts says of each byte but the
    first whether a new word starts there in any case.
    """
    data, edges = byte_view(texts)
    if fold is not None:
        data = fold[data]
    inside = ~spaces[data]
    before = np.empty(len(data), bool)
    before[:1] = False
    before[1:] = inside[:-1]
    inner = edges[1:-1]
    before[inner[inner < len(data)]] = False
    if cuts is not None and len(data):
        before[1:] &= ~cuts(data)
    start = np.flatnonzero(inside & ~before)
    after = np.empty(len(data), bool)
    after[-1:] = False
    after[:-1] = inside[1:] & before[1:]
    end = np.flatnonzero(inside & ~after) + 1
    hashes = hash_runs(data, start, end, _BYTE)
    return Words(data, edges, np.searchsorted(edges, start, "right") - 1, start, end, hashes)


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hash of every window of n words within one text, and the number of its first word."""
    total = len(words.hash)
    if total < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(words.text[: total - n + 1] == words.text[n - 1 :])
    return hash_runs(words.hash, at, at + n), at


def groups(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about GROUP_BYTES of text; a longer text is a run of its own."""
    if not batch.num_rows:
        return
    _, edges = byte_view(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(edges, edges[first] + GROUP_BYTES, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last
