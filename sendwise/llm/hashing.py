"""Vectorised words and hashes over Arrow text columns, shared by the text operators.

Everything here works on whole Arrow batches: a word is a run of bytes other than
the space and U+0009-U+000D, with A-Z lower-cased, and is represented by a 64-bit
hash. No Python object is made per word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
CHUNK_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.empty(n, U64)
    out[0] = 1
    done = 1
    while done < n:
        k = min(done, n - done)
        out[done : done + k] = out[:k] * U64(pow(base, done, 1 << 64))
        done += k
    return out


_tables: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""
    if len(_tables.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        _tables["up"] = _powers(_STEP, size)
        _tables["down"] = _powers(pow(_STEP, -1, 1 << 64), size)
    return _tables["up"], _tables["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


_CODES = mix(np.arange(1, 257, dtype=U64) * U64(_STEP)) | U64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_WORD_CODES = _CODES.copy()
_WORD_CODES[65:91] = _CODES[97:123]
# Punctuation, symbols, separators and control characters; code points from 0x20000 on are letters.
_MARKS = np.array([c[0] in "PSZ" or c in ("Cc", "Cf") for c in map(unicodedata.category, map(chr, range(0x20000)))])


def text_chunks(column: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES, rows: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, data, offsets)`` for runs of at most ``rows`` rows and about ``limit`` bytes of UTF-8; null is empty.

    A single longer text forms its own run, so memory follows the longest text.
    """
    arrays = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    first = 0
    for array in arrays:
        array = array.cast(pa.large_string()).fill_null("")
        if len(array) == 0:
            continue
        _, offset_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[array.offset : array.offset + len(array) + 1]
        data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None and data_buffer.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(array):
            end = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
            end = min(max(end, at + 1), at + rows, len(array))
            yield first + at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
            at = end
        first += len(array)


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """A 64-bit hash of each byte range ``[start, end)``, independent of where it stands."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(codes[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of all words in reading order, and the number of words of each text."""
    if len(data) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets) - 1, np.int64)
    inside = ~_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.empty(len(data), bool)
    before[0] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    after = np.empty(len(data), bool)
    after[-1] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in reading order, and the number of words of each text."""
    starts, ends, counts = word_spans(data, offsets)
    return segment_hashes(data, starts, ends, _WORD_CODES), counts


def _in_marks(data: np.ndarray) -> np.ndarray:
    """Whether each byte of UTF-8 text belongs to a mark, that is, to no letter, digit or accent."""
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    out = _MARKS[padded] & (padded < 0x80)
    lead = np.flatnonzero(data >= 0xC0)
    width = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
    code = data[lead] & (0x7F >> width)
    for k in range(1, 4):
        code = np.where(width > k, code << 6 | padded[lead + k] & 0x3F, code)
    marks = _MARKS[np.minimum(code, len(_MARKS) - 1)]
    for k in range(4):
        out[lead[marks & (width > k)] + k] = True
    return out[: len(data)]


def bare_word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``word_spans``, but without the marks around each word; a word of marks alone stays as it is."""
    starts, ends, counts = word_spans(data, offsets)
    kept = ~_in_marks(data)
    before = np.concatenate([[0], np.cumsum(kept)])
    at, low, high = np.flatnonzero(kept), before[starts], before[ends]
    some = high > low
    starts[some], ends[some] = at[low[some]], at[high[some] - 1] + 1
    return starts, ends, counts


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges as of words: A-Z count as a-z."""
    return segment_hashes(data, starts, ends, _WORD_CODES)


def bare_word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``word_hashes``, but for words without the marks around them."""
    starts, ends, counts = bare_word_spans(data, offsets)
    return span_hashes(data, starts, ends), counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size``-word window of each text, and the text each belongs to.

    A text with fewer words gives its whole sequence as one shingle; a text without words gives none.
    """
    ends = np.cumsum(counts)
    starts = ends - counts
    owner = np.repeat(np.arange(len(counts)), counts)
    total = np.zeros(len(words), U64)
    for k in range(size):
        shifted = np.zeros(len(words), U64)
        if k < len(words):
            shifted[: len(words) - k] = words[k:]
        inside = np.arange(len(words)) + k < ends[owner]
        total = np.where(inside, total * U64(0xD6E8FEB86659FD93) + shifted, total)
    position = np.arange(len(words)) - starts[owner]
    keep = (position + size <= counts[owner]) | (position == 0)
    return mix(total[keep]), owner[keep]


class HashTable:
    """A fixed map from 64-bit hashes to dense ids ``0..n-1``, looked up for whole arrays at once."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.asarray(keys, U64)
        bits = max(4, int(len(self.keys) * 3).bit_length())
        self.mask = U64((1 << bits) - 1)
        self.slots = np.full(1 << bits, -1, np.int32)
        left = np.arange(len(self.keys), dtype=np.int32)
        at = self.keys & self.mask
        self.rounds = 0
        while len(left):
            self.rounds += 1
            free = self.slots[at] < 0
            self.slots[at[free]] = left[free]
            lost = self.slots[at] != left
            left, at = left[lost], (at[lost] + U64(1)) & self.mask

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The id of each hash, or -1."""
        out = np.full(len(hashes), -1, np.int32)
        if not len(self.keys) or not len(hashes):
            return out
        at = hashes & self.mask
        found = self.slots[at]
        hit = (found >= 0) & (self.keys[found] == hashes)
        out[hit] = found[hit]
        left = np.flatnonzero((found >= 0) & ~hit)
        at = at[left]
        for _ in range(self.rounds - 1):
            if not len(left):
                break
            at = (at + U64(1)) & self.mask
            found = self.slots[at]
            hit = (found >= 0) & (self.keys[found] == hashes[left])
            out[left[hit]] = found[hit]
            rest = (found >= 0) & ~hit
            left, at = left[rest], at[rest]
        return out
