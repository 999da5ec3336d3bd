"""Words of Arrow text columns as flat numpy arrays: offsets, 64-bit hashes, n-gram hashes.

Texts are handled as UTF-8 bytes in chunks of about a megabyte that never cut a text, so
memory stays bounded by the chunk or by the longest single text. A word hash is a polynomial over
random byte values, read off one running sum; n-grams are hashed over word hashes the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
WHITE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: All ASCII characters but letters and digits part words; bytes beyond ASCII belong to them.
NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i up to at least n."""
    if base not in _powers or len(_powers[base][0]) <= n:
        size = max(n + 1, CHUNK_BYTES + 1)
        _powers[base] = tuple(
            np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, x, np.uint64)]), dtype=np.uint64)
            for x in (base, pow(base, -1, 2**64))
        )
    return _powers[base]


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int = 0) -> np.ndarray:
    """Hash of values[start:end] for each pair; base picks one of two independent hashes."""
    power, inverse = _power_tables(_BASES[base], len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of the texts rows[0]:rows[1] of a batch."""

    rows: tuple[int, int]
    data: np.ndarray  #: the texts' bytes, end to end
    start: np.ndarray  #: first byte of each word
    end: np.ndarray  #: byte after each word
    first: np.ndarray  #: index of each text's first word, and the number of words at the end

    def hashes(self, start: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """Hashes of the words, or of the bytes from each start to its end."""
        return span_hashes(_BYTE_VALUES[self.data], self.start if start is None else start, self.end if end is None else end)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        """Each word's text, counted from rows[0]."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def read_words(column: pa.Array, lower: bool = False, separators: np.ndarray = WHITE) -> Iterator[Words]:
    """The column's words, a chunk of whole texts at a time."""
    data, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        part, at = data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        part = LOWER[part] if lower else part
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~separators[part]
        begins = np.zeros(len(part) + 1, bool)
        begins[at] = True  # a text's first byte never continues a word
        start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | begins[:-1]))
        end = np.flatnonzero(inside[1:-1] & (~inside[2:] | begins[1:])) + 1
        yield Words((row, stop), part, start, end, np.searchsorted(start, at))
        row = stop


def ngrams(words: Words, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every run of n words; a shorter text that has words is one run."""
    counts = words.counts()
    runs = np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), runs)
    start = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + words.first[text]
    return span_hashes(hashes, start, np.minimum(start + n, words.first[text + 1])), text


def kept_texts(words: Words, gone: np.ndarray) -> Iterator[bytes]:
    """Each text's words that aren't gone, joined by one space."""
    kept = np.flatnonzero(~gone)
    if not len(kept):
        yield from [b""] * (len(words.first) - 1)
        return
    length = words.end[kept] - words.start[kept] + 1
    stop = np.cumsum(length)
    out = np.full(stop[-1], 32, np.uint8)
    source = np.arange(stop[-1]) - np.repeat(stop - length - words.start[kept], length)
    is_letter = np.ones(stop[-1], bool)
    is_letter[stop - 1] = False
    out[is_letter] = words.data[source[is_letter]]
    joined, edge = out.tobytes(), np.append(0, stop)[np.searchsorted(kept, words.first)].tolist()
    for a, b in zip(edge, edge[1:]):
        yield joined[a : max(a, b - 1)]
