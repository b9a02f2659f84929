"""Words and word shingles of whole texts as 64-bit keys, computed for many texts at once.

Texts arrive as Arrow string columns. All separators used here are ASCII, so
words are found on the UTF-8 bytes without decoding them. Equal words always
get equal keys; two different words share a key with a chance of about 2^-60.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest slice seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __reduce__(self) -> tuple:
        return _Powers, ()

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up = _powers(_BASE, n)
            self.down = _powers(pow(_BASE, -1, 1 << 64) & _MASK, n)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


class WordRule:
    """Which bytes make up words, and how letters are folded before comparison.

    separators: the ASCII bytes between words; A-Z always count as a-z.
    fold_latin: also fold the accented capitals of Latin-1 (U+00C0 to U+00DE).
    """

    def __init__(self, separators: Iterable[int], fold_latin: bool = False) -> None:
        self.inside = np.ones(256, dtype=bool)
        self.inside[list(separators)] = False
        fold = np.arange(256)
        fold[0x41:0x5B] += 0x20
        self.keys = _BYTE_KEYS[fold]
        self.fold_latin = fold_latin


#: Words between white space.
SPACED = WordRule([0x20, *range(0x09, 0x0E)])
#: Words of ASCII letters and digits and of any other non-ASCII characters.
ALPHANUMERIC = WordRule([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: The same, with accented capitals folded.
FOLDED = WordRule([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)], fold_latin=True)


@dataclass
class Words:
    """keys: one per word; text i has the words bounds[i] to bounds[i + 1].

    starts and ends are the words' byte positions in data.
    """

    keys: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, rule: WordRule) -> Words:
    """Words of the texts that lie at offsets[i] to offsets[i + 1] of data."""
    n = len(data)
    if not n:
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(offsets), dtype=np.int64), none, none)
    if rule.fold_latin:
        after = np.flatnonzero(data[:-1] == 0xC3) + 1
        after = after[(data[after] >= 0x80) & (data[after] <= 0x9E) & (data[after] != 0x97)]
        if len(after):
            data = data.copy()
            data[after] += 0x20
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = rule.inside[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < n)]
    first[borders] = inside[borders + 1]
    last[borders - 1] = inside[borders]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _POWERS.upto(n)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(rule.keys[data] * up, out=total[1:])
    keys = mix((total[ends] - total[starts]) * down[starts])
    return Words(keys, np.searchsorted(starts, offsets), starts, ends)


def shingle_keys(keys: np.ndarray, n: int) -> np.ndarray:
    """Keys of the n-word shingles that start at each word (the last n - 1 words start none)."""
    count = len(keys) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = keys[:count].copy()
    for i in range(1, n):
        out *= np.uint64(_BASE)
        out += keys[i : i + count]
    return mix(out)


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A string column with missing texts as empty ones."""
    column = batch.column(batch.schema.get_field_index(name))
    return pc.fill_null(column, "") if column.null_count else column


def byte_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of consecutive texts of about `limit` bytes together (a longer text stands alone).

    Yields the index of the first text, the run's bytes, and the offsets of its texts in them.
    """
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        end = min(end, len(texts))
        yield at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end
