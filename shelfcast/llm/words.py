"""Locating and hashing words in whole Arrow batches of texts.

A word is a run of bytes other than space and the control characters 9 to 13;
any other character, other Unicode spaces included, belongs to a word. All
functions work on the UTF-8 bytes of a batch at once, so the cost per word is
a few NumPy operations, not Python calls.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20  # texts are worked on in slices of about this many bytes; working memory is some 50 times that

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_POWERS_STEP = 5 << 19  # tables of powers have multiples of this size, so that slices of like size share one


@dataclass
class Words:
    """The words of several texts, each followed by one space in ``data``."""

    data: np.ndarray  # uint8
    start: np.ndarray  # of each word in data, and the end of data
    first: np.ndarray  # each text's first word, and the number of words

    @property
    def text(self) -> np.ndarray:
        """For each word, the text it is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column (null: empty) and where each text starts, with the end."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string()).cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``max_bytes`` of text each; a longer text stays whole."""
    if not batch.num_rows:
        return
    pa.default_memory_pool().release_unused()  # what the batch before took would else stay with the worker
    _, offsets = text_bytes(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[begin] + max_bytes, "right")) - 1
        end = min(max(end, begin + 1), batch.num_rows)
        yield batch.slice(begin, end - begin)
        begin = end


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``data``, and the first word of each text (with the number of words)."""
    solid = ~_SPACE[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    filled = np.flatnonzero(np.diff(offsets))
    at = offsets[filled]
    begins[at] = solid[at]
    at = offsets[filled + 1] - 1
    ends[at] = solid[at]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(start, offsets)


def words_of(texts: pa.Array) -> Words:
    """The words of a string column, joined by single spaces."""
    data, offsets = text_bytes(texts)
    start, end, first = find_words(data, offsets)
    place = np.zeros(len(start) + 1, np.int64)
    np.cumsum(end - start + 1, out=place[1:])
    in_word = np.ones(place[-1], bool)
    in_word[place[1:] - 1] = False
    joined = np.full(place[-1], 32, np.uint8)
    joined[in_word] = data[~_SPACE[data]]
    return Words(joined, place, first)


def spans(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Every index of the spans that begin at ``start`` and have ``size`` elements, one span after the other."""
    total = int(size.sum())
    if not total:
        return np.zeros(0, np.int64)
    return np.arange(total) + np.repeat(start - (np.cumsum(size) - size), size)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def row(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, out=out)

    return row(_BASE), row(pow(_BASE, -1, 1 << 64))


class SpanHashes:
    """64-bit hashes of spans of bytes; a hash depends on the span's content alone."""

    def __init__(self, data: np.ndarray):
        self.size = (len(data) // _POWERS_STEP + 1) * _POWERS_STEP
        self.total = np.zeros(len(data) + 1, np.uint64)
        terms = data.astype(np.uint64)
        terms += np.uint64(1)
        terms *= _powers(self.size)[0][: len(data)]
        np.cumsum(terms, out=self.total[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.total[end] - self.total[start]) * _powers(self.size)[1][start])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def same_spans(data: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the ``size`` bytes from ``a`` equal those from ``b``, span by span (sizes above zero)."""
    out = np.ones(len(a), bool)
    step = max(1, int((1 << 20) // max(1, size.max(initial=1))))
    for i in range(0, len(a), step):
        part = slice(i, i + step)
        equal = data[spans(a[part], size[part])] == data[spans(b[part], size[part])]
        out[part] = np.logical_and.reduceat(equal, np.cumsum(size[part]) - size[part])
    return out
