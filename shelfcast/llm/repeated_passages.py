"""Removing passages that already occur in an earlier document, found by super-k-mers.

A window is ``WINDOW`` consecutive words. Its minimiser is the smallest hash
of the word pairs in it, so neighbouring windows mostly share one. Consecutive
windows that do travel as one packed string, with the words they overlap in
stored once, to the bucket of their minimiser. Equal windows always meet
there; sorting the bucket's windows finds the smallest ``doc_id`` of each, and
the others are repeats.

Some word pairs are so frequent that the windows they lead would fill many
buckets, the more the larger the input. A sample of the texts tells which.
Their windows go by their smallest hash of a longer span instead, and where
that is as frequent, by the hash of the whole window.

Copies of a string within one slice of the input are settled before anything
is sent: only the one with the smallest ``doc_id`` travels. A passage that
very many documents share therefore reaches its bucket about once a slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.words import SpanHashes, Words, same_spans, slices, spans, words_of
from shelfcast.session import ship_package

WINDOW = 13  # words
SLICE_BYTES = 4 << 20  # of text that is packed at once; the more, the fewer copies travel
BUCKET_BYTES = 4 << 20  # packed strings per bucket, about
SAMPLE_BYTES = 16 << 20  # of text in which frequent minimisers are looked for; it only decides how windows are dealt
RUN = np.dtype([("doc", "<i8"), ("text_key", "<i2"), ("word", "<i4"), ("words", "<i4")])
REPEATS = "doc_id long, text_key short, begin int, end int"
ZSTD = pa.Codec("zstd", compression_level=6)


def _span_sizes(window: int) -> tuple[int, ...]:
    """Words of the spans whose smallest hash leads a window: at first, and where that one is too frequent."""
    return min(2, window), window // 2 + 1, window


def _lowest(words: Words, hashes: SpanHashes, begin: np.ndarray, size: int, window: int) -> np.ndarray:
    """The smallest hash of a span of ``size`` words in each window that starts at ``begin``."""
    low = hashes(words.start[begin], words.start[begin + size])
    for step in range(1, window - size + 1):
        low = np.minimum(low, hashes(words.start[begin + step], words.start[begin + step + size]))
    return low


def _minimisers(words: Words, hashes: SpanHashes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and minimiser of every window."""
    size = _span_sizes(window)[0]
    low = hashes(words.start[:-size], words.start[size:])
    left, reach = window - size + 1, 1  # the minimum over `reach` spans grows to one over `left` spans
    while reach < left:
        step = min(reach, left - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    begin = np.arange(len(low))
    whole = words.text[begin] == words.text[begin + window - 1]
    return begin[whole], low[whole]


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def frequent_minimisers(docs: DataFrame, total: int, window: int, buckets: int) -> np.ndarray:
    """Minimisers, in order, whose windows alone would fill a bucket; estimated from a sample of the ``total`` bytes of text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part.column("text"))
                if len(words.start) <= window:
                    continue
                hashes = SpanHashes(words.data)
                begin, low = _minimisers(words, hashes, window)
                keys, counts = [None], [len(low)]
                for found in (low, _lowest(words, hashes, begin, _span_sizes(window)[1], window)):
                    key, n = np.unique(found, return_counts=True)
                    often = 4 * buckets * n > len(low)  # the others are hardly frequent in the whole sample
                    keys += key[often].view(np.int64).tolist()
                    counts += n[often].tolist()
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(counts, pa.int64())], ["key", "n"])

    sample = docs.where("text IS NOT NULL").select("text").sample(min(1.0, SAMPLE_BYTES / max(1, total)), seed=1)
    seen = dict(sample.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n")).collect())
    windows = seen.pop(None, 0)
    return np.sort(np.array([key for key, n in seen.items() if n * buckets > windows], np.int64).view(np.uint64))


def _pack(part: pa.RecordBatch, window: int, buckets: int, frequent: np.ndarray) -> pa.RecordBatch | None:
    """One row per bucket with the super-k-mers of a slice of documents; bucket -1 has repeats found already."""
    words = words_of(part.column("text"))
    if len(words.start) <= window:
        return None
    hashes = SpanHashes(words.data)
    begin, low = _minimisers(words, hashes, window)
    if not len(begin):
        return None
    for size in _span_sizes(window)[1:]:
        again = np.flatnonzero(_among(low, frequent))
        low[again] = _lowest(words, hashes, begin[again], size, window)
    head = np.flatnonzero(np.r_[True, (low[1:] != low[:-1]) | (begin[1:] != begin[:-1] + 1)])
    runs = np.zeros(len(head), RUN)
    first = begin[head]
    text = words.text[first]
    runs["doc"], runs["text_key"] = (part.column(c).to_numpy()[text] for c in ("doc_id", "text_key"))
    runs["word"] = first - words.first[text]
    runs["words"] = np.diff(np.r_[head, len(begin)]) + window - 1
    start = words.start[first]
    size = words.start[first + runs["words"]] - start
    bucket = (low[head] % np.uint64(buckets)).astype(np.int64)

    content = hashes(start, start + size)
    order = np.lexsort((runs["doc"], content))
    fresh = np.r_[True, content[order][1:] != content[order][:-1]]
    earliest = np.empty_like(order)
    earliest[order] = order[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
    copy = np.flatnonzero((runs["doc"] > runs["doc"][earliest]) & (size == size[earliest]))
    copy = copy[same_spans(words.data, start[copy], start[earliest[copy]], size[copy])]
    travels = np.ones(len(runs), bool)
    travels[copy] = False
    sent = np.flatnonzero(travels)
    sent = sent[np.argsort(bucket[sent], kind="stable")]
    edges = np.r_[0, np.flatnonzero(np.diff(bucket[sent])) + 1, len(sent)]
    rows = []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        own = sent[a:b]
        rows.append((int(bucket[own[0]]), _packed(runs[own]), words.data[spans(start[own], size[own])].tobytes()))
    if len(copy):
        rows.append((-1 - int(runs["doc"][copy[0]] % buckets), _packed(runs[copy]), b""))
    bucket, *packed = zip(*rows, strict=True)
    columns = [pa.array(bucket, pa.int64())]
    for values in packed:
        columns += [pa.array([ZSTD.compress(x, asbytes=True) for x in values], pa.binary()), pa.array([len(x) for x in values], pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "runs", "runs_size", "text", "text_size"])


def _packed(runs: np.ndarray) -> bytes:
    """Field by field, as neighbours are alike."""
    return b"".join(np.ascontiguousarray(runs[name]).tobytes() for name in RUN.names)


def _unpacked(data: bytes) -> np.ndarray:
    runs, at = np.zeros(len(data) // RUN.itemsize, RUN), 0
    for name in RUN.names:
        runs[name] = np.frombuffer(data, RUN[name], len(runs), at)
        at += RUN[name].itemsize * len(runs)
    return runs


def _repeats(table: pa.Table, window: int) -> pa.Table:
    """The word ranges of one bucket that repeat windows of earlier documents."""

    def unpack(column: str) -> list[bytes]:
        values = zip(table.column(column).to_pylist(), table.column(f"{column}_size").to_pylist(), strict=True)
        return [ZSTD.decompress(x, n, asbytes=True) for x, n in values]

    runs = np.concatenate([_unpacked(x) for x in unpack("runs")])
    if table.column("bucket")[0].as_py() < 0:
        return _ranges(runs, runs["word"], runs["word"] + runs["words"])
    data = np.frombuffer(b"".join(unpack("text")), np.uint8)
    word = np.r_[0, np.flatnonzero(data == 32) + 1]
    count = runs["words"].astype(np.int64)
    windows = count - window + 1
    begin = spans(np.cumsum(count) - count, windows)
    run = np.repeat(np.arange(len(runs)), windows)
    start, size = word[begin], word[begin + window] - word[begin]
    key = SpanHashes(data)(start, start + size)
    order = np.argsort(key, kind="stable")
    fresh = np.r_[True, key[order][1:] != key[order][:-1]]
    head = order[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
    other = np.flatnonzero(head != order)
    differs = size[order[other]] != size[head[other]]
    same = other[~differs]
    if differs.any() or not same_spans(data, start[order[same]], start[head[same]], size[order[same]]).all():
        # Different windows with one hash: tell them apart by their words.
        text = [data[a : a + n].tobytes() for a, n in zip(start.tolist(), size.tolist(), strict=True)]
        key = np.unique(np.array(text, object), return_inverse=True)[1]
        order = np.argsort(key, kind="stable")
        fresh = np.r_[True, key[order][1:] != key[order][:-1]]
    doc = runs["doc"][run]
    earliest = np.empty_like(doc)
    earliest[order] = np.minimum.reduceat(doc[order], np.flatnonzero(fresh))[np.cumsum(fresh) - 1]
    again = np.flatnonzero(doc > earliest)
    if not len(again):
        return _ranges(runs[:0], runs["word"][:0], runs["word"][:0])
    # Consecutive repeated windows of a run make one range.
    new = np.r_[True, (again[1:] != again[:-1] + 1) | (run[again][1:] != run[again][:-1])]
    first, last = again[new], again[np.r_[np.flatnonzero(new)[1:] - 1, len(again) - 1]]
    offset = np.cumsum(windows) - windows
    at = runs["word"][run[first]] - offset[run[first]]
    return _ranges(runs[run[first]], first + at, last + at + window)


def _ranges(runs: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Table:
    columns = [runs["doc"], runs["text_key"], begin.astype(np.int32), end.astype(np.int32)]
    return pa.table([pa.array(np.ascontiguousarray(c)) for c in columns], ["doc_id", "text_key", "begin", "end"])


def packed_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The windows of all texts as packed strings, dealt over as many buckets as their size needs."""
    ship_package(docs.sparkSession)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + 3 * total // BUCKET_BYTES
    frequent = frequent_minimisers(docs, total, window, buckets)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                if (rows := _pack(part, window, buckets, frequent)) is not None:
                    yield rows

    packed = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text_key", "text")
    return packed.mapInArrow(pack, "bucket long, runs binary, runs_size long, text binary, text_size long")


def repeated_ranges(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word ranges (``begin`` to before ``end``) covered by windows that also start in a document with a smaller id.

    Takes ``doc_id``, ``text`` and ``text_key``, a short hash of the text that tells
    rows with the same ``doc_id`` apart.
    """
    return packed_windows(docs, window).groupBy("bucket").applyInArrow(lambda table: _repeats(table, window), REPEATS)


def _without(texts: pa.Array, begins: list, ends: list) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words, removed words and the kept words, joined by single spaces, of each text."""
    words = words_of(texts)
    count = np.diff(words.first)
    change = np.zeros(len(words.start), np.int64)
    for mark, places in ((1, begins), (-1, ends)):
        for first, own in zip(words.first.tolist(), places, strict=False):
            if own is not None:
                np.add.at(change, first + np.asarray(own), mark)
    keep = np.cumsum(change[:-1]) == 0
    size = np.diff(words.start)[keep]
    data = words.data[spans(words.start[:-1][keep], size)]
    total = np.r_[0, np.cumsum(keep)][words.first]
    end = np.r_[0, np.cumsum(size)][total]
    kept = [data[a : max(a, b - 1)].tobytes() for a, b in zip(end[:-1].tolist(), end[1:].tolist(), strict=True)]
    return count, count - np.diff(total), pa.array(kept, pa.binary()).cast(pa.string())


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove from each text the words of windows that also start in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``text`` (the kept words joined by single spaces),
    ``n_words`` and ``n_removed``. Repeats within one document stay. A null
    text has no words. Rows without ``doc_id`` are returned whole and take
    nothing from others; rows that share a ``doc_id`` count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.pmod(F.xxhash64("text"), F.lit(32768)).cast("short").alias("text_key"))
    found = repeated_ranges(docs, window).distinct().groupBy("doc_id", "text_key")
    ranges = found.agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))
    ranges = ranges.select("doc_id", "text_key", F.col("ranges.begin").alias("begins"), F.col("ranges.end").alias("ends"))
    joined = docs.join(ranges, ["doc_id", "text_key"], "left").select("doc_id", "text", "begins", "ends")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n, removed, kept = _without(part.column("text"), *(part.column(c).to_pylist() for c in ("begins", "ends")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), kept, pa.array(n), pa.array(removed)], ["doc_id", "text", "n_words", "n_removed"])

    return joined.mapInArrow(run, "doc_id long, text string, n_words long, n_removed long")
