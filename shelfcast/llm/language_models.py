"""Choosing texts like a target set by the cross-entropy difference of two language models.

One model is counted on the target texts, the other on all texts, which
include the target's. Both are word bigram models over one vocabulary, that of
all texts, and smoothed alike:

* a word's own probability is ``(its count + a) / (all words + a * vocabulary)``;
* after another word it is ``(the pair's count + b * own probability) / (the other word's count + b)``.

``a`` and ``b`` are WORD_PRIOR and PAIR_PRIOR for all texts. For the target they
are smaller by its share of all words, so that a smaller model isn't taken for
a more surprised one. A text's score is the mean over its words, its end
included, of the background model's loss less the target model's: above zero,
the text is more like the target than like the corpus. Every text is scored by
the counts of the other texts, so being in the target does not raise its score.

All words and pairs count, however many or rare. They are dealt by word to
partitions of bounded size, and what a partition finds is summed up by text.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.words import SpanHashes, find_words, mixed, slices, text_bytes, words_of
from shelfcast.session import ship_package

WORD_PRIOR = 1.0  # occurrences that every word of the vocabulary is taken to have beforehand
PAIR_PRIOR = 2000.0  # occurrences of a word from which on pairs with it weigh more than the next word's own probability
PART_WORDS = 5_000_000  # words of text that one partition counts
SLICE_BYTES = 4 << 20  # of text whose words are sent together
IN_MEMORY = 128 << 20  # bytes that a partition keeps in memory for its second reading; more goes to a temporary file
EDGE = np.uint64(0x5851F42D4C957F2D)  # stands for a text's begin and end, as one more word

# Either words with their pairs and texts, or the ids and sizes of a slice's texts.
_DEALT = "part int, slice long, words binary, times binary, before binary, text binary, doc_id binary, n binary"
_GAINS = "slice long, text binary, gain binary, doc_id binary, n binary"


def _rows(rows: list[tuple], fields: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    names, own = zip(*[f.split() for f in fields.split(", ")], strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, k in zip(zip(*rows, strict=True), own, strict=True)], list(names))


def _pressed(numbers: np.ndarray) -> bytes:
    return bytes(pa.Codec("zstd").compress(numbers.astype("<u4").tobytes()))


@dataclass(frozen=True)
class Sizes:
    """Words, with one edge a text, in all texts and in those of the target, distinct ones in all texts, and ``a`` and ``b``."""

    words: int
    target: int
    vocabulary: int
    word_prior: float
    pair_prior: float

    def loss_less(self, words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """What the target model loses less, by the counts of a word and its pair in all texts and in the target.

        Divided by is the count of the word itself, not of the one before: as every
        word comes before another once, a text's sum is the same.
        """
        share = (self.target + 1) / (self.words + 1)
        scale = np.array([[1.0], [share]])
        total = np.array([[self.words], [self.target]])
        a, b = self.word_prior * scale, self.pair_prior * scale
        alone = (words + a) / (total + a * self.vocabulary)
        background, target = np.log((pairs + b * alone) / (words + b))
        return target - background


def _sizes(docs: DataFrame, target: DataFrame) -> tuple[int, int, int]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n = np.diff(find_words(*text_bytes(part.column("text")))[2]) + 1
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n)], ["doc_id", "n"])

    counted = docs.mapInArrow(run, "doc_id long, n long").join(target, "doc_id", "left")
    found = counted.agg(F.sum("n"), F.sum(F.when(F.col("target"), F.col("n")))).first()
    # Splitting leaves an empty word at white space on a text's edge; it stands for the edge.
    words = docs.select(F.explode(F.split(F.concat(F.lit(" "), "text"), r"[\x20\x09-\x0D]+")).alias("word"))
    return found[0] or 0, found[1] or 0, words.agg(F.approx_count_distinct("word", 0.01)).first()[0]


def _occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word and edge, hash of what comes before it, and its text; sorted by the first, then by text."""
    words = words_of(texts)
    n = np.diff(words.first)
    text = np.repeat(np.arange(len(n)), n + 1)
    last = np.cumsum(n + 1) - 1
    word = np.full(len(text), EDGE)
    inner = np.ones(len(text), bool)
    inner[last] = False
    word[inner] = SpanHashes(words.data)(words.start[:-1], words.start[1:])
    before = np.r_[EDGE, word[:-1]][: len(word)]
    order = np.argsort(word, kind="stable")
    return word[order], before[order], text[order]


def _dealt(docs: DataFrame, parts: int) -> DataFrame:
    """The words of all texts by partition, many in one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in slices(batch, "text", SLICE_BYTES):
                word, before, text = _occurrences(own.column("text"))
                number = own.column("row")[0].as_py()
                target = own.column("target").to_numpy(zero_copy_only=False)
                # Words are sorted by their hashes, so those of a partition stand together.
                part = ((word >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                edges = np.r_[np.flatnonzero(np.diff(part, prepend=-1)), len(part)]
                doc_id = own.column("doc_id").to_numpy(zero_copy_only=False)
                rows = [(number % parts, number, None, None, None, None, doc_id.tobytes(), _pressed(np.bincount(text)))]
                for a, b in zip(edges[:-1], edges[1:], strict=True):
                    first = np.flatnonzero(np.diff(word[a:b], prepend=~word[a : a + 1]))
                    # 48 bits tell apart what comes before one and the same word.
                    short = before[a:b].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()
                    times, place = _pressed(np.diff(first, append=b - a)), _pressed(2 * text[a:b] + target[text[a:b]])
                    rows.append((int(part[a]), number, word[a:b][first].tobytes(), times, short, place, None, None))
                yield _rows(rows, _DEALT)

    return docs.mapInArrow(run, _DEALT).repartitionById(parts, F.col("part"))


def _read(batch: pa.RecordBatch) -> Iterator[tuple]:
    """For each row of words: its slice, and word, pair, text and whether that is in the target for every occurrence."""
    codec = pa.Codec("zstd")
    for i in np.flatnonzero(batch.column("words").is_valid().to_numpy(zero_copy_only=False)).tolist():
        number = batch.column("slice")[i].as_py()
        words, times, short, place = (batch.column(c)[i].as_buffer() for c in ("words", "times", "before", "text"))
        word = np.repeat(np.frombuffer(words, np.uint64), np.frombuffer(codec.decompress(times, words.size // 2), "<u4"))
        before = np.zeros((len(word), 8), np.uint8)
        before[:, :6] = np.frombuffer(short, np.uint8).reshape(-1, 6)
        place = np.frombuffer(codec.decompress(place, 4 * len(word)), "<u4")
        yield number, word, mixed(word + mixed(before.view("<u8")[:, 0])), place >> 1, (place & 1).astype(bool)


class Counts:
    """How often each key occurs, in all texts and in those of the target."""

    def __init__(self):
        self.key, self.n = np.zeros(0, np.uint64), np.zeros((2, 0), np.int64)
        self.new, self.waiting = [], 0

    def add(self, key: np.ndarray, target: np.ndarray) -> None:
        self.new.append((key, target))
        self.waiting += len(key)
        if self.waiting > max(len(self.key), 1 << 20):
            self.merge()

    def merge(self) -> None:
        key = np.concatenate([self.key, *[k for k, _ in self.new]])
        n = np.ones((2, len(key)), np.int64)
        n[:, : len(self.key)] = self.n
        n[1, len(self.key) :] = np.concatenate([np.zeros(0, bool), *[t for _, t in self.new]])
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)])
        self.key = key[first]
        self.n = np.add.reduceat(n[:, order], first, axis=1) if len(first) else n
        self.new, self.waiting = [], 0

    def others(self, key: np.ndarray, text: np.ndarray, target: np.ndarray) -> np.ndarray:
        """The counts for each occurrence without those of its own text."""
        _, place, own = np.unique(mixed(key + mixed(text.astype(np.uint64))), return_inverse=True, return_counts=True)
        own = own[place]
        return self.n[:, np.searchsorted(self.key, key)] - np.stack([own, own * target])


def _gains(batches: Iterator[pa.RecordBatch], sizes: Sizes) -> Iterator[pa.RecordBatch]:
    """Count the words of a partition, then sum up by text what the target model loses less on them."""
    words, pairs = Counts(), Counts()
    with tempfile.SpooledTemporaryFile(IN_MEMORY) as kept:
        writer = None
        for batch in batches:
            writer = writer or pa.ipc.new_stream(kept, batch.schema)
            writer.write_batch(batch)
            for _, word, pair, _, target in _read(batch):
                words.add(word, target)
                pairs.add(pair, target)
        if writer is None:
            return
        writer.close()
        words.merge()
        pairs.merge()
        kept.seek(0)
        for batch in pa.ipc.open_stream(kept):
            ids = batch.filter(batch.column("doc_id").is_valid()).select(["slice", "doc_id", "n"]).to_pylist()
            rows = [(r["slice"], None, None, r["doc_id"], r["n"]) for r in ids]
            for number, word, pair, text, target in _read(batch):
                gain = np.bincount(text, sizes.loss_less(words.others(word, text, target), pairs.others(pair, text, target)))
                texts = np.flatnonzero(np.bincount(text))
                rows.append((number, _pressed(texts), gain[texts].astype("<f4").tobytes(), None, None))
            if rows:
                yield _rows(rows, _GAINS)


def _scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the gains of each slice's texts; a slice's rows stand together, its ids first."""
    codec, doc_id, n, total = pa.Codec("zstd"), None, None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(doc_id), pa.array(np.where(n > 1, total / n, 0.0))], ["doc_id", "score"])

    for batch in batches:
        for i in range(batch.num_rows):
            text, gain, ids, size = (batch.column(c)[i].as_buffer() for c in ("text", "gain", "doc_id", "n"))
            if ids is not None:
                if doc_id is not None:
                    yield done()
                doc_id = np.frombuffer(ids, np.int64)
                n, total = np.frombuffer(codec.decompress(size, 4 * len(doc_id)), "<u4"), np.zeros(len(doc_id))
            else:
                total[np.frombuffer(codec.decompress(text, gain.size), "<u4")] += np.frombuffer(gain, "<f4")
    if doc_id is not None:
        yield done()


def score_texts(
    docs: DataFrame, target: DataFrame, word_prior: float = WORD_PRIOR, pair_prior: float = PAIR_PRIOR
) -> DataFrame:
    """``doc_id`` and ``score`` of every row; ``target`` has the ``doc_id`` of the texts in the target set.

    A text without words scores 0. The driver sees the number of words alone.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    # Both tables may be large, so neither is sent to all machines.
    target = target.select(F.col("doc_id").cast("long"), F.lit(True).alias("target")).distinct().hint("merge")
    sizes = Sizes(*_sizes(docs, target), word_prior, pair_prior)
    marked = docs.join(target, "doc_id", "left").withColumn("target", F.coalesce("target", F.lit(False)))
    dealt = _dealt(marked.withColumn("row", F.monotonically_increasing_id()), max(1, -(-sizes.words // PART_WORDS)))
    gains = dealt.mapInArrow(lambda batches: _gains(batches, sizes), _GAINS)
    gains = gains.repartition("slice").sortWithinPartitions("slice", F.col("doc_id").isNull())
    return gains.mapInArrow(_scores, "doc_id long, score double")
