"""Text quality by a generalised additive model with pairwise interactions.

Boosting goes round the features in turn and adds one shallow tree on one
feature at a time, so the trees of a feature add up to a lookup table over its
bins. Pairs of features then get tables for what is left. Scoring a text is
finding its bins and adding up table entries, for many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.words import SpanHashes, find_words, slices, text_bytes
from shelfcast.session import ship_package

TRAINING_ROWS = 20_000  # labelled texts that the model is fitted on, at most
ACCEPTED = 0.7  # score from which a text counts as good
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE, SMOOTH = 120, 60, 0.15, 5.0

_KIND = np.zeros(256, np.uint8)  # 0 other ASCII, 1 lower case, 2 upper case, 3 digit, 4 stop, 5 other sign, 6 not ASCII
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 1, 2, 3, 6
_KIND[[ord(c) for c in ".,;:?'\"()-"]] = 4
_KIND[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = 5
FEATURES = (
    "log_bytes", "log_words", "word_bytes", "upper", "digits", "stops", "signs", "not_ascii",
    "distinct_words", "word_again", "word_two_before", "pair_again", "long_words", "short_words", "line_words", "sign_ends", "stop_ends",
)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; a null or empty text has zeros."""
    data, offsets = text_bytes(texts)
    n, size = len(texts), np.diff(offsets)
    out = np.zeros((n, len(FEATURES)))
    if not len(data):
        return out
    start, end, first = find_words(data, offsets)
    words = np.diff(first)
    text = np.repeat(np.arange(n), words)
    per_byte, per_word = np.maximum(size, 1), np.maximum(words, 1)
    kind = _KIND[data]

    def bytes_of(mask: np.ndarray) -> np.ndarray:
        total = np.zeros(len(data) + 1, np.int32)
        np.cumsum(mask, out=total[1:], dtype=np.int32)
        return total[offsets[1:]] - total[offsets[:-1]]

    def words_of(mask: np.ndarray) -> np.ndarray:
        return np.bincount(text[: len(mask)][mask], minlength=n)

    h = SpanHashes(data)(start, end)
    length = end - start
    pair = h[:-1] * np.uint64(3) + h[1:]

    def distinct(keys: np.ndarray) -> np.ndarray:
        own = text[: len(keys)]
        order = np.lexsort((keys, own))
        new = np.ones(len(keys), bool)
        new[1:] = (keys[order][1:] != keys[order][:-1]) | (own[order][1:] != own[order][:-1])
        return np.bincount(own[order][new], minlength=n)

    last = kind[end - 1]
    columns = [
        np.log1p(size), np.log1p(words), (size / per_word), bytes_of(kind == 2) / per_byte, bytes_of(kind == 3) / per_byte,
        bytes_of(kind == 4) / per_byte, bytes_of(kind == 5) / per_byte, bytes_of(kind == 6) / per_byte,
        distinct(h) / per_word, words_of((h[1:] == h[:-1]) & (text[1:] == text[:-1])) / per_word,
        words_of((h[2:] == h[:-2]) & (text[2:] == text[:-2])) / per_word, distinct(pair) / per_word,
        words_of(length > 12) / per_word, words_of(length < 3) / per_word, words / (1 + bytes_of(data == 10)),
        words_of(last == 5) / per_word, words_of(last == 4) / per_word,
    ]
    for i, column in enumerate(columns):
        out[:, i] = np.where(size > 0, column, 0)
    return out


@dataclass
class AdditiveModel:
    """Bin edges per feature, and one table per feature and per pair of features; scores are probabilities."""

    base: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, i], "right") for i, e in enumerate(self.edges)])

    def score(self, features: np.ndarray) -> np.ndarray:
        logit = np.full(len(features), self.base)
        if self.edges:
            bins = self.bins(features)
            for table, own in zip(self.tables, bins, strict=True):
                logit += table[own]
            for (a, b), table in self.pairs.items():
                logit += table[bins[a] * PAIR_BINS // BINS, bins[b] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-logit))


def _leaf(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g / (h + SMOOTH)


def _tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree of two levels over ordered bins with gradient sums ``g`` and ``h``: leaf value per bin, and gain."""

    def cut(low: int, high: int) -> tuple[float, int]:
        a, b = np.cumsum(g[low:high])[:-1], np.cumsum(h[low:high])[:-1]
        if not len(a):
            return 0.0, high
        total, weight = g[low:high].sum(), h[low:high].sum()
        gain = a**2 / (b + SMOOTH) + (total - a) ** 2 / (weight - b + SMOOTH) - total**2 / (weight + SMOOTH)
        at = int(gain.argmax())
        return float(gain[at]), low + at + 1

    gain, middle = cut(0, len(g))
    (left_gain, left), (right_gain, right) = cut(0, middle), cut(middle, len(g))
    edges = sorted({0, left, middle, right, len(g)})
    values = np.zeros(len(g))
    for a, b in zip(edges, edges[1:], strict=False):
        values[a:b] = _leaf(g[a:b].sum(), h[a:b].sum())
    return values, gain + left_gain + right_gain


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree that splits one feature, then the other on each side: values on the grid of both, and gain."""
    best, gain = np.zeros_like(g), 0.0
    for flipped in (False, True):
        gs, hs = (g.T, h.T) if flipped else (g, h)
        for at in range(1, len(gs)):
            parts = [_tree(gs[rows].sum(axis=0), hs[rows].sum(axis=0)) for rows in (slice(0, at), slice(at, None))]
            if parts[0][1] + parts[1][1] > gain:
                gain = parts[0][1] + parts[1][1]
                grid = np.concatenate([np.tile(parts[0][0], (at, 1)), np.tile(parts[1][0], (len(gs) - at, 1))])
                best = grid.T if flipped else grid
    return best, gain


def fit(features: np.ndarray, good: np.ndarray) -> AdditiveModel:
    """Fit a model on rows of features and their labels (0 or 1). Without rows every text scores near 1."""
    share = (good.sum() + 1) / (len(good) + 1 + (len(good) > 0))
    model = AdditiveModel(float(np.log(share) - np.log(max(1 - share, 1e-6))))
    if not len(good) or good.min() == good.max():
        return model
    model.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in features.T]
    model.tables = [np.zeros(BINS) for _ in model.edges]
    bins, logit = model.bins(features), np.full(len(good), model.base)

    def sums(index: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-logit))
        return np.bincount(index, good - p, size), np.bincount(index, p * (1 - p), size)

    for _ in range(ROUNDS):
        for table, own in zip(model.tables, bins, strict=True):
            values, _ = _tree(*sums(own, BINS))
            table += RATE * values
            logit += RATE * values[own]
    coarse = bins * PAIR_BINS // BINS
    cells = {(a, b): coarse[a] * PAIR_BINS + coarse[b] for a, b in combinations(range(len(bins)), 2)}

    def grid(index: np.ndarray) -> tuple[np.ndarray, float]:
        g, h = sums(index, PAIR_BINS**2)
        return _pair_tree(g.reshape(PAIR_BINS, -1), h.reshape(PAIR_BINS, -1))

    gains = {pair: grid(index)[1] for pair, index in cells.items()}
    for pair in sorted(gains, key=gains.get)[-PAIRS:]:
        model.pairs[pair] = np.zeros((PAIR_BINS, PAIR_BINS))
    for _ in range(PAIR_ROUNDS):
        for pair, table in model.pairs.items():
            values, _ = grid(cells[pair])
            table += RATE * values
            logit += RATE * values.ravel()[cells[pair]]
    return model


def with_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` of every row."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = pa.array(list(text_features(part.column("text"))), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), found], ["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, features array<double>")


def held_out(doc_id) -> F.Column:
    """Documents whose labels are never learnt from (a quarter of them)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Learn from up to ``rows`` labelled documents that are not held out, picked by a hash of their id.

    Labels with a null in ``doc_id`` or ``quality`` are ignored.
    """
    labels = labels.select("doc_id", "quality").dropna().where(~held_out(F.col("doc_id")))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    found = with_features(labelled).join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toPandas()
    features = np.stack(found["features"]) if len(found) else np.zeros((0, len(FEATURES)))
    return fit(features, found["quality"].to_numpy(float))


def score_texts(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score`` (0 to 1) to every row of ``docs``; other columns, of any name but that, stay as they are."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        parts = [shared.value.score(text_features(p.column("text"))) for p in slices(batch, "text")]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn("score", score(F.col("text")))


def keep_good(docs: DataFrame, labels: DataFrame, accepted: float = ACCEPTED) -> DataFrame:
    """Documents that the model, learnt from ``labels``, accepts; their columns stay as they are."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    scored = score_texts(docs.select(row, "text"), train(docs, labels))
    return scored.where(F.col("score") >= accepted).select("row.*")
