"""Hard negatives for contrastive training: vectors of another label that score close to an anchor's positives.

Vectors of integers are turned by a random rotation and written down as
one-bit codes: the signs of the components, with the vector's alignment (its
length along the code), then the same for what remains, ``CODES`` times. The
scores of an anchor are estimated by counting bits, with the anchor cut into
bit planes. By Cauchy-Schwarz, what remains of the two vectors bounds the
error, so each estimate is the middle of an interval that surely holds the
score. Only vectors whose interval may still matter are scored, in integers.

Anchors are searched against all vectors in cells: one chunk of vectors and
one block of anchors each, so no task holds more than one of both, and a lost
cell is computed anew by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import cut_lineage, ship_package

CODES = 6  # one-bit codes for each vector; each leaves about 0.6 of what remained
PLANES = 7  # bits for each component of an anchor
CHUNK = 65536  # vectors in a cell, about
BLOCK = 16384  # anchors in a cell, about
SEED = 11
AT_ONCE = 1 << 16  # pairs of an anchor and a vector estimated together
SLACK = 1e-4  # of the lengths' product, for rounding in floating point

POSITIVES = 5
NEGATIVES = 10
LOW, HIGH = 30, 90  # scores of hard negatives, in percent of the positive's score

CODED = "vec_id long, label long, vector array<long>, codes binary, aligned array<float>, rest float, norm float"


@lru_cache(maxsize=2)
def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(SEED).normal(size=(size, size)))[0]


def _bits(signs: np.ndarray) -> np.ndarray:
    """Rows of booleans (a multiple of 64) as 64-bit words."""
    return np.packbits(signs, axis=1).view(np.uint64)


def _filled(vectors: np.ndarray) -> np.ndarray:
    """Vectors as floats, filled up with zeros to whole 64-bit words."""
    size = -(-max(1, vectors.shape[1]) // 64) * 64
    return np.pad(vectors.astype(float), ((0, 0), (0, size - vectors.shape[1])))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One-bit codes (vector, code, word), alignments (vector, code) and the length of what remains.

    What remains is turned again before each code, which makes its components alike in size.
    """
    left, codes, aligned = _filled(vectors), [], []
    unit = 1 / np.sqrt(left.shape[1])
    for _ in range(CODES):
        left = left @ rotation(left.shape[1])
        positive = left > 0
        along = np.abs(left).sum(axis=1) * unit
        left = left - along[:, None] * np.where(positive, unit, -unit)
        codes.append(_bits(positive))
        aligned.append(along)
    return np.stack(codes, 1), np.stack(aligned, 1), np.linalg.norm(left, axis=1)


class Anchors:
    """Anchors, turned for each code, as bit planes: a component is about ``low + step * sum(2**b * plane_b)``."""

    def __init__(self, vectors: np.ndarray):
        turned = _filled(vectors)
        self.norm = np.linalg.norm(turned, axis=1)
        self.codes = []
        for _ in range(CODES):
            turned = turned @ rotation(turned.shape[1])
            low = turned.min(axis=1)
            step = np.maximum((turned.max(axis=1) - low) / (2**PLANES - 1), 1e-9)
            level = np.rint((turned - low[:, None]) / step[:, None]).astype(np.int64)
            near = low[:, None] + step[:, None] * level
            planes = [_bits((level >> b & 1).astype(bool)) for b in reversed(range(PLANES))]
            self.codes.append((planes, low, step, near.sum(axis=1), np.linalg.norm(turned - near, axis=1)))

    def intervals(self, at: slice, codes: np.ndarray, aligned: np.ndarray, rest: np.ndarray, norm: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest score that each vector can have with each anchor of ``at``."""
        width = self.norm[at, None] * (rest + SLACK * norm)
        estimate = np.zeros(width.shape)
        for i, (planes, low, step, total, error) in enumerate(self.codes):
            words = np.ascontiguousarray(codes[:, i].T)
            inside = np.zeros(width.shape, np.uint32)  # levels added up over positive signs
            for plane in planes:
                inside <<= 1
                for word, bits in enumerate(words):
                    inside += np.bitwise_count(plane[at, word, None] & bits)
            ones = np.bitwise_count(words).sum(axis=0, dtype=np.int64)
            # The sum over positive signs less the sum over negative ones.
            along = 2 * (low[at, None] * ones + step[at, None] * inside) - total[at, None]
            estimate += aligned[:, i] * along / np.sqrt(64 * len(words))
            width += error[at, None] * aligned[:, i]
        return estimate - width, estimate + width


def _matrix(vectors: pa.ChunkedArray, size: int = 0) -> np.ndarray:
    """Lists of integers as rows; shorter ones are filled up with zeros."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lists), max(size, lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def encode_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """Add the codes to ``vec_id``, ``label`` and ``vector`` (of at most ``size`` integers)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = _matrix(pa.chunked_array([batch.column("vector")]), size)
                codes, aligned, rest = encode(matrix)
                found = [pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(list(aligned.astype("f4")), pa.list_(pa.float32())),
                         pa.array(rest.astype("f4")), pa.array(np.linalg.norm(matrix, axis=1).astype("f4"))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *found], ["vec_id", "label", "vector", "codes", "aligned", "rest", "norm"])

    return vectors.select("vec_id", "label", "vector").mapInArrow(run, CODED)


def _compare(vectors: pa.Table, anchors: pa.Table, same_label: bool) -> Iterator[tuple]:
    """For every anchor, the vectors of its own label or of all others, with intervals for their scores.

    Yields the anchor's place, the vectors' ids, the lowest and the highest
    scores, and a function that gives the scores of picked vectors.
    """
    size = max(max(map(len, t.column("vector").to_numpy()), default=0) for t in (vectors, anchors))
    rows, wanted = _matrix(vectors.column("vector"), size), _matrix(anchors.column("vector"), size)
    ids, labels, of = vectors.column("vec_id").to_numpy(), vectors.column("label").to_numpy(), anchors.column("label").to_numpy()
    codes = np.frombuffer(b"".join(vectors.column("codes").to_pylist()), np.uint64).reshape(len(ids), CODES, -1)
    aligned = np.array(vectors.column("aligned").to_pylist())
    rest, norm = vectors.column("rest").to_numpy(), vectors.column("norm").to_numpy()
    for label in np.unique(of):
        own, mine = np.flatnonzero((labels == label) == same_label), np.flatnonzero(of == label)
        if not len(own):
            continue
        planes, several = Anchors(wanted[mine]), max(1, AT_ONCE // len(own))
        for begin in range(0, len(mine), several):
            low, high = planes.intervals(slice(begin, begin + several), codes[own], aligned[own], rest[own], norm[own])
            for i, at in enumerate(mine[begin : begin + several].tolist()):
                yield at, ids[own], low[i], high[i], lambda picked, at=at, own=own: rows[own[picked]] @ wanted[at]


def _pick(low: np.ndarray, high: np.ndarray, least: float, greatest: float, most: int) -> np.ndarray:
    """Places of vectors that may have one of the ``most`` highest scores from ``least`` to ``greatest``."""
    sure = low[(low >= least) & (high <= greatest)]
    bar = np.partition(sure, len(sure) - most)[-most] if len(sure) >= most else least
    return np.flatnonzero((high >= bar) & (low <= greatest))


def _best(score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the highest scores, ties by smaller id."""
    return np.lexsort((ids, -score))[:most]


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    """Rows of (numbers and arrays of like length) as long columns."""
    parts = [np.stack(np.broadcast_arrays(*row)) for row in rows]
    found = np.concatenate([np.zeros((len(names), 0), np.int64), *parts], axis=1)
    return pa.table([pa.array(c, pa.int64()) for c in found], names)


def _in_cells(vectors: DataFrame, anchors: DataFrame, counts: tuple[int, int], run: Callable, names: list[str]) -> DataFrame:
    """Apply ``run`` to every chunk of vectors with every block of anchors; it returns ``names`` (long)."""
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks, blocks = max(2 * parts, -(-counts[0] // CHUNK)), max(1, -(-counts[1] // BLOCK))

    def own(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = vectors.withColumn("chunk", own(chunks)).withColumn("block", each(blocks)).groupBy("chunk", "block")
    right = anchors.withColumn("block", own(blocks)).withColumn("chunk", each(chunks)).groupBy("chunk", "block")
    return left.cogroup(right).applyInArrow(run, ", ".join(f"{n} long" for n in names))


def mine(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = LOW, high: int = HIGH) -> DataFrame:
    """Hard negatives of each anchor and each of its best positives.

    Takes ``vec_id``, ``label`` and ``vector`` (integers, below 2**24 or so);
    ``anchors`` tells which rows are anchors. A score is an inner product; high
    scores come first, ties by smaller ``vec_id``. An anchor's positives are
    its first ``positives`` other rows with the same label. Its negatives for a
    positive are the first ``negatives`` rows with another label and a score of
    ``low`` to ``high`` percent of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null in any of the
    three columns or within the vector take no part. A shorter vector counts as
    filled up with zeros. Of rows that share a ``vec_id``, the one with the
    greatest label and vector counts. Without anchors there are no rows.
    """
    ship_package(vectors.sparkSession)
    known = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"))
    known = known.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    known = known.groupBy("vec_id").agg(F.max(F.struct("label", "vector")).alias("v")).select("vec_id", "v.label", "v.vector")
    known = cut_lineage(known)
    n, size, asked = known.agg(F.count("*"), F.max(F.size("vector")), F.count_if(anchors)).first()
    counts = (n, asked)
    coded = cut_lineage(encode_vectors(known, size or 0))
    chosen = known.where(anchors)

    def find_positives(vectors: pa.Table, anchors: pa.Table) -> pa.Table:
        found, anchor = [], anchors.column("vec_id").to_numpy()
        for at, ids, least, most, score in _compare(vectors, anchors, True):
            others = np.where(ids == anchor[at], -np.inf, least), np.where(ids == anchor[at], -np.inf, most)
            picked = _pick(*others, -np.inf, np.inf, positives)
            picked = picked[ids[picked] != anchor[at]]
            scores = score(picked)
            best = _best(scores, ids[picked], positives)
            found.append((anchor[at], ids[picked][best], scores[best]))
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    def find_negatives(vectors: pa.Table, anchors: pa.Table) -> pa.Table:
        found, anchor, known = [], anchors.column("vec_id").to_numpy(), anchors.column("positives").to_pylist()
        for at, ids, least, most, score in _compare(vectors, anchors, False):
            for positive in known[at]:
                goal = positive["positive_score"]
                picked = _pick(least, most, low * goal / 100, high * goal / 100, negatives)
                scores = score(picked)
                fits = (low * goal <= 100 * scores) & (100 * scores <= high * goal)
                picked, scores = picked[fits], scores[fits]
                best = _best(scores, ids[picked], negatives)
                found.append((anchor[at], positive["positive_id"], goal, ids[picked][best], scores[best]))
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    pairs = _in_cells(coded, chosen, counts, find_positives, ["anchor_id", "positive_id", "positive_score"])
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    pairs = pairs.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    chosen = cut_lineage(chosen.join(pairs, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"))

    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    found = _in_cells(coded, chosen, counts, find_negatives, names)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
