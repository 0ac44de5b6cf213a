"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints of 64 bits are compared through bit masks. Each bit position has
a non-zero vector of ``radius + 1`` bits; each non-zero vector of that length
gives one mask, made of the positions whose vectors have an odd number of bits
in common with it. Any ``radius`` positions leave some vector that is
orthogonal to all of theirs, so whichever bits two fingerprints differ in, one
mask avoids them all, and the two meet in that mask's table. No pair within
the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.components import components
from shelfcast.llm.words import slices, text_bytes, words_of
from shelfcast.session import cut_lineage, ship_package

BITS = 64
SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_fingerprints(texts: pa.Array, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each text: a bit is set if it is in over half the hashes of its shingles.

    A shingle is ``width`` consecutive words with A-Z in lower case; repeats
    count. A shorter text is one shingle; a text without words has fingerprint 0.
    """
    data, offsets = text_bytes(texts)
    lowered = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[data])])
    words = words_of(lowered)
    count = np.diff(words.first)
    shingles = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    out = np.zeros(len(texts), np.uint64)
    filled = np.flatnonzero(shingles)
    if not filled.size:
        return out
    number = shingles[filled]
    place = np.cumsum(number) - number
    begin = np.arange(number.sum()) + np.repeat(words.first[filled] - place, number)
    end = begin + np.repeat(np.minimum(count[filled], width), number)
    raw, digest = words.data.tobytes(), xxhash.xxh64_intdigest
    spans = zip(words.start[begin].tolist(), (words.start[end] - 1).tolist(), strict=True)
    hashes = np.fromiter((digest(raw[a:b], SEED) for a, b in spans), np.uint64, len(begin))
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    for i, a, n in zip(filled.tolist(), place.tolist(), number.tolist(), strict=True):
        most = 2 * bits[a : a + n].sum(axis=0, dtype=np.int64) > n
        out[i] = np.packbits(most).view(">u8")[0]
    return out


def fingerprint_documents(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row; a null text has no words."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = pa.array(text_fingerprints(part.column("text"), width).view(np.int64))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), found], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """The bit masks (as signed 64-bit integers) of which one avoids any ``radius`` positions."""
    vectors = 2 ** (radius + 1)
    position = [1 + i % (vectors - 1) for i in range(BITS)]
    masks = [sum(((p & v).bit_count() & 1) << i for i, p in enumerate(position)) for v in range(1, vectors)]
    return [m - 2**BITS if m >= 2 ** (BITS - 1) else m for m in masks]


def _tree_links(found: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links within the radius that connect all fingerprints so connected: at most one new link for each."""
    rest = np.arange(len(found))
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(found[rest] ^ found[at]) <= radius
            if near.any():
                yield at, rest[near]
                reached.extend(rest[near])
                rest = rest[~near]


def _links(table: pa.Table, radius: int) -> pa.RecordBatch:
    """Links among rows of whole buckets, sorted by bucket."""
    bucket, found, node = (table.column(c).to_numpy() for c in ("bucket", "fingerprint", "node"))
    found = found.view(np.uint64)
    heads = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    size = np.diff(np.r_[heads, len(bucket)])
    two = heads[size == 2]
    two = two[np.bitwise_count(found[two] ^ found[two + 1]) <= radius]
    a, b = [node[two]], [node[two + 1]]
    for start, n in zip(heads[size > 2].tolist(), size[size > 2].tolist(), strict=True):
        own = node[start : start + n]
        for at, near in _tree_links(found[start : start + n], radius):
            a.append(np.full(len(near), own[at]))
            b.append(own[near])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, b)], ["a", "b"])


def near_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` between ``node`` ids that connect all distinct fingerprints within the radius.

    Within a bucket only as many links are made as it takes to connect what is
    near, not one for every pair.
    """
    ship_package(fingerprints.sparkSession)
    tables = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(m).alias("mask")) for i, m in enumerate(covering_masks(radius))])
    rows = fingerprints.select("fingerprint", "node", F.explode(tables).alias("t"))
    bucket = F.xxhash64("t.i", F.col("fingerprint").bitwiseAND(F.col("t.mask")))
    rows = rows.select(bucket.alias("bucket"), "fingerprint", "node").repartition("bucket").sortWithinPartitions("bucket")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            bucket = batch.column("bucket").to_numpy()
            if not len(bucket):
                continue
            # All but the last bucket are complete; it may go on in the next batch.
            last = int(np.searchsorted(bucket, bucket[-1]))
            if last or (held and held[-1].column("bucket")[-1].as_py() != bucket[0]):
                yield _links(pa.Table.from_batches([*held, batch.slice(0, last)]), radius)
                held = []
            held.append(batch.slice(last))
        if held:
            yield _links(pa.Table.from_batches(held), radius)

    return rows.mapInArrow(run, "a long, b long")


def near_copies(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Per row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Equal fingerprints are merged first, so copies cost one row in the search.
    A fingerprint that only rows without ``doc_id`` have is not linked.
    """
    found = cut_lineage(fingerprint_documents(docs, width))
    nodes = found.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node IS NOT NULL")
    grouped = components(near_links(nodes, radius))
    labels = nodes.join(grouped, F.col("node") == F.col("id"), "left").select("fingerprint", F.coalesce("component_id", "node").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return found.join(labels, "fingerprint", "left").select("doc_id", digits, "component_id")


def drop_near_copies(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest ``doc_id``; columns stay as they are.

    Rows without ``doc_id`` are kept; of rows that share one, one is kept.
    """
    stays = near_copies(docs, width, radius).where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, "doc_id")
    nth = F.row_number().over(Window.partitionBy("kept_id").orderBy("kept_id"))
    kept = rows.join(stays, F.col("doc_id") == F.col("kept_id")).withColumn("nth", nth).where("nth = 1")
    return kept.select("row.*").unionByName(rows.where("doc_id IS NULL").select("row.*"))
