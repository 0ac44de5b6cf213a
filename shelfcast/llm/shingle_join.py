"""Documents that share most of their word shingles: an exact Jaccard join with grouped prefixes.

All shingles have one order, rare ones first. Two sets that are alike enough
must share a shingle within their prefixes, the first part of each set in that
order, so only prefixes are matched. Documents with identical prefixes and set
sizes form one group, which is matched once. Pairs of groups that pass a bound
on what they can still share are expanded to their members, whose whole sets
are compared.

The order goes by how often a shingle's bucket was seen in the whole corpus.
The number of buckets is fixed: it decides how well frequent shingles are kept
out of prefixes, never which documents are linked.

Large groups of near copies would make a pair for every two of them. Instead,
members of a shingle's list are first compared with a few of them (pivots),
and only what these links have not connected is compared with all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.components import components
from shelfcast.llm.exact_copies import is_set
from shelfcast.llm.words import SpanHashes, mixed, slices, text_bytes, words_of
from shelfcast.session import cut_lineage, ship_package

WIDTH = 5  # words in a shingle
LEAST = 80  # percent of the union that two sets must share
BUCKETS = 1 << 20  # in which shingles are counted; 1 MB in all goes to every executor
PIECES = 64  # in which the counts are added up
PIVOTS = 6
ID_BITS = 1 << 25  # 4 MB, in which the documents whose whole sets are needed leave a mark

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_HASH = np.uint64((1 << 56) - 1)


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """56-bit hashes of all shingles, repeats included, and the text that each is in.

    A text with fewer words is one shingle; a text without words has none.
    """
    data, offsets = text_bytes(texts)
    lowered = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[data])])
    words = words_of(lowered)
    count = np.diff(words.first)
    number = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    text = np.repeat(np.arange(len(count)), number)
    begin = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number) + words.first[text]
    end = begin + np.minimum(count, width)[text]
    return SpanHashes(words.data)(words.start[begin], words.start[end] - 1) & _HASH, text


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BUCKETS)).astype(np.int64)


def bucket_heat(docs: DataFrame, width: int = WIDTH) -> np.ndarray:
    """How often each bucket of shingles occurs in all texts, as a logarithm from 0 to 255."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                seen += np.bincount(_bucket(_shingles(part.column("text"), width)[0]), minlength=BUCKETS)
        pieces = [p.tobytes() for p in np.split(seen, PIECES)] if seen.any() else []
        yield pa.RecordBatch.from_arrays([pa.array(range(len(pieces)), pa.int32()), pa.array(pieces, pa.binary())], ["piece", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total[piece] = total.get(piece, 0) + np.frombuffer(counts, np.int64)
        heat = [np.minimum(255, np.rint(8 * np.log2(1 + c))).astype(np.uint8).tobytes() for c in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(heat, pa.binary())], ["piece", "heat"])

    counted = docs.select("text").mapInArrow(count, "piece int, counts binary").repartition("piece")
    heat = np.zeros((PIECES, BUCKETS // PIECES), np.uint8)
    for piece, found in counted.mapInArrow(add, "piece int, heat binary").collect():  # BUCKETS bytes in all
        heat[piece] = np.frombuffer(found, np.uint8)
    return heat.ravel()


def _sets(texts: pa.Array, width: int, heat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in the common order, and where each text's begin, with the end.

    A shingle is its bucket's heat in the highest byte and its hash in the others.
    """
    hashes, text = _shingles(texts, width)
    hashes |= heat[_bucket(hashes)].astype(np.uint64) << np.uint64(56)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _digests(shingles: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """16 bytes that stand for the shingles of each span."""
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles ^ np.uint64(salt)))]) for salt in (0, 0x5BD1E995)]
    return pa.array([row.tobytes() for row in np.stack([s[end] - s[begin] for s in sums], 1)], pa.binary())


def _lists(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    size = end - begin
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    at = np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], size)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[at].view(np.int64)))


def _each_slice(docs: DataFrame, width: int, heat, schema: str, make) -> DataFrame:
    """Apply ``make(rows, shingles, starts)`` to slices of ``doc_id`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = make(*_sets(part.column("text"), width, heat.value))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *found], names)

    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _enough(shared: Column, size: Column, other: Column, least: int) -> Column:
    """Whether two sets of these sizes are alike enough if they share so many shingles."""
    return (100 + least) * shared >= least * (size + other)


def _marked(rows: DataFrame, column: str, needed: DataFrame) -> DataFrame:
    """Rows whose id in ``column`` is a ``node`` of ``needed``, and few others: a bitmap of fixed size tells, without a shuffle."""

    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(ID_BITS))

    marks = needed.select(place("node").alias("at"))
    marks = marks.groupBy(F.bitmap_bucket_number("at").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("marks"))
    seen = rows.withColumn("at", place(column)).withColumn("bucket", F.bitmap_bucket_number("at")).join(F.broadcast(marks), "bucket")
    return seen.where(is_set(F.col("marks"), F.bitmap_bit_position("at"))).select(*rows.columns)


def _apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that have different labels; ``labels`` has nodes and labels, and a node without one has its own."""
    pairs = pairs.join(labels.toDF("a", "of_a"), "a", "left").join(labels.toDF("b", "of_b"), "b", "left")
    return pairs.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")


def _verified(pairs: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """Of pairs ``a``, ``b`` those whose whole sets are alike enough."""
    pairs = cut_lineage(pairs)
    sets = _marked(sets, "node", pairs.select(F.explode(F.array("a", "b")).alias("node")))
    pairs = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
    pairs = pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return pairs.where(_enough(shared, F.size("x"), F.size("y"), least)).select("a", "b")


def similar_documents(docs: DataFrame, least: int = LEAST, width: int = WIDTH) -> DataFrame:
    """Per row of ``doc_id`` and ``text``: ``n_shingles`` and ``component_id``.

    Documents are linked if the shingles that both have are at least ``least``
    percent of those that either has. ``component_id`` is the smallest
    ``doc_id`` that can be reached over links, the document's own included.
    A-Z count as lower case. A text without words, or null, is linked with
    nothing. Other columns are ignored. Rows without ``doc_id`` are linked only
    through a row with the same shingles that has one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    heat = spark.sparkContext.broadcast(bucket_heat(docs, width))

    def profile(shingles: np.ndarray, start: np.ndarray) -> list[pa.Array]:
        begin, size = start[:-1], np.diff(start)
        end = begin + np.where(size, size - (least * size + 99) // 100 + 1, 0)
        return [pa.array(size), _digests(shingles, begin, start[1:]), _digests(shingles, begin, end), _lists(shingles, begin, end)]

    schema = "doc_id long, n_shingles long, content binary, prefix_id binary, prefix array<long>"
    profiles = cut_lineage(_each_slice(docs, width, heat, schema, profile))
    filled = profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")

    # Documents with equal sets are one node, nodes with equal prefixes and sizes one group.
    key = ["prefix_id", "n_shingles"]
    groups = filled.groupBy(*key).agg(F.min("doc_id").alias("group"), F.any_value("prefix").alias("prefix"))
    lists = groups.select("group", F.col("n_shingles").alias("size"), F.posexplode("prefix").alias("pos", "shingle"))
    # Most shingles are in one group alone, or in groups of too different sizes; they go here, within one shuffle.
    in_order = Window.partitionBy("shingle").orderBy("size", "group")
    before, behind = F.lag("size").over(in_order), F.lead("size").over(in_order)
    fits = (100 * F.coalesce(before, F.lit(0)) >= least * F.col("size")) | (100 * F.col("size") >= least * F.coalesce(behind, F.lit(2**40)))
    lists = lists.withColumns({"fits": fits, "n": F.count("*").over(Window.partitionBy("shingle"))})
    lists = cut_lineage(lists.where("fits").drop("fits"))
    nodes = filled.groupBy(*key, "content").agg(F.min("doc_id").alias("node"))
    names = filled.groupBy(*key).agg(F.min("doc_id").alias("group"), F.count_distinct("content").alias("members"))
    wanted = lists.select("group").distinct().withColumn("listed", F.lit(True))
    names = names.join(wanted, "group", "left").where("listed OR members > 1")
    nodes = cut_lineage(nodes.join(names, key).select("node", "group"))

    def near(a: str, b: str) -> Column:
        """What two sets can still share from their first common shingle on must be enough."""
        rest = F.least(F.col(f"{a}.size") - F.col(f"{a}.pos"), F.col(f"{b}.size") - F.col(f"{b}.pos"))
        return _enough(rest, F.col(f"{a}.size"), F.col(f"{b}.size"), least)

    def expanded(pairs: DataFrame) -> DataFrame:
        """Pairs of nodes from pairs of groups."""
        pairs = pairs.join(nodes.select(F.col("group").alias("of_a"), F.col("node").alias("a")), "of_a")
        return pairs.join(nodes.select(F.col("group").alias("of_b"), F.col("node").alias("b")), "of_b").select("a", "b")

    def first(rows: DataFrame, key: str, name: str) -> DataFrame:
        nth = F.row_number().over(Window.partitionBy(key).orderBy(F.xxhash64(name), name))
        return rows.withColumn("nth", nth).where(F.col("nth") <= PIVOTS).drop("nth")

    ordered = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    both = first(lists, "shingle", "group").alias("p").join(lists.alias("q"), "shingle").where("p.group <> q.group").where(near("p", "q"))
    pairs = expanded(both.select(F.col("p.group").alias("of_a"), F.col("q.group").alias("of_b")).distinct())
    within = first(nodes, "group", "node").alias("p").join(nodes.alias("q"), "group").where("p.node <> q.node")
    pairs = pairs.unionByName(within.select(F.col("p.node").alias("a"), F.col("q.node").alias("b")))
    pairs = cut_lineage(pairs.select(*ordered).distinct())
    long = lists.where(F.col("n") > PIVOTS + 1)
    many = nodes.groupBy("group").agg(F.count("*").alias("n")).where(F.col("n") > PIVOTS + 1).select("group")
    needed = nodes.join(long.select("group").union(many).distinct(), "group").select("node")
    needed = needed.union(pairs.select("a")).union(pairs.select("b")).distinct()

    def whole(shingles: np.ndarray, start: np.ndarray) -> list[pa.Array]:
        return [_lists(shingles, start[:-1], start[1:])]

    needed = cut_lineage(needed)
    texts = _marked(docs.select("doc_id", "text"), "doc_id", needed)
    sets = cut_lineage(_each_slice(texts, width, heat, "node long, shingles array<long>", whole))

    # A pair takes a whole set along. Each node is first compared with one other, then what is still apart.
    ways = pairs.union(pairs.select("b", "a"))
    nearest = ways.groupBy("b").agg(F.min_by("a", F.xxhash64("a")).alias("a"))
    links = cut_lineage(_verified(nearest.select(*ordered).distinct(), sets, least))
    apart = _apart(pairs, components(links))
    links = cut_lineage(links.unionByName(_verified(apart, sets, least)))
    found = components(links)

    # What the pivots left apart: members of one list that are in different components.
    label = F.coalesce("component_id", "node").alias("label")
    labels = cut_lineage(nodes.join(found, F.col("node") == F.col("id"), "left").select("node", "group", label))
    apart = labels.groupBy("group").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    long = long.join(apart, "group")
    mixed_lists = long.groupBy("shingle").agg(F.min("low").alias("x"), F.max("high").alias("y")).where("x < y").select("shingle")
    long = cut_lineage(long.join(mixed_lists, "shingle"))
    differ = F.expr("p.group < q.group AND NOT (p.low = p.high AND q.low = q.high AND p.low = q.low)")
    rest = long.alias("p").join(long.alias("q"), "shingle").where(differ).where(near("p", "q"))
    rest = expanded(rest.select(F.col("p.group").alias("of_a"), F.col("q.group").alias("of_b")).distinct())
    within = labels.alias("p").join(labels.alias("q"), "group").where("p.node < q.node AND p.label <> q.label")
    rest = rest.unionByName(within.select(F.col("p.node").alias("a"), F.col("q.node").alias("b")))
    rest = _apart(rest, labels.select("node", "label")).select(*ordered).distinct().join(pairs, ["a", "b"], "left_anti")
    more = cut_lineage(_verified(rest, sets, least))
    if not more.isEmpty():
        found = components(links.unionByName(more))

    own = filled.groupBy("content").agg(F.min("doc_id").alias("node")).join(found, F.col("node") == F.col("id"), "left")
    own = own.select("content", F.coalesce("component_id", "node").alias("known_as"))
    labelled = profiles.join(own, "content", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("known_as")).otherwise(F.col("doc_id")).alias("component_id")
    return labelled.select("doc_id", "n_shingles", component)
