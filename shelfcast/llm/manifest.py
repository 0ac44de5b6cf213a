"""Merkle manifest of a table: one digest vouches for all rows, and each row can be proven on its own.

Rows are leaves, sorted by id within their group (such as a source). Every
``FAN`` consecutive nodes have a parent whose digest covers theirs, up to one
subroot a group; the subroots form a tree of their own, up to the root. A proof
holds the siblings on the way from a leaf to the root.

The trees are built in blocks of ``BLOCK`` nodes: one job climbs ``LEVELS``
levels at once, and each node of a block gets its first segment of siblings,
which leads to the top of the block. Whole proofs are then found by pointer
jumping. In each round a block's top takes over the segment of the ancestor
that it points to, and then points to where that one pointed, so distances
double. Last, each leaf puts its own segment before that of its block's top.

Rows that are equal in all columns are leaves of their own. Null and empty
values differ. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from shelfcast.llm.tables import numbered
from shelfcast.session import cut_lineage, ship_package

FAN = 3  # children of a node
LEVELS = 6  # climbed at once
BLOCK = FAN**LEVELS
TOP = -1  # tree number of the tree over the subroots
DIGEST = 32  # bytes


def row_digest(*columns: Column) -> Column:
    """SHA-256 (hex) over values, each as ``<bytes>:<value>`` in UTF-8, or ``-`` if null."""

    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[part(c) for c in columns]), 256)


def _covering(digests: list[bytes]) -> bytes:
    """The digest over one or more digests, which are taken as hex text."""
    return hashlib.sha256(b"".join(digests).hex().encode()).digest()


def climb(leaves: list[bytes], to_top: bool) -> tuple[bytes, list[bytes]]:
    """Build the tree over a block, ``LEVELS`` high or (``to_top``) until one node is left.

    Returns its last digest and a segment for each leaf: level by level, two
    bytes with the numbers of siblings before and after it, then these.
    """
    nodes, levels = leaves, []
    while len(nodes) > 1 if to_top else len(levels) < LEVELS:
        runs = [nodes[i : i + FAN] for i in range(0, len(nodes), FAN)]
        levels.append([bytes([k, len(run) - k - 1]) + b"".join(run[:k] + run[k + 1 :]) for run in runs for k in range(len(run))])
        nodes = [_covering(run) for run in runs]
    return nodes[0], [b"".join(level[i // FAN**k] for k, level in enumerate(levels)) for i in range(len(leaves))]


def _steps(proof: bytes) -> Iterator[tuple[bytes, bytes]]:
    """The digests before and after the node, level by level."""
    at = 0
    while at < len(proof):
        middle = at + 2 + proof[at] * DIGEST
        end = middle + proof[at + 1] * DIGEST
        yield proof[at + 2 : middle], proof[middle:end]
        at = end


def siblings_digest(proof: bytes) -> str:
    """SHA-256 (hex) over all siblings of a proof, from the leaf up and from left to right."""
    return _covering([x for step in _steps(proof) for x in step]).hex()


def fold(leaf: str, proof: bytes) -> str:
    """The root (hex) that a leaf (hex) and a proof lead to."""
    digest = bytes.fromhex(leaf)
    for before, after in _steps(proof):
        digest = _covering([before, digest, after])
    return digest.hex()


@F.pandas_udf(StructType().add("top", BinaryType()).add("segments", ArrayType(BinaryType())))
def _climb(digests: pd.Series, to_top: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([climb(list(d), t) for d, t in zip(digests, to_top, strict=True)], columns=["top", "segments"])


@F.pandas_udf(StringType())
def proof_digest(proof: pd.Series) -> pd.Series:
    """:func:`siblings_digest` of a column."""
    return proof.map(siblings_digest)


@F.pandas_udf(StringType())
def folded(leaf: pd.Series, proof: pd.Series) -> pd.Series:
    """:func:`fold` of two columns."""
    return pd.Series([fold(*x) for x in zip(leaf, proof, strict=True)], dtype=object)


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _key(tree: Column, height: int, pos: Column) -> Column:
    return F.struct(tree.cast("long").alias("tree"), F.lit(height).alias("height"), pos.cast("long").alias("pos"))


def _grow(nodes: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Build trees block by block from ``tree``, ``pos``, ``size`` (leaves of the tree), ``digest`` and ``row``.

    ``most`` is the size of the largest tree. Returns the last node of each
    tree (``tree``, ``digest``) and all nodes below: ``node`` and ``parent``
    (keys), ``digest``, ``row`` (null above the leaves) and ``segment``.
    """
    no_row = F.lit(None).cast(nodes.schema["row"].dataType).alias("row")
    last, below, height = None, None, 0
    while last is None or most > 1:
        children = F.sort_array(F.collect_list(F.struct("pos", "digest", "row"))).alias("children")
        blocks = nodes.groupBy("tree", "size", F.floor(F.col("pos") / BLOCK).alias("block")).agg(children)
        is_last = F.col("size") <= BLOCK
        blocks = cut_lineage(blocks.withColumn("climbed", _climb("children.digest", is_last)))
        # A subroot goes by its place among the subroots.
        subroot = is_last & (F.col("tree") != TOP)
        parent = F.when(subroot, _key(F.lit(TOP), 0, F.col("tree"))).otherwise(_key(F.col("tree"), height + 1, F.col("block")))
        each = blocks.select("tree", parent.alias("parent"), F.inline(F.arrays_zip("children", F.col("climbed.segments").alias("segment"))))
        each = each.select(_key(F.col("tree"), height, F.col("children.pos")).alias("node"), "parent", "children.digest", "children.row", "segment")
        below = each if below is None else below.unionByName(each)
        tops = blocks.select("tree", F.col("block").alias("pos"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("climbed.top").alias("digest"), no_row)
        done = tops.where("size = 1").select("tree", "digest")
        last = done if last is None else last.unionByName(done)
        nodes, height, most = tops.where("size > 1"), height + 1, -(-most // BLOCK)
    return last, below


def _jump(nodes: DataFrame) -> DataFrame:
    """Pointer jumping: extend the ``segment`` of every ``node`` until it reaches the root, where ``parent`` is null."""
    nodes = cut_lineage(nodes)
    while not nodes.where("parent IS NOT NULL").isEmpty():
        ahead = nodes.select(F.col("node").alias("parent"), F.col("parent").alias("next"), F.col("segment").alias("further"))
        segment = F.concat("segment", F.coalesce("further", F.lit(b""))).alias("segment")
        nodes = cut_lineage(nodes.join(ahead, "parent", "left").select("node", F.col("next").alias("parent"), segment))
    return nodes


def prove(rows: DataFrame) -> DataFrame:
    """The way of every row to the root.

    Takes ``group`` (may be null; nulls come first), ``id`` (sorts within the
    group), ``leaf`` (hex digest) and ``row`` (a struct that is handed
    through). Returns ``row``, ``leaf``, ``subroot``, ``root`` (hex) and
    ``proof`` (see :func:`climb`).
    """
    ship_package(rows.sparkSession)
    rows = rows.select("group", "id", F.unhex("leaf").alias("digest"), "row")
    placed = numbered(rows, [F.col("group").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("digest")])
    groups = placed.groupBy(F.col("group").alias("of")).agg(F.min("place").alias("start"), F.count("*").alias("size"))
    groups = cut_lineage(numbered(groups, [F.col("start")]).withColumnRenamed("place", "tree"))
    leaves = placed.join(groups, F.col("group").eqNullSafe(F.col("of")))
    leaves = leaves.select("tree", (F.col("place") - F.col("start")).alias("pos"), "size", "digest", "row")

    n_groups, most = groups.agg(F.count("*"), F.max("size")).first()
    subroots, below = _grow(leaves, most or 0)
    no_row = F.lit(None).cast(leaves.schema["row"].dataType).alias("row")
    tops = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("pos"), F.lit(n_groups).alias("size"), "digest", no_row)
    roots, above = _grow(tops, n_groups)
    root = roots.select(_hex(F.col("digest"))).first()

    ways = _jump(below.where("node.height > 0").unionByName(above).select("node", "parent", "segment"))
    leaves = below.where("node.height = 0").join(ways.select(F.col("node").alias("parent"), F.col("segment").alias("further")), "parent")
    found = leaves.join(subroots.select("tree", _hex(F.col("digest")).alias("subroot")), F.col("node.tree") == F.col("tree"))
    proof = F.concat("segment", "further").alias("proof")
    return found.select("row", _hex(leaves["digest"]).alias("leaf"), "subroot", F.lit(root[0] if root else None).alias("root"), proof)
