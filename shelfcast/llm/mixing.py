"""Mixing sources to target weights with a hypergeometric splitting tree.

Each source's documents fall into blocks by a hash, so the order of the blocks
is a random one. A source's target gives it a quota of blocks, which may go
through all its blocks and on into a second round. A tree halves the output
shards again and again, and each time the quotas are split at random in the
way that drawing blocks without replacement would (multivariate
hypergeometric). Each shard thus gets its own run of every source's blocks;
all shards are about equally long, and rows are shuffled within their shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.words import WORD_PATTERN
from shelfcast.session import cut_lineage, ship_package

WEIGHTS = (3, 1, 2)  # of the sources in the order of their names, repeating
SHARE = 1.5  # size of the mix as a share of all sizes
CLOSE = 0.001  # share of its target that a source may lack while it has documents left to try
MOST = 2  # times that a document may be taken
BLOCK_ROWS = 256
SHARD_BLOCKS = 64
SEED = 17


def targets(sizes: pd.DataFrame, share: float = SHARE, most: int = MOST) -> pd.Series:
    """Each source's target from its ``size`` and ``weight``.

    The mix is shared out by weight. No target exceeds ``most`` times its
    source's size; what it would have had beyond is shared out again.
    """
    total, size, weight = share * sizes["size"].sum(), sizes["size"].to_numpy(float), sizes["weight"].to_numpy(float)
    full = np.zeros(len(sizes), bool)
    while True:
        unit = (total - most * size[full].sum()) / max(weight[~full].sum(), 1e-300)
        over = ~full & (unit * weight > most * size)
        if not over.any():
            return pd.Series(np.where(full, most * size, unit * weight), sizes.index)
        full |= over


def _split(quotas: np.ndarray, shards: int, shard: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of every source in one shard: one way down the splitting tree."""
    begin, own, low, high = np.zeros_like(quotas), quotas, 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        random = np.random.default_rng([SEED, low, high])
        size = int(own.sum()) * (middle - low) // (high - low)
        left = random.multivariate_hypergeometric(own, size, method="marginals")
        if shard < middle:
            own, high = left, middle
        else:
            begin, own, low = begin + left, own - left, middle
    return begin, own


def _fill(rows: str, need: str) -> str:
    """SQL that picks from ``rows`` (of nth and size), in turn, what still fits into ``need``: what it took, and the need left."""
    return (
        f"aggregate({rows}, named_struct('need', cast({need} as double), 'taken', cast(array() as array<int>)), "
        "(s, r) -> if(r.size <= s.need, named_struct('need', s.need - r.size, 'taken', array_append(s.taken, r.nth)), s))"
    )


def _filled_blocks(blocks: DataFrame, placed: DataFrame) -> DataFrame:
    """What the last round through each source takes: ``number``, ``rank``, ``whole`` and, of blocks not taken whole, ``taken``.

    Whole blocks are taken as long as they fit. Of the next block, documents
    are taken in turn if they fit. If a long one did not, the blocks behind it
    fill what is missing in the same way.
    """
    need = F.col("target") - F.col("rounds") * F.col("source_size")
    goals, found = blocks.groupBy("number").agg(F.max(need).alias("need"), F.lit(0).alias("first"), F.max("target").alias("target")), None
    while True:
        behind = F.sum("size").over(Window.partitionBy("number").orderBy("rank")) - F.col("size")
        ahead = blocks.drop("target").join(goals, "number").where(F.col("rank") >= F.col("first"))
        ahead = ahead.withColumn("need", F.col("need") - behind).where("need > 0").withColumn("whole", F.col("need") >= F.col("size"))
        broken = ahead.where("NOT whole").select("number", "block", "need")
        rows = placed.join(broken, ["number", "block"]).groupBy("number", "block", "need")
        rows = rows.agg(F.sort_array(F.collect_list(F.struct("nth", "size"))).alias("rows"))
        rows = rows.select("number", "block", F.expr(_fill("rows", "need")).alias("fill"))
        ahead = cut_lineage(ahead.join(rows, ["number", "block"], "left").select("number", "rank", "whole", "target", "fill"))
        part = ahead.select("number", "rank", "whole", "fill.taken")
        found = part if found is None else found.unionByName(part)
        goals = ahead.where((~F.col("whole")) & (F.col("fill.need") > CLOSE * F.col("target")))
        goals = goals.select("number", F.col("fill.need").alias("need"), (F.col("rank") + 1).alias("first"), "target")
        if goals.isEmpty():
            return found


def mix(docs: DataFrame) -> DataFrame:
    """Decide how often each document is taken, and into which shards it goes.

    Takes ``doc_id``, ``source`` and ``size`` (not null), keeps all columns and
    adds ``source_size``, ``target`` (both of the source) and ``shards``, one
    entry for each time that the document is taken, at most ``MOST``. A null
    source is a source of its own, after the others. Equal input gives an
    equal mix. One row a source passes through the driver.
    """
    spark = docs.sparkSession
    ship_package(spark)
    totals = docs.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs"))
    sources = pd.DataFrame([r.asDict() for r in totals.collect()], columns=["source", "size", "docs"])
    names = sources["source"].map(lambda s: (s is None, (s or "").encode()))
    sources = sources.loc[names.sort_values().index].reset_index(drop=True)
    sources["weight"] = [WEIGHTS[i % len(WEIGHTS)] for i in sources.index]
    sources["target"] = targets(sources)
    sources["blocks"] = -(-sources["docs"] // BLOCK_ROWS)
    sources["number"] = sources.index
    kinds = "source string, source_size long, target double, blocks long, number int"
    rows = sources[["source", "size", "target", "blocks", "number"]].astype(object).itertuples(index=False, name=None)
    known = F.broadcast(spark.createDataFrame(list(rows), kinds)).alias("s")

    columns = [F.col(f"d.`{c}`") for c in docs.columns]
    placed = docs.alias("d").join(known, F.col("d.source").eqNullSafe(F.col("s.source")))
    block = F.pmod(F.xxhash64("d.doc_id", F.lit(SEED)), "s.blocks").alias("block")
    placed = placed.select(F.struct(*columns).alias("row"), "number", "source_size", "target", block, F.col("d.size").alias("size"), "d.doc_id")
    turn = Window.partitionBy("number", "block").orderBy(F.xxhash64("doc_id"), "doc_id", "size")
    placed = placed.withColumn("nth", F.row_number().over(turn))

    # Whole rounds through a source, then blocks in turn.
    blocks = placed.groupBy("number", "block", "source_size", "target").agg(F.sum("size").alias("size"))
    rounds = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rank = F.row_number().over(Window.partitionBy("number").orderBy("block")) - 1
    blocks = cut_lineage(blocks.withColumns({"rounds": rounds, "rank": rank}))
    blocks = blocks.join(_filled_blocks(blocks, placed), ["number", "rank"], "left")
    blocks = cut_lineage(blocks.withColumn("times", (F.col("rounds") + F.coalesce(F.col("whole").cast("int"), F.lit(0))).cast("int"))
                         .withColumn("partly", F.coalesce(~F.col("whole"), F.lit(False))))

    draws = blocks.groupBy("number").agg(F.sum(F.col("times") + F.col("partly").cast("int")).alias("quota"), F.count("*").alias("n"))
    quotas, held = np.zeros(len(sources), np.int64), np.ones(len(sources), np.int64)
    for number, quota, n in draws.collect():
        quotas[number], held[number] = quota, n
    shards = max(1, int(quotas.sum()) // SHARD_BLOCKS)

    def deal(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for shard in part["id"].tolist():
                begin, own = _split(quotas, shards, shard)
                number = np.repeat(np.arange(len(own)), own)
                draw = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own) + begin[number]
                yield pd.DataFrame({"number": number, "rank": draw % held[number], "shard": shard})

    dealt = spark.range(shards).mapInPandas(deal, "number int, rank int, shard long")
    dealt = dealt.groupBy("number", "rank").agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    blocks = blocks.select("number", "block", "rank", "times", "taken").join(dealt, ["number", "rank"], "left")
    found = placed.join(blocks.drop("rank"), ["number", "block"])
    times = F.col("times") + F.coalesce(F.array_contains("taken", F.col("nth")), F.lit(False)).cast("int")
    shards_of = F.slice(F.coalesce("shards", F.array().cast("array<bigint>")), F.lit(1), times)
    return found.select(*[F.col(f"row.`{c}`") for c in docs.columns], "source_size", "target", shards_of.alias("shards"))


def word_count(text) -> F.Column:
    """Number of words in a text (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: documents by shard, in random order within it, repeated where taken twice; columns stay."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    mixed = mix(docs.select(row, "doc_id", "source", word_count(F.col("text")).alias("size")))
    taken = mixed.select("row", "doc_id", F.posexplode("shards").alias("copy", "shard"))
    order = F.xxhash64("doc_id", "copy", F.lit(SEED))
    return taken.repartition("shard").sortWithinPartitions("shard", order).select("row.*")
