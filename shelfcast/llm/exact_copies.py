"""Finding equal texts with a two-pass Bloom filter.

The first pass sets two bits per text digest and keeps those bits that were
set more than once. The second pass looks up every row: if either of its bits
was set only once, its text occurs once, and the row passes straight through.
Only the other rows are shuffled and grouped, which also sorts out the few
that share bits by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.url_rules import LOWER, UPPER

BLOCK_BITS = 32768  # bits in one block of the filter, as bitmap_construct_agg() builds them
BITS_PER_ROW = 16
MAX_BLOCKS = 1 << 16  # 256 MB; with more rows than this filter can tell apart, more of them are shuffled


def text_digest(text: Column) -> Column:
    """Hex SHA-256 of a text with A-Z in lower case (null: empty)."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), 256)


def _bits(digest: Column, blocks: int) -> tuple[Column, Column]:
    """The filter block of a digest and its two bits there."""
    value = F.xxhash64(digest)
    block = F.pmod(value, F.lit(blocks))
    other = F.xxhash64(digest, F.lit(1))
    return block, F.array(F.pmod(other, F.lit(BLOCK_BITS)), F.pmod(F.shiftright(other, 32), F.lit(BLOCK_BITS)))


def repeated_bits(digests: DataFrame, blocks: int) -> DataFrame:
    """First pass over a column ``digest``: per filter block, a bitmap of the bits set more than once."""
    block, bits = _bits(F.col("digest"), blocks)
    hits = digests.select(block.alias("block"), F.explode(bits).alias("bit")).groupBy("block", "bit").count()
    return hits.where("count > 1").groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap"))


def is_set(bitmap: Column, bit: Column) -> Column:
    """Whether a bit of a bitmap made by bitmap_construct_agg() is set; false without a bitmap."""
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1, F.lit(False))


def flag_repeats(docs: DataFrame) -> DataFrame:
    """Both passes: add ``may_repeat``, false only where a row's ``digest`` occurs once."""
    digests = docs.select("digest")
    blocks = min(MAX_BLOCKS, 1 + digests.count() * BITS_PER_ROW // BLOCK_BITS)
    bitmaps = F.broadcast(repeated_bits(digests, blocks))  # MAX_BLOCKS bounds its size
    block, bits = _bits(F.col("digest"), blocks)
    looked_up = docs.withColumns({"block": block, "bits": bits}).join(bitmaps, "block", "left")
    both = is_set(F.col("bitmap"), F.get("bits", F.lit(0))) & is_set(F.col("bitmap"), F.get("bits", F.lit(1)))
    return looked_up.withColumn("may_repeat", both).drop("block", "bits", "bitmap")


def mark_copies(digests: DataFrame) -> DataFrame:
    """For rows of ``doc_id`` and ``digest``: which row of equal texts stays, and how many there are.

    Adds ``keep_id`` (the largest ``doc_id`` of the group; null if none has
    one), ``group_size`` and ``kept``. Of repeated rows with the same
    ``doc_id`` and text one is kept.
    """
    flagged = flag_repeats(digests)
    once = flagged.where("NOT may_repeat").drop("may_repeat")
    once = once.withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)})
    rows = flagged.where("may_repeat").drop("may_repeat")
    groups = rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    same_id = Window.partitionBy("digest", "doc_id").orderBy("doc_id")
    rows = rows.withColumn("nth", F.row_number().over(same_id)).join(groups, "digest")
    rows = rows.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).drop("nth")
    return once.unionByName(rows)


def drop_copies(docs: DataFrame) -> DataFrame:
    """Of documents with equal texts keep the one with the largest ``doc_id``; all columns stay as they are."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    flagged = flag_repeats(docs.select(row, F.col("doc_id"), text_digest(F.col("text")).alias("digest")))
    once = flagged.where("NOT may_repeat").select("row.*")
    rows = flagged.where("may_repeat").drop("may_repeat")
    last = rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id")).withColumnRenamed("digest", "kept_digest")
    stays = (F.col("digest") == F.col("kept_digest")) & F.col("doc_id").eqNullSafe(F.col("keep_id"))
    nth = F.row_number().over(Window.partitionBy("digest", "doc_id").orderBy("doc_id"))
    kept = rows.join(last, stays).withColumn("nth", nth).where("nth = 1").select("row.*")
    return once.unionByName(kept)
