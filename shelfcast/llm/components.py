"""Connected components of links between documents, as Spark joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: ``id`` and ``component_id``.

    Takes links ``a``, ``b`` (long). Every round hangs an id's neighbours on
    the smallest of them, first the larger ones, then the smaller ones, until
    each component is a star around its smallest id. Minima are taken before
    the shuffle, so an id with many links does not gather them in one task.
    Each round is written (checkpoint) and survives lost executors.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = cut_lineage(links.where("a <> b").select(high, low).distinct())
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        state = found
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = cut_lineage(smaller.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct())
