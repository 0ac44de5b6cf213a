"""Jobs over the text tables: each takes ``(spark, data_dir)`` and returns one row per document, page or piece."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (
    exact_copies,
    fingerprints,
    language_models,
    licenses,
    mixing,
    packing,
    quality,
    repeated_passages,
    shingle_join,
    simhash,
    url_rules,
)
from shelfcast.llm.tables import read_table
from shelfcast.session import cut_lineage

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, with the likeness of the two."""
    return fingerprints.compare_with_edits(read_table(spark, data_dir, "documents"))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, url_rules.RULE_FIELDS)
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), rules)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 and more words that an earlier document has already; a digest stands for the kept text."""
    kept = repeated_passages.remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, by SimHash."""
    return simhash.near_copies(read_table(spark, data_dir, "documents"))


def group_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    docs = read_table(spark, data_dir, "documents")
    digests = cut_lineage(docs.select("doc_id", exact_copies.text_digest(F.col("text")).alias("digest")))
    marked = exact_copies.mark_copies(digests)
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of every document, by the weight of its source."""
    docs = read_table(spark, data_dir, "documents")
    sizes = cut_lineage(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    taken = (F.col("size") * F.size("shards")).alias("taken")
    return mixing.mix(sizes).select("doc_id", "size", "source_size", "target", taken, "source", "shards")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document goes in training sequences of at most 1024 tokens."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.cut_documents(docs, packing.tokenizer_path())
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality by a model learnt from labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.train(docs, read_table(spark, data_dir, "labels"))
    accepted = (F.col("score") >= quality.ACCEPTED).cast("int").alias("predicted")
    return quality.score_texts(docs, model).select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", accepted)


def score_likeness_to_good(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more every document is like those labelled good than like the whole corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    return language_models.score_texts(docs, good)


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in every document, with its place."""
    return licenses.scan(read_table(spark, data_dir, "documents"))


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents with mostly the same word shingles that each document belongs to."""
    return shingle_join.similar_documents(read_table(spark, data_dir, "documents"))
