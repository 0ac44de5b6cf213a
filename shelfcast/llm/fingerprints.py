"""Document fingerprints: a Merkle tree over the sections and paragraphs of a text.

Sections are separated by an empty line, paragraphs by a line break. Every
paragraph has a digest, a section's digest covers its paragraphs' and the root
covers the sections', so equal roots mean equal texts, and where roots differ
only differing branches need a look to find the edit. For likeness between
texts that differ, each paragraph is also cut into short blocks, which start
anew after a sentence's end.

Everything here is a Column expression. A null text counts as empty; an empty
text has one section with one empty paragraph and no blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.tables import with_next

BLOCK = r"[^\n.!?]{1,32}+[.!?]?+|[.!?]++"


def merkle_tree(text: Column) -> Column:
    """Struct of ``root`` (hex SHA-256) and ``sections``, the paragraph digests of each section."""
    text = F.coalesce(text, F.lit(""))

    def paragraphs(section: Column) -> Column:
        return F.transform(F.split(section, "\n", -1), lambda p: F.sha2(p, 256))

    sections = F.transform(F.split(text, "\n\n", -1), paragraphs)
    return F.struct(_root(sections).alias("root"), sections.alias("sections"))


def _root(sections: Column) -> Column:
    digests = F.transform(sections, lambda paragraphs: F.sha2(F.array_join(paragraphs, ""), 256))
    return F.sha2(F.array_join(digests, ""), 256)


def text_blocks(text: Column) -> Column:
    """Hashes of a text's distinct blocks."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(BLOCK), F.lit(0))
    return F.array_distinct(F.transform(found, lambda b: F.hash(b)))


def likeness(root: Column, blocks: Column, other_root: Column, other_blocks: Column) -> Column:
    """1 for equal texts, else the share of distinct blocks that both texts have (0 to 1; 0 if neither has any)."""
    both = F.size(F.array_intersect(blocks, other_blocks))
    shared = F.try_divide(2.0 * both, F.size(blocks) + F.size(other_blocks))
    return F.when(root == other_root, 1.0).otherwise(F.coalesce(shared, F.lit(0.0)))


def first_difference(sections: Column, other: Column) -> Column:
    """Struct of ``section`` and ``paragraph`` (from 0) where two trees first differ; null if they don't."""

    def first(a: Column, b: Column) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size(a), F.size(b)) - 1)
        return F.array_min(F.filter(places, lambda i: ~F.get(a, i).eqNullSafe(F.get(b, i))))

    section = first(sections, other)
    nothing = F.array().cast("array<string>")
    paragraph = first(F.coalesce(F.get(sections, section), nothing), F.coalesce(F.get(other, section), nothing))
    return F.when(section.isNotNull(), F.struct(section.alias("section"), paragraph.alias("paragraph")))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited version, and tell how near the two are.

    The edit puts the beginning of the next document (by descending
    ``doc_id``; after the last comes the first) in place of the text's last
    half. Takes ``doc_id`` (unique) and ``text``; other columns are ignored.
    A row without ``doc_id`` has no next document: it loses its last half.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = docs.where("doc_id IS NOT NULL")
    sizes = known.select("doc_id", F.floor(F.char_length("text") / 2).cast("int").alias("half"))
    order = with_next(sizes, [F.desc("doc_id")], ["doc_id"], wrap=True)
    wanted = order.select(F.col("next_doc_id").alias("doc_id"), F.col("doc_id").alias("wanted_by"), "half")
    # Both joins read one shuffle of the texts; only the part that the edit needs moves on to the document before.
    heads = known.join(wanted, "doc_id").select(
        F.col("wanted_by").alias("doc_id"),
        F.left("text", F.col("half")).alias("graft"),
        merkle_tree(F.col("text"))["root"].alias("next_root"),
        text_blocks(F.col("text")).alias("next_blocks"),
    )
    paired = known.join(heads, "doc_id").unionByName(docs.where("doc_id IS NULL"), allowMissingColumns=True)
    length = F.char_length("text")
    kept = F.left("text", (length - F.floor(length / 2)).cast("int"))
    edited = paired.withColumn("edited", F.concat(kept, F.coalesce("graft", F.lit(""))))
    trees = edited.withColumns({
        "tree": merkle_tree(F.col("text")),
        "edited_tree": merkle_tree(F.col("edited")),
        "blocks": text_blocks(F.col("text")),
        "edited_blocks": text_blocks(F.col("edited")),
    })
    root, edited_root = F.col("tree.root"), F.col("edited_tree.root")
    return trees.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        root.alias("fingerprint"),
        edited_root.alias("edited_fingerprint"),
        likeness(root, F.col("blocks"), edited_root, F.col("edited_blocks")).alias("near_edited"),
        F.coalesce(likeness(root, F.col("blocks"), F.col("next_root"), F.col("next_blocks")), F.lit(0.0)).alias("near_next"),
        first_difference(F.col("tree.sections"), F.col("edited_tree.sections")).alias("first_edit"),
    )
