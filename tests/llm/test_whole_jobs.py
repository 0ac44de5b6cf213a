"""The jobs over stored tables, and the pipeline from documents to sequences."""

import os

import corpus_pipeline
import pytest

from shelfcast.llm import jobs
from shelfcast.llm.packing import CAPACITY

PER_DOCUMENT = {
    jobs.fingerprint_documents: ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    jobs.remove_repeated_passages: ["doc_id", "n_words", "n_removed", "kept_sha256"],
    jobs.mix_sources: ["doc_id", "size", "source_size", "target", "taken"],
    jobs.score_quality: ["doc_id", "held_out", "score", "predicted"],
    jobs.score_likeness_to_good: ["doc_id", "score"],
    jobs.group_near_copies: ["doc_id", "fingerprint", "component_id"],
    jobs.group_exact_copies: ["doc_id", "keep_id", "group_size", "kept", "text_sha256"],
    jobs.group_similar_documents: ["doc_id", "n_shingles", "component_id"],
}


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda job: job.__name__)
def test_one_row_for_every_document(spark, data_root, job):
    data_dir = os.path.join(data_root, "sf0.001")
    found = job(spark, data_dir)
    assert found.columns[: len(PER_DOCUMENT[job])] == PER_DOCUMENT[job]
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").toPandas()["doc_id"]
    assert sorted(found.select("doc_id").toPandas()["doc_id"]) == sorted(documents)


def test_pipeline_packs_what_the_stages_keep(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    pieces = corpus_pipeline.run(spark, data_dir).select("doc_id", "piece", "length", "sequence_id", "offset").toPandas()
    placed = pieces.sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id")["length"].cumsum()
    assert (placed["offset"] == ends - placed["length"]).all() and ends.max() <= CAPACITY
    assert pieces.groupby(["doc_id", "piece"]).size().max() <= 2

    copies = jobs.group_exact_copies(spark, data_dir).toPandas().set_index("doc_id")["text_sha256"]
    used = pieces["doc_id"].unique()
    assert len(used) and copies[used].is_unique
    # Ids don't follow the plan, in which sequences of like pieces stand together.
    first = placed.groupby("sequence_id")["length"].first()
    assert not first.is_monotonic_decreasing and not first.is_monotonic_increasing
