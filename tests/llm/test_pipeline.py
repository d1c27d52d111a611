"""The corpus pipeline from raw documents to the mixture."""

from __future__ import annotations

import corpus_pipeline
from earnedflow.llm.decontamination import contamination
from earnedflow.llm.tables import read


def test_each_stage_works_on_what_the_one_before_kept(spark, small_dir):
    docs = read(spark, small_dir, "documents")
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = corpus_pipeline.run(spark, small_dir)
    assert got.columns[:len(docs.columns)] == docs.columns
    kept = {r.doc_id: r.text for r in got.collect()}
    assert len(texts) / 3 < len(kept) < len(texts) and all(texts[i] == t for i, t in kept.items())
    bare = ["".join((t or "").split()) for t in kept.values()]
    assert len(set(bare)) == len(bare), "no exact copies"
    assert contamination(got.select("doc_id", "text"), read(spark, small_dir, "benchmark")).filter("contaminated").count() == 0
