"""The corpus pipeline over odd rows: every stage keeps its promise and the columns."""

from __future__ import annotations

import corpus_pipeline


def test_stages_over_odd_rows(spark, odd_docs, no_docs, tiny_dir):
    for docs in (odd_docs, no_docs):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            before = docs
            docs = stage(spark, docs, tiny_dir)
            assert docs.columns == before.columns, name
            assert docs.select("doc_id").exceptAll(before.select("doc_id")).isEmpty(), name
        pieces = corpus_pipeline.STAGES[-1][1](spark, docs, tiny_dir)
        assert {r["doc_id"] for r in pieces.collect()} == {r["doc_id"] for r in docs.collect()}


def test_whole_run(spark, tiny_dir):
    pieces = corpus_pipeline.run(spark, tiny_dir)
    kept, total = pieces.select("doc_id").distinct().count(), spark.read.parquet(f"{tiny_dir}/documents.parquet").count()
    assert 0.6 * total < kept < total
