from __future__ import annotations

import os

import corpus_pipeline
from follownet.llm import queries


def test_pipeline_runs_from_documents_to_sequences(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, base)
        assert kept.columns == docs.columns
    packed = corpus_pipeline.run(spark, base)
    assert packed.select("doc_id").distinct().count() == kept.count() < docs.count()
    assert packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= queries.SEQUENCE_LENGTH


def test_held_out_languages(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    lang = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    found = queries.languages(spark, base).where("held_out").join(lang, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()
