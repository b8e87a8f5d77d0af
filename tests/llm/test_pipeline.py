"""The corpus pipeline on a small made-up corpus."""

import os

import corpus_pipeline


def test_stages_keep_clean_documents(spark, data_root, tmp_path):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    schema, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, None).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        if name != "sequences":
            assert docs.columns == schema
            assert docs.select("doc_id").distinct().count() == docs.count() > 0.7 * before
    assert docs.groupBy("sequence_id").agg({"length": "sum"}).agg({"sum(length)": "max"}).first()[0] <= corpus_pipeline.SEQUENCE_LENGTH


def test_languages_are_predicted_once_a_text(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    plan = corpus_pipeline.keep_known_languages(spark, docs, None)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
