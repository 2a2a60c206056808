"""The corpus pipeline end to end, and each stage on odd and empty tables."""

import corpus_pipeline


def test_runs_and_keeps_columns(spark, data_dir, vocabulary):
    out = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert out.count() > 0 and "ids" in out.columns


def test_stages_on_odd_and_empty_tables(spark, odd_docs, no_docs, vocabulary):
    for docs in (odd_docs.withColumnRenamed("size", "lang").selectExpr("*", "1 n_chars").withColumn("lang", odd_docs["source"]), None):
        docs = docs if docs is not None else no_docs.selectExpr("*", "source lang", "1 n_chars")
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, "")
            assert name == "packing" or out.columns == docs.columns, name
            assert (out.count() > 0) == (docs.count() > 0), name
