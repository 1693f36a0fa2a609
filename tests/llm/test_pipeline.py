"""The corpus pipeline over the smallest tables."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_keeps_the_columns_and_takes_effect(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        out = stage(spark, docs, sf_small)
        assert out.columns == docs.columns
        assert 0 < out.count() <= left
    final = corpus_pipeline.run(spark, sf_small)
    assert final.columns == [*docs.columns, "shard", "slot"] and final.count() > 0


def test_columns_named_like_results_keep_their_values(spark, sf_small):
    names = ["n_words", "kept", "fingerprint", "first", "item_ids", "size", "target", "copies"]
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("*", *(F.concat(F.lit(n), "doc_id").alias(n) for n in names))
    for name, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, docs, sf_small)
        assert out.columns == docs.columns
        rows = out.select("doc_id", *names).collect()
        assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names), name
