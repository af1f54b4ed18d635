import os

import corpus_pipeline


def test_every_stage_takes_what_the_one_before_kept(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, odd), "stage")
        assert docs.columns == columns and 0.8 * n < docs.count() < n, name
        n = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_no_documents(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd).count() == 0
