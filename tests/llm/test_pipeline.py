import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, left, odd).cache()
        assert got.columns == docs.columns, name
        assert left.count() * 0.4 < got.count() <= left.count(), name
        left = got
    assert corpus_pipeline.run(spark, odd).select("doc_id").distinct().count() == left.select("doc_id").distinct().count()
