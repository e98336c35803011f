"""The corpus pipeline from end to end."""

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, size = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, odd)
        assert docs.columns == columns, name
        assert 0 < docs.count() < size, name
    tokens = corpus_pipeline.run(spark, odd)
    assert tokens.columns[:4] == ["doc_id", "start", "n_tokens", "ids_crc32"] and tokens.count() > 0
