import os

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    left = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables).checkpoint()
        assert kept.columns == docs.columns and 0 < kept.count() <= left
        docs, left = kept, kept.count()
    packed = corpus_pipeline.run(spark, tables)
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == {r[0] for r in docs.select("doc_id").collect()}
