"""The corpus pipeline over the small tables: each stage's decisions take effect on what the next one reads."""

import corpus_pipeline
from cohortlens.llm.decontamination import without_benchmark_items
from cohortlens.llm.ngram_join import one_of_each


def test_pipeline_applies_every_stage(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, small_dir).checkpoint()
        assert left.columns == documents.columns and 0 < left.count() <= docs.count()
        docs = left
    # nothing is left for the stages to remove
    assert one_of_each(docs).count() == docs.count()
    assert without_benchmark_items(docs, spark.read.parquet(f"{small_dir}/benchmark.parquet")).count() == docs.count()
    assert docs.where("text rlike '[a-z0-9]@[a-z0-9-]+[.][a-z]'").count() == 0
    mixed = corpus_pipeline.run(spark, small_dir)
    assert {r.doc_id for r in mixed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
