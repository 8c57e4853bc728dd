"""The corpus pipeline from end to end on the small tables."""

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_the_columns_and_pack_what_is_left(spark):
    tables = data_dir("sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    quality = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    formed = corpus_pipeline.keep_well_formed(spark, docs, tables)
    good = corpus_pipeline.keep_good(spark, formed, tables)
    assert formed.columns == good.columns == docs.columns
    left = {r["doc_id"] for r in good.select("doc_id").collect()}
    assert not any(quality.get(i) == 0 for i in left)
    packed = corpus_pipeline.run(spark, tables)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} <= left
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
