"""Every stage of the corpus pipeline on odd and empty tables."""

import corpus_pipeline
from tests.llm.test_operators import DOCS, ODD


def test_stages_take_odd_and_empty_tables(spark, tmp_dir):
    spark.createDataFrame([(1, "a passage that only the benchmark has")], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    docs = spark.createDataFrame(ODD + [(20, "It is A PASSAGE that only the benchmark has.", "b", "en", 1, "x", "a")], DOCS)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tmp_dir).count() == 0, name
        kept = stage(spark, docs, tmp_dir)
        assert set(kept.columns) >= set(docs.columns), name
        ids = {r.doc_id for r in kept.collect()}
        gone = {"language": {1, 2, 3, 10}, "near copies": {2, 3, 6}, "benchmark text": {20}, "shards": set()}
        if name in gone:
            assert ids == {r[0] for r in ODD} | {20} - gone[name] if name == "shards" else ids == ({r[0] for r in ODD} | {20}) - gone[name], name


def test_whole_pipeline(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    result = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert result.columns == [*docs.columns, "shard", "slot"]
    assert 0 < result.select("doc_id").distinct().count() <= docs.count()
