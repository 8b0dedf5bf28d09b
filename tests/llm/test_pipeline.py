import corpus_pipeline
from conftest import data_dir


def test_each_stage_keeps_the_columns_and_only_its_own_documents(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        now = {r.doc_id for r in docs.select("doc_id").collect()}
        assert now <= kept and len(now) > 0.7 * len(kept), name
        assert docs.columns[:len(columns)] == columns and (len(docs.columns) == len(columns) or number == 4), name
        kept = now
    final = {r.doc_id: r.taken for r in corpus_pipeline.run(spark, folder).collect()}
    assert final == {r.doc_id: r.taken for r in docs.collect()}
