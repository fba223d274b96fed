import corpus_pipeline
from tests.llm.made_up import SCHEMA, documents, rows, texts


def test_stages_keep_the_columns_and_the_clean_documents(spark, tmp_path):
    documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents(spark).columns, name
    kept = {r.doc_id for r in docs.collect()}
    plain = {}
    for i, text, *_ in rows(texts()):
        plain[text] = min(i, plain.get(text, i))
    assert {plain[t] for t in texts()[5:12]} <= kept
    assert not kept & {i for i, t, *_ in rows(texts()) if not t or len(t) < 100}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == kept


def test_an_empty_table_passes_all_stages(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
