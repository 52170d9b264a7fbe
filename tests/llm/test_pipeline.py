"""The corpus pipeline on a small folder of tables."""

import corpus_pipeline


def test_stages_keep_columns_and_only_drop_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").cache()
    ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns, name
        assert {r["doc_id"] for r in out.select("doc_id").collect()} <= ids
    packed = corpus_pipeline.run(spark, folder).toPandas()
    assert 0.5 * len(ids) < packed["doc_id"].nunique() < len(ids)
    whole = packed.groupby("doc_id").agg(length=("length", "sum"), total=("doc_tokens", "first"))
    assert (whole["length"] == whole["total"]).all()
