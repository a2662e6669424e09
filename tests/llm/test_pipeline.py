"""The whole pipeline over the smallest tables and over odd rows."""

import os

import corpus_pipeline
from hirescope.llm import compression, licences, toxicity
from hirescope.sources.feed import read_table


def test_stages_keep_the_columns_and_drop_only_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = read_table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        assert 0 < after.count() < docs.count() + 1 and after.exceptAll(docs).count() == 0
        docs = after
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().exceptAll(docs.select("doc_id")).count() == 0


def test_odd_rows_pass_through(spark, tmp_path):
    rows = [(None, None, None, None, None), (1, "", "en", "a", 0), (1, "", "en", "a", 0),
            (2, "one and only " * 3 + " ".join(map(str, range(900))), None, None, 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count() <= 1


def test_no_documents(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert toxicity.toxicity_scores(spark, str(tmp_path)).count() == 0
    assert licences.document_licences(spark, str(tmp_path)).count() == 0
    assert compression.document_quality(spark, str(tmp_path)).count() == 0
