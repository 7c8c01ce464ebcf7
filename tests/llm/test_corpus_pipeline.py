"""The pipeline's stages on the given tables, those with odd rows among them."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_each_stage_keeps_rows_and_columns_of_documents(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables).checkpoint()
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count() and kept.exceptAll(docs).isEmpty()
        docs = kept
    mixed = corpus_pipeline.mix(spark, docs, tables)
    assert mixed.count() > 0 and mixed.drop("repetition").distinct().exceptAll(docs.distinct()).isEmpty()


def test_odd_rows_extra_columns_and_empty_tables(spark, tmp_path):
    # Invented documents; the columns after the first four are named like some of the stages' own.
    extra = ("features", "size", "fingerprint", "copies", "own", "repetition")
    columns = "doc_id long, text string, source string, lang string, " + ", ".join(f"{name} string" for name in extra)
    question, answer = "which river runs past the old mill town of harrow", "the silver brook beyond the northern hills"
    texts = [
        (1, "A plain text about bread and how to bake it at home"), (2, "A plain  text about bread and how to bake it at home"),
        (3, None), (4, ""), (None, "Notes on sailing small boats in a strong wind"), (None, "Notes on sailing small boats in a strong wind"),
        (5, f"Question: {question}? Answer: {answer}"), (6, "Seven ways to mend a fence before the winter comes"),
    ]
    docs = spark.createDataFrame([(*row, None, "en", *extra) for row in texts], columns)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([(1, f"Question: {question}? Answer: {answer}")], "item_id long, text string")
    for name, rows in (("some", docs), ("none", docs.limit(0))):
        for table, frame in (("documents", rows), ("labels", labels), ("benchmark", items)):
            frame.write.parquet(f"{tmp_path}/{name}/{table}.parquet")
    found = corpus_pipeline.run(spark, f"{tmp_path}/some")
    assert {row.doc_id for row in found.collect()} == {1, 3, None, 6}
    assert found.filter("size = 'size' and own = 'own' and repetition >= 1").count() == found.count()
    empty = corpus_pipeline.run(spark, f"{tmp_path}/none")
    assert empty.count() == 0 and sorted(empty.columns) == sorted(docs.columns)
