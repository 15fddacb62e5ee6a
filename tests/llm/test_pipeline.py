"""The corpus pipeline from documents to packed sequences."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_all_stages_and_continuing_a_stopped_run(spark, sf001, monkeypatch):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    calls = []

    def counted(name, stage):
        return name, lambda *args: calls.append(name) or stage(*args)

    stages = [counted(*s) for s in corpus_pipeline.STAGES]
    broken = ("source mix", lambda *args: (_ for _ in ()).throw(RuntimeError("stopped")))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:3], broken, stages[4]])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, sf001, "again")
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed = corpus_pipeline.run(spark, sf001, "again")
    assert calls == [name for name, _ in stages]  # none of them twice
    assert packed.count() and packed.join(documents, "doc_id", "left_anti").count() == 0
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_stages_take_odd_rows_and_empty_tables(spark):
    """Null and empty texts, repeated rows, and columns named like those that stages use."""
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text, "en", "a", 9, "x"), (1, text, "en", "a", 9, "x"), (2, None, None, None, None, None), (3, "", "en", "b", 0, "y"), (4, text + " end", None, "b", 9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size string")
    for df in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, df, "")
            assert (name == "packing" or out.columns == docs.columns) and (out.count() > 0) == (df is docs), name


def test_every_stage_works_on_what_the_last_kept(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).persist()
        assert docs.columns == columns, name
        sizes.append(docs.count())
    assert sizes[1] < sizes[0] and sizes[2] == sizes[1] and 0 < sizes[3] <= sizes[2]
