"""The whole pipeline, and each stage's share of what it is given, on all documents of a table."""

from pyspark.sql import functions as F

import corpus_pipeline
from paylake.llm import mixing
from paylake.llm.staging import documents, stage


def test_each_stage_keeps_clean_documents(spark, data_root):
    root = f"{data_root}/sf0.01"
    docs = documents(spark, root)
    columns, rows = docs.columns, [docs.count()]
    text = []
    for name, function in corpus_pipeline.STAGES:
        if "text" in docs.columns:
            text.append(docs.agg(F.sum(F.length("text"))).first()[0])
        docs = stage(function(spark, docs, root), "test-stage")
        rows.append(docs.count())
        assert name == "packing" or docs.columns == columns
    assert all(after <= before for before, after in zip(rows[:-2], rows[1:-1]))
    assert rows[1] > 0.7 * rows[0] and rows[2] == rows[1] and rows[3] > 0.8 * rows[2] and rows[4] > 0.5 * rows[3]
    assert text[4] > 0.5 * text[3]
    assert docs.select("doc_id").distinct().count() == rows[4]  # every document of the mix is packed


def test_topics_tied_to_languages_dont_empty_the_mix(spark):
    # each topic is a language, but for a few documents that alone could reconcile the two dimensions' targets
    made = [(i, f"l{i % 4}", i % 4 if i >= 8 else (i + 1) % 4, [400, 200, 100, 50][i % 4]) for i in range(8000)]
    table = spark.createDataFrame(made, "doc_id long, lang string, topic int, tokens long")
    got = mixing.mix_to_targets(table, dimensions=("lang", "topic"))
    kept = got.agg(F.sum(F.col("tokens") * F.col("probability")) / F.sum("tokens")).first()[0]
    assert kept > 0.49
