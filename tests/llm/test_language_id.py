"""Language predictions on held-out documents and odd texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnlake.llm.language_id import document_languages, identify_languages, learn_profiles


def test_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    result = document_languages(spark, sf001).cache()
    assert result.count() == docs.count()
    seen = result.where("held_out").join(docs, "doc_id").where("lang_pred <> 'und'").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert seen[0] > 0.95 and seen[1] > 100
    assert result.where("score < 0 or score > 1 or score is null").count() == 0


def test_odd_texts(documents):
    taught = documents([(1, "the quick brown fox and the dog", "en"), (2, "der schnelle braune fuchs und der hund", "de"), (3, None, "en"), (4, "x", None)])
    profiles = learn_profiles(taught.withColumnRenamed("doc_id", "id"))
    assert sorted(profiles) == ["de", "en"]
    rows = documents([(1, None), (2, ""), (3, "123 !?"), (4, "the dog"), (5, "und der hund " * 20_000), (6, "日本語")]).withColumn("score", F.lit("x"))
    result = {r.doc_id: r for r in identify_languages(rows, profiles).collect()}
    assert [result[i].lang_pred for i in range(1, 6)] == ["und", "und", "und", "en", "de"]
    assert result[6].lang_pred in ("de", "en") and result[1].score == 0
    assert identify_languages(rows, {}).first().lang_pred == "und"
    assert identify_languages(rows.where("false"), profiles).collect() == []
