"""Toxicity on held-out documents, and how clauses read."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from churnlake.llm.toxicity import READINGS, Grammar, document_toxicity, learn_grammar, score_toxicity
from churnlake.llm.transducers import Transducer, compose


def test_held_out_documents(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").where("toxic is not null")
    result = document_toxicity(spark, sf01).cache()
    assert result.count() == spark.read.parquet(f"{sf01}/documents.parquet").count()
    rows = result.where("held_out").join(labels, "doc_id").select("predicted", "toxic").toPandas()
    right = ((rows.predicted == 1) & (rows.toxic == 1)).sum()
    assert right / (rows.toxic == 1).sum() > 0.7
    assert right / (rows.predicted == 1).sum() > 0.9


def test_clauses_read_by_context():
    """The words are made up for the test."""
    grammar = Grammar({"blorg": 2.0, "snarf*": 1.0}, np.ones(len(READINGS) + 1))
    read = lambda text: dict(zip(READINGS, grammar.readings(text)))
    assert read("A Blorg.") == {"plain": 2, "aimed": 0, "negated": 0, "reported": 0, "threat": 0}
    assert read("you blorg snarfing")["aimed"] == 3
    assert read("he is not a blorg")["negated"] == 2
    assert read("not. blorg")["plain"] == 2
    assert read("she said blorg")["reported"] == 2
    assert read("kill them")["threat"] == 1 and read("kill time")["threat"] == 0
    assert not any(read("").values())


def test_reports_and_negations_around_quotations():
    """The insult is made up for the test."""
    grammar = Grammar({"blorg": 2.0}, np.ones(4))
    read = lambda text: {name: value for name, value in zip(READINGS, grammar.readings(text)) if value}
    assert read('"You blorg," he said.') == {"reported": 2}
    assert read('"You blorg!" he said.') == {"reported": 2}
    assert read('He said: "You blorg!"') == {"reported": 2}
    assert read('He said: "Hello." You blorg!') == {"aimed": 2}
    assert read("You are never ever a blorg, blorg") == {"negated": 2, "aimed": 2}
    assert read('"I will kill you," she wrote') == {}


def test_learned_grammar_counts_negated_and_reported_insults_less(spark):
    """Labelled texts with an insult made up for the test; the toxic ones say it outright."""
    rows = [(i, f"what a day number {i} is", 0) for i in range(60)] + [(100 + i, f"what a blorg number {i} is", 1) for i in range(40)]
    sample = spark.createDataFrame(rows, "id long, text string, label int")
    grammar = learn_grammar(sample.drop("label"), sample.select("id", "label"))
    plain, negated, reported, clean = (grammar.probability(grammar.readings(t)) for t in ("a blorg", "not a blorg", "he said blorg", "hello"))
    assert clean < negated < plain and clean < reported < plain and plain > 0.5 > clean


def test_composition_equals_one_after_the_other():
    first = Transducer({(0, "a"): (1, "b"), (1, "a"): (0, "c"), (1, "c"): (1, "a")})
    second = Transducer({(0, "b"): (2, "a"), (2, "c"): (0, "b"), (2, "a"): (2, "c")})
    both = compose(first, second, "abc")
    for text in product("abc", repeat=5):
        assert both.rewrite(text) == second.rewrite(first.rewrite(text))


def test_odd_texts(documents):
    rows = documents([(1, None), (2, ""), (3, "word " * 100_000)]).withColumn("score", F.lit("x"))
    grammar = learn_grammar(rows.withColumnRenamed("doc_id", "id").select("id", "text"), rows.select(F.col("doc_id").alias("id"), F.lit(None).cast("int").alias("label")))
    assert [r.score for r in score_toxicity(rows, grammar).collect()] == [0.5] * 3
    assert score_toxicity(rows.where("false"), grammar).collect() == []
