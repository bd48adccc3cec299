"""Every stage's decisions on a small corpus."""

from __future__ import annotations

import hashlib
import os

from tokenizers import Tokenizer

import corpus_pipeline
from churnlake.llm.bpe import VOCABULARY
from churnlake.llm.common import stored


def test_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = stored(stage(spark, docs, sf001), "test-pipeline")
        assert docs.columns == before.columns, name
        assert docs.join(before, docs.columns, "left_anti").where("text is not null and lang is not null and source is not null and n_chars is not null").isEmpty()
        counts.append((before.count(), docs.count(), docs.select("text").distinct().count()))
    assert all(after < before for before, after, _ in counts[:3])
    assert counts[1][1] == counts[1][2] == counts[0][2]
    assert corpus_pipeline.run(spark, sf001).selectExpr("sum(n_tokens)").first()[0] > 0


def test_token_ids_decode_as_in_the_library(spark, documents, sf001):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    texts = ["Two words.", "", "été  naïve\n"]
    rows = corpus_pipeline.encode(spark, documents(enumerate(texts)), sf001).orderBy("doc_id").collect()
    decoded = [library.decode(library.encode(t, add_special_tokens=False).ids, skip_special_tokens=False) for t in texts]
    assert [r.decoded_sha256 for r in rows] == [hashlib.sha256(t.encode()).hexdigest() for t in decoded]
