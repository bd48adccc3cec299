"""Prepare a corpus for language-model training, from documents to token ids.

Toxic documents and duplicates go, sources are mixed to their target shares, and
the texts are encoded.  Every stage works on all documents the one before it
kept and takes (spark, docs, sf_dir), where ``sf_dir`` holds the other tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm import bpe, exact_dedup, ngram_join, source_mixing, toxicity
from churnlake.llm.common import drop_ids, join_ids, read_table, stored
from churnlake.llm.labelled import remainder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that the toxicity grammar, learned from the labelled ones, rejects."""
    labels = read_table(spark, sf_dir, "labels").where(remainder("doc_id", 5) != 0)
    grammar = toxicity.learn_grammar(docs.select(F.col("doc_id").alias("id"), "text"), labels.select(F.col("doc_id").alias("id"), F.col("toxic").alias("label")))
    rejected = toxicity.score_toxicity(docs, grammar).where("predicted = 1").select("doc_id")
    return drop_ids(docs, stored(rejected, "corpus-pipeline"), "doc_id")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every distinct text."""
    copies = exact_dedup.exact_duplicates(docs).where("not kept").select("doc_id")
    return drop_ids(docs, stored(copies, "corpus-pipeline"), "doc_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    copies = ngram_join.near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id")
    return drop_ids(docs, stored(copies, "corpus-pipeline"), "doc_id")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target shares of words."""
    copies = source_mixing.mix_sources(docs).where("copies > 0").select("doc_id", "copies")
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    taken = join_ids(rows, stored(copies, "corpus-pipeline"), "doc_id", "inner")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids, their number, and the digest of the text that they decode to."""
    definition = bpe.load_definition(spark, os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    # Stored in between, so that encoding and decoding share a core's one Python worker instead of holding two.
    tokens = bpe.decode_tokens(stored(bpe.encode_texts(docs, definition), "corpus-pipeline"), definition)
    return tokens.select(F.col("id").alias("doc_id"), "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_exact_duplicates", drop_exact_duplicates),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing what each one returns."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-pipeline/{name}")
    return docs
