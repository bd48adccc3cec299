"""Token ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlake.llm.bpe import VOCABULARY, Encoder, decode_tokens, encode_texts, encoded_documents, load_definition

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def made_up_texts():
    rnd = random.Random(11)
    texts = [None, "", "  \n", "Hello, World! it's 2024", "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|>", "é ́ ΟΔΥΣΣΕΥΣ İI", "a\x1cb\x1f c\x85d\xa0e​f　g", "\x00\x01 🙂👩‍👩‍👧 日本語テキスト", "'s 't's don't we'LL", "aaaa" * 50 + "!" * 300]
    for _ in range(300):
        texts.append("".join(rnd.choice("aabcdeeinorstth  .,'!1é") for _ in range(rnd.randrange(1, 80))))
    for _ in range(100):
        texts.append("".join(chr(rnd.choice([rnd.randrange(32, 127), rnd.randrange(0xA0, 0x530), rnd.randrange(0x3040, 0x9FFF)])) for _ in range(30)))
    return texts


def test_matches_library(documents, spark, library):
    rows = list(enumerate(made_up_texts()))
    definition = load_definition(spark, PATH)
    result = decode_tokens(encode_texts(documents(rows).withColumn("token_ids", F.lit(1)), definition), definition).collect()
    assert len(result) == len(rows)
    for r in result:
        want = library.encode(rows[r.id][1] or "", add_special_tokens=False).ids
        assert r.token_ids == want, rows[r.id]
        assert r.decoded == library.decode(want, skip_special_tokens=False)


def test_documents_match_library(spark, sf0001, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    for r in encoded_documents(spark, sf0001, PATH).collect():
        want = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
        assert (r.n_tokens, r.ids_sha256) == (len(want), digest(" ".join(map(str, want))))
        assert r.decoded_sha256 == digest(library.decode(want, skip_special_tokens=False))


def test_empty_table(documents, spark):
    assert encode_texts(documents([(1, "a")]).where("false"), load_definition(spark, PATH)).collect() == []


def test_encoder_keeps_pieces_by_id():
    """Every worker holds an encoder, so its tables hold numbers instead of texts."""
    with open(PATH, encoding="utf-8") as f:
        definition = f.read()
    tracemalloc.start()
    encoder = Encoder(definition)
    size = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert encoder.encode_chunks(["word"])
    assert size < 40_000_000
