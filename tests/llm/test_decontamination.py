"""Benchmark passages against comparing every window in Python."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from churnlake.llm import decontamination
from churnlake.llm.decontamination import benchmark_passages, without_documents, without_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEM = "item_id long, text string"


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    words = words_of(text)
    hit, found = set(), set()
    for item, passage in items:
        other = words_of(passage)
        length = min(10, len(other))
        windows = {tuple(other[i : i + length]) for i in range(len(other) - length + 1)} if length else set()
        for i in range(len(words) - length + 1):
            if length and tuple(words[i : i + length]) in windows:
                hit |= set(range(i, i + length))
                found |= {str(item)} if item is not None else set()
    return len(words), hit, sorted(found)


def made_up_case():
    """Random benchmark texts, short and odd ones among them, and documents that quote parts of them."""
    rnd = random.Random(3)
    word = lambda: rnd.choice(["Ab", "c3", "é", "Éa", "zz", "q"]) + str(rnd.randrange(30))
    passages = [[word() for _ in range(rnd.randrange(1, 40))] for _ in range(40)]
    items = [(i, " ".join(p)) for i, p in enumerate(passages)]
    items += [(50, None), (51, ""), (52, "..."), (53, "single"), (54, items[0][1]), (None, items[1][1] + " more words"), (10, items[2][1]), (55, "w" * 5000 + " next")]
    texts = [None, "", "-- !", "SINGLE", "a single, word", "w" * 5000 + ", NEXT", "w" * 4999 + " next", "x" * 200_000]
    for _ in range(150):
        parts = [word() for _ in range(rnd.randrange(60))]
        for _ in range(rnd.randrange(3)):
            p = rnd.choice(passages)
            a = rnd.randrange(len(p))
            parts[len(parts) // 2 : len(parts) // 2] = p[a : a + rnd.randrange(1, 40)]
        texts.append(rnd.choice([" ", ", ", "\n"]).join(parts))
    texts += [" ".join(w.upper() for w in passages[3] * 3)] * 30
    return items, list(enumerate(texts))


@pytest.mark.parametrize("block", [16_000_000, 2_000])
def test_passages_match_brute_force(spark, documents, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    items, rows = made_up_case()
    docs = documents(rows).withColumns({"items": F.lit(1), "row": F.lit("x"), "n_words": F.lit(0)})
    result = benchmark_passages(docs, spark.createDataFrame(items, ITEM).withColumn("item", F.lit(1))).collect()
    assert len(result) == len(rows)
    for r in result:
        n, hit, found = brute_force(rows[r.doc_id][1], items)
        assert (r.n_words, r.n_hit, r["items"]) == (n, len(hit), found)
        assert {w for s in r.spans for w in range(s.first, s.last + 1)} == hit


def test_cut_texts_and_kept_documents(spark, documents):
    passage = "one two three four five six seven eight nine ten"
    bench = spark.createDataFrame([(1, passage), (2, "short item")], ITEM)
    rows = [(1, f"Vor é: {passage.upper()}! ñ after"), (2, "clean"), (3, None), (4, "a SHORT, item"), (5, "short"), (6, passage)]
    docs = documents(rows)
    cut = {r.doc_id: r for r in without_passages(docs, bench).collect()}
    assert {i: r.text for i, r in cut.items()} == {1: "Vor é: ! ñ after", 2: "clean", 3: None, 4: "a ", 5: "short", 6: ""}
    assert cut[1].source == "s" and without_passages(docs, bench).columns == docs.columns
    assert sorted(r.doc_id for r in without_documents(docs, bench).collect()) == [2, 3, 5]


def test_equal_hashes_of_different_windows(monkeypatch):
    """With all hashes forced to be equal, every window is still found by its words."""
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(decontamination, "rolled", lambda hashes, length: np.zeros(max(0, len(hashes) - length + 1), np.uint64))
    words, tables = decontamination.benchmark_windows(pa.array(["a b", "c d", "a b", "e"]))
    assert [(t.length, t.items.tolist()) for t in tables] == [(1, [3]), (2, [0, 2]), (2, [1])]


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], ITEM)
    docs = documents([(1, "a b c")])
    assert [(r.n_words, r.n_hit, r["items"]) for r in benchmark_passages(docs, none).collect()] == [(3, 0, [])]
    assert benchmark_passages(docs.where("false"), none).collect() == []
