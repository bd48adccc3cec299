"""Near-duplicate groups against comparing every pair of documents."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from churnlake.llm.ngram_join import connected, near_duplicate_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def made_up_rows():
    """Random word sequences with chains and large groups of edited copies, a common line, and odd texts."""
    rnd = random.Random(7)
    word = lambda: rnd.choice("abcdefgh") + str(rnd.randrange(400))
    line = " ".join(word() for _ in range(12))
    texts = [None, "", "   \n", "one", "ONE", "one two three four", "one two\tthree four", "one two three four five", "É é é é é é", "é é é é é é", "x y", "x y"]
    texts += ["again and " * 3000, "again and " * 2999 + "again"]
    for _ in range(60):
        words = [word() for _ in range(rnd.randrange(5, 150))]
        texts.append(line + " " + " ".join(words))
    for _ in range(6):
        words = [word() for _ in range(rnd.randrange(40, 200))]
        for _ in range(25):
            words = list(words)
            for _ in range(rnd.randrange(0, 4)):
                words[rnd.randrange(len(words))] = word()
            texts.append(" ".join(words))
            texts.append(" ".join(words[rnd.randrange(0, 12) :]))
    rnd.shuffle(texts)
    return list(enumerate(texts, 5))


def test_groups_match_comparing_every_pair(documents):
    rows = made_up_rows()
    result = near_duplicate_groups(documents(rows).withColumns({"n": F.lit(1), "node": F.lit("x"), "entry": F.lit(None)})).collect()
    assert len(result) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in result} == brute_force(rows)


def test_empty_table(documents):
    assert near_duplicate_groups(documents([(1, "a")]).where("false")).collect() == []


def test_connected_follows_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 99), (99, 98), (200, 200)]
    result = connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in result} == {i: 0 for i in range(41)} | {100: 98, 99: 98, 98: 98}
