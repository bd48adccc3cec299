"""Source targets against resharing step by step, and the taken words against the targets."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from churnlake.llm.source_mixing import mix_sources


def reshared_targets(sizes):
    """Share out by weight, fix what exceeds twice a source's size, and share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, free, target = 1.5 * sum(sizes.values()), set(order), {}
    while free:
        total = sum(weight[s] for s in free)
        above = {s for s in free if left * weight[s] / total > 2 * sizes[s]}
        if not above:
            target |= {s: left * weight[s] / total for s in free}
            break
        for s in above:
            target[s] = 2.0 * sizes[s]
        left -= sum(target[s] for s in above)
        free -= above
    return target


def test_sources_meet_their_targets(documents):
    rnd = random.Random(3)
    rows = [(i, " ".join(["w"] * rnd.choice([1, 3, 10, 40, 200])), "en", rnd.choice(["b", "a", "é", None, "big", "big", "big", "big"])) for i in range(900)]
    rows += [(1000, None, "en", "a"), (1001, " \n", "en", "hollow"), (1002, "v " * 5000, "en", "z")]
    docs = documents(rows).withColumns({"size": F.lit("x"), "rate": F.lit(None)})
    result = mix_sources(docs).collect()
    source = {r[0]: r[3] for r in rows}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in result:
        assert r.size == len((rows[r.doc_id][1] if r.doc_id < 900 else {1002: "v " * 5000}.get(r.doc_id, "")).split())
        assert r.taken <= 2 * r.size
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert len(result) == len(rows)
    assert {r.source_size for r in result} == set(sizes.values())
    assert target == pytest.approx(reshared_targets(sizes))
    for s in target:
        assert abs(taken[s] - target[s]) <= (3 if s != "z" else 5000), s
    assert sorted(mix_sources(docs.repartition(7)).collect()) == sorted(result)


def test_very_long_documents_leave_sources_on_target(documents):
    rnd = random.Random(5)
    rows = [(i, "w " * int(rnd.lognormvariate(3, 1) + 1), "en", f"s{i % 12:02}") for i in range(12_000)]
    rows += [(20_000 + i, "w " * 30_000, "en", f"s{i:02}") for i in range(12)]
    source = {r[0]: r[3] for r in rows}
    taken, target = defaultdict(int), {}
    for r in mix_sources(documents(rows)).collect():
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert {s: taken[s] for s in target} == pytest.approx(target, abs=3)


def test_empty_table_and_table_without_words(documents):
    assert mix_sources(documents([(1, "a")]).where("false")).collect() == []
    assert [r.taken for r in mix_sources(documents([(1, None), (2, "")])).collect()] == [0, 0]
