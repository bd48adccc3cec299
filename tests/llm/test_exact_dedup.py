"""Exact duplicates against grouping the texts in Python, and the fingerprint code's round trip."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlake.llm.exact_dedup import decode, encode, exact_duplicates


@pytest.mark.parametrize("values", [[0], [5], [0, 1, 2, 3], [7, 1 << 40], list(range(0, 90_000, 9)), [0, (1 << 59) + 3]])
def test_fingerprint_code_round_trip(values):
    values = np.array(values, np.int64)
    assert decode(len(values), *encode(values)).tolist() == values.tolist()


def test_groups_match_python(documents):
    texts = ["a", "a ", "A", "a", None, "", "é", "é", "x" * 300_000, "x" * 300_000, "x" * 299_999] + ["copy"] * 400 + [f"own {i}" for i in range(300)]
    rows = list(enumerate(texts))
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    result = exact_duplicates(documents(rows, 5).withColumns({"print": F.lit(1), "keep_id": F.lit("x")})).collect()
    assert len(result) == len(rows)
    for r in result:
        text = texts[r.doc_id] or ""
        same = groups[text]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_empty_table(documents):
    assert exact_duplicates(documents([(1, "a")]).where("false")).collect() == []
