"""Source divergence against the same definitions in plain Python, and the transducer against sorted lists."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnlake.llm import source_divergence as sd

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(rows):
    groups, held, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
        langs[lang or ""].add(source or "")
    out = []
    for lang, sources in langs.items():
        kept = [t for t, n in held[lang].items() if n >= 3]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        own = {s: shares(groups[lang, s]) for s in sources}
        whole = shares(sum((groups[lang, s] for s in sources), Counter()))
        far = lambda p, q: (p - q) ** 2 // q
        for s in sources:
            pairs = [(-sum(far(own[s][t], own[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-far(own[s][t], whole[t]), t.encode()) for t in kept if groups[lang, s][t] and own[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                out += [(lang, s, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(found, 1)]
    return sorted(out)


def made_up_rows():
    """Texts of few terms, so that values tie, in languages and sources that may be null or hold little."""
    rnd = random.Random(11)
    terms = ["".join(rnd.choice("abÉéz") for _ in range(rnd.randrange(1, 6))) for _ in range(500)]
    rows = []
    for _ in range(300):
        source = rnd.choice(["a", "b", "ü", None, "", "B"])
        words = rnd.choices(terms[: 300 if source == "a" else 500], k=rnd.randrange(80))
        rows.append((rnd.choice([" ", "1", ", "]).join(words).upper(), rnd.choice(["en", "fr", None]), source))
    return rows + [(None, "en", "silent"), ("...", "xx", "p"), ("rare words", "xx", "q"), ("x" * 300_000, "en", "a"), ("alone alone", "yy", "s")] + [("same text", "zz", "s")] * 3


@pytest.mark.parametrize("sent,together", [(48_000_000, 50_000), (48_000_000, 100), (0, 100)])
def test_divergence_matches_brute_force(spark, monkeypatch, sent, together):
    """With one transducer, with several, and with a vocabulary too large to send."""
    monkeypatch.setattr(sd, "SENT_BYTES", sent)
    monkeypatch.setattr(sd, "TERMS_TOGETHER", together)
    monkeypatch.setattr(sd, "COMPARED", 70)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(4)
    result = sd.source_divergence(docs.withColumns({"term": F.lit(1), "n": F.lit("x"), "value": F.lit(0)}))
    assert result.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(tuple(r) for r in result.collect()) == brute_force(rows)


def test_empty_table(spark):
    assert sd.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_transducer_gives_ordinals_and_shares_endings():
    rnd = random.Random(4)
    words = sorted({"".join(rnd.choice("abcé") for _ in range(rnd.randrange(1, 8))).encode() for _ in range(3000)})
    built = sd.build_transducer(words)
    other = [w + b"!" for w in words] + [b"", b"zzz"]
    assert built.ordinals(pa.array([w.decode() for w in words])).tolist() == list(range(len(words)))
    assert set(built.ordinals(pa.array([w.decode() for w in other])).tolist()) == {-1}
    assert len(sd.build_transducer([b"being", b"doing", b"going"]).final) == 7
