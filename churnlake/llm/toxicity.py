"""Toxicity by a weighted finite-state pattern grammar.

A dictionary turns the words of a clause into symbols: insult, threat, target,
negation, report or other.  One small transducer for each pattern rewrites them:
an insult near a negation becomes a negated one, beside a report a reported one,
beside a target an aimed one, and a threat needs a target.  They are composed
into one that reads the clause forwards and one that reads the result backwards,
as a report or target may also follow ("You ...!", he said).  The insults, and
the weight of every reading, are learned from labels.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.common import read_table, release_unused, stored, text_slices
from churnlake.llm.labelled import labelled_sample, remainder
from churnlake.llm.transducers import Transducer, compose

# Labelled documents that the grammar is learned from.
SAMPLE = 10_000
THRESHOLD = 0.5
# A word counts by itself and by its stem, its first letters.
STEM = 5
# An insult occurs in this many toxic sample texts, and this many times likelier than in others.
LEAST_TEXTS = 4
LEAST_RATIO = 15.0
MOST_INSULTS = 5_000

THREATS = frozenset("kill hurt destroy beat burn die shoot stab töten schlagen sterben tuer frapper mourir matar golpear morir".split())
TARGETS = frozenset("you your yourself he she him her they them du dich dein ihr tu toi vous votre elle usted ustedes él ella".split())
NEGATIONS = frozenset("not no never without neither nicht kein keine nie ne pas jamais sin nunca tampoco".split())
REPORTS = frozenset("said says wrote called claimed quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó".split())
# Words after a negation that it still reaches.
NEGATION_REACH = 3
# The share of its weight that a negated or reported insult keeps.  Labelled texts hold too few of them to learn it.
INDIRECT = 0.5

# What an insult or an aimed threat can count as.
READINGS = ("plain", "aimed", "negated", "reported", "threat")
# The symbols of a clause.  An insult is plain, and violence no threat, until a transducer says otherwise.
SYMBOLS = ("other", "target", "negation", "report", "violence", *READINGS)

_WORD = re.compile(r"[^\W\d_]+")
# A clause goes on after a quotation's last mark if a small letter follows, and from a colon into a quotation.
_CLAUSE = re.compile(r"""(?:[.!?;\n]|:(?!\s*["“„«‘']))++(?!["”“»’']\s*[^\W\d_A-ZÄÖÜÉÀ])""")


def _negating() -> Transducer:
    """State n: a negation still reaches n words."""
    arcs = {(n, s): (n - 1, {"plain": "negated", "violence": "other"}.get(s, s)) for n in range(1, NEGATION_REACH + 1) for s in SYMBOLS}
    return Transducer(arcs | {(n, "negation"): (NEGATION_REACH, "negation") for n in range(NEGATION_REACH + 1)})


REPORTING = Transducer({(0, "report"): (1, "report"), (1, "plain"): (1, "reported"), (1, "aimed"): (1, "reported"), (1, "violence"): (1, "other"), (1, "threat"): (1, "other")})
AIMING = Transducer({(0, "target"): (1, "target"), (1, "plain"): (1, "aimed"), (1, "violence"): (1, "threat")})
BACKWARDS = compose(REPORTING, AIMING, SYMBOLS)
FORWARDS = compose(_negating(), BACKWARDS, SYMBOLS)


def _evidence(readings: np.ndarray) -> np.ndarray:
    """What the learned weights apply to: all insults, those aimed at somebody, and threats.

    With weights of at least 0, a negated or reported insult counts less than a
    plain one, and that no more than an aimed one.
    """
    plain, aimed, negated, reported, threat = np.moveaxis(readings, -1, 0)
    return np.log1p(np.stack([plain + aimed + INDIRECT * (negated + reported), aimed, threat], axis=-1))


EVIDENCE = 3


@dataclass
class Grammar:
    """Insult weights by word and by stem, and the weight of each kind of evidence with an intercept at the end."""

    insults: dict[str, float]
    weights: np.ndarray

    def insult(self, word: str) -> float:
        return max(self.insults.get(word, 0.0), self.insults.get(word[:STEM] + "*", 0.0))

    def readings(self, text: str) -> np.ndarray:
        """How strongly the clauses of a whole text match each of ``READINGS``."""
        total = dict.fromkeys(READINGS, 0.0)
        words = set(_WORD.findall(text.lower()))
        if self.insults.keys() & (words | {w[:STEM] + "*" for w in words}) or THREATS & words:
            for clause in _CLAUSE.split(text):
                self._read(_WORD.findall(clause.lower()), total)
        return np.array(list(total.values()))

    def _symbol(self, word: str) -> str:
        kinds = {"plain": self.insult(word), "violence": word in THREATS, "target": word in TARGETS, "negation": word in NEGATIONS, "report": word in REPORTS}
        return next((kind for kind, fits in kinds.items() if fits), "other")

    def _read(self, words: list[str], total: dict[str, float]) -> None:
        """Add what the clause's words count as; an insult counts by its weight, a threat as 1."""
        symbols = [self._symbol(w) for w in words]
        if "plain" in symbols or "violence" in symbols:
            read = BACKWARDS.rewrite(reversed(FORWARDS.rewrite(symbols)))
            for word, reading in zip(reversed(words), read):
                if reading in total:
                    total[reading] += self.insult(word) or 1.0

    def probability(self, readings: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(_evidence(readings) @ self.weights[:-1] + self.weights[-1])))


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct words and stems."""
    for batch in batches:
        for part in text_slices(batch):
            marks = []
            for text in part.column("text").to_pylist():
                words = set(_WORD.findall((text or "").lower()))
                marks.append(sorted(words | {w[:STEM] + "*" for w in words}))
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), pa.array(marks, pa.list_(pa.string()))], ["id", "label", "marks"])


def _learn_insults(sample: DataFrame, kind: str) -> dict[str, float]:
    """Words and stems that set toxic texts apart.

    A toxic text explains itself by two of them at most, the commonest first, so
    other rare words of copied toxic texts are left out.
    """
    marks = stored(sample.mapInArrow(_marks, f"id {kind}, label int, marks array<string>"), "toxicity")
    toxic, clean = (marks.where(f"label = {v}").count() for v in (1, 0))
    counts = marks.select("label", F.explode("marks").alias("mark")).groupBy("mark").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    ratio = (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("clean") + 0.5) / (clean + 1))
    likely = counts.where((F.col("toxic") >= LEAST_TEXTS) & (ratio >= LEAST_RATIO)).select("mark", F.log(ratio).alias("weight"))
    likely = likely.orderBy(F.desc("weight"), "mark").limit(MOST_INSULTS)
    texts = marks.where("label = 1").select("id", F.explode("marks").alias("mark")).join(F.broadcast(likely), "mark").toPandas().sort_values(["mark", "id"])
    holders = {mark: set(ids) for mark, ids in texts.groupby("mark")["id"]}
    weights = dict(zip(texts["mark"], texts["weight"]))
    chosen: dict[str, float] = {}
    explained: dict[object, int] = defaultdict(int)
    while holders:
        best = max(holders, key=lambda m: (len(holders[m]), not m.endswith("*"), m))
        if len(holders[best]) < LEAST_TEXTS:
            break
        chosen[best] = float(weights[best])
        done = set()
        for i in holders.pop(best):
            explained[i] += 1
            if explained[i] == 2:
                done.add(i)
        for ids in holders.values():
            ids -= done
    return chosen


def _fit_weights(readings: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a small ridge; no evidence can speak against toxicity."""
    x = np.column_stack([_evidence(readings), np.ones(len(labels))])
    active = np.ones(x.shape[1], bool)
    while True:
        weights = np.zeros(x.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            gradient = x.T @ (labels - p) - 0.1 * weights
            curvature = (x.T * (p * (1 - p))) @ x + 0.1 * np.eye(len(weights))
            weights[active] += np.linalg.solve(curvature[np.ix_(active, active)], gradient[active])
        against = (weights < 0) & active
        against[-1] = False
        if not against.any():
            return weights
        active &= ~against


def _measure(grammar):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                readings = np.array([grammar.value.readings(t or "") for t in part.column("text").to_pylist()]).reshape(-1, len(READINGS))
                score = grammar.value.probability(readings)
                columns = [part.column("id"), pa.array(score), *map(pa.array, np.ascontiguousarray(readings.T))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "score", *READINGS])
        release_unused()

    return run


def _measured(texts: DataFrame, grammar: Grammar) -> DataFrame:
    sent = texts.sparkSession.sparkContext.broadcast(grammar)
    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(_measure(sent), f"id {kind}, score double, {', '.join(f'{r} double' for r in READINGS)}")


def learn_grammar(docs: DataFrame, labels: DataFrame) -> Grammar:
    """Learn insults and weights from about ``SAMPLE`` documents (id, text) that have labels (id, label 0 or 1).

    Without labels, only the built-in threats exist and every score is 0.5.
    """
    sample = stored(labelled_sample(docs, labels, SAMPLE).select("id", F.col("label").cast("int").alias("label"), "text"), "toxicity")
    insults = _learn_insults(sample, sample.schema["id"].dataType.simpleString())
    grammar = Grammar(insults, np.zeros(EVIDENCE + 1))
    rows = _measured(sample, grammar).join(sample.select("id", "label"), "id").toPandas().sort_values("id")
    grammar.weights = _fit_weights(rows[list(READINGS)].to_numpy(), rows["label"].to_numpy(float))
    return grammar


def score_toxicity(docs: DataFrame, grammar: Grammar, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``score`` (0 to 1), ``predicted`` (1 from ``THRESHOLD`` up) and how it reads.

    Null and empty texts match nothing and get the lowest score.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return _measured(texts, grammar).select(F.col("id").alias(id_column), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), *READINGS)


def grammar_of(spark: SparkSession, tables_dir: str) -> Grammar:
    """Learn from the labels of four fifths of the documents."""
    labels = read_table(spark, tables_dir, "labels").where(remainder("doc_id", 5) != 0)
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return learn_grammar(docs, labels.select(F.col("doc_id").alias("id"), F.col("toxic").alias("label")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the toxicity of every document."""
    scored = score_toxicity(read_table(spark, tables_dir, "documents"), grammar_of(spark, tables_dir))
    return scored.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted", *READINGS)
