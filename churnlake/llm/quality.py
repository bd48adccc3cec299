"""Text quality by a generalised additive model with pairwise interactions.

Each feature of a text is cut into bins, and a lookup table gives every bin's
contribution.  Cyclic boosting learns the tables: shallow trees are fitted to
one feature after the other, so none hides another's effect.  The pairs of
features that explain most of what is left get tables of their own.  A score
is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.common import read_table, text_slices
from churnlake.llm.labelled import labelled_sample, remainder

# Labelled documents that a model is fitted on.
SAMPLE = 20_000
BINS = 32
ROUNDS = 200
PAIR_ROUNDS = 60
PAIRS = 6
RATE = 0.15
THRESHOLD = 0.7

FEATURES = (
    "log_chars",
    "log_words",
    "mean_word_length",
    "distinct_words",
    "upper_share",
    "digit_share",
    "symbol_share",
    "space_share",
    "log_lines",
    "distinct_lines",
    "words_per_line",
    "single_character_words",
    "longest_word",
    "sentence_ends",
)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Every character's kind: 0 symbol, 1 lower case or uncased letter, 2 upper case, 3 digit, 4 white space."""
    kinds = np.zeros(0x110000, np.uint8)
    for c in map(chr, range(0x110000)):
        if c.isalpha():
            kinds[ord(c)] = 2 if c.isupper() else 1
        elif c.isnumeric():
            kinds[ord(c)] = 3
        elif c.isspace():
            kinds[ord(c)] = 4
    return kinds


def text_features(text: str) -> tuple[float, ...]:
    """The values of ``FEATURES`` for one whole text."""
    kinds = np.bincount(_kinds()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)], minlength=5)
    chars, words, lines = max(1, len(text)), text.split(), text.split("\n")
    n = max(1, len(words))
    lengths = [len(w) for w in words] or [0]
    return (
        np.log1p(len(text)),
        np.log1p(len(words)),
        sum(lengths) / n,
        len(set(words)) / n,
        kinds[2] / max(1, kinds[1] + kinds[2]),
        kinds[3] / chars,
        kinds[0] / chars,
        kinds[4] / chars,
        np.log(len(lines)),
        len(set(lines)) / len(lines),
        n / len(lines),
        lengths.count(1) / n,
        max(lengths),
        (text.count(". ") + text.count(".\n") + text.endswith(".")) / n,
    )


def _features_of(texts: pa.Array) -> np.ndarray:
    return np.array([text_features(t or "") for t in texts.to_pylist()], float).reshape(-1, len(FEATURES))


@dataclass
class AdditiveModel:
    """An intercept, the bin edges and table of every feature, and the tables of feature pairs."""

    intercept: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, column, side="right") for e, column in zip(self.edges, features.T)])

    def probability(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = self.intercept + sum(t[b] for t, b in zip(self.tables, bins))
        for (i, j), table in self.pairs.items():
            total = total + table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-total))


def _leaf_values(residual: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The best tree of up to three leaves over binned sums, as one value per bin."""

    def cut(a: int, b: int) -> tuple[float, int]:
        r, w = np.cumsum(residual[a:b]), np.cumsum(weight[a:b]) + 1e-9
        gain = r[:-1] ** 2 / (w[:-1] + 1) + (r[-1] - r[:-1]) ** 2 / (w[-1] - w[:-1] + 1) - r[-1] ** 2 / (w[-1] + 1)
        best = int(np.argmax(gain)) if len(gain) else 0
        return (float(gain[best]), a + best + 1) if len(gain) else (0.0, a)

    _, middle = cut(0, len(residual))
    _, second = max(cut(0, middle), cut(middle, len(residual)))
    leaves = np.zeros(len(residual))
    for a, b in zip(sorted({0, middle, second}), [*sorted({0, middle, second} - {0}), len(residual)]):
        leaves[a:b] = residual[a:b].sum() / (weight[a:b].sum() + 1)
    return leaves


def fit_model(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learn the tables for 0/1 labels.  Without both labels the model always gives the labels' mean."""
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 0.001, 0.999))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(c) else np.zeros(0) for c in features.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, np.zeros((len(edges), BINS)))
    if len(np.unique(labels)) < 2:
        return model
    bins = model.bins(features)
    total = np.full(len(labels), model.intercept)
    for _ in range(ROUNDS):
        for k, b in enumerate(bins):
            p = 1 / (1 + np.exp(-total))
            step = RATE * _leaf_values(np.bincount(b, labels - p, BINS), np.bincount(b, p * (1 - p), BINS))
            model.tables[k] += step
            total += step[b]

    def gains(i: int, j: int) -> np.ndarray:
        p = 1 / (1 + np.exp(-total))
        cell = bins[i] * BINS + bins[j]
        return np.stack([np.bincount(cell, x, BINS * BINS).reshape(BINS, BINS) for x in (labels - p, p * (1 - p))])

    def quadrants(sums: np.ndarray) -> tuple[float, np.ndarray]:
        """The best pair of cuts, one per feature, with the values of its four leaves in every cell."""
        low = sums.cumsum(1).cumsum(2)
        all_i, all_j, every = low[:, :, -1:], low[:, -1:, :], low[:, -1:, -1:]
        parts = np.stack([low, all_i - low, all_j - low, every - all_i - all_j + low])
        gain = (parts[:, 0] ** 2 / (np.maximum(parts[:, 1], 0) + 1)).sum(0)
        a, b = np.unravel_index(np.argmax(gain), gain.shape)
        values = parts[:, 0, a, b] / (np.maximum(parts[:, 1, a, b], 0) + 1)
        table = np.empty((BINS, BINS))
        table[: a + 1, : b + 1], table[: a + 1, b + 1 :], table[a + 1 :, : b + 1], table[a + 1 :, b + 1 :] = values
        return float(gain[a, b]), table

    ranked = sorted(combinations(range(len(edges)), 2), key=lambda ij: -quadrants(gains(*ij))[0])[:PAIRS]
    model.pairs = {ij: np.zeros((BINS, BINS)) for ij in ranked}
    for _ in range(PAIR_ROUNDS):
        for (i, j), table in model.pairs.items():
            step = RATE * quadrants(gains(i, j))[1]
            table += step
            total += step[bins[i], bins[j]]
    return model


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            table = _features_of(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), *map(pa.array, np.ascontiguousarray(table.T))], ["id", "label", *FEATURES])


def learn_quality(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit the model on about ``SAMPLE`` documents (id, text) that have labels (id, label)."""
    sample = labelled_sample(docs, labels, SAMPLE).select("id", F.col("label").cast("int").alias("label"), "text")
    kind = sample.schema["id"].dataType.simpleString()
    rows = sample.mapInArrow(_sample_features, f"id {kind}, label int, {', '.join(f'{f} double' for f in FEATURES)}").toPandas().sort_values("id")
    return fit_model(rows[list(FEATURES)].to_numpy(), rows["label"].to_numpy(float))


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(model.value.probability(_features_of(part.column("text"))))], ["id", "score"])

    return run


def score_quality(docs: DataFrame, model: AdditiveModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``score`` (0 to 1) and ``predicted``, 1 from ``THRESHOLD`` up.

    Null counts as empty text, which is scored like any other.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(model)
    scored = texts.mapInArrow(_score(sent), f"id {texts.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_column), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality with a model learned from the labels of three quarters of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = remainder("doc_id", 4) == 2
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    model = learn_quality(docs.select(F.col("doc_id").alias("id"), "text"), labels)
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
