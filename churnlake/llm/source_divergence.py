"""How the sources of a language differ in their words.

Terms found in several documents of a language form its vocabulary.  They are
sorted and built into minimal acyclic transducers, one per range of terms,
which map a term to its ordinal in lexicographic order.  The texts then stream
through the transducers to recount the terms of every source.  Comparisons
work on ordinals alone, which also settle ties; only reported terms are turned
back into text.

A term is a run of letters (A-Z lower-cased) and characters beyond ASCII.
Transducers are sent to every task up to a checked size; a larger vocabulary
is met by shuffling each task's term counts to the transducers instead.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.llm.common import read_table, stored, text_slices
from churnlake.llm.words import LOWER, byte_set, text_bytes, word_bounds

LEAST_DOCUMENTS = 3
REPORTED_TERMS = 200
UNIT = 1_000_000_000
# Terms in one transducer, and the total size of transducers that are sent to every task.
TERMS_TOGETHER = 50_000
SENT_BYTES = 48_000_000
# Text whose terms are counted in one step.
SLICE_BYTES = 8_000_000
# Terms whose shares are compared between all sources of a language in one step.
COMPARED = 2_000

_SEPARATOR = byte_set((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
# Stands between language and term in a transducer's input; no term holds it.
_GAP = "\0"


@dataclass
class Transducer:
    """A minimal acyclic automaton whose path weights add up to the ordinal of a word.

    ``keys`` are state * 256 + byte in ascending order, with the ``targets`` and
    ``weights`` of these transitions; ``final`` marks accepting states.
    """

    keys: np.ndarray
    targets: np.ndarray
    weights: np.ndarray
    final: np.ndarray
    start: int

    def ordinals(self, words: pa.Array) -> np.ndarray:
        """The ordinal of each word, or -1 for words it does not hold."""
        data, edges = text_bytes(words)
        sizes = np.diff(edges)
        state, ordinal = np.full(len(words), self.start), np.zeros(len(words), np.int64)
        alive = np.arange(len(words))
        for k in range(int(sizes.max(initial=0))):
            alive = alive[sizes[alive] > k]
            key = state[alive] * 256 + data[edges[alive] + k]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[at] == key
            state[alive[~found]] = -1
            alive, at = alive[found], at[found]
            state[alive] = self.targets[at]
            ordinal[alive] += self.weights[at]
        return np.where((state >= 0) & self.final[state], ordinal, -1)


def build_transducer(words: list[bytes]) -> Transducer:
    """The transducer of distinct words given in ascending order.

    Only the states along the newest word are open.  Once the next word leaves
    a state, it is final, and equal to an earlier one or kept as new.
    """
    known: dict[tuple, int] = {}
    reached: list[int] = []
    rows: list[tuple[bool, tuple]] = []

    def close(accepts: bool, arcs: list[tuple[int, int]]) -> int:
        shape = (accepts, tuple(arcs))
        if shape not in known:
            known[shape] = len(rows)
            rows.append(shape)
            reached.append(accepts + sum(reached[t] for _, t in arcs))
        return known[shape]

    path: list[list] = [[False, []]]
    last = b""
    for word in words:
        common = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        while len(path) > common + 1:
            target = close(*path.pop())
            path[-1][1].append((last[len(path) - 1], target))
        path += [[False, []] for _ in word[common:]]
        path[-1][0], last = True, word
    while len(path) > 1:
        target = close(*path.pop())
        path[-1][1].append((last[len(path) - 1], target))
    start = close(*path.pop())
    keys, targets, weights = [], [], []
    for state, (accepts, arcs) in enumerate(rows):
        before = int(accepts)
        for byte, target in arcs:
            keys.append(state * 256 + byte)
            targets.append(target)
            weights.append(before)
            before += reached[target]
    arrays = (np.array(x, np.int64) for x in (keys or [-1], targets or [0], weights or [0]))
    return Transducer(*arrays, np.array([accepts for accepts, _ in rows]), start)


@dataclass
class Vocabulary:
    """Transducers of ascending ranges of terms, with the first term and ordinal of each."""

    parts: list[Transducer]
    first: list[bytes]
    offsets: list[int]

    def ordinals(self, words: pa.Array) -> np.ndarray:
        if len(self.parts) == 1:
            found = self.parts[0].ordinals(words)
            return np.where(found >= 0, found + self.offsets[0], -1)
        part = np.array([bisect_right(self.first, w.as_buffer().to_pybytes()) - 1 for w in words.cast(pa.binary())], np.int64)
        out = np.full(len(words), -1)
        for k in np.unique(part[part >= 0]):
            own = np.flatnonzero(part == k)
            found = self.parts[k].ordinals(words.take(pa.array(own)))
            out[own] = np.where(found >= 0, found + self.offsets[k], -1)
        return out


def _terms(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For every term of the texts, its row and its number among the distinct terms, and those."""
    raw, edges = text_bytes(part.column("text"))
    starts, ends, first = word_bounds(raw, edges, _SEPARATOR)
    letters = np.ascontiguousarray(LOWER[raw][~_SEPARATOR[raw]])
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    return np.repeat(np.arange(part.num_rows), np.diff(first)), words.indices.to_numpy(), words.dictionary


def _codes(*columns: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A number for each distinct row of the columns, and one place where each stands."""
    code = np.zeros(len(columns[0]), np.int64)
    for c in columns:
        values = c.dictionary_encode()
        code = np.unique(code * len(values.dictionary) + values.indices.to_numpy(), return_inverse=True)[1]
    return code, pa.array(np.unique(code, return_index=True)[1])


def _pairs(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of ``a`` and ``b`` (below ``size``) with their number."""
    pairs, counts = np.unique(a.astype(np.int64) * size + b, return_counts=True)
    return pairs // max(1, size), pairs % max(1, size), counts


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language and term: the documents of a slice that hold it."""
    for batch in batches:
        for part in text_slices(batch, SLICE_BYTES):
            row, term, distinct = _terms(part)
            lang, place = _codes(part.column("lang"))
            row, term, _ = _pairs(row, term, len(distinct))
            code, term, counts = _pairs(lang[row], term, len(distinct))
            langs = part.column("lang").take(place).take(pa.array(code))
            yield pa.RecordBatch.from_arrays([pc.binary_join_element_wise(langs, distinct.take(pa.array(term)), _GAP), pa.array(counts)], ["term", "documents"])


def _group_counts(vocabulary):
    """Per language, source and term: its occurrences in a slice, terms by ordinal if ``vocabulary`` is given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, SLICE_BYTES):
                row, term, distinct = _terms(part)
                group, place = _codes(part.column("lang"), part.column("source"))
                lang, lang_place = _codes(part.column("lang"))
                group, term, counts = _pairs(group[row], term, len(distinct))
                groups = part.select(["lang", "source"]).take(place)
                code = lang[place.to_numpy()][group]
                pair, where = np.unique(code * len(distinct) + term, return_inverse=True)
                langs = part.column("lang").take(lang_place).take(pa.array(pair // max(1, len(distinct))))
                words = pc.binary_join_element_wise(langs, distinct.take(pa.array(pair % max(1, len(distinct)))), _GAP)
                if vocabulary is None:
                    terms = words.take(pa.array(where))
                else:
                    terms = vocabulary.value.ordinals(words)[where]
                    kept = terms >= 0
                    group, counts, terms = group[kept], counts[kept], pa.array(terms[kept])
                named = groups.take(pa.array(group))
                yield pa.RecordBatch.from_arrays([*named.columns, terms, pa.array(counts)], ["lang", "source", "term", "n"])

    return run


def _build(terms: pd.DataFrame) -> pd.DataFrame:
    """The transducer of one range of terms."""
    terms = terms.sort_values("ordinal")
    built = build_transducer([t.encode() for t in terms["term"]])
    row = {"first": terms["term"].iloc[0], "ordinal": terms["ordinal"].iloc[0], "start": built.start}
    return pd.DataFrame([row | {c: getattr(built, c) for c in ("keys", "targets", "weights", "final")}])


def kept_terms(docs: DataFrame) -> DataFrame:
    """The terms of each language's vocabulary, as language, gap and term, with ordinals that follow their order."""
    found = docs.mapInArrow(_document_counts, "term string, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))
    kept = stored(found.where(F.col("documents") >= LEAST_DOCUMENTS).select("term"), "source-divergence")
    ranges = kept.repartitionByRange(1 + kept.count() // TERMS_TOGETHER, "term").sortWithinPartitions("term")
    return stored(ranges.withColumn("ordinal", F.monotonically_increasing_id()), "source-divergence")


def term_counts(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """(lang, source, term, n): how often every source has the kept terms, by ordinal."""
    # The upper bits of an ordinal number the range it comes from.
    parts = kept.groupBy(F.shiftright("ordinal", 33)).applyInPandas(
        _build, "first string, ordinal long, start long, keys array<long>, targets array<long>, weights array<long>, final array<boolean>"
    )
    parts = stored(parts, "source-divergence")
    if (parts.agg(F.sum(F.size("keys") * 24)).first()[0] or 0) <= SENT_BYTES:
        rows = parts.orderBy("ordinal").collect()
        transducers = [Transducer(np.array(r["keys"]), np.array(r.targets), np.array(r.weights), np.array(r.final), r.start) for r in rows]
        vocabulary = Vocabulary(transducers, [r.first.encode() for r in rows], [r.ordinal for r in rows])
        counts = docs.mapInArrow(_group_counts(docs.sparkSession.sparkContext.broadcast(vocabulary)), "lang string, source string, term long, n long")
    else:
        texts = docs.mapInArrow(_group_counts(None), "lang string, source string, term string, n long")
        counts = texts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n")).join(kept, "term").select("lang", "source", F.col("ordinal").alias("term"), "n")
    return stored(counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n")), "source-divergence")


def _share(n: str, total: str, terms: str) -> Column:
    """Smoothed share of a term in billionths, plus one; exact at any count."""
    return F.expr(f"1 + cast({UNIT} as decimal(10,0)) * cast({n} + 1 as decimal(19,0)) div cast(greatest({total} + {terms}, 1) as decimal(19,0))")


def _compare(terms: pd.DataFrame) -> pd.DataFrame:
    """Summed divergence of every source of a language from every other, over one block of terms."""
    base = terms[terms["term"] < 0].sort_values("source")
    own = terms[terms["term"] >= 0]
    _, column = np.unique(own["term"], return_inverse=True)
    shares = np.repeat(base["p"].to_numpy()[:, None], column.max(initial=-1) + 1, axis=1)
    shares[base["source"].searchsorted(own["source"]), column] = own["p"]
    names = base["source"].to_numpy()
    values = [((p - shares) ** 2 // shares).sum(axis=1) for p in shares]
    pairs = pd.DataFrame({"lang": base["lang"].iloc[0], "source": np.repeat(names, len(names)), "item": np.tile(names, len(names)), "value": np.concatenate(values)})
    return pairs[pairs["source"] != pairs["item"]]


def _ranked(rows: DataFrame, tie: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), tie)
    return rows.withColumn("rank", F.row_number().over(order))


def source_divergence(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """How far each source's words diverge from the other sources of its language.

    Part ``pair`` ranks the other sources by the divergence from them, part
    ``term`` the terms that a source has more often than its language, up to
    ``REPORTED_TERMS``.  Returns lang, source, part, item, value and rank.

    Null texts, languages and sources count as empty text.  A source without
    terms is compared like any other, and one alone in its language has no
    pairs.  Equal values rank by item.  Repeated rows each count, an empty
    table gives no rows, and other columns are ignored.
    """
    named = {"text": text_column, "lang": lang_column, "source": source_column}
    docs = docs.select([F.coalesce(F.col(c), F.lit("")).alias(n) for n, c in named.items()])
    kept = kept_terms(docs)
    counts = term_counts(docs, kept)

    lang = F.substring("term", F.lit(1), F.length("term") - F.length(F.substring_index("term", _GAP, -1)) - 1)
    sizes = kept.groupBy(lang.alias("lang")).agg(F.count(F.lit(1)).alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0)
    groups = stored(groups, "source-divergence")
    shares = stored(counts.join(groups, ["lang", "source"]).select("lang", "source", "term", "n", "terms", _share("n", "total", "terms").alias("p")), "source-divergence")

    block = F.floor(F.col("term") / COMPARED).alias("block")
    blocks = shares.select("lang", block).union(groups.select("lang", F.lit(-1).cast("long"))).distinct()
    bases = blocks.join(groups.select("lang", "source", F.lit(-1).cast("long").alias("term"), _share("0", "total", "terms").alias("p")), "lang")
    compared = shares.select("lang", block, "source", "term", "p").unionByName(bases).groupBy("lang", "block").applyInPandas(_compare, "lang string, source string, item string, value long")
    pairs = _ranked(compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "item")

    whole = shares.groupBy("lang", "term").agg(F.sum("n").alias("whole_n"))
    language = groups.groupBy("lang").agg(F.sum("total").alias("whole"))
    beside = shares.join(whole, ["lang", "term"]).join(language, "lang").withColumn("q", _share("whole_n", "whole", "terms"))
    marked = _ranked(beside.where("p > q").withColumn("value", F.expr("(p - q) * (p - q) div q")), "term").where(F.col("rank") <= REPORTED_TERMS)
    texts = kept.select(F.col("ordinal").alias("term"), F.substring_index("term", _GAP, -1).alias("item"))
    marked = marked.join(texts, "term")
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    return pairs.select(columns("pair")).union(marked.select(columns("term")))


def diverging_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the words of all sources of the corpus."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
