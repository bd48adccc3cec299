"""Benchmark passages in training documents: find them, cut them out, or drop the documents.

The benchmark's texts are cut into windows of ten consecutive words (a shorter
text is one window).  A hash set of the windows goes to every task, which looks
up each window of its documents and compares the words behind every match, so
two windows never pass as equal because their hashes are.  Nothing is shuffled.

Words are runs of digits, letters and characters beyond ASCII, compared after
lower-casing A-Z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.common import read_table, stored, text_slices
from churnlake.llm.words import LOWER, byte_set, rolled, text_bytes, word_bounds, word_hashes

WINDOW = 10
# Benchmark text sent to the tasks at once.  A larger benchmark is looked up in blocks of this size, one after the other.
BLOCK_BYTES = 16_000_000
# Matches whose words are compared in one step, and the hash bits that a window is first looked up by.
COMPARED = 20_000
SLOT_BITS = 24

_SEPARATOR = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
_FOUND = "n_words long, spans array<struct<first:long,last:long>>, items array<string>"


class Words:
    """The words of some texts, lower-cased, with their places and hashes."""

    def __init__(self, texts: pa.Array):
        raw, self.edges = text_bytes(texts)
        self.data = LOWER[raw]
        self.starts, self.ends, self.first = word_bounds(self.data, self.edges, _SEPARATOR)
        self.hashes = word_hashes(self.data, self.starts, self.ends)


@dataclass
class Windows:
    """Distinct windows of one length: sorted hashes, one place of each, and the items that hold it."""

    length: int
    hashes: np.ndarray
    places: np.ndarray
    edges: np.ndarray
    items: np.ndarray

    def __post_init__(self):
        slots = np.zeros(1 << SLOT_BITS, bool)
        slots[self.hashes >> np.uint64(64 - SLOT_BITS)] = True
        self.slots = np.packbits(slots)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of every range ``starts[i] .. starts[i] + sizes[i]``, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _same(x: Words, at: np.ndarray, y: Words, place: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` words of ``x`` from each ``at`` are those of ``y`` from ``place``."""
    equal = np.ones(len(at), bool)
    for k in range(length):
        a, b = at + k, place + k
        sizes = x.ends[a] - x.starts[a]
        equal &= sizes == y.ends[b] - y.starts[b]
        left = np.flatnonzero(equal)
        if len(left):
            bytes_equal = x.data[_ranges(x.starts[a[left]], sizes[left])] == y.data[_ranges(y.starts[b[left]], sizes[left])]
            equal[left] = np.logical_and.reduceat(bytes_equal, np.cumsum(sizes[left]) - sizes[left])
    return equal


def benchmark_windows(texts: pa.Array) -> tuple[Words, list[Windows]]:
    """The words of the benchmark texts and their distinct windows, by length.

    Different windows of equal hash go to different tables, so each can be found.
    """
    words = Words(texts)
    counts = np.diff(words.first)
    lengths = np.minimum(counts, WINDOW)
    tables = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        held = np.flatnonzero(lengths == length)
        number = counts[held] - length + 1
        places, items = _ranges(words.first[held], number), np.repeat(held, number)
        hashes = rolled(words.hashes, length)[places]
        while len(places):
            distinct, one, which = np.unique(hashes, return_index=True, return_inverse=True)
            same = _same(words, places, words, places[one][which], length)
            pairs = np.unique(np.stack([which[same], items[same]]), axis=1)
            edges = np.searchsorted(pairs[0], np.arange(len(distinct) + 1))
            tables.append(Windows(length, distinct, places[one], edges, pairs[1]))
            places, items, hashes = places[~same], items[~same], hashes[~same]
    return words, tables


def _matches(doc: Words, table: Windows, slots: np.ndarray, bench: Words) -> tuple[np.ndarray, np.ndarray]:
    """Where a window of the table stands inside one text, and which one."""
    hashes = rolled(doc.hashes, table.length)
    at = np.flatnonzero(slots[hashes >> np.uint64(64 - SLOT_BITS)])
    which = np.minimum(np.searchsorted(table.hashes, hashes[at]), len(table.hashes) - 1)
    inside = at + table.length <= doc.first[np.searchsorted(doc.first, at, side="right")]
    kept = inside & (table.hashes[which] == hashes[at])
    at, which = at[kept], which[kept]
    parts = [slice(i, i + COMPARED) for i in range(0, len(at), COMPARED)]
    same = [_same(doc, at[p], bench, table.places[which[p]], table.length) for p in parts]
    same = np.concatenate(same) if same else np.zeros(0, bool)
    return at[same], which[same]


def _cut(text: bytes, starts: np.ndarray, ends: np.ndarray) -> str:
    """The text without the bytes between each start and end."""
    edges = [0, *np.stack([starts, ends], axis=1).ravel().tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()


def _search(shared, cut: bool):
    """Add to each row the benchmark passages of its text, beside those that an earlier block found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bench, tables, ids = shared.value
        slots = [np.unpackbits(t.slots).view(bool) for t in tables]
        for batch in batches:
            for part in text_slices(batch):
                texts = part.column("text")
                doc = Words(texts)
                first = doc.first
                cover = np.zeros(len(doc.starts) + 1, np.int64)
                before = part.column("spans")
                owner = np.repeat(np.arange(len(texts)), np.diff(before.offsets.to_numpy()))
                known = before.flatten()
                np.add.at(cover, first[owner] + known.field("first").to_numpy(), 1)
                np.add.at(cover, first[owner] + known.field("last").to_numpy() + 1, -1)
                pairs = []
                for table, marked in zip(tables, slots):
                    at, which = _matches(doc, table, marked, bench)
                    np.add.at(cover, at, 1)
                    np.add.at(cover, at + table.length, -1)
                    seen = np.unique(np.stack([np.searchsorted(first, at, side="right") - 1, which]), axis=1)
                    sizes = table.edges[seen[1] + 1] - table.edges[seen[1]]
                    pairs.append(np.stack([np.repeat(seen[0], sizes), table.items[_ranges(table.edges[seen[1]], sizes)]]))
                hit = np.cumsum(cover[:-1]) > 0
                opens, closes = hit.copy(), hit.copy()
                inner = first[(first > 0) & (first < len(hit))]
                opens[1:] &= ~hit[:-1]
                closes[:-1] &= ~hit[1:]
                opens[inner], closes[inner - 1] = hit[inner], hit[inner - 1]
                opens, closes = np.flatnonzero(opens), np.flatnonzero(closes)
                spans_of = np.searchsorted(opens, first)
                shift = np.repeat(first[:-1], np.diff(spans_of))
                spans = pa.StructArray.from_arrays([pa.array(opens - shift), pa.array(closes - shift)], ["first", "last"])
                earlier = part.column("items").to_pylist()
                found = np.unique(np.concatenate(pairs, axis=1), axis=1) if pairs else np.zeros((2, 0), np.int64)
                items_of = np.searchsorted(found[0], np.arange(len(texts) + 1))
                items = [sorted({*old, *(ids[i] for i in found[1][a:b] if ids[i] is not None)}) for old, a, b in zip(earlier, items_of[:-1], items_of[1:])]
                if cut:
                    whole = [t.as_py() for t in texts]
                    for d in np.flatnonzero(np.diff(spans_of)):
                        own = slice(spans_of[d], spans_of[d + 1])
                        whole[d] = _cut(whole[d].encode(), doc.starts[opens[own]] - doc.edges[d], doc.ends[closes[own]] - doc.edges[d])
                    texts = pa.array(whole, pa.string())
                columns = {"n_words": pa.array(np.diff(first)), "spans": pa.ListArray.from_arrays(pa.array(spans_of, pa.int32()), spans), "items": pa.array(items, pa.list_(pa.string()))}
                columns |= {"row": part.column("row"), "text": texts}
                yield pa.RecordBatch.from_arrays([columns[c] for c in part.schema.names], part.schema.names)

    return run


def _searched(rows: DataFrame, benchmark: DataFrame, item_column: str, text_column: str, cut: bool = False) -> DataFrame:
    """``rows`` (row, text) with ``n_words``, ``spans`` and ``items``."""
    spark = rows.sparkSession
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(text_column).alias("text"))
    items = items.where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    empty = {"n_words": F.lit(0).cast("long"), "spans": F.array().cast("array<struct<first:long,last:long>>"), "items": F.array().cast("array<string>")}
    found = rows.withColumns(empty)
    for k in range(blocks):
        if k:
            found = stored(found, "benchmark-passages")
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).toArrow().combine_chunks()
        texts = pa.concat_arrays(block.column("text").chunks) if block.num_rows else pa.array([], pa.string())
        shared = spark.sparkContext.broadcast((*benchmark_windows(texts), block.column("item").to_pylist()))
        found = found.mapInArrow(_search(shared, cut and k == blocks - 1), found.schema)
    return found


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit``, ``spans`` and ``items``.

    ``spans`` are the runs of words inside benchmark windows, first and last
    word counted from 0; ``n_hit`` is the number of these words; ``items`` are
    the sorted ids, as text, of the benchmark texts with a window there.

    A null or wordless text has no words and no hits.  Benchmark texts without
    words match nothing; one whose id is null marks words but is not listed;
    texts that repeat an id count as one item.  Repeated documents each get a
    row, an empty table gives none, and other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("row"), F.col(text_column).alias("text"))
    found = _searched(rows, benchmark, item_column, item_text_column)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(F.col("row").alias(id_column), "n_words", hit.alias("n_hit"), "spans", "items")


def without_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The documents, all columns kept, with every benchmark passage cut out of the text.

    What stands before and after a passage stays as it is; null texts stay null.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    found = _searched(rows, benchmark, item_column, item_text_column, cut=True)
    return found.select([F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns])


def without_documents(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The documents, all columns kept, that hold no benchmark passage."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    return _searched(rows, benchmark, item_column, item_text_column).where(F.size("spans") == 0).select("row.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how much of every document stands in the benchmark too."""
    found = benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
