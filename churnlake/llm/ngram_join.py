"""Near-duplicate documents: an exact Jaccard self-join on five-word shingle sets.

Two documents link when their sets share at least 80 percent of their union.
The join finds every link it needs for the groups without listing all pairs of
a group:

1. Equal sets become one node, so exact copies cost nothing further.
2. Each set files itself under its first ``n - ceil(0.8 n) + 1`` shingles in one
   global order.  Two sets that link share at least one of them, and those
   shared by one node only are dropped.  Shingles that many documents repeat
   come last in the order, so common lines and passages attract few entries.
3. In a few turns, every node is compared with some hubs of a size band, those
   it shares most entries with: first nodes with few shingles of their own,
   then others.  These links join large groups of near copies at linear cost.
4. What is left are nodes that share an entry but not yet a group.  They meet in
   tiles of an entry and two neighbouring size bands, unless the entry comes too
   late in one of them to begin a large enough overlap.

A comparison first bounds the overlap from above by the bit counts of two
signatures, then intersects the sorted sets exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.llm.common import keep_ids, read_table, release_unused, stored, text_slices
from churnlake.llm.shingles import shingle_sets
from churnlake.llm.words import mix

PERCENT = 80
# Signature bits per shingle, from LEAST_BITS up to MOST_BITS in powers of two, so that sets of a size band compare well.
BITS_PER_SHINGLE = 3
LEAST_BITS, MOST_BITS = 1 << 10, 1 << 17
# Times every node is compared with a hub before the rest is compared pair by pair.
HUB_TURNS = 3
# Hubs that a node is compared with in one turn.
HUBS = 24
# Counters of a task for how many documents have a shingle, and the count from which it is reported as common.
COUNTERS = 1 << 23
COMMON_COUNT = 4
# Counters whose shingles may be put last in the order.  Any order gives the same links; this one bounds its memory.
COMMON_KEPT = 1_000_000

# Bytes of text that a task turns into shingles at once, unless one text is longer.
SLICE = 500_000
# Words of the shorter signature that tiles compare; the longer one folds into it.
COARSE_WORDS = 16
# Rounds of contracting links whose moves are followed in one plan before their outcome is stored.
ROUNDS_PER_PLAN = 5

_NODE_TYPE = "id long, n long, node long, entries array<long>, bits binary, coarse array<long>"


def _counter(shingles: np.ndarray) -> np.ndarray:
    """The counter of each shingle; a few different ones share a counter."""
    return shingles & np.uint64(COUNTERS - 1)


def _count_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counters that several documents of a task raise, with their values."""
    docs = np.zeros(COUNTERS, np.int32)
    for batch in batches:
        for part in text_slices(batch, SLICE):
            for s in shingle_sets(part.column("text")):
                docs[_counter(s)] += 1
    often = np.flatnonzero(docs >= COMMON_COUNT)
    yield pa.RecordBatch.from_arrays([pa.array(often), pa.array(docs[often], pa.int64())], ["counter", "docs"])
    release_unused()


def _common_counters(docs: DataFrame) -> np.ndarray:
    """A fixed-size table marking the counters of shingles that many documents repeat."""
    found = (
        docs.select("text")
        .mapInArrow(_count_common, "counter long, docs long")
        .groupBy("counter")
        .agg(F.sum("docs").alias("docs"))
        .orderBy(F.desc("docs"), "counter")
        .limit(COMMON_KEPT)
    )
    marked = np.zeros(COUNTERS, bool)
    marked[found.select("counter").toArrow().column(0).to_numpy()] = True
    return np.packbits(marked)


def _signature(s: np.ndarray) -> np.ndarray:
    width = min(MOST_BITS, max(LEAST_BITS, 1 << (BITS_PER_SHINGLE * len(s)).bit_length()))
    bits = np.zeros(width, bool)
    bits[(s >> np.uint64(40)) & np.uint64(width - 1)] = True
    return np.packbits(bits).view(np.uint64)


def _fold(signature: np.ndarray, words: int) -> np.ndarray:
    """The signature with fewer bits that the same set has."""
    return np.bitwise_or.reduce(signature.reshape(-1, words), axis=0)


def _describe(packed):
    """Per document: set size, node (a hash of the set), signature, and the entries it files itself under."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.unpackbits(packed.value).view(bool)
        for batch in batches:
            seen: set[int] = set()
            for part in text_slices(batch, SLICE):
                sizes, nodes, entries, signatures = [], [], [], []
                for s in shingle_sets(part.column("text")):
                    n = len(s)
                    node = int(mix(s ^ np.uint64(n)).sum(dtype=np.uint64).view(np.int64)) if n else 0
                    prefix = s[:0]
                    if n and node not in seen:
                        seen.add(node)
                        late = common[_counter(s)]
                        prefix = np.concatenate([s[~late], s[late]])[: n - math.ceil(n * PERCENT / 100) + 1]
                    sizes.append(n)
                    nodes.append(node)
                    entries.append(prefix.view(np.int64))
                    signatures.append(_signature(s))
                edges = np.concatenate([[0], np.cumsum([len(e) for e in entries])]).astype(np.int32)
                filed = pa.ListArray.from_arrays(edges, np.concatenate(entries))
                folded = np.concatenate([_fold(x, COARSE_WORDS) for x in signatures]).view(np.int64)
                coarse = pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * COARSE_WORDS, folded)
                bits = pa.array([x.tobytes() for x in signatures], pa.binary())
                columns = [part.column("id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), filed, bits, coarse]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "node", "entries", "bits", "coarse"])
        release_unused()

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, SLICE):
            sets = [s.view(np.int64) for s in shingle_sets(part.column("text"))]
            edges = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column("node"), pa.ListArray.from_arrays(edges, np.concatenate(sets))], ["node", "shingles"])
    release_unused()


def _intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose sorted sets share enough of their union."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("x"), batch.column("y")):
            x, y = x.values.to_numpy().view(np.uint64), y.values.to_numpy().view(np.uint64)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * shared >= PERCENT * (len(x) + len(y) - shared))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _may_link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose signature bits leave room for enough overlap.

    A bit that only one set has stands for at least one shingle the other lacks.
    """
    for batch in batches:
        keep = []
        for x, y, m, n in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "x_n", "y_n"))):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            words = min(len(x), len(y))
            x, y = _fold(x, words), _fold(y, words)
            most = min(m - int(np.bitwise_count(x & ~y).sum()), n - int(np.bitwise_count(y & ~x).sum()))
            keep.append((100 + PERCENT) * most >= PERCENT * (m + n))
        yield batch.select(["a", "b", "a_id", "b_id"]).filter(pa.array(keep, pa.bool_()))


def _linked(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes that link: bounded by sizes and signatures, then compared exactly."""
    side = lambda end, bits: nodes.select(F.col("node").alias(end), F.col("id").alias(f"{end}_id"), F.col("n").alias(f"{bits}_n"), F.col("bits").alias(bits))
    sized = pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").where(100 * F.least("x_n", "y_n") >= PERCENT * F.greatest("x_n", "y_n"))
    possible = stored(sized.mapInArrow(_may_link, "a long, b long, a_id long, b_id long"), "near-duplicates")
    ends = possible.select(F.col("a").alias("node"), F.col("a_id").alias("id")).union(possible.select("b", "b_id")).distinct()
    ends = stored(ends, "near-duplicates")
    texts = keep_ids(docs, ends.select("id"), "id").join(ends, "id").select("node", "text")
    sets = stored(texts.mapInArrow(_sets, "node long, shingles array<long>"), "near-duplicates")
    both = (
        possible.select("a", "b")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
        .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
    )
    return stored(both.select("a", "b", "x", "y").mapInArrow(_intersect, "a long, b long"), "near-duplicates")


def connected(links: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach, as (node, root).

    Every round moves each node to its smallest neighbour and contracts the
    links accordingly, until none is left.  Nodes without links are not listed.
    """
    both = links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a"))
    edges = stored(both, "components")
    roots = edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    for turn in count(1):
        if edges.isEmpty():
            return roots
        moves = stored(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "components")
        step = moves.select(F.col("a").alias("root"), "to")
        roots = roots.join(step, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
        if turn % ROUNDS_PER_PLAN == 0:
            roots = stored(roots, "components")
        edges = (
            edges.join(moves, "a").select(F.col("to").alias("x"), F.col("b").alias("a"))
            .join(moves, "a").select(F.col("x").alias("a"), F.col("to").alias("b"))
            .where("a <> b").distinct()
        )
        edges = stored(edges, "components")


def _band(shift: float = 0.0) -> Column:
    """Sets whose sizes allow a link lie in the same or in neighbouring bands."""
    return F.floor(F.log("n") / math.log(100 / PERCENT) + shift + 1e-9)


def _placed(members: DataFrame, roots: DataFrame, nodes: DataFrame, shift: float = 0.0) -> DataFrame:
    """Every entry's nodes with size band, group, and share of their entries that others have too."""
    about = nodes.join(roots, "node", "left").select("node", "shared", _band(shift).alias("band"), F.coalesce("root", "node").alias("root"))
    return members.join(about, "node")


def _room(p: str, q: str) -> Column:
    """Whether the sizes and coarse signatures of two sets, in columns of these prefixes, leave room for a link."""
    n = {x: F.col(f"{x}n") for x in (p, q)}
    lacks = lambda x, y: sum((F.bit_count(F.get(f"{x}coarse", i).bitwiseAND(F.bitwise_not(F.get(f"{y}coarse", i)))) for i in range(COARSE_WORDS)), F.lit(0))
    most = F.least(n[p] - lacks(p, q), n[q] - lacks(q, p))
    return (100 + PERCENT) * most >= PERCENT * (n[p] + n[q])


def _to_hubs(placed: DataFrame, nodes: DataFrame, turn: int) -> DataFrame:
    """Pairs of each node with the hubs, not yet in its group, that it shares most entries with.

    In the first turn all entries of a group tend to have one hub; later each has its own.
    """
    order = F.col("shared") if turn == 0 else F.xxhash64("entry", "node", F.lit(turn))
    hubs = placed.groupBy("entry", "band").agg(F.max(F.struct(order.alias("order"), "node", "root")).alias("hub"))
    met = placed.join(hubs, ["entry", "band"]).where("root <> hub.root")
    counted = met.groupBy(F.col("node").alias("a"), F.col("hub.node").alias("b")).count()
    about = lambda end: nodes.select(F.col("node").alias(end), F.col("n").alias(f"{end}_n"), F.col("coarse").alias(f"{end}_coarse"))
    near = counted.join(about("a"), "a").join(about("b"), "b").where(_room("a_", "b_"))
    best = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("count"), "b"))
    return near.withColumn("best", best).where(F.col("best") <= HUBS).select("a", "b")


def _across(placed: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs of nodes that share an entry and neighbouring size bands but no group yet, and may link.

    The largest group of an entry is compared with the others only, so an
    entry that one group fills costs nothing.
    """
    mixed = placed.groupBy("entry").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("entry")
    placed = stored(placed.join(mixed, "entry"), "near-duplicates")
    sizes = placed.groupBy("entry", "root").count()
    largest = sizes.groupBy("entry").agg(F.max(F.struct("count", "root"))["root"].alias("largest"))
    others = placed.join(largest, "entry").where("root <> largest")
    near = F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1))
    about = nodes.select("node", "n", "coarse")
    tiles = others.join(about, "node").select("entry", near.alias("band"), *[F.col(c).alias(f"p_{c}") for c in ("node", "root", "position", "n", "coarse")])
    # What two sets share starts at their first common entry, so no more than what follows it can be in both.
    follows = F.least(F.col("n") - F.col("position"), F.col("p_n") - F.col("p_position"))
    may_link = ((100 + PERCENT) * follows >= PERCENT * (F.col("n") + F.col("p_n"))) & _room("", "p_")
    met = tiles.join(placed.join(about, "node"), ["entry", "band"]).where((F.col("root") != F.col("p_root")) & may_link)
    return met.select(F.least("p_node", "node").alias("a"), F.greatest("p_node", "node").alias("b")).distinct()


def _merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Each node's group after adding links between nodes."""
    ends = lambda end, root: roots.select(F.col("node").alias(end), F.col("root").alias(root))
    between = links.join(ends("a", "x"), "a", "left").join(ends("b", "y"), "b", "left").select(F.coalesce("x", "a").alias("a"), F.coalesce("y", "b").alias("b"))
    upper = stored(connected(between), "components").select(F.col("node").alias("root"), F.col("root").alias("top"))
    known = roots.union(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(roots, "node", "left_anti").select("node", "node"))
    return stored(known.join(upper, "root", "left").select("node", F.coalesce("top", "root").alias("root")), "components")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id its links reach.

    Null and wordless texts have no shingles and link with nothing, each being
    its own group; so a table without rows gives none.  Ids must be distinct
    integers.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    packed = docs.sparkSession.sparkContext.broadcast(_common_counters(docs))
    info = stored(docs.mapInArrow(_describe(packed), _NODE_TYPE), "near-duplicates")

    filed = info.where("n > 0").select("node", "n", F.posexplode("entries").alias("position", "entry"))
    # The smaller of two sets that link has their first common shingle even earlier.
    early = (100 + PERCENT) * (F.col("n") - F.col("position")) >= 2 * PERCENT * F.col("n")
    shared = filed.groupBy("entry").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.max(early).alias("early")).where("early and low < high").select("entry")
    members = stored(keep_ids(filed.drop("n"), stored(shared, "near-duplicates"), "entry").distinct(), "near-duplicates")

    first = info.where("n > 0").groupBy("node").agg(F.min("id").alias("id"))
    entries = members.groupBy("node").agg(F.count(F.lit(1)).alias("entries"))
    nodes = keep_ids(info.drop("entries"), stored(entries.select("node"), "near-duplicates"), "node")
    nodes = nodes.groupBy("node").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("bits").alias("bits"), F.first("coarse").alias("coarse")).join(entries, "node")
    nodes = stored(nodes.withColumn("shared", F.col("entries") / F.col("n")), "near-duplicates")

    roots = nodes.select("node", F.col("node").alias("root")).limit(0)
    for turn in range(HUB_TURNS):
        pairs = _to_hubs(_placed(members, roots, nodes, turn / 2), nodes, turn)
        roots = _merged(roots, _linked(pairs, nodes, docs))
    roots = _merged(roots, _linked(_across(_placed(members, roots, nodes), nodes), nodes, docs))

    final = first.join(roots, "node", "left").select("node", "id", F.coalesce("root", "node").alias("root"))
    smallest = final.groupBy("root").agg(F.min("id").alias("component_id"))
    groups = final.join(smallest, "root").select("node", "component_id")
    full = info.where("n > 0").select("id", "n", "node").join(groups, "node").select("id", "n", "component_id")
    return full.union(info.where("n = 0").select("id", "n", "id")).select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the near-duplicate documents of the whole corpus."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
