"""Mixing sources to target weights by entropy balancing.

Among all ways to weight the documents so that every source meets its target
number of words, entropy balancing takes the one closest to the corpus as it
is.  Its convex dual has one multiplier per source; with entropy measured per
word, a document's rate is the exponential of its source's multiplier.  The
gradient and curvature of the dual are sums over all documents, which Spark
gathers; Newton steps then solve for the multipliers.  Rates become whole
copies by a fixed pseudo-random draw per document.  Long documents are drawn
first, within what the others can make up for, and the rate of the others is
solved for what is left.  Groups of documents and then single ones of fitting
sizes settle what the draws leave over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.llm.common import hash_share, join_ids, read_table, stored

WEIGHTS = (5.0, 2.0, 1.0)
VOLUME = 1.5
MOST_COPIES = 2
NEWTON_STEPS = 60
# A document is long from this part of its source's words, so a source has at most so many long ones.
LONG_PART = 256
OFFERS = 8
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, volume: float = VOLUME) -> DataFrame:
    """Per source: ``source_size`` and ``target``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``volume`` times all words.  None gets more than ``MOST_COPIES`` times its
    own words; the excess goes to the others by weight.  The level that a unit
    of weight reaches is the largest one that any choice of full sources gives.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("most", F.lit(float(MOST_COPIES)) * F.col("source_size"))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy(F.lit(0))
    full = F.sum("most").over(by_room) - F.col("most")
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(by_room) + F.col("weight")
    level = (F.lit(volume) * F.sum("source_size").over(everything) - full) / open_weight
    sources = sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return sources.select("source", "source_size", F.least("most", F.col("weight") * F.col("level")).alias("target"))


def _rate(size: Column, target: Column) -> Column:
    """exp of the multiplier at which ``size * exp(multiplier)`` meets ``target``, by Newton steps from 0."""
    share = target / size
    solved = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), lambda m, _: m - 1 + share * F.exp(-m))
    return F.when(share > 0, F.least(F.exp(solved), F.lit(float(MOST_COPIES)))).otherwise(0.0)


def _long_copies(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source with long documents: ``of``, their ``drawn`` ids and copies, and the ``target`` and ``rest`` words of the others.

    From the longest down, each is drawn at the rate that the documents not yet
    drawn need.  Its copies are then held between the fewest and the most that
    leave a target the others can meet, or, if there are none, are the closest.
    """
    long = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).where(F.col("size") * LONG_PART >= F.col("source_size")).where("size > 0")
    lists = long.groupBy("of", "source_size", "target").agg(F.sort_array(F.collect_list(F.struct("size", "id", hash_share(F.col("id")).alias("draw"))), asc=False).alias("long"))
    step = f"""
        aggregate(long, named_struct('target', target, 'rest', source_size, 'drawn', cast(array() as array<struct<id: bigint, copies: bigint>>)), (a, d) ->
            transform(array(named_struct(
                'drawn', ceil(a.target / a.rest - d.draw),
                'fewest', ceil((a.target - {MOST_COPIES} * (a.rest - d.size)) / d.size),
                'most', floor(a.target / d.size)
            )), c -> transform(array(greatest(0L, least({MOST_COPIES}L, case
                when c.fewest <= c.most then greatest(c.fewest, least(c.most, c.drawn))
                when c.fewest * d.size - a.target < a.target - c.most * d.size - {MOST_COPIES} * (a.rest - d.size) then c.fewest
                else c.most end))), n -> named_struct(
                    'target', a.target - n * d.size, 'rest', a.rest - d.size, 'drawn', array_append(a.drawn, named_struct('id', d.id, 'copies', n))
                ))[0])[0])"""
    return lists.select("of", F.expr(step).alias("state")).select("of", "state.*")


def _offered(drawn: DataFrame) -> DataFrame:
    """Documents that fit what the draws leave over of their source's target, with ``left``, negative if too much is taken."""
    over = drawn.groupBy(F.col("source").alias("of")).agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("left"))
    offered = drawn.join(over, F.col("source").eqNullSafe(F.col("of"))).select("source", "id", "size", "copies", "left")
    return offered.where("size > 0 and size <= abs(left) and if(left > 0, copies < %d, copies > 0)" % MOST_COPIES)


def _settled_groups(drawn: DataFrame) -> DataFrame:
    """Documents to take once more (change 1) or once less (-1), in groups, so that little is left over.

    The groups of a source are random and hold from a sixth of its documents down to
    single ones; they are taken from the largest down while they fit.
    """
    group = F.floor(-4 * F.log2(hash_share(F.col("id"), 2) + F.lit(2.0**-31))).alias("group")
    offered = _offered(drawn).select("source", "id", "size", "left", group)
    groups = offered.groupBy("source", "left", "group").agg(F.sum("size").alias("size"))
    lists = groups.groupBy("source", "left").agg(F.sort_array(F.collect_list(F.struct("size", "group")), asc=False).alias("groups"))
    fitting = F.expr(
        "aggregate(groups, named_struct('left', abs(left), 'taken', cast(array() as array<bigint>)), (a, g) -> "
        "if(g.size <= a.left, named_struct('left', a.left - g.size, 'taken', array_append(a.taken, g.group)), a), a -> a.taken)"
    )
    taken = lists.select(F.col("source").alias("of"), F.explode(fitting).alias("taken"))
    return offered.join(F.broadcast(taken), F.col("source").eqNullSafe(F.col("of")) & (F.col("group") == F.col("taken"))).select("id", F.signum("left").cast("long").alias("change"))


def _settled(drawn: DataFrame) -> DataFrame:
    """Documents to take once more (change 1) or once less (-1) so that each source's words meet its target.

    Every source offers up to ``OFFERS`` documents per size class, four classes to
    an octave; they are taken from the largest down while they fit what is left over.
    """
    offered = _offered(drawn)
    draw = F.floor(hash_share(F.col("id"), 1) * OFFERS)
    classes = offered.groupBy("source", "left", F.floor(F.log2("size") * 4).alias("class"), draw.alias("draw")).agg(F.max(F.struct("size", "id")).alias("offer"))
    lists = classes.groupBy("source", "left").agg(F.sort_array(F.collect_list("offer"), asc=False).alias("offers"))
    return lists.select(
        F.signum("left").cast("long").alias("change"),
        F.explode(
            F.expr(
                "aggregate(offers, named_struct('left', abs(left), 'ids', cast(array() as array<bigint>)), (a, o) -> "
                "if(o.size <= a.left, named_struct('left', a.left - o.size, 'ids', array_append(a.ids, o.id)), a), a -> a.ids)"
            )
        ).alias("id"),
    )


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """One row per document: id, ``size`` in words, ``source_size``, ``target`` and ``taken`` words, repeats counted.

    A document is taken 0, 1 or 2 times, the same in every run.  Null and empty
    texts have size 0, a null source is a source of its own, sources without
    words have target 0, and an empty table gives no rows.  Ids must be distinct
    integers.  Other columns are ignored.
    """
    words = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select(F.col(id_column).cast("long").alias("id"), F.col(source_column).alias("source"), words.alias("size")), "source-mixing")
    targets = stored(source_targets(sizes).withColumnRenamed("source", "of"), "source-mixing")
    long = stored(_long_copies(sizes, targets), "source-mixing")
    others = long.select(F.col("of").alias("long_of"), F.col("target").alias("other_target"), F.col("rest").alias("other_size"))
    rates = targets.join(others, F.col("of").eqNullSafe(F.col("long_of")), "left").withColumns(
        {"other_target": F.coalesce("other_target", "target"), "other_size": F.coalesce("other_size", "source_size")}
    )
    rate = F.when(F.col("other_size") > 0, _rate(F.col("other_size"), F.col("other_target"))).otherwise(0.0)
    rates = rates.select("of", "source_size", "target", rate.alias("rate"))
    whole = F.floor("rate")
    copies = F.least(whole + (hash_share(F.col("id")) < F.col("rate") - whole).cast("long"), F.lit(MOST_COPIES).cast("long"))
    drawn = sizes.join(rates, F.col("source").eqNullSafe(F.col("of"))).select("id", "source", "size", "source_size", "target", copies.alias("copies"))
    long_ids = stored(long.select(F.inline("drawn")).withColumnRenamed("copies", "long_copies"), "source-mixing")
    drawn = join_ids(drawn, long_ids, "id", "left").withColumn("copies", F.coalesce("long_copies", "copies")).drop("long_copies")
    drawn = stored(drawn, "source-mixing")
    for settle in (_settled_groups, _settled):
        changes = stored(settle(drawn), "source-mixing")
        changed = join_ids(drawn, changes, "id", "left").withColumn("copies", F.col("copies") + F.coalesce("change", F.lit(0))).drop("change")
        drawn = stored(changed, "source-mixing") if settle is _settled_groups else changed
    return drawn.select(F.col("id").alias(id_column), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose how often to take each document so that the sources meet their shares."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
