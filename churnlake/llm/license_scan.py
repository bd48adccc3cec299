"""Licence phrases in texts, found by diagonal voting.

Every pair of words that are neighbours, or have one word between them, is
hashed and joined to the places it has in the templates.  A text that quotes a
template at word ``d`` matches template place ``p`` at word ``d + p``, so its
matches share the diagonal ``d``.  A diagonal holding every word is an exact
quotation.  Neighbouring diagonals are merged, so a few added, changed or
missing words do not hide one, and the merged span counts when it has enough
words of the template and all that tell its licence from others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.llm.common import read_table

# Phrases reported exactly, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Longer statements, found also with small changes, with their labels.  Words in capitals must be there.
STATEMENTS = {
    "licensed under the APACHE license version 2 0": "apache-2.0",
    "licensed under the APACHE license 2 0": "apache-2.0",
    "licensed under CC BY NC 4 0": "cc-by-nc-4.0",
    "licensed under a creative commons ATTRIBUTION NONCOMMERCIAL 4 0 international license": "cc-by-nc-4.0",
    "licensed under the gnu GENERAL PUBLIC license version 3": "gpl-3.0",
    "under the terms of the gnu GENERAL PUBLIC license version 3": "gpl-3.0",
    "gnu GENERAL PUBLIC license as published by the free software foundation either version 3": "gpl-3.0",
    "released under the MIT license": "mit",
    "licensed under the MIT license": "mit",
    "distributed under the terms of the MIT license": "mit",
    "subject to the terms of the MOZILLA public license v 2 0": "mpl-2.0",
    "licensed under the MOZILLA public license version 2 0": "mpl-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under the BSD license": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "released into the PUBLIC DOMAIN": "public-domain",
    "dedicated to the PUBLIC DOMAIN": "public-domain",
}

# Share of a statement's words that a span needs, and words by which its parts may be shifted.
LEAST_SHARE = 0.8
SHIFT = 2

_WORD = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.regexp_extract_all(lowered, F.lit(_WORD), F.lit(1))


def _template_places(spark: SparkSession) -> DataFrame:
    """One row per pair of template words: the pair, its words' places as bits, the first place, and its template.

    ``needed`` has the places of words in capitals and of version numbers as bits.
    """
    rows = []
    for exact, texts in ((True, PHRASES), (False, STATEMENTS)):
        for text, label in texts.items():
            words = text.split()
            needed = sum(1 << place for place, word in enumerate(words) if word.isupper() or word.isdigit() and word != "0")
            for gap in (1,) if exact else (1, 2):
                pairs = enumerate(zip(words, words[gap:]))
                rows += [(label, text, exact, len(words), needed, place, 1 << place | 1 << place + gap, a.lower(), b.lower()) for place, (a, b) in pairs]
    places = spark.createDataFrame(rows, "label string, template string, exact boolean, length int, needed long, place int, bits long, t0 string, t1 string")
    return places.withColumn("key", F.xxhash64("t0", "t1"))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: word count, exact phrase places, and the labels found.

    ``n_base`` counts the places of all ``PHRASES``; ``first_word`` and
    ``last_word`` are the smallest and largest of them, null without any.
    ``base_labels`` names these phrases, ``labels`` also the ``STATEMENTS``
    found; both are empty text without any.  ``score`` is the largest share of a
    template found in one span.  Null counts as empty text; an empty table gives
    no rows.  Ids must be distinct.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), _words(F.col(text_column)).alias("words"))
    first_words = {word.lower() for text in (*PHRASES, *STATEMENTS) for word in text.split()[:-1]}
    later = [F.slice("words", F.lit(k), F.size("words")).alias(f"w{k - 1}") for k in (2, 3)]
    runs = docs.select("id", F.posexplode(F.arrays_zip(F.col("words").alias("w0"), *later)).alias("at", "run")).where(F.col("run.w0").isin(first_words))
    second = F.posexplode(F.array("run.w1", "run.w2")).alias("between", "w1")
    pairs = runs.select("id", "at", F.col("run.w0").alias("w0"), second).withColumn("key", F.xxhash64("w0", "w1"))
    hits = pairs.join(F.broadcast(_template_places(docs.sparkSession)), "key").where("w0 = t0 and w1 = t1 and (between = 0 or not exact)")

    # Places are kept as bits, so a place that several diagonals hold counts once.
    template = ["id", "template", "label", "exact", "length", "needed"]
    diagonals = hits.groupBy(*template, (F.col("at") - F.col("place")).alias("start")).agg(F.bit_or("bits").alias("places"))
    along = Window.partitionBy("id", "template").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(along) > SHIFT, F.lit(True)) | F.col("exact")
    spans = diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(along))
    spans = spans.groupBy(*template, "span").agg(F.min("start").alias("start"), F.bit_or("places").alias("places"))
    spans = spans.withColumn("share", F.bit_count("places") / F.col("length"))
    base = F.col("exact") & (F.col("share") == 1)
    found = base | (~F.col("exact") & (F.col("share") >= LEAST_SHARE) & (F.col("places").bitwiseAND(F.col("needed")) == F.col("needed")))
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    results = spans.groupBy("id").agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        labels(base).alias("base_labels"),
        labels(found).alias("labels"),
        F.max("share").alias("score"),
    )
    return docs.select("id", F.size("words").cast("long").alias("n_words")).join(results, "id", "left").select(
        F.col("id").alias(id_column),
        "n_words",
        F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan all documents for licence phrases and statements."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
