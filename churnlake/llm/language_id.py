"""Language identification by rank-order profiles.

A language's profile lists its most frequent character n-grams in order.  A
document's own most frequent n-grams are compared with each profile: the
distance adds up how many places each n-gram is out of place, or the length of
the profile if it is not there.  The nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.llm.common import hash_share, read_table, text_slices
from churnlake.llm.labelled import remainder

PROFILE_LENGTH = 400
DOCUMENT_GRAMS = 300
# Documents of one language that its profile is learned from.
SAMPLE_PER_LANGUAGE = 2_000
UNKNOWN = "und"
# A letter's code keeps 10 bits, so a three-letter gram fits 30; letters of the Latin, Greek and
# Cyrillic scripts are told apart, those of larger scripts share codes.
_CODES = 1021


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The code of every character: 0 unless it is a letter."""
    codes = np.zeros(0x110000, np.uint32)
    letters = np.array([c for c in range(0x110000) if chr(c).isalpha()])
    codes[letters] = letters % _CODES + 2
    return codes


def frequent_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of 1 to 3 characters and their counts, words set apart by a mark; none without letters."""
    codes = _letters()[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint32)
    codes = codes[np.append(True, (codes[1:] > 0) | (codes[:-1] > 0))]
    if len(codes) < 2:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    codes[codes == 0] = 1
    pairs = codes[:-1] << np.uint32(10) | codes[1:]
    triples = pairs[:-1] << np.uint32(10) | codes[2:]
    grams = np.concatenate([codes[codes > 1], pairs, triples])
    grams.sort()
    starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    return grams[starts], np.diff(np.append(starts, len(grams)))


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """N-gram counts per language, added up within each batch."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            found = [frequent_grams(t) for t in texts]
            grams, where = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
            counts = np.bincount(where, np.concatenate([c for _, c in found]), len(grams))
            yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": counts.astype(np.int64)})


def learn_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """Each language's most frequent n-grams in order, from rows with ``id``, ``text`` and ``lang``.

    Rows with a null text or language teach nothing.  At most about
    ``SAMPLE_PER_LANGUAGE`` documents per language are read, chosen by a hash of their id.
    """
    docs = docs.where("text is not null and lang is not null")
    rows = docs.groupBy("lang").count()
    chosen = docs.join(F.broadcast(rows), "lang").where(hash_share(F.col("id")) * F.col("count") < SAMPLE_PER_LANGUAGE)
    grams = chosen.select("lang", "text").mapInPandas(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = grams.withColumn("rank", order).where(F.col("rank") <= PROFILE_LENGTH).toPandas().sort_values(["lang", "rank"])
    return {lang: rows["gram"].to_numpy(np.uint32) for lang, rows in top.groupby("lang")}


def _predict(profiles):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = sorted(profiles.value)
        known = np.unique(np.concatenate([profiles.value[n] for n in names])) if names else np.zeros(0, np.uint32)
        places = np.full((len(known) + 1, len(names)), -1, np.int64)
        for k, name in enumerate(names):
            places[np.searchsorted(known, profiles.value[name]), k] = np.arange(len(profiles.value[name]))
        for batch in batches:
            for part in text_slices(batch):
                langs, scores = [], []
                for text in part.column("text").to_pylist():
                    grams, counts = frequent_grams(text or "")
                    if not len(grams) or not names:
                        langs.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    top = np.argsort(-counts, kind="stable")[:DOCUMENT_GRAMS]
                    at = np.minimum(np.searchsorted(known, grams[top]), len(known) - 1)
                    at[known[at] != grams[top]] = len(known)
                    there = places[at]
                    away = np.where(there < 0, PROFILE_LENGTH, np.abs(there - np.arange(len(top))[:, None])).sum(0)
                    best = np.argsort(away, kind="stable")
                    second = away[best[1]] if len(names) > 1 else PROFILE_LENGTH * len(top)
                    langs.append(names[best[0]])
                    scores.append(float(second / max(1, second + away[best[0]])))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

    return run


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``lang_pred`` and ``score``.

    The score is the runner-up's part of the two nearest profiles' distances:
    0.5 for a tie, 1 for a perfect match.  Texts that are null or hold no letter
    get language ``und`` and score 0, as all do without profiles.  Equal
    distances go to the language that sorts first.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(profiles)
    schema = f"id {texts.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    return texts.mapInArrow(_predict(sent), schema).withColumnRenamed("id", id_column)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with profiles learned from three quarters of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = remainder("doc_id", 4) == 2
    profiles = learn_profiles(docs.where(~held_out).select(F.col("doc_id").alias("id"), "text", "lang"))
    return identify_languages(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
