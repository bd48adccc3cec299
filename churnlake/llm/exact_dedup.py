"""Exact duplicate texts by an exchange of compressed fingerprints.

Moving every text to its copies would shuffle the whole corpus.  Instead each
task sends its fingerprints, sorted and Golomb-Rice coded, to the owners of the
fingerprint ranges.  An owner answers each message with a bitmap of the
fingerprints that occur more than once.  Only texts behind those are then
grouped by their bytes, after each task has merged its own copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.common import keep_ids, read_table, stored

# Fingerprints in one message round of a task, and those one owner receives on average.
SENT_TOGETHER = 2_000_000
OWNED = 1_000_000
# Fingerprint bits beyond those that number the rows: one in 2**SPARE_BITS texts is a false suspect.
SPARE_BITS = 10

_MESSAGE = "sender string, owner long, size long, shift int, high binary, low binary, repeated binary"


def encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Golomb-Rice code of ascending distinct integers: shift, unary quotients, fixed-width remainders."""
    gaps = np.diff(values, prepend=0)
    shift = max(0, int(gaps.mean()).bit_length() - 1)
    ones = np.cumsum((gaps >> shift) + 1) - 1
    high = np.zeros(int(ones[-1]) + 1, bool)
    high[ones] = True
    low = (gaps[:, None] >> np.arange(shift)) & 1
    return shift, np.packbits(high).tobytes(), np.packbits(low.astype(bool)).tobytes()


def decode(size: int, shift: int, high: bytes, low: bytes) -> np.ndarray:
    """The integers that ``encode`` was given."""
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(high, np.uint8)))[:size]
    gaps = (np.diff(ones, prepend=-1) - 1).astype(np.int64) << shift
    bits = np.unpackbits(np.frombuffer(low, np.uint8), count=size * shift).reshape(size, shift)
    return np.cumsum(gaps + bits.astype(np.int64) @ (1 << np.arange(shift, dtype=np.int64)))


def _send(bits: int, owners: int):
    """Each task's distinct fingerprints as one message per owner, marking those it holds itself more than once."""
    width = -(-(1 << bits) // owners)

    def messages(part: int, turn: int, held: list[np.ndarray]) -> pd.DataFrame:
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        cuts = np.searchsorted(values, np.arange(owners + 1) * width)
        rows = []
        for owner, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if b > a:
                rows.append((f"{part}-{turn}", owner, b - a, *encode(values[a:b] - owner * width), np.packbits(counts[a:b] > 1).tobytes()))
        return pd.DataFrame(rows, columns=["sender", "owner", "size", "shift", "high", "low", "repeated"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, turn, part = [], 0, 0, 0
        for batch in batches:
            if len(batch):
                held.append(batch["print"].to_numpy())
                size, part = size + len(batch), int(batch["part"].iloc[0])
            if size >= SENT_TOGETHER:
                yield messages(part, turn, held)
                held, size, turn = [], 0, turn + 1
        if held:
            yield messages(part, turn, held)

    return run


def _answer(messages: pd.DataFrame) -> pd.DataFrame:
    """An owner's bitmap for each message: which of its fingerprints occur more than once anywhere."""
    values = [decode(m.size_, m.shift, m.high, m.low) for m in messages.rename(columns={"size": "size_"}).itertuples()]
    own = [np.unpackbits(np.frombuffer(r, np.uint8), count=len(v)).astype(bool) for r, v in zip(messages["repeated"], values)]
    _, where, counts = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
    shared = np.split(counts[where] > 1, np.cumsum([len(v) for v in values])[:-1])
    bitmaps = [np.packbits(s | o).tobytes() for s, o in zip(shared, own)]
    return pd.DataFrame({"sender": messages["sender"], "owner": messages["owner"], "bitmap": bitmaps})


def _suspects(width: int):
    """The fingerprints that the answered bitmaps mark."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for m in batch.rename(columns={"size": "size_"}).itertuples():
                marked = np.unpackbits(np.frombuffer(m.bitmap, np.uint8), count=m.size_).astype(bool)
                yield pd.DataFrame({"print": decode(m.size_, m.shift, m.high, m.low)[marked] + m.owner * width})

    return run


def repeated_fingerprints(prints: DataFrame, rows: int) -> tuple[Column, DataFrame]:
    """The fingerprint expression over ``text`` and the stored fingerprints that more than one row has."""
    bits = min(60, max(24, rows.bit_length() + SPARE_BITS))
    owners = max(1, rows // OWNED)
    fingerprint = F.shiftrightunsigned(F.xxhash64("text"), 64 - bits)
    sent = prints.select(fingerprint.alias("print"), F.spark_partition_id().alias("part")).mapInPandas(_send(bits, owners), _MESSAGE)
    sent = stored(sent, "exact-duplicates")
    answers = sent.groupBy("owner").applyInPandas(_answer, "sender string, owner long, bitmap binary")
    marked = sent.join(answers, ["sender", "owner"]).mapInPandas(_suspects(-(-(1 << bits) // owners)), "print long")
    return fingerprint, stored(marked.distinct(), "exact-duplicates")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared byte by byte, and null counts as empty text.  Of equal
    texts the row with the largest id stays.  Rows that repeat an id share its
    fate, a null id stays only when no equal text has an id, and an empty table
    gives no rows.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    fingerprint, suspects = repeated_fingerprints(docs, docs.count())
    suspected = keep_ids(docs.withColumn("print", fingerprint), suspects, "print")
    groups = suspected.groupBy("text").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = stored(groups.where("group_size > 1").select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "exact-duplicates")
    joined = docs.select("id", F.sha2("text", 256).alias("text_sha256")).join(groups, "text_sha256", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return joined.select(
        F.col("id").alias(id_column),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
