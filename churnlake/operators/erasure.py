"""Deletion requests: tables without the rows of given users, and what was removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.sources.storage import ensure_checkpoint_dir

# Requested ids sent to every executor as long as they take no more than this; more are joined by a shuffle.
SENT_BYTES = 32_000_000


def requested_users(requests: DataFrame) -> DataFrame:
    """The distinct requested ids, stored once and marked for a broadcast if they are small."""
    ensure_checkpoint_dir(requests.sparkSession)
    users = requests.where("user_id is not null").select("user_id").distinct().checkpoint(eager=True)
    size = users.agg(F.sum(F.octet_length("user_id") + 16)).first()[0] or 0
    return F.broadcast(users) if size <= SENT_BYTES else users


def erase(table: DataFrame, users: DataFrame) -> DataFrame:
    """Rows of ``table`` that belong to no requested user; null ids and repeated rows stay."""
    return table.join(users, "user_id", "left_anti")


def erased_counts(table: DataFrame, users: DataFrame) -> tuple[int, int]:
    """How many rows of ``table`` belong to requested users, and to how many of them."""
    per_user = table.select("user_id").join(users, "user_id", "left_semi").groupBy("user_id").count()
    found = per_user.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    return found[0], found[1]
