"""Joining on keys that may hold any share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that are handed to every task, at most.
MOST_HOT = 100_000


def join_counted(rows: DataFrame, keys: DataFrame, on: list[str], count: str) -> DataFrame:
    """Inner join of ``rows`` with ``keys``, which has each key once and in ``count`` how many rows have it.

    Keys with more than one row in ``MOST_HOT`` go to every task, so no task gets all rows of
    one; there are fewer than ``MOST_HOT`` of them. Only rows of other keys are shuffled.
    """
    total = keys.agg(F.sum(count)).first()[0] or 0
    hot = F.col(count) * MOST_HOT > total
    return rows.join(F.broadcast(keys.where(hot)), on).unionByName(rows.join(keys.where(~hot), on))
