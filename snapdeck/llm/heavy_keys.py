"""Joins with a table of one row per key, where single keys may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that can be too frequent for one task.  There are never more, so they fit a broadcast.
MOST_HEAVY = 10_000


def join_counted(rows: DataFrame, table: DataFrame, key: str, count: str, total: int) -> DataFrame:
    """The inner join of ``rows`` with ``table`` on ``key``, without a task that gathers a frequent key.

    ``table`` has one row per key, and ``count`` is the number of rows that hold it, of
    ``total`` in all.  At most ``MOST_HEAVY`` keys can each hold more than one
    ``MOST_HEAVY``-th of the rows.  These are broadcast; all others are joined by a shuffle.
    """
    most = total / MOST_HEAVY
    heavy = F.broadcast(table.where(F.col(count) > most))
    light = table.where(F.col(count) <= most)
    return (rows.join(heavy, key)
            .unionByName(rows.join(heavy.select(key), key, "left_anti").join(light, key)))
