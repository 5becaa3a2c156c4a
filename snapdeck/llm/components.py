"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdeck.llm.heavy_keys import join_counted

#: Links that one task handles.
TASK_LINKS = 500_000


def with_lowest(links: DataFrame, total: int) -> DataFrame:
    """Links with ``low``, the lowest neighbour of ``a``, also where one node has most of the links."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("degree"))
    return join_counted(links, lowest, "a", "degree", total)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it can reach, for every node that isn't its own root.

    ``links`` has two bigint columns, ``a`` and ``b``, in any order and with repeats.
    Each round hangs the larger neighbours of every node on its smallest neighbour, then
    the smaller ones; the rounds needed grow with the logarithm of the graph's width.
    """
    stars = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a > b").distinct().checkpoint())
    state = None
    while True:
        found = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**31)).first()
        if found == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = found
        # Each round shuffles several times; tasks of a few links each would leave mostly empty files.
        total = 2 * found[0]
        tasks = 1 + total // TASK_LINKS
        stars = stars.coalesce(tasks)
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (with_lowest(both, total).coalesce(tasks).where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
                  .distinct().coalesce(tasks).checkpoint())
        # Every node has its lowest neighbour as a link, and that one gets the node's other neighbours.
        stars = (with_lowest(larger, total).coalesce(tasks)
                 .select(F.when(F.col("b") > F.col("low"), F.col("b")).otherwise(F.col("a")).alias("a"),
                         F.col("low").alias("b"))
                 .distinct().coalesce(tasks).checkpoint())
