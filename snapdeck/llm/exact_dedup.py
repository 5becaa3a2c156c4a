"""Exact duplicates: digest runs merged in a tree of exchanges.

Every row is reduced to a digest of its normalised text.  Rows are dealt over
leaf runs; each run is sorted by digest and keeps one entry per digest, the
greatest identifier and the number of rows.  Runs are then merged ``fan_in`` at
a time until one logical run is left.  A run is itself spread over tasks by
digest, so no task ever holds a whole run, and a text copied millions of times
has shrunk to one entry per run before anything is merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_digest(text: str = "text"):
    """SHA-256 of a text with A-Z in lower case (no other letter changes); NULL counts as empty."""
    folded = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, UPPER.lower())
    return F.unhex(F.sha2(folded, 256))


def merge_runs(rows: DataFrame, leaves: int, fan_in: int) -> DataFrame:
    """One row per digest: the greatest (doc_id, row) and how many rows carry the digest.

    The identifier is a struct, for which Spark aggregates by sorting: each round
    writes sorted runs and merges the sorted runs it receives.
    """
    runs = rows.select("digest", F.struct("doc_id", "row").alias("keep"), F.lit(1).alias("size"),
                       F.pmod(F.xxhash64("row"), F.lit(leaves)).alias("run"))
    while True:
        runs = (runs.groupBy("run", "digest")
                .agg(F.max("keep").alias("keep"), F.sum("size").alias("size")))
        if leaves == 1:
            return runs.drop("run")
        leaves = -(-leaves // fan_in)
        runs = runs.withColumn("run", F.floor(F.col("run") / fan_in))


def copy_groups(docs: DataFrame, leaves: int = 64, fan_in: int = 8) -> DataFrame:
    """Which row stays of every group of equal texts; one result row per input row.

    Returns doc_id, keep_id, group_size, kept and text_sha256.  Texts are equal
    when identical after lower-casing A-Z.  The row with the greatest doc_id
    stays; NULL ids rank lowest, and of repeated rows with one id exactly one
    stays.  NULL texts count as empty and are equal to each other.  Only doc_id
    and text are read, so other columns may have any name.  An empty table gives
    an empty result.
    """
    rows = (docs.select("doc_id", text_digest().alias("digest"))
            .withColumn("row", F.monotonically_increasing_id())
            .checkpoint())
    # A written table between the merge and the join lets Spark split a digest that many rows share.
    merged = merge_runs(rows, leaves, fan_in).checkpoint()
    return rows.join(merged, "digest").select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("row") == F.col("keep.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without their exact copies, with all their columns.

    Repeated rows with one doc_id and equal texts are reduced to one of them.
    """
    # One key for both the join and the last step, so that texts are shuffled once.  It is never NULL,
    # which spares Spark a second digest of every text to test that.
    named = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("none")).cast("binary"), "digest")
    key = F.coalesce(named, F.lit(b"")).alias("key")
    keepers = copy_groups(docs).where("kept").select("doc_id", F.unhex("text_sha256").alias("digest")).select(key)
    marked = docs.select(F.struct("*").alias("doc"), "doc_id", text_digest().alias("digest")).select("doc", key)
    return marked.join(keepers, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")
