"""Documents with nearly equal SimHash fingerprints, filtered by chains of segments.

A fingerprint is a ring of eight segments.  If two fingerprints differ in at most two
bits, the differences can't exceed a quarter of a bit per segment everywhere: from
some segment on, every chain of consecutive segments stays within its share.  So three
segments in a row are equal there, and the seven in a row have one difference at most.
That difference spares either the fourth and fifth or the sixth and seventh segment.
Each start therefore gives two signatures of five equal segments, and a fingerprint that shares none
of its sixteen signatures with another one is linked with nothing.

The fingerprints that are left are checked in full: two of them differ in at most two bits exactly if
there is a number from which both differ in at most one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdeck.llm.components import connected_components
from snapdeck.llm.heavy_keys import join_counted
from snapdeck.llm.words import SLICE_BYTES, whole_texts

SPACE = re.compile(rb"[ \t-\r]")
SEGMENTS = 8
SEGMENT_BITS = 64 // SEGMENTS
#: Segments after a chain's start that a signature holds, in both forms.
SIGNATURE_SEGMENTS = ((0, 1, 2, 3, 4), (0, 1, 2, 5, 6))


def shingle_hashes(text: bytes, words: int, seed: int) -> Iterator[np.ndarray]:
    """XXH64 of every shingle of a lower-cased text, in slices; a text with fewer words is one shingle."""
    carried: list[bytes] = []
    start, hashed = 0, False
    while start < len(text):
        cut = SPACE.search(text, start + SLICE_BYTES)
        end = cut.start() if cut else len(text)
        found = carried + text[start:end].split()
        start = end
        if len(found) >= words:
            ends = np.cumsum([len(word) + 1 for word in found])
            begins = [0, *ends[:len(found) - words].tolist()]
            joined = b" ".join(found)
            yield np.array([xxhash.xxh64_intdigest(joined[a:b], seed)
                            for a, b in zip(begins, (ends[words - 1:] - 1).tolist())], dtype=np.uint64)
            hashed = True
        carried = found[max(0, len(found) - words + 1):]
    if carried and not hashed:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(carried), seed)], dtype=np.uint64)


def fingerprint(text: bytes, words: int, seed: int) -> int:
    """The bits that more than half of the shingle hashes have; zero for a text without words."""
    ones, count = np.zeros(64, dtype=np.int64), 0
    for hashes in shingle_hashes(text, words, seed):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
        count += len(hashes)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 3, seed: int = 42) -> DataFrame:
    """doc_id and the 64-bit fingerprint of every row; A-Z count as lower case, NULL texts as empty."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py().encode().lower(), words, seed) for text in whole_texts(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return (docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
            .mapInArrow(describe, "doc_id bigint, fingerprint bigint"))


def signatures(value: Column) -> Column:
    """The sixteen signatures of a fingerprint, each with its start and form in the lowest bits."""
    def segment(place: int) -> Column:
        return F.shiftrightunsigned(value, SEGMENT_BITS * (place % SEGMENTS)).bitwiseAND(2**SEGMENT_BITS - 1)

    found = []
    for start in range(SEGMENTS):
        for places in SIGNATURE_SEGMENTS:
            held = F.lit(len(found)).cast("long")
            for i, place in enumerate(places):
                held = held + F.shiftleft(segment(start + place), 4 + SEGMENT_BITS * i)
            found.append(held)
    return F.array(*found)


def near_fingerprints(values: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints which differ in one or two bits.

    At most 2**24 fingerprints can share a signature, and at most 65 a midpoint, so no
    group grows with the table.
    """
    signed = values.select("fingerprint", F.explode(signatures(F.col("fingerprint"))).alias("signature"))
    shared = (signed.groupBy("signature").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
              .where("low != high").select("signature"))
    candidates = signed.join(shared, "signature", "left_semi").select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << bit if bit < 63 else -2**63).cast("long") for bit in range(64)])
    close = (candidates
             .select("fingerprint", F.explode(F.transform(flips, lambda flip: F.col("fingerprint").bitwiseXOR(flip)))
                     .alias("midpoint"))
             .groupBy("midpoint").agg(F.collect_set("fingerprint").alias("members")).where(F.size("members") > 1))
    return (close.select(F.array_min("members").alias("b"), F.explode("members").alias("a"))
            .where("a != b").select("a", "b"))


def link_fingerprints(docs: DataFrame, words: int = 3, seed: int = 42) -> DataFrame:
    """The fingerprint of every document, and the component of documents it is linked with.

    Documents are linked when their fingerprints differ in at most two bits.  A
    fingerprint is taken over all ``words``-word shingles, repeats included; words end at ASCII
    white space.  Returns doc_id, fingerprint (bigint) and component_id, the smallest
    doc_id that links can reach, for every row of ``docs``.  Texts without words, NULL texts among them, have
    fingerprint zero and are linked like any other.  Rows without a doc_id keep their links,
    and a component of such rows alone has no component_id.
    """
    marked = fingerprints(docs, words, seed).checkpoint()
    values = (marked.groupBy("fingerprint").agg(F.min("doc_id").alias("low"), F.count("*").alias("size"))
              .checkpoint())
    roots = connected_components(near_fingerprints(values.select("fingerprint")))
    rooted = (values.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .select("fingerprint", "low", "size", F.coalesce("root", "fingerprint").alias("root")))
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    named = rooted.join(lowest, "root").select("fingerprint", "size", "component_id").checkpoint()
    total = values.agg(F.sum("size")).first()[0] or 0
    return join_counted(marked, named, "fingerprint", "size", total).select("doc_id", "fingerprint", "component_id")
