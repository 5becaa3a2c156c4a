"""Documents with similar sets of word shingles, joined through PartEnum signatures.

Two sets of similar size whose Jaccard similarity reaches the threshold differ in
few shingles.  The domain of shingles is cut into parts, so many that one part holds
at most one of the differences; cut once more in three, two of its thirds are
then equal in both sets.  Every pair of thirds is a signature, and sets that are similar
enough share at least one.

Sets that share signatures, directly or through others, form a family.  The sets of
a family are then compared exactly, in blocks of bounded size.  Identical sets are
handled as one from the start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdeck.llm.components import connected_components
from snapdeck.llm.words import SLICE_BYTES, WordHasher, mix, whole_texts, window_hashes

SEPARATORS = b" \t\n\r\x0b\x0c"

#: Largest set over smallest set of a size band.
BAND_RATIO = 4 / 3
#: Parts, of all partitions tried, above which two similar sets miss each other with a chance below one in ten million.
MANY_PARTS = 30
#: Parts from which on a pair of thirds needs ``LEAST_SHINGLES`` to be a signature; one passage that many
#: texts quote would connect them otherwise.
SOME_PARTS = 10
LEAST_SHINGLES = 3
#: Shingles whose signatures are matched in one group, and that are compared in one block.
GROUP_SHINGLES = 2**20
#: Sets that are compared in one block.
BLOCK_SETS = 4000
STRIP_SETS = 1000


@dataclass(frozen=True)
class JaccardRule:
    """Sets of ``words``-word shingles are linked from ``percent`` percent similarity on."""

    words: int
    percent: int

    @cached_property
    def hasher(self) -> WordHasher:
        return WordHasher(SEPARATORS)

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The sorted distinct shingles of each text; a text with fewer words is one shingle."""
        edges = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        begin = 0
        while begin < len(texts):
            stop = max(begin + 1, int(np.searchsorted(edges, edges[begin] + SLICE_BYTES, side="right")) - 1)
            hashes, bounds = self.hasher(texts[begin:stop])
            windows = window_hashes(hashes, self.words)
            for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
                if b - a >= self.words:
                    yield np.unique(windows[a:b - self.words + 1])
                else:
                    yield window_hashes(hashes[a:b], b - a) + np.uint64(b - a) if b > a else hashes[:0]
            begin = stop

    def most_differences(self, size: int) -> int:
        """Shingles in which two linked sets of at most ``size`` can differ."""
        return 2 * size * (100 - self.percent) // (100 + self.percent)

    def bands(self, size: int) -> Iterator[tuple[int, int]]:
        """The size bands, as first and last size, that hold a set of this size or larger partners of it."""
        first = 1
        while 100 * size >= self.percent * first:
            after = max(first + 1, int(first * BAND_RATIO))
            if size < after:
                yield first, after - 1
            first = after

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        found = []
        for first, last in self.bands(len(shingles)):
            differences = self.most_differences(last)
            if not differences:
                continue  # only equal sets are linked
            parts = differences // 2 + 1
            least = LEAST_SHINGLES if parts >= SOME_PARTS else 1
            for seed in range(1 + MANY_PARTS // parts):
                spread = shingles if not seed else np.sort(mix(shingles + np.uint64(seed)))
                # Thirds are ranges of the hash values, so each is a stretch of the sorted set.
                borders = (np.arange(1, 3 * parts, dtype=np.float64) * (2.0**64 / (3 * parts))).astype(np.uint64)
                cuts = np.concatenate(([0], np.searchsorted(spread, borders), [len(spread)]))
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(spread), dtype=np.uint64)))[cuts]
                sums, counts = np.diff(sums).reshape(-1, 3), np.diff(cuts).reshape(-1, 3)
                pairs = np.concatenate([sums[:, i] + sums[:, j] * np.uint64(3) for i, j in ((0, 1), (0, 2), (1, 2))])
                full = np.concatenate([counts[:, i] + counts[:, j] >= least for i, j in ((0, 1), (0, 2), (1, 2))])
                names = mix(np.arange(len(pairs), dtype=np.uint64) + np.uint64(first * 1_000_003 + seed))
                every = mix(pairs ^ names)
                # An empty or tiny pair says little, and as a signature it would gather unrelated sets.  If
                # two similar sets share only such pairs, both have one, and both go on to the next partition.
                found.append(every[full])
                if full.all():
                    break
        return np.concatenate(found) if found else np.zeros(0, np.uint64)


def set_key(shingles: np.ndarray) -> int:
    """One number for a set; equal sets have equal numbers."""
    return int(mix(mix(shingles ^ np.uint64(0xA5A5A5A5)).sum(keepdims=True, dtype=np.uint64)
                   + np.uint64(len(shingles)))[0].astype(np.int64))


def text_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text")


def describe_sets(docs: DataFrame, rule: JaccardRule) -> DataFrame:
    """doc_id, n_shingles and key of every document's set; the key is NULL for an empty set."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys = [], []
            for shingles in rule.shingle_sets(whole_texts(batch["text"])):
                sizes.append(len(shingles))
                keys.append(set_key(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())],
                ["doc_id", "n_shingles", "key"])

    return text_columns(docs).mapInArrow(describe, "doc_id bigint, n_shingles bigint, key bigint")


def star_links(groups: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links from each key to the first key of its group, and where the groups start; groups are sorted."""
    fresh = np.ones(len(groups), dtype=bool)
    fresh[1:] = groups[1:] != groups[:-1]
    heads = keys[np.maximum.accumulate(np.where(fresh, np.arange(len(groups)), 0))] if len(groups) else keys
    links = np.unique(np.stack([keys, heads], axis=1)[keys != heads], axis=0)
    return links[:, 0], links[:, 1], fresh


SIGNATURE_BYTES = 5  # of a signature within its group; a chance match costs one comparison more


def shared_signatures(docs: DataFrame, rule: JaccardRule, groups: int) -> DataFrame:
    """Links (a, b) between the keys of sets that share a signature, enough to connect all that do.

    A task sends only the first set of each signature on, so a signature that very many
    documents share arrives as a few entries.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = {}
            for doc_id, shingles in zip(batch["doc_id"], rule.shingle_sets(whole_texts(batch["text"]))):
                if doc_id.is_valid and len(shingles) and (key := set_key(shingles)) not in known:
                    known[key] = rule.signatures(shingles)
            signed = np.concatenate([np.zeros(0, np.uint64), *known.values()])
            if not len(signed):
                continue  # small sets have no signatures: only equal ones are linked
            keys = np.repeat(np.array(list(known), dtype=np.int64), [len(s) for s in known.values()])
            order = np.argsort(signed)
            signed, keys = signed[order], keys[order]
            a, b, fresh = star_links(signed, keys)
            signed, keys = signed[fresh], keys[fresh]
            group = (signed >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)
            cuts = np.flatnonzero(np.diff(group, prepend=group[0] + np.uint64(1)))
            low = signed.view(np.uint8).reshape(-1, 8)[:, :SIGNATURE_BYTES]
            spans = list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(signed)]))
            nothing = [b""] * (len(spans) - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(group[cuts].astype(np.int64)), pa.array([low[x:y].tobytes() for x, y in spans], pa.binary()),
                 pa.array([keys[x:y].tobytes() for x, y in spans], pa.binary()),
                 pa.array([a.tobytes(), *nothing], pa.binary()), pa.array([b.tobytes(), *nothing], pa.binary())],
                ["group", "signatures", "keys", "a", "b"])

    def match(table: pa.Table) -> pa.Table:
        column = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), dtype=kind)
        packed = column("signatures", np.uint8).reshape(-1, SIGNATURE_BYTES)
        signed = np.zeros((len(packed), 8), dtype=np.uint8)
        signed[:, :SIGNATURE_BYTES] = packed
        signed, keys = signed.view(np.uint64).ravel(), column("keys", np.int64)
        order = np.argsort(signed)
        a, b, _ = star_links(signed[order], keys[order])
        return pa.table({"a": np.concatenate([a, column("a", np.int64)]),
                         "b": np.concatenate([b, column("b", np.int64)])})

    signed = text_columns(docs).mapInArrow(
        sign, "group bigint, signatures binary, keys binary, a binary, b binary")
    return signed.groupBy("group").applyInArrow(match, "a bigint, b bigint")


def compare_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the place of the first set that it is connected to by links among these sets."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, names, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[names] > 1
    rows, names = rows[shared], (np.cumsum(counts > 1) - 1)[names[shared]]
    order = np.argsort(names, kind="stable")
    rows, names = rows[order], names[order]
    width = max(64, 2**21 // len(sets))
    strips = []
    for top in range(0, len(sets), STRIP_SETS):
        strip = slice(top, top + STRIP_SETS)
        common = np.zeros((len(sizes[strip]), len(sets)), dtype=np.float32)
        for start in range(0, int(names[-1]) + 1 if len(names) else 0, width):
            a, b = np.searchsorted(names, (start, start + width))
            holds = np.zeros((len(sets), width), dtype=np.float32)
            holds[rows[a:b], names[a:b] - start] = 1
            common += holds[strip] @ holds.T
        linked = (100 + percent) * common.astype(np.int64) >= percent * (sizes[strip, None] + sizes[None, :])
        linked[np.arange(len(linked)), top + np.arange(len(linked))] = True
        strips.append(np.packbits(linked, axis=1))
    heads = np.arange(len(sets), dtype=np.int32)
    while True:
        lower = np.concatenate([
            np.where(np.unpackbits(strip, axis=1, count=len(sets)).view(bool), heads[None, :], np.int32(len(sets)))
            .min(axis=1) for strip in strips])
        if (lower == heads).all():
            return heads
        heads = lower


def compare_families(docs: DataFrame, sets: DataFrame, families: DataFrame, rule: JaccardRule) -> DataFrame:
    """Exact links (a, b) within families, enough to connect all sets that links connect."""
    members = (sets.where("key is not null and doc_id is not null")
               .groupBy("key", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
               .join(families.select(F.col("node").alias("key"), F.col("root").alias("family"))
                     .unionAll(families.select("root", "root").distinct()), "key"))
    blocks = F.greatest(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES), F.ceil(F.count("*") / BLOCK_SETS))
    # Sizes of linked sets lie in one band or in two neighbouring ones, so a large family falls
    # apart into pairs of bands.
    band = F.floor(F.log("n_shingles") / math.log(100 / rule.percent * 1.0001))
    members = (members.join(members.groupBy("family").agg(blocks.alias("blocks")), "family")
               .withColumn("family", F.explode(F.when(F.col("blocks") == 1, F.array("family")).otherwise(
                   F.array(F.xxhash64("family", band), F.xxhash64("family", band + 1)))))
               .drop("blocks"))
    totals = members.groupBy("family").agg(blocks.alias("blocks"))
    packs = 1 + (members.agg(F.sum("n_shingles")).first()[0] or 0) // GROUP_SHINGLES
    # Small families share a group.  A family of several blocks has a group for each two of them.
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.when(
        other != F.col("block"),
        F.xxhash64("family", F.least(other, F.col("block")), F.greatest(other, F.col("block")))))
    placed = (members.join(totals, "family")
              .withColumn("block", F.pmod(F.col("key"), "blocks"))
              .select(F.col("doc_id").alias("member"), "key", "family",
                      F.when(F.col("blocks") == 1, F.array(F.pmod("family", F.lit(packs))))
                      .otherwise(F.array_compact(others)).alias("groups")))
    texts = (text_columns(docs).join(placed, F.col("doc_id") == F.col("member"))
             .select(F.explode("groups").alias("group"), "family", "key", "text"))

    def compare(table: pa.Table) -> pa.Table:
        members: dict[int, dict[int, np.ndarray]] = {}
        shingles = rule.shingle_sets(whole_texts(table["text"]))
        for family, key, found in zip(table["family"].to_pylist(), table["key"].to_pylist(), shingles):
            if len(found) and set_key(found) == key:  # rows with one doc_id can have different texts
                members.setdefault(family, {})[key] = found
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for found in members.values():
            keys = np.array(list(found), dtype=np.int64)
            heads = keys[compare_sets(list(found.values()), rule.percent)]
            a.append(keys[keys != heads])
            b.append(heads[keys != heads])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return texts.groupBy("group").applyInArrow(compare, "a bigint, b bigint")


def join_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The size of every document's shingle set, and the component of documents it is linked with.

    A shingle is ``words`` words; A-Z count as lower case, and words end at ASCII white
    space.  A text with fewer words is one shingle as a whole.  Documents are linked when
    their sets have at least ``percent`` percent of their union in common.  Returns
    doc_id, n_shingles and component_id, the smallest doc_id that links can reach, for every
    row of ``docs``.  Texts without words, NULL texts among them, are linked with nothing
    and form their own component.  Rows without a doc_id count for no other row.
    """
    rule = JaccardRule(words, percent)
    sets = describe_sets(docs, rule).checkpoint()
    groups = 1 + (sets.agg(F.sum("n_shingles")).first()[0] or 0) // GROUP_SHINGLES
    families = connected_components(shared_signatures(docs, rule, groups))
    roots = connected_components(compare_families(docs, sets, families, rule))
    lowest = (sets.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("low"))
              .join(roots.withColumnRenamed("node", "key"), "key", "left")
              .select("key", "low", F.coalesce("root", "key").alias("root")))
    components = lowest.groupBy("root").agg(F.min("low").alias("component_id"))
    named = lowest.join(components, "root").select("key", "component_id")
    return sets.join(named, "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents, with all their columns, without those that are linked to one with a smaller doc_id.

    Rows without a doc_id stay.
    """
    gone = (join_similar(docs, words, percent).where("doc_id != component_id")
            .select(F.col("doc_id").alias("gone")).distinct())
    return docs.join(gone, F.col("doc_id") == F.col("gone"), "left_anti")
