"""The documents that match each query text best, by a dual-tree search with exact bounds.

Queries and documents are vectors over the queries' terms: a query has each term's weight times its
repeats, a document the term's saturated frequency, and the score is their product.  Both sides hang in
trees of similar vectors whose nodes hold the greatest value of every coordinate.  The product of two nodes
is then a bound for all their pairs.  Where it lies below the weakest result that any query of the
node still holds, the whole pair of batches is skipped; no better document can be lost.

Every task searches its own documents in blocks, with results that carry over from block to
block, and sends at most ``k`` documents per query on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdeck.llm.words import SLICE_BYTES, WordHasher, whole_texts

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
#: Characters of query texts that are searched for in one pass over the documents.
PASS_CHARS = 8 * 2**20
#: Different terms and queries of one tree.
TREE_TERMS = 4096
TREE_QUERIES = 1024
#: Documents that are searched at a time, and children of a tree node.
BLOCK_DOCS = 1024
FAN_OUT = 8
#: Room for rounding where a bound is compared with a score.
ROUNDING = 1 + 1e-9
NO_ID = np.iinfo(np.int64).max

RESULT = "query int, doc_id bigint, score bigint"


@dataclass
class Queries:
    """Queries as repeats of terms: query ``rows[i]`` has the term with hash ``terms[columns[i]]`` ``repeats[i]`` times."""

    terms: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    repeats: np.ndarray
    count: int

    @classmethod
    def build(cls, texts: list[str | None]) -> Queries:
        hashes, bounds = WordHasher(SEPARATORS)(whole_texts(pa.array(texts, pa.string())))
        terms, columns = np.unique(hashes, return_inverse=True)
        owners = np.repeat(np.arange(len(texts)), np.diff(bounds))
        cells, repeats = np.unique(owners * (len(terms) + 1) + columns, return_counts=True)
        return cls(terms, cells // (len(terms) + 1), cells % (len(terms) + 1), repeats, len(texts))


def matched_terms(texts: pa.Array, terms: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in slices: the first one's place, all their lengths in terms, and rows, columns and counts of ``terms``."""
    hasher = WordHasher(SEPARATORS)
    edges = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    begin = 0
    while begin < len(texts):
        stop = max(begin + 1, int(np.searchsorted(edges, edges[begin] + SLICE_BYTES, side="right")) - 1)
        words, bounds = hasher(texts[begin:stop])
        at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
        hits = np.flatnonzero(terms[at] == words)
        rows = np.searchsorted(bounds, hits, side="right") - 1
        cells, counts = np.unique(rows * len(terms) + at[hits], return_counts=True)
        yield begin, np.diff(bounds), cells // len(terms), cells % len(terms), counts
        begin = stop


@dataclass
class Corpus:
    """Documents with at least one term, all their terms, and how many documents hold each query term."""

    documents: int
    length: int
    holding: np.ndarray

    @classmethod
    def measure(cls, docs: DataFrame, terms: np.ndarray) -> Corpus:
        shared = docs.sparkSession.sparkContext.broadcast(terms)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = shared.value
            totals = np.zeros(len(known) + 2, dtype=np.int64)
            for batch in batches:
                for _, lengths, _, columns, _ in matched_terms(whole_texts(batch["text"]), known):
                    totals[:-2] += np.bincount(columns, minlength=len(known))
                    totals[-2:] += (np.count_nonzero(lengths), lengths.sum())
            places = np.flatnonzero(totals)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(totals[places])], ["place", "total"])

        totals = np.zeros(len(terms) + 2, dtype=np.int64)
        for row in docs.select("text").mapInArrow(count, "place bigint, total bigint").groupBy("place").agg(
                F.sum("total").alias("total")).toLocalIterator():
            totals[row["place"]] = row["total"]
        return cls(int(totals[-2]), int(totals[-1]), totals[:-2])

    def weights(self) -> np.ndarray:
        """The weight of each query term: the rarer, the higher."""
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * n + 1)))
                         for n in self.holding.tolist()], dtype=np.int64)

    def values(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """A term's value in a document, by its occurrences and the document's length in terms."""
        damping = 75 + 25 * lengths * self.documents // self.length
        return 1_000_000_000 * counts // (1000 * counts + 12 * damping)


def similar_order(vectors: np.ndarray, batch: int) -> np.ndarray:
    """An order of the rows in which batches hold similar vectors, by halving along their widest direction."""
    order = np.arange(len(vectors))
    parts = [(0, len(vectors))]
    while parts:
        first, last = parts.pop()
        if last - first <= batch:
            continue
        held = vectors[order[first:last]]
        norms = np.maximum(np.sqrt(np.einsum("ij,ij->i", held, held)), 1e-9)
        one = held[(held @ held[0] / norms).argmin()]
        other = held[(held @ one / norms).argmin()]
        along = held @ (one / max(np.sqrt(one @ one), 1e-9) - other / max(np.sqrt(other @ other), 1e-9)) / norms
        middle = -(-(last - first) // (2 * batch)) * batch
        order[first:last] = order[first:last][np.argpartition(along, min(middle, last - first - 1))]
        parts += [(first, first + middle), (first + middle, last)]
    return order


class Tree:
    """Vectors in batches of ``FAN_OUT``, and above them nodes with the greatest value of every coordinate."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.order = similar_order(vectors, FAN_OUT)
        self.levels = [vectors[self.order]]
        while len(self.levels) < 3 or len(self.levels[-1]) > FAN_OUT:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), FAN_OUT), axis=0))

    def children(self, level: int, node: int) -> slice:
        """The places one level below of a node's children; above the top, all top nodes."""
        if level == len(self.levels):
            return slice(0, len(self.levels[-1]))
        return slice(node * FAN_OUT, min((node + 1) * FAN_OUT, len(self.levels[level - 1])))


class Search:
    """The best documents so far of the queries of one tree."""

    def __init__(self, queries: Queries, chosen: tuple[int, int], weights: np.ndarray, k: int) -> None:
        held = (queries.rows >= chosen[0]) & (queries.rows < chosen[1])
        self.columns, columns = np.unique(queries.columns[held], return_inverse=True)
        vectors = np.zeros((chosen[1] - chosen[0], len(self.columns)))
        vectors[queries.rows[held] - chosen[0], columns] = (weights[queries.columns] * queries.repeats)[held]
        self.tree = Tree(vectors)
        self.names = chosen[0] + self.tree.order
        self.local = np.full(len(queries.terms), -1)
        self.local[self.columns] = np.arange(len(self.columns))
        self.scores = np.zeros((len(vectors), k), dtype=np.int64)
        self.ids = np.full((len(vectors), k), NO_ID)

    def add(self, ids: np.ndarray, rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> None:
        """Search a block of documents, given as the values of their terms."""
        columns = self.local[columns]
        rows, columns, values = rows[columns >= 0], columns[columns >= 0], values[columns >= 0]
        places, rows = np.unique(rows, return_inverse=True)
        if len(places) and len(self.names):
            vectors = np.zeros((len(places), len(self.columns)))
            vectors[rows, columns] = values
            docs = Tree(vectors)
            self.visit(docs, ids[places][docs.order], len(self.tree.levels), 0, len(docs.levels), 0)

    def visit(self, docs: Tree, ids: np.ndarray, level: int, node: int, doc_level: int, doc_node: int) -> None:
        """Compare the children of a pair of nodes, the most promising first; single vectors are scored."""
        mine = self.tree.children(level, node) if level else slice(node, node + 1)
        theirs = docs.children(doc_level, doc_node) if doc_level else slice(doc_node, doc_node + 1)
        level, doc_level = max(level - 1, 0), max(doc_level - 1, 0)
        bounds = self.tree.levels[level][mine] @ docs.levels[doc_level][theirs].T
        if level == doc_level == 0:
            self.keep(mine, ids[theirs], bounds.astype(np.int64))
            return
        for place in np.argsort(-bounds, axis=None).tolist():
            i, j = divmod(place, bounds.shape[1])
            below = (mine.start + i) * FAN_OUT**level
            weakest = self.scores[below:below + FAN_OUT**level, -1].min()
            if bounds[i, j] * ROUNDING >= max(weakest, 1):
                self.visit(docs, ids, level, mine.start + i, doc_level, theirs.start + j)

    def keep(self, queries: slice, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge new scores into the results; equal scores go by the smaller doc_id."""
        if not (scores >= np.maximum(self.scores[queries, -1:], 1)).any():
            return
        scores = np.concatenate([self.scores[queries], scores], axis=1)
        ids = np.concatenate([self.ids[queries], np.broadcast_to(ids, (len(scores), len(ids)))], axis=1)
        best = np.lexsort((ids, -scores), axis=1)[:, :self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, best, axis=1)
        self.ids[queries] = np.take_along_axis(ids, best, axis=1)

    def results(self) -> pa.RecordBatch:
        found = self.scores > 0
        ids = self.ids[found]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.names, found.sum(axis=1)).astype(np.int32)), pa.array(ids, mask=ids == NO_ID),
             pa.array(self.scores[found])], ["query", "doc_id", "score"])


def tree_ranges(queries: Queries) -> list[tuple[int, int]]:
    """First and last query of each tree, so that no tree has too many queries or terms."""
    sizes = np.bincount(queries.rows, minlength=queries.count).tolist()
    ranges, first, terms = [], 0, 0
    for place, size in enumerate(sizes):
        if place > first and (terms + size > TREE_TERMS or place - first == TREE_QUERIES):
            ranges.append((first, place))
            first, terms = place, 0
        terms += size
    return [*ranges, (first, queries.count)]


def search_block(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """query (its place in ``texts``), doc_id and score of the best documents of every task."""
    queries = Queries.build(texts)
    if not len(queries.terms):
        return docs.sparkSession.createDataFrame([], RESULT)
    corpus = Corpus.measure(docs, queries.terms)
    shared = docs.sparkSession.sparkContext.broadcast((queries, corpus, tree_ranges(queries)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, corpus, ranges = shared.value
        weights = corpus.weights()
        searches = [Search(queries, chosen, weights, k) for chosen in ranges]
        for batch in batches:
            ids = batch["doc_id"].fill_null(NO_ID).to_numpy()
            for begin, lengths, rows, columns, counts in matched_terms(whole_texts(batch["text"]), queries.terms):
                values = corpus.values(counts, lengths[rows])
                for first in range(0, len(lengths), BLOCK_DOCS):
                    a, b = np.searchsorted(rows, (first, first + BLOCK_DOCS))
                    for one in searches:
                        one.add(ids[begin:], rows[a:b], columns[a:b], values[a:b])
        for one in searches:
            yield one.results()

    return docs.mapInArrow(search, RESULT)


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest scores for each query text, of those that share a term with it.

    ``queries`` has item_id and text; equal rows are searched for once.  Returns item_id, rank (from 1),
    doc_id and score; equal scores go by the smaller doc_id, rows without a doc_id last.  Terms
    match in either case of A-Z.  NULL and empty texts have no terms, so they are neither found nor answered.
    The driver holds one pass of query texts at a time; the number of passes over the documents depends on
    the queries alone.
    """
    docs = docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
    spark = docs.sparkSession
    found = []
    ids, texts, held = [], [], 0

    def search() -> None:
        names = spark.createDataFrame(list(enumerate(ids)), "query int, item_id bigint")
        found.append(search_block(docs, texts, k).join(F.broadcast(names), "query")
                     .withColumn("block", F.lit(len(found))))

    for row in queries.selectExpr("cast(item_id as bigint) item_id", "text").distinct().toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        held += len(row["text"] or "") + 1
        if held >= PASS_CHARS:
            search()
            ids, texts, held = [], [], 0
    search()
    every = found[0]
    for part in found[1:]:
        every = every.unionAll(part)
    best = Window.partitionBy("block", "query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
