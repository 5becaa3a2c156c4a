"""Benchmark passages in documents, found by greedy string tiling.

Seeds are windows of a few words that a document shares with a test item.  Only
around them does the tiling run: it looks for the longest common passage of
unmarked words by Karp-Rabin hashes, marks it in both texts and goes on with
shorter ones.  The marked share of the item is its coverage.  Passages may stand in
any order, so an item is also found when its sentences were shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from snapdeck.llm.words import SLICE_BYTES, WordHasher, whole_texts, window_hashes

#: Words are runs of letters and digits, so changed punctuation doesn't hide a passage.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
#: Words of the shortest passage that counts.
LEAST_TILE = 5
#: Share of an item's words that must be found in one document.
LEAST_COVERAGE = 0.6
#: Bytes of test items that are searched for in one pass over the documents.
BLOCK_BYTES = 8 * 2**20

BASE, PRIME = 1_000_003, 2**61 - 1


def folded(column: pa.Array) -> pa.Array:
    """Texts in lower case, accented letters included."""
    return pc.utf8_lower(whole_texts(column))


def tile(doc: list[int], item: list[int], least: int, longest: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two word lists: (place in doc, place in item, words) of each tile.

    No tile is longer than ``longest`` or shorter than ``least``; ties go to the
    leftmost passage of the item.
    """
    prefixes = []
    for words in (doc, item):
        total, prefix = 0, [0]
        for word in words:
            total = (total * BASE + word) % PRIME
            prefix.append(total)
        prefixes.append(prefix)
    free_doc, free_item = [True] * len(doc), [True] * len(item)

    def windows(prefix: list[int], free: list[bool], size: int) -> Iterator[tuple[int, int]]:
        """Start and rolling hash of each window of unmarked words."""
        lead, run = pow(BASE, size, PRIME), 0
        for end in range(1, len(prefix)):
            run = run + 1 if free[end - 1] else 0
            if run >= size:
                yield end - size, (prefix[end] - prefix[end - size] * lead) % PRIME

    tiles = []
    for size in range(min(longest, len(item), len(doc)), least - 1, -1):
        if sum(free_item) < least:
            break
        places = defaultdict(list)
        wanted = list(windows(prefixes[1], free_item, size))
        hashes = {value for _, value in wanted}
        for at, value in windows(prefixes[0], free_doc, size):
            if value in hashes:
                places[value].append(at)
        for start, value in wanted:
            if not all(free_item[start:start + size]):
                continue
            for at in places.get(value, ()):
                if all(free_doc[at:at + size]) and doc[at:at + size] == item[start:start + size]:
                    free_doc[at:at + size] = free_item[start:start + size] = [False] * size
                    tiles.append((at, start, size))
                    break
    return tiles


@dataclass
class ItemBlock:
    """Test items with their seeds sorted by hash."""

    ids: list[int | None]
    words: list[list[int]]
    seeds: np.ndarray
    owners: np.ndarray

    @classmethod
    def build(cls, ids: list[int | None], texts: list[str | None], least: int) -> ItemBlock:
        hashes, bounds = WordHasher(SEPARATORS)(folded(pa.array(texts, pa.string())))
        words = [hashes[a:b] for a, b in zip(bounds, bounds[1:])]
        seeds = [window_hashes(w, least) for w in words]
        owners = np.repeat(np.arange(len(ids)), [len(s) for s in seeds])
        joined = np.concatenate([*seeds, np.zeros(0, dtype=np.uint64)])
        order = np.argsort(joined, kind="stable")
        return cls(ids, [w.tolist() for w in words], joined[order], owners[order])

    def matches(self, texts: pa.Array, least: int) -> Iterator[tuple[int, int, list[tuple[int, int, int]]]]:
        """Row, item and tiles for every text that shares a seed with an item."""
        if not len(self.seeds) or not len(texts):
            return
        hasher = WordHasher(SEPARATORS)
        edges = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        begin = 0
        while begin < len(texts):
            stop = max(begin + 1, int(np.searchsorted(edges, edges[begin] + SLICE_BYTES, side="right")) - 1)
            words, bounds = hasher(texts[begin:stop])
            windows = window_hashes(words, least)
            at = np.minimum(np.searchsorted(self.seeds, windows), len(self.seeds) - 1)
            hits = np.flatnonzero(self.seeds[at] == windows)
            rows = np.searchsorted(bounds, hits, side="right") - 1
            inside = hits + least <= bounds[rows + 1]  # a window must not reach into the next text
            hits, rows = hits[inside], rows[inside]
            for row in np.unique(rows):
                yield from ((begin + int(row), item, tiles)
                            for item, tiles in self.tile_text(words, hits[rows == row], int(bounds[row]), windows, least))
            begin = stop

    def tile_text(self, words: np.ndarray, hits: np.ndarray, text_start: int, windows: np.ndarray,
                  least: int) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """The tiles of every item that the seeds at ``hits`` belong to."""
        low = np.searchsorted(self.seeds, windows[hits])
        high = np.searchsorted(self.seeds, windows[hits], side="right")
        places = defaultdict(list)
        for place, a, b in zip(hits.tolist(), low.tolist(), high.tolist()):
            for item in set(self.owners[a:b].tolist()):
                places[item].append(place)
        for item, starts in sorted(places.items()):
            # Only words within shared seeds can be part of a tile; 0 keeps separate stretches apart.
            near, origin, longest, begin = [], [], 0, starts[0]
            for this, after in zip(starts, [*starts[1:], None]):
                if after != this + 1:
                    near += [*words[begin:this + least].tolist(), 0]
                    origin += range(begin - text_start, this + least + 1 - text_start)
                    longest = max(longest, this + least - begin)
                    begin = after
            found = tile(near, self.words[item], least, longest)
            yield item, [(origin[at], start, size) for at, start, size in found]


def item_blocks(benchmark: DataFrame, least: int) -> Iterator[ItemBlock]:
    """The distinct test items in blocks of bounded size."""
    ids, texts, held = [], [], 0
    for row in benchmark.select("item_id", "text").distinct().toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        held += len(row["text"] or "")
        if held >= BLOCK_BYTES:
            yield ItemBlock.build(ids, texts, least)
            ids, texts, held = [], [], 0
    yield ItemBlock.build(ids, texts, least)


def covered(words: list[int], tiles: list[tuple[int, int, int]]) -> float:
    return sum(size for _, _, size in tiles) / len(words)


MATCH_SCHEMA = ("doc_id bigint, item_id bigint, coverage double, "
                "tiles array<struct<doc_word:int,item_word:int,words:int>>")


def find_passages(docs: DataFrame, benchmark: DataFrame, least: int = LEAST_TILE,
                  coverage: float = LEAST_COVERAGE) -> DataFrame:
    """Documents that hold at least the share ``coverage`` of a test item, with the passages.

    Returns one row per document row and item: doc_id, item_id, coverage and the
    tiles, whose places count words from 0.  Letters match in either case.
    NULL and empty texts match nothing, nor do items of fewer than ``least`` words.
    Every block of items is searched for in all documents; the number of blocks
    depends on the benchmark alone.
    """
    def search(block: ItemBlock) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                ids = batch["doc_id"]
                found = [{"doc_id": ids[row].as_py(), "item_id": items.ids[item], "coverage": share,
                          "tiles": [dict(zip(("doc_word", "item_word", "words"), t)) for t in tiles]}
                         for row, item, tiles in items.matches(folded(batch["text"]), least)
                         if (share := covered(items.words[item], tiles)) >= coverage]
                yield pa.RecordBatch.from_pylist(found, schema)
        return run

    schema = pa.schema([
        ("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()),
        ("tiles", pa.list_(pa.struct([("doc_word", pa.int32()), ("item_word", pa.int32()), ("words", pa.int32())])))])
    columns = docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
    found = None
    for block in item_blocks(benchmark, least):
        part = columns.mapInArrow(search(block), MATCH_SCHEMA)
        found = part if found is None else found.unionAll(part)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least: int = LEAST_TILE,
               coverage: float = LEAST_COVERAGE) -> DataFrame:
    """The documents, with all their columns, that hold no test item; rows never leave their task."""
    for block in item_blocks(benchmark, least):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                for row, item, tiles in items.matches(folded(batch["text"]), least):
                    clean[row] &= covered(items.words[item], tiles) < coverage
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
