"""Spelling variants: words that differ in one letter, found in tries of letter counts.

The letters are dealt over a few groups, and a word is described by how many letters of each group it
has.  The words hang in a trie with one level per group, by these counts.  One inserted
letter adds one to a single count, one deleted letter takes one away, and a replaced letter does both
at most.  So a depth-first search follows every branch that a word can reach with a
surplus of one and a deficit of one, and compares the word with the leaves.

The first levels cut the trie into branches that Spark spreads over tasks; a word is sent to
the few branches that it can reach.  A pair of words is found once, from the word whose
counts come first, and counts for both.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdeck.llm.words import SLICE_BYTES, whole_texts

#: Runs of letters; A-Z are lowered before.
RUN = re.compile("[a-zÀ-ÿ]+")
OTHER = re.compile("[^a-zÀ-ÿ]")
#: Groups of letters, one for each level of the trie; letters that aren't listed form the last one.
LETTER_GROUPS = ("eu", "tc", "am", "og", "id", "nb", "sp", "rv", "hy", "lw", "fk", "jqxz")
#: Levels whose counts name the branch that is searched in one group.
BRANCH_LEVELS = 4
#: Words from which on a node is searched level by level.
LEAF_WORDS = 24
#: Different words that a task holds before it sends their counts on.
HELD_WORDS = 200_000
#: Pairs of words that are compared at a time.
COMPARED = 2**17

#: The level that counts a letter, by its code point.
LEVELS = {ord(letter): level for level, letters in enumerate(LETTER_GROUPS) for letter in letters}
LEVEL_OF = np.array([LEVELS.get(code, len(LETTER_GROUPS)) for code in range(256)], dtype=np.uint8)


def text_pieces(text: str) -> Iterator[str]:
    """A text in pieces that end between two runs."""
    start = 0
    while start < len(text):
        cut = OTHER.search(text, start + SLICE_BYTES)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def misprinted(run: str, code: int, every: int) -> str:
    """The run without one of its letters if ``every`` divides its code, else the run itself."""
    if code % every:
        return run
    place = code % len(run)
    return run[:place] + run[place + 1:]


def word_counts(docs: DataFrame, least_letters: int, least_count: int, every: int | None) -> DataFrame:
    """word and n for the words of all texts, without those that are too short or too rare."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def packed() -> pa.RecordBatch:
            kept = {word: n for word, n in held.items() if len(word) >= least_letters}
            return pa.RecordBatch.from_arrays(
                [pa.array(list(kept), pa.string()), pa.array(list(kept.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), whole_texts(batch["text"])):
                prefix = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for piece in text_pieces(text.as_py().encode().lower().decode()):
                    found = Counter(RUN.findall(piece))
                    if every:
                        for run in [r for r in found if zlib.crc32(r.encode(), prefix) % every == 0]:
                            held[misprinted(run, zlib.crc32(run.encode(), prefix), every)] += found.pop(run)
                    held.update(found)
                    if len(held) > HELD_WORDS:
                        yield packed()
                        held.clear()
        yield packed()

    return (docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def branches(word: Column) -> Column:
    """The branches that a word's search can reach, its own one first, each as one number.

    Words whose counts come later in the trie have one letter more in the first group that differs.
    """
    counts = [F.length(word) - F.length(F.translate(word, letters, "")) for letters in LETTER_GROUPS[:BRANCH_LEVELS]]
    scales = [4096**level for level in range(BRANCH_LEVELS)]
    own = sum((F.least(count, F.lit(4094)).cast("long") * scale for count, scale in zip(counts, scales)), F.lit(0))
    replaced = [F.when(counts[j] > 0, own + scales[i] - scales[j])
                for i in range(BRANCH_LEVELS) for j in range(i + 1, BRANCH_LEVELS)]
    return F.array_compact(F.array(own, *[own + scale for scale in scales], *replaced))


class Branch:
    """The words of one branch, in the order of their letter counts, and the words that search it."""

    def __init__(self, words: list[bytes], own: np.ndarray) -> None:
        lengths = np.array([len(word) for word in words], dtype=np.int64)
        letters = np.frombuffer(b"".join(words), dtype=np.uint8)
        levels = len(LETTER_GROUPS) + 1
        cells = np.repeat(np.arange(len(words)) * levels, lengths) + LEVEL_OF[letters]
        counts = np.bincount(cells, minlength=len(words) * levels).reshape(-1, levels).astype(np.int32)
        self.order = np.lexsort((*counts.T[::-1], ~own))
        self.counts, self.lengths = counts[self.order], lengths[self.order]
        self.letters, self.starts = letters, (np.cumsum(lengths) - lengths)[self.order]
        self.own = int(own.sum())
        self.found: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.waits = 0

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The places of all pairs that differ in one letter, in the order of the words given."""
        everyone = np.arange(len(self.counts))
        self.descend(0, self.own, 0, everyone, np.zeros(len(everyone), np.int8), np.zeros(len(everyone), np.int8))
        self.compare()
        a, b = (np.concatenate([np.zeros(0, np.int64), *[pair[side] for pair in self.found]]) for side in (0, 1))
        return self.order[a], self.order[b]

    def descend(self, first: int, last: int, level: int, seekers: np.ndarray, surplus: np.ndarray,
                deficit: np.ndarray) -> None:
        """Search the words from ``first`` to ``last``, alike above ``level``, for those near a seeker."""
        if not len(seekers) or first == last:
            return
        if last - first <= LEAF_WORDS or level == self.counts.shape[1]:
            for start in range(0, len(seekers), max(1, COMPARED // (last - first))):
                part = seekers[start:start + max(1, COMPARED // (last - first))]
                self.waiting.append((np.repeat(part, last - first), np.tile(np.arange(first, last), len(part))))
                self.waits += len(part) * (last - first)
                if self.waits >= COMPARED:
                    self.compare()
            return
        column = self.counts[first:last, level]
        cuts = [0, *(np.flatnonzero(np.diff(column)) + 1).tolist(), last - first]
        wanted = self.counts[seekers, level]
        for begin, end in zip(cuts, cuts[1:]):
            more = column[begin] - wanted
            # A later word has its additional letter in a group before the one that it lacks.
            alive = np.flatnonzero((more == 0) | ((more == 1) & (surplus == 0)) | ((more == -1) & (surplus > deficit)))
            step = more[alive]
            self.descend(first + begin, first + end, level + 1, seekers[alive],
                         surplus[alive] + (step > 0), deficit[alive] + (step < 0))

    def compare(self) -> None:
        """Keep those of the waiting pairs that differ in exactly one letter."""
        if not self.waiting:
            return
        a, b = (np.concatenate(side) for side in zip(*self.waiting))
        self.waiting, self.waits = [], 0
        grown = self.lengths[b] - self.lengths[a]
        # Seekers from other branches come before all words here; those of this one are in order.
        keep = (grown == 1) | ((grown == 0) & ((a >= self.own) | (a < b)))
        a, b, grown = a[keep], b[keep], grown[keep]
        for length in np.unique(self.lengths[a]).tolist():
            chosen = self.lengths[a] == length
            for i in range(0, int(chosen.sum()), max(1, 2**22 // length)):
                part = np.flatnonzero(chosen)[i:i + max(1, 2**22 // length)]
                x, y, longer = a[part], b[part], grown[part]
                places = np.arange(length)
                left = self.letters[self.starts[x][:, None] + places]
                plain = left == self.letters[self.starts[y][:, None] + places]
                shifted = left == self.letters[self.starts[y][:, None] + places + longer[:, None]]
                head = np.where(plain.all(axis=1), length, plain.argmin(axis=1))
                tail = np.where(shifted.all(axis=1), length, shifted[:, ::-1].argmin(axis=1))
                near = np.where(longer == 1, head + tail >= length, head + tail == length - 1)
                self.found.append((x[near], y[near]))


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near and best for every word with near words, in one row or several that add up.

    ``best`` is a struct of the negative count and the word of the most frequent near word.
    """
    def search(table: pa.Table) -> pa.Table:
        texts = table["word"].to_pylist()
        counts = table["n"].to_numpy()
        a, b = Branch([text.encode("latin-1") for text in texts], table["own"].to_numpy()).pairs()
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        top = counts[b]
        order = np.lexsort((-top, a))
        a, b, top = a[order], b[order], top[order]
        firsts = np.flatnonzero(np.diff(a, prepend=-1))
        sizes = np.diff(firsts, append=len(a))
        ties = np.flatnonzero(top == np.repeat(top[firsts], sizes))
        best: dict[int, str] = {}
        for word, other in zip(a[ties].tolist(), b[ties].tolist()):
            if word not in best or texts[other] < best[word]:
                best[word] = texts[other]
        return pa.table({"word": pa.array([texts[i] for i in a[firsts].tolist()], pa.string()),
                         "n_near": pa.array(sizes, pa.int64()), "rank": pa.array(-top[firsts], pa.int64()),
                         "form": pa.array([best[i] for i in a[firsts].tolist()], pa.string())})

    sent = words.select("word", "n", F.posexplode(branches(F.col("word"))).alias("step", "branch"))
    found = (sent.select("word", "n", (F.col("step") == 0).alias("own"), "branch")
             .groupBy("branch").applyInArrow(search, "word string, n_near bigint, rank bigint, form string"))
    return found.select("word", "n_near", F.struct("rank", "form").alias("best"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """word and root for a table of word and form, whose chains end: each round doubles the steps taken."""
    steps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        after = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = steps.join(after, "root", "left")
        steps = joined.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        steps = steps.checkpoint()
        if not steps.where("moved").head(1):
            return steps.select("word", "root")
        steps = steps.drop("moved")


def group_spellings(docs: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2,
                    every: int | None = None) -> DataFrame:
    """Words and the more frequent spellings that they are variants of.

    Words are runs of the letters a to z and U+00C0 to U+00FF, A-Z in lower case, of at least
    ``least_letters`` letters and with at least ``least_count`` occurrences in all texts.  Near words differ
    in exactly one inserted, deleted or replaced letter.  A word's form is its most frequent near
    word (of equal ones the first in code-point order), if that is at least ``ratio`` times
    as frequent as the word.

    With ``every``, misprints are made first, to measure how many are found: a run loses one letter in a
    document where ``every`` divides the CRC-32 of ``<doc_id>:<run>``.

    Returns word, form (NULL if none), root (the last form that forms lead to, or the word itself),
    n, n_near and form_n.  NULL and empty texts have no words; a missing doc_id counts as empty.
    """
    words = word_counts(docs, least_letters, least_count, every).checkpoint()
    nothing = F.lit(None).cast("struct<rank: bigint, form: string>")
    found = (words.select("word", "n", F.lit(0).cast("long").alias("n_near"), nothing.alias("best"))
             .unionByName(near_words(words).withColumn("n", F.lit(None).cast("long")))
             .groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best")))
    frequent = -F.col("best.rank") >= ratio * F.col("n")
    named = found.select("word", "n", "n_near", F.when(frequent, F.col("best.form")).alias("form"),
                         F.when(frequent, -F.col("best.rank")).alias("form_n")).checkpoint()
    roots = follow_forms(named.where("form is not null"))
    return named.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
