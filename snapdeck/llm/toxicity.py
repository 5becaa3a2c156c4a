"""Toxic texts, scored by a support vector machine over a subsequence string kernel.

The kernel compares words by the three-letter subsequences they share within a
short window, wide gaps counting less, so an insult with inserted or missing
letters stays close to the plain one.  A sentence is the sum of its words.  The
kernel is reduced to a few landmark words (Nyström), on which a linear machine is
trained with sentences of labelled documents.  Its decision is again a sum over
subsequences: one weight each, in a small table that scores any text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdeck.llm.words import SLICE_BYTES, whole_texts

#: Places of the second and third letter after the first.
GAPS = [(i, j) for j in range(2, 6) for i in range(1, j)]
#: Factor for each letter that a subsequence skips.
DECAY = 0.7
LETTERS = 64
#: Labelled documents of each class that are learned from, and the bytes read of each at most.
MOST_LEARNED = 600
MOST_LEARNED_BYTES = 8_000
LANDMARKS = 160
TRAINING_ROUNDS = 4

#: Bytes as letters: 0 is no letter, digits are one, and bytes of other alphabets share the rest.
LETTER = np.zeros(256, dtype=np.int32)
LETTER[97:123] = np.arange(1, 27)
LETTER[48:58] = 27
LETTER[128:] = 28 + np.arange(128) % 35
MARK = 63
SPACE = np.zeros(256, dtype=bool)
SPACE[list(b" \t\n\r\x0b\x0c")] = True
SENTENCE_END = np.zeros(256, dtype=bool)
SENTENCE_END[list(b".!?")] = True


@dataclass
class Words:
    """The words of some texts as letters, with the sentence of each word and the text of each sentence."""

    letters: np.ndarray
    word: np.ndarray
    sentence: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        _, offsets, data = texts.buffers()
        edges = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, dtype=np.uint8)[edges[0]:edges[-1]] if data else np.zeros(0, dtype=np.uint8)
        starts = edges[:-1] - edges[0]
        starts = starts[starts < len(data)]
        after = np.zeros(len(data), dtype=bool)  # places right after white space, or where a text starts
        after[1:] = SPACE[data[:-1]]
        after[starts] = True
        ends = np.zeros(len(data), dtype=bool)
        ends[1:] = data[:-1] == 10
        ends[2:] |= SENTENCE_END[data[:-2]] & SPACE[data[1:-1]]
        ends[starts] = True
        letters = LETTER[data]
        held = np.flatnonzero(letters)
        _, word = np.unique(np.cumsum(after)[held], return_inverse=True)
        first = held[np.flatnonzero(np.diff(word, prepend=-1))]
        _, place, sentence = np.unique(np.cumsum(ends)[first], return_index=True, return_inverse=True)
        text = np.searchsorted(edges - edges[0], first[place], side="right") - 1
        # A mark before and after each word sets beginnings and ends apart from what is inside.
        heads = np.flatnonzero(np.diff(word, prepend=-1))
        lengths = np.diff(heads, append=len(word)) + 2
        framed = np.full(int(lengths.sum()), MARK, dtype=np.int32)
        framed[np.arange(len(word)) + 2 * word + 1] = letters[held]
        return cls(framed, np.repeat(np.arange(len(heads)), lengths), sentence, text)

    def only(self, chosen: np.ndarray) -> Words:
        """Some of the words, given in order."""
        kept = np.isin(self.word, chosen)
        return Words(self.letters[kept], np.searchsorted(chosen, self.word[kept]), self.sentence[chosen], self.text)

    def subsequences(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Word, subsequence and weight, for one pair of gaps at a time."""
        for i, j in GAPS:
            at = np.flatnonzero(self.word[j:] == self.word[:-j])
            yield self.word[at], ((self.letters[at] * LETTERS + self.letters[at + i]) * LETTERS
                                  + self.letters[at + j]), DECAY ** (j - 2)

    def scales(self) -> np.ndarray:
        """What brings the vector of each word to length 1."""
        total = np.zeros(len(self.sentence))
        for word, _, weight in self.subsequences():
            total += weight**2 * np.bincount(word, minlength=len(total))
        return 1 / np.sqrt(np.maximum(total, 1))


@dataclass
class ToxicityModel:
    """A weight for every subsequence, and a curve from the greatest sentence margin to a score."""

    weights: np.ndarray
    base: float
    slope: float
    middle: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        """The margin of the most toxic sentence of each text; 0 when it has no insult."""
        words = Words.of(texts)
        total = np.zeros(len(words.sentence))
        for word, found, weight in words.subsequences():
            total += weight * np.bincount(word, self.weights[found], minlength=len(total))
        insults = np.maximum(total * words.scales() + self.base, 0)
        sentences = np.bincount(words.sentence, insults, minlength=len(words.text))
        most = np.zeros(len(texts))
        np.maximum.at(most, words.text, sentences)
        return most

    def scores(self, texts: pa.Array) -> np.ndarray:
        """0 to 1 for every text, in slices of bounded size."""
        edges = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        found, begin = [np.zeros(0)], 0
        while begin < len(texts):
            stop = max(begin + 1, int(np.searchsorted(edges, edges[begin] + SLICE_BYTES, side="right")) - 1)
            found.append(self.margins(texts[begin:stop]))
            begin = stop
        return 1 / (1 + np.exp(np.clip(-self.slope * (np.concatenate(found) - self.middle), -50, 50)))


def lower_texts(column: pa.Array) -> pa.Array:
    return pc.utf8_lower(whole_texts(column))


def fit_machine(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A linear machine with squared hinge loss, solved by Newton steps; the last weight is the bias."""
    rows = np.column_stack([rows, np.ones(len(rows), dtype=rows.dtype)])
    beta = np.zeros(rows.shape[1])
    for _ in range(20):
        active = labels * (rows @ beta) < 1
        part = rows[active] * weights[active, None].astype(rows.dtype)
        step = np.linalg.solve(part.T @ rows[active] + 1e-2 * np.eye(len(beta)), part.T @ labels[active])
        if np.allclose(step, beta, atol=1e-6):
            break
        beta = step
    return beta


def nystrom_features(words: Words, scales: np.ndarray, landmarks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words in the space that the landmarks span; the part of each of the landmarks' subsequences, and which those are."""
    column = np.full(len(words.sentence), -1)
    column[landmarks] = np.arange(len(landmarks))
    used = np.unique(np.concatenate([found[column[word] >= 0] for word, found, _ in words.subsequences()]))
    row = np.full(LETTERS**3, -1)
    row[used] = np.arange(len(used))
    table = np.zeros((len(used), len(landmarks)))
    for word, found, weight in words.subsequences():
        mine = column[word] >= 0
        np.add.at(table, (row[found[mine]], column[word[mine]]), weight * scales[word[mine]])
    values, vectors = np.linalg.eigh(table.T @ table)
    good = values > 1e-5 * values[-1]
    table = (table @ (vectors[:, good] / np.sqrt(values[good]))).astype(np.float32)
    features = np.zeros((len(words.sentence), table.shape[1]), dtype=np.float32)
    for word, found, weight in words.subsequences():
        for part in np.array_split(np.flatnonzero(row[found] >= 0), 1 + len(found) // 2**16):
            if len(part):
                heads = np.flatnonzero(np.diff(word[part], prepend=-1))
                features[word[part[heads]]] += np.add.reduceat(
                    table[row[found[part]]] * (weight * scales[word[part]])[:, None].astype(np.float32), heads)
    return features, table, used


def train(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Learn from whole labelled documents, given in lower case.

    All words of clean documents are clean.  Of a toxic document the words that look
    like insults so far count as such, at least one, and the others as unknown.
    """
    words = Words.of(texts)
    # A spelling is named by the sum of its letters' codes by place.
    place = np.arange(len(words.word)) - np.searchsorted(words.word, words.word)
    codes = np.random.default_rng(7).random((LETTERS, 64))
    names = np.bincount(words.word, codes[words.letters, place % 64], minlength=len(words.sentence)).round(9)
    _, example, name = np.unique(names, return_index=True, return_inverse=True)
    spellings = words.only(np.sort(example))
    name = np.argsort(np.argsort(example))[name]
    scales = spellings.scales()

    pairs = np.unique(np.stack([name, words.text[words.sentence]], axis=1), axis=0)
    pair_toxic = toxic[pairs[:, 1]] == 1
    clean = np.bincount(pairs[~pair_toxic, 0], minlength=len(example)) / (toxic == 0).sum()
    bad = np.bincount(pairs[pair_toxic, 0], minlength=len(example)) / (toxic == 1).sum()
    # How much more often toxic documents have a spelling, in standard errors.
    contrast = (bad - clean) / np.sqrt(bad / (toxic == 1).sum() + clean / (toxic == 0).sum())
    landmarks = np.argsort(-np.abs(contrast), kind="stable")[:LANDMARKS]
    features, table, used = nystrom_features(spellings, scales, landmarks)

    margin, limit = contrast, 5.0
    for _ in range(TRAINING_ROUNDS):
        best = np.full(len(texts), -np.inf)
        np.maximum.at(best, pairs[:, 1], margin[pairs[:, 0]])
        seen = margin[pairs[:, 0]]
        insults = np.bincount(pairs[pair_toxic & ((seen >= best[pairs[:, 1]]) | (seen > limit)), 0],
                              minlength=len(example)) / (toxic == 1).sum()
        rows = np.concatenate([np.flatnonzero(insults), np.flatnonzero(clean)])
        labels = np.where(np.arange(len(rows)) < (insults > 0).sum(), 1.0, -1.0)
        share = np.concatenate([insults[insults > 0], clean[clean > 0]])
        beta = fit_machine(features[rows], labels, share * 1e3)
        margin, limit = features @ beta[:-1] + beta[-1], 0.0
    weights = np.zeros(LETTERS**3, dtype=np.float32)
    weights[used] = table @ beta[:-1]
    model = ToxicityModel(weights, float(beta[-1]), 4.0, 0.0)
    # The score is a half where the fewest labelled documents are on the wrong side.
    reached = np.concatenate([model.margins(texts[i:i + 200]) for i in range(0, len(texts), 200)])
    order = np.argsort(reached)
    wrong = np.cumsum(toxic[order] == 1) + (toxic == 0).sum() - np.cumsum(toxic[order] == 0)
    lowest = np.flatnonzero(wrong == wrong.min())
    at = int(lowest[len(lowest) // 2])
    model.middle = float(reached[order[at:at + 2]].mean())
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by the checksum of their id, that nothing is learned from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from a sample of at most MOST_LEARNED labelled documents of each class.

    Longer documents than MOST_LEARNED_BYTES are left out of the sample.  Labels other
    than 0 and 1 are ignored; without labels of both classes there is nothing to learn,
    and every text scores (nearly) 0.
    """
    usable = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    short = docs.where(F.octet_length("text") <= MOST_LEARNED_BYTES).select("doc_id")
    usable = usable.join(short, "doc_id", "left_semi")
    chosen = None
    for side in (0, 1):
        part = usable.where(F.col("toxic") == side).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LEARNED)
        chosen = part if chosen is None else chosen.unionAll(part)
    sample = (docs.select("doc_id", "text").where(F.octet_length("text") <= MOST_LEARNED_BYTES)
              .join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").limit(2 * MOST_LEARNED).toArrow())
    toxic = sample["toxic"].to_numpy().astype(int)
    if not len(toxic) or toxic.min() == toxic.max():
        return ToxicityModel(np.zeros(LETTERS**3, dtype=np.float32), 0.0, 4.0, 12.5)
    return train(lower_texts(sample["text"]), toxic)


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``docs``; NULL counts as the empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.scores(lower_texts(batch["text"]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(found), pa.array((found >= 0.5).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])

    return (docs.select(F.col("doc_id").cast("bigint"), held_out().alias("held_out"), "text")
            .mapInArrow(score, "doc_id bigint, held_out boolean, score double, predicted int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents, with all their columns, that score below a half; rows never leave their task."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.scores(lower_texts(batch["text"])) < 0.5))

    return docs.mapInArrow(keep, docs.schema)
