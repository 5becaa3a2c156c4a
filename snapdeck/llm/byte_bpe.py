"""Byte-level BPE with a table of last tokens.

For every prefix of a byte string exactly one token can end its encoding.  The
table of these last tokens is filled from left to right: a token fits at the end
of a prefix when it may follow the last token of what is before it.  Reading the
table from the end gives the encoding.  Appending bytes only adds entries, and after
an edit only the entries behind it are filled again.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from snapdeck.llm.words import FRAGMENT, WHITE_SPACE, piece_batches, whole_texts

#: How texts are split before encoding: contractions, letters, digits, other signs, white space.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^WS\p{L}\p{N}]+|[WS]+(?![^WS])|[WS]+".replace("WS", WHITE_SPACE))

#: Encoded pieces, and pairs of neighbouring tokens, that an encoder remembers.
MOST_REMEMBERED = 250_000


class Vocabulary:
    """Tokens by rank, and which tokens may stand side by side."""

    def __init__(self, rank_file: bytes) -> None:
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.rank = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.token = {rank: token for token, rank in self.rank.items()}
        self.longest = max(map(len, self.rank))
        self.halves: dict[int, tuple[int, int]] = {}
        self.joined: dict[tuple[int, int], int] = {}
        self.side_by_side: dict[tuple[int, int], bool] = {}
        for token, rank in sorted(self.rank.items(), key=lambda item: item[1]):
            for cut in range(1, len(token)):
                left, right = self.rank.get(token[:cut]), self.rank.get(token[cut:])
                if left is not None and right is not None and max(left, right) < rank and self.stays_cut(left, right):
                    self.halves[rank] = left, right
                    self.joined[left, right] = rank
                    break

    def stays_cut(self, left: int, right: int) -> bool:
        """Whether BPE, merging the bytes of both tokens together, ends with these two tokens.

        The merges that built the tokens are undone, latest first.  If the pieces that
        then touch would have merged before the merge just undone, the cut would not
        have survived.  Among merges of one rank the leftmost comes first.
        """
        before = len(self.rank) + 1
        while True:
            if self.joined.get((left, right), before) < before:
                return False
            undo_left, undo_right = left in self.halves, right in self.halves
            if undo_left and (left > right or not undo_right):
                before, left = left, self.halves[left][1]
            elif undo_right:
                before, right = right + 1, self.halves[right][0]
            else:
                return True

    def may_follow(self, left: int, right: int) -> bool:
        known = self.side_by_side.get((left, right))
        if known is None:
            if len(self.side_by_side) > MOST_REMEMBERED:
                self.side_by_side.clear()
            known = self.side_by_side[left, right] = self.stays_cut(left, right)
        return known


class PrefixTable:
    """The encoding of one byte string, open to appends and edits."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"") -> None:
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        start = len(self.data)
        self.data += more
        self.fill(start)

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in the place of the bytes from ``start`` to ``end``; entries before ``start`` stay."""
        self.data = self.data[:start] + new + self.data[end:]
        del self.last[start + 1:]
        self.fill(start)

    def fill(self, start: int) -> None:
        last, data, longest = self.last, self.data, self.vocabulary.longest
        rank, known, may_follow = self.vocabulary.rank, self.vocabulary.side_by_side, self.vocabulary.may_follow
        for end in range(start + 1, len(data) + 1):
            # Only one token fits, and most tokens are short.
            for begin in range(end - 1, end - 1 - longest if end > longest else -1, -1):
                token = rank.get(data[begin:end])
                if token is None:
                    continue
                if begin:
                    fits = known.get((last[begin], token))
                    if not (may_follow(last[begin], token) if fits is None else fits):
                        continue
                last.append(token)
                break
            else:
                raise ValueError(f"the vocabulary lacks the byte {data[end - 1]}")

    def ids(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.token[self.last[end]])
        return found[::-1]


class TextEncoder:
    """Encodes whole texts and decodes ids."""

    def __init__(self, rank_file: bytes) -> None:
        self.vocabulary = Vocabulary(rank_file)
        self.known: dict[str, bytes] = {}
        self.parts: dict[bytes, bytes] = {}

    def learn(self, pieces: set[str]) -> None:
        """Encode new pieces.

        Their parts are taken in sorted order, so the table keeps the entries of the
        beginning that a part shares with the one before it.
        """
        split = {piece: [part.encode() for part in SPLIT.findall(piece)] for piece in pieces}
        table = PrefixTable(self.vocabulary)
        for part in sorted(set(chain.from_iterable(split.values())).difference(self.parts)):
            shared = len(os.path.commonprefix((table.data, part)))
            table.replace(shared, len(table.data), part[shared:])
            ids = table.ids()
            self.parts[part] = struct.pack(f"<{len(ids)}I", *ids)
        for piece, parts in split.items():
            self.known[piece] = b"".join(map(self.parts.__getitem__, parts))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        found: list[list[bytes]] = [[] for _ in range(len(texts))]
        for rows, pieces in piece_batches(texts):
            for remembered in (self.known, self.parts):
                if len(remembered) > MOST_REMEMBERED:
                    remembered.clear()
            fragments = [FRAGMENT.findall(piece) for piece in pieces]
            self.learn(set(chain.from_iterable(fragments)).difference(self.known))
            for row, ids in zip(rows, fragments):
                found[row].append(b"".join(map(self.known.__getitem__, ids)))
        return [b"".join(ids) for ids in found]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.vocabulary.token.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """Every text as token ids, and the bytes that the ids decode to.

    ``rank_file`` has a token in base64 and its rank on each line; it is read once by
    the caller's process.  Special tokens are ordinary text.  NULL counts as the
    empty text, which has no ids.  Returns doc_id, ``ids`` (little-endian unsigned
    32-bit integers) and ``decoded`` for every row; other columns are not read.
    """
    with open(rank_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers live on after a task; its tables of some hundred MB don't.
        encoder = TextEncoder(shared.value)
        for batch in batches:
            texts = whole_texts(batch["text"])
            # Ids take up more room than the text, so results leave in small batches.
            for start in range(0, len(texts), 256):
                ids = encoder.encode(texts[start:start + 256])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][start:start + 256], pa.array(ids, pa.binary()),
                     pa.array(map(encoder.decode, ids), pa.binary())], ["doc_id", "ids", "decoded"])

    columns = docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
    return columns.mapInArrow(encode, "doc_id bigint, ids binary, decoded binary")
