"""Whole texts in Arrow batches: byte-bounded slices, safe cuts and word hashes."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The characters with Unicode's White_Space property.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"
#: White space with the text that follows it.  Byte-level tokenizers never join a
#: character with white space after it, so such pieces can be encoded one by one.
FRAGMENT = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
CUT = re.compile(f"(?<=[^{WHITE_SPACE}])[{WHITE_SPACE}]")

#: Bytes of text that are hashed or cut into pieces at a time.
SLICE_BYTES = 2**20


def whole_texts(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A text column as one array, with NULL as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


def safe_pieces(text: str, most: int = SLICE_BYTES) -> Iterator[str]:
    """A long text in pieces of about ``most`` characters, cut only before white space."""
    start = 0
    while len(text) - start > most and (cut := CUT.search(text, start + most)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def piece_batches(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[list[int], list[str]]]:
    """All texts in batches of about equal size; long texts are cut, and each piece has its text's row."""
    rows: list[int] = []
    pieces: list[str] = []
    held = 0
    for row, text in enumerate(texts):
        for piece in safe_pieces(text.as_py(), most):
            rows.append(row)
            pieces.append(piece)
            held += len(piece)
            if held >= most:
                yield rows, pieces
                rows, pieces, held = [], [], 0
    yield rows, pieces


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class WordHasher:
    """Hashes of the words of a text column, A-Z in lower case.

    Words are runs of bytes that are not in ``separators``; bytes of characters
    beyond ASCII always belong to words.
    """

    def __init__(self, separators: bytes) -> None:
        fold = np.arange(256, dtype=np.uint64)
        fold[65:91] += np.uint64(32)
        self.codes = mix(fold + np.uint64(1))
        self.in_word = np.ones(256, dtype=bool)
        self.in_word[list(separators)] = False
        self.codes[~self.in_word] = 0
        self.powers = np.ones(1, dtype=np.uint64)

    def power(self, length: int) -> np.ndarray:
        if length > len(self.powers):
            factors = np.full(2 * length, 0x5851F42D4C957F2D, dtype=np.uint64)
            factors[0] = 1
            self.powers = np.cumprod(factors, dtype=np.uint64)
        return self.powers

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All word hashes in order, and bounds: text i has the words from bounds[i] to bounds[i + 1]."""
        _, offsets, data = texts.buffers()
        edges = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
        hashes, places, at, end = [], [], int(edges[0]), int(edges[-1])
        while at < end:
            stop = min(at + SLICE_BYTES, end)
            while stop < end and self.in_word[data[stop]]:
                rest = np.flatnonzero(~self.in_word[data[stop:stop + 4096]])
                stop = min(end, stop + (int(rest[0]) if len(rest) else 4096))
            inner = edges[np.searchsorted(edges, at):np.searchsorted(edges, stop)] - at
            found, starts = self.hash_slice(data[at:stop], inner)
            hashes.append(found)
            places.append(starts + at)
            at = stop
        if not hashes:
            return np.zeros(0, dtype=np.uint64), np.zeros(len(edges), dtype=np.int64)
        return np.concatenate(hashes), np.searchsorted(np.concatenate(places), edges)

    def hash_slice(self, data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inside = self.in_word[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[text_starts] = inside[text_starts]
        starts = np.flatnonzero(begins)
        if not len(starts):
            return np.zeros(0, dtype=np.uint64), starts
        lengths = np.diff(starts, append=len(data))
        first = starts[0]
        place = np.arange(first, len(data)) - np.repeat(starts, lengths)
        values = self.codes[data[first:]] * self.power(int(lengths.max()))[place]
        return mix(np.add.reduceat(values, starts - first)), starts


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every window of ``size`` words."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[i:i + count]
    return mix(total)
