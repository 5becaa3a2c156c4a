"""Token counts of whole texts, encoded in batches; only lengths leave the encoder."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from snapdeck.llm.words import FRAGMENT, piece_batches, whole_texts

#: Piece lengths that one Python process remembers.
MOST_REMEMBERED = 400_000
ENCODE_AT_ONCE = 4096


class BatchCounter:
    """Counts tokens as a ``tokenizers`` file of the byte-level BPE kind gives them.

    Texts are cut before white space, where such a tokenizer never joins
    characters.  The distinct pieces of a batch are encoded together, and their
    lengths are remembered for later batches.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one process per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.lengths: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        pieces = [FRAGMENT.findall(text) for text in texts]
        if len(self.lengths) > MOST_REMEMBERED:
            self.lengths.clear()
        new = list(set().union(*pieces).difference(self.lengths))
        for start in range(0, len(new), ENCODE_AT_ONCE):
            part = new[start:start + ENCODE_AT_ONCE]
            encoded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.lengths.update(zip(part, map(len, encoded)))
        return [sum(map(self.lengths.__getitem__, found)) for found in pieces]

    def count_column(self, texts: pa.Array) -> list[int]:
        """Counts for a column, in batches of about equal bytes; longer texts are counted piece by piece."""
        totals = [0] * len(texts)
        for rows, pieces in piece_batches(texts):
            for row, n in zip(rows, self.count(pieces)):
                totals[row] += n
        return totals


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    ``tokenizer_file`` is a byte-level BPE file of the ``tokenizers`` library, read
    once by the caller's process.  No begin, end or other tokens are added; special
    strings inside a text count as the library's default has them.  NULL counts as
    the empty text, with 0 tokens.  Returns doc_id, n_bytes, n_tokens and
    over_limit for every row; other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = BatchCounter(shared.value)
        for batch in batches:
            texts = whole_texts(batch["text"])
            tokens = pa.array(counter.count_column(texts), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pc.binary_length(texts), tokens, pc.greater(tokens, limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    columns = docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
    return columns.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")
