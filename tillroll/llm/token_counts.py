"""Token counts of whole texts, long ones in overlapping chunks.

A text longer than a chunk is encoded in chunks that overlap. Two neighbouring encodings
are spliced at a place where both have a boundary between pieces. Such a place is proven
stable: how a text is cut from a boundary on depends only on what follows, so both agree
from there on, and the earlier chunk is trusted only up to where its end can't have
changed it. Where no such place lies in the overlap, the overlap is widened.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.pretokens import splitter

_KNOWN_PIECES = 500_000
_SLICE_CHARS = 1 << 21


class TokenCounter:
    """Counts tokens as the tokenizers library does, remembering the count of each piece."""

    def __init__(self, path: str, chunk: int, overlap: int):
        self.splitter = splitter(path)
        self.chunk, self.overlap = chunk, overlap
        self.lookahead = max([4, *map(len, self.splitter.special)])
        self._known: dict[str, int] = {}

    def _pieces(self, text: str) -> list[str]:
        """Pieces of a text, special tokens among them."""
        out: list[str] = []
        for k, segment in enumerate(self.splitter.segments(text)):
            out += [segment] if k % 2 else self.splitter.pieces(segment) if segment else []
        return out

    def _learn(self, pieces: set[str]) -> None:
        if len(self._known) > _KNOWN_PIECES:
            self._known.clear()
        new = list(pieces.difference(self._known))
        for i in range(0, len(new), 10_000):
            part = new[i:i + 10_000]
            found = self.splitter.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self._known.update(zip(part, map(len, found)))

    def _encoded(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece ends, and how many tokens the text has up to there."""
        pieces = self._pieces(text)
        self._learn(set(pieces))
        n = len(pieces)
        return (np.cumsum(np.fromiter(map(len, pieces), np.int64, n)),
                np.cumsum(np.fromiter(map(self._known.__getitem__, pieces), np.int64, n)))

    def _count_long(self, text: str) -> int:
        begin, size = 0, self.chunk
        ends, tokens = self._encoded(text[:size])
        total = last = spliced = 0  # last: the latest splice; spliced: tokens of this chunk before it
        while begin + size < len(text):
            overlap = min(self.overlap, size // 2)
            sure = ends[ends <= size - self.lookahead] + begin
            while True:
                start = begin + size - overlap
                next_ends, next_tokens = self._encoded(text[start:start + overlap + self.chunk])
                common = np.intersect1d(sure[sure > max(start, last)], next_ends + start)
                if len(common) or overlap >= size // 2:
                    break
                overlap = min(2 * overlap, size // 2)
            if not len(common):  # a piece fills half of the chunk: encode a longer one
                size *= 2
                ends, tokens = self._encoded(text[begin:begin + size])
                continue
            last = int(common[0])
            total += int(tokens[np.searchsorted(ends, last - begin)]) - spliced
            spliced = int(next_tokens[np.searchsorted(next_ends, last - start)])
            begin, size, ends, tokens = start, overlap + self.chunk, next_ends, next_tokens
        return total + int(tokens[-1]) - spliced

    def count(self, texts: list[str]) -> Iterator[int]:
        start = 0
        while start < len(texts):
            end, size, held = start, 0, []
            while end < len(texts) and size < _SLICE_CHARS:
                size += len(texts[end])
                held.append(self._pieces(texts[end]) if len(texts[end]) <= self.chunk else None)
                end += 1
            self._learn(set().union(*(h for h in held if h)))
            for text, pieces in zip(texts[start:end], held):
                if pieces is None:
                    yield self._count_long(text)
                    continue
                try:
                    yield sum(map(self._known.__getitem__, pieces))
                except KeyError:  # a long text has filled the memory meanwhile
                    self._learn(set(pieces))
                    yield sum(map(self._known.__getitem__, pieces))
            start = end


@lru_cache(maxsize=2)
def _counter(path: str, chunk: int, overlap: int) -> TokenCounter:
    return TokenCounter(path, chunk, overlap)


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", name: str = "n_tokens",
                 chunk: int = 1 << 15, overlap: int = 256) -> DataFrame:
    """Add the number of tokens that each whole text has.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers library, readable on
    every executor. ``chunk`` and ``overlap`` are in characters; they bound memory and don't
    change the result. Null and empty texts have none. A column already called ``name`` is
    replaced.
    """
    hidden = "_counted"
    while hidden in docs.columns:
        hidden += "_"
    wide = docs.select("*", F.lit(None).cast("long").alias(hidden))
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer, chunk, overlap)
        for batch in batches:
            found = list(counter.count([t or "" for t in batch.column(place).to_pylist()]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.int64())],
                                             names=batch.schema.names)

    return wide.mapInArrow(run, wide.schema).drop(name).withColumnRenamed(hidden, name)
