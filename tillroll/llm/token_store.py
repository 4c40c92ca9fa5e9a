"""Token ids of a corpus in compressed shards that answer queries as they are.

Documents lie in ascending order of their ids, one token sequence after another. A shard
holds some of them as a wavelet matrix: one plane of bits for each binary digit of a token
id, the most significant first, where the tokens with a 0 move ahead of those with a 1 before
the next plane is taken. With a count of the ones before each block of bits, a shard gives the
token at any place, counts a token, and finds its occurrences, without being unpacked.

Shards are rows of compressed Parquet files, so that Spark writes them safely to any storage
and each file serves all lookups on its documents.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.bpe import byte_letters

_BLOCK = 64  # bytes of a plane for each stored count of ones
_KNOWN = 500_000  # encoded words and pieces that a worker remembers
# Letters, digits, signs and blanks on which Python and the tokenizers library surely agree.
_UNCOMMON = "[^ -~\\t-\\rÀ-ÖØ-öø-ÿ–—‘’“”…]"
_CUT = re.compile(r"'(?:[stmd]|re|ve|ll)|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+").findall
_SHARD = {"part": pa.int32(), "first": pa.int64(), "n_tokens": pa.int64(), "doc_ids": pa.list_(pa.int64()),
          "lengths": pa.list_(pa.int64()), "zeros": pa.list_(pa.int64()), "planes": pa.binary()}
_SHARD_DDL = ("part int, first long, n_tokens long, doc_ids array<long>, lengths array<long>, zeros array<long>, "
              "planes binary")


def _narrow(bits: int) -> type:
    return np.uint16 if bits <= 16 else np.uint32


class WaveletMatrix:
    """A sequence of token ids as bit-planes, each of ``zeros`` zeros."""

    def __init__(self, n: int, zeros: list[int], planes: bytes):
        self.n, self.zeros, self.width = n, zeros, -(-n // 8)
        self.planes = np.frombuffer(planes, np.uint8).reshape(len(zeros), self.width)
        self._counts: list[np.ndarray | None] = [None] * len(zeros)

    @classmethod
    def of(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        zeros, planes, ids = [], [], ids.astype(_narrow(bits))
        for level in range(bits):
            ones = (ids & ids.dtype.type(1 << (bits - 1 - level))) != 0
            planes.append(np.packbits(ones, bitorder="little").tobytes())
            low = np.compress(~ones, ids)
            zeros.append(len(low))
            ids = np.concatenate([low, np.compress(ones, ids)])
        return cls(len(ids), zeros, b"".join(planes))

    def _bits(self, level: int) -> np.ndarray:
        return np.unpackbits(self.planes[level], count=self.n, bitorder="little").view(bool)

    def _ones_before(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane: a stored count and at most one block."""
        plane = self.planes[level]
        if self._counts[level] is None:
            blocks = np.add.reduceat(np.bitwise_count(plane).astype(np.int64), np.arange(0, self.width, _BLOCK))
            self._counts[level] = np.concatenate([[0], np.cumsum(blocks)])
        byte, bit = divmod(i, 8)
        start = byte // _BLOCK * _BLOCK
        ones = int(self._counts[level][byte // _BLOCK]) + int(np.bitwise_count(plane[start:byte]).sum())
        return ones + (int(plane[byte] & ((1 << bit) - 1)).bit_count() if bit else 0)

    def all(self) -> np.ndarray:
        """The whole sequence, put together from the last plane up."""
        ids = np.zeros(self.n, _narrow(len(self.zeros)))
        for level in reversed(range(len(self.zeros))):
            ones, above = self._bits(level), np.empty_like(ids)
            ids[self.zeros[level]:] |= ids.dtype.type(1 << (len(self.zeros) - 1 - level))
            above[np.concatenate([np.flatnonzero(~ones), np.flatnonzero(ones)])] = ids
            ids = above
        return ids

    def access(self, i: int) -> int:
        """The token at place ``i``."""
        token = 0
        for level, zeros in enumerate(self.zeros):
            ones = self._ones_before(level, i)
            bit = self.planes[level][i // 8] >> (i % 8) & 1
            token, i = token << 1 | int(bit), zeros + ones if bit else i - ones
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a token before ``end`` lie after the last plane."""
        if token >> len(self.zeros):
            return 0, 0
        start = 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones_before(level, start), self._ones_before(level, end)
            one = token >> (len(self.zeros) - 1 - level) & 1
            start, end = (zeros + a, zeros + b) if one else (start - a, end - b)
        return start, end

    def rank(self, token: int, end: int) -> int:
        """How often a token occurs before place ``end``."""
        first, last = self._range(token, end)
        return last - first

    def select(self, token: int) -> np.ndarray:
        """All places where a token occurs, found by following its bits back up."""
        places = np.arange(*self._range(token, self.n))
        for level in reversed(range(len(self.zeros) if len(places) else 0)):
            one = token >> (len(self.zeros) - 1 - level) & 1
            places = np.flatnonzero(self._bits(level) == bool(one))[places - (self.zeros[level] if one else 0)]
        return places


class WordEncoder:
    """Encodes texts with a lower-case tokenizer that drops white space, remembering what it met.

    No token of such a tokenizer reaches over a blank, so a text is cut into words, and only
    distinct words are encoded. The tokenizer cuts a word into runs of letters, digits and other
    signs and merges inside these only. A word of common Latin letters and signs is cut here in
    the same way and merged by the tokenizer's model; the whole tokenizer sees to any other.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.bits = max(1, max(self.tokenizer.get_vocab().values()).bit_length())
        self._merge = self.tokenizer.model.tokenize
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._other = re.compile("|".join([_UNCOMMON, *special]))
        self._letters = str.maketrans({chr(byte): letter for letter, byte in byte_letters().items()})
        self._words: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        if piece not in self._pieces:
            shown = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self._letters)
            self._pieces[piece] = array("I", [t.id for t in self._merge(shown)]).tobytes()
        return self._pieces[piece]

    def _word(self, word: str) -> bytes:
        if word not in self._words:
            if self._other.search(word):
                (found,) = self.tokenizer.encode_batch_fast([word], add_special_tokens=False)
                self._words[word] = array("I", found.ids).tobytes()
            else:
                self._words[word] = b"".join(map(self._piece, _CUT(word.lower())))
        return self._words[word]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts, one after another, and how many each text has."""
        for known in (self._words, self._pieces):
            if len(known) > _KNOWN:
                known.clear()
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        met = [self._word(w) for w in coded.dictionary.to_pylist()]
        ids, sizes = np.frombuffer(b"".join(met), "<u4"), np.fromiter(map(len, met), np.int64, len(met)) // 4
        which = coded.indices.to_numpy()
        lengths = sizes[which]
        ends = np.cumsum(lengths)
        places = np.arange(lengths.sum()) + np.repeat((np.cumsum(sizes) - sizes)[which] - ends + lengths, lengths)
        counts = np.diff(np.concatenate([[0], ends])[np.cumsum([0, *pc.list_value_length(words).to_pylist()])])
        return ids[places], counts


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _slices(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``size`` bytes of text, or one row with more."""
    start, held = 0, 0
    for row, n in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if held and held + n > size:
            yield start, row
            start, held = row, 0
        held += n
    yield start, len(texts)


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_token: int, shard_bytes: int = 1 << 22) -> None:
    """Write the tokens of ``docs`` (doc_id, text) to new shard files, in ascending order of doc_id.

    ``tokenizer`` is the path of a file of the tokenizers library whose tokens never hold white
    space, readable on every executor. Each document ends with ``end_token``; a null or empty text has
    only that. A shard holds whole documents with up to ``shard_bytes`` of text, or one
    document with more. Rows with the same doc_id are all kept, in no fixed order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        bits = max(encoder.bits, end_token.bit_length())
        part, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            for start, end in _slices(batch.column(1), shard_bytes) if batch.num_rows else ():
                ids, counts = encoder.encode(batch.column(1)[start:end])
                matrix = WaveletMatrix.of(np.insert(ids, np.cumsum(counts), end_token), bits)
                doc_ids = batch.column(0)[start:end].to_pylist()
                row = [part, first, matrix.n, doc_ids, (counts + 1).tolist(), matrix.zeros, matrix.planes.tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _SHARD.values())], names=list(_SHARD))
                first += matrix.n

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, _SHARD_DDL).write.option("compression", "zstd").parquet(path)


def _from_shards(spark: SparkSession, path: str, made: str, answer: Callable[[WaveletMatrix, np.ndarray], list[pa.Array]]) -> DataFrame:
    """``doc_id``, ``start`` and the columns ``made``, from what a function says about each shard.

    It gets the shard and where its documents begin in it, and returns the number of each
    row's document, the row's place in the shard and its values. Places in the corpus add the tokens of all
    files before, of which there is one number for each file.
    """
    shards = spark.read.schema(_SHARD_DDL).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.groupBy("part").agg(F.sum("n_tokens").alias("_n")).select(
        "part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, first, n, doc_ids, lengths, zeros, planes = (c[row] for c in batch.columns)
                starts = np.cumsum([0, *lengths.as_py()])
                number, place, *values = answer(WaveletMatrix(n.as_py(), zeros.as_py(), planes.as_py()), starts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(number), part.as_py(), np.int32)), doc_ids.values.take(pa.array(number)),
                     pa.array(place + first.as_py()), *values], names=["part", "doc_id", "start", *names])

    names = [column.split()[0] for column in made.split(", ") if column]
    found = shards.mapInArrow(run, ", ".join(["part int, doc_id long, start long", *([made] if made else [])]))
    return found.join(F.broadcast(offsets), "part").select("doc_id", (F.col("start") + F.col("_offset")).alias("start"), *names)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the shards: doc_id, its ``start`` in the corpus, and its ``token_ids``.

    These are little-endian unsigned 32-bit integers and include the end token.
    """
    def documents(matrix: WaveletMatrix, starts: np.ndarray) -> list:
        ids = matrix.all().astype("<u4").tobytes()
        parts = pa.array([ids[4 * a:4 * b] for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())], pa.binary())
        return [np.arange(len(starts) - 1), starts[:-1], parts]

    return _from_shards(spark, path, "token_ids binary", documents)


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of a token: the doc_id it is in and its place in the corpus, as ``start``."""
    def occurrences(matrix: WaveletMatrix, starts: np.ndarray) -> list:
        places = matrix.select(token)
        return [np.searchsorted(starts, places, "right") - 1, places]

    return _from_shards(spark, path, "", occurrences)


def count_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """How often a token occurs in each document that holds it, as ``n``."""
    def counts(matrix: WaveletMatrix, starts: np.ndarray) -> list:
        n = np.diff([matrix.rank(token, int(s)) for s in starts]) if matrix.rank(token, matrix.n) else np.zeros(len(starts) - 1)
        held = np.flatnonzero(n)
        return [held, starts[held], pa.array(n[held].astype(np.int64))]

    return _from_shards(spark, path, "n long", counts).select("doc_id", "n")
