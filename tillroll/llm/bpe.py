"""Byte-pair encoding and decoding with a segment tree over adjacent pair ranks.

Byte-pair encoding merges, again and again, the leftmost pair of neighbouring symbols that
has the lowest rank. A segment tree over the ranks of all neighbouring pairs holds that
pair at its root. A merge changes at most three leaves, so each costs a logarithmic number
of node updates, also inside a piece of a million letters without a space. Pieces of
similar length share one array of trees and take their next merges together.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.pretokens import splitter

_NONE = np.iinfo(np.int64).max
_KNOWN_PIECES = 150_000  # encoded pieces that a worker remembers
_TREE_CELLS = 1 << 18  # leaves of the trees merged together
_ROWS = 512  # rows of a batch converted at a time
_SLICE_CHARS = 1 << 21  # text cut into pieces at a time


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabulary files write for each byte value."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PairMerger:
    """The merges of a byte-level BPE file, applied to many pieces at once."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        vocabulary, letters = model["vocab"], byte_letters()
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.splitter = splitter(path)
        self.first = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.first[byte] = vocabulary[letter]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order.astype(np.int64)
        self._merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self._known: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; _NONE where either side is missing or they don't merge."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where((left >= 0) & (right >= 0) & (self._keys[at] == key), self._ranks[at], _NONE)

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Ids of pieces of at most ``width`` bytes, a power of two, as little-endian uint32."""
        n, stride = len(pieces), width + 1  # the last place of a row stands for "no neighbour"
        lengths = np.fromiter(map(len, pieces), np.int64, n)
        ids = np.full((n, stride), -1, np.int64)
        ids[:, :width][np.arange(width) < lengths[:, None]] = self.first[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.minimum(np.arange(1, stride + 1), width), n)
        before = np.tile(np.concatenate([[width], np.arange(width)]), n)
        tree = np.full((n, 2 * width), _NONE, np.int64)
        tree[:, width:] = self._leaf(ids[:, :width], ids[:, 1:], np.arange(width), width)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        ids, tree = ids.ravel(), tree.ravel()
        rows = np.arange(n)
        while len(rows := rows[tree[rows * 2 * width + 1] != _NONE]):
            row, root = rows * stride, rows * 2 * width
            rank, at = np.divmod(tree[root + 1], width)
            gone, leader = after[row + at], before[row + at]
            follower = after[row + gone]
            merged = self._merged[rank]
            ids[row + at], ids[row + gone] = merged, -1
            after[row + at], before[row + follower] = follower, at
            led = leader < width
            place = np.concatenate([gone, at, leader[led]])
            new = self._leaf(np.concatenate([merged, ids[row + leader][led]]),
                             np.concatenate([ids[row + follower], merged[led]]), place[len(rows):], width)
            self._set(tree, np.concatenate([root, root, root[led]]), place + width,
                      np.concatenate([np.full(len(rows), _NONE), new]), width)
        kept = ids >= 0
        ends = np.cumsum(kept.reshape(n, stride).sum(1)) * 4
        flat = ids[kept].astype("<u4").tobytes()
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _leaf(self, left, right, place, width: int) -> np.ndarray:
        """What a leaf holds: the pair's rank, then its place, so that ties go to the leftmost."""
        rank = self._rank(left, right)
        return np.where(rank == _NONE, _NONE, rank * width + place)

    @staticmethod
    def _set(tree, root, node, value, width: int) -> None:
        """Set leaves of flat trees, then the nodes above them."""
        tree[root + node] = value
        while width > 1:
            node, width = node >> 1, width >> 1
            child = root + 2 * node
            tree[root + node] = np.minimum(tree[child], tree[child + 1])

    def _learn(self, pieces: list[str]) -> None:
        by_width: dict[int, list[str]] = {}
        for piece in pieces:
            by_width.setdefault(1 << (len(piece.encode()) - 1).bit_length(), []).append(piece)
        for width, group in by_width.items():
            step = max(1, _TREE_CELLS // width)
            for i in range(0, len(group), step):
                part = group[i:i + step]
                self._known.update(zip(part, self._merge([p.encode() for p in part], max(width, 1))))

    def _look_up(self, pieces: list[str]) -> bytes:
        """Ids of pieces, in order."""
        try:
            return b"".join(map(self._known.__getitem__, pieces))
        except KeyError:
            self._learn(list(set(pieces).difference(self._known)))
            return b"".join(map(self._known.__getitem__, pieces))

    def _encode_one(self, text: str) -> bytes:
        out = []
        for k, segment in enumerate(self.splitter.segments(text)):
            if k % 2:
                out.append(self.splitter.special[segment].to_bytes(4, "little"))
            elif segment:
                out.append(self._look_up(self.splitter.pieces(segment)))
        return b"".join(out)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of each whole text as little-endian unsigned 32-bit integers.

        New pieces of many short texts are merged together, so they are split first.
        """
        start = 0
        while start < len(texts):
            end, size, held = start, 0, []
            while end < len(texts) and size < _SLICE_CHARS:
                size += len(texts[end])
                plain = len(texts[end]) < _SLICE_CHARS and len(self.splitter.segments(texts[end])) == 1
                held.append(self.splitter.pieces(texts[end]) if plain else None)
                end += 1
            if len(self._known) > _KNOWN_PIECES:
                self._known.clear()
            new = set().union(*(h for h in held if h)).difference(self._known)
            self._learn(list(new))
            for text, pieces in zip(texts[start:end], held):
                yield self._encode_one(text) if pieces is None else self._look_up(pieces)
            start = end


class TokenTable:
    """The bytes that each token id stands for."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        letters = byte_letters()
        tokens = {i: bytes(letters[c] for c in t) for t, i in file["model"]["vocab"].items()}
        tokens |= {t["id"]: t["content"].encode() for t in file["added_tokens"]}
        self._lengths = np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)])
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._letters = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), np.uint8)

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids; bytes that form no character become U+FFFD."""
        found = np.frombuffer(ids, "<u4").astype(np.int64)
        out = []
        for i in range(0, len(found), _SLICE_CHARS):
            part = found[i:i + _SLICE_CHARS]
            lengths = self._lengths[part]
            ends = np.cumsum(lengths)
            at = np.arange(ends[-1]) + np.repeat(self._starts[part] - ends + lengths, lengths)
            out.append(self._letters[at].tobytes())
        return b"".join(out).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _token_table(path: str) -> TokenTable:
    return TokenTable(path)


@lru_cache(maxsize=2)
def _merger(path: str) -> PairMerger:
    return PairMerger(path)


def _mapped(df: DataFrame, source: str, made: dict[str, str], convert) -> DataFrame:
    """``df`` with columns (name to type) that a function makes from a batch of one column's values."""
    hidden = {name: f"_converted{i}" for i, name in enumerate(made)}
    while set(hidden.values()) & set(df.columns):
        hidden = {name: h + "_" for name, h in hidden.items()}
    wide = df.select("*", *[F.lit(None).cast(made[name]).alias(h) for name, h in hidden.items()])
    place, kinds = df.columns.index(source), [{"binary": pa.binary(), "string": pa.string()}[k] for k in made.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                new = [pa.array(c, k) for c, k in zip(convert(part.column(place).to_pylist()), kinds)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-len(new)], *new], names=part.schema.names)

    return wide.mapInArrow(run, wide.schema).drop(*made).withColumnsRenamed({h: name for name, h in hidden.items()})


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text, as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers library, readable
    on every executor. Special tokens inside a text become their own ids; none is added. A
    null text counts as empty and an empty one has no ids. A column already named ``ids``
    is replaced; all others stay.
    """
    return _mapped(docs, text, {ids: "binary"}, lambda texts: [list(_merger(tokenizer).encode([t or "" for t in texts]))])


def decode(encoded: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that each row's token ids stand for; null ids count as none."""
    return _mapped(encoded, ids, {text: "string"},
                   lambda lists: [[_token_table(tokenizer).decode(b or b"") for b in lists]])


def encode_and_decode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids",
                      decoded: str = "decoded") -> DataFrame:
    """Add the token ids of each text and the text that they decode to, as the two steps do.

    One Python process a task does both, which takes half the memory of one for each step.
    """
    def both(texts: list[str | None]) -> list[list]:
        found = list(_merger(tokenizer).encode([t or "" for t in texts]))
        return [found, [_token_table(tokenizer).decode(b) for b in found]]

    return _mapped(docs, text, {ids: "binary", decoded: "string"}, both)
