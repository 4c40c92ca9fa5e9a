"""Near-duplicate documents by HyperMinHash.

One hash of each word shingle sketches a document: the hash names a bucket, and of the
smallest value in each bucket only the number of leading zeros and a few mantissa bits are
kept. Bands of these compressed registers find candidates; a Jaccard estimate corrected for
register collisions drops most of the others, and the full shingle sets decide.

Copies with equal shingle sets are one text from the start. In a band's group no two
members are paired with each other at first: all are compared with the member that shares
most bands with others. Members that stay apart from it are compared with texts that they
aren't already linked to, but only where a link is possible at all: each shingle flips one bit
of a short bitmap, and two texts differ in at least as many shingles as their bitmaps in bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rolling import FACTOR, RollingHash, mixed
from tillroll.llm.storage import stored
from tillroll.operators.components import connected_components

BUCKETS, ROWS = 128, 5
_MANTISSA = 10
_EMPTY = np.uint16(0xFFFF)
_WORDS = 16  # 64-bit words of a text's bitmap
_BLOCK_WORDS = 1 << 18
_TO = np.uint64(64 - 7)  # a hash's first 7 bits name one of 128 buckets
# For each bucket all buckets in a random order, itself first.
_LENDERS = np.random.default_rng(5).random((BUCKETS, BUCKETS))
np.fill_diagonal(_LENDERS, -1)
_LENDERS = _LENDERS.argsort(1)


def shingle_hashes(text: str, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the word shingles of a whole text, A to Z in lower case."""
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    width = min(width, len(words))
    found = []
    for i in range(0, len(words) - width + 1, _BLOCK_WORDS):
        letters = np.frombuffer(b" ".join(words[i:i + _BLOCK_WORDS + width - 1]) + b" ", np.uint8)
        ends = np.flatnonzero(letters == 32)
        starts = np.concatenate([[0], ends[:-1] + 1])[:len(ends) - width + 1]
        found.append(RollingHash(letters).of(starts, ends[width - 1:]))
    hashes = np.sort(np.concatenate(found))
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


def registers(hashes: np.ndarray) -> np.ndarray:
    """Exponent and mantissa bits of the smallest value in each bucket."""
    edges = np.arange(BUCKETS, dtype=np.uint64) << _TO
    at = np.searchsorted(hashes, edges)
    value = hashes[np.minimum(at, len(hashes) - 1)]
    filled = (at < len(hashes)) & (value >> _TO == np.arange(BUCKETS, dtype=np.uint64))
    mantissa, exponent = np.frexp((value - edges).astype(np.float64) + 1)
    packed = (exponent.astype(np.int64) << _MANTISSA) + ((mantissa * 2 - 1) * (1 << _MANTISSA)).astype(np.int64)
    return np.where(filled, packed, _EMPTY).astype("<u2")


def bitmap(hashes: np.ndarray) -> np.ndarray:
    """The parity of the number of shingles that fall on each bit."""
    odd = np.bincount((hashes & np.uint64(64 * _WORDS - 1)).astype(np.int64), minlength=64 * _WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _bands(sketch: np.ndarray) -> np.ndarray:
    """A key for each band of registers.

    An empty bucket takes the register of the first filled one in an order of its own, so that
    texts with few shingles don't share a band for a single common one.
    """
    filled = sketch != _EMPTY
    if not filled.all():
        sketch = sketch[_LENDERS[np.arange(BUCKETS), filled[_LENDERS].argmax(1)]]
    rows = sketch[:BUCKETS // ROWS * ROWS].reshape(-1, ROWS)
    keys = np.arange(1, len(rows) + 1, dtype=np.uint64)
    for column in rows.T:
        keys = mixed(keys * FACTOR + column)
    return keys.view(np.int64)


def estimated_similarity(a: np.ndarray, b: np.ndarray, n: float, m: float) -> tuple[float, int]:
    """Jaccard estimate of two sketches without their chance collisions, and the buckets it rests on."""
    used = (a != _EMPTY) | (b != _EMPTY)
    buckets = int(used.sum())
    ratio = (1 + max(n, m)) / (1 + min(n, m))
    chance = 0.1699 * 4 * ratio / (1 + ratio) ** 2 / (1 << _MANTISSA) * buckets
    return max(0.0, (int((a[used] == b[used]).sum()) - chance) / buckets), buckets


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = shingle_hashes(text or "", width)
                sketch = registers(found) if len(found) else np.full(BUCKETS, _EMPTY)
                rows.append((doc, len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                             sketch.tobytes(), bitmap(found), _bands(sketch) if len(found) else []))
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                             names=["doc_id", "n_shingles", "content", "sketch", "bits", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, content binary, sketch binary, bits array<long>, bands array<long>")


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose estimate is within five standard deviations of the threshold."""
    def side(name: str) -> DataFrame:
        return sketches.select(F.col("doc_id").alias(name), F.col("sketch").alias(f"s{name}"),
                               F.col("n_shingles").alias(f"n{name}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = percent / 100
        for batch in batches:
            keep = []
            for s, t, n, m in zip(*(batch.column(i).to_pylist() for i in range(2, 6))):
                found, buckets = estimated_similarity(np.frombuffer(s, "<u2"), np.frombuffer(t, "<u2"), n, m)
                keep.append(found >= least - 5 * (least * (1 - least) / buckets) ** 0.5)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where("100 * least(na, nb) >= %d * greatest(na, nb)" % percent)
            .select("a", "b", "sa", "sb", "na", "nb").mapInArrow(run, "a long, b long"))


def _confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets reach the threshold."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(t or "", width).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.large_binary()).cast(pa.binary())],
                                             names=["doc_id", "shingles"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for s, t in zip(batch.column(2), batch.column(3)):
                s, t = np.frombuffer(s.as_buffer(), np.uint64), np.frombuffer(t.as_buffer(), np.uint64)
                both = len(np.intersect1d(s, t, assume_unique=True))
                keep.append(100 * both >= percent * (len(s) + len(t) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(docs.select(F.col("doc_id").cast("long"), "text").join(ends, "doc_id", "left_semi")
                  .mapInArrow(hashed, "doc_id long, shingles binary"), "shingle-sets")
    return (pairs.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b").select("a", "b", "sa", "sb")
            .mapInArrow(compared, "a long, b long"))


def _within_reach(percent: int) -> Column:
    """Whether the sizes and bitmaps of two texts allow the threshold.

    Of n + m shingles in both sets, those that only one has are at least the bits that differ.
    """
    both = F.col("size") + F.col("other_size")
    differing = sum((F.bit_count(F.col(f"bits{i}").bitwiseXOR(F.col(f"other_bits{i}"))) for i in range(_WORDS)), F.lit(0))
    return F.lit(100 + percent) * (both - differing) >= F.lit(2 * percent) * both


def near_duplicates(docs: DataFrame, percent: int = 85, width: int = 5) -> DataFrame:
    """doc_id, n_shingles and component_id of every document (doc_id, text).

    Documents are linked when their sets of ``width``-word shingles have a Jaccard similarity
    of at least ``percent`` hundredths; a shorter text is one shingle. component_id is the
    smallest doc_id reachable over links. A text without words, or a null one, has no shingles
    and stands alone. A doc_id that repeats gives a row for each of its rows.
    """
    docs = docs.select("doc_id", "text")
    all_sketches = stored(_sketches(docs, width), "sketches")
    texts = all_sketches.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("text_id"))
    owners = stored(all_sketches.select("doc_id", "n_shingles", "content").join(texts, "content", "left")
                    .select("doc_id", "n_shingles", F.coalesce("text_id", "doc_id").alias("text_id")), "texts")
    distinct = stored(all_sketches.join(texts.select(F.col("text_id").alias("doc_id")), "doc_id", "left_semi")
                      .dropDuplicates(["doc_id"]), "distinct-texts")

    keys = distinct.select(F.explode("bands").alias("band"), "doc_id")
    shared = keys.groupBy("band").count().where("count > 1")
    members = stored(keys.join(shared, "band"), "band-members")
    popular = members.groupBy("doc_id").agg(F.sum("count").alias("popularity"))
    hubs = stored(members.join(popular, "doc_id").groupBy("band").agg(
        F.max(F.struct("popularity", (-F.col("doc_id")).alias("id"))).alias("top"))
        .select("band", (-F.col("top.id")).alias("hub")), "band-hubs")

    def ordered(a: str, b: str) -> list:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    first = members.join(hubs, "band").where("doc_id <> hub").select(*ordered("doc_id", "hub")).distinct()
    tried = stored(_likely(first, distinct, percent), "hub-pairs")
    links = stored(_confirmed(tried, docs, width, percent), "hub-links")

    joined = connected_components(links)
    placed = members.join(joined, members.doc_id == joined.node, "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    centre = hubs.join(joined, hubs.hub == joined.node, "left").select(
        "band", "hub", F.coalesce("component", "hub").alias("main"))
    placed = stored(placed.join(centre, "band"), "placed-members")
    open_bands = placed.where("component <> main").select("band").distinct()
    bits = [f"bits{i}" for i in range(_WORDS)]
    sizes = distinct.select("doc_id", F.col("n_shingles").alias("size"), *[F.col("bits")[i].alias(b) for i, b in enumerate(bits)])
    unsettled = stored(placed.join(open_bands, "band").join(sizes, "doc_id"), "unsettled-members")
    apart = unsettled.where("component <> main").select(
        "band", *[F.col(c).alias(f"other_{c}") for c in ("doc_id", "component", "size", *bits)])
    rest = (unsettled.where("doc_id <> hub").join(apart, "band").where("component <> other_component")
            .where(_within_reach(percent)).select(*ordered("doc_id", "other_doc_id")).distinct())
    more = stored(_confirmed(stored(_likely(rest, distinct, percent), "rest-pairs"), docs, width, percent), "rest-links")

    groups = connected_components(links.union(more))
    return (owners.join(groups, owners.text_id == groups.node, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "text_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest doc_id."""
    kept = near_duplicates(docs, percent, width).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)
