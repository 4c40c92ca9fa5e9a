"""Approximate nearest neighbours by shifted space-filling curves.

Vectors are projected to a few dimensions, shifted, and put in the order of a Hilbert
curve, on which points that are close in space mostly stay close. Several such orderings,
each with its own projection and shift, make up for neighbours that one curve tears apart.
Each ordering is cut into key ranges with equal numbers of vectors. A query is compared
with the vectors of its own range and of those beside it, and its best matches in all
orderings are merged and ranked by the exact inner product. Equal vectors take one place
together, so that a group of copies, however large, hides no neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

_BITS = 10
_PARTS = 16  # a group of equal vectors is first cut down in so many parts


def hilbert_keys(cells: np.ndarray, bits: int = _BITS) -> np.ndarray:
    """Place of each row of grid coordinates (0 to 2**bits - 1) on a Hilbert curve."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    step = 1 << (bits - 1)
    while step > 1:  # undo the rotations and reflections of each level
        low = step - 1
        for i in range(n):
            turned = (x[i] & step) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
        step >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    step = 1 << (bits - 1)
    while step > 1:
        flip ^= np.where(x[n - 1] & step, step - 1, 0)
        step >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> b & 1)
    return key


def ordering(vectors: np.ndarray, number: int, dims: int) -> np.ndarray:
    """Keys of unit-length vectors in one ordering; its number fixes projection and shift."""
    rng = np.random.default_rng(1000 + number)
    axes = np.linalg.qr(rng.standard_normal((vectors.shape[1], min(dims, vectors.shape[1]))))[0]
    shift = rng.random(axes.shape[1])
    spread = vectors @ axes * np.sqrt(vectors.shape[1])  # near a standard normal on each axis
    cells = np.clip((spread + 4 + shift) / 9, 0, 1 - 2.0 ** -20) * (1 << _BITS)
    return hilbert_keys(cells.astype(np.int64))


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _distinct(vectors: DataFrame, ids: int) -> DataFrame:
    """Each distinct vector once: vec_id, the smallest it has, vector, and vec_ids, its ``ids`` smallest."""
    parts = vectors.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(_PARTS)))
    order = Window.partitionBy("vector", "part").orderBy("vec_id")
    least = parts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= ids)
    return least.groupBy("vector").agg(F.slice(F.array_sort(F.collect_list("vec_id")), 1, ids).alias("vec_ids")).select(
        F.col("vec_ids")[0].alias("vec_id"), "vector", "vec_ids")


def _spread(ids: np.ndarray, number: int) -> np.ndarray:
    """12 bits that order the vectors of one grid cell, in another way for each ordering."""
    mixed = ids.astype(np.uint64) + np.uint64((number + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return (mixed >> np.uint64(52)).astype(np.int64)


def _placed(vectors: DataFrame, orderings: int, dims: int) -> DataFrame:
    """A row for each vector and ordering, with its place there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch.column(1))
            rows /= np.linalg.norm(rows, axis=1)[:, None]
            ids = batch.column(0).to_numpy()
            for number in range(orderings):
                place = ordering(rows, number, dims) << 12 | _spread(ids, number)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(np.full(len(ids), number, np.int32)), pa.array(place)],
                    names=["vec_id", "vector", "ordering", "place"])

    return vectors.mapInArrow(run, "vec_id long, vector array<double>, ordering int, place long")


def _best(k: int):
    """Exact scores of the ``k`` best candidates of each query, itself included, in one block of a key range."""
    def run(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids = table.column("vec_id").to_numpy()
        rows = _matrix(table.column("vector").combine_chunks())
        queries, query_ids, rows, ids = rows[asks], ids[asks], rows[~asks], ids[~asks]
        out = []
        for i in range(0, len(queries) if len(ids) else 0, 256):
            scores = queries[i:i + 256] @ rows.T
            last = max(0, len(ids) - k)
            least = np.partition(scores, last, axis=1)[:, last] - 1e-9
            for query, own, line, bound in zip(queries[i:i + 256], query_ids[i:i + 256], scores, least):
                near = np.flatnonzero(line >= bound)
                exact = (rows[near] * query).sum(axis=1)
                order = np.lexsort((ids[near], -exact))[:k]
                out.append((np.full(len(order), own), ids[near][order], exact[order]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(columns, names=["asked", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, orderings: int = 10, dims: int = 4,
            ranges: int = 16, beside: int = 1, block: int = 20_000) -> DataFrame:
    """The ``k`` vectors of largest inner product found for each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and vector, all of one length; ``queries`` has the vec_id of those to
    search for. Each vector is a candidate for all queries but its own. Null, empty and zero
    vectors and those with a null or non-finite component take no part. Ties go to the smaller
    vec_id. A key range is compared in blocks of about ``block`` vectors, so that memory stays
    bounded however many there are; no candidate is left out for it.
    """
    vector = F.col("vector").cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where(
        ~bad & F.exists(vector, lambda x: x != 0))
    # One more than asked for, as a query's own vector is among them.
    distinct = stored(_distinct(usable, k + 1), "distinct-vectors")
    own = usable.join(queries.select(F.col("vec_id").cast("long").alias("vec_id")).distinct(), "vec_id", "left_semi")
    asked = stored(own.withColumnRenamed("vec_id", "query_id").join(distinct.select("vector", "vec_id"), "vector")
                   .select("query_id", "vec_id"), "asked-vectors")
    placed = stored(_placed(distinct.select("vec_id", "vector"), orderings, dims), "curve-orderings")
    # A range holds enough vectors for a whole answer; a table too small for two is one range.
    ranges = max(1, min(ranges, distinct.count() // (k + 1)))
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges)] or [F.lit(1.0)])
    cuts = placed.groupBy("ordering").agg(F.percentile_approx("place", shares, 10_000).alias("cuts"),
                                          F.ceil(F.count("*") / ranges / block).cast("int").alias("blocks"))
    # One row for each ordering, whatever the number of vectors.
    ranged = placed.join(F.broadcast(cuts), "ordering").withColumn(
        "range", F.size(F.filter("cuts", lambda c: c < F.col("place"))))
    base = ["ordering", "range", "block", "vec_id", "vector", "asks"]
    candidates = ranged.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")).withColumn(
        "asks", F.lit(False)).select(base)
    near = F.sequence(F.greatest(F.col("range") - beside, F.lit(0)), F.least(F.col("range") + beside, F.lit(ranges - 1)))
    asking = (ranged.join(asked.select("vec_id").distinct(), "vec_id", "left_semi")
              .withColumn("range", F.explode(near))
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("asks", F.lit(True)).select(base))
    found = candidates.union(asking).groupBy("ordering", "range", "block").applyInArrow(
        _best(k + 1), "asked long, vec_id long, score double")
    merged = found.groupBy("asked", "vec_id").agg(F.max("score").alias("score"))

    def first(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)

    copies = first(merged).drop("rank").join(distinct.select("vec_id", "vec_ids"), "vec_id").select(
        "asked", "score", F.explode("vec_ids").alias("vec_id"))
    best = first(copies).groupBy("asked").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("best"))
    others = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("query_id")), 1, k)
    return (asked.withColumnRenamed("vec_id", "asked").join(best, "asked")
            .select("query_id", F.posexplode(others).alias("at", "b"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "b.vec_id", "b.score"))
