"""Global positions and prefix sums without funnelling a table through one task.

A window with an ``ORDER BY`` and no ``PARTITION BY`` sorts everything in a single
task. These helpers instead range-partition the rows on the ordering key, sort
each partition, compute running sums inside each partition (vectorised, one
pandas batch at a time), and add each partition's offset: the total weight of all
earlier partitions. Offsets form a table with one row per partition, so it is
broadcast with a known size bound.

The range-partitioned intermediate is checkpointed to the shared work folder, so
the offsets and the local sums are computed from the same materialised rows even
if an executor is lost and work is retried.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import work_dir


def _partition_count(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def prefix_sums(df: DataFrame, order_cols: list[str], weight_col: str,
                out_col: str = "before") -> DataFrame:
    """Add ``out_col`` = sum of ``weight_col`` over all rows strictly earlier in the order.

    Rows must be unique in ``order_cols`` (aggregate first when they are not);
    nulls sort first. ``weight_col`` must be a non-negative integer column.
    """
    work_dir(df.sparkSession)
    keep = list(dict.fromkeys([*order_cols, weight_col]))
    ranged = (df.select(*keep)
              .repartitionByRange(_partition_count(df), *[F.col(c).asc_nulls_first()
                                                          for c in order_cols])
              .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order_cols])
              .withColumn("_part", F.spark_partition_id()))
    fields = [f for f in ranged.schema.fields]
    out_schema = T.StructType(fields + [T.StructField("_local", T.LongType(), False)])

    def running(batches):
        carried = 0
        for batch in batches:
            w = batch[weight_col].fillna(0).astype("int64")
            batch["_local"] = carried + w.cumsum() - w
            carried += int(w.sum())
            yield batch

    local = ranged.mapInPandas(running, out_schema).checkpoint(eager=True)
    totals = local.groupBy("_part").agg(F.sum(weight_col).alias("_total"))
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_total").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .select(*keep, (F.col("_offset") + F.col("_local")).cast("bigint").alias(out_col)))


def positions(df: DataFrame, order_cols: list[str], out_col: str = "position") -> DataFrame:
    """1-based position of each row in the order of ``order_cols`` (unique per row)."""
    with_one = df.select(*order_cols, F.lit(1).cast("bigint").alias("_one"))
    return (prefix_sums(with_one, order_cols, "_one", "_before")
            .select(*order_cols, (F.col("_before") + 1).alias(out_col)))


def rows_before_value(df: DataFrame, value_col: str, out_col: str,
                      descending: bool = False) -> DataFrame:
    """One row per distinct non-null value: the number of rows with a smaller value.

    With ``descending`` it counts rows with a larger value. Values are reduced to
    a histogram first, so only one row per distinct value is ranged and summed.
    """
    key = "_key"
    hist = (df.filter(F.col(value_col).isNotNull())
            .groupBy(F.col(value_col).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
            .withColumn(key, -F.col("_value") if descending else F.col("_value")))
    summed = prefix_sums(hist.select(key, "_n"), [key], "_n", out_col)
    return summed.select((-F.col(key) if descending else F.col(key)).alias(value_col), out_col)


def count_smaller(df: DataFrame, value_col: str, out_col: str,
                  descending: bool = False) -> DataFrame:
    """Add ``out_col`` = number of rows with a strictly smaller value of ``value_col``.

    With ``descending`` it counts strictly larger values; equal values get equal
    counts. Rows with a null value drop out.
    """
    return df.join(rows_before_value(df, value_col, out_col, descending), value_col)


def group_quantile_values(df: DataFrame, group_col: str, value_col: str,
                          probs: dict[str, float]) -> DataFrame:
    """Per group, the exact value at position ceil(p * n) in ascending order, per ``probs``.

    Values are reduced to a (group, value) histogram and ranked with range-partitioned
    prefix sums, so a group holding most rows is still spread over many tasks; no
    group's values are ever gathered in one place. Returns one row per group with
    ``n`` and one column per name in ``probs``.
    """
    hist = (df.filter(F.col(value_col).isNotNull())
            .groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("_n")))
    summed = prefix_sums(hist, [group_col, value_col], "_n", "_before")
    starts = summed.groupBy(group_col).agg(F.min("_before").alias("_start"),
                                           F.sum("_n").alias("n"))
    targets = starts.select(group_col, "_start", "n",
                            *[F.ceil(F.col("n") * F.lit(p)).cast("bigint").alias(f"_k_{name}")
                              for name, p in probs.items()])
    located = summed.join(targets, group_col).withColumn(
        "_from", F.col("_before") - F.col("_start"))
    picks = located.groupBy(group_col, "n").agg(*[
        F.max(F.when((F.col("_from") < F.col(f"_k_{name}"))
                     & (F.col(f"_k_{name}") <= F.col("_from") + F.col("_n")),
                     F.col(value_col))).alias(name)
        for name in probs])
    return picks


def gap_sessions(df: DataFrame, key_col: str, time_col: str, order_col: str,
                 gap_micros: int) -> DataFrame:
    """Split each key's rows, in (time, order) order, into sessions at gaps over ``gap_micros``.

    Returns (key, session_start, session_end, rows). Rows are range-partitioned on
    (key, time, order), so one key holding most rows still spans many tasks. Each
    task marks session starts inside its range; the first row of a range is checked
    against the last row of the previous non-empty range through a table with one
    row per partition, and session numbers are made global with per-partition
    offsets, as in :func:`prefix_sums`.
    """
    spark = df.sparkSession
    work_dir(spark)
    order = [F.col(key_col).asc_nulls_first(), F.col(time_col).asc_nulls_first(),
             F.col(order_col).asc_nulls_first()]
    ranged = (df.select(key_col, time_col, order_col,
                        F.unix_micros(F.col(time_col).cast("timestamp")).alias("_t"))
              .repartitionByRange(_partition_count(df), *order)
              .sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id()))
    schema = T.StructType(ranged.schema.fields + [
        T.StructField("_first", T.BooleanType(), False),
        T.StructField("_local", T.LongType(), False)])

    def mark(batches):
        prev_key, prev_t, carried, seen = None, None, 0, False
        for batch in batches:
            if batch.empty:
                continue
            keys = batch[key_col].to_numpy()
            times = batch["_t"].to_numpy(dtype="int64")
            before_key = np.concatenate([[prev_key], keys[:-1]])
            before_t = np.concatenate([[prev_t if prev_t is not None else 0], times[:-1]])
            new = (before_key != keys) | (times - before_t > gap_micros)
            first = np.zeros(len(batch), dtype=bool)
            if not seen:
                new[0] = True
                first[0] = True
            batch["_first"] = first
            batch["_local"] = carried + np.cumsum(new.astype("int64"))
            carried = int(batch["_local"].iloc[-1])
            prev_key, prev_t, seen = keys[-1], int(times[-1]), True
            yield batch

    local = ranged.mapInPandas(mark, schema).checkpoint(eager=True)
    ends = local.groupBy("_part").agg(
        F.max("_local").alias("_total"),
        F.max(F.struct("_local", F.col(key_col).alias("k"), F.col("_t").alias("t")))
        .alias("_last"),
        F.max(F.when(F.col("_first"), F.struct(F.col(key_col).alias("k"),
                                                F.col("_t").alias("t")))).alias("_head"))
    w = Window.orderBy("_part")
    previous = F.lag("_last").over(w)
    joined = ends.select(
        "_part", "_total",
        F.when(previous.isNotNull() & (previous["k"] == F.col("_head.k"))
               & (F.col("_head.t") - previous["t"] <= gap_micros), 1).otherwise(0)
        .alias("_corr"))
    offsets = joined.select(
        "_part", "_corr",
        F.coalesce(F.sum(F.col("_total") - F.col("_corr")).over(
            w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    numbered = local.join(F.broadcast(offsets), "_part").select(
        key_col, time_col, (F.col("_offset") + F.col("_local") - F.col("_corr")).alias("_session"))
    return (numbered.groupBy(key_col, "_session")
            .agg(F.min(time_col).alias("session_start"), F.max(time_col).alias("session_end"),
                 F.count(F.lit(1)).alias("rows"))
            .drop("_session"))
