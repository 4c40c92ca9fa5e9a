"""Joining rows with the version of a price, cost or setting that held at their time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _month(time: str | Column) -> Column:
    return F.year(time) * 12 + F.month(time)


def asof_join(rows: DataFrame, versions: DataFrame, keys: list[str], time: str,
              valid_from: str = "valid_from") -> DataFrame:
    """Add to each row the other columns of its key's latest version not after ``time``.

    They are null where no version holds yet. ``versions`` may repeat rows that are equal in
    ``keys`` and ``valid_from``. Each version is listed once for each month in which it holds, and rows
    meet only those of their own month, so a key with a long history costs no more than one
    with a short history, and a key with very many rows is split by month. All months after the last change of
    any key count as one, so the list grows with the versions alone.
    """
    values = [c for c in versions.columns if c not in (*keys, valid_from)]
    following = F.lead(valid_from).over(Window.partitionBy(*keys).orderBy(valid_from))
    periods = versions.dropDuplicates([*keys, valid_from]).withColumn("_to", following)
    last = F.lit(versions.agg(F.max(_month(valid_from))).first()[0]).cast("int")
    by_month = periods.select(
        *[F.col(k).alias(f"_{k}") for k in keys], *values, F.col(valid_from).alias("_from"), "_to",
        F.explode(F.sequence(_month(valid_from), F.coalesce(_month("_to"), last))).alias("_held_in"))
    same = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"_{k}") for k in keys])
    holds = (F.col("_from") <= F.col(time)) & (F.col("_to").isNull() | (F.col(time) < F.col("_to")))
    return (rows.withColumn("_month", F.least(_month(time), last))
            .join(by_month, same & (F.col("_month") == F.col("_held_in")) & holds, "left")
            .select(*rows.columns, *values))
