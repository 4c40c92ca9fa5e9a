"""Physical layouts for written tables.

* :func:`write_bucketed` lays a table out in a fixed number of hash buckets by a
  key, sorted within each bucket, and registers it in the session catalog. Two
  tables bucketed the same way on their join key join without a shuffle.
* :func:`write_by_day` writes one folder per calendar date and, on rewrite,
  replaces only the dates present in the new data (dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_bucketed(df: DataFrame, table_name: str, path: str, key: str, buckets: int) -> None:
    """Save ``df`` as catalog table ``table_name`` at ``path``, one sorted file for each bucket.

    Rows are dealt by ``key`` into as many partitions as buckets first, so each task holds
    exactly one bucket.
    """
    (df.repartition(buckets, key).write.format("parquet").mode("errorifexists").option("path", path)
     .bucketBy(buckets, key).sortBy(key).saveAsTable(table_name))


def write_by_day(df: DataFrame, path: str, ts_col: str, date_col: str = "order_date") -> None:
    """Write ``df`` partitioned by the date of ``ts_col``, replacing only the dates it holds.

    Rows are rebalanced by date before the write; adaptive execution splits a
    date that holds an outsized share of rows over several tasks and merges
    small ones, so neither a hot day nor many quiet days make bad files.
    """
    spark: SparkSession = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", None)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (df.withColumn(date_col, F.to_date(ts_col))
         .hint("rebalance", date_col)
         .write.mode("overwrite").partitionBy(date_col).parquet(path))
    finally:
        if previous is not None:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
