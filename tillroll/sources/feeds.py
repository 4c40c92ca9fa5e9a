"""Read the seven raw feeds with their declared schemas.

A feed is one Parquet dataset per table, ``<folder>/<table>.parquet``. Types are
never inferred: the reader is given the declared schema, so column pruning and
filter pushdown reach the Parquet scan and a file whose layout drifted is caught
by :func:`check_feed_schema` instead of silently changing query results.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.model import TABLES, spec


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One feed as a DataFrame with its declared schema."""
    return spark.read.schema(spec(name).schema).parquet(feed_path(data_dir, name))


def read_all_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_feed(spark, data_dir, name) for name in TABLES}


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    return found.simpleString() == declared.simpleString()


def check_feed_schema(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Compare the schema of every part file (from its footer) with the declared one.

    Returns None when names, order and types all match, else a short reason.
    Only file metadata is read.
    """
    try:
        files = spark.read.schema(spec(name).schema).parquet(feed_path(data_dir, name)).inputFiles()
    except AnalysisException:  # a missing feed
        return "unreadable"
    with ThreadPoolExecutor(16) as readers:
        reasons = readers.map(lambda path: _schema_difference(spark, path, name), files)
        return next((r for r in reasons if r), None) if files else "unreadable"


def _schema_difference(spark: SparkSession, path: str, name: str) -> str | None:
    declared = spec(name).schema
    try:
        found = spark.read.parquet(path).schema
    except PySparkException:  # no Parquet file
        return "unreadable"
    found_names = [f.name for f in found.fields]
    declared_names = [f.name for f in declared.fields]
    if found_names != declared_names:
        return "columns differ"
    for f, d in zip(found.fields, declared.fields):
        if not _same_type(f.dataType, d.dataType):
            return f"type of {f.name} differs"
    return None


def read_feeds_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: whether its file matched the declared schema and how many rows it holds.

    Rows are counted through the declared-schema reader; a rejected table
    reports 0 rows. The counts run as one union of per-table aggregates.
    """
    parts = []
    for name in TABLES:
        reason = check_feed_schema(spark, data_dir, name)
        if reason is None:
            counted = read_feed(spark, data_dir, name).agg(F.count(F.lit(1)).alias("rows_read"))
            parts.append(counted.select(F.lit(name).alias("table_name"), "rows_read",
                                        F.lit(True).alias("accepted")))
        else:
            parts.append(spark.range(1).select(F.lit(name).alias("table_name"),
                                               F.lit(0).cast("bigint").alias("rows_read"),
                                               F.lit(False).alias("accepted")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
