"""Stored tables in Spark's catalog.

A store is a catalog database in a folder of its own; its tables are Parquet tables. They
change in one of two ways:

* :func:`save_tables` replaces whole tables. The new files are written to new folders
  before any name moves to them, so a job may read the tables that it replaces, and one
  that fails while it writes changes nothing.
* :func:`add_rows` adds rows to a table as one new partition, which appears at once when
  all of it is written. No stored row is read or written again.

Files of replaced tables stay in the store's folder until its owner clears them.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import fresh_dir

LOAD = "load_id"  # the partition column of tables that rows are added to
_OVERWRITE = "spark.sql.sources.partitionOverwriteMode"


def new_database(spark: SparkSession, label: str) -> str:
    """An empty database in a new folder of the shared work folder; returns its name."""
    path = fresh_dir(spark, label)
    name = path.rsplit("/", 1)[-1].replace("-", "_")
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{path}'")
    return name


def _new_folder(spark: SparkSession, database: str, name: str) -> str:
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{name}/{uuid.uuid4().hex}"


def save_tables(spark: SparkSession, database: str, tables: dict[str, DataFrame],
                partition_by: dict[str, str] | None = None) -> None:
    """Store each DataFrame under its name, in place of the table that has the name now.

    ``partition_by`` names the column by which a table is laid out in folders.
    """
    staged = {}
    for name, df in tables.items():
        staged[name] = f"`{database}`.`{name}_{uuid.uuid4().hex[:12]}`"
        writer = df.write.format("parquet").option("path", _new_folder(spark, database, name))
        if column := (partition_by or {}).get(name):
            writer = writer.partitionBy(column)
        writer.saveAsTable(staged[name])
    for name, written in staged.items():
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.sql(f"ALTER TABLE {written} RENAME TO `{database}`.`{name}`")


@contextmanager
def replacing_partitions(spark: SparkSession):
    """Writes that overwrite a table replace only the partitions they hold rows for."""
    before = spark.conf.get(_OVERWRITE, "static")
    spark.conf.set(_OVERWRITE, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(_OVERWRITE, before)


def create_table(spark: SparkSession, database: str, name: str, like: DataFrame, partition: str) -> None:
    """An empty table with the columns of ``like``, laid out by ``partition``, unless it exists."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING parquet "
              f"PARTITIONED BY (`{partition}`) LOCATION '{_new_folder(spark, database, name)}'")


def create_log(spark: SparkSession, database: str, name: str, like: DataFrame) -> DataFrame:
    """The table that rows like these are added to, made empty if there is none yet."""
    create_table(spark, database, name, like.withColumn(LOAD, F.lit("")), LOAD)
    return stored_rows(spark, database, name)


def stored_rows(spark: SparkSession, database: str, name: str) -> DataFrame:
    """All rows of a table, without the column that tells its loads apart."""
    return spark.table(f"`{database}`.`{name}`").drop(LOAD)


def add_rows(spark: SparkSession, database: str, name: str, rows: DataFrame) -> None:
    """Add rows to a table made by :func:`create_log`, as one new partition."""
    target = f"`{database}`.`{name}`"
    columns = [c for c in spark.table(target).columns if c != LOAD]
    with replacing_partitions(spark):
        rows.select(*columns, F.lit(uuid.uuid4().hex).alias(LOAD)).write.mode("overwrite").insertInto(target)


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as Parquet in a new folder of the shared work folder, for steps that read it often."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
