"""Create the seven tables, empty, in a catalog namespace, from the declared specs.

Repeatable: tables are dropped children first and re-created parents first, each
as a Parquet table in a new folder under ``<location>/<table>``. Dropping such a table keeps
its files, so only a new folder is sure to be empty. Spark records the declared types
but enforces no keys, checks or text lengths; those are the jobs in
:mod:`tillroll.operators.integrity`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from tillroll.model import TABLES, TableSpec


def _ddl_type(t: TableSpec, name: str) -> str:
    return t.column(name).dtype.simpleString()


def create_table_sql(database: str, t: TableSpec, location: str) -> str:
    cols = ", ".join(f"`{c}` {_ddl_type(t, c)}" for c in t.target_columns)
    return (f"CREATE TABLE `{database}`.`{t.target}` ({cols}) USING parquet "
            f"LOCATION '{location.rstrip('/')}/{t.target}/{uuid.uuid4().hex}'")


def reset_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Drop and re-create the seven target tables; returns their names, parents first."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    ordered = list(TABLES.values())
    for t in reversed(ordered):
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{t.target}`")
    for t in ordered:
        spark.sql(create_table_sql(database, t, location))
    return [t.target for t in ordered]
