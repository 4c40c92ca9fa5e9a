"""Loading a table from text files: every value read as its declared type, or set aside.

Reading follows what a database does with text for a typed column: spaces around a number or
time don't matter, amounts are rounded to their declared places (half a unit away from zero), and text
that is no value of the type, or doesn't fit it, is a reject. A null is none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.model import TableSpec
from tillroll.sources.tables import save_tables, written

REJECTS = "rejects"
_WHOLE = r"^[+-]?[0-9]+$"


def read_text(spark: SparkSession, path: str, table: TableSpec, null: str = "") -> DataFrame:
    """CSV files with a header line, every declared column as the text that they hold."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in table.column_names])
    return (spark.read.schema(schema).option("header", True).option("nullValue", null).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def typed_value(text: Column, dtype: T.DataType, max_length: int | None = None) -> Column:
    """The value that a text stands for, null if there is none that the column can hold."""
    if isinstance(dtype, T.StringType):
        return F.when(F.length(F.rtrim(text)) <= max_length, text) if max_length else text
    bare = F.trim(text)
    if isinstance(dtype, T.IntegralType):
        bare = F.when(bare.rlike(_WHOLE), bare)
    return bare.try_cast(dtype)


def typed_rows(texts: DataFrame, table: TableSpec) -> DataFrame:
    """The declared columns with their types, and ``rejects``: (column, value) of each text refused."""
    values = {c.name: typed_value(F.col(c.name), c.dtype, c.max_length) for c in table.columns}
    refused = [F.when(F.col(name).isNotNull() & value.isNull(),
                      F.struct(F.lit(name).alias("column"), F.col(name).alias("value")))
               for name, value in values.items()]
    return texts.select(*[value.alias(name) for name, value in values.items()],
                        F.array_compact(F.array(*refused)).alias(REJECTS))


def load_text(spark: SparkSession, path: str, table: TableSpec, database: str, null: str = "") -> None:
    """Store the rows without rejects as the table, the others with their rejects as its quarantine.

    The text is parsed once; both tables are written before either takes its name.
    """
    rows = written(typed_rows(read_text(spark, path, table, null), table), f"typed-{table.target}")
    save_tables(spark, database, {
        table.target: rows.where(F.size(REJECTS) == 0).drop(REJECTS),
        f"{table.target}_quarantine": rows.where(F.size(REJECTS) > 0)})


def loaded_rows(spark: SparkSession, database: str, table: TableSpec) -> DataFrame:
    """All rows of a text load, good and set aside, with their first rejected column and its text."""
    good = spark.table(f"{database}.{table.target}")
    first = F.get(REJECTS, F.lit(0))
    return good.unionByName(spark.table(f"{database}.{table.target}_quarantine"), allowMissingColumns=True).select(
        *good.columns, first["column"].alias("rejected_column"), first["value"].alias("rejected_value"))
