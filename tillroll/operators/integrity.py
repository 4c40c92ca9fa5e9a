"""Declared rules as table jobs: required columns, unique keys, row checks, references,
text lengths, column defaults and dense serial keys.

Spark's file tables enforce none of these, so each rule is a query that returns
its violations (or counts) as a DataFrame. Each table is read once per rule and
exact re-sent rows are collapsed first; keys are compared with equi-joins and
aggregations only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.model import TABLES, TableSpec, spec
from tillroll.operators.orders import by_key, current_orders
from tillroll.operators.ranking import positions


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def prepared_for_checks(feeds: dict[str, DataFrame], latest_orders: bool) -> dict[str, DataFrame]:
    """Each feed with exact repeats once; headers optionally reduced to current versions.

    The two order feeds are dealt by order first, so that a task holds only its share of them.
    """
    out = {}
    for name, df in feeds.items():
        if latest_orders and name == "order_headers":
            out[name] = current_orders(df)
        else:
            out[name] = (by_key(df) if "order_id" in df.columns else df).dropDuplicates()
    return out


def key_text(table: TableSpec) -> F.Column:
    """The table's primary key as decimal text; a composite key joined with ':'."""
    return F.concat_ws(":", *[F.col(k).cast("string") for k in table.key])


# ---- not null ------------------------------------------------------------------------

def required_columns(table: TableSpec) -> list[str]:
    return [c.name for c in table.columns if c.required]


def null_counts(df: DataFrame, table: TableSpec) -> DataFrame:
    """(table_name, column_name, null_rows) for each required column, in one pass."""
    cols = required_columns(table)
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.select(F.lit(table.name).alias("table_name"),
                         F.expr(f"stack({len(cols)}, {pairs}) AS (column_name, null_rows)"))


def check_not_null(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows with a null in each of the required columns of the seven feeds."""
    prepared = prepared_for_checks(feeds, latest_orders=False)
    return _union([null_counts(prepared[n], TABLES[n]) for n in TABLES])


# ---- unique --------------------------------------------------------------------------

def unique_column_sets(table: TableSpec) -> list[tuple[str, ...]]:
    return [table.key] + [(u,) for u in table.unique]


def repeated_values(df: DataFrame, table_name: str, cols: tuple[str, ...]) -> DataFrame:
    """Values of ``cols`` held by two or more rows (rows with a null part are ignored)."""
    not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return (df.filter(not_null).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit(table_name).alias("table_name"),
                    F.lit(",".join(cols)).alias("column_names"),
                    F.concat_ws(":", *[F.col(c).cast("string") for c in cols]).alias("value"),
                    "occurrences"))


def check_unique(feeds: dict[str, DataFrame]) -> DataFrame:
    """Repeated primary-key and unique-column values, ignoring exact re-sent rows."""
    prepared = prepared_for_checks(feeds, latest_orders=True)
    return _union([repeated_values(prepared[n], n, cols)
                   for n, t in TABLES.items() for cols in unique_column_sets(t)])


# ---- row predicate -------------------------------------------------------------------

def check_predicate(items: DataFrame) -> DataFrame:
    """Distinct order lines whose quantity is 0 or negative (null passes)."""
    return (items.filter(F.col("quantity") <= 0).select("order_item_id", "quantity")
            .dropDuplicates(["order_item_id"]))


# ---- references ----------------------------------------------------------------------

def orphans(child: DataFrame, child_spec: TableSpec, column: str, parent: DataFrame,
            parent_column: str) -> DataFrame:
    """Child rows whose non-null ``column`` matches no parent key (an anti-join)."""
    parent_keys = parent.select(F.col(parent_column).alias(column))
    return (child.filter(F.col(column).isNotNull())
            .join(parent_keys, column, "left_anti")
            .select(F.lit(child_spec.name).alias("child_table"),
                    F.lit(column).alias("child_column"),
                    key_text(child_spec).alias("child_key"),
                    F.col(column).cast("bigint").alias("missing_value")))


def check_foreign_keys(feeds: dict[str, DataFrame]) -> DataFrame:
    """Child rows of the six declared references that point to no parent row."""
    prepared = prepared_for_checks(feeds, latest_orders=True)
    parts = []
    for name, t in TABLES.items():
        for fk in t.references:
            parts.append(orphans(prepared[name], t, fk.column, feeds[spec(fk.parent).name],
                                 fk.parent_column))
    return _union(parts).distinct()


# ---- declared text lengths -----------------------------------------------------------

def too_long(df: DataFrame, table: TableSpec, table_name: str | None = None) -> DataFrame:
    """(table_name, column_name, row_key, length, max_length) of over-long text values.

    Length counts code points after removing trailing spaces; nulls pass.
    """
    parts = []
    for c in table.columns:
        if c.max_length is None:
            continue
        n = F.length(F.rtrim(F.col(c.name)))
        parts.append(df.filter(n > c.max_length).select(
            F.lit(table_name or table.name).alias("table_name"), F.lit(c.name).alias("column_name"),
            key_text(table).alias("row_key"), n.cast("int").alias("length"),
            F.lit(c.max_length).cast("int").alias("max_length")))
    return _union(parts)


def conform_types(feeds: dict[str, DataFrame]) -> DataFrame:
    """Text values longer than their declared column length, per table, column and row key."""
    names = ["stores", "customers", "ingredients", "menu_items", "order_headers"]
    return _union([too_long(feeds[n].dropDuplicates(), TABLES[n]) for n in names]).distinct()


# ---- defaults ------------------------------------------------------------------------

def apply_defaults(df: DataFrame, table: TableSpec) -> DataFrame:
    """Add each declared column the input lacks, filled with its default (or null).

    Present columns are never touched, so an explicit null stays null. Columns
    come out in declared order, followed by any extra input columns.
    """
    present = set(df.columns)
    added = {}
    for c in table.columns:
        if c.name not in present:
            value = F.expr(c.default) if c.default is not None else F.lit(None)
            added[c.name] = value.cast(c.dtype)
    filled = df.withColumns(added) if added else df
    extra = [c for c in df.columns if c not in table.column_names]
    return filled.select(*table.column_names, *extra)


# ---- serial keys ---------------------------------------------------------------------

def assign_keys(orders: DataFrame, current_max: int = 0) -> DataFrame:
    """New dense keys current_max + 1 .. current_max + n in (order_timestamp, order_id) order.

    Positions come from range-partitioned prefix sums, so no task sees more than
    its range of the orders and the result does not depend on partitioning.
    """
    pos = positions(orders.select("order_timestamp", "order_id"),
                    ["order_timestamp", "order_id"], "_pos")
    return pos.select("order_id", (F.col("_pos") + F.lit(current_max)).cast("bigint")
                      .alias("new_key"))


# ---- DuckDB statements of the same results -------------------------------------------

def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _distinct_sql(name: str) -> str:
    return f"(SELECT DISTINCT * FROM {name})"


def _current_sql() -> str:
    return ("(SELECT DISTINCT ON (order_id) * FROM (SELECT DISTINCT * FROM order_headers) "
            "ORDER BY order_id, ingested_at DESC)")


def _key_sql(table: TableSpec) -> str:
    return " || ':' || ".join(f"{k}::VARCHAR" for k in table.key)


CHECK_NOT_NULL_SQL = _sql_union([
    f"SELECT '{n}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_rows FROM {_distinct_sql(n)}"
    for n, t in TABLES.items() for c in required_columns(t)])

CHECK_UNIQUE_SQL = _sql_union([
    f"SELECT '{n}' AS table_name, '{','.join(cols)}' AS column_names, "
    f"{' || chr(58) || '.join(f'{c}::VARCHAR' for c in cols)} AS value, "
    f"count(*)::BIGINT AS occurrences "
    f"FROM {_current_sql() if n == 'order_headers' else _distinct_sql(n)} "
    f"WHERE {' AND '.join(f'{c} IS NOT NULL' for c in cols)} "
    f"GROUP BY {', '.join(cols)} HAVING count(*) > 1"
    for n, t in TABLES.items() for cols in unique_column_sets(t)])

CHECK_PREDICATE_SQL = """
SELECT DISTINCT order_item_id, quantity FROM order_items WHERE quantity <= 0
"""

CHECK_FOREIGN_KEYS_SQL = "SELECT DISTINCT * FROM (" + _sql_union([
    f"SELECT '{n}' AS child_table, '{fk.column}' AS child_column, {_key_sql(t)} AS child_key, "
    f"{fk.column}::BIGINT AS missing_value "
    f"FROM {_current_sql() if n == 'order_headers' else _distinct_sql(n)} "
    f"WHERE {fk.column} IS NOT NULL AND {fk.column} NOT IN "
    f"(SELECT {fk.parent_column} FROM {fk.parent} WHERE {fk.parent_column} IS NOT NULL)"
    for n, t in TABLES.items() for fk in t.references]) + ")"

CONFORM_TYPES_SQL = "SELECT DISTINCT * FROM (" + _sql_union([
    f"SELECT '{n}' AS table_name, '{c.name}' AS column_name, {_key_sql(TABLES[n])} AS row_key, "
    f"length(rtrim({c.name}, ' '))::INTEGER AS length, {c.max_length}::INTEGER AS max_length "
    f"FROM {n} WHERE length(rtrim({c.name}, ' ')) > {c.max_length}"
    for n in ["stores", "customers", "ingredients", "menu_items", "order_headers"]
    for c in TABLES[n].columns if c.max_length is not None]) + ")"

ASSIGN_KEYS_SQL = f"""
SELECT order_id, row_number() OVER (ORDER BY order_timestamp, order_id)::BIGINT AS new_key
FROM {_current_sql()}
"""

APPLY_DEFAULTS_SQL = """
SELECT DISTINCT order_id, ingested_at, 'Pending' AS status_a, status AS status_b
FROM order_headers
"""
