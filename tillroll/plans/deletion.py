"""Deleting rows of any stored table, following the references that the model declares.

What a reference demands is data in :mod:`tillroll.model`: its children refuse the delete,
go with their parent, or lose the reference.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.model import TABLES, spec
from tillroll.sources.tables import save_tables, written


@dataclass(frozen=True)
class Deletion:
    """What one request selected, and what became of the rows that refer to it."""

    selected: int
    refused: bool
    removed_children: int = 0
    cleared: int = 0


def _referring(stored: dict[str, DataFrame], parent: str, gone: DataFrame):
    """Each reference to a table, strictest first, with the keys of the rows that refer to deleted ones."""
    references = [(t, fk) for t in TABLES.values() for fk in t.references if spec(fk.parent).target == parent]
    for t, fk in sorted(references, key=lambda r: r[1].on_delete != "restrict"):
        parents = gone.select(F.col(fk.parent_column).alias(fk.column))
        yield t, fk, stored[t.target].join(parents, fk.column, "left_semi").select(*t.key)


def delete_rows(spark: SparkSession, database: str, table: str, condition: str) -> Deletion:
    """Delete the rows of a stored table for which an SQL condition is true.

    The condition may look at other tables of the database in a subquery. If any reference
    restricts the delete, also one to rows that would go with their parent, nothing changes.
    Otherwise all changed tables are written before the first of them is replaced.
    """
    stored = {t.target: spark.table(f"{database}.{t.target}") for t in TABLES.values()}
    chosen = written(stored[table].where(condition).select(*spec(table).key), "deleted-keys")
    selected = chosen.count()
    gone, cleared, open_tables = {table: [chosen]}, {}, [(table, chosen)]
    while open_tables:
        parent, keys = open_tables.pop()
        for t, fk, hits in _referring(stored, parent, keys):
            if fk.on_delete == "restrict":
                if not hits.isEmpty():
                    return Deletion(selected, refused=True)
                continue
            hits = written(hits, "referring-keys")
            if fk.on_delete == "cascade":
                gone.setdefault(t.target, []).append(hits)
                open_tables.append((t.target, hits))
            else:
                cleared.setdefault(t.target, []).append((fk.column, hits))
    after: dict[str, DataFrame] = {}
    for name, changes in cleared.items():
        for column, hits in changes:
            rows = after.get(name, stored[name])
            marked = rows.join(hits.withColumn("_cleared", F.lit(True)), list(spec(name).key), "left")
            after[name] = marked.withColumn(column, F.when(F.col("_cleared").isNull(), F.col(column))).select(*rows.columns)
    for name, parts in gone.items():
        for keys in parts:
            rows = after.get(name, stored[name])
            after[name] = rows.join(keys, list(spec(name).key), "left_anti").select(*rows.columns)
    if selected:
        save_tables(spark, database, after)
    return Deletion(selected, False, sum(k.count() for name, parts in gone.items() if name != table for k in parts),
                    sum(hits.count() for changes in cleared.values() for _, hits in changes))
