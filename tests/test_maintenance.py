"""Maintenance, delete and layout jobs: SQL statements of their results and their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tillroll import jobs
from tillroll.session import fresh_dir
from tillroll.sources import tables, writers
from tillroll.sources.feeds import read_feed


def test_failed_write_changes_no_table(spark):
    database = tables.new_database(spark, "store-test")
    first = spark.range(3).withColumnRenamed("id", "order_id")
    tables.save_tables(spark, database, {"orders": first, "order_items": first})
    # A later change whose second table fails: both tables stay as they were.
    bad = spark.range(2).select(F.raise_error(F.lit("boom")).alias("order_id"))
    with pytest.raises(Exception):
        tables.save_tables(spark, database, {"orders": spark.range(9).withColumnRenamed("id", "order_id"),
                                             "order_items": bad})
    assert spark.table(f"{database}.orders").count() == 3
    assert spark.table(f"{database}.order_items").count() == 3


def test_table_is_replaced_by_rows_read_from_it(spark):
    database = tables.new_database(spark, "replace-test")
    tables.save_tables(spark, database, {"t": spark.range(5)})
    tables.save_tables(spark, database, {"t": spark.table(f"{database}.t").where("id > 2")})
    assert sorted(r[0] for r in spark.table(f"{database}.t").collect()) == [3, 4]


def test_clustered_tables_share_buckets(spark, sf001):
    lines = jobs.clustered_write(spark, sf001, lines_per_bucket=20_000)
    name = [t for t in spark.catalog.listTables() if t.name.startswith("order_items_by_order_")]
    orders_name = name[0].name.replace("order_items_by_order_", "orders_by_order_")
    joined = lines.hint("merge").join(spark.table(orders_name), "order_id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan
    plain = spark.read.parquet(*lines.inputFiles()).hint("merge").join(spark.table(orders_name), "order_id")
    assert "Exchange hashpartitioning" in plain._jdf.queryExecution().executedPlan().toString()
    assert len(lines.inputFiles()) == 4


def test_write_by_day_replaces_only_rewritten_dates(spark, sf001):
    h = read_feed(spark, sf001, "order_headers").select("order_id", "order_timestamp")
    root = fresh_dir(spark, "by-day-test")
    writers.write_by_day(h, f"{root}/t", "order_timestamp")
    before = spark.read.parquet(f"{root}/t").groupBy("order_date").count().collect()
    one_day = h.filter(F.to_date("order_timestamp") == "2025-03-01").limit(1)
    writers.write_by_day(one_day, f"{root}/t", "order_timestamp")
    after = {r[0]: r[1] for r in spark.read.parquet(f"{root}/t").groupBy("order_date").count()
             .collect()}
    expected = {r[0]: r[1] for r in before}
    expected[one_day.select(F.to_date("order_timestamp")).first()[0]] = 1
    assert_same_rows(sorted(after.items()), sorted(expected.items()))


def test_reset_tables_is_repeatable(spark):
    from tillroll.model import TABLES
    from tillroll.sources.catalog import reset_tables
    root = fresh_dir(spark, "catalog-test")
    for _ in range(2):
        names = reset_tables(spark, "orders_test", f"{root}/tables")
        assert spark.table("orders_test.stores").count() == 0
        spark.sql("INSERT INTO orders_test.stores (store_id) VALUES (1)")
    reset_tables(spark, "orders_test", f"{root}/tables")
    assert names == [t.target for t in TABLES.values()]
    for t in TABLES.values():
        table = spark.table(f"orders_test.{t.target}")
        assert table.count() == 0
        assert [f.name for f in table.schema.fields] == t.target_columns
        assert [f.dataType for f in table.schema.fields] == \
            [t.column(c).dtype for c in t.target_columns]


def test_drifted_part_file_rejects_the_feed(spark, sf001):
    from tillroll.sources.feeds import check_feed_schema
    root = fresh_dir(spark, "feed-test")
    stores = read_feed(spark, sf001, "stores")
    stores.limit(2).write.parquet(f"{root}/stores.parquet")
    assert check_feed_schema(spark, root, "stores") is None
    stores.limit(2).drop("city").write.mode("append").parquet(f"{root}/stores.parquet")
    assert check_feed_schema(spark, root, "stores") == "columns differ"


def test_contact_keys_hold_no_contact(spark, sf001):
    from tillroll.operators.identity import contact_keys
    keys = contact_keys(read_feed(spark, sf001, "customers"))
    assert keys.count() > 0 and keys.where("length(key) <> 64 or key like '%@%'").count() == 0
