"""Appending batches to stored tables: results, and the laws that a repeated batch must keep."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_rows
from tillroll import jobs
from tillroll.plans import append
from tillroll.plans.append import APPENDED_LINES_SQL
from tillroll.sources import tables
from tillroll.sources.feeds import read_feed


def test_appended_lines_match_sql(spark, sf001):
    got = [tuple(r) for r in jobs.append_orders(spark, sf001).collect()]
    assert_same_rows(got, duck_rows(APPENDED_LINES_SQL, sf001))
    assert {r[4] for r in got} == {1, 2}


def test_repeated_batch_changes_nothing(spark, sf0001):
    orders, lines = append.batched_orders(read_feed(spark, sf0001, "order_headers"),
                                          read_feed(spark, sf0001, "order_items"), "2025-07-01")
    database = tables.new_database(spark, "repeat-test")

    def stored():
        return {t: sorted(map(str, tables.stored_rows(spark, database, t).collect())) for t in ("orders", "order_items")}

    early, early_lines = orders.where("batch = 1"), lines.where("batch = 1")
    append.append_orders(spark, database, early, early_lines)
    once = stored()
    append.append_orders(spark, database, early, early_lines)
    assert stored() == once
    # A batch that holds stored rows beside new ones adds the new ones only, keys without gaps.
    append.append_orders(spark, database, orders, lines)
    keys = sorted(r[0] for r in tables.stored_rows(spark, database, "order_items").select("line_key").collect())
    assert keys == list(range(1, lines.count() + 1))
    assert set(once["orders"]) < set(stored()["orders"])


def test_numbering_takes_no_join_of_the_rows(spark):
    stored = spark.createDataFrame([(7,)], "line_key long")
    rows = spark.range(0, 3000, 3, 5).selectExpr("(id * 7) % 3000 as order_item_id", "id as order_id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = append._numbered(rows, ["order_item_id"], "line_key", stored)
        assert "SortMergeJoin" not in numbered._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    got = sorted((r["order_item_id"], r["line_key"]) for r in numbered.collect())
    assert [k for _, k in got] == list(range(8, 1008)) and len({i for i, _ in got}) == 1000


def _customers(spark, rows):
    # Made-up contacts that collide once they are masked.
    return spark.createDataFrame(rows, "customer_id long, first_name string, last_name string, email string, "
                                       "phone_number string, created_at timestamp_ntz")


def test_contacts_stay_unique_across_batches(spark):
    first = _customers(spark, [(1, "A", "A", "abc@x.example", "12345678", None), (2, "B", "B", "axy@x.example", "99995678", None),
                               (3, "C", "C", None, None, None), (4, "D", "D", "nobody", "n/a", None),
                               (5, "E", "E", "nobody+1000", "12", None)])
    second = _customers(spark, [(6, "F", "F", "azz@x.example", "00005678", None), (7, "G", "G", "nobody", "n/a", None),
                                (7, "G", "G", "nobody", "n/a", None), (8, "H", "H", "nobody+1001", "34", None),
                                (9, "I", "I", "", "", None), (10, "J", "J", "", "", None)])
    database = tables.new_database(spark, "customers-test")
    append.append_customers(spark, database, first)
    before = {r["customer_id"]: r for r in tables.stored_rows(spark, database, "customers").collect()}
    for _ in range(2):
        append.append_customers(spark, database, second)
    rows = {r["customer_id"]: r for r in tables.stored_rows(spark, database, "customers").collect()}
    assert set(rows) == set(range(1, 11)) and tables.stored_rows(spark, database, "customers").count() == 10
    assert all(rows[k] == before[k] for k in before)
    for contact in ("email", "phone_number"):
        values = [r[contact] for r in rows.values() if r[contact] is not None]
        assert len(values) == len(set(values))
    assert (rows[1]["email"], rows[1]["phone_number"]) == ("a**@x.example", "****5678")
    assert rows[3]["email"] is None and rows[4]["phone_number"] == "n/a" and rows[8]["email"] == "nobody+1001"
    assert rows[2]["email"].startswith("a**+") and rows[7]["phone_number"].startswith("n/a1")


def test_appended_customers_cover_the_feed(spark, sf001):
    got = jobs.append_customers(spark, sf001)
    feed = read_feed(spark, sf001, "customers")
    assert got.count() == feed.select("customer_id").distinct().count()
    for contact in ("email", "phone_number"):
        assert got.where(F.col(contact).isNotNull()).groupBy(contact).count().where("count > 1").isEmpty()
    assert got.select("batch").distinct().count() == 2
