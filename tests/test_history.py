"""Reports on lines, versions and merged records, typed loads and deletes by reference."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tests.conftest import assert_matches_sql, assert_same_rows
from tillroll import jobs
from tillroll.model import MENU_ITEMS, ORDER_HEADERS, TABLES
from tillroll.operators import history, lines
from tillroll.operators.asof import asof_join
from tillroll.plans import text_load
from tillroll.plans.deletion import Deletion, delete_rows
from tillroll.session import fresh_dir
from tillroll.sources import tables
from tillroll.sources.feeds import read_feed

CASES = [
    (jobs.sales_extract, lines.SALES_EXTRACT_SQL),
    (jobs.margin_report, lines.MARGIN_REPORT_SQL),
    (jobs.order_history, history.ORDER_HISTORY_SQL),
    (jobs.month_close_restatement, history.MONTH_CLOSE_RESTATEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


def test_asof_join_takes_the_version_in_force(spark):
    day = datetime
    versions = spark.createDataFrame(
        [("a", day(2024, 1, 5), 1), ("a", day(2024, 1, 9), 2), ("a", day(2024, 1, 9), 2), ("a", day(2025, 3, 1), 3),
         ("b", day(2030, 1, 1), 9)], "k string, valid_from timestamp_ntz, v int")
    times = [("a", day(2023, 12, 31), None), ("a", day(2024, 1, 5), 1), ("a", day(2024, 1, 8, 23), 1),
             ("a", day(2024, 1, 9), 2), ("a", day(2025, 2, 28), 2), ("a", day(2025, 3, 1), 3), ("a", day(2099, 1, 1), 3),
             ("b", day(2024, 1, 1), None), ("c", day(2024, 1, 1), None), (None, day(2024, 1, 1), None)]
    rows = spark.createDataFrame([t[:2] for t in times], "k string, t timestamp_ntz")
    assert_same_rows([tuple(r) for r in asof_join(rows, versions, ["k"], "t").collect()], times)
    none = asof_join(rows, versions.limit(0), ["k"], "t")
    assert none.count() == len(times) and none.where("v is not null").isEmpty()


def test_month_is_restated_by_late_and_changed_orders(spark):
    # Made-up orders: 1 moves from store 1 to 2 after January closed, 2 arrives only in February.
    t = datetime
    headers = spark.createDataFrame(
        [(1, None, 1, t(2025, 1, 9), Decimal(0), "Pending", t(2025, 1, 9)), (1, None, 2, t(2025, 1, 9), Decimal(0), "Completed", t(2025, 2, 1)),
         (2, None, 1, t(2025, 1, 31), Decimal(0), None, t(2025, 2, 2))], ORDER_HEADERS.schema)
    items = spark.createDataFrame(
        [(1, 1, 1, 2, Decimal("1.50"), t(2025, 1, 9)), (2, 1, 1, 1, Decimal("4.00"), t(2025, 2, 3)), (3, 2, 1, 0, Decimal("9.00"), t(2025, 2, 3))],
        TABLES["order_items"].schema)
    got = {r["store_id"]: tuple(map(float, r[2:])) for r in history.month_close_restatement(headers, items).collect()}
    assert got == {1: (1, 3.0, 1, 0.0, -3.0), 2: (0, 0.0, 1, 7.0, 7.0)}


def test_merged_customers_add_up(spark, sf001):
    got = jobs.merge_duplicate_customers(spark, sf001)
    customers = read_feed(spark, sf001, "customers").select("customer_id").distinct()
    assert got.agg({"merged_records": "sum"}).first()[0] == customers.count() > got.count()
    known = read_feed(spark, sf001, "order_headers").join(customers, "customer_id", "left_semi")
    assert got.agg({"orders": "sum"}).first()[0] == known.select("order_id").distinct().count()


def test_records_hold_each_order_once(spark, sf001):
    records = jobs.customer_data_export(spark, sf001).selectExpr("customer_id", "email", "inline_outer(orders)")
    held = records.where("order_id is not null")
    assert held.count() == held.select("order_id").distinct().count() > 0
    assert records.where("email like '%@%' and email not like '%*%' and instr(email, '@') > 2").isEmpty()
    assert held.selectExpr("inline(lines)").count() > held.count()


@pytest.fixture
def store(spark):
    """Two orders of one customer at one store; item 2 has a recipe but was never sold."""
    rows = {
        "stores": [(1, "x", "y", "1", None), (2, "x", "y", "2", None)], "customers": [(7, "a", "b", "c", "d", None)],
        "ingredients": [(1, "flour", Decimal(1), "kg"), (2, "salt", None, "kg")],
        "menu_items": [(1, "p", "Pizza", None, Decimal(9)), (2, "q", "Pizza", None, Decimal(9))],
        "item_ingredients": [(1, 1, Decimal(1)), (2, 1, Decimal(1)), (2, 2, Decimal(1))],
        "orders": [(1, 7, 1, datetime(2025, 1, 1), Decimal(1), "x"), (2, 7, 1, datetime(2025, 2, 1), Decimal(1), "x"),
                   (3, None, 1, datetime(2025, 2, 1), Decimal(1), "x")],
        "order_items": [(1, 1, 1, 1, Decimal(1)), (2, 2, 1, 1, Decimal(1)), (3, 2, 1, 1, Decimal(1))]}
    database = tables.new_database(spark, "delete-test")
    tables.save_tables(spark, database, {
        t.target: spark.createDataFrame(rows[t.target], ", ".join(f"{c} {t.column(c).dtype.simpleString()}" for c in t.target_columns))
        for t in TABLES.values()})
    return database


def test_deletes_follow_references(spark, store):
    def count(table):
        return spark.table(f"{store}.{table}").count()

    assert delete_rows(spark, store, "stores", "store_id > 0") == Deletion(2, refused=True)
    assert delete_rows(spark, store, "ingredients", "stock_quantity is null") == Deletion(1, refused=True)
    assert delete_rows(spark, store, "menu_items", "category = 'Pizza'") == Deletion(2, refused=True)
    assert (count("stores"), count("menu_items")) == (2, 2)
    assert delete_rows(spark, store, "menu_items", "item_id = 2") == Deletion(1, False, removed_children=2)
    assert count("item_ingredients") == 1
    assert delete_rows(spark, store, "customers", "customer_id = 7") == Deletion(1, False, cleared=2)
    assert spark.table(f"{store}.orders").where("customer_id is null").count() == 3
    assert delete_rows(spark, store, "orders", "order_id = 2") == Deletion(1, False, removed_children=2)
    assert (count("orders"), count("order_items")) == (2, 1)
    assert delete_rows(spark, store, "orders", "order_id = 99") == Deletion(0, False)
    assert delete_rows(spark, store, "stores", "store_id = 2") == Deletion(1, False)


def test_text_is_typed_or_set_aside(spark):
    # Made-up export with values that a typed column cannot hold.
    texts = [("1", "Soup", "Sides", None, "4.005"), (" 2 ", "Tea", "Drinks", "Small", "-4.005"), ("3.0", "x", "y", None, "1"),
             ("4", "x" * 151, "y", None, "1e2"), ("5", "x  ", "y", None, "99999999.995"), ("6", "a,\"b\"", "y", None, None)]
    path, database = fresh_dir(spark, "text-test"), tables.new_database(spark, "text-test")
    spark.createDataFrame(texts, "item_id string, name string, category string, size string, price string").write.option(
        "header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("escape", '"').csv(path)
    text_load.load_text(spark, path, MENU_ITEMS, database)
    good = {r["item_id"]: (r["name"], r["price"]) for r in spark.table(f"{database}.menu_items").collect()}
    assert good == {1: ("Soup", Decimal("4.01")), 2: ("Tea", Decimal("-4.01")), 6: ("a,\"b\"", None)}
    bad = {(r["rejected_column"], r["rejected_value"]) for r in text_load.loaded_rows(spark, database, MENU_ITEMS).collect()}
    assert bad == {(None, None), ("item_id", "3.0"), ("name", "x" * 151), ("price", "99999999.995")}
