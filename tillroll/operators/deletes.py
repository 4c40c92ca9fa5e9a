"""Deletes with the declared referential actions: cascade, set null and restrict.

* Deleting an order removes its lines (cascade); deleting a menu item removes its
  recipe lines (cascade).
* Deleting a customer turns their orders into guest orders (set null).
* A store, ingredient or menu item that is still referenced cannot be deleted
  (restrict); a refused request changes nothing.

Deleted keys are applied with anti-joins and flag joins against distinct key
sets, so a child table is scanned once whatever the number of deleted parents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.orders import (
    HEADER_COLUMNS, LINE_COLUMNS, current_orders, distinct_customers, distinct_lines, is_cancelled)


def cancelled_order_ids(headers: DataFrame) -> DataFrame:
    """order_ids whose current version is cancelled."""
    return current_orders(headers).filter(is_cancelled()).select("order_id")


def delete_orders_cascade(headers: DataFrame, items: DataFrame,
                          deleted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current orders and distinct lines without the deleted orders and their lines."""
    orders = current_orders(headers).join(deleted, "order_id", "left_anti")
    lines = distinct_lines(items).join(deleted, "order_id", "left_anti")
    return orders.select(*HEADER_COLUMNS), lines.select(*LINE_COLUMNS)


DELETE_ORDERS_CASCADE_SQL = """
WITH cur AS (SELECT DISTINCT ON (order_id) * FROM order_headers ORDER BY order_id, ingested_at DESC),
gone AS (SELECT order_id FROM cur WHERE lower(trim(status)) = 'cancelled')
SELECT * FROM (SELECT DISTINCT * FROM order_items) WHERE order_id NOT IN (SELECT order_id FROM gone)
"""


def delete_customers_set_null(customers: DataFrame, headers: DataFrame,
                              erased: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customers without the erased ones, and current orders with their references cleared."""
    kept = distinct_customers(customers).join(erased, "customer_id", "left_anti")
    flags = erased.distinct().withColumn("_erased", F.lit(True))
    orders = (current_orders(headers).join(flags, "customer_id", "left")
              .withColumn("customer_id",
                          F.when(F.col("_erased"), F.lit(None).cast("bigint"))
                          .otherwise(F.col("customer_id")))
              .select(*HEADER_COLUMNS))
    return kept.select(*customers.columns), orders


def customers_created_before(customers: DataFrame, cutoff: str) -> DataFrame:
    """customer_ids whose created_at is before ``cutoff`` (a null created_at is kept)."""
    return (customers.filter(F.col("created_at") < F.lit(cutoff).cast("timestamp_ntz"))
            .select("customer_id").distinct())


DELETE_CUSTOMERS_SET_NULL_SQL = """
WITH cur AS (SELECT DISTINCT ON (order_id) * FROM order_headers ORDER BY order_id, ingested_at DESC),
gone AS (SELECT DISTINCT customer_id FROM customers WHERE created_at < TIMESTAMP '2023-07-01 00:00:00')
SELECT order_id, CASE WHEN customer_id IN (SELECT customer_id FROM gone) THEN NULL ELSE customer_id END
  AS customer_id
FROM cur
"""


def _reference_counts(parents: DataFrame, parent_key: str, table_name: str,
                      refs: DataFrame) -> DataFrame:
    per_key = refs.groupBy(F.col("_ref").alias(parent_key)).agg(F.count(F.lit(1)).alias("_n"))
    return (parents.select(parent_key).join(per_key, parent_key, "left")
            .select(F.lit(table_name).alias("table_name"), F.col(parent_key).alias("id"),
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("referencing_rows"))
            .withColumn("refused", F.col("referencing_rows") > 0))


def deletion_guard(stores: DataFrame, ingredients: DataFrame, menu: DataFrame,
                   recipes: DataFrame, headers: DataFrame, items: DataFrame) -> DataFrame:
    """For every store, ingredient and menu item: referencing rows and whether a delete is refused.

    Recipe lines cascade from menu items, so they do not protect an item.
    """
    store_refs = headers.select("order_id", F.col("store_id").alias("_ref")).distinct()
    ingredient_refs = recipes.select("item_id", F.col("ingredient_id").alias("_ref")).distinct()
    item_refs = items.select("order_item_id", F.col("item_id").alias("_ref")).distinct()
    return (_reference_counts(stores, "store_id", "stores", store_refs)
            .unionByName(_reference_counts(ingredients, "ingredient_id", "ingredients",
                                           ingredient_refs))
            .unionByName(_reference_counts(menu, "item_id", "menu_items", item_refs)))


DELETION_GUARD_SQL = """
WITH s AS (SELECT store_id AS id, count(*) AS n FROM (SELECT DISTINCT order_id, store_id FROM order_headers) GROUP BY 1),
g AS (SELECT ingredient_id AS id, count(*) AS n FROM (SELECT DISTINCT item_id, ingredient_id FROM item_ingredients) GROUP BY 1),
m AS (SELECT item_id AS id, count(*) AS n FROM (SELECT DISTINCT order_item_id, item_id FROM order_items) GROUP BY 1)
SELECT 'stores' AS table_name, store_id AS id, coalesce(n, 0)::BIGINT AS referencing_rows, coalesce(n, 0) > 0 AS refused
FROM stores LEFT JOIN s ON store_id = s.id
UNION ALL
SELECT 'ingredients', ingredient_id, coalesce(n, 0)::BIGINT, coalesce(n, 0) > 0
FROM ingredients LEFT JOIN g ON ingredient_id = g.id
UNION ALL
SELECT 'menu_items', item_id, coalesce(n, 0)::BIGINT, coalesce(n, 0) > 0
FROM menu_items LEFT JOIN m ON item_id = m.id
"""


def retire_menu_items(menu: DataFrame, recipes: DataFrame, items: DataFrame,
                      sold_since: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete menu items with no order line ingested on or after ``sold_since``.

    A requested item still on any order line is refused and nothing of it
    changes; otherwise it goes, with its recipe lines. Returns (outcomes, menu
    after, recipe lines after).
    """
    since = F.lit(sold_since).cast("timestamp_ntz")
    usage = (items.select("order_item_id", "item_id", "ingested_at").distinct()
             .groupBy("item_id")
             .agg(F.count(F.lit(1)).alias("order_lines"),
                  F.max(F.when(F.col("ingested_at") >= since, 1)).alias("_recent")))
    recipe = recipes.select("item_id", "ingredient_id").distinct()
    recipe_counts = recipe.groupBy("item_id").agg(F.count(F.lit(1)).alias("_recipe_lines"))
    requested = (menu.select("item_id").join(usage, "item_id", "left")
                 .filter(F.col("_recent").isNull())
                 .withColumn("order_lines", F.coalesce("order_lines", F.lit(0)).cast("bigint")))
    outcomes = (requested.join(recipe_counts, "item_id", "left")
                .select("item_id",
                        F.when(F.col("order_lines") > 0, "refused").otherwise("deleted")
                        .alias("outcome"),
                        "order_lines",
                        F.when(F.col("order_lines") > 0, 0)
                        .otherwise(F.coalesce("_recipe_lines", F.lit(0))).cast("bigint")
                        .alias("recipe_lines_removed")))
    deleted = outcomes.filter(F.col("outcome") == "deleted").select("item_id")
    menu_after = menu.join(deleted, "item_id", "left_anti").select(*menu.columns)
    recipes_after = recipes.join(deleted, "item_id", "left_anti").select(*recipes.columns)
    return outcomes, menu_after, recipes_after


DELETE_MENU_ITEMS_SQL = """
WITH u AS (
  SELECT item_id, count(*) AS n,
         max(CASE WHEN ingested_at >= TIMESTAMP '2025-07-01 00:00:00' THEN 1 END) AS recent
  FROM (SELECT DISTINCT order_item_id, item_id, ingested_at FROM order_items) GROUP BY item_id
),
r AS (SELECT item_id, count(*) AS n FROM (SELECT DISTINCT item_id, ingredient_id FROM item_ingredients) GROUP BY item_id),
req AS (
  SELECT m.item_id, coalesce(u.n, 0) AS order_lines
  FROM menu_items m LEFT JOIN u ON m.item_id = u.item_id WHERE u.recent IS NULL
)
SELECT req.item_id, CASE WHEN order_lines > 0 THEN 'refused' ELSE 'deleted' END AS outcome,
       order_lines::BIGINT AS order_lines,
       (CASE WHEN order_lines > 0 THEN 0 ELSE coalesce(r.n, 0) END)::BIGINT AS recipe_lines_removed
FROM req LEFT JOIN r ON req.item_id = r.item_id
"""
