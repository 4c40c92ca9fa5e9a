"""Reports on single order lines: the flat sales table and margins per item and store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.asof import asof_join
from tillroll.operators.orders import (
    cents_to_money, counted_lines, current_orders, money, normalized_status, paid_amount, paid_cents, zero_money)

COST = "decimal(38,6)"


def sales_extract(headers: DataFrame, items: DataFrame, stores: DataFrame, offsets: DataFrame,
                  menu: DataFrame) -> DataFrame:
    """Every counted line of a known order with its store, category, status, amount and local time.

    Unknown stores, items and customers leave nulls; no line is lost to them.
    """
    orders = current_orders(headers).select("order_id", "store_id", "customer_id", "order_timestamp",
                                            normalized_status().alias("status"))
    minutes = F.make_dt_interval(mins=F.col("utc_offset_minutes"))
    placed = (asof_join(orders, offsets, ["store_id"], "order_timestamp")
              .join(stores.select("store_id", F.trim("city").alias("city")), "store_id", "left")
              .withColumn("local_time", F.col("order_timestamp") + minutes))
    return (counted_lines(items).drop("ingested_at").join(placed, "order_id")
            .join(menu.select("item_id", "category"), "item_id", "left")
            .select("order_item_id", "order_id", "store_id", "city", "customer_id", "item_id", "category",
                    "status", "local_time", "quantity", paid_amount().cast("decimal(21,2)").alias("amount")))


SALES_EXTRACT_SQL = """
WITH cur AS (SELECT DISTINCT ON (order_id) * FROM order_headers ORDER BY order_id, ingested_at DESC),
l AS (SELECT DISTINCT * FROM order_items WHERE quantity > 0 AND price_at_time_of_order IS NOT NULL),
z AS (SELECT DISTINCT * FROM store_utc_offsets),
o AS (SELECT cur.*, z.utc_offset_minutes FROM cur ASOF LEFT JOIN z
      ON cur.store_id = z.store_id AND cur.order_timestamp >= z.valid_from)
SELECT l.order_item_id, l.order_id, o.store_id, trim(s.city) AS city, o.customer_id, l.item_id, m.category,
       CASE lower(trim(o.status)) WHEN 'pending' THEN 'Pending' WHEN 'preparing' THEN 'Preparing'
            WHEN 'completed' THEN 'Completed' WHEN 'cancelled' THEN 'Cancelled' END AS status,
       o.order_timestamp + o.utc_offset_minutes * INTERVAL 1 MINUTE AS local_time,
       l.quantity, (l.quantity * l.price_at_time_of_order)::DECIMAL(21,2) AS amount
FROM l JOIN o ON l.order_id = o.order_id LEFT JOIN stores s ON s.store_id = o.store_id
LEFT JOIN menu_items m ON m.item_id = l.item_id
"""


def item_costs(recipes: DataFrame, costs: DataFrame) -> DataFrame:
    """What one unit of each item costs from ``valid_from`` on, null while an ingredient has no cost.

    An item's cost changes only when a cost of one of its ingredients does, so the recipes are
    priced once for each such moment instead of once for each line sold.
    """
    recipe = recipes.dropDuplicates(["item_id", "ingredient_id"])
    moments = recipe.join(costs.select("ingredient_id", F.col("valid_from").alias("at")), "ingredient_id").select(
        "item_id", "at").distinct()
    priced = asof_join(moments.join(recipe, "item_id"), costs, ["ingredient_id"], "at")
    total = F.sum(F.col("quantity_required") * F.col("unit_cost")).cast("decimal(28,6)")
    return priced.groupBy("item_id", F.col("at").alias("valid_from")).agg(
        F.when(F.count("unit_cost") == F.count("*"), total).alias("item_cost"))


def margin_report(headers: DataFrame, items: DataFrame, recipes: DataFrame, costs: DataFrame) -> DataFrame:
    """Revenue, ingredient cost and margin per menu item and per store, over lines whose cost is known.

    Costs are those at the time of the order. ``uncosted_lines`` counts the lines left out.
    """
    orders = current_orders(headers).select("order_id", "store_id", "order_timestamp")
    sold = counted_lines(items).select("order_id", "item_id", "quantity", "price_at_time_of_order").join(
        orders, "order_id")
    costed = asof_join(sold, item_costs(recipes, costs), ["item_id"], "order_timestamp")
    known = F.col("item_cost").isNotNull()
    sums = costed.groupingSets([["item_id"], ["store_id"]], "item_id", "store_id").agg(
        F.grouping("item_id").alias("_by_store"), F.count("*").alias("lines"),
        F.count(F.when(~known, 1)).alias("uncosted_lines"),
        F.sum(F.when(known, paid_cents())).alias("_cents"),
        F.sum(F.col("quantity") * F.col("item_cost")).cast(COST).alias("_cost"))
    cost = F.coalesce("_cost", F.lit(0).cast(COST))
    revenue = F.coalesce(cents_to_money("_cents"), zero_money())
    return sums.select(F.when(F.col("_by_store") == 1, "store").otherwise("item").alias("level"), "item_id", "store_id",
                       "lines", "uncosted_lines", money(revenue).alias("revenue"), cost.alias("cost"),
                       (revenue.cast(COST) - cost).cast(COST).alias("margin"))


MARGIN_REPORT_SQL = """
WITH cur AS (SELECT DISTINCT ON (order_id) * FROM order_headers ORDER BY order_id, ingested_at DESC),
l AS (SELECT DISTINCT * FROM order_items WHERE quantity > 0 AND price_at_time_of_order IS NOT NULL),
sold AS (SELECT l.*, cur.store_id, cur.order_timestamp FROM l JOIN cur USING (order_id)),
r AS (SELECT DISTINCT * FROM item_ingredients),
k AS (SELECT DISTINCT * FROM ingredient_costs),
parts AS (
  SELECT x.order_item_id, x.quantity_required, k.unit_cost
  FROM (SELECT sold.order_item_id, sold.order_timestamp, r.ingredient_id, r.quantity_required
        FROM sold JOIN r USING (item_id)) x
  ASOF LEFT JOIN k ON x.ingredient_id = k.ingredient_id AND x.order_timestamp >= k.valid_from
),
unit AS (
  SELECT order_item_id, CASE WHEN count(unit_cost) = count(*) THEN sum(quantity_required * unit_cost) END AS c
  FROM parts GROUP BY 1
),
v AS (
  SELECT sold.item_id, sold.store_id, unit.c IS NULL AS uncosted,
         CASE WHEN unit.c IS NOT NULL THEN quantity * price_at_time_of_order END AS revenue,
         quantity * unit.c AS cost
  FROM sold LEFT JOIN unit USING (order_item_id)
)
SELECT CASE WHEN grouping(item_id) = 1 THEN 'store' ELSE 'item' END AS level, item_id, store_id,
       count(*)::BIGINT AS lines, count(*) FILTER (WHERE uncosted)::BIGINT AS uncosted_lines,
       coalesce(sum(revenue), 0)::DECIMAL(38,2) AS revenue, coalesce(sum(cost), 0)::DECIMAL(38,6) AS cost,
       (coalesce(sum(revenue), 0) - coalesce(sum(cost), 0))::DECIMAL(38,6) AS margin
FROM v GROUP BY GROUPING SETS ((item_id), (store_id))
"""
