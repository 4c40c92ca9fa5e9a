"""Sales reports: revenue per store, top customers, best sellers, order value, hours,
trends, monthly performance, category leaders, ingredient usage and store comparison.

Each report aggregates the large order tables down to their grouping key first
(partial aggregation on the map side), and only then joins the small result to a
dimension. Revenue is exact: ``decimal`` all the way, cast to ``decimal(38,2)``.
Every ``*_SQL`` constant states the same result in DuckDB SQL over tables of the
same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.orders import (
    ORDER_VALUES_CTES, current_orders, distinct_customers, distinct_lines,
    cents_to_money, money, normalized_status, order_values, paid_cents, valid_lines, zero_money)


def revenue_per_store(headers: DataFrame, items: DataFrame, stores: DataFrame) -> DataFrame:
    """Total order value per known store, highest first; stores without orders are absent."""
    per_store = (order_values(headers, items)
                 .groupBy("store_id").agg(F.sum("order_value").alias("total_revenue")))
    return (per_store.join(stores.select("store_id", "city"), "store_id")
            .select("store_id", "city", money("total_revenue").alias("total_revenue"))
            .orderBy(F.desc("total_revenue"), "store_id"))


REVENUE_PER_STORE_SQL = f"""
WITH {ORDER_VALUES_CTES}
SELECT s.store_id, s.city, sum(ov.order_value)::DECIMAL(38,2) AS total_revenue
FROM ov JOIN stores s ON ov.store_id = s.store_id
GROUP BY s.store_id, s.city
ORDER BY total_revenue DESC, s.store_id
"""


def top_customers(headers: DataFrame, items: DataFrame, customers: DataFrame,
                  k: int = 10) -> DataFrame:
    """The k registered customers with the largest total spend, ties by smaller id.

    Guests are removed before ranking; the top-k runs as a bounded take-ordered.
    """
    spend = (order_values(headers, items)
             .filter(F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.sum("order_value").alias("total_spent")))
    people = distinct_customers(customers).select("customer_id", "first_name", "last_name")
    return (spend.join(people, "customer_id")
            .select("customer_id", "first_name", "last_name",
                    money("total_spent").alias("total_spent"))
            .orderBy(F.desc("total_spent"), "customer_id")
            .limit(k))


TOP_CUSTOMERS_SQL = f"""
WITH {ORDER_VALUES_CTES},
people AS (SELECT DISTINCT customer_id, first_name, last_name FROM customers)
SELECT p.customer_id, p.first_name, p.last_name, sum(ov.order_value)::DECIMAL(38,2) AS total_spent
FROM ov JOIN people p ON ov.customer_id = p.customer_id
GROUP BY p.customer_id, p.first_name, p.last_name
ORDER BY total_spent DESC, p.customer_id
LIMIT 10
"""


def item_sales(headers: DataFrame, items: DataFrame, menu: DataFrame) -> DataFrame:
    """Per menu item over valid lines: units and revenue at the price paid.

    Lines are aggregated to one row per item before meeting the menu, so a hot
    item is summed map-side and the join sees one row per item.
    """
    per_item = (valid_lines(items, headers)
                .groupBy("item_id")
                .agg(F.sum("quantity").alias("units"),
                     cents_to_money(F.sum(paid_cents())).alias("revenue")))
    return per_item.join(menu.select("item_id", "name", "category"), "item_id")


def most_popular_item(headers: DataFrame, items: DataFrame, menu: DataFrame) -> DataFrame:
    """The one item with the most units sold; ties go to the smallest item_id."""
    return (item_sales(headers, items, menu)
            .select("item_id", F.col("name").alias("menu_item"),
                    F.col("units").cast("bigint").alias("total_quantity_sold"))
            .orderBy(F.desc("total_quantity_sold"), "item_id")
            .limit(1))


MOST_POPULAR_ITEM_SQL = f"""
WITH {ORDER_VALUES_CTES}
SELECT m.item_id, m.name AS menu_item, sum(l.quantity)::BIGINT AS total_quantity_sold
FROM vlines l JOIN menu_items m ON l.item_id = m.item_id
GROUP BY m.item_id, m.name
ORDER BY total_quantity_sold DESC, m.item_id
LIMIT 1
"""


def average_order_value(headers: DataFrame, items: DataFrame, menu: DataFrame) -> DataFrame:
    """Mean over orders with lines of the order's value at current list prices.

    Lines need a positive quantity, a known order and a known item; the price
    paid is not used, so a missing one does not exclude the line.
    """
    lines = (distinct_lines(items.filter(F.col("quantity") > 0))
             .join(headers.select("order_id"), "order_id", "left_semi")
             .join(menu.select("item_id", "price"), "item_id"))
    per_order = (lines.groupBy("order_id")
                 .agg(F.sum(F.col("quantity") * F.col("price")).alias("list_value")))
    return per_order.agg(
        (F.sum("list_value").cast("double") / F.count(F.lit(1))).alias("average_order_value"))


AVERAGE_ORDER_VALUE_SQL = """
WITH lines AS (
  SELECT DISTINCT * FROM order_items
  WHERE quantity > 0 AND order_id IN (SELECT order_id FROM order_headers)
),
per_order AS (
  SELECT l.order_id, sum(l.quantity * m.price) AS v
  FROM lines l JOIN menu_items m ON l.item_id = m.item_id
  GROUP BY l.order_id
)
SELECT avg(v)::DOUBLE AS average_order_value FROM per_order
"""


def busiest_hours(headers: DataFrame) -> DataFrame:
    """Orders per hour of day (0-23), busiest first; empty hours are absent."""
    return (current_orders(headers)
            .groupBy(F.hour("order_timestamp").alias("order_hour"))
            .agg(F.count(F.lit(1)).alias("total_orders"))
            .orderBy(F.desc("total_orders"), "order_hour"))


BUSIEST_HOURS_SQL = """
WITH cur AS (SELECT DISTINCT ON (order_id) * FROM order_headers ORDER BY order_id, ingested_at DESC)
SELECT hour(order_timestamp)::INTEGER AS order_hour, count(*)::BIGINT AS total_orders
FROM cur GROUP BY 1 ORDER BY total_orders DESC, order_hour
"""


def order_trends(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Orders and revenue per calendar day with the change from the previous day with orders.

    The ``lag`` runs over the per-day aggregate, whose size is bounded by the
    number of calendar days, not by the number of orders.
    """
    daily = (order_values(headers, items)
             .groupBy(F.to_date("order_timestamp").alias("period"))
             .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_value").alias("revenue")))
    w = Window.orderBy("period")
    return (daily.select(
        "period", "orders", money("revenue").alias("revenue"),
        money(F.col("revenue") - F.lag("revenue").over(w)).alias("revenue_change"))
        .orderBy("period"))


ORDER_TRENDS_SQL = f"""
WITH {ORDER_VALUES_CTES},
daily AS (
  SELECT order_timestamp::DATE AS period, count(*)::BIGINT AS orders,
         sum(order_value)::DECIMAL(38,2) AS revenue
  FROM ov GROUP BY 1
)
SELECT period, orders, revenue,
       (revenue - lag(revenue) OVER (ORDER BY period))::DECIMAL(38,2) AS revenue_change
FROM daily ORDER BY period
"""


def sales_performance(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, revenue and mean ticket per calendar month and normalized status."""
    ov = order_values(headers, items)
    return (ov.groupBy(F.trunc(F.to_date("order_timestamp"), "month").alias("month"),
                       normalized_status().alias("status"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_value").alias("revenue"))
            .select("month", "status", "orders", money("revenue").alias("revenue"),
                    (F.col("revenue").cast("double") / F.col("orders")).alias("avg_ticket"))
            .orderBy("month", "status"))


SALES_PERFORMANCE_SQL = f"""
WITH {ORDER_VALUES_CTES},
t AS (
  SELECT date_trunc('month', order_timestamp)::DATE AS month,
         CASE lower(trim(status)) WHEN 'pending' THEN 'Pending' WHEN 'preparing' THEN 'Preparing'
              WHEN 'completed' THEN 'Completed' WHEN 'cancelled' THEN 'Cancelled' END AS status,
         order_value
  FROM ov
)
SELECT month, status, count(*)::BIGINT AS orders, sum(order_value)::DECIMAL(38,2) AS revenue,
       sum(order_value)::DOUBLE / count(*) AS avg_ticket
FROM t GROUP BY month, status ORDER BY month, status
"""


def popular_items(headers: DataFrame, items: DataFrame, menu: DataFrame,
                  k: int = 3) -> DataFrame:
    """Top k items of each category by units (ties by smaller id), with paid revenue.

    The window is partitioned by category over the per-item aggregate, whose
    size is bounded by the menu.
    """
    sold = item_sales(headers, items, menu)
    w = Window.partitionBy("category").orderBy(F.desc("units"), "item_id")
    return (sold.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("category", "item_id", F.col("units").cast("bigint").alias("units"),
                    money("revenue").alias("revenue"), F.col("rank").cast("int").alias("rank"))
            .orderBy("category", "rank"))


POPULAR_ITEMS_SQL = f"""
WITH {ORDER_VALUES_CTES},
per_item AS (
  SELECT m.category, m.item_id, sum(l.quantity)::BIGINT AS units,
         sum(l.quantity * l.price_at_time_of_order)::DECIMAL(38,2) AS revenue
  FROM vlines l JOIN menu_items m ON l.item_id = m.item_id
  GROUP BY m.category, m.item_id
)
SELECT * FROM (
  SELECT category, item_id, units, revenue,
         row_number() OVER (PARTITION BY category ORDER BY units DESC, item_id)::INTEGER AS rank
  FROM per_item) WHERE rank <= 3
ORDER BY category, rank
"""


def ingredient_consumption(headers: DataFrame, items: DataFrame,
                           recipes: DataFrame) -> DataFrame:
    """Per ingredient_id: exact amount consumed by all valid units sold.

    Units are summed per item first; only that small per-item table meets the
    recipe lines, so the join never sees individual order lines.
    """
    units = (valid_lines(items, headers).groupBy("item_id")
             .agg(F.sum("quantity").alias("units")))
    recipe = recipes.dropDuplicates()
    return (units.join(recipe, "item_id")
            .groupBy("ingredient_id")
            .agg(F.sum(F.col("units") * F.col("quantity_required")).alias("used")))


def ingredient_usage(headers: DataFrame, items: DataFrame, recipes: DataFrame,
                     ingredients: DataFrame) -> DataFrame:
    """Amount of each ingredient consumed beside its stock; unused ingredients show 0.00."""
    used = ingredient_consumption(headers, items, recipes)
    return (ingredients.join(used, "ingredient_id", "left")
            .select("ingredient_id", "name", "unit",
                    F.coalesce(money("used"), zero_money()).alias("used"), "stock_quantity")
            .orderBy("ingredient_id"))


INGREDIENT_USAGE_SQL = f"""
WITH {ORDER_VALUES_CTES},
units AS (SELECT item_id, sum(quantity) AS units FROM vlines GROUP BY item_id),
recipe AS (SELECT DISTINCT * FROM item_ingredients),
used AS (
  SELECT r.ingredient_id, sum(u.units * r.quantity_required) AS used
  FROM units u JOIN recipe r ON u.item_id = r.item_id GROUP BY r.ingredient_id
)
SELECT i.ingredient_id, i.name, i.unit, coalesce(u.used, 0)::DECIMAL(38,2) AS used,
       i.stock_quantity
FROM ingredients i LEFT JOIN used u ON i.ingredient_id = u.ingredient_id
ORDER BY i.ingredient_id
"""


def store_comparison(headers: DataFrame, items: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store, idle ones included: orders, revenue, mean ticket, revenue share and rank.

    Share and rank are windows over the store table (one row per store), never
    over orders.
    """
    per_store = (order_values(headers, items).groupBy("store_id")
                 .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_value").alias("revenue")))
    joined = (stores.select("store_id", "city").join(per_store, "store_id", "left")
              .select("store_id", "city",
                      F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
                      F.coalesce(money("revenue"), zero_money()).alias("revenue")))
    everything = Window.partitionBy()
    total = F.sum("revenue").over(everything)
    return (joined.select(
        "store_id", "city", "orders", "revenue",
        F.when(F.col("orders") > 0, F.col("revenue").cast("double") / F.col("orders"))
        .alias("avg_ticket"),
        F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
        .alias("share"),
        F.rank().over(Window.orderBy(F.desc("revenue"))).cast("int").alias("rank"))
        .orderBy("rank", "store_id"))


STORE_COMPARISON_SQL = f"""
WITH {ORDER_VALUES_CTES},
per_store AS (
  SELECT store_id, count(*) AS orders, sum(order_value) AS revenue FROM ov GROUP BY store_id
),
j AS (
  SELECT s.store_id, s.city, coalesce(p.orders, 0)::BIGINT AS orders,
         coalesce(p.revenue, 0)::DECIMAL(38,2) AS revenue
  FROM stores s LEFT JOIN per_store p ON s.store_id = p.store_id
)
SELECT store_id, city, orders, revenue,
       CASE WHEN orders > 0 THEN revenue::DOUBLE / orders END AS avg_ticket,
       CASE WHEN sum(revenue) OVER () <> 0 THEN revenue::DOUBLE / (sum(revenue) OVER ())::DOUBLE END
         AS share,
       (rank() OVER (ORDER BY revenue DESC))::INTEGER AS rank
FROM j ORDER BY rank, store_id
"""
