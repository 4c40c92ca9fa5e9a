"""Line-level reports: basket sizes, price drift against the menu, and the
per-line price lookup with amounts at the price paid and at list price.

The menu is a dimension; joins to it are left to the planner, which broadcasts it
when its measured size is under the broadcast threshold and otherwise shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.orders import ORDER_VALUES_CTES, distinct_lines, order_values


def basket_size_histogram(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Number of orders per count of valid lines (0 included), with mean units per order."""
    ov = order_values(headers, items)
    return (ov.groupBy(F.col("lines").cast("int").alias("lines"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 (F.sum("units").cast("double") / F.count(F.lit(1))).alias("avg_units"))
            .orderBy("lines"))


BASKET_SIZE_HISTOGRAM_SQL = f"""
WITH {ORDER_VALUES_CTES}
SELECT lines::INTEGER AS lines, count(*)::BIGINT AS orders, sum(units)::DOUBLE / count(*) AS avg_units
FROM ov GROUP BY 1 ORDER BY 1
"""


def priced_lines(items: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct lines with a known price paid and a known item, beside the list price."""
    lines = distinct_lines(items.filter(F.col("price_at_time_of_order").isNotNull()))
    return lines.join(menu.select("item_id", F.col("price").alias("list_price")), "item_id")


def price_drift(items: DataFrame, menu: DataFrame) -> DataFrame:
    """Per item: lines and the min, mean and max of price paid / list price."""
    lines = priced_lines(items, menu).filter(F.col("list_price") != 0)
    ratio = F.col("price_at_time_of_order").cast("double") / F.col("list_price").cast("double")
    return (lines.groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.min(ratio).alias("min_ratio"),
                 F.avg(ratio).alias("avg_ratio"), F.max(ratio).alias("max_ratio")))


PRICE_DRIFT_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items WHERE price_at_time_of_order IS NOT NULL),
r AS (
  SELECT l.item_id, price_at_time_of_order::DOUBLE / m.price::DOUBLE AS ratio
  FROM l JOIN menu_items m ON l.item_id = m.item_id WHERE m.price <> 0
)
SELECT item_id, count(*)::BIGINT AS lines, min(ratio) AS min_ratio, avg(ratio) AS avg_ratio,
       max(ratio) AS max_ratio
FROM r GROUP BY item_id
"""


def price_lookup(items: DataFrame, menu: DataFrame) -> DataFrame:
    """Each line with its current list price and exact amounts at paid and list price."""
    return priced_lines(items, menu).select(
        "order_item_id", "item_id", "quantity",
        F.col("price_at_time_of_order").alias("price_paid"), "list_price",
        (F.col("quantity") * F.col("price_at_time_of_order")).alias("amount_paid"),
        (F.col("quantity") * F.col("list_price")).alias("amount_list"))


PRICE_LOOKUP_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items WHERE price_at_time_of_order IS NOT NULL)
SELECT l.order_item_id, l.item_id, l.quantity, l.price_at_time_of_order AS price_paid,
       m.price AS list_price,
       (l.quantity * l.price_at_time_of_order)::DECIMAL(21,2) AS amount_paid,
       (l.quantity * m.price)::DECIMAL(21,2) AS amount_list
FROM l JOIN menu_items m ON l.item_id = m.item_id
"""
