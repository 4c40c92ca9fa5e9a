"""Approximate and exact distribution reports per store and item.

* Distinct customers per store use HyperLogLog++ (``approx_count_distinct``): a
  fixed-size sketch per store, merged across tasks, independent of row order.
* Order-value quantiles per store use Spark's Greenwald-Khanna style
  ``percentile_approx`` with a stated accuracy: rank error at most n / accuracy.
* Heavy-hitter items by units are found from per-item sums; the menu bounds the
  number of items, so memory stays bounded by the menu, not by the order lines.
* Value anomalies use exact quartiles from range-partitioned prefix sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.orders import (
    ORDER_VALUES_CTES, current_orders, known_store_orders, money, order_values, valid_lines)
from tillroll.operators.ranking import group_quantile_values


def approx_distinct_customers_per_store(headers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null customer_ids per store_id (relative std. error ``rsd``)."""
    return (current_orders(headers).groupBy("store_id")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("approx_customers")))


APPROX_DISTINCT_CUSTOMERS_PER_STORE_SQL = """
WITH cur AS (SELECT DISTINCT ON (order_id) * FROM order_headers ORDER BY order_id, ingested_at DESC)
SELECT store_id, count(DISTINCT customer_id)::DOUBLE AS approx_customers FROM cur GROUP BY store_id
"""


def _valued_orders(headers: DataFrame, items: DataFrame, stores: DataFrame) -> DataFrame:
    """Current orders of known stores with at least one valid line, with their value."""
    return known_store_orders(order_values(headers, items), stores).filter(F.col("lines") > 0)


def approx_order_value_quantiles(headers: DataFrame, items: DataFrame, stores: DataFrame,
                                 accuracy: int = 10_000) -> DataFrame:
    """Per known store: orders with lines, and estimated p50, p90 and p99 order value."""
    v = _valued_orders(headers, items, stores)
    q = F.percentile_approx("order_value", [0.5, 0.9, 0.99], accuracy)
    return (v.groupBy("store_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("store_id", "orders",
                    *[F.col("_q")[i].cast("double").alias(n)
                      for i, n in enumerate(("p50", "p90", "p99"))]))


APPROX_ORDER_VALUE_QUANTILES_SQL = f"""
WITH {ORDER_VALUES_CTES},
v AS (SELECT store_id, order_value FROM ov WHERE lines > 0 AND store_id IN (SELECT store_id FROM stores)),
r AS (SELECT store_id, order_value, row_number() OVER (PARTITION BY store_id ORDER BY order_value) AS pos,
             count(*) OVER (PARTITION BY store_id) AS n FROM v)
SELECT store_id, any_value(n)::BIGINT AS orders,
  max(CASE WHEN pos = ceil(0.5 * n) THEN order_value END)::DOUBLE AS p50,
  max(CASE WHEN pos = ceil(0.9 * n) THEN order_value END)::DOUBLE AS p90,
  max(CASE WHEN pos = ceil(0.99 * n) THEN order_value END)::DOUBLE AS p99
FROM r GROUP BY store_id
"""


def approx_top_items(headers: DataFrame, items: DataFrame, menu: DataFrame,
                     min_share: float = 0.02) -> DataFrame:
    """Items whose share of all units sold is at least ``min_share``, with their units.

    Units are summed per item with map-side partial aggregation; the total and the
    share are computed over that per-item table, whose size the menu bounds.
    """
    per_item = (valid_lines(items, headers).join(menu.select("item_id"), "item_id", "left_semi")
                .groupBy("item_id").agg(F.sum("quantity").alias("units")))
    total = F.sum("units").over(Window.partitionBy())
    return (per_item.withColumn("_share", F.col("units") / total)
            .filter(F.col("_share") >= min_share)
            .select("item_id", F.col("units").cast("double").alias("est_units")))


APPROX_TOP_ITEMS_SQL = f"""
WITH {ORDER_VALUES_CTES},
u AS (SELECT item_id, sum(quantity) AS units FROM vlines WHERE item_id IN (SELECT item_id FROM menu_items)
      GROUP BY item_id)
SELECT item_id, units::DOUBLE AS est_units FROM u WHERE units >= 0.02 * (SELECT sum(units) FROM u)
"""


def order_value_anomalies(headers: DataFrame, items: DataFrame, stores: DataFrame,
                          k: float = 3.0) -> DataFrame:
    """Orders whose value exceeds Q3 + k (Q3 - Q1) of their store's orders with lines.

    Q1 and Q3 are the exact values at positions ceil(n/4) and ceil(3n/4).
    """
    v = _valued_orders(headers, items, stores).select("order_id", "store_id", "order_value")
    quartiles = group_quantile_values(v, "store_id", "order_value", {"q1": 0.25, "q3": 0.75})
    threshold = money(F.col("q3") + F.lit(k).cast("decimal(10,2)") * (F.col("q3") - F.col("q1")))
    return (v.join(quartiles.select("store_id", threshold.alias("threshold")), "store_id")
            .filter(F.col("order_value") > F.col("threshold"))
            .select("order_id", "store_id", "order_value", "threshold"))


ORDER_VALUE_ANOMALIES_SQL = f"""
WITH {ORDER_VALUES_CTES},
v AS (SELECT order_id, store_id, order_value FROM ov
      WHERE lines > 0 AND store_id IN (SELECT store_id FROM stores)),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY order_value) AS pos,
             count(*) OVER (PARTITION BY store_id) AS n FROM v),
q AS (SELECT store_id, max(CASE WHEN pos = ceil(0.25 * n) THEN order_value END) AS q1,
             max(CASE WHEN pos = ceil(0.75 * n) THEN order_value END) AS q3 FROM r GROUP BY store_id),
t AS (SELECT store_id, (q3 + 3 * (q3 - q1))::DECIMAL(38,2) AS threshold FROM q)
SELECT v.order_id, v.store_id, v.order_value, t.threshold
FROM v JOIN t USING (store_id) WHERE v.order_value > t.threshold
"""
