"""Market-basket analysis: item pairs bought together, and frequent item sets.

A basket is the set of distinct menu items on an order's valid lines.

Only items that can reach the support threshold take part in pairs (an item in fewer
baskets than the threshold cannot be in a qualifying pair). Baskets are dealt by order, and a
join of each with itself lists its pairs, which are counted where they arise before the counts
are summed. So the work grows with the pairs bought, whatever the length of the menu.

Frequent item sets of any size come from Spark ML's parallel FP-growth.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.orders import by_key, valid_lines
from tillroll.sources.tables import written

def basket_items(headers: DataFrame, items: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct (order_id, item_id) over valid lines of known menu items."""
    return (valid_lines(items, headers).join(menu.select("item_id"), "item_id", "left_semi")
            .select("order_id", "item_id").distinct())


def item_pair_affinity(headers: DataFrame, items: DataFrame, menu: DataFrame,
                       min_support: float = 0.001, min_together: int = 2) -> DataFrame:
    """Pairs a < b with together >= ``min_together`` and support >= ``min_support``,
    with support, both confidences and lift."""
    baskets = written(basket_items(headers, items, menu), "baskets")
    n = baskets.select("order_id").distinct().count()
    if n == 0:
        return item_pair_affinity_empty(baskets)
    need = max(min_together, math.ceil(min_support * n - 1e-9))
    counts = baskets.groupBy("item_id").agg(F.count(F.lit(1)).alias("orders"))
    frequent = by_key(baskets.join(counts.filter(F.col("orders") >= need).select("item_id"), "item_id", "left_semi"))
    pairs = (frequent.withColumnRenamed("item_id", "item_a")
             .join(frequent.withColumnRenamed("item_id", "item_b"), "order_id").filter("item_a < item_b")
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together"))
             .filter(F.col("together") >= need))
    ca = counts.select(F.col("item_id").alias("item_a"), F.col("orders").alias("orders_a"))
    cb = counts.select(F.col("item_id").alias("item_b"), F.col("orders").alias("orders_b"))
    return (pairs.join(ca, "item_a").join(cb, "item_b")
            .select("item_a", "item_b", "together",
                    (F.col("together") / F.lit(n)).alias("support"),
                    (F.col("together") / F.col("orders_a")).alias("confidence_ab"),
                    (F.col("together") / F.col("orders_b")).alias("confidence_ba"),
                    (F.col("together") * F.lit(n) / (F.col("orders_a") * F.col("orders_b")))
                    .alias("lift")))


def item_pair_affinity_empty(baskets: DataFrame) -> DataFrame:
    return baskets.sparkSession.createDataFrame(
        [], "item_a bigint, item_b bigint, together bigint, support double, "
            "confidence_ab double, confidence_ba double, lift double")


ITEM_PAIR_AFFINITY_SQL = """
WITH cur AS (SELECT DISTINCT order_id FROM order_headers),
b AS (
  SELECT DISTINCT order_id, item_id FROM order_items
  WHERE quantity > 0 AND price_at_time_of_order IS NOT NULL
    AND order_id IN (SELECT order_id FROM cur) AND item_id IN (SELECT item_id FROM menu_items)
),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
c AS (SELECT item_id, count(*) AS o FROM b GROUP BY item_id),
p AS (
  SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.item_id < y.item_id GROUP BY 1, 2
)
SELECT p.item_a, p.item_b, p.together::BIGINT AS together, p.together / n.n AS support,
       p.together / ca.o AS confidence_ab, p.together / cb.o AS confidence_ba,
       p.together * n.n / (ca.o * cb.o) AS lift
FROM p, n, c ca, c cb
WHERE ca.item_id = p.item_a AND cb.item_id = p.item_b AND p.together >= 2 AND p.together >= 0.001 * n.n
"""


def frequent_itemsets(headers: DataFrame, items: DataFrame, menu: DataFrame,
                      min_support: float = 0.01) -> DataFrame:
    """Every item set in at least ``min_support`` of baskets, with its count and support.

    Each basket's distinct items (bounded by the menu) become one array; FP-growth
    mines the sets in parallel over item groups.
    """
    baskets = (basket_items(headers, items, menu).groupBy("order_id")
               .agg(F.array_sort(F.collect_set("item_id")).alias("items")).checkpoint())
    n = baskets.count()
    model = FPGrowth(itemsCol="items", minSupport=min_support).fit(baskets)
    return model.freqItemsets.select(
        F.array_sort("items").alias("itemset"), F.size("items").alias("size"),
        F.col("freq").cast("bigint").alias("orders"),
        (F.col("freq") / F.lit(max(n, 1))).alias("support"))
