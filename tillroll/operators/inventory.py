"""Ingredient demand: consumption per store and day, and days of stock cover.

Units sold are aggregated to the item (or store, day and item) grain before they
meet the recipe lines, so the recipe join multiplies a small aggregate, never the
order lines themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.orders import ORDER_VALUES_CTES, money
from tillroll.operators.sales import ingredient_consumption
from tillroll.operators.stores import lines_with_orders


def recipe_lines(recipes: DataFrame, ingredients: DataFrame | None = None) -> DataFrame:
    """Recipe lines with exact re-sends once; optionally only known ingredients."""
    distinct = recipes.dropDuplicates()
    if ingredients is None:
        return distinct
    return distinct.join(ingredients.select("ingredient_id"), "ingredient_id", "left_semi")


def ingredient_demand_per_store_day(headers: DataFrame, items: DataFrame, recipes: DataFrame,
                                    ingredients: DataFrame) -> DataFrame:
    """Exact ingredient amounts consumed per store_id, day and ingredient (used > 0)."""
    per_day = (lines_with_orders(headers, items)
               .groupBy("store_id", F.to_date("order_timestamp").alias("day"), "item_id")
               .agg(F.sum("units").alias("units")))
    return (per_day.join(recipe_lines(recipes, ingredients), "item_id")
            .groupBy("store_id", "day", "ingredient_id")
            .agg(money(F.sum(F.col("units") * F.col("quantity_required"))).alias("used"))
            .filter(F.col("used") > 0))


INGREDIENT_DEMAND_PER_STORE_DAY_SQL = f"""
WITH {ORDER_VALUES_CTES},
recipe AS (
  SELECT DISTINCT * FROM item_ingredients
  WHERE ingredient_id IN (SELECT ingredient_id FROM ingredients)
)
SELECT cur.store_id, cur.order_timestamp::DATE AS day, r.ingredient_id,
       sum(l.quantity * r.quantity_required)::DECIMAL(38,2) AS used
FROM vlines l JOIN cur ON l.order_id = cur.order_id JOIN recipe r ON l.item_id = r.item_id
GROUP BY 1, 2, 3 HAVING sum(l.quantity * r.quantity_required) > 0
"""


def stock_cover_days(headers: DataFrame, items: DataFrame, recipes: DataFrame,
                     ingredients: DataFrame, reorder_below_days: float = 14.0) -> DataFrame:
    """Days the current stock lasts at the year's average daily use, and a reorder flag."""
    used = ingredient_consumption(headers, items, recipes)
    daily = F.coalesce(F.col("used").cast("double"), F.lit(0.0)) / 365
    cover = (F.when(F.col("stock_quantity").isNull() | (F.col("daily_use") == 0), None)
             .otherwise(F.col("stock_quantity").cast("double") / F.col("daily_use")))
    return (ingredients.join(used, "ingredient_id", "left")
            .select("ingredient_id", "stock_quantity", daily.alias("daily_use"))
            .withColumn("cover_days", cover)
            .withColumn("needs_reorder",
                        F.coalesce(F.col("cover_days") < reorder_below_days, F.lit(False))))


STOCK_COVER_DAYS_SQL = f"""
WITH {ORDER_VALUES_CTES},
units AS (SELECT item_id, sum(quantity) AS units FROM vlines GROUP BY item_id),
recipe AS (SELECT DISTINCT * FROM item_ingredients),
used AS (
  SELECT r.ingredient_id, sum(u.units * r.quantity_required) AS used
  FROM units u JOIN recipe r ON u.item_id = r.item_id GROUP BY 1
),
d AS (
  SELECT i.ingredient_id, i.stock_quantity, coalesce(u.used, 0)::DOUBLE / 365 AS daily_use
  FROM ingredients i LEFT JOIN used u USING (ingredient_id)
)
SELECT ingredient_id, stock_quantity, daily_use,
       CASE WHEN stock_quantity IS NULL OR daily_use = 0 THEN NULL
            ELSE stock_quantity::DOUBLE / daily_use END AS cover_days,
       coalesce(CASE WHEN stock_quantity IS NULL OR daily_use = 0 THEN NULL
            ELSE stock_quantity::DOUBLE / daily_use END < 14, false) AS needs_reorder
FROM d
"""
