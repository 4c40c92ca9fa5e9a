"""Store reports: monthly KPIs, staffing heatmap, peak hour, daily revenue with
trailing averages, a city/store/month roll-up, the category mix, the status funnel
and completion delays.

All of them aggregate orders (or lines) down to a store-level grain first. Windows
then run per store over that small grain (hours, days or categories), so a store
taking a third of all orders costs one row per day or hour, not a third of the
orders in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.orders import (
    ORDER_VALUES_CTES, current_orders, is_cancelled, known_store_orders, money,
    order_values, valid_lines, zero_money)


def month_of(ts: str) -> F.Column:
    return F.trunc(F.to_date(ts), "month")


def store_monthly_kpis(headers: DataFrame, items: DataFrame, stores: DataFrame) -> DataFrame:
    """Per known store and month: orders, revenue, guest orders, cancellations and rates."""
    ov = known_store_orders(order_values(headers, items), stores)
    return (ov.groupBy("store_id", month_of("order_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_value").alias("revenue"),
                 F.count(F.when(F.col("customer_id").isNull(), 1)).alias("guest_orders"),
                 F.count(F.when(is_cancelled(), 1)).alias("cancelled_orders"))
            .select("store_id", "month", "orders", money("revenue").alias("revenue"),
                    "guest_orders", "cancelled_orders",
                    (F.col("guest_orders") / F.col("orders")).alias("guest_share"),
                    (F.col("cancelled_orders") / F.col("orders")).alias("cancel_rate")))


STORE_MONTHLY_KPIS_SQL = f"""
WITH {ORDER_VALUES_CTES}
SELECT store_id, date_trunc('month', order_timestamp)::DATE AS month, count(*)::BIGINT AS orders,
       sum(order_value)::DECIMAL(38,2) AS revenue,
       count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS guest_orders,
       count(*) FILTER (WHERE lower(trim(status)) = 'cancelled')::BIGINT AS cancelled_orders,
       (count(*) FILTER (WHERE customer_id IS NULL))::DOUBLE / count(*) AS guest_share,
       (count(*) FILTER (WHERE lower(trim(status)) = 'cancelled'))::DOUBLE / count(*) AS cancel_rate
FROM ov WHERE store_id IN (SELECT store_id FROM stores)
GROUP BY 1, 2
"""

CURRENT_CTE = """
cur AS (SELECT DISTINCT ON (order_id) * FROM order_headers ORDER BY order_id, ingested_at DESC)"""


def hour_weekday_heatmap(headers: DataFrame) -> DataFrame:
    """Orders per store_id, ISO weekday (1 = Monday) and hour of day."""
    return (current_orders(headers)
            .groupBy("store_id",
                     (F.weekday("order_timestamp") + 1).cast("int").alias("weekday"),
                     F.hour("order_timestamp").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders")))


HOUR_WEEKDAY_HEATMAP_SQL = f"""
WITH {CURRENT_CTE}
SELECT store_id, isodow(order_timestamp)::INTEGER AS weekday, hour(order_timestamp)::INTEGER AS hour,
       count(*)::BIGINT AS orders
FROM cur GROUP BY 1, 2, 3
"""


def peak_hour_per_store(headers: DataFrame) -> DataFrame:
    """Each store_id's busiest hour (ties to the earlier hour) and its share of the store's orders."""
    hourly = (current_orders(headers)
              .groupBy("store_id", F.hour("order_timestamp").cast("int").alias("peak_hour"))
              .agg(F.count(F.lit(1)).alias("peak_orders")))
    store = Window.partitionBy("store_id")
    ranked = (hourly
              .withColumn("_total", F.sum("peak_orders").over(store))
              .withColumn("_rn", F.row_number().over(
                  store.orderBy(F.desc("peak_orders"), "peak_hour"))))
    return (ranked.filter("_rn = 1")
            .select("store_id", "peak_hour", "peak_orders",
                    (F.col("peak_orders") / F.col("_total")).alias("share")))


PEAK_HOUR_PER_STORE_SQL = f"""
WITH {CURRENT_CTE},
hourly AS (SELECT store_id, hour(order_timestamp)::INTEGER AS h, count(*) AS n FROM cur GROUP BY 1, 2)
SELECT store_id, h AS peak_hour, n::BIGINT AS peak_orders, n::DOUBLE / total AS share FROM (
  SELECT *, sum(n) OVER (PARTITION BY store_id) AS total,
         row_number() OVER (PARTITION BY store_id ORDER BY n DESC, h) AS rn
  FROM hourly) WHERE rn = 1
"""


def store_daily_revenue(headers: DataFrame, items: DataFrame, stores: DataFrame) -> DataFrame:
    """Daily revenue per known store over every day from its first to its last order day,
    with a trailing seven-day average (missing days count 0) and the running total."""
    ov = known_store_orders(order_values(headers, items), stores)
    daily = (ov.groupBy("store_id", F.to_date("order_timestamp").alias("day"))
             .agg(F.sum("order_value").alias("revenue")))
    spans = (daily.groupBy("store_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
             .select("store_id", F.explode(F.sequence("first", "last")).alias("day")))
    filled = (spans.join(daily, ["store_id", "day"], "left")
              .withColumn("revenue", F.coalesce(money("revenue"), zero_money())))
    w = Window.partitionBy("store_id").orderBy("day")
    return filled.select(
        "store_id", "day", "revenue",
        (F.sum("revenue").over(w.rowsBetween(-6, 0)).cast("double") / 7).alias("revenue_7d_avg"),
        money(F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .alias("revenue_to_date"))


STORE_DAILY_REVENUE_SQL = f"""
WITH {ORDER_VALUES_CTES},
daily AS (
  SELECT store_id, order_timestamp::DATE AS day, sum(order_value) AS revenue FROM ov
  WHERE store_id IN (SELECT store_id FROM stores) GROUP BY 1, 2
),
spans AS (
  SELECT store_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
  FROM daily GROUP BY store_id
),
filled AS (
  SELECT s.store_id, s.day, coalesce(d.revenue, 0)::DECIMAL(38,2) AS revenue
  FROM spans s LEFT JOIN daily d USING (store_id, day)
)
SELECT store_id, day, revenue,
  (sum(revenue) OVER (PARTITION BY store_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::DOUBLE / 7
    AS revenue_7d_avg,
  (sum(revenue) OVER (PARTITION BY store_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(38,2)
    AS revenue_to_date
FROM filled
"""


def revenue_rollup(headers: DataFrame, items: DataFrame, stores: DataFrame) -> DataFrame:
    """Orders and revenue at four levels: store-month, store, city and grand total.

    Orders are first reduced to (store, month); the roll-up (an expand into four
    grouping sets) then runs over that small grain. City is trimmed and
    lower-cased.
    """
    ov = order_values(headers, items)
    per_store_month = (ov.groupBy("store_id", month_of("order_timestamp").alias("month"))
                       .agg(F.count(F.lit(1)).alias("orders"),
                            F.sum("order_value").alias("revenue")))
    with_city = per_store_month.join(
        stores.select("store_id", F.lower(F.trim("city")).alias("city")), "store_id")
    rolled = (with_city.rollup("city", "store_id", "month")
              .agg(F.sum("orders").cast("bigint").alias("orders"),
                   money(F.sum("revenue")).alias("revenue"),
                   F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, "store_month").when(F.col("_g") == 1, "store")
             .when(F.col("_g") == 3, "city").otherwise("total"))
    return rolled.select(level.alias("level"), "city", "store_id", "month", "orders", "revenue")


REVENUE_ROLLUP_SQL = f"""
WITH {ORDER_VALUES_CTES},
t AS (
  SELECT lower(trim(s.city)) AS city, ov.store_id, date_trunc('month', ov.order_timestamp)::DATE AS month,
         ov.order_value
  FROM ov JOIN stores s ON ov.store_id = s.store_id
)
SELECT CASE grouping(city, store_id, month) WHEN 0 THEN 'store_month' WHEN 1 THEN 'store'
            WHEN 3 THEN 'city' ELSE 'total' END AS level,
       city, store_id, month, count(*)::BIGINT AS orders, sum(order_value)::DECIMAL(38,2) AS revenue
FROM t GROUP BY ROLLUP (city, store_id, month)
"""


def lines_with_orders(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Valid lines reduced to (order_id, item_id) units, joined to their current order.

    The join on order_id is the one large join here; both sides are partitioned
    by order_id and a hot item costs nothing extra since it is not the join key.
    """
    units = (valid_lines(items, headers)
             .groupBy("order_id", "item_id").agg(F.sum("quantity").alias("units")))
    orders = current_orders(headers).select("order_id", "store_id", "order_timestamp")
    return units.join(orders, "order_id")


def category_mix_per_store(headers: DataFrame, items: DataFrame, menu: DataFrame,
                           stores: DataFrame) -> DataFrame:
    """Per known store and category: units sold and the category's share of the store's units."""
    lines = known_store_orders(lines_with_orders(headers, items), stores)
    per_item = lines.groupBy("store_id", "item_id").agg(F.sum("units").alias("units"))
    per_cat = (per_item.join(menu.select("item_id", "category"), "item_id")
               .groupBy("store_id", "category").agg(F.sum("units").alias("units"))
               .filter(F.col("units") > 0))
    return per_cat.select(
        "store_id", "category", F.col("units").cast("bigint").alias("units"),
        (F.col("units") / F.sum("units").over(Window.partitionBy("store_id"))).alias("share"))


CATEGORY_MIX_PER_STORE_SQL = f"""
WITH {ORDER_VALUES_CTES},
pc AS (
  SELECT cur.store_id, m.category, sum(l.quantity) AS units
  FROM vlines l JOIN cur ON l.order_id = cur.order_id JOIN menu_items m ON l.item_id = m.item_id
  WHERE cur.store_id IN (SELECT store_id FROM stores)
  GROUP BY 1, 2 HAVING sum(l.quantity) > 0
)
SELECT store_id, category, units::BIGINT AS units,
       units::DOUBLE / sum(units) OVER (PARTITION BY store_id) AS share
FROM pc
"""


def _order_outcomes(headers: DataFrame) -> DataFrame:
    """Per order_id, in one aggregation over all versions: the current store and time,
    whether any version says Completed or Cancelled, and when Completed first arrived."""
    status = F.lower(F.trim(F.col("status")))
    return headers.groupBy("order_id").agg(
        F.max_by(F.struct("store_id", "order_timestamp"), "ingested_at").alias("_cur"),
        F.max(status == "completed").alias("_completed"),
        F.max(status == "cancelled").alias("_cancelled"),
        F.min(F.when(status == "completed", F.col("ingested_at"))).alias("_completed_at"))


def status_funnel_per_store(headers: DataFrame) -> DataFrame:
    """Per store_id and month: orders, and how many reached Completed or Cancelled in any version."""
    o = _order_outcomes(headers)
    return (o.groupBy(F.col("_cur.store_id").alias("store_id"),
                      month_of("_cur.order_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(F.col("_completed"), 1)).alias("completed_orders"),
                 F.count(F.when(F.col("_cancelled"), 1)).alias("cancelled_orders"))
            .withColumn("completion_rate", F.col("completed_orders") / F.col("orders"))
            .withColumn("cancel_rate", F.col("cancelled_orders") / F.col("orders")))


STATUS_FUNNEL_PER_STORE_SQL = """
WITH o AS (
  SELECT order_id,
         arg_max(store_id, ingested_at) AS store_id, arg_max(order_timestamp, ingested_at) AS ts,
         bool_or(lower(trim(status)) = 'completed') AS c, bool_or(lower(trim(status)) = 'cancelled') AS x
  FROM order_headers GROUP BY order_id
)
SELECT store_id, date_trunc('month', ts)::DATE AS month, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE c)::BIGINT AS completed_orders,
       count(*) FILTER (WHERE x)::BIGINT AS cancelled_orders,
       (count(*) FILTER (WHERE c))::DOUBLE / count(*) AS completion_rate,
       (count(*) FILTER (WHERE x))::DOUBLE / count(*) AS cancel_rate
FROM o GROUP BY 1, 2
"""


def completion_delay_per_store(headers: DataFrame) -> DataFrame:
    """Per store_id and hour of order: completed orders and the mean and longest time,
    in minutes, from placing the order to the first Completed version reaching the feed."""
    o = _order_outcomes(headers).filter(F.col("_completed_at").isNotNull())
    minutes = ((F.unix_micros(F.col("_completed_at").cast("timestamp"))
                - F.unix_micros(F.col("_cur.order_timestamp").cast("timestamp"))) / 60_000_000)
    return (o.groupBy(F.col("_cur.store_id").alias("store_id"),
                      F.hour("_cur.order_timestamp").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("completed_orders"),
                 F.avg(minutes).alias("avg_minutes"), F.max(minutes).alias("max_minutes")))


COMPLETION_DELAY_PER_STORE_SQL = """
WITH o AS (
  SELECT order_id, arg_max(store_id, ingested_at) AS store_id,
         arg_max(order_timestamp, ingested_at) AS ts,
         min(ingested_at) FILTER (WHERE lower(trim(status)) = 'completed') AS done
  FROM order_headers GROUP BY order_id
)
SELECT store_id, hour(ts)::INTEGER AS hour, count(*)::BIGINT AS completed_orders,
       avg(epoch_us(done) - epoch_us(ts)) / 60000000.0 AS avg_minutes,
       max(epoch_us(done) - epoch_us(ts)) / 60000000.0 AS max_minutes
FROM o WHERE done IS NOT NULL GROUP BY 1, 2
"""
