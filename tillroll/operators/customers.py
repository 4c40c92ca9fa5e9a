"""Customer reports: lifetime value, RFM scores, cohort retention, repeat rate,
order sessions and each store's best customers.

"Registered" orders carry a customer_id present in the customer feed; guests
(null) and unknown ids are left out with a semi-join. Per-customer figures are
plain aggregations; scores that compare every customer with every other one use
the range-partitioned counting in :mod:`tillroll.operators.ranking` rather than
a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.model import AS_OF
from tillroll.operators.masking import mask_customers
from tillroll.operators.orders import (
    ORDER_VALUES_CTES, current_orders, distinct_lines, known_store_orders, money, order_values,
    registered_orders)
from tillroll.operators.ranking import count_smaller, gap_sessions
from tillroll.session import work_dir


def customer_lifetime_value(headers: DataFrame, items: DataFrame,
                            customers: DataFrame) -> DataFrame:
    """Per registered customer: orders, revenue, mean order value, first and last order."""
    ov = registered_orders(order_values(headers, items), customers)
    return (ov.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_value").alias("revenue"),
                 F.min("order_timestamp").alias("first_order_at"),
                 F.max("order_timestamp").alias("last_order_at"))
            .select("customer_id", "orders", money("revenue").alias("revenue"),
                    (F.col("revenue").cast("double") / F.col("orders")).alias("avg_order_value"),
                    "first_order_at", "last_order_at"))


REGISTERED_CTE = """
reg AS (SELECT * FROM ov WHERE customer_id IN (SELECT customer_id FROM customers))"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH {ORDER_VALUES_CTES}, {REGISTERED_CTE}
SELECT customer_id, count(*)::BIGINT AS orders, sum(order_value)::DECIMAL(38,2) AS revenue,
       sum(order_value)::DOUBLE / count(*) AS avg_order_value,
       min(order_timestamp) AS first_order_at, max(order_timestamp) AS last_order_at
FROM reg GROUP BY customer_id
"""


def _score(smaller_or_larger: str, n: F.Column) -> F.Column:
    return (F.lit(1) + F.floor(F.col(smaller_or_larger) * 5 / n)).cast("int")


def rfm_scores(headers: DataFrame, items: DataFrame, customers: DataFrame,
               as_of: str = AS_OF) -> DataFrame:
    """Recency, frequency and spend per registered customer, each scored 1 to 5.

    A score is 1 + floor(5c/n) where c counts customers that are strictly worse
    (more days since the last order, fewer orders, less spend); equal values score
    equally.
    """
    ov = registered_orders(order_values(headers, items), customers)
    per = (ov.groupBy("customer_id")
           .agg(F.max("order_timestamp").alias("last_at"),
                F.count(F.lit(1)).alias("frequency"),
                F.sum("order_value").alias("monetary"))
           .select("customer_id",
                   F.floor((F.unix_micros(F.lit(as_of).cast("timestamp"))
                            - F.unix_micros(F.col("last_at").cast("timestamp")))
                           / F.lit(86_400_000_000)).cast("int").alias("recency_days"),
                   "frequency", money("monetary").alias("monetary")))
    # The per-customer table feeds three rankings and a count; materialise it once.
    work_dir(per.sparkSession)
    per = per.checkpoint(eager=True)
    n = F.lit(per.count())
    scored = count_smaller(per, "recency_days", "c_r", descending=True)
    scored = count_smaller(scored, "frequency", "c_f")
    scored = count_smaller(scored, "monetary", "c_m")
    return (scored
            .select("customer_id", "recency_days", "frequency", "monetary",
                    _score("c_r", n).alias("r_score"),
                    _score("c_f", n).alias("f_score"),
                    _score("c_m", n).alias("m_score")))


RFM_SCORES_SQL = f"""
WITH {ORDER_VALUES_CTES}, {REGISTERED_CTE},
per AS (
  SELECT customer_id,
         floor(epoch(TIMESTAMP '{AS_OF}' - max(order_timestamp)) / 86400)::INTEGER AS recency_days,
         count(*)::BIGINT AS frequency, sum(order_value)::DECIMAL(38,2) AS monetary
  FROM reg GROUP BY customer_id
),
n AS (SELECT count(*) AS n FROM per)
SELECT customer_id, recency_days, frequency, monetary,
  (1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n))::INTEGER AS r_score,
  (1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n))::INTEGER AS f_score,
  (1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n))::INTEGER AS m_score
FROM per, n
"""


def cohort_retention(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort that ordered again k months later."""
    orders = registered_orders(current_orders(headers), customers)
    months = orders.select(
        "customer_id", F.trunc(F.to_date("order_timestamp"), "month").alias("month"))
    active = months.distinct()
    cohort = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    by_offset = (active.join(cohort, "customer_id")
                 .withColumn("month_offset",
                             F.months_between("month", "cohort_month").cast("int"))
                 .groupBy("cohort_month", "month_offset")
                 .agg(F.count(F.lit(1)).alias("active_customers")))
    return (by_offset.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention"))
            .orderBy("cohort_month", "month_offset"))


COHORT_RETENTION_SQL = """
WITH cur AS (SELECT DISTINCT ON (order_id) * FROM order_headers ORDER BY order_id, ingested_at DESC),
active AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_timestamp)::DATE AS month FROM cur
  WHERE customer_id IN (SELECT customer_id FROM customers)
),
cohort AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY cohort_month)
SELECT c.cohort_month,
       ((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month))::INTEGER
         AS month_offset,
       any_value(s.cohort_size)::BIGINT AS cohort_size, count(*)::BIGINT AS active_customers,
       count(*)::DOUBLE / any_value(s.cohort_size) AS retention
FROM active a JOIN cohort c USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2 ORDER BY 1, 2
"""


def repeat_customer_rate(headers: DataFrame, customers: DataFrame,
                         stores: DataFrame) -> DataFrame:
    """Per known store: registered customers, those with two or more orders, and the rate."""
    orders = known_store_orders(registered_orders(current_orders(headers), customers), stores)
    per_pair = orders.groupBy("store_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_pair.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_customers"))
            .select("store_id", "customers", "repeat_customers",
                    (F.col("repeat_customers") / F.col("customers")).alias("repeat_rate")))


REPEAT_CUSTOMER_RATE_SQL = """
WITH cur AS (SELECT DISTINCT ON (order_id) * FROM order_headers ORDER BY order_id, ingested_at DESC),
pairs AS (
  SELECT store_id, customer_id, count(*) AS n FROM cur
  WHERE customer_id IN (SELECT customer_id FROM customers)
    AND store_id IN (SELECT store_id FROM stores)
  GROUP BY store_id, customer_id
)
SELECT store_id, count(*)::BIGINT AS customers,
       count(*) FILTER (WHERE n >= 2)::BIGINT AS repeat_customers,
       (count(*) FILTER (WHERE n >= 2))::DOUBLE / count(*) AS repeat_rate
FROM pairs GROUP BY store_id
"""


def sessionize(orders: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Group each customer's orders into sessions split by gaps longer than ``gap_seconds``.

    A gap of exactly ``gap_seconds`` stays in the session. Orders are split by ranges of
    customer and time, so one customer with a large share of all orders spans many tasks.
    """
    return gap_sessions(orders, "customer_id", "order_timestamp", "order_id",
                        gap_seconds * 1_000_000).withColumnRenamed("rows", "orders")


def customer_order_sessions(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Visits of registered customers: orders within 30 minutes of the previous one."""
    return sessionize(registered_orders(current_orders(headers), customers))


CUSTOMER_ORDER_SESSIONS_SQL = """
WITH cur AS (SELECT DISTINCT ON (order_id) * FROM order_headers ORDER BY order_id, ingested_at DESC),
reg AS (SELECT * FROM cur WHERE customer_id IN (SELECT customer_id FROM customers)),
flag AS (
  SELECT customer_id, order_timestamp,
         CASE WHEN lag(order_timestamp) OVER w IS NULL
                OR order_timestamp - lag(order_timestamp) OVER w > INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS new_session
  FROM reg WINDOW w AS (PARTITION BY customer_id ORDER BY order_timestamp, order_id)
),
num AS (
  SELECT *, sum(new_session) OVER (PARTITION BY customer_id ORDER BY order_timestamp
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM flag
)
SELECT customer_id, min(order_timestamp) AS session_start, max(order_timestamp) AS session_end,
       count(*)::BIGINT AS orders
FROM num GROUP BY customer_id, s
"""


def top_customers_per_store(headers: DataFrame, items: DataFrame, customers: DataFrame,
                            stores: DataFrame, k: int = 3) -> DataFrame:
    """Per known store, its k registered customers with the largest spend there.

    Spend is aggregated per (store, customer) first; the ranking window then holds
    one row per customer of a store, and Spark keeps only the top k of each store
    on the map side before the shuffle.
    """
    ov = known_store_orders(registered_orders(order_values(headers, items), customers), stores)
    spent = ov.groupBy("store_id", "customer_id").agg(F.sum("order_value").alias("spent"))
    w = Window.partitionBy("store_id").orderBy(F.desc("spent"), "customer_id")
    return (spent.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("store_id", "customer_id", money("spent").alias("spent"),
                    F.col("rank").cast("int").alias("rank"))
            .orderBy("store_id", "rank"))


TOP_CUSTOMERS_PER_STORE_SQL = f"""
WITH {ORDER_VALUES_CTES}, {REGISTERED_CTE},
spent AS (
  SELECT store_id, customer_id, sum(order_value) AS spent FROM reg
  WHERE store_id IN (SELECT store_id FROM stores) GROUP BY store_id, customer_id
)
SELECT * FROM (
  SELECT store_id, customer_id, spent::DECIMAL(38,2) AS spent,
         (row_number() OVER (PARTITION BY store_id ORDER BY spent DESC, customer_id))::INTEGER AS rank
  FROM spent) WHERE rank <= 3
ORDER BY store_id, rank
"""


def customer_records(customers: DataFrame, headers: DataFrame, items: DataFrame, stores: DataFrame,
                     menu: DataFrame) -> DataFrame:
    """All that is held about each customer: masked contacts, orders by time, and their lines.

    Orders and lines are listed as stored, whatever their quantities and prices. Guests'
    orders and those of unknown customers leave before anything is gathered by customer.
    """
    line = F.struct("order_item_id", "item_name", "quantity", F.col("price_at_time_of_order").alias("price"))
    names = menu.select("item_id", F.col("name").alias("item_name"))
    orders = registered_orders(current_orders(headers), customers)
    lines = (distinct_lines(items).join(orders.select("order_id"), "order_id", "left_semi").join(names, "item_id", "left")
             .groupBy("order_id").agg(F.sort_array(F.collect_list(line)).alias("lines")))
    described = (orders.join(stores.select("store_id", "city"), "store_id", "left").join(lines, "order_id", "left")
                 .withColumn("lines", F.coalesce("lines", F.array().cast(lines.schema["lines"].dataType))))
    told = ["order_id", "order_timestamp", "status", "city", "lines"]
    by_time = F.sort_array(F.collect_list(F.struct("order_timestamp", "order_id", F.struct(*told).alias("order"))))
    gathered = described.groupBy("customer_id").agg(F.transform(by_time, lambda o: o["order"]).alias("orders"))
    return mask_customers(customers).join(gathered, "customer_id", "left").select(
        "customer_id", "first_name", "last_name", "email", "phone_number", "created_at",
        F.coalesce("orders", F.array().cast(gathered.schema["orders"].dataType)).alias("orders"))
