"""How orders changed over time: their versions with validity periods, and restated months."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.operators.orders import cents_to_money, counted_lines, money, paid_cents, zero_money


def _by_arrival() -> WindowSpec:
    return Window.partitionBy("order_id").orderBy("ingested_at")


def _versions(headers: DataFrame) -> DataFrame:
    """Each version of an order once; copies are dropped before any version is sorted."""
    return headers.dropDuplicates(["order_id", "ingested_at"])


def order_history(headers: DataFrame) -> DataFrame:
    """Each version of an order that changed anything, with the period in which it was current.

    A version ends when the next one starts; the last one has no end.
    """
    told = [c for c in headers.columns if c not in ("order_id", "ingested_at")]
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(_by_arrival())) for c in told])
    first = F.lag("ingested_at").over(_by_arrival()).isNull()
    changed = _versions(headers).withColumn("_new", first | ~same).where("_new")
    return changed.select(
        "order_id", *told, F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(_by_arrival()).alias("valid_to")).withColumn("is_current", F.col("valid_to").isNull())


ORDER_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM order_headers),
w AS (
  SELECT *, row(customer_id, store_id, order_timestamp, total_amount, status) AS told,
         lag(row(customer_id, store_id, order_timestamp, total_amount, status)) OVER o AS before,
         row_number() OVER o AS n
  FROM v WINDOW o AS (PARTITION BY order_id ORDER BY ingested_at)
),
k AS (SELECT * FROM w WHERE n = 1 OR told IS DISTINCT FROM before),
e AS (SELECT *, lead(ingested_at) OVER (PARTITION BY order_id ORDER BY ingested_at) AS valid_to FROM k)
SELECT order_id, customer_id, store_id, order_timestamp, total_amount, status, ingested_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM e
"""


def month_close_restatement(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Orders and revenue per store and month, as known when the month closed and as known now.

    A version of an order stood in the books at the close of its month if it had arrived by
    then and the next one had not. Both views therefore come from one pass over the versions,
    and from one over the lines, summed up by order and month of arrival.
    """
    month = F.trunc("order_timestamp", "month")
    close = F.add_months(month, 1).cast("timestamp_ntz")
    following = F.lead("ingested_at").over(_by_arrival())
    booked = (_versions(headers).select("order_id", "store_id", "order_timestamp", "ingested_at")
              .withColumns({"_next": following, "month": month})
              .withColumns({"_final": F.col("_next").isNull(),
                            "_closed": (F.col("ingested_at") < close) & (F.col("_next").isNull() | (F.col("_next") >= close))})
              .where("_final or _closed"))
    arrived = counted_lines(items).groupBy("order_id", F.trunc("ingested_at", "month").alias("_arrived")).agg(
        F.sum(paid_cents()).alias("_cents"))
    in_time = F.col("_closed") & (F.col("_arrived") <= F.col("month"))
    orders = booked.join(arrived, "order_id", "left").groupBy(
        "order_id", "ingested_at", "store_id", "month", "_closed", "_final").agg(
        F.sum(F.when(in_time, F.col("_cents"))).alias("_then"), F.sum(F.when(F.col("_final"), F.col("_cents"))).alias("_now"))
    sums = orders.groupBy("store_id", "month").agg(
        F.count(F.when(F.col("_closed"), 1)).alias("closed_orders"),
        F.coalesce(cents_to_money(F.sum("_then")), zero_money()).alias("closed_revenue"),
        F.count(F.when(F.col("_final"), 1)).alias("final_orders"),
        F.coalesce(cents_to_money(F.sum("_now")), zero_money()).alias("final_revenue"))
    return sums.withColumn("revenue_change", money(F.col("final_revenue") - F.col("closed_revenue")))


MONTH_CLOSE_RESTATEMENT_SQL = """
WITH h AS (SELECT DISTINCT * FROM order_headers),
l AS (SELECT DISTINCT * FROM order_items WHERE quantity > 0 AND price_at_time_of_order IS NOT NULL),
months AS (SELECT DISTINCT date_trunc('month', order_timestamp) AS month FROM h),
then_orders AS (
  SELECT DISTINCT ON (m.month, h.order_id) m.month, h.* FROM months m
  JOIN h ON h.ingested_at < m.month + INTERVAL 1 MONTH ORDER BY m.month, h.order_id, h.ingested_at DESC
),
then_sums AS (
  SELECT o.store_id, o.month, count(DISTINCT o.order_id) AS n, sum(l.quantity * l.price_at_time_of_order) AS v
  FROM then_orders o LEFT JOIN l ON l.order_id = o.order_id AND l.ingested_at < o.month + INTERVAL 1 MONTH
  WHERE date_trunc('month', o.order_timestamp) = o.month GROUP BY ALL
),
now_orders AS (SELECT DISTINCT ON (order_id) * FROM h ORDER BY order_id, ingested_at DESC),
now_sums AS (
  SELECT o.store_id, date_trunc('month', o.order_timestamp) AS month, count(DISTINCT o.order_id) AS n,
         sum(l.quantity * l.price_at_time_of_order) AS v
  FROM now_orders o LEFT JOIN l USING (order_id) GROUP BY ALL
)
SELECT store_id, month::DATE AS month, coalesce(t.n, 0)::BIGINT AS closed_orders,
       coalesce(t.v, 0)::DECIMAL(38,2) AS closed_revenue, coalesce(f.n, 0)::BIGINT AS final_orders,
       coalesce(f.v, 0)::DECIMAL(38,2) AS final_revenue,
       (coalesce(f.v, 0) - coalesce(t.v, 0))::DECIMAL(38,2) AS revenue_change
FROM then_sums t FULL JOIN now_sums f USING (store_id, month)
"""
