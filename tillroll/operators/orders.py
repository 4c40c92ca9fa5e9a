"""Shared building blocks over the order feeds.

Both feeds carry repeats: exact re-sends of a row and, for headers, newer versions
of an order. Every report starts from the same three derived relations:

* :func:`current_orders` - one row per ``order_id``, the version with the greatest
  ``ingested_at``;
* :func:`counted_lines` - each ``order_item_id`` once, keeping lines with a positive
  quantity and a known price paid;
* :func:`order_values` - current orders with the exact value of their counted lines
  (``0.00`` when they have none), their line count and units.

Rows are dealt by ``order_id`` before copies are collapsed, and all later steps by order
find them in place. Nearly every row is kept, so collapsing copies while a file is read would
only hold most of the file's rows in a task's memory; now a task holds its share of the orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALUE = "decimal(38,2)"

HEADER_COLUMNS = ["order_id", "customer_id", "store_id", "order_timestamp",
                  "total_amount", "status", "ingested_at"]
LINE_COLUMNS = ["order_item_id", "order_id", "item_id", "quantity",
                "price_at_time_of_order", "ingested_at"]


def money(value: Column | str) -> Column:
    """Cast an exact amount to the report type ``decimal(38,2)``."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast(VALUE)


def zero_money() -> Column:
    return F.lit(0).cast(VALUE)


def paid_amount() -> Column:
    """Exact line amount at the price paid: ``quantity * price_at_time_of_order``."""
    return F.col("quantity") * F.col("price_at_time_of_order")


def paid_cents() -> Column:
    """The line amount at the price paid in whole cents, as a 64-bit integer.

    Sums of these stay in primitive longs (a decimal sum wider than 18 digits is
    kept as arbitrary-precision objects); ANSI mode raises on overflow.
    """
    return (F.col("quantity").cast("bigint")
            * (F.col("price_at_time_of_order") * 100).cast("bigint"))


def cents_to_money(cents: Column | str) -> Column:
    """Whole cents back to an exact ``decimal(38,2)`` amount."""
    c = F.col(cents) if isinstance(cents, str) else cents
    return (c.cast("decimal(38,0)") * F.lit(1).cast("decimal(3,2)") / 100).cast(VALUE)


def by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Rows dealt by ``key``, or else by order_id, over all shuffle partitions.

    Their number is given, so adaptive execution doesn't merge them: rows with few narrow
    columns take little room in a shuffle and many times as much once they are sorted or grouped.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *(key or ("order_id",)))


def _latest_row(headers: DataFrame, ascending: bool) -> DataFrame:
    order = F.col("ingested_at").asc() if ascending else F.col("ingested_at").desc()
    w = Window.partitionBy("order_id").orderBy(order)
    return by_key(headers).withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def current_orders(headers: DataFrame) -> DataFrame:
    """One row per order_id: its row with the greatest ``ingested_at``.

    Rows equal in (order_id, ingested_at) are copies, so the choice is unique and
    does not depend on row order. Columns no caller uses are pruned from the scan.
    """
    return _latest_row(headers, ascending=False)


def first_arrivals(headers: DataFrame) -> DataFrame:
    """One row per order_id: its row with the smallest ``ingested_at``."""
    return _latest_row(headers, ascending=True)


def distinct_lines(items: DataFrame) -> DataFrame:
    """Each order_item_id once (rows sharing it are identical copies, so they share the order too)."""
    return by_key(items).dropDuplicates(["order_id", "order_item_id"])


def counted_lines(items: DataFrame) -> DataFrame:
    """Distinct lines with quantity > 0 and a non-null price paid."""
    return distinct_lines(
        items.filter((F.col("quantity") > 0) & F.col("price_at_time_of_order").isNotNull()))


def valid_lines(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Counted lines whose order_id is among the orders of the header feed."""
    return counted_lines(items).join(headers.select("order_id"), "order_id", "left_semi")


def line_totals(items: DataFrame) -> DataFrame:
    """Per order_id over counted lines: exact value, number of lines and units."""
    return (counted_lines(items)
            .groupBy("order_id")
            .agg(cents_to_money(F.sum(paid_cents())).alias("order_value"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").alias("units")))


def order_values(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Current orders with ``order_value``, ``lines`` and ``units`` of their valid lines.

    Orders without valid lines get 0.00, 0 and 0. Lines of unknown orders drop out
    in the join. Both sides arrive hash-partitioned by order_id, so the join adds
    no exchange of its own.
    """
    orders = current_orders(headers)
    totals = line_totals(items)
    return (orders.join(totals, "order_id", "left")
            .withColumn("order_value", F.coalesce(money("order_value"), zero_money()))
            .withColumn("lines", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint"))
            .withColumn("units", F.coalesce(F.col("units"), F.lit(0)).cast("bigint")))


def distinct_customers(customers: DataFrame) -> DataFrame:
    """Each customer_id once (rows sharing it are identical copies)."""
    return customers.dropDuplicates(["customer_id"])


def registered_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose customer_id is present in customers (guests and unknown ids drop)."""
    return orders.join(customers.select("customer_id"), "customer_id", "left_semi")


def known_store_orders(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Orders whose store_id is present in stores."""
    return orders.join(stores.select("store_id"), "store_id", "left_semi")


def normalized_status(col: str = "status") -> Column:
    """Trimmed, case-insensitive status mapped to its canonical spelling, else null."""
    s = F.lower(F.trim(F.col(col)))
    return (F.when(s == "pending", "Pending")
            .when(s == "preparing", "Preparing")
            .when(s == "completed", "Completed")
            .when(s == "cancelled", "Cancelled"))


def is_cancelled(col: str = "status") -> Column:
    return F.coalesce(F.lower(F.trim(F.col(col))) == "cancelled", F.lit(False))


# SQL of the same three relations, as common table expressions for DuckDB.
ORDER_VALUES_CTES = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
    FROM order_headers) WHERE rn = 1
),
counted AS (
  SELECT DISTINCT * FROM order_items
  WHERE quantity > 0 AND price_at_time_of_order IS NOT NULL
),
vlines AS (
  SELECT * FROM counted WHERE order_id IN (SELECT order_id FROM cur)
),
ov AS (
  SELECT cur.*, coalesce(t.v, 0)::DECIMAL(38,2) AS order_value,
         coalesce(t.n, 0)::BIGINT AS lines, coalesce(t.u, 0)::BIGINT AS units
  FROM cur LEFT JOIN (
    SELECT order_id, sum(quantity * price_at_time_of_order) AS v, count(*) AS n,
           sum(quantity) AS u
    FROM vlines GROUP BY order_id) t USING (order_id)
)"""
