"""Loading the order feeds delivery by delivery, with daily sales kept up to date.

Three tables are stored: orders, one row each in its latest version, laid out by order date;
order lines, each once; and daily sales per store. A delivery rewrites only the dates whose
orders it changes, and recalculates only the days it touches.

Daily sales are written first, lines next and orders last. What a delivery changes is found by
comparing it with the stored orders and lines, so a load that stopped anywhere finds the same
changes again, and one that finished finds none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.orders import current_orders, distinct_lines, line_totals, money, zero_money
from tillroll.plans.append import new_rows
from tillroll.sources.tables import add_rows, create_log, create_table, replacing_partitions, written

DAY = "order_date"
_NOTHING = {"new_orders": 0, "changed_orders": 0, "new_lines": 0, "changed_days": 0}


def _dates(*frames: DataFrame) -> list:
    """The distinct dates of one-column frames, as many as the calendar has."""
    return [r[0] for r in reduce(DataFrame.union, frames).distinct().collect() if r[0]]


def _replace_days(spark: SparkSession, database: str, name: str, rows: DataFrame, days: list) -> None:
    """Write all rows of some days; a row without a key takes the place of a day left empty.

    Rows are dealt by day first, so that a day has few files; a very large one still gets several.
    """
    target = f"`{database}`.`{name}`"
    emptied = spark.createDataFrame([(d,) for d in days], f"{DAY} date")
    with replacing_partitions(spark):
        (rows.unionByName(emptied, allowMissingColumns=True).select(spark.table(target).columns)
         .hint("rebalance", DAY).write.mode("overwrite").insertInto(target))


def stored_days(spark: SparkSession, database: str, name: str) -> DataFrame:
    """The rows of a table that is laid out by day."""
    table = spark.table(f"`{database}`.`{name}`")
    return table.where(F.col({"orders": "order_id"}.get(name, "orders")).isNotNull())


def load_delivery(spark: SparkSession, database: str, headers: DataFrame, items: DataFrame) -> dict[str, int]:
    """Bring a delivery of header and line rows into the stored tables; what it changed.

    Rows that are stored already, and versions older than the stored one, change nothing.
    """
    incoming = current_orders(headers).withColumn(DAY, F.to_date("order_timestamp"))
    create_table(spark, database, "orders", incoming, DAY)
    held, held_lines = stored_days(spark, database, "orders"), create_log(spark, database, "order_items", items)
    told = [c for c in headers.columns if c not in ("order_id", "ingested_at")]
    before = held.select("order_id", F.struct(*told).alias("_told"), F.col("ingested_at").alias("_at"), F.col(DAY).alias("_day"))
    changes = written(incoming.join(before, "order_id", "left").where("_at is null or ingested_at > _at"), "order-changes")
    lines = written(new_rows(distinct_lines(items), held_lines, "order_item_id"), "new-lines")
    counts = changes.agg(F.count(F.when(F.col("_at").isNull(), 1)).alias("new_orders"),
                         F.count(F.when(F.col("_at").isNotNull() & ~F.col("_told").eqNullSafe(F.struct(*told)), 1)).alias("changed_orders"))
    done = _NOTHING | counts.first().asDict() | {"new_lines": lines.count()}
    if changes.isEmpty() and not done["new_lines"]:
        return done

    latest = changes.dropDuplicates(["order_id"]).select(incoming.columns)
    order_days = _dates(changes.select(DAY), changes.select("_day"))
    late = held.select("order_id", DAY).join(lines.select("order_id"), "order_id", "left_semi").select(DAY)
    days = sorted({*order_days, *_dates(late)})
    orders = written(held.where(F.col(DAY).isin(days)).join(latest.select("order_id"), "order_id", "left_anti")
                     .unionByName(latest), "orders-of-days")
    values = line_totals(held_lines.unionByName(lines).join(orders.select("order_id"), "order_id", "left_semi"))
    sales = written(orders.join(values.select("order_id", "order_value"), "order_id", "left").groupBy("store_id", DAY).agg(
        F.count("*").alias("orders"), money(F.coalesce(F.sum("order_value"), zero_money())).alias("revenue")), "sales-of-days")
    create_table(spark, database, "daily_sales", sales, DAY)
    then = stored_days(spark, database, "daily_sales").where(F.col(DAY).isin(days)).select(
        "store_id", DAY, F.struct("orders", "revenue").alias("_then"))
    done["changed_days"] = sales.select("store_id", DAY, F.struct("orders", "revenue").alias("_now")).join(
        then, ["store_id", DAY], "full").where(~F.col("_now").eqNullSafe(F.col("_then"))).count()

    _replace_days(spark, database, "daily_sales", sales, days)
    add_rows(spark, database, "order_items", lines)
    _replace_days(spark, database, "orders", orders.where(F.col(DAY).isin(order_days)), order_days)
    return done


INCREMENTAL_LOAD_SQL = """
WITH h AS (SELECT DISTINCT * FROM order_headers), l AS (SELECT DISTINCT * FROM order_items),
months AS (
  SELECT m, lag(m) OVER (ORDER BY m) AS p
  FROM (SELECT date_trunc('month', ingested_at) AS m FROM h UNION SELECT date_trunc('month', ingested_at) FROM l)
),
o AS (
  SELECT DISTINCT ON (m, order_id) m, h.*, row(customer_id, store_id, order_timestamp, total_amount, status) AS told
  FROM months JOIN h ON ingested_at < m + INTERVAL 1 MONTH ORDER BY m, order_id, ingested_at DESC
),
v AS (
  SELECT m, order_id, sum(quantity * price_at_time_of_order) AS v FROM months JOIN l ON ingested_at < m + INTERVAL 1 MONTH
  WHERE quantity > 0 AND price_at_time_of_order IS NOT NULL GROUP BY ALL
),
d AS (
  SELECT o.m, store_id, order_timestamp::DATE AS day, count(*) AS n, coalesce(sum(v), 0) AS r
  FROM o LEFT JOIN v ON v.m = o.m AND v.order_id = o.order_id GROUP BY ALL
),
changed AS (
  SELECT m, count(*) AS n FROM (
    SELECT months.m, d.store_id, d.day FROM months JOIN d ON d.m = months.m OR d.m = months.p
    GROUP BY ALL HAVING count(*) = 1 OR min(d.n) <> max(d.n) OR min(d.r) <> max(d.r)) GROUP BY m
)
SELECT m::DATE AS month,
  (SELECT count(*) FROM o WHERE o.m = months.m AND order_id NOT IN (SELECT order_id FROM o b WHERE b.m = months.p))::BIGINT AS new_orders,
  (SELECT count(*) FROM o JOIN o b USING (order_id) WHERE o.m = months.m AND b.m = months.p AND o.told IS DISTINCT FROM b.told)::BIGINT
    AS changed_orders,
  (SELECT count(*) FROM l WHERE date_trunc('month', ingested_at) = months.m)::BIGINT AS new_lines,
  coalesce((SELECT n FROM changed WHERE changed.m = months.m), 0)::BIGINT AS changed_days,
  (SELECT sum(r) FROM d WHERE d.m = months.m)::DECIMAL(38,2) AS revenue
FROM months
"""
