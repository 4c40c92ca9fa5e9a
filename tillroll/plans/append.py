"""Appending later batches of orders, order lines and customers to the stored tables.

Rows whose key is stored already are left out, so a batch may be sent again, in whole or in
part, without effect. New rows are written beside the stored ones, which are never read back
into a write. Serial keys and contact numbers continue from the largest stored one, so one
job at a time may append to a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import masks
from tillroll.operators.orders import distinct_customers, distinct_lines, first_arrivals
from tillroll.operators.ranking import positions
from tillroll.session import work_dir
from tillroll.sources.tables import add_rows, create_log, stored_rows, written


def new_rows(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows of a batch whose ``key`` is not stored yet; all of them, as they lie, if nothing is stored."""
    return batch if stored.isEmpty() else batch.join(stored.select(key), key, "left_anti")


def _numbered(rows: DataFrame, order: list[str], key: str, stored: DataFrame) -> DataFrame:
    """Add ``key``: the position of each row in ``order``, after the largest stored key.

    The rows are written once in that order. Each carries its partition and its place there,
    to which the rows of earlier partitions are added, so rows and keys need no join.
    """
    last = stored.agg(F.max(key)).first()[0] or 0
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = written(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                     .withColumn("_id", F.monotonically_increasing_id()), f"ordered-by-{key}")
    placed = placed.withColumn("_part", F.shiftright("_id", 33))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.join(F.broadcast(before), "_part").withColumn(key, F.col("_before") + place + F.lit(last))


def append_orders(spark: SparkSession, database: str, orders: DataFrame, lines: DataFrame) -> None:
    """Add new orders and lines to the database's two tables under keys order_key and line_key.

    Orders are numbered by time, then order_id, lines by order_item_id. A line whose order is
    neither stored nor in the batch is left out. The orders are stored first: a job that stops
    between the two tables adds the missing lines when it runs again.
    """
    held = create_log(spark, database, "orders", orders.withColumn("order_key", F.lit(0).cast("bigint")))
    fresh = new_rows(orders, held, "order_id")
    add_rows(spark, database, "orders", _numbered(fresh, ["order_timestamp", "order_id"], "order_key", held))

    keys = stored_rows(spark, database, "orders").select("order_id", "order_key")
    held = create_log(spark, database, "order_items", lines.withColumns(
        {"line_key": F.lit(0).cast("bigint"), "order_key": F.lit(0).cast("bigint")}))
    # An outer join stays behind the join by order; an anti join would be moved before it and part the lines from their orders.
    keyed = lines.join(keys, "order_id")
    fresh = keyed if held.isEmpty() else keyed.join(
        held.select("order_item_id", F.lit(True).alias("_held")), "order_item_id", "left").where("_held is null").drop("_held")
    add_rows(spark, database, "order_items", _numbered(fresh, ["order_item_id"], "line_key", held))


def batched_orders(headers: DataFrame, items: DataFrame, cut: str) -> tuple[DataFrame, DataFrame]:
    """Orders at first arrival and their lines, with ``batch`` 1 for those here before ``cut``, else 2.

    A line enters no earlier than its order; lines of unknown orders are left out. Lines come dealt
    by order_id, so that further steps by order find them in place.
    """
    work_dir(headers.sparkSession)
    batch = F.when(F.col("ingested_at") < F.lit(cut).cast("timestamp_ntz"), 1).otherwise(2)
    orders = first_arrivals(headers).withColumn("batch", batch).checkpoint()
    lines = (distinct_lines(items).withColumn("_own", batch)
             .join(orders.select("order_id", "batch"), "order_id")
             .withColumn("batch", F.greatest("_own", "batch")).drop("_own"))
    return orders, lines


def _keepers(rows: DataFrame, contact: str, held: DataFrame, stored_as: str) -> DataFrame:
    """The customers who keep their masked contact as it is: the first of each value, if not stored.

    The two steps meet on one row for each value and then on the customer, so a value that
    very many customers share puts no load on a single task.
    """
    first = rows.filter(F.col(contact).isNotNull()).groupBy(contact).agg(F.min("customer_id").alias("customer_id"))
    return first.join(held.select(F.col(stored_as).alias(contact)), contact, "left_anti").select(
        "customer_id", F.lit(True).alias(f"{contact}_kept"))


def _last_number(held: DataFrame, fresh: DataFrame) -> int:
    """The largest number that a stored contact was given or that ends a new address without '@'."""
    ending = F.when(~F.contains("masked_email", F.lit("@")), F.regexp_extract("masked_email", r"\+([0-9]{4,15})$", 1))
    given = held.agg(F.max("contact_number")).first()[0]
    ends = fresh.agg(F.max(ending.try_cast("bigint"))).first()[0]
    return max(999, given or 0, ends or 0)


def append_customers(spark: SparkSession, database: str, batch: DataFrame) -> None:
    """Add new customers with masked contacts that no other stored row has.

    The first holder of a masked value keeps it. Each other customer has one number from 1000
    up, used for no one else, in the contacts that would repeat: before the '@' of an address
    and at the end of a phone number. Columns beyond those of customers are stored as they are.
    """
    more = [c for c in batch.columns if c not in ("email", "phone_number")]
    masked = distinct_customers(batch).select(
        *more, masks.mask_email("email").alias("masked_email"), masks.mask_phone("phone_number").alias("masked_phone"))
    held = create_log(spark, database, "customers", batch.withColumn("contact_number", F.lit(0).cast("bigint")))
    fresh = written(new_rows(masked, held, "customer_id"), "new-customers")
    last = _last_number(held, fresh)
    marked = written(fresh.join(_keepers(fresh, "masked_email", held, "email"), "customer_id", "left")
                     .join(_keepers(fresh, "masked_phone", held, "phone_number"), "customer_id", "left"), "kept-contacts")
    repeats = marked.filter((F.col("masked_email").isNotNull() & F.col("masked_email_kept").isNull())
                            | (F.col("masked_phone").isNotNull() & F.col("masked_phone_kept").isNull()))
    numbers = positions(repeats, ["customer_id"], "_at").select(
        "customer_id", (F.col("_at") + F.lit(last)).alias("contact_number"))
    add_rows(spark, database, "customers", marked.join(numbers, "customer_id", "left").select(
        "*", F.when(F.col("masked_email_kept"), F.col("masked_email"))
        .otherwise(masks.email_numbered("masked_email", "contact_number")).alias("email"),
        F.when(F.col("masked_phone_kept"), F.col("masked_phone"))
        .otherwise(masks.phone_numbered("masked_phone", "contact_number")).alias("phone_number")))


APPENDED_LINES_SQL = """
WITH o AS (
  SELECT order_id, batch, row_number() OVER (ORDER BY batch, order_timestamp, order_id) AS order_key
  FROM (SELECT DISTINCT ON (order_id) *, CASE WHEN ingested_at < TIMESTAMP '2025-07-01' THEN 1 ELSE 2 END AS batch
        FROM order_headers ORDER BY order_id, ingested_at)
),
l AS (
  SELECT i.order_item_id, i.order_id, o.order_key,
         greatest(o.batch, CASE WHEN i.ingested_at < TIMESTAMP '2025-07-01' THEN 1 ELSE 2 END) AS batch
  FROM (SELECT DISTINCT * FROM order_items) i JOIN o USING (order_id)
)
SELECT order_item_id, row_number() OVER (ORDER BY batch, order_item_id)::BIGINT AS line_key,
       order_id, order_key::BIGINT AS order_key, batch::INTEGER AS batch FROM l
"""
