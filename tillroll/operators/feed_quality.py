"""Feed quality before loading: re-sent and versioned rows, and late arrivals.

Both reports are aggregations over the raw feeds; nothing is joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.model import TABLES
from tillroll.operators.orders import first_arrivals


def repeat_profile(df: DataFrame, table_name: str, key: list[str]) -> DataFrame:
    """rows, distinct_rows, repeated_rows, keys and versioned_keys of one feed.

    Rows are first counted per distinct row (null equals null), then per key, in
    two partial aggregations; no join is needed.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(*key).agg(F.sum("_copies").alias("_rows"),
                                        F.count(F.lit(1)).alias("_versions"))
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("keys"),
        F.count(F.when(F.col("_versions") >= 2, 1)).alias("versioned_keys"),
    ).select("table_name", "rows", "distinct_rows",
             (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
             "keys", "versioned_keys")


def repeated_rows_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per feed with its repeat profile."""
    parts = [repeat_profile(feeds[n], n, list(t.key)) for n, t in TABLES.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def late_arrival_report(headers: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per order date of first arrival: orders, late ones and the worst delay in seconds."""
    first = first_arrivals(headers)
    delay = F.floor((F.unix_micros(F.col("ingested_at").cast("timestamp"))
                     - F.unix_micros(F.col("order_timestamp").cast("timestamp"))) / 1_000_000)
    return (first.select(F.to_date("order_timestamp").alias("order_date"),
                         delay.cast("bigint").alias("delay"))
            .groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(F.col("delay") > late_after_seconds, 1)).alias("late_orders"),
                 F.max("delay").alias("max_delay_seconds")))


REPEATED_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS table_name, (SELECT count(*) FROM {n})::BIGINT AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {n}))::BIGINT AS distinct_rows,
  ((SELECT count(*) FROM {n}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})))::BIGINT
    AS repeated_rows,
  (SELECT count(*) FROM (SELECT DISTINCT {', '.join(t.key)} FROM {n}))::BIGINT AS keys,
  (SELECT count(*) FROM (SELECT {', '.join(t.key)} FROM (SELECT DISTINCT * FROM {n})
     GROUP BY {', '.join(t.key)} HAVING count(*) >= 2))::BIGINT AS versioned_keys"""
    for n, t in TABLES.items())

LATE_ARRIVAL_REPORT_SQL = """
WITH f AS (SELECT DISTINCT ON (order_id) * FROM order_headers ORDER BY order_id, ingested_at),
d AS (SELECT order_timestamp::DATE AS order_date,
             floor(epoch(ingested_at - order_timestamp))::BIGINT AS delay FROM f)
SELECT order_date, count(*)::BIGINT AS orders, count(*) FILTER (WHERE delay > 3600)::BIGINT AS late_orders,
       max(delay)::BIGINT AS max_delay_seconds
FROM d GROUP BY order_date
"""
