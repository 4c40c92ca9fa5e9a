"""Alerts for orders that stay open too long, raised from the live header feed.

The query's state holds the versions of each order, spread over the cluster by order_id and
kept for good, so a version sent much later is never taken for a new order. It lies in RocksDB
on the executors' disks. Every micro-batch hands on the orders that it changed. Orders whose hour is
not over wait in a small table, one folder for each batch, and are judged by the first batch
that reaches past their deadline.

A batch's folders follow from its rows and the folder before, so a batch that runs again after
a stop writes the same files once more.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.orders import normalized_status
from tillroll.streaming.order_streams import ROCKSDB, run_query


def open_order_alerts(headers: DataFrame, out: str, checkpoint: str, after_minutes: int = 60,
                      continuous: bool = False):
    """Write an alert for each order still open ``after_minutes`` after it first reached the feed.

    An order is open unless its latest version by then says completed or cancelled. Later
    versions neither withdraw an alert nor raise another. The feed is read in order of arrival;
    a row without an order_id only moves its clock.
    """
    version = F.struct("ingested_at", "store_id", "status")
    orders = headers.groupBy("order_id").agg(F.array_sort(F.collect_set(version)).alias("versions"))
    deadline = F.get("versions", F.lit(0))["ingested_at"] + F.make_dt_interval(mins=F.lit(after_minutes))

    def judge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.withColumn("alert_at", deadline).persist()
        clock, waiting = None, batch.limit(0)
        if batch_id:
            before = spark.read.schema(batch.schema).parquet(_folder(out, "waiting", batch_id - 1))
            clock = before.where("order_id is null").agg(F.max("alert_at")).first()[0]
            waiting = before.where("order_id is not null").join(batch, "order_id", "left_anti")
        now = batch.agg(F.max(F.element_at("versions", -1)["ingested_at"])).first()[0]
        now = max(t for t in (clock, now) if t is not None) if clock or now else None
        open_until = F.col("alert_at") >= _time(clock) if clock else F.lit(True)
        held = waiting.unionByName(batch.where(F.col("order_id").isNotNull() & open_until)).withColumn(
            "_due", F.coalesce(F.col("alert_at") < _time(now), F.lit(False)))
        last = F.element_at(F.filter("versions", lambda v: v["ingested_at"] <= F.col("alert_at")), -1)
        (held.where("_due").select("order_id", last["store_id"].alias("store_id"), last["status"].alias("status"),
                                   F.get("versions", F.lit(0))["ingested_at"].alias("first_seen"), "alert_at")
         .where(~F.coalesce(normalized_status().isin("Completed", "Cancelled"), F.lit(False)))
         .write.mode("overwrite").parquet(_folder(out, "alerts", batch_id)))
        tick = spark.range(1).select(F.lit(None).cast("bigint").alias("order_id"), _time(now).alias("alert_at"))
        (held.where("not _due").drop("_due").unionByName(tick, allowMissingColumns=True)
         .write.mode("overwrite").parquet(_folder(out, "waiting", batch_id)))
        batch.unpersist()

    return run_query(orders.writeStream.outputMode("update").foreachBatch(judge), checkpoint, continuous, ROCKSDB)


def _time(t: datetime | None) -> F.Column:
    return F.lit(t and t.isoformat(" ")).cast("timestamp_ntz")


def _folder(out: str, part: str, batch_id: int) -> str:
    return f"{out}/{part}/batch_id={batch_id:012d}"


def alerts_table(spark: SparkSession, out: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.parquet(f"{out}/alerts").drop("batch_id")
