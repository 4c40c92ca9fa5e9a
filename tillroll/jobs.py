"""Runnable jobs: each takes a session and the folder holding the raw feeds.

Every function here reads the feeds it needs with their declared schemas and hands
them to the DataFrame operators in :mod:`tillroll.operators`. Jobs that write
(loads, deletes, clustered layouts, streams) put their output in a fresh folder
under the session's shared work folder (``spark.checkpoint.dir``) and return what
they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.model import ORDER_HEADERS
from tillroll.operators import (baskets, customers, deletes, feed_quality, history, identity, integrity, inventory,
                                lines, maintenance, masking, models, sales, sketches, stores)
from tillroll.operators import items as item_reports
from tillroll.operators.orders import current_orders, distinct_lines
from tillroll.plans import append, deletion, deliveries, load
from tillroll.session import fresh_dir
from tillroll.sources import catalog, tables, writers
from tillroll.sources.feeds import read_all_feeds, read_feed, read_feeds_report


def _feeds(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_feed(spark, data_dir, n) for n in names]


# ---- sales reports -----------------------------------------------------------------

def revenue_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales revenue per store, highest first."""
    h, i, s = _feeds(spark, data_dir, "order_headers", "order_items", "stores")
    return sales.revenue_per_store(h, i, s)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten registered customers who spent the most."""
    h, i, c = _feeds(spark, data_dir, "order_headers", "order_items", "customers")
    return sales.top_customers(h, i, c)


def most_popular_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The menu item with the most units sold."""
    h, i, m = _feeds(spark, data_dir, "order_headers", "order_items", "menu_items")
    return sales.most_popular_item(h, i, m)


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean order value at current list prices."""
    h, i, m = _feeds(spark, data_dir, "order_headers", "order_items", "menu_items")
    return sales.average_order_value(h, i, m)


def busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per hour of day, busiest first."""
    (h,) = _feeds(spark, data_dir, "order_headers")
    return sales.busiest_hours(h)


def order_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per day with the change from the previous day with orders."""
    h, i = _feeds(spark, data_dir, "order_headers", "order_items")
    return sales.order_trends(h, i)


def sales_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and mean ticket per month and status."""
    h, i = _feeds(spark, data_dir, "order_headers", "order_items")
    return sales.sales_performance(h, i)


def popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three best sellers per menu category."""
    h, i, m = _feeds(spark, data_dir, "order_headers", "order_items", "menu_items")
    return sales.popular_items(h, i, m)


def ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingredient amounts consumed beside stock."""
    h, i, r, g = _feeds(spark, data_dir, "order_headers", "order_items", "item_ingredients",
                        "ingredients")
    return sales.ingredient_usage(h, i, r, g)


def store_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side-by-side store figures with share and rank."""
    h, i, s = _feeds(spark, data_dir, "order_headers", "order_items", "stores")
    return sales.store_comparison(h, i, s)


# ---- customer, store, item and inventory reports -----------------------------------

def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered customer: orders, spend, mean order value, first and last order."""
    h, i, c = _feeds(spark, data_dir, "order_headers", "order_items", "customers")
    return customers.customer_lifetime_value(h, i, c)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spend scores 1-5 per ordering customer."""
    h, i, c = _feeds(spark, data_dir, "order_headers", "order_items", "customers")
    return customers.rfm_scores(h, i, c)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention per first-order-month cohort."""
    h, c = _feeds(spark, data_dir, "order_headers", "customers")
    return customers.cohort_retention(h, c)


def repeat_customer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each store's registered customers who ordered there more than once."""
    h, c, s = _feeds(spark, data_dir, "order_headers", "customers", "stores")
    return customers.repeat_customer_rate(h, c, s)


def customer_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered customers' orders grouped into visits (30-minute gaps)."""
    h, c = _feeds(spark, data_dir, "order_headers", "customers")
    return customers.customer_order_sessions(h, c)


def top_customers_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three best registered customers of each store."""
    h, i, c, s = _feeds(spark, data_dir, "order_headers", "order_items", "customers", "stores")
    return customers.top_customers_per_store(h, i, c, s)


def store_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and month: orders, revenue, guest and cancellation figures."""
    h, i, s = _feeds(spark, data_dir, "order_headers", "order_items", "stores")
    return stores.store_monthly_kpis(h, i, s)


def hour_weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per store by weekday and hour."""
    (h,) = _feeds(spark, data_dir, "order_headers")
    return stores.hour_weekday_heatmap(h)


def peak_hour_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's busiest hour and its share of the store's orders."""
    (h,) = _feeds(spark, data_dir, "order_headers")
    return stores.peak_hour_per_store(h)


def store_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per store with trailing 7-day average and running total."""
    h, i, s = _feeds(spark, data_dir, "order_headers", "order_items", "stores")
    return stores.store_daily_revenue(h, i, s)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue rolled up from store-month to city and grand total."""
    h, i, s = _feeds(spark, data_dir, "order_headers", "order_items", "stores")
    return stores.revenue_rollup(h, i, s)


def category_mix_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per store and category with the category's share."""
    h, i, m, s = _feeds(spark, data_dir, "order_headers", "order_items", "menu_items", "stores")
    return stores.category_mix_per_store(h, i, m, s)


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per number of lines with mean units."""
    h, i = _feeds(spark, data_dir, "order_headers", "order_items")
    return item_reports.basket_size_histogram(h, i)


def price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, how prices paid stray from the list price."""
    i, m = _feeds(spark, data_dir, "order_items", "menu_items")
    return item_reports.price_drift(i, m)


def price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line with its list price and amounts at paid and list price."""
    i, m = _feeds(spark, data_dir, "order_items", "menu_items")
    return item_reports.price_lookup(i, m)


def ingredient_demand_per_store_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingredient amounts consumed per store and day."""
    h, i, r, g = _feeds(spark, data_dir, "order_headers", "order_items", "item_ingredients",
                        "ingredients")
    return inventory.ingredient_demand_per_store_day(h, i, r, g)


def stock_cover_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of stock cover per ingredient and a reorder flag."""
    h, i, r, g = _feeds(spark, data_dir, "order_headers", "order_items", "item_ingredients",
                        "ingredients")
    return inventory.stock_cover_days(h, i, r, g)


# ---- contact masking and customer identity -----------------------------------------

def mask_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked email per customer."""
    (c,) = _feeds(spark, data_dir, "customers")
    return masking.masked_emails(c)


def mask_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked phone per customer."""
    (c,) = _feeds(spark, data_dir, "customers")
    return masking.masked_phones(c)


def dedupe_masked_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked emails made unique with numbered suffixes."""
    (c,) = _feeds(spark, data_dir, "customers")
    return masking.dedupe_masked_email(c)


def dedupe_masked_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked phones made unique with numbered suffixes."""
    (c,) = _feeds(spark, data_dir, "customers")
    return masking.dedupe_masked_phone(c)


def mask_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The storable customer table, written to a fresh folder and read back."""
    (c,) = _feeds(spark, data_dir, "customers")
    out = f"{fresh_dir(spark, 'customers-masked')}/customers"
    masking.mask_customers(c).write.parquet(out)
    return spark.read.parquet(out)


def masking_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked, missing and invalid contact counts per column."""
    (c,) = _feeds(spark, data_dir, "customers")
    return masking.masking_audit(c)


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of customer records sharing a normalised email or phone."""
    (c,) = _feeds(spark, data_dir, "customers")
    return identity.duplicate_customers(c)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records grouped into identities through chains of shared contacts."""
    (c,) = _feeds(spark, data_dir, "customers")
    return identity.customer_identity_groups(c)


# ---- declared rules and feed quality -----------------------------------------------

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts in the 30 required columns."""
    return integrity.check_not_null(read_all_feeds(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated key and unique-column values."""
    return integrity.check_unique(read_all_feeds(spark, data_dir))


def check_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with a non-positive quantity."""
    (i,) = _feeds(spark, data_dir, "order_items")
    return integrity.check_predicate(i)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows pointing to no parent row."""
    return integrity.check_foreign_keys(read_all_feeds(spark, data_dir))


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values longer than their declared length."""
    return integrity.conform_types(read_all_feeds(spark, data_dir))


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order statuses after defaults, with the status column omitted (A) and present (B)."""
    (h,) = _feeds(spark, data_dir, "order_headers")
    complete = integrity.apply_defaults(h.dropDuplicates(), ORDER_HEADERS)
    without_status = complete.withColumnRenamed("status", "status_b")
    filled = integrity.apply_defaults(without_status, ORDER_HEADERS)
    return filled.select("order_id", "ingested_at", F.col("status").alias("status_a"), "status_b")


def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense new order keys in order of placement."""
    (h,) = _feeds(spark, data_dir, "order_headers")
    return integrity.assign_keys(current_orders(h), current_max=0)


def repeated_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-sent and versioned rows per feed."""
    return feed_quality.repeated_rows_report(read_all_feeds(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late first arrivals per order date."""
    (h,) = _feeds(spark, data_dir, "order_headers")
    return feed_quality.late_arrival_report(h)


def read_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed checked against its declared schema, with its row count when accepted."""
    return read_feeds_report(spark, data_dir)


# ---- maintenance, deletes and layouts (each writes new tables) ---------------------

def _stored(spark: SparkSession, label: str, **frames: DataFrame) -> str:
    """Save the frames as tables of a new database; returns its name."""
    database = tables.new_database(spark, label)
    tables.save_tables(spark, database, frames)
    return database


def backfill_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain stored order totals; stores the orders table and returns old and new totals."""
    h, i = _feeds(spark, data_dir, "order_headers", "order_items")
    result = maintenance.backfill_order_totals(h, i)
    _stored(spark, "backfill", orders=result.drop("old_total", "ingested_at"))
    return result.select("order_id", "old_total", "total_amount")


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, lines and revenue held by the feeds."""
    h, i = _feeds(spark, data_dir, "order_headers", "order_items")
    return maintenance.load_summary(h, i)


def ingest_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the header feed into an orders table and return the table."""
    (h,) = _feeds(spark, data_dir, "order_headers")
    return spark.table(_stored(spark, "orders", orders=maintenance.upsert_latest(None, h)) + ".orders")


def ingest_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the line feed: good lines to order_items, others to a quarantine with a reason."""
    i, h, m = _feeds(spark, data_dir, "order_items", "order_headers", "menu_items")
    screened = tables.written(maintenance.screen_lines(i, h, m), "screened-lines")
    database = _stored(spark, "lines", order_items=screened.filter(F.col("reason").isNull()).drop("reason"),
                       order_items_quarantine=screened.filter(F.col("reason").isNotNull()))
    good = spark.table(f"{database}.order_items").withColumn("reason", F.lit(None).cast("string"))
    return good.unionByName(spark.table(f"{database}.order_items_quarantine"))


def append_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and lines that reached the feeds from July 2025 on, appended to the stored earlier ones."""
    orders, lines = append.batched_orders(*_feeds(spark, data_dir, "order_headers", "order_items"), "2025-07-01")
    database = tables.new_database(spark, "appended-orders")
    for batch in (1, 2):
        append.append_orders(spark, database, orders.filter(F.col("batch") == batch),
                             lines.filter(F.col("batch") == batch))
    return tables.stored_rows(spark, database, "order_items").select(
        "order_item_id", "line_key", "order_id", "order_key", "batch")


def append_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who signed up from 2025 on, appended to the stored earlier ones, sent twice."""
    (c,) = _feeds(spark, data_dir, "customers")
    late = F.coalesce(F.col("created_at") >= F.lit("2025-01-01").cast("timestamp_ntz"), F.lit(False))
    database = tables.new_database(spark, "appended-customers")
    for batch, rows in ((1, c.filter(~late)), (2, c.filter(late)), (2, c.filter(late))):
        append.append_customers(spark, database, rows.withColumn("batch", F.lit(batch)))
    return tables.stored_rows(spark, database, "customers").drop("contact_number")


def merge_order_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge headers ingested from 2025-07-01 into the orders loaded before; counts."""
    (h,) = _feeds(spark, data_dir, "order_headers")
    merged, counts = maintenance.merge_order_batch(h, "2025-07-01 00:00:00")
    _stored(spark, "merge", orders=merged)
    return counts


def delete_orders_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge cancelled orders with their lines; remaining lines."""
    h, i = _feeds(spark, data_dir, "order_headers", "order_items")
    gone = deletes.cancelled_order_ids(h)
    orders, lines = deletes.delete_orders_cascade(h, i, gone)
    return spark.table(_stored(spark, "purge", orders=orders, order_items=lines) + ".order_items")


def delete_customers_set_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customers created before 2023-07-01; their orders become guest orders."""
    c, h = _feeds(spark, data_dir, "customers", "order_headers")
    erased = deletes.customers_created_before(c, "2023-07-01 00:00:00")
    kept, orders = deletes.delete_customers_set_null(c, h, erased)
    database = _stored(spark, "erase", customers=masking.mask_customers(kept), orders=orders)
    return spark.table(f"{database}.orders").select("order_id", "customer_id")


def deletion_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether deleting each store, ingredient and menu item would be refused."""
    s, g, m, r, h, i = _feeds(spark, data_dir, "stores", "ingredients", "menu_items",
                              "item_ingredients", "order_headers", "order_items")
    return deletes.deletion_guard(s, g, m, r, h, i)


def delete_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retire items unsold since 2025-07-01 unless still referenced; outcome per item."""
    m, r, i = _feeds(spark, data_dir, "menu_items", "item_ingredients", "order_items")
    outcomes, menu_after, recipes_after = deletes.retire_menu_items(m, r, i, "2025-07-01 00:00:00")
    _stored(spark, "retire", menu_items=menu_after, item_ingredients=recipes_after)
    return outcomes


# Deletion requests in the order in which they are applied: (stored table, condition).
DELETIONS = [
    ("customers", "created_at < timestamp_ntz'2024-01-01'"),
    ("orders", "order_timestamp < timestamp_ntz'2025-07-01'"),
    ("menu_items", "NOT EXISTS (SELECT 1 FROM {database}.order_items i WHERE i.item_id = menu_items.item_id)"),
    ("ingredients", "stock_quantity IS NULL"),
    ("menu_items", "category = 'Pizza'"),
    ("stores", "opened_at < timestamp_ntz'2020-01-01'"),
]


def delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the deletion requests to the stored tables, one after another; what became of each."""
    database = _stored(spark, "deletions", **load.prepare_dataset(read_all_feeds(spark, data_dir)))
    done = []
    for n, (table, condition) in enumerate(DELETIONS, 1):
        r = deletion.delete_rows(spark, database, table, condition.format(database=database))
        done.append((n, table, r.selected, r.refused, r.removed_children, r.cleared))
    return spark.createDataFrame(done, "request int, table_name string, selected_rows bigint, refused boolean, "
                                       "removed_children bigint, cleared_orders bigint")


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one record for each person, and all orders under it; persons with their orders counted."""
    c, h = _feeds(spark, data_dir, "customers", "order_headers")
    persons = tables.written(identity.merged_customers(c), "persons")
    database = _stored(spark, "merged-customers", customers=identity.merge_duplicate_customers(c, persons),
                       orders=identity.reassigned_orders(h, persons))
    counts = spark.table(f"{database}.orders").groupBy("customer_id").agg(F.count("*").alias("orders"))
    return spark.table(f"{database}.customers").join(counts, "customer_id", "left").select(
        "customer_id", "first_name", "last_name", "merged_records", "created_at",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))


def clustered_write(spark: SparkSession, data_dir: str, lines_per_bucket: int = 5_000_000) -> DataFrame:
    """Orders and lines bucketed and sorted by order_id; the lines table read back.

    The number of buckets follows the number of lines, so that a bucket fits one task.
    """
    h, i = _feeds(spark, data_dir, "order_headers", "order_items")
    buckets = max(4, -(-i.count() // lines_per_bucket))
    root = fresh_dir(spark, "clustered")
    suffix = root.rsplit("-", 1)[-1]
    writers.write_bucketed(current_orders(h), f"orders_by_order_{suffix}", f"{root}/orders",
                           "order_id", buckets)
    writers.write_bucketed(distinct_lines(i), f"order_items_by_order_{suffix}",
                           f"{root}/order_items", "order_id", buckets)
    return spark.table(f"order_items_by_order_{suffix}")


def write_orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders written one folder per order date; order count per folder read back."""
    (h,) = _feeds(spark, data_dir, "order_headers")
    root = fresh_dir(spark, "by-day")
    writers.write_by_day(current_orders(h), f"{root}/orders", "order_timestamp")
    return (spark.read.parquet(f"{root}/orders").groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("orders")))


# ---- order lines and order history -------------------------------------------------

def sales_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat table of all lines sold, stored for reporting tools."""
    h, i, s, z, m = _feeds(spark, data_dir, "order_headers", "order_items", "stores", "store_utc_offsets", "menu_items")
    return spark.table(_stored(spark, "reports", sales=lines.sales_extract(h, i, s, z, m)) + ".sales")


def margin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue less ingredient cost per menu item and per store."""
    return lines.margin_report(*_feeds(spark, data_dir, "order_headers", "order_items", "item_ingredients",
                                       "ingredient_costs"))


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each order with the period in which it was current."""
    return history.order_history(*_feeds(spark, data_dir, "order_headers"))


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per store as known at the month's close, and as known now."""
    return history.month_close_restatement(*_feeds(spark, data_dir, "order_headers", "order_items"))


def customer_data_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested record for each customer with all that is held about them, written as files."""
    records = customers.customer_records(*_feeds(spark, data_dir, "customers", "order_headers", "order_items",
                                                 "stores", "menu_items"))
    return tables.written(records, "customer-records")


# ---- loads -------------------------------------------------------------------------

def validate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violating prepared rows per target table and rule."""
    return load.validate_dataset(read_all_feeds(spark, data_dir))


def load_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-or-nothing load of the seven feeds into a fresh store."""
    return load.load_dataset(spark, data_dir, tables.new_database(spark, "order-store"))


def reset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the order store, reset it, and fill it again: rows of each table at every step."""
    database = tables.new_database(spark, "reset")
    location = spark.catalog.getDatabase(database).locationUri
    prepared = {name: tables.written(df, f"prepared-{name}")
                for name, df in load.prepare_dataset(read_all_feeds(spark, data_dir)).items()}

    def fill() -> None:
        for name, df in prepared.items():
            df.select(spark.table(f"{database}.{name}").columns).write.insertInto(f"{database}.{name}")

    def rows() -> dict[str, int]:
        return {name: spark.table(f"{database}.{name}").count() for name in prepared}

    catalog.reset_tables(spark, database, location)
    fill()
    before = rows()
    catalog.reset_tables(spark, database, location)
    after = rows()
    fill()
    reloaded = rows()
    return spark.createDataFrame([(t, before[t], after[t], reloaded[t]) for t in prepared],
                                 "table_name string, rows_before bigint, rows_after bigint, rows_reloaded bigint")


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order feeds month by month of arrival, each month twice; what its first load changed."""
    h, i = _feeds(spark, data_dir, "order_headers", "order_items")
    database = tables.new_database(spark, "deliveries")
    month = F.trunc("ingested_at", "month").alias("month")
    done = []
    for (start,) in sorted(h.select(month).union(i.select(month)).distinct().collect()):
        arrived = ((F.col("ingested_at") >= F.lit(str(start)).cast("timestamp_ntz"))
                   & (F.col("ingested_at") < F.add_months(F.lit(str(start)).cast("date"), 1).cast("timestamp_ntz")))
        changed, _ = (deliveries.load_delivery(spark, database, h.where(arrived), i.where(arrived)) for _ in range(2))
        revenue = deliveries.stored_days(spark, database, "daily_sales").agg(F.sum("revenue")).first()[0]
        done.append((start, *changed.values(), revenue))
    return spark.createDataFrame(done, "month date, new_orders bigint, changed_orders bigint, new_lines bigint, "
                                       "changed_days bigint, revenue decimal(38,2)")


def load_dataset_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load passing rows into a fresh store and return the quarantine of failing ones."""
    return load.load_dataset_quarantine(spark, data_dir, tables.new_database(spark, "order-store"))


# ---- sketches and anomalies --------------------------------------------------------

def approx_distinct_customers_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per store."""
    (h,) = _feeds(spark, data_dir, "order_headers")
    return sketches.approx_distinct_customers_per_store(h)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, p90 and p99 order value per store."""
    h, i, s = _feeds(spark, data_dir, "order_headers", "order_items", "stores")
    return sketches.approx_order_value_quantiles(h, i, s)


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter items by units sold."""
    h, i, m = _feeds(spark, data_dir, "order_headers", "order_items", "menu_items")
    return sketches.approx_top_items(h, i, m)


def order_value_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders far above their store's usual value."""
    h, i, s = _feeds(spark, data_dir, "order_headers", "order_items", "stores")
    return sketches.order_value_anomalies(h, i, s)


# ---- baskets -----------------------------------------------------------------------

def item_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item pairs bought together more often than chance."""
    h, i, m = _feeds(spark, data_dir, "order_headers", "order_items", "menu_items")
    return baskets.item_pair_affinity(h, i, m)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item sets in at least 1% of orders."""
    h, i, m = _feeds(spark, data_dir, "order_headers", "order_items", "menu_items")
    return baskets.frequent_itemsets(h, i, m)


# ---- predictive reports ------------------------------------------------------------

def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily order forecast per store for 2025-12-04 to 2025-12-31."""
    h, s = _feeds(spark, data_dir, "order_headers", "stores")
    return models.demand_forecast(h, s)


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability per customer with orders before 2025-10-01."""
    h, i, c = _feeds(spark, data_dir, "order_headers", "order_items", "customers")
    return models.churn_prediction(h, i, c)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer segments by recency, frequency and spend."""
    h, i, c = _feeds(spark, data_dir, "order_headers", "order_items", "customers")
    return models.customer_segments(h, i, c)


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five unbought menu items recommended to each registered customer."""
    h, i, m, c = _feeds(spark, data_dir, "order_headers", "order_items", "menu_items",
                        "customers")
    return models.item_recommendations(h, i, m, c)


def status_funnel_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each store's orders per month that reached Completed or Cancelled."""
    (h,) = _feeds(spark, data_dir, "order_headers")
    return stores.status_funnel_per_store(h)


def completion_delay_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes from order to its first Completed version, per store and hour of day."""
    (h,) = _feeds(spark, data_dir, "order_headers")
    return stores.completion_delay_per_store(h)
