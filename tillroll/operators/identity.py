"""Customer records that belong to one person: matching pairs and identity groups.

Two records match when they share a normalised email (trimmed, NFC, lower case)
or a normalised phone (its decimal digits, at least seven). Contacts are the
join key, never the customer, and every step is an equi-join or an aggregation.

Contacts leave the customer rows as SHA-256 digests only: equal contacts still meet, and
nothing that is shuffled or written holds one in clear.

Identity groups are the connected components of records linked by a shared contact. Each
record is linked with the smallest record of each of its contacts, so a contact with very
many holders costs one link for each, not one for each pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import masks
from tillroll.operators.components import connected_components
from tillroll.operators.masking import mask_customers
from tillroll.operators.orders import current_orders, distinct_customers


def contact_keys(customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, kind, key) for every usable contact; key is its digest."""
    c = distinct_customers(customers).select(
        "customer_id", masks.normalized_email("email").alias("email_key"),
        masks.normalized_phone("phone_number").alias("phone_key"))
    emails = c.select("customer_id", F.lit("email").alias("kind"), F.col("email_key").alias("key"))
    phones = c.select("customer_id", F.lit("phone").alias("kind"), F.col("phone_key").alias("key"))
    return (emails.unionByName(phones).filter(F.col("key").isNotNull())
            .withColumn("key", F.sha2("key", 256)).distinct())


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Pairs (a < b) of records sharing a normalised email or phone, and on what.

    The result holds one row per matching pair by definition, so its size is the
    sum over shared contacts of the squared number of holders.
    """
    keys = contact_keys(customers)
    a = keys.select(F.col("customer_id").alias("customer_id_a"), "kind", "key")
    b = keys.select(F.col("customer_id").alias("customer_id_b"), "kind", "key")
    pairs = (a.join(b, ["kind", "key"]).filter(F.col("customer_id_a") < F.col("customer_id_b"))
             .groupBy("customer_id_a", "customer_id_b")
             .agg(F.collect_set("kind").alias("_kinds")))
    return pairs.select(
        "customer_id_a", "customer_id_b",
        F.when(F.size("_kinds") == 2, "both").otherwise(F.element_at("_kinds", 1))
        .alias("matched_on"))


def customer_identity_groups(customers: DataFrame) -> DataFrame:
    """Records in identity groups of two or more: group_id (smallest id) and group size."""
    keys = contact_keys(customers)
    first = keys.groupBy("kind", "key").agg(F.min("customer_id").alias("b"))
    links = keys.join(first, ["kind", "key"]).select(F.col("customer_id").alias("a"), "b")
    groups = connected_components(links)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("group_id"), "group_size")


def merged_customers(customers: DataFrame) -> DataFrame:
    """Each customer_id with ``person``, the smallest id among the records of the same person."""
    groups = customer_identity_groups(customers).select("customer_id", "group_id")
    return customers.select("customer_id").distinct().join(groups, "customer_id", "left").select(
        "customer_id", F.coalesce("group_id", "customer_id").alias("person"))


def merge_duplicate_customers(customers: DataFrame, persons: DataFrame) -> DataFrame:
    """One masked record a person: the one with the smallest id, and how many records it stands for.

    It was created when the first of them was. ``persons`` comes from :func:`merged_customers`.
    """
    once = distinct_customers(customers)
    merged = once.select("customer_id", "created_at").join(persons, "customer_id").groupBy("person").agg(
        F.count("*").alias("merged_records"), F.min("created_at").alias("created_at"))
    kept = mask_customers(once.join(merged.select(F.col("person").alias("customer_id")), "customer_id", "left_semi"))
    return kept.drop("created_at").join(merged.withColumnRenamed("person", "customer_id"), "customer_id")


def reassigned_orders(headers: DataFrame, persons: DataFrame) -> DataFrame:
    """Current orders, those of merged records under the person's customer_id.

    Only ids that change are joined; guest orders and unknown ids stay as they are.
    """
    moved = persons.where("person <> customer_id")
    orders = current_orders(headers)
    moves = orders.where(F.col("customer_id").isNotNull()).join(moved, "customer_id").select("order_id", "person")
    return orders.join(moves, "order_id", "left").withColumn(
        "customer_id", F.coalesce("person", "customer_id")).select(*headers.columns)


DUPLICATE_CUSTOMERS_SQL = """
WITH c AS (SELECT DISTINCT ON (customer_id) * FROM customers ORDER BY customer_id),
k AS (
  SELECT customer_id, 'email' AS kind, lower(nfc_normalize(trim(email))) AS key FROM c
  UNION
  SELECT customer_id, 'phone', regexp_replace(phone_number, '[^0-9]', '', 'g') FROM c
),
good AS (
  SELECT * FROM k WHERE key IS NOT NULL AND (
    (kind = 'email' AND length(key) > 0 AND strpos(key, '@') > 0) OR (kind = 'phone' AND length(key) >= 7))
),
p AS (
  SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, a.kind
  FROM good a JOIN good b ON a.kind = b.kind AND a.key = b.key AND a.customer_id < b.customer_id
)
SELECT customer_id_a, customer_id_b,
       CASE WHEN count(DISTINCT kind) = 2 THEN 'both' ELSE min(kind) END AS matched_on
FROM p GROUP BY 1, 2
"""
