"""Basket analysis against SQL (pairs) and a brute-force count of item sets."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, assert_same_rows, duck_rows
from tillroll import jobs
from tillroll.operators import baskets


def test_pairs_match_sql(spark, sf001):
    assert_matches_sql(jobs.item_pair_affinity(spark, sf001), baskets.ITEM_PAIR_AFFINITY_SQL, sf001)


def test_pairs_with_large_basket(spark):
    # Made-up baskets for the test: one order holds most lines, plus odd rows
    # (a repeated line, a zero quantity and a null price).
    from datetime import datetime
    t = datetime(2025, 1, 1)
    headers = spark.createDataFrame(
        [(o, None, 1, t, 0, "Pending", t) for o in range(1, 8)],
        "order_id long, customer_id long, store_id long, order_timestamp timestamp_ntz, "
        "total_amount int, status string, ingested_at timestamp_ntz").withColumn(
        "total_amount", F.lit(0).cast("decimal(10,2)"))
    lines = [(100 + k, 1, k, 1, 1, t) for k in range(1, 30)]
    lines += [(200, 2, 1, 1, 1, t), (201, 2, 2, 1, 1, t), (201, 2, 2, 1, 1, t), (202, 3, 1, 1, 1, t),
              (203, 3, 2, 1, 1, t), (204, 4, 1, 0, 1, t), (205, 4, 2, 1, None, t)]
    items = spark.createDataFrame(lines, "order_item_id long, order_id long, item_id long, "
                                         "quantity int, price_at_time_of_order int, ingested_at timestamp_ntz")
    items = items.withColumn("price_at_time_of_order", items["price_at_time_of_order"].cast("decimal(10,2)"))
    menu = spark.createDataFrame([(k, "x", "c", None, 1) for k in range(1, 30)],
                                 "item_id long, name string, category string, size string, price int")
    got = baskets.item_pair_affinity(headers, items, menu).select("item_a", "item_b", "together")
    assert_same_rows([tuple(r) for r in got.collect()], [(1, 2, 3)])


def test_itemsets_match_brute_force(spark, sf001):
    rows = duck_rows("""
        SELECT list(DISTINCT item_id) FROM order_items
        WHERE quantity > 0 AND price_at_time_of_order IS NOT NULL
          AND order_id IN (SELECT order_id FROM order_headers) AND item_id IN (SELECT item_id FROM menu_items)
        GROUP BY order_id""", sf001)
    sets = [frozenset(r[0]) for r in rows]
    n = len(sets)
    need = 0.01 * n
    counts = {}
    level = {frozenset([i]) for s in sets for i in s}
    while level:
        found = {}
        for cand in level:
            c = sum(1 for s in sets if cand <= s)
            if c >= need:
                found[cand] = c
        counts.update(found)
        keys = list(found)
        level = {a | b for a, b in combinations(keys, 2) if len(a | b) == len(a) + 1}
    expected = [(tuple(sorted(k)), len(k), v, v / n) for k, v in counts.items()]
    got = [(tuple(r[0]), r[1], r[2], r[3]) for r in jobs.frequent_itemsets(spark, sf001).collect()]
    assert_same_rows(got, expected)
