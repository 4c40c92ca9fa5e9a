"""Sketch reports within their stated error of the exact answers; anomalies exactly."""

from __future__ import annotations

from tests.conftest import assert_matches_sql, duck_rows
from tillroll import jobs
from tillroll.operators import sketches


def test_distinct_customers_within_five_percent(spark, sf001):
    got = {r[0]: r[1] for r in jobs.approx_distinct_customers_per_store(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in duck_rows(sketches.APPROX_DISTINCT_CUSTOMERS_PER_STORE_SQL, sf001)}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert (got[k] == 0) if v == 0 else abs(got[k] - v) <= 0.05 * v


def test_quantiles_within_rank_error(spark, sf001):
    got = {r[0]: r for r in jobs.approx_order_value_quantiles(spark, sf001).collect()}
    values = duck_rows("""
        WITH cur AS (SELECT DISTINCT ON (order_id) * FROM order_headers ORDER BY order_id, ingested_at DESC),
        l AS (SELECT DISTINCT * FROM order_items WHERE quantity > 0 AND price_at_time_of_order IS NOT NULL)
        SELECT cur.store_id, list(v ORDER BY v) FROM cur JOIN (
          SELECT order_id, sum(quantity * price_at_time_of_order)::DOUBLE AS v FROM l GROUP BY order_id
        ) t USING (order_id) WHERE cur.store_id IN (SELECT store_id FROM stores) GROUP BY 1""", sf001)
    assert len(values) == len(got)
    for store, vals in values:
        n = len(vals)
        row = got[store]
        assert row["orders"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = -(-q * n // 1)
            positions = [i + 1 for i, x in enumerate(vals) if abs(x - row[name]) < 1e-9]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_top_items_bounds(spark, sf001):
    got = {r[0]: r[1] for r in jobs.approx_top_items(spark, sf001).collect()}
    units = dict(duck_rows(sketches.APPROX_TOP_ITEMS_SQL.replace(
        "SELECT item_id, units::DOUBLE AS est_units FROM u WHERE units >= 0.02 * (SELECT sum(units) FROM u)",
        "SELECT item_id, units::DOUBLE FROM u"), sf001))
    total = sum(units.values())
    assert {i for i, u in units.items() if u >= 0.02 * total} <= set(got)
    assert all(units[i] >= 0.015 * total and abs(got[i] - units[i]) <= 0.005 * total for i in got)


def test_anomalies_match_sql(spark, sf001):
    assert_matches_sql(jobs.order_value_anomalies(spark, sf001), sketches.ORDER_VALUE_ANOMALIES_SQL,
                       sf001)
