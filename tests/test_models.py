"""Predictive reports checked on held-out data and on their structural promises."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from tests.conftest import duck_rows
from tillroll import jobs


def _actual_daily(sf: str) -> dict:
    rows = duck_rows("""
        WITH cur AS (SELECT DISTINCT ON (order_id) * FROM order_headers ORDER BY order_id, ingested_at DESC),
        c AS (SELECT store_id, order_timestamp::DATE d, count(*) n FROM cur
              WHERE store_id IN (SELECT store_id FROM stores) GROUP BY 1, 2),
        days AS (SELECT unnest(generate_series(DATE '2025-11-27', DATE '2025-12-31', INTERVAL 1 DAY))::DATE d)
        SELECT s.store_id, days.d, coalesce(c.n, 0) FROM stores s CROSS JOIN days
        LEFT JOIN c ON c.store_id = s.store_id AND c.d = days.d""", sf)
    return {(s, d): n for s, d, n in rows}


def test_forecast_beats_last_week(spark, sf001):
    actual = _actual_daily(sf001)
    got = {(r[0], r[1]): r[2] for r in jobs.demand_forecast(spark, sf001).collect()}
    assert all(v >= 0 for v in got.values())
    targets = [k for k in actual if k[1].isoformat() >= "2025-12-04"]
    assert set(targets) == set(got)
    week = [date(2025, 11, 27) + timedelta(days=i) for i in range(7)]
    same_weekday = {d.weekday(): d for d in week}
    mae = np.mean([abs(actual[k] - got[k]) for k in targets])
    base = np.mean([abs(actual[k] - actual[(k[0], same_weekday[k[1].weekday()])]) for k in targets])
    assert mae <= base


def _auc(score, label):
    order = np.argsort(score, kind="mergesort")
    s, y = np.asarray(score)[order], np.asarray(label)[order]
    ranks = np.empty(len(s))
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[i:j + 1] = (i + j) / 2 + 1
        i = j + 1
    pos = y.sum()
    neg = len(y) - pos
    return (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_churn_scores_rank_as_well_as_recency(spark, sf001):
    truth = duck_rows("""
        WITH cur AS (SELECT DISTINCT ON (order_id) * FROM order_headers ORDER BY order_id, ingested_at DESC),
        reg AS (SELECT * FROM cur WHERE customer_id IN (SELECT customer_id FROM customers)),
        pre AS (SELECT customer_id, max(order_timestamp) last FROM reg
                WHERE order_timestamp < TIMESTAMP '2025-10-01' GROUP BY 1),
        post AS (SELECT DISTINCT customer_id FROM reg WHERE order_timestamp >= TIMESTAMP '2025-10-01')
        SELECT customer_id, epoch(TIMESTAMP '2025-10-01' - last) / 86400,
               CASE WHEN post.customer_id IS NULL THEN 1 ELSE 0 END
        FROM pre LEFT JOIN post USING (customer_id)""", sf001)
    got = {r[0]: r[1] for r in jobs.churn_prediction(spark, sf001).collect()}
    assert set(got) == {t[0] for t in truth}
    assert all(0.0 <= p <= 1.0 for p in got.values())
    labels = np.array([t[2] for t in truth])
    ours = _auc(np.array([got[t[0]] for t in truth]), labels)
    base = _auc(np.array([t[1] for t in truth]), labels)
    assert ours >= base - 0.02


def test_segments_cover_every_ordering_customer(spark, sf001):
    seg = jobs.customer_segments(spark, sf001)
    rows = seg.collect()
    ids = [r["customer_id"] for r in rows]
    assert len(ids) == len(set(ids))
    expected = duck_rows("""
        WITH cur AS (SELECT DISTINCT ON (order_id) * FROM order_headers ORDER BY order_id, ingested_at DESC)
        SELECT count(DISTINCT customer_id) FROM cur WHERE customer_id IN (SELECT customer_id FROM customers)""",
                         sf001)[0][0]
    assert len(ids) == expected
    means = {}
    for r in rows:
        means.setdefault(r["segment"], []).append(float(r["monetary"]))
    ranked = [np.mean(means[s]) for s in sorted(means)]
    assert sorted(means) == list(range(1, len(means) + 1))
    assert ranked == sorted(ranked, reverse=True)


def test_recommendations_are_new_menu_items(spark, sf001):
    recs = jobs.item_recommendations(spark, sf001)
    bought = duck_rows("""
        WITH cur AS (SELECT DISTINCT ON (order_id) * FROM order_headers ORDER BY order_id, ingested_at DESC)
        SELECT DISTINCT cur.customer_id, l.item_id FROM order_items l JOIN cur USING (order_id)
        WHERE l.quantity > 0 AND l.price_at_time_of_order IS NOT NULL""", sf001)
    menu = {r[0] for r in duck_rows("SELECT item_id FROM menu_items", sf001)}
    rows = recs.collect()
    assert rows
    assert not ({(r["customer_id"], r["item_id"]) for r in rows} & set(bought))
    assert all(r["item_id"] in menu and 1 <= r["rank"] <= 5 for r in rows)
    registered = {r[0] for r in duck_rows("SELECT customer_id FROM customers", sf001)}
    owned: dict[int, set[int]] = {c: set() for c in registered}
    for customer, item in bought:
        if customer in registered and item in menu:
            owned[customer].add(item)
    sold = set().union(*owned.values())
    given = Counter(r["customer_id"] for r in rows)
    assert all(given[c] == min(5, len(sold - mine)) for c, mine in owned.items())
