"""Range-partitioned helpers against plain Python on rows built by the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from tests.conftest import assert_same_rows
from tillroll.operators.components import connected_components
from tillroll.operators.ranking import gap_sessions, group_quantile_values, positions


def _orders(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, order_timestamp timestamp_ntz, "
                                       "order_id long")


def _brute_sessions(rows, gap):
    out = []
    by_key = {}
    for k, t, o in rows:
        by_key.setdefault(k, []).append((t, o))
    for k, items in by_key.items():
        items.sort()
        start = last = items[0][0]
        n = 1
        for t, _ in items[1:]:
            if t - last > gap:
                out.append((k, start, last, n))
                start, n = t, 0
            n += 1
            last = t
        out.append((k, start, last, n))
    return out


def test_sessions_with_one_hot_customer(spark):
    # Made-up orders: customer 1 holds most rows, with gaps of exactly 30 minutes,
    # equal timestamps and long breaks; a few other customers interleave.
    rnd = random.Random(5)
    t0 = datetime(2025, 1, 1)
    rows, t, oid = [], t0, 0
    for _ in range(6000):
        t += timedelta(minutes=rnd.choice([0, 5, 30, 30, 31, 240]))
        oid += 1
        rows.append((1, t, oid))
    for k in range(2, 40):
        for j in range(rnd.randint(1, 30)):
            oid += 1
            rows.append((k, t0 + timedelta(minutes=rnd.randint(0, 5000)), oid))
    got = gap_sessions(_orders(spark, rows), "customer_id", "order_timestamp", "order_id",
                       30 * 60 * 1_000_000)
    assert_same_rows([tuple(r) for r in got.collect()],
                     _brute_sessions(rows, timedelta(minutes=30)))


def test_positions_and_group_quantiles(spark):
    rnd = random.Random(9)
    vals = [(rnd.choice([1, 1, 1, 2, 3]), rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(vals, "g long, v long, i long")
    got = {r["i"]: r["position"] for r in positions(df, ["v", "i"]).collect()}
    expected = {i: p + 1 for p, (_, _, i) in enumerate(sorted(vals, key=lambda x: (x[1], x[2])))}
    assert got == expected
    q = {r["g"]: (r["n"], r["q1"], r["q3"])
         for r in group_quantile_values(df, "g", "v", {"q1": 0.25, "q3": 0.75}).collect()}
    for g in {x[0] for x in vals}:
        vs = sorted(v for gg, v, _ in vals if gg == g)
        n = len(vs)
        assert q[g] == (n, vs[-(-n // 4) - 1], vs[-(-3 * n // 4) - 1])


def test_sessionize_matches_plain_python(spark):
    from tillroll.operators.customers import sessionize
    # Made-up orders: customer 1 has nine tenths of them.
    rnd = random.Random(3)
    t0 = datetime(2025, 1, 1)
    rows, t = [], t0
    for oid in range(1, 3001):
        t += timedelta(minutes=rnd.choice([0, 10, 30, 31, 600]))
        rows.append((1 if oid % 10 else 2 + oid % 7, t, oid))
    got = sessionize(_orders(spark, rows))
    assert_same_rows([tuple(r) for r in got.collect()],
                     _brute_sessions(rows, timedelta(minutes=30)))


@pytest.mark.parametrize("size", [1, 5, 40])
def test_components_of_a_chain(spark, size):
    edges = spark.createDataFrame([(i, i + 1) for i in range(size)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 0) for i in range(size + 1)}
