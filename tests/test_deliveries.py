"""Loading deliveries one after another, twice, and again after a stop."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tests.conftest import assert_matches_sql
from tillroll import jobs
from tillroll.model import TABLES
from tillroll.plans import deliveries
from tillroll.sources import tables


def test_matches_sql(spark, sf0001):
    assert_matches_sql(jobs.incremental_load(spark, sf0001), deliveries.INCREMENTAL_LOAD_SQL, sf0001)


def test_stopped_load_can_run_again(spark, monkeypatch):
    # Made-up orders: order 1 moves to another day and store, and leaves its first day empty.
    t = datetime
    headers = spark.createDataFrame(
        [(1, None, 1, t(2025, 1, 9), Decimal(0), "Pending", t(2025, 1, 9)), (1, None, 2, t(2025, 1, 10), Decimal(0), None, t(2025, 2, 1)),
         (2, None, 2, t(2025, 1, 10), Decimal(0), "Pending", t(2025, 2, 1))], TABLES["order_headers"].schema)
    items = spark.createDataFrame([(1, 1, 1, 2, Decimal("1.50"), t(2025, 1, 9)), (2, 2, 1, 1, Decimal("4.00"), t(2025, 2, 3)),
                                   (3, 9, 1, 1, Decimal("9.00"), t(2025, 2, 3))], TABLES["order_items"].schema)
    database = tables.new_database(spark, "deliveries-test")

    def load(month):
        arrived = f"month(ingested_at) = {month}"
        return tuple(deliveries.load_delivery(spark, database, headers.where(arrived), items.where(arrived)).values())

    def sales():
        return {(r["store_id"], r["order_date"].day): (r["orders"], float(r["revenue"]))
                for r in deliveries.stored_days(spark, database, "daily_sales").collect()}

    assert load(1) == (1, 0, 1, 1) and load(1) == (0, 0, 0, 0)
    assert sales() == {(1, 9): (1, 3.0)}

    def stop(*_):
        raise RuntimeError("stopped")

    for step in ("add_rows", "written"):
        with monkeypatch.context() as broken, pytest.raises(RuntimeError):
            broken.setattr(deliveries, step, stop)
            load(2)
    assert load(2)[:3] == (1, 1, 2)
    assert load(2) == (0, 0, 0, 0)
    assert sales() == {(2, 10): (2, 7.0)}
    assert deliveries.stored_days(spark, database, "orders").count() == 2
