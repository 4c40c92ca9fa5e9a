"""Sales reports against their SQL statement of the same result, on the sf0.01 feeds."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql
from tillroll import jobs
from tillroll.operators import sales

CASES = [
    (jobs.revenue_per_store, sales.REVENUE_PER_STORE_SQL, True),
    (jobs.top_customers, sales.TOP_CUSTOMERS_SQL, True),
    (jobs.most_popular_item, sales.MOST_POPULAR_ITEM_SQL, True),
    (jobs.average_order_value, sales.AVERAGE_ORDER_VALUE_SQL, False),
    (jobs.busiest_hours, sales.BUSIEST_HOURS_SQL, True),
    (jobs.order_trends, sales.ORDER_TRENDS_SQL, True),
    (jobs.sales_performance, sales.SALES_PERFORMANCE_SQL, False),
    (jobs.popular_items, sales.POPULAR_ITEMS_SQL, False),
    (jobs.ingredient_usage, sales.INGREDIENT_USAGE_SQL, True),
    (jobs.store_comparison, sales.STORE_COMPARISON_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql, ordered):
    assert_matches_sql(job(spark, sf001), sql, sf001, ordered)
