"""Customer, store, item and inventory reports against SQL statements of the same result."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql
from tillroll import jobs
from tillroll.operators import customers, inventory, items, stores

CASES = [
    (jobs.customer_lifetime_value, customers.CUSTOMER_LIFETIME_VALUE_SQL),
    (jobs.rfm_scores, customers.RFM_SCORES_SQL),
    (jobs.cohort_retention, customers.COHORT_RETENTION_SQL),
    (jobs.repeat_customer_rate, customers.REPEAT_CUSTOMER_RATE_SQL),
    (jobs.customer_order_sessions, customers.CUSTOMER_ORDER_SESSIONS_SQL),
    (jobs.top_customers_per_store, customers.TOP_CUSTOMERS_PER_STORE_SQL),
    (jobs.store_monthly_kpis, stores.STORE_MONTHLY_KPIS_SQL),
    (jobs.hour_weekday_heatmap, stores.HOUR_WEEKDAY_HEATMAP_SQL),
    (jobs.peak_hour_per_store, stores.PEAK_HOUR_PER_STORE_SQL),
    (jobs.store_daily_revenue, stores.STORE_DAILY_REVENUE_SQL),
    (jobs.revenue_rollup, stores.REVENUE_ROLLUP_SQL),
    (jobs.category_mix_per_store, stores.CATEGORY_MIX_PER_STORE_SQL),
    (jobs.basket_size_histogram, items.BASKET_SIZE_HISTOGRAM_SQL),
    (jobs.price_drift, items.PRICE_DRIFT_SQL),
    (jobs.price_lookup, items.PRICE_LOOKUP_SQL),
    (jobs.ingredient_demand_per_store_day, inventory.INGREDIENT_DEMAND_PER_STORE_DAY_SQL),
    (jobs.stock_cover_days, inventory.STOCK_COVER_DAYS_SQL),
    (jobs.status_funnel_per_store, stores.STATUS_FUNNEL_PER_STORE_SQL),
    (jobs.completion_delay_per_store, stores.COMPLETION_DELAY_PER_STORE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)
