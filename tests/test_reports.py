"""Each marketplace report against its SQL statement over the same tables."""

import pytest

from starling.plans import reports as r
from tests.conftest import assert_same_as_sql

CASES = [
    (r.monthly_revenue, r.MONTHLY_REVENUE_SQL),
    (r.daily_revenue_moving_avg, r.DAILY_REVENUE_MOVING_AVG_SQL),
    (r.top_customers, r.TOP_CUSTOMERS_SQL),
    (r.customer_frequency_segments, r.CUSTOMER_FREQUENCY_SEGMENTS_SQL),
    (r.top_categories, r.TOP_CATEGORIES_SQL),
    (r.top_products, r.TOP_PRODUCTS_SQL),
    (r.payment_mix, r.PAYMENT_MIX_SQL),
    (r.installment_distribution, r.INSTALLMENT_DISTRIBUTION_SQL),
    (r.monthly_delivery_performance, r.MONTHLY_DELIVERY_PERFORMANCE_SQL),
    (r.delay_vs_review_score, r.DELAY_VS_REVIEW_SCORE_SQL),
    (r.delivery_by_state, r.DELIVERY_BY_STATE_SQL),
    (r.monthly_review_score, r.MONTHLY_REVIEW_SCORE_SQL),
    (r.review_score_distribution, r.REVIEW_SCORE_DISTRIBUTION_SQL),
    (r.worst_sellers, r.WORST_SELLERS_SQL),
    (r.seller_scorecard, r.SELLER_SCORECARD_SQL),
    (r.lead_conversion_by_origin, r.LEAD_CONVERSION_BY_ORIGIN_SQL),
    (r.lead_revenue_by_origin, r.LEAD_REVENUE_BY_ORIGIN_SQL),
    (r.sales_cycle_by_segment, r.SALES_CYCLE_BY_SEGMENT_SQL),
    (r.order_lifecycle_wide, r.ORDER_LIFECYCLE_WIDE_SQL),
    (r.seller_monthly_revenue, r.SELLER_MONTHLY_REVENUE_SQL),
    (r.customer_cohort_retention, r.CUSTOMER_COHORT_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf_dir, job, sql):
    assert_same_as_sql(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ + "_odd" for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, job, sql):
    from tests.conftest import data_root
    odd = f"{data_root()}/odd"
    assert_same_as_sql(job(spark, odd), sql, odd)
