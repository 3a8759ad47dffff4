"""Facts, dimensions and audits against SQL over the same tables."""

import pytest

from starling.plans import audits as A
from starling.plans import star as S
from tests.conftest import assert_same_as_sql, data_root

CASES = [
    (S.load_fact_sales, S.LOAD_FACT_SALES_SQL),
    (S.load_fact_order_fulfillment, S.LOAD_FACT_ORDER_FULFILLMENT_SQL),
    (S.load_fact_payments, S.LOAD_FACT_PAYMENTS_SQL),
    (S.load_fact_reviews, S.LOAD_FACT_REVIEWS_SQL),
    (S.load_fact_seller_leads, S.LOAD_FACT_SELLER_LEADS_SQL),
    (S.dim_customer, S.DIM_CUSTOMER_SQL),
    (S.dim_seller, S.DIM_SELLER_SQL),
    (S.dim_lead, S.DIM_LEAD_SQL),
    (S.extract_since_watermark, S.EXTRACT_SINCE_WATERMARK_SQL),
    (A.check_duplicate_keys, A.CHECK_DUPLICATE_KEYS_SQL),
    (A.check_orphan_references, A.CHECK_ORPHAN_REFERENCES_SQL),
    (A.fact_row_counts, A.FACT_ROW_COUNTS_SQL),
    (S.dim_date_calendar, S.DIM_DATE_CALENDAR_SQL),
    (A.check_business_rules, A.CHECK_BUSINESS_RULES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_star_matches_sql(spark, sf_dir, job, sql):
    assert_same_as_sql(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ + "_odd" for c in CASES])
def test_star_matches_sql_on_odd_rows(spark, job, sql):
    odd = f"{data_root()}/odd"
    assert_same_as_sql(job(spark, odd), sql, odd)
