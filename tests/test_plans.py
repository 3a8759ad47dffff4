"""Physical plans: built-in operators only where SQL can express the job, pushed filters, and the same
results when no side is small enough to broadcast."""

import pytest

from starling.plans import audits, reports, star
from tests.conftest import rows_of

PYTHON_STAGES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
JOBS = [reports.monthly_revenue, reports.top_customers, reports.seller_scorecard, reports.order_lifecycle_wide,
        reports.delivery_by_state, star.load_fact_sales, audits.check_orphan_references, audits.check_business_rules]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_stage(spark, sf_dir, job):
    text = plan(job(spark, sf_dir))
    assert not any(p in text for p in PYTHON_STAGES)


def test_status_filter_reaches_the_scan(spark, sf_dir):
    text = plan(reports.monthly_delivery_performance(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(order_status), Not(In(order_status, [canceled,created]))" in text
    assert "order_approved_at" not in text.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize("job", JOBS[:5], ids=[j.__name__ for j in JOBS[:5]])
def test_same_result_without_broadcast(spark, sf_dir, job):
    expected = rows_of(job(spark, sf_dir))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        df = job(spark, sf_dir)
        assert "SortMergeJoin" in plan(df) or "Join" not in plan(df)
        assert rows_of(df) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_top_k_per_key_is_cut_before_the_shuffle(spark, sf_dir):
    from starling.operators import catalog as C
    from starling.plans import catalog as K
    first = C.first_valid_per_url(K.listings(K.parsed_pages(spark, sf_dir)))
    text = plan(first)
    assert "WindowGroupLimit" in text and "Partial" in text.split("Exchange hashpartitioning(product_url")[1]


def test_hot_seller_without_broadcast(spark):
    import datetime as dt
    from decimal import Decimal

    from starling.plans import marketplace as mk
    # Made-up marketplace rows: seller s0 holds a third of all items.
    n = 600
    orders = spark.createDataFrame([(f"o{i}", f"c{i % 50}", "delivered", dt.datetime(2018, 1, 1 + i % 28),
                                     dt.datetime(2018, 2, 1)) for i in range(n)],
                                   "order_id string, customer_id string, order_status string, "
                                   "order_purchase_timestamp timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    orders = orders.selectExpr("*", "cast(null as timestamp_ntz) as order_approved_at",
                               "cast(null as timestamp_ntz) as order_delivered_carrier_date",
                               "order_purchase_timestamp + interval 3 days as order_delivered_customer_date")
    items = spark.createDataFrame([(f"o{i}", 1, "p1", "s0" if i % 3 == 0 else f"s{i % 7 + 1}", Decimal("10.00"),
                                    Decimal("1.00")) for i in range(n)],
                                  "order_id string, order_item_id int, product_id string, seller_id string, "
                                  "price decimal(18,2), freight_value decimal(18,2)")
    customers = spark.createDataFrame([(f"c{i}", f"u{i % 20}", 100, "x", "SP") for i in range(50)],
                                      "customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
                                      "customer_city string, customer_state string")
    sellers = spark.createDataFrame([(f"s{i}", 200, "y", "RJ") for i in range(8)],
                                    "seller_id string, seller_zip_code_prefix int, seller_city string, "
                                    "seller_state string")
    reviews = spark.createDataFrame([("r0", "o0", 5), ("r1", "o3", 1)], "review_id string, order_id string, "
                                                                         "review_score int")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        sales = mk.sales_rows(items, orders, customers, sellers)
        got = {r["seller_id"]: (r["revenue"], r["orders"], r["on_time_pct"], r["avg_score"])
               for r in reports.seller_scores(sales, mk.fulfillment_rows(orders), reviews).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert got["s0"] == (Decimal("2000.00"), 200, Decimal("100.00"), 3.0)
    assert sum(v[1] for v in got.values()) == n
