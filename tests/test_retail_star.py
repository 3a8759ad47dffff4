"""The retail star from the retail tables."""

import datetime as dt
import json
import tempfile

from starling.plans import retail_star
from tests.conftest import assert_same_as_sql


def test_wide_lines_equal_sql_also_after_a_second_load(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="retail-star-test-") + "/star"
    retail_star.load_retail_star(spark, sf_dir, root)
    assert_same_as_sql(retail_star.retail_sales_wide(spark, sf_dir, root), retail_star.RETAIL_SALES_WIDE_SQL, sf_dir)


def test_dimension_members(spark, small_dir):
    run = dt.datetime(2024, 5, 1)
    rows = retail_star.retail_dimensions(spark, small_dir, run).collect()
    src = retail_star.retail_sources(spark, small_dir)
    tables = {"dim_currency": "currencies", "dim_payment_method": "payment_methods", "dim_customer": "users", "dim_branch": "branches", "dim_product": "products"}
    for dimension, table in tables.items():
        members = {r["member_key"]: r for r in rows if r["dimension"] == dimension}
        assert sorted(members) == [-1, *range(1, src[table].count() + 1)] and members[-1]["source_id"] is None
    codes = {r["currency_id"]: r["currency_code"] for r in src["currencies"].collect()}
    wanted = {r["user_id"]: codes.get(r["preferred_currency_id"]) for r in src["users"].collect()}
    customers = [r for r in rows if r["dimension"] == "dim_customer" and r["member_key"] > 0]
    assert {r["source_id"]: json.loads(r["attributes"]).get("preferred_currency") for r in customers} == wanted
    assert all(r["valid_from"] == run and r["valid_to"] is None for r in customers)
    cities = {r["branch_id"]: r["city"] for r in src["branches"].collect()}
    assert {r["source_id"]: json.loads(r["attributes"]).get("city") for r in rows if r["dimension"] == "dim_branch" and r["member_key"] > 0} == cities
