"""Retail star operators on hand-made rows."""

import datetime as dt
from decimal import Decimal

from starling.plans import retail as RT


def test_tax_allocation_and_currency(spark):
    lines = spark.createDataFrame([
        ("o1", Decimal("60.00"), Decimal("100.00"), Decimal("15.00"), Decimal("3.7500")),
        ("o1", Decimal("40.00"), Decimal("100.00"), Decimal("15.00"), Decimal("3.7500")),
        ("o2", Decimal("10.00"), Decimal("0.00"), Decimal("5.00"), Decimal("1.0000")),
        ("o3", Decimal("375.00"), Decimal("375.00"), Decimal("0.00"), Decimal("3.7500")),
    ], "order_id string, line_sales decimal(18,2), subtotal decimal(18,2), tax_amount decimal(18,2), "
       "exchange_rate decimal(10,4)")
    taxed = RT.allocate_tax(lines)
    assert [r["tax_allocated"] for r in taxed.collect()] == [Decimal("9.00"), Decimal("6.00"), Decimal("0.00"),
                                                              Decimal("0.00")]
    divided = RT.convert_currency(taxed, cols=("line_sales",)).collect()
    assert divided[3]["line_sales_base"] == Decimal("100.00")
    multiplied = RT.convert_currency(taxed, cols=("line_sales",), convention="multiply").collect()
    assert multiplied[3]["line_sales_base"] == Decimal("1406.25")


def test_snapshot_flags_equality_and_unknown_method(spark):
    run = dt.datetime(2024, 5, 1)
    products = spark.createDataFrame([("p1", "b1", "c1", "One", Decimal("1"), Decimal("2"), 5, 5),
                                      ("p2", "b1", "c2", "Two", Decimal("1"), Decimal("2"), 6, 5)],
                                     "product_id string, brand_id string, category_id string, product_name string, "
                                     "purchase_price decimal(10,2), sale_price decimal(10,2), stock_quantity int, "
                                     "min_stock_level int")
    brands = spark.createDataFrame([("b1", "Brand", None)], "brand_id string, brand_name string, country_of_origin string")
    cats = spark.createDataFrame([("c1", "Phones", "c2"), ("c2", "Electronics", None)],
                                 "category_id string, category_name string, parent_category_id string")
    dim = RT.dim_product_flat(products, brands, cats, run)
    flat = {r["product_key"]: (r["product_id"], r["category_name"], r["parent_category"]) for r in dim.collect()}
    assert sorted(v for k, v in flat.items() if k != -1) == [("p1", "Phones", "Electronics"), ("p2", "Electronics", None)]
    assert flat[-1] == (None, None, None)
    snap = {r["product_key"]: r["is_below_min_stock"] for r in RT.inventory_snapshot(products, dim, run.date()).collect()}
    keys = {r["product_id"]: r["product_key"] for r in dim.collect()}
    assert snap == {keys["p1"]: True, keys["p2"]: False}
    methods = spark.createDataFrame([("card", "Card", True)], "method_id string, method_name string, is_active boolean")
    unknown = [r for r in RT.dim_payment_method(methods).collect() if r["method_key"] == -1][0]
    assert unknown["method_name"] == "Unknown / No Payment" and unknown["is_active"] is False


def test_is_current_view(spark):
    dim = spark.createDataFrame([(1, None), (2, dt.datetime(2024, 1, 1))], "key long, valid_to timestamp_ntz")
    assert {r["key"]: r["is_current"] for r in RT.with_is_current(dim).collect()} == {1: True, 2: False}
