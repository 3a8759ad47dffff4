"""Jobs over the retail tables: the star, its parts and reports from it.

`retail_master` holds users, branches, currencies, payment methods, products,
brands and categories, told apart by `record_type`; `retail_orders` and
`retail_order_items` hold what was sold.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.columns import UNKNOWN_KEY
from starling.plans import retail
from starling.plans.till import business_calendar
from starling.session import shared_path
from starling.sources.tables import read_table

# Per table of the star's sources: its record type and its columns, by their names in `retail_master`.
MASTER_TABLES = {
    "currencies": ("currency", {"record_id": "currency_id", "currency_code": "currency_code", "record_name": "currency_name", "exchange_rate": "exchange_rate"}),
    "brands": ("brand", {"record_id": "brand_id", "record_name": "brand_name", "country_of_origin": "country_of_origin"}),
    "branches": ("branch", {"record_id": "branch_id", "record_name": "branch_name", "city": "city"}),
    "categories": ("category", {"record_id": "category_id", "record_name": "category_name", "parent_id": "parent_category_id"}),
    "users": ("user", {"record_id": "user_id", "record_name": "full_name", "email": "email", "preferred_currency_id": "preferred_currency_id"}),
    "products": ("product", {"record_id": "product_id", "brand_id": "brand_id", "parent_id": "category_id", "record_name": "product_name",
                             "purchase_price": "purchase_price", "sale_price": "sale_price", "stock_quantity": "stock_quantity",
                             "min_stock_level": "min_stock_level"}),
    "payment_methods": ("payment_method", {"record_id": "method_id", "record_name": "method_name", "is_active": "is_active"}),
}


def retail_sources(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The source tables that the star is built from (see `starling.plans.retail`)."""
    master = read_table(spark, base_dir, "retail_master")
    src = {name: master.filter(F.col("record_type") == kind).select(*[F.col(c).alias(to) for c, to in columns.items()])
           for name, (kind, columns) in MASTER_TABLES.items()}
    stock = {"stock_quantity": F.coalesce("stock_quantity", F.lit(0)), "min_stock_level": F.coalesce("min_stock_level", F.lit(retail.DEFAULT_MIN_STOCK))}
    src["products"] = src["products"].withColumns(stock)
    src["orders"] = read_table(spark, base_dir, "retail_orders")
    src["order_items"] = read_table(spark, base_dir, "retail_order_items")
    # An order is paid at once, so its own number serves as that of the payment.
    src["payments"] = src["orders"].filter("payment_method_id is not null").select(
        F.col("order_id").alias("payment_id"), "order_id", F.col("payment_method_id").alias("method_id"), F.col("total_amount").alias("amount_paid"))
    return src


def _calendar(spark: SparkSession, src: dict[str, DataFrame]) -> DataFrame:
    """Every day from the first order to the last."""
    no_holidays = spark.createDataFrame([], "holiday_date date")
    first, last = src["orders"].agg(F.min(F.to_date("order_date")), F.max(F.to_date("order_date"))).first()
    return business_calendar(spark, no_holidays, first, last) if first else business_calendar(spark, no_holidays)


def load_retail_star(spark: SparkSession, base_dir: str, root: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """Write the whole star under `root`; (table_name, row_count) of every table.

    Loading into the same `root` again replaces the tables; of the stock
    snapshot only the day of the run.
    """
    src = retail_sources(spark, base_dir)
    return retail.load_retail(spark, src, root or shared_path(spark, "retail_star"), run_ts or dt.datetime.now(), _calendar(spark, src))


def retail_dimensions(spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """All members of the five dimensions, the unknown ones included.

    (dimension, member_key, source_id, member_name, attributes, valid_from,
    valid_to); `attributes` is a JSON object of the other columns.
    """
    dims = retail.build_dimensions(retail_sources(spark, base_dir), run_ts or dt.datetime.now())
    natural = {"dim_currency": ("currency_id", "currency_name"), "dim_payment_method": ("method_id", "method_name"),
               "dim_customer": ("user_id", "full_name"), "dim_branch": ("branch_id", "branch_name"), "dim_product": ("product_id", "product_name")}
    frames = []
    for name, dim in dims.items():
        source_id, member = natural[name]
        key = next(c for c in dim.columns if c.endswith("_key"))
        validity = [F.col(c) if c in dim.columns else F.lit(None).cast("timestamp_ntz").alias(c) for c in ("valid_from", "valid_to")]
        others = [c for c in dim.columns if c not in (source_id, member, key, "valid_from", "valid_to")]
        frames.append(dim.select(F.lit(name).alias("dimension"), F.col(key).alias("member_key"), F.col(source_id).alias("source_id"),
                                 F.col(member).alias("member_name"), F.to_json(F.struct(*others)).alias("attributes"), *validity))
    return reduce(DataFrame.unionByName, frames)


def _fact(spark: SparkSession, base_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    src = retail_sources(spark, base_dir)
    return src, retail.fact_retail_sales(src, retail.build_dimensions(src, dt.datetime.now()))


def fact_retail_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales fact, one row per order line (see `retail.fact_retail_sales`)."""
    return _fact(spark, base_dir)[1]


def allocate_order_tax(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order line's share of the order's tax."""
    return retail.allocate_tax(retail.order_lines(retail_sources(spark, base_dir))).select(
        "order_id", "order_item_id", "line_sales", "subtotal", "tax_amount", "tax_allocated")


def convert_to_base_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, cost and profit of each order line in the order's and in the base currency."""
    src = retail_sources(spark, base_dir)
    lines = retail.order_lines(src).join(src["currencies"].select("currency_id", "exchange_rate"), "currency_id", "left")
    return retail.convert_currency(lines).select(
        "order_id", "order_item_id", "exchange_rate", "line_sales", "line_cost", "line_profit", "line_sales_base", "line_cost_base", "line_profit_base")


def _snapshot(spark: SparkSession, base_dir: str, run_date: dt.date | None) -> tuple[DataFrame, DataFrame]:
    src = retail_sources(spark, base_dir)
    now = dt.datetime.now()
    products = retail.dim_product_flat(src["products"], src["brands"], src["categories"], now)
    return retail.inventory_snapshot(src["products"], products, run_date or now.date()), products


def inventory_snapshot(spark: SparkSession, base_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Stock of every product on the day of the run, and whether it has sunk to its minimum."""
    return _snapshot(spark, base_dir, run_date)[0]


def low_stock_alerts(spark: SparkSession, base_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Products whose stock has sunk to their minimum."""
    return retail.low_stock_alerts(*_snapshot(spark, base_dir, run_date))


def order_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, cost and profit of each order that was not cancelled, in its own currency."""
    src = retail_sources(spark, base_dir)
    return retail.order_profit(src["orders"], src["order_items"])


def order_profit_base_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, cost and profit of each order in the base currency, from the star."""
    src, fact = _fact(spark, base_dir)
    return retail.order_profit_base(fact, _calendar(spark, src))


def retail_sales_wide(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load the star and return every sales line with the attributes of its dimensions.

    Attributes of a member that the sources lack are NULL; a line without a
    known payment method has the name of the unknown one.
    """
    root = root or shared_path(spark, "retail_star")
    load_retail_star(spark, base_dir, root)
    table = lambda name: spark.read.parquet(f"{root}/{name}")
    known = lambda name, key: table(name).filter(F.col(key) != UNKNOWN_KEY)
    lines = (table("fact_sales").join(known("dim_customer", "customer_key"), "customer_key", "left")
             .join(known("dim_branch", "branch_key").select("branch_key", "branch_name", "city"), "branch_key", "left")
             .join(known("dim_product", "product_key").drop("product_id", "valid_from", "valid_to"), "product_key", "left")
             .join(known("dim_currency", "currency_key").select("currency_key", "currency_code"), "currency_key", "left")
             .join(table("dim_payment_method").select("method_key", "method_name"), "method_key", "left")
             .join(table("dim_date").select("date_key", "full_date"), "date_key", "left"))
    names = {"order_item_id": "order_item_id", "order_id": "order_id", "full_date": "sale_date", "status": "order_status",
             "full_name": "customer_name", "preferred_currency": "preferred_currency_code", "branch_name": "branch_name", "city": "branch_city",
             "product_name": "product_name", "brand_name": "brand_name", "country_of_origin": "country_of_origin",
             "category_name": "category_name", "parent_category": "parent_category_name", "currency_code": "currency_code",
             "method_name": "payment_method", "quantity": "quantity", "line_sales": "sales_local", "tax_allocated": "tax_local",
             "line_sales_base": "sales_base", "line_cost_base": "cost_base", "line_profit_base": "profit_base"}
    return lines.select(*[F.col(c).alias(to) for c, to in names.items()])


def _sql_cents(top: str, bottom: str) -> str:
    """DuckDB SQL: a quotient of whole numbers, rounded to the nearest one, halves away from zero, as cents."""
    return f"(sign({top}) * ((2 * abs({top}) + {bottom}) // (2 * {bottom})) / 100)::DECIMAL(28,2)"


RETAIL_SALES_WIDE_SQL = f"""
WITH master AS (SELECT * FROM retail_master),
lines AS (
    SELECT i.*, o.* EXCLUDE (order_id), (100 * quantity * unit_sale_price)::HUGEINT AS sales, (100 * quantity * unit_purchase_price)::HUGEINT AS cost,
           (100 * subtotal)::HUGEINT AS whole, (100 * tax_amount)::HUGEINT AS tax
    FROM retail_order_items i JOIN retail_orders o USING (order_id))
SELECT l.order_item_id, l.order_id, l.order_date::DATE, l.status, u.record_name, uc.currency_code, b.record_name, b.city, p.record_name,
       br.record_name, br.country_of_origin, k.record_name, above.record_name, c.currency_code, coalesce(m.record_name, 'Unknown / No Payment'),
       l.quantity, (l.sales / 100)::DECIMAL(28,2), CASE WHEN whole > 0 THEN {_sql_cents("(sales * tax)", "whole")} ELSE 0 END::DECIMAL(28,2),
       {", ".join(_sql_cents(f"({amount} * 10000)", "nullif((c.exchange_rate * 10000)::HUGEINT, 0)") for amount in ("sales", "cost", "(sales - cost)"))}
FROM lines l
LEFT JOIN master u ON u.record_id = l.user_id AND u.record_type = 'user'
LEFT JOIN master uc ON uc.record_id = u.preferred_currency_id AND uc.record_type = 'currency'
LEFT JOIN master b ON b.record_id = l.branch_id AND b.record_type = 'branch'
LEFT JOIN master p ON p.record_id = l.product_id AND p.record_type = 'product'
LEFT JOIN master br ON br.record_id = p.brand_id AND br.record_type = 'brand'
LEFT JOIN master k ON k.record_id = p.parent_id AND k.record_type = 'category'
LEFT JOIN master above ON above.record_id = k.parent_id AND above.record_type = 'category'
LEFT JOIN master c ON c.record_id = l.currency_id AND c.record_type = 'currency'
LEFT JOIN master m ON m.record_id = l.payment_method_id AND m.record_type = 'payment_method'
"""
