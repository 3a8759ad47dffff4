"""Audit jobs over the marketplace source and the facts built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators import quality as Q
from starling.plans import marketplace as mk
from starling.sources.tables import read_tables


def check_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys of the raw tables that occur more than once, with their counts."""
    src = read_tables(spark, base_dir)
    return Q.duplicate_keys([
        ("order_items", src["order_items"], ["order_id", "order_item_id"]),
        ("payments", src["payments"], ["order_id", "payment_sequential"]),
        ("reviews", src["reviews"], ["review_id", "order_id"]),
        ("orders", src["orders"], ["order_id"]),
        ("customers", src["customers"], ["customer_id"]),
        ("sellers", src["sellers"], ["seller_id"]),
        ("leads", src["leads_closed"], ["mql_id"]),
    ])


def check_orphan_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose foreign key has no parent, per reference, zeros included."""
    src = read_tables(spark, base_dir)
    items, orders = src["order_items"], src["orders"]
    kept = ~F.col("order_status").isin(*mk.NOT_FULFILLED)
    return Q.orphan_references([
        (items, "order_id", orders, "order_id", "items_order"),
        (items, "product_id", src["products"], "product_id", "items_product"),
        (items, "seller_id", src["sellers"], "seller_id", "items_seller"),
        (orders, "customer_id", src["customers"], "customer_id", "orders_customer"),
        (src["payments"], "order_id", orders, "order_id", "payments_order"),
        (src["reviews"], "order_id", orders, "order_id", "reviews_order"),
        (src["reviews"], "order_id", orders, "order_id", "reviews_order_kept", kept),
        (src["leads_closed"], "seller_id", src["sellers"], "seller_id", "leads_seller"),
        (src["leads_closed"], "mql_id", src["leads_qualified"], "mql_id", "leads_mql"),
    ])


def check_business_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of fact rows breaking business rules, one row per rule."""
    src = read_tables(spark, base_dir)
    return Q.business_rules(
        mk.fulfillment_rows(src["orders"]), mk.review_rows(src["reviews"], src["orders"]),
        mk.payment_rows(src["payments"], src["orders"]),
        mk.lead_rows(src["leads_qualified"], src["leads_closed"], src["sellers"]))


def fact_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of each of the sales, payments, reviews and leads facts."""
    src = read_tables(spark, base_dir)
    return Q.row_counts({
        "sales": mk.sales_rows(src["order_items"], src["orders"], src["customers"], src["sellers"]),
        "payments": mk.payment_rows(src["payments"], src["orders"]),
        "reviews": mk.review_rows(src["reviews"], src["orders"]),
        "leads": src["leads_qualified"],
    })


def validate_order_items(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Every raw item row with the rules it breaks; valid rows and a quarantine are written.

    File order (for the first-row-per-key rule) is the scan position,
    taken before any shuffle.  Under `out` (a fresh shared folder by
    default) `valid/` holds the clean rows and `quarantine/` the rest with
    their reasons.
    """
    from starling.operators.changes import validate_rows
    from starling.session import shared_path
    src = read_tables(spark, base_dir)
    items = src["order_items"].withColumn("_pos", F.monotonically_increasing_id())
    checked = validate_rows(items, ["order_id", "order_item_id"], [
        ("unknown_order", src["orders"], "order_id", "order_id"),
        ("unknown_product", src["products"], "product_id", "product_id"),
        ("unknown_seller", src["sellers"], "seller_id", "seller_id"),
    ], order="_pos").checkpoint(eager=True)
    out = out or shared_path(spark, "validated_items")
    checked.filter("is_valid").drop("_pos", "reasons", "is_valid").write.parquet(f"{out}/valid")
    checked.filter(~F.col("is_valid")).drop("_pos", "is_valid").write.parquet(f"{out}/quarantine")
    return checked.select("order_id", "order_item_id", "product_id", "seller_id", "is_valid", "reasons")


CHECK_DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, concat_ws('|', {', '.join(f'CAST({k} AS VARCHAR)' for k in keys)}) AS key_value, "
    f"count(*) AS occurrences FROM {table} GROUP BY {', '.join(keys)} HAVING count(*) > 1"
    for name, table, keys in (
        ("order_items", "mkt_order_items", ("order_id", "order_item_id")),
        ("payments", "mkt_payments", ("order_id", "payment_sequential")),
        ("reviews", "mkt_reviews", ("review_id", "order_id")),
        ("orders", "mkt_orders", ("order_id",)),
        ("customers", "mkt_customers", ("customer_id",)),
        ("sellers", "mkt_sellers", ("seller_id",)),
        ("leads", "mkt_leads_closed", ("mql_id",))))

CHECK_ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS orphans FROM {child} c "
    f"WHERE c.{fk} IS NULL OR NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{fk}{extra})"
    for name, child, fk, parent, pk, extra in (
        ("items_order", "mkt_order_items", "order_id", "mkt_orders", "order_id", ""),
        ("items_product", "mkt_order_items", "product_id", "mkt_products", "product_id", ""),
        ("items_seller", "mkt_order_items", "seller_id", "mkt_sellers", "seller_id", ""),
        ("orders_customer", "mkt_orders", "customer_id", "mkt_customers", "customer_id", ""),
        ("payments_order", "mkt_payments", "order_id", "mkt_orders", "order_id", ""),
        ("reviews_order", "mkt_reviews", "order_id", "mkt_orders", "order_id", ""),
        ("reviews_order_kept", "mkt_reviews", "order_id", "mkt_orders", "order_id",
         " AND p.order_status NOT IN ('canceled', 'created')"),
        ("leads_seller", "mkt_leads_closed", "seller_id", "mkt_sellers", "seller_id", ""),
        ("leads_mql", "mkt_leads_closed", "mql_id", "mkt_leads_qualified", "mql_id", "")))

FACT_ROW_COUNTS_SQL = """
SELECT 'sales' AS fact_name, count(*) AS row_count FROM (
  SELECT DISTINCT i.order_id, i.order_item_id FROM mkt_order_items i JOIN mkt_orders o ON o.order_id = i.order_id
  JOIN mkt_customers c ON c.customer_id = o.customer_id JOIN mkt_sellers s ON s.seller_id = i.seller_id)
UNION ALL SELECT 'payments', count(*) FROM (SELECT DISTINCT p.order_id, p.payment_sequential FROM mkt_payments p
  JOIN mkt_orders o ON o.order_id = p.order_id)
UNION ALL SELECT 'reviews', count(*) FROM (SELECT DISTINCT r.review_id, r.order_id FROM mkt_reviews r
  WHERE r.order_id IN (SELECT order_id FROM mkt_orders))
UNION ALL SELECT 'leads', count(*) FROM mkt_leads_qualified
"""

CHECK_BUSINESS_RULES_SQL = """
WITH f AS (SELECT order_status, order_status = 'delivered' AS is_delivered,
                  date_diff('day', order_estimated_delivery_date::DATE, order_delivered_customer_date::DATE) AS days_late,
                  order_delivered_customer_date IS NULL AS no_date
           FROM mkt_orders WHERE order_status NOT IN ('canceled', 'created')),
f2 AS (SELECT *, coalesce(is_delivered AND NOT no_date AND days_late <= 0, false) AS is_on_time FROM f),
r AS (SELECT DISTINCT review_id, order_id, review_score FROM mkt_reviews
      WHERE order_id IN (SELECT order_id FROM mkt_orders)),
p AS (SELECT DISTINCT p.order_id, p.payment_sequential, p.payment_value,
             CASE WHEN p.payment_installments = 0 THEN 1 ELSE p.payment_installments END AS installments
      FROM mkt_payments p JOIN mkt_orders o ON o.order_id = p.order_id),
l AS (SELECT c.won_date IS NOT NULL AS is_closed, c.won_date,
             date_diff('day', q.first_contact_date, c.won_date::DATE) AS days_to_close
      FROM mkt_leads_qualified q LEFT JOIN mkt_leads_closed c ON c.mql_id = q.mql_id)
SELECT 'delivered_not_flagged' AS rule_name, count(*) FILTER (WHERE order_status = 'delivered' AND NOT is_delivered)
       AS violations FROM f2
UNION ALL SELECT 'on_time_but_late', count(*) FILTER (WHERE is_on_time AND days_late > 0) FROM f2
UNION ALL SELECT 'delivered_without_date', count(*) FILTER (WHERE is_delivered AND no_date) FROM f2
UNION ALL SELECT 'score_out_of_range', count(*) FILTER (WHERE review_score NOT BETWEEN 1 AND 5) FROM r
UNION ALL SELECT 'negative_payment', count(*) FILTER (WHERE payment_value < 0) FROM p
UNION ALL SELECT 'zero_payment_unflagged', count(*) FILTER (WHERE payment_value <= 0 AND NOT (payment_value <= 0)) FROM p
UNION ALL SELECT 'zero_installments', count(*) FILTER (WHERE installments = 0) FROM p
UNION ALL SELECT 'closed_without_won_date', count(*) FILTER (WHERE is_closed AND won_date IS NULL) FROM l
UNION ALL SELECT 'closed_without_days', count(*) FILTER (WHERE is_closed AND days_to_close IS NULL) FROM l
"""
