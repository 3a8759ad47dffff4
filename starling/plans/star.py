"""Jobs that build one marketplace dimension, fact or key lookup from the
source folder and return it, for inspection or for loading elsewhere."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.columns import UNKNOWN_KEY
from starling.operators import keys as K
from starling.operators.maintenance import assign_keys, extract_since, with_unknown_member
from starling.plans import marketplace as mk
from starling.plans.warehouse import FACTS, Warehouse, load_marketplace, load_state_coverage
from starling.session import shared_path
from starling.sources.tables import read_tables

log = logging.getLogger(__name__)

WAREHOUSE_RUN_DATE = mk.HISTORY_FLOOR
WAREHOUSE_RUN_TS = dt.datetime(2018, 11, 1)


def dim_date_calendar(spark: SparkSession, base_dir: str, start: dt.date = mk.DEFAULT_CALENDAR[0],
                      end: dt.date = mk.DEFAULT_CALENDAR[1]) -> DataFrame:
    """Calendar with the unknown member; logs purchase dates it does not cover."""
    orders = read_tables(spark, base_dir)["orders"]
    outside = mk.dates_outside(orders, "order_purchase_timestamp", start, end).count()
    if outside:
        log.warning("%d order purchase dates fall outside the calendar %s..%s", outside, start, end)
    return mk.dim_date(spark, start, end)


def dim_payment_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment types with readable descriptions and the unknown member."""
    return mk.dim_payment_type(read_tables(spark, base_dir)["payments"])


def dim_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct zip, cleaned city and state of customers and sellers."""
    src = read_tables(spark, base_dir)
    return mk.dim_location(src["customers"], src["sellers"])


def dim_review_comment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (title, message) pairs of reviews with a has-comment flag."""
    return mk.dim_review_comment(read_tables(spark, base_dir)["reviews"])


def dim_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per person, located by the greatest zip of their accounts."""
    return mk.dim_customer(read_tables(spark, base_dir)["customers"])


def dim_seller(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sellers with segment, lead type and business type of their latest closed lead."""
    src = read_tables(spark, base_dir)
    return mk.dim_seller(src["sellers"], src["leads_closed"])


def dim_lead(spark: SparkSession, base_dir: str) -> DataFrame:
    """Qualified leads with catalogue and revenue bands and boolean flags."""
    src = read_tables(spark, base_dir)
    return mk.dim_lead(src["leads_qualified"], src["leads_closed"])


def dim_product_history(spark: SparkSession, base_dir: str, run_date: dt.date = mk.HISTORY_FLOOR) -> DataFrame:
    """First load of the Type 2 product dimension."""
    src = read_tables(spark, base_dir)
    h = mk.dim_product_history(src["products"], src["category_names"], run_date)
    return h.select("product_id", "category", "category_en", "weight_g", "dimensions_complete", "valid_from",
                    "valid_to", "is_current")


def seller_dimension(sellers: DataFrame) -> DataFrame:
    """Sellers keyed 1..n (key values carry no meaning)."""
    s = sellers.select("seller_id", F.trim("seller_city").alias("city"))
    return assign_keys(None, s, "seller_id", "seller_key").select("seller_key", "seller_id", "city")


def add_unknown_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seller dimension with its -1 member, added exactly once."""
    dim = seller_dimension(read_tables(spark, base_dir)["sellers"])
    once = with_unknown_member(dim, "seller_key", "seller_id")
    return with_unknown_member(once, "seller_key", "seller_id")


def lookup_seller_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct item row with its seller key, -1 for unknown sellers."""
    src = read_tables(spark, base_dir)
    items = src["order_items"].select("order_id", "order_item_id", "seller_id").distinct()
    out = K.lookup_key(items, seller_dimension(src["sellers"]), "seller_id", "seller_key")
    return out.select("order_id", "order_item_id", "seller_id", (F.col("seller_key") != UNKNOWN_KEY).alias(
        "seller_found"), "seller_key")


def lookup_comment_key_null_safe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct (review, order) with the key of its (title, message) pair."""
    reviews = read_tables(spark, base_dir)["reviews"]
    dim = mk.dim_review_comment(reviews)
    rows = reviews.select("review_id", "order_id", "review_comment_title", "review_comment_message").distinct()
    out = K.lookup_key_null_safe(rows, dim, ["review_comment_title", "review_comment_message"], "comment_key",
                                 dim_on=["comment_title", "comment_message"])
    return out.select("review_id", "order_id", "comment_key")


def lookup_location_by_zip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales rows with the city of one chosen location per customer and seller zip."""
    src = read_tables(spark, base_dir)
    locations = mk.dim_location(src["customers"], src["sellers"])
    rows = mk.sales_rows(src["order_items"], src["orders"], src["customers"], src["sellers"])
    rows = K.lookup_location(rows, locations, "customer_zip", "customer_location_key", extra=("city",))
    rows = rows.withColumnRenamed("city", "customer_city")
    rows = K.lookup_location(rows, locations, "seller_zip", "seller_location_key", extra=("city",))
    rows = rows.withColumnRenamed("city", "seller_city")
    return rows.select("order_id", "order_item_id", F.col("customer_zip").cast("int"), "customer_city",
                       F.col("seller_zip").cast("int"), "seller_city")


def _stored(spark: SparkSession, root: str | None, name: str, rows: DataFrame) -> DataFrame:
    warehouse = Warehouse(spark, root or shared_path(spark, "facts"))
    return warehouse.insert_missing(name, rows).select(rows.columns)


def load_fact_sales(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Store sales per order item with customer, seller, product and date resolved.

    Like the other fact loads, it adds only rows whose grain the warehouse at
    `root` (by default a new one) lacks, and returns the stored fact.
    """
    src = read_tables(spark, base_dir)
    return _stored(spark, root, "sales", mk.fact_sales(
        src["order_items"], src["orders"], src["customers"], src["sellers"], src["products"]))


def load_fact_order_fulfillment(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Store the fulfillment snapshot per order: milestone keys, lead times, lateness."""
    src = read_tables(spark, base_dir)
    return _stored(spark, root, "order_fulfillment", mk.fact_order_fulfillment(src["orders"], src["customers"]))


def refresh_fulfillment(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Bring orders that moved on, and new ones, into the stored fulfillment snapshot.

    Only months with such orders are written.  `change` tells whether an order
    was inserted, updated or left unchanged.
    """
    name, columns = "order_fulfillment", list(mk.FULFILLMENT_COLUMNS[:-1])
    rows = mk.fulfillment_rows(orders).select(*columns)
    changes = warehouse.refresh(name, rows, warehouse.changed_months(name, rows), columns).select("order_id", "change")
    return warehouse.read_fact(name).select(*columns).join(changes, "order_id", "left").withColumn(
        "change", F.coalesce("change", F.lit("unchanged")))


def load_fact_payments(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Store payments per (order, sequence) with repaired instalments and zero-value flag."""
    src = read_tables(spark, base_dir)
    return _stored(spark, root, "payments", mk.fact_payments(src["payments"], src["orders"]))


def load_fact_reviews(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Store reviews per (review, order) with date keys and comment presence, and their new comment pairs."""
    src = read_tables(spark, base_dir)
    warehouse = Warehouse(spark, root or shared_path(spark, "facts"))
    old = warehouse.read_dim("dim_review_comment")
    known = None if old is None else old.filter(F.col("comment_key") != UNKNOWN_KEY)
    warehouse.write_dim("dim_review_comment", mk.dim_review_comment(src["reviews"], known, unknown=True))
    return _stored(spark, warehouse.root, "reviews", mk.fact_reviews(src["reviews"], src["orders"]))


def load_fact_seller_leads(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Store every qualified lead: closed or not, days to close, seller and declared figures."""
    src = read_tables(spark, base_dir)
    return _stored(spark, root, "seller_leads", mk.fact_seller_leads(src["leads_qualified"], src["leads_closed"], src["sellers"]))


def extract_since_watermark(spark: SparkSession, base_dir: str, mark: dt.datetime = dt.datetime(2018, 1, 1)
                            ) -> DataFrame:
    """Orders purchased strictly after the stored mark."""
    return extract_since(read_tables(spark, base_dir)["orders"], "order_purchase_timestamp", mark)


def load_marketplace_warehouse(spark: SparkSession, base_dir: str, root: str | None = None,
                               run_date: dt.date = WAREHOUSE_RUN_DATE,
                               run_ts: dt.datetime = WAREHOUSE_RUN_TS) -> DataFrame:
    """Load the whole source into a warehouse (a fresh one unless `root` is given)."""
    root = root or shared_path(spark, "warehouse")
    return load_marketplace(spark, read_tables(spark, base_dir), root, run_date, run_ts)


def check_load_state_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """After a load, the number of facts that have no load-state row."""
    state = load_marketplace_warehouse(spark, base_dir)
    return load_state_coverage(state, FACTS)


def item_versions(items: DataFrame, orders: DataFrame, history: DataFrame) -> DataFrame:
    """Each distinct item of an existing order with the product version valid on its purchase date.

    version_valid_from and category are NULL when no version covers the date.
    """
    i = items.select("order_id", "order_item_id", "product_id").distinct()
    o = orders.select("order_id", "order_purchase_timestamp")
    rows = K.lookup_version(i.join(o, "order_id"), history, "product_id", "order_purchase_timestamp",
                            keep=("category",))
    return rows.select("order_id", "order_item_id", "product_id", "version_valid_from", "category")


def resume_load(spark: SparkSession, base_dir: str, root: str, stop_after: str,
                run_date: dt.date = WAREHOUSE_RUN_DATE, run_ts: dt.datetime = WAREHOUSE_RUN_TS) -> DataFrame:
    """Run a load that stops after `stop_after`, then run it again; rows per table after the restart."""
    from starling.plans.warehouse import LoadInterrupted, Warehouse
    src = read_tables(spark, base_dir)
    try:
        load_marketplace(spark, src, root, run_date, run_ts, stop_after=stop_after)
    except LoadInterrupted as stopped:
        log.info("load interrupted: %s", stopped)
    load_marketplace(spark, src, root, run_date, run_ts)
    return Warehouse(spark, root).table_counts()


def _dk(c: str) -> str:
    return f"coalesce(CAST(strftime({c}, '%Y%m%d') AS INT), -1)"


def _days(later: str, earlier: str) -> str:
    return f"CAST(date_diff('day', CAST({earlier} AS DATE), CAST({later} AS DATE)) AS INT)"


# The facts and dimensions above in DuckDB SQL over views named after the source tables.
LOAD_FACT_SALES_SQL = f"""
SELECT DISTINCT i.order_id, i.order_item_id, c.customer_unique_id, i.seller_id, i.product_id,
       i.product_id IN (SELECT product_id FROM mkt_products) AS product_found,
       {_dk('o.order_purchase_timestamp')} AS date_key, c.customer_zip_code_prefix AS customer_zip,
       s.seller_zip_code_prefix AS seller_zip, i.price, i.freight_value
FROM mkt_order_items i JOIN mkt_orders o ON o.order_id = i.order_id
JOIN mkt_customers c ON c.customer_id = o.customer_id JOIN mkt_sellers s ON s.seller_id = i.seller_id
"""

LOAD_FACT_ORDER_FULFILLMENT_SQL = f"""
SELECT o.order_id, o.order_status, {_dk('o.order_purchase_timestamp')} AS purchase_date_key,
       {_dk('o.order_approved_at')} AS approved_date_key, {_dk('o.order_delivered_carrier_date')} AS carrier_date_key,
       {_dk('o.order_delivered_customer_date')} AS delivered_date_key,
       {_dk('o.order_estimated_delivery_date')} AS estimated_date_key,
       {_days('o.order_delivered_carrier_date', 'o.order_approved_at')} AS days_to_carrier,
       {_days('o.order_delivered_customer_date', 'o.order_purchase_timestamp')} AS delivery_days,
       {_days('o.order_delivered_customer_date', 'o.order_estimated_delivery_date')} AS days_late,
       o.order_status = 'delivered' AS is_delivered,
       coalesce(o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND
                {_days('o.order_delivered_customer_date', 'o.order_estimated_delivery_date')} <= 0, false) AS is_on_time,
       o.customer_id IN (SELECT customer_id FROM mkt_customers) AS customer_found
FROM mkt_orders o WHERE o.order_status NOT IN ('canceled', 'created')
"""

LOAD_FACT_PAYMENTS_SQL = f"""
SELECT DISTINCT p.order_id, p.payment_sequential, p.payment_type,
       CASE WHEN p.payment_installments = 0 THEN 1 ELSE p.payment_installments END AS installments,
       p.payment_value, p.payment_value <= 0 AS is_zero_value, {_dk('o.order_purchase_timestamp')} AS date_key
FROM mkt_payments p JOIN mkt_orders o ON o.order_id = p.order_id
"""

LOAD_FACT_REVIEWS_SQL = f"""
SELECT DISTINCT r.review_id, r.order_id, r.review_score, {_dk('r.review_creation_date')} AS creation_date_key,
       {_dk('r.review_answer_timestamp')} AS answer_date_key, r.review_comment_title AS comment_title,
       r.review_comment_message AS comment_message,
       coalesce((r.review_comment_title IS NOT NULL AND r.review_comment_title <> '')
                OR (r.review_comment_message IS NOT NULL AND r.review_comment_message <> ''), false) AS has_comment
FROM mkt_reviews r WHERE r.order_id IN (SELECT order_id FROM mkt_orders)
"""

LOAD_FACT_SELLER_LEADS_SQL = f"""
SELECT q.mql_id, q.origin, c.won_date IS NOT NULL AS is_closed,
       CASE WHEN c.won_date IS NOT NULL THEN {_days('c.won_date', 'q.first_contact_date')} END AS days_to_close,
       c.seller_id, coalesce(c.seller_id IN (SELECT seller_id FROM mkt_sellers), false) AS seller_found,
       {_dk('q.first_contact_date')} AS first_contact_date_key, {_dk('c.won_date')} AS won_date_key,
       c.declared_product_catalog_size, c.declared_monthly_revenue
FROM mkt_leads_qualified q LEFT JOIN mkt_leads_closed c ON c.mql_id = q.mql_id
"""

DIM_CUSTOMER_SQL = """
WITH best AS (SELECT customer_unique_id, max(customer_zip_code_prefix) AS zip, count(DISTINCT customer_id) AS n
              FROM mkt_customers GROUP BY 1),
pick AS (SELECT b.customer_unique_id, b.zip, b.n, trim(c.customer_city) AS city, c.customer_state AS state,
                row_number() OVER (PARTITION BY b.customer_unique_id ORDER BY trim(c.customer_city), c.customer_state)
                    AS rn
         FROM best b JOIN mkt_customers c
           ON c.customer_unique_id = b.customer_unique_id AND c.customer_zip_code_prefix = b.zip)
SELECT customer_unique_id, zip AS zip_code_prefix, city, state, n AS account_count FROM pick WHERE rn = 1
"""

DIM_SELLER_SQL = """
WITH l AS (SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY won_date DESC, mql_id) AS rn
           FROM mkt_leads_closed)
SELECT s.seller_id, s.seller_zip_code_prefix AS zip_code_prefix, trim(s.seller_city) AS city,
       s.seller_state AS state, l.business_segment, l.lead_type, l.business_type
FROM mkt_sellers s LEFT JOIN l ON l.seller_id = s.seller_id AND l.rn = 1
"""

DIM_LEAD_SQL = """
SELECT q.mql_id, q.landing_page_id, q.origin, c.business_segment, c.lead_type,
       CASE WHEN c.declared_product_catalog_size IS NULL OR isnan(c.declared_product_catalog_size) THEN 'Unknown'
            WHEN c.declared_product_catalog_size < 50 THEN '< 50'
            WHEN c.declared_product_catalog_size <= 500 THEN '50 - 500' ELSE '> 500' END AS catalog_band,
       CASE WHEN c.declared_monthly_revenue IS NULL OR isnan(c.declared_monthly_revenue) THEN 'Unknown'
            WHEN c.declared_monthly_revenue < 10000 THEN '< $10k'
            WHEN c.declared_monthly_revenue <= 50000 THEN '$10k - $50k' ELSE '> $50k' END AS revenue_band,
       coalesce(c.has_company = 1, false) AS has_company, coalesce(c.has_gtin = 1, false) AS has_gtin
FROM mkt_leads_qualified q LEFT JOIN mkt_leads_closed c ON c.mql_id = q.mql_id
"""

EXTRACT_SINCE_WATERMARK_SQL = """
SELECT * FROM mkt_orders WHERE order_purchase_timestamp > TIMESTAMP '2018-01-01 00:00:00'
"""

DIM_DATE_CALENDAR_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INT) AS date_key, CAST(d AS DATE) AS full_date,
       CAST(dayofweek(d) AS INT) AS day_of_week, CAST(day(d) AS INT) AS day_of_month, CAST(month(d) AS INT) AS month,
       monthname(d) AS month_name, CAST(quarter(d) AS INT) AS quarter, CAST(year(d) AS INT) AS year,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM range(TIMESTAMP '2016-01-01', TIMESTAMP '2021-01-01', INTERVAL 1 DAY) t(d)
UNION ALL
SELECT -1, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
"""

LOAD_MARKETPLACE_WAREHOUSE_SQL = """
WITH s AS (SELECT DISTINCT i.order_id, i.order_item_id, o.order_purchase_timestamp AS ts
           FROM mkt_order_items i JOIN mkt_orders o ON o.order_id = i.order_id
           JOIN mkt_customers c ON c.customer_id = o.customer_id JOIN mkt_sellers x ON x.seller_id = i.seller_id),
f AS (SELECT order_id, order_purchase_timestamp AS ts FROM mkt_orders WHERE order_status NOT IN ('canceled', 'created')),
p AS (SELECT DISTINCT p.order_id, p.payment_sequential, o.order_purchase_timestamp AS ts
      FROM mkt_payments p JOIN mkt_orders o ON o.order_id = p.order_id),
r AS (SELECT DISTINCT review_id, order_id, review_creation_date AS ts FROM mkt_reviews
      WHERE order_id IN (SELECT order_id FROM mkt_orders)),
l AS (SELECT q.mql_id, c.won_date AS ts FROM mkt_leads_qualified q LEFT JOIN mkt_leads_closed c ON c.mql_id = q.mql_id)
SELECT 'sales' AS table_name, max(ts) AS last_extracted, count(*) AS row_count, 'SUCCESS' AS status FROM s
UNION ALL SELECT 'order_fulfillment', max(ts), count(*), 'SUCCESS' FROM f
UNION ALL SELECT 'payments', max(ts), count(*), 'SUCCESS' FROM p
UNION ALL SELECT 'reviews', max(ts), count(*), 'SUCCESS' FROM r
UNION ALL SELECT 'seller_leads', max(ts), count(*), 'SUCCESS' FROM l
"""

CHECK_LOAD_STATE_COVERAGE_SQL = "SELECT CAST(0 AS BIGINT) AS missing"
