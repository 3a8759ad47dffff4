"""Marketplace reports.

Builders take the fact rows of `starling.plans.marketplace` and return small
aggregates; the functions named after each report read the source tables
from a folder and run the whole plan.  Means and percentages are exact: an
exact decimal or integer sum is divided by its count and rounded half up
once (`half_up_mean`).  Top-k reports sort on the measure and break ties on
the group key, so results never depend on partitioning.

Each `*_SQL` constant states the same report in DuckDB SQL over views named
after the source tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.functions.columns import half_up_mean, half_up_pct, round_double, sql_half_up_mean
from starling.plans import marketplace as mk
from starling.sources.tables import read_tables

MONEY = "decimal(28,2)"


def _src(spark: SparkSession, base_dir: str) -> dict:
    return read_tables(spark, base_dir)


def _sales(src) -> DataFrame:
    return mk.sales_rows(src["order_items"], src["orders"], src["customers"], src["sellers"])


def _sales_with_category(src) -> DataFrame:
    """Sales rows with the English category of the product ('UNKNOWN' if absent)."""
    sales = _sales(src)
    snap = mk.product_snapshot(src["products"], src["category_names"]).select(
        F.col("product_id").alias("_pid"), "category_en")
    rows = sales.join(snap, sales["product_id"] == snap["_pid"], "left").drop("_pid")
    return rows.withColumn("category", F.coalesce("category_en", F.lit("UNKNOWN")))


# SQL building blocks: the fact rows as the jobs define them.
SALES_SQL = """
SELECT DISTINCT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
       o.order_status, o.order_purchase_timestamp, c.customer_unique_id
FROM mkt_order_items i
JOIN mkt_orders o ON o.order_id = i.order_id
JOIN mkt_customers c ON c.customer_id = o.customer_id
JOIN mkt_sellers s ON s.seller_id = i.seller_id
"""

FULFILLMENT_SQL = """
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
       date_diff('day', o.order_purchase_timestamp::DATE, o.order_delivered_customer_date::DATE) AS delivery_days,
       date_diff('day', o.order_estimated_delivery_date::DATE, o.order_delivered_customer_date::DATE) AS days_late,
       o.order_status = 'delivered' AS is_delivered,
       coalesce(o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
                AND date_diff('day', o.order_estimated_delivery_date::DATE,
                              o.order_delivered_customer_date::DATE) <= 0, false) AS is_on_time
FROM mkt_orders o
WHERE o.order_status NOT IN ('canceled', 'created')
"""

PAYMENTS_SQL = """
SELECT DISTINCT p.order_id, p.payment_sequential, p.payment_type,
       CASE WHEN p.payment_installments = 0 THEN 1 ELSE p.payment_installments END AS installments,
       p.payment_value
FROM mkt_payments p JOIN mkt_orders o ON o.order_id = p.order_id
"""

REVIEWS_SQL = """
SELECT DISTINCT r.review_id, r.order_id, r.review_score, r.review_creation_date
FROM mkt_reviews r WHERE r.order_id IN (SELECT order_id FROM mkt_orders)
"""

LEADS_SQL = """
SELECT q.mql_id, q.origin, c.won_date IS NOT NULL AS is_closed,
       CASE WHEN c.won_date IS NOT NULL THEN date_diff('day', q.first_contact_date, c.won_date::DATE) END
           AS days_to_close,
       c.seller_id, c.business_segment, c.declared_monthly_revenue
FROM mkt_leads_qualified q LEFT JOIN mkt_leads_closed c ON c.mql_id = q.mql_id
"""

CATEGORY_SQL = """
SELECT p.product_id,
       CASE WHEN p.product_category_name IS NULL OR p.product_category_name = '' THEN 'UNKNOWN'
            ELSE coalesce(n.product_category_name_english, p.product_category_name) END AS category_en
FROM mkt_products p LEFT JOIN mkt_category_names n ON n.product_category_name = p.product_category_name
"""


def _m(total, count, scale, precision=28):
    return sql_half_up_mean(total, count, scale, precision)


def _pct(part, whole, precision=10):
    return sql_half_up_mean(f"100 * ({part})", whole, 2, precision)


# ------------------------------------------------------------------ revenue

def revenue_by_month(sales: DataFrame) -> DataFrame:
    ts = F.col("order_purchase_timestamp")
    return sales.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.sum("price").cast(MONEY).alias("revenue"), F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"))


def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue (price, freight excluded), distinct orders and items per purchase month."""
    return revenue_by_month(_sales(_src(spark, base_dir)))


MONTHLY_REVENUE_SQL = f"""
WITH sales AS ({SALES_SQL})
SELECT CAST(year(order_purchase_timestamp) AS INT) AS year, CAST(month(order_purchase_timestamp) AS INT) AS month,
       CAST(sum(price) AS DECIMAL(28,2)) AS revenue, count(DISTINCT order_id) AS orders, count(*) AS items
FROM sales GROUP BY 1, 2
"""


def revenue_by_day(sales: DataFrame, window_rows: int = 7) -> DataFrame:
    """Daily revenue and its mean over this and the previous rows (not days).

    The window runs over the daily totals, whose count is bounded by the
    calendar rather than by the data, so one ordered partition is cheap.
    """
    daily = sales.groupBy(F.to_date("order_purchase_timestamp").alias("sale_date")).agg(
        F.sum("price").cast(MONEY).alias("revenue"))
    w = Window.orderBy("sale_date").rowsBetween(-(window_rows - 1), 0)
    avg = (F.sum("revenue").over(w) / F.count(F.lit(1)).over(w)).cast("double")
    return daily.withColumn("moving_avg_7", avg)


def daily_revenue_moving_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily revenue with its trailing seven-row moving average."""
    return revenue_by_day(_sales(_src(spark, base_dir)))


DAILY_REVENUE_MOVING_AVG_SQL = f"""
WITH sales AS ({SALES_SQL}),
daily AS (SELECT order_purchase_timestamp::DATE AS sale_date, CAST(sum(price) AS DECIMAL(28,2)) AS revenue
          FROM sales GROUP BY 1)
SELECT sale_date, revenue,
       CAST(sum(revenue) OVER w AS DOUBLE) / count(*) OVER w AS moving_avg_7
FROM daily WINDOW w AS (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


# ---------------------------------------------------------------- customers

def customer_value(sales: DataFrame) -> DataFrame:
    return sales.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum(F.col("price") + F.col("freight_value")).cast(MONEY).alias("lifetime_value"),
        F.sum("price").cast(MONEY).alias("product_spend"), F.count(F.lit(1)).alias("_rows"))


def top_customers_by_value(sales: DataFrame, k: int = 10) -> DataFrame:
    """Customers with the highest lifetime value; avg_order_value is per item."""
    v = customer_value(sales).withColumn("avg_order_value", half_up_mean(F.col("lifetime_value"), F.col("_rows"), 2))
    return v.orderBy(F.col("lifetime_value").desc(), "customer_unique_id").limit(k).select(
        "customer_unique_id", "orders", "lifetime_value", "product_spend", "avg_order_value")


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten customers with the highest lifetime value (price plus freight)."""
    return top_customers_by_value(_sales(_src(spark, base_dir)))


TOP_CUSTOMERS_SQL = f"""
WITH sales AS ({SALES_SQL}),
v AS (SELECT customer_unique_id, count(DISTINCT order_id) AS orders,
             CAST(sum(price + freight_value) AS DECIMAL(28,2)) AS lifetime_value,
             CAST(sum(price) AS DECIMAL(28,2)) AS product_spend, count(*) AS n
      FROM sales GROUP BY 1)
SELECT customer_unique_id, orders, lifetime_value, product_spend, {_m('lifetime_value', 'n', 2)} AS avg_order_value
FROM v ORDER BY lifetime_value DESC, customer_unique_id LIMIT 10
"""


def frequency_segments(sales: DataFrame) -> DataFrame:
    v = customer_value(sales)
    seg = (F.when(F.col("orders") == 1, "One-time").when(F.col("orders") <= 5, "Repeat (2-5)")
           .otherwise("Loyal (6+)"))
    out = v.groupBy(seg.alias("segment")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("lifetime_value").cast(MONEY).alias("total_value"))
    return out.withColumn("avg_value", half_up_mean(F.col("total_value"), F.col("customers"), 2))


def customer_frequency_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers and lifetime value by number of distinct orders."""
    return frequency_segments(_sales(_src(spark, base_dir)))


CUSTOMER_FREQUENCY_SEGMENTS_SQL = f"""
WITH sales AS ({SALES_SQL}),
v AS (SELECT customer_unique_id, count(DISTINCT order_id) AS orders, sum(price + freight_value) AS ltv
      FROM sales GROUP BY 1),
s AS (SELECT CASE WHEN orders = 1 THEN 'One-time' WHEN orders <= 5 THEN 'Repeat (2-5)' ELSE 'Loyal (6+)' END
             AS segment, count(*) AS customers, CAST(sum(ltv) AS DECIMAL(28,2)) AS total_value
      FROM v GROUP BY 1)
SELECT segment, customers, total_value, {_m('total_value', 'customers', 2)} AS avg_value FROM s
"""


# --------------------------------------------------------------- catalogue

def category_ranking(rows: DataFrame, k: int = 10) -> DataFrame:
    per = rows.groupBy("category").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("items"),
        F.sum("price").cast(MONEY).alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    per = per.withColumn("revenue_pct", F.when(total != 0, half_up_pct(F.col("revenue"), total)))
    return per.orderBy(F.col("revenue").desc(), "category").limit(k)


def top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten categories by revenue with their share of all revenue (taken before the limit)."""
    return category_ranking(_sales_with_category(_src(spark, base_dir)))


TOP_CATEGORIES_SQL = f"""
WITH sales AS ({SALES_SQL}), cat AS ({CATEGORY_SQL}),
per AS (SELECT coalesce(c.category_en, 'UNKNOWN') AS category, count(DISTINCT s.order_id) AS orders,
               count(*) AS items, CAST(sum(s.price) AS DECIMAL(28,2)) AS revenue
        FROM sales s LEFT JOIN cat c ON c.product_id = s.product_id GROUP BY 1),
t AS (SELECT *, sum(revenue) OVER () AS total FROM per)
SELECT category, orders, items, revenue,
       CASE WHEN total <> 0 THEN {_pct('revenue', 'total')} END AS revenue_pct
FROM t ORDER BY revenue DESC, category LIMIT 10
"""


def product_ranking(rows: DataFrame, k: int = 10) -> DataFrame:
    per = rows.groupBy("product_id", "category").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").cast(MONEY).alias("revenue"))
    return per.orderBy(F.col("revenue").desc(), "product_id").limit(k)


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten products by revenue with their category and items sold."""
    return product_ranking(_sales_with_category(_src(spark, base_dir)))


TOP_PRODUCTS_SQL = f"""
WITH sales AS ({SALES_SQL}), cat AS ({CATEGORY_SQL})
SELECT s.product_id, coalesce(c.category_en, 'UNKNOWN') AS category, count(*) AS items,
       CAST(sum(s.price) AS DECIMAL(28,2)) AS revenue
FROM sales s LEFT JOIN cat c ON c.product_id = s.product_id
GROUP BY 1, 2 ORDER BY revenue DESC, s.product_id LIMIT 10
"""


def revenue_as_sold(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly revenue under the category each product had on its sale date.

    Sales without a matching version are left out.
    """
    from starling.operators.keys import lookup_version
    rows = lookup_version(sales, history, "product_id", "order_purchase_timestamp", keep=("category_en",))
    rows = rows.filter(F.col("version_valid_from").isNotNull())
    ts = F.col("order_purchase_timestamp")
    return rows.groupBy(F.col("category_en").alias("category"), F.year(ts).alias("year"),
                        F.month(ts).alias("month")).agg(
        F.sum("price").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("items"))


# ----------------------------------------------------------------- payments

def payments_by_type(payments: DataFrame) -> DataFrame:
    g = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").cast(MONEY).alias("total_value"), F.sum("installments").alias("_inst"))
    return g.select("payment_type", "transactions", "orders", "total_value",
                    half_up_mean(F.col("_inst"), F.col("transactions"), 1, 10).alias("avg_installments"),
                    half_up_mean(F.col("total_value"), F.col("transactions"), 2).alias("avg_value"))


def payment_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per payment type: transactions, distinct orders, total, mean instalments and value."""
    src = _src(spark, base_dir)
    return payments_by_type(mk.payment_rows(src["payments"], src["orders"]))


PAYMENT_MIX_SQL = f"""
WITH p AS ({PAYMENTS_SQL}),
g AS (SELECT payment_type, count(*) AS transactions, count(DISTINCT order_id) AS orders,
             CAST(sum(payment_value) AS DECIMAL(28,2)) AS total_value, sum(installments) AS inst
      FROM p GROUP BY 1)
SELECT payment_type, transactions, orders, total_value, {_m('inst', 'transactions', 1, 10)} AS avg_installments,
       {_m('total_value', 'transactions', 2)} AS avg_value
FROM g
"""


def installments_for(payments: DataFrame, code: str = "credit_card") -> DataFrame:
    g = payments.filter(F.col("payment_type") == code).groupBy("installments").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").cast(MONEY).alias("total_value"))
    return g.withColumn("avg_value", half_up_mean(F.col("total_value"), F.col("payments"), 2))


def installment_distribution(spark: SparkSession, base_dir: str, code: str = "credit_card") -> DataFrame:
    """Count, total and mean value of one payment type per number of instalments."""
    src = _src(spark, base_dir)
    return installments_for(mk.payment_rows(src["payments"], src["orders"]), code)


INSTALLMENT_DISTRIBUTION_SQL = f"""
WITH p AS ({PAYMENTS_SQL}),
g AS (SELECT installments, count(*) AS payments, CAST(sum(payment_value) AS DECIMAL(28,2)) AS total_value
      FROM p WHERE payment_type = 'credit_card' GROUP BY 1)
SELECT installments, payments, total_value, {_m('total_value', 'payments', 2)} AS avg_value FROM g
"""


# ----------------------------------------------------------------- delivery

def delivery_by_month(fulfillment: DataFrame) -> DataFrame:
    d = fulfillment.filter("is_delivered")
    ts = F.col("order_purchase_timestamp")
    g = d.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.count_if("is_on_time").alias("_on"),
        F.sum("days_late").alias("_late"), F.count("days_late").alias("_nlate"),
        F.sum("delivery_days").alias("_days"), F.count("delivery_days").alias("_ndays"))
    return g.select("year", "month", "delivered_orders",
                    half_up_pct(F.col("_on"), F.col("delivered_orders")).alias("on_time_pct"),
                    half_up_mean(F.col("_late"), F.col("_nlate"), 2, 10).alias("avg_days_late"),
                    half_up_mean(F.col("_days"), F.col("_ndays"), 2, 10).alias("avg_delivery_days"))


def monthly_delivery_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered orders by purchase month: count, on-time share, lateness, delivery days."""
    src = _src(spark, base_dir)
    return delivery_by_month(mk.fulfillment_rows(src["orders"]))


MONTHLY_DELIVERY_PERFORMANCE_SQL = f"""
WITH f AS ({FULFILLMENT_SQL}),
g AS (SELECT CAST(year(order_purchase_timestamp) AS INT) AS year, CAST(month(order_purchase_timestamp) AS INT) AS month,
             count(*) AS delivered_orders, count(*) FILTER (WHERE is_on_time) AS on_n,
             sum(days_late) AS late, count(days_late) AS nlate, sum(delivery_days) AS days, count(delivery_days) AS ndays
      FROM f WHERE is_delivered GROUP BY 1, 2)
SELECT year, month, delivered_orders, {_pct('on_n', 'delivered_orders')} AS on_time_pct,
       {_m('late', 'nlate', 2, 10)} AS avg_days_late, {_m('days', 'ndays', 2, 10)} AS avg_delivery_days
FROM g
"""


DELAY_BANDS = ("On time/Early", "Late 1-5 days", "Late 6-10 days", "Late >10 days")


def delay_bands(reviews: DataFrame, fulfillment: DataFrame) -> DataFrame:
    """Reviews of delivered orders by lateness band; a NULL delay counts as the last band."""
    f = fulfillment.filter("is_delivered").select("order_id", "days_late")
    j = reviews.select("order_id", "review_score").join(f, "order_id")
    late = F.col("days_late")
    b = (F.when(late <= 0, DELAY_BANDS[0]).when(late.between(1, 5), DELAY_BANDS[1])
         .when(late.between(6, 10), DELAY_BANDS[2]).otherwise(DELAY_BANDS[3]))
    g = j.groupBy(b.alias("delay_band")).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("_s"),
        F.sum("days_late").alias("_l"), F.count("days_late").alias("_nl"))
    return g.select("delay_band", "reviews", half_up_mean(F.col("_s"), F.col("reviews"), 2, 10).alias("avg_score"),
                    half_up_mean(F.col("_l"), F.col("_nl"), 1, 10).alias("avg_days_late"))


def delay_vs_review_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review count, mean score and mean delay per delivery-delay band."""
    src = _src(spark, base_dir)
    return delay_bands(mk.review_rows(src["reviews"], src["orders"]), mk.fulfillment_rows(src["orders"]))


DELAY_VS_REVIEW_SCORE_SQL = f"""
WITH r AS ({REVIEWS_SQL}), f AS ({FULFILLMENT_SQL}),
j AS (SELECT r.review_score, f.days_late,
             CASE WHEN f.days_late <= 0 THEN 'On time/Early' WHEN f.days_late BETWEEN 1 AND 5 THEN 'Late 1-5 days'
                  WHEN f.days_late BETWEEN 6 AND 10 THEN 'Late 6-10 days' ELSE 'Late >10 days' END AS delay_band
      FROM r JOIN f ON f.order_id = r.order_id WHERE f.is_delivered),
g AS (SELECT delay_band, count(*) AS reviews, sum(review_score) AS s, sum(days_late) AS l, count(days_late) AS nl
      FROM j GROUP BY 1)
SELECT delay_band, reviews, {_m('s', 'reviews', 2, 10)} AS avg_score, {_m('l', 'nl', 1, 10)} AS avg_days_late FROM g
"""


def delivered_by_state(fulfillment: DataFrame, customers: DataFrame) -> DataFrame:
    c = customers.select("customer_id", F.col("customer_state").alias("state"))
    return fulfillment.filter("is_delivered").join(c, "customer_id")


def state_delivery(fulfillment: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    d = delivered_by_state(fulfillment, customers)
    g = d.groupBy("state").agg(F.count(F.lit(1)).alias("delivered_orders"), F.count_if("is_on_time").alias("_on"),
                               F.sum("delivery_days").alias("_d"), F.count("delivery_days").alias("_nd"))
    g = g.select("state", "delivered_orders", half_up_pct(F.col("_on"), F.col("delivered_orders")).alias("on_time_pct"),
                 half_up_mean(F.col("_d"), F.col("_nd"), 2, 10).alias("avg_delivery_days"))
    return g.orderBy(F.col("delivered_orders").desc(), "state").limit(k)


def delivery_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten destination states with most delivered orders, on-time share and mean days."""
    src = _src(spark, base_dir)
    return state_delivery(mk.fulfillment_rows(src["orders"]), src["customers"])


DELIVERY_BY_STATE_SQL = f"""
WITH f AS ({FULFILLMENT_SQL}),
g AS (SELECT c.customer_state AS state, count(*) AS delivered_orders, count(*) FILTER (WHERE f.is_on_time) AS on_n,
             sum(f.delivery_days) AS d, count(f.delivery_days) AS nd
      FROM f JOIN mkt_customers c ON c.customer_id = f.customer_id WHERE f.is_delivered GROUP BY 1)
SELECT state, delivered_orders, {_pct('on_n', 'delivered_orders')} AS on_time_pct,
       {_m('d', 'nd', 2, 10)} AS avg_delivery_days
FROM g ORDER BY delivered_orders DESC, state LIMIT 10
"""


def delivery_percentiles(fulfillment: DataFrame, customers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state.

    `percentile_approx` keeps a bounded sketch per group and merges partial
    sketches, so a state with a third of all orders costs one sketch, not a
    sort of its rows.  Rank error is at most 1/accuracy of the row count.
    """
    d = delivered_by_state(fulfillment, customers).filter(F.col("delivery_days").isNotNull())
    g = d.groupBy("state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.percentile_approx("delivery_days", [0.5, 0.9], accuracy).alias("_p"))
    return g.select("state", "delivered_orders", F.col("_p")[0].cast("int").alias("p50_days"),
                    F.col("_p")[1].cast("int").alias("p90_days"))


def delivery_days_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer state."""
    src = _src(spark, base_dir)
    return delivery_percentiles(mk.fulfillment_rows(src["orders"]), src["customers"])


def distinct_buyers_by_month(orders: DataFrame, customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Orders and approximate distinct persons per purchase month (HyperLogLog++)."""
    j = orders.select("customer_id", "order_purchase_timestamp").join(
        customers.select("customer_id", "customer_unique_id"), "customer_id")
    ts = F.col("order_purchase_timestamp")
    return j.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_unique_id", rsd).alias("approx_customers"))


def approx_distinct_customers_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct buying persons per purchase month."""
    src = _src(spark, base_dir)
    return distinct_buyers_by_month(src["orders"], src["customers"])


# ------------------------------------------------------------------ reviews

def reviews_by_month(reviews: DataFrame) -> DataFrame:
    ts = F.col("review_creation_date")
    g = reviews.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("_s"),
        F.count_if(F.col("review_score") >= 4).alias("_pos"))
    return g.select("year", "month", "reviews", half_up_mean(F.col("_s"), F.col("reviews"), 2, 10).alias("avg_score"),
                    half_up_pct(F.col("_pos"), F.col("reviews")).alias("pct_positive"))


def monthly_review_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews per creation month with mean score and share scoring 4 or more."""
    src = _src(spark, base_dir)
    return reviews_by_month(mk.review_rows(src["reviews"], src["orders"]))


MONTHLY_REVIEW_SCORE_SQL = f"""
WITH r AS ({REVIEWS_SQL}),
g AS (SELECT CAST(year(review_creation_date) AS INT) AS year, CAST(month(review_creation_date) AS INT) AS month,
             count(*) AS reviews, sum(review_score) AS s, count(*) FILTER (WHERE review_score >= 4) AS pos
      FROM r GROUP BY 1, 2)
SELECT year, month, reviews, {_m('s', 'reviews', 2, 10)} AS avg_score, {_pct('pos', 'reviews')} AS pct_positive FROM g
"""


def score_distribution(reviews: DataFrame) -> DataFrame:
    g = reviews.groupBy("review_score").agg(F.count(F.lit(1)).alias("reviews"))
    total = F.sum("reviews").over(Window.partitionBy())
    return g.withColumn("pct", half_up_pct(F.col("reviews"), total)).orderBy(F.col("review_score").desc())


def review_score_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and percentage of reviews per score, highest score first."""
    src = _src(spark, base_dir)
    return score_distribution(mk.review_rows(src["reviews"], src["orders"]))


REVIEW_SCORE_DISTRIBUTION_SQL = f"""
WITH r AS ({REVIEWS_SQL}),
g AS (SELECT review_score, count(*) AS reviews FROM r GROUP BY 1),
t AS (SELECT *, sum(reviews) OVER () AS total FROM g)
SELECT review_score, reviews, {_pct('reviews', 'total')} AS pct FROM t ORDER BY review_score DESC
"""


def lowest_rated_sellers(reviews: DataFrame, sales: DataFrame, min_rows: int = 5, k: int = 10) -> DataFrame:
    """Sellers by mean review score, each review counted once per item of its order."""
    j = reviews.select("order_id", "review_score").join(sales.select("order_id", "seller_id"), "order_id")
    g = j.groupBy("seller_id").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders"),
                                   F.sum("review_score").alias("_s"))
    g = g.filter(F.col("rows") >= min_rows).select(
        "seller_id", "rows", "orders", half_up_mean(F.col("_s"), F.col("rows"), 2, 10).alias("avg_score"))
    return g.orderBy("avg_score", "seller_id").limit(k)


def worst_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten known sellers with the lowest mean score among those with 5+ review-item rows."""
    src = _src(spark, base_dir)
    return lowest_rated_sellers(mk.review_rows(src["reviews"], src["orders"]), _sales(src))


WORST_SELLERS_SQL = f"""
WITH r AS ({REVIEWS_SQL}), sales AS ({SALES_SQL}),
g AS (SELECT s.seller_id, count(*) AS rows, count(DISTINCT s.order_id) AS orders, sum(r.review_score) AS sc
      FROM r JOIN sales s ON s.order_id = r.order_id GROUP BY 1)
SELECT seller_id, rows, orders, {_m('sc', 'rows', 2, 10)} AS avg_score
FROM g WHERE rows >= 5 ORDER BY avg_score, seller_id LIMIT 10
"""


def seller_scores(sales: DataFrame, fulfillment: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: revenue, orders, delivered and on-time orders, mean review score.

    One pass: items are reduced to one row per (seller, order) with its
    revenue, reviews to one row per order with their score sum and count,
    and a single per-seller aggregate folds both, so each review counts once
    per order and the item table is scanned once.
    """
    pairs = sales.groupBy("seller_id", "order_id", "order_status").agg(F.sum("price").alias("_rev"))
    per_order = reviews.groupBy("order_id").agg(F.sum("review_score").alias("_s"), F.count(F.lit(1)).alias("_n"))
    f = fulfillment.select("order_id", "is_on_time")
    rows = pairs.join(f, "order_id", "left").join(per_order, "order_id", "left")
    out = rows.groupBy("seller_id").agg(
        F.sum("_rev").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status") == "delivered").alias("delivered_orders"),
        F.count_if(F.coalesce("is_on_time", F.lit(False))).alias("_on"),
        F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
    return out.select("seller_id", "revenue", "orders", "delivered_orders",
                      half_up_pct(F.col("_on"), F.col("delivered_orders")).alias("on_time_pct"),
                      F.when(F.col("_n") > 0, F.col("_s").cast("double") / F.col("_n")).alias("avg_score"))


def seller_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per seller: revenue, orders, on-time delivery share and mean review score."""
    src = _src(spark, base_dir)
    return seller_scores(_sales(src), mk.fulfillment_rows(src["orders"]),
                         mk.review_rows(src["reviews"], src["orders"]))


SELLER_SCORECARD_SQL = f"""
WITH sales AS ({SALES_SQL}), f AS ({FULFILLMENT_SQL}), r AS ({REVIEWS_SQL}),
rev AS (SELECT seller_id, CAST(sum(price) AS DECIMAL(28,2)) AS revenue FROM sales GROUP BY 1),
pairs AS (SELECT DISTINCT seller_id, order_id, order_status FROM sales),
c AS (SELECT p.seller_id, count(*) AS orders, count(*) FILTER (WHERE p.order_status = 'delivered') AS delivered_orders,
             count(*) FILTER (WHERE coalesce(f.is_on_time, false)) AS on_n
      FROM pairs p LEFT JOIN f ON f.order_id = p.order_id GROUP BY 1),
sc AS (SELECT p.seller_id, avg(r.review_score) AS avg_score FROM pairs p JOIN r ON r.order_id = p.order_id GROUP BY 1)
SELECT rev.seller_id, rev.revenue, c.orders, c.delivered_orders, {_pct('c.on_n', 'c.delivered_orders')} AS on_time_pct,
       sc.avg_score
FROM rev JOIN c ON c.seller_id = rev.seller_id LEFT JOIN sc ON sc.seller_id = rev.seller_id
"""


# -------------------------------------------------------------------- leads

def conversion_by_origin(leads: DataFrame) -> DataFrame:
    g = leads.groupBy("origin").agg(
        F.count(F.lit(1)).alias("qualified"), F.count_if("is_closed").alias("closed"),
        F.sum(F.when(F.col("is_closed"), F.col("days_to_close"))).alias("_d"),
        F.count(F.when(F.col("is_closed"), F.col("days_to_close"))).alias("_nd"))
    return g.select("origin", "qualified", "closed",
                    half_up_pct(F.col("closed"), F.col("qualified")).alias("conversion_pct"),
                    half_up_mean(F.col("_d"), F.col("_nd"), 1, 10).alias("avg_days_to_close"))


def lead_conversion_by_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lead origin: qualified, closed, conversion rate and mean days to close."""
    src = _src(spark, base_dir)
    return conversion_by_origin(mk.lead_rows(src["leads_qualified"], src["leads_closed"], src["sellers"]))


LEAD_CONVERSION_BY_ORIGIN_SQL = f"""
WITH l AS ({LEADS_SQL}),
g AS (SELECT origin, count(*) AS qualified, count(*) FILTER (WHERE is_closed) AS closed,
             sum(days_to_close) FILTER (WHERE is_closed) AS d, count(days_to_close) FILTER (WHERE is_closed) AS nd
      FROM l GROUP BY 1)
SELECT origin, qualified, closed, {_pct('closed', 'qualified')} AS conversion_pct,
       {_m('d', 'nd', 1, 10)} AS avg_days_to_close
FROM g
"""


def revenue_by_origin(qualified: DataFrame, closed: DataFrame, sales: DataFrame) -> DataFrame:
    """Sellers won per origin that went on to sell, and their sales revenue.

    Sales are summed per seller before the join, so the join sees one row
    per seller however many items it sold.
    """
    per_seller = sales.groupBy("seller_id").agg(F.sum("price").alias("_rev"))
    leads = closed.select("mql_id", "seller_id").join(qualified.select("mql_id", "origin"), "mql_id", "left")
    j = leads.join(per_seller, "seller_id")
    return j.groupBy("origin").agg(F.count_distinct("seller_id").alias("sellers"),
                                   F.sum("_rev").cast(MONEY).alias("revenue"))


def lead_revenue_by_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per origin: sellers won from leads that sold, and their revenue."""
    src = _src(spark, base_dir)
    return revenue_by_origin(src["leads_qualified"], src["leads_closed"], _sales(src))


LEAD_REVENUE_BY_ORIGIN_SQL = f"""
WITH sales AS ({SALES_SQL}),
ps AS (SELECT seller_id, sum(price) AS rev FROM sales GROUP BY 1)
SELECT q.origin, count(DISTINCT c.seller_id) AS sellers, CAST(sum(ps.rev) AS DECIMAL(28,2)) AS revenue
FROM mkt_leads_closed c LEFT JOIN mkt_leads_qualified q ON q.mql_id = c.mql_id
JOIN ps ON ps.seller_id = c.seller_id
GROUP BY 1
"""


def cycle_by_segment(qualified: DataFrame, closed: DataFrame) -> DataFrame:
    from starling.functions.columns import days_between
    j = closed.join(qualified.select("mql_id", "first_contact_date"), "mql_id").filter(
        F.col("business_segment").isNotNull())
    j = j.withColumn("_days", days_between("won_date", "first_contact_date"))
    g = j.groupBy("business_segment").agg(
        F.count(F.lit(1)).alias("closed_leads"), F.sum("_days").alias("_d"), F.count("_days").alias("_nd"),
        F.avg("declared_monthly_revenue").alias("_rev"))
    return g.select("business_segment", "closed_leads",
                    half_up_mean(F.col("_d"), F.col("_nd"), 1, 10).alias("avg_days_to_close"),
                    round_double(F.col("_rev"), 2).alias("avg_declared_revenue"))


def sales_cycle_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed leads per business segment: count, mean days to close, mean declared revenue."""
    src = _src(spark, base_dir)
    return cycle_by_segment(src["leads_qualified"], src["leads_closed"])


SALES_CYCLE_BY_SEGMENT_SQL = f"""
WITH j AS (SELECT c.business_segment, date_diff('day', q.first_contact_date, c.won_date::DATE) AS days,
                  c.declared_monthly_revenue
           FROM mkt_leads_closed c JOIN mkt_leads_qualified q ON q.mql_id = c.mql_id
           WHERE c.business_segment IS NOT NULL),
g AS (SELECT business_segment, count(*) AS closed_leads, sum(days) AS d, count(days) AS nd,
             avg(declared_monthly_revenue) AS rev FROM j GROUP BY 1)
SELECT business_segment, closed_leads, {_m('d', 'nd', 1, 10)} AS avg_days_to_close,
       CAST(round(CAST(rev AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS avg_declared_revenue
FROM g
"""


# --------------------------------------------------------------- lifecycle

def order_lifecycle(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One wide row per order: items and goods value, payments, lowest review, on-time flag.

    Each child table is partitioned on order_id once; copy removal (copies
    are whole-row equal) and the per-order aggregate then reuse that
    partitioning, and the final joins meet on it.
    """
    it = items.repartition("order_id").distinct().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_items"), F.sum("price").alias("_goods"), F.sum("freight_value").alias("_freight"))
    pay = payments.repartition("order_id").distinct().groupBy(
        "order_id").agg(F.sum("payment_value").alias("_paid"))
    rev = reviews.groupBy("order_id").agg(F.min("review_score").alias("min_score"))
    f = mk.fulfillment_rows(orders).select("order_id", F.col("is_on_time").alias("_on"))
    o = orders.select("order_id", "order_status")
    j = o.join(it, "order_id", "left").join(pay, "order_id", "left").join(rev, "order_id", "left").join(
        f, "order_id", "left")
    goods = F.coalesce(F.col("_goods"), F.lit(0)).cast(MONEY)
    return j.select(
        "order_id", "order_status", F.coalesce("_items", F.lit(0)).cast("long").alias("items"),
        goods.alias("goods_value"), F.col("_paid").cast(MONEY).alias("paid_value"),
        (F.col("_paid") - goods - F.coalesce(F.col("_freight"), F.lit(0))).cast(MONEY).alias("payment_gap"),
        "min_score", F.coalesce("_on", F.lit(False)).alias("is_on_time"))


def order_lifecycle_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order joining fulfillment, item totals, payment totals and review outcome."""
    src = _src(spark, base_dir)
    return order_lifecycle(src["orders"], src["order_items"], src["payments"], src["reviews"])


ORDER_LIFECYCLE_WIDE_SQL = f"""
WITH it AS (SELECT order_id, count(*) AS items, sum(price) AS goods, sum(freight_value) AS freight
            FROM (SELECT DISTINCT * FROM mkt_order_items) GROUP BY 1),
pay AS (SELECT order_id, sum(payment_value) AS paid FROM (SELECT DISTINCT * FROM mkt_payments) GROUP BY 1),
rev AS (SELECT order_id, min(review_score) AS min_score FROM mkt_reviews GROUP BY 1),
f AS ({FULFILLMENT_SQL})
SELECT o.order_id, o.order_status, coalesce(it.items, 0) AS items,
       CAST(coalesce(it.goods, 0) AS DECIMAL(28,2)) AS goods_value, CAST(pay.paid AS DECIMAL(28,2)) AS paid_value,
       CAST(pay.paid - coalesce(it.goods, 0) - coalesce(it.freight, 0) AS DECIMAL(28,2)) AS payment_gap,
       rev.min_score, coalesce(f.is_on_time, false) AS is_on_time
FROM mkt_orders o LEFT JOIN it ON it.order_id = o.order_id LEFT JOIN pay ON pay.order_id = o.order_id
LEFT JOIN rev ON rev.order_id = o.order_id LEFT JOIN f ON f.order_id = o.order_id
"""


def revenue_by_seller_month(sales: DataFrame) -> DataFrame:
    """Per seller and purchase month: revenue, items, distinct orders and the change from the
    seller's previous month with sales (NULL for its first month).

    The window is partitioned by seller and runs over monthly totals, at most
    one row per month per seller.
    """
    ts = F.col("order_purchase_timestamp")
    g = sales.groupBy("seller_id", F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.sum("price").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"))
    prev = F.lag("revenue").over(Window.partitionBy("seller_id").orderBy("year", "month"))
    return g.withColumn("revenue_change", (F.col("revenue") - prev).cast(MONEY))


def seller_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue per seller with its change from the seller's previous month with sales."""
    return revenue_by_seller_month(_sales(_src(spark, base_dir)))


SELLER_MONTHLY_REVENUE_SQL = f"""
WITH sales AS ({SALES_SQL}),
g AS (SELECT seller_id, CAST(year(order_purchase_timestamp) AS INT) AS year,
             CAST(month(order_purchase_timestamp) AS INT) AS month, CAST(sum(price) AS DECIMAL(28,2)) AS revenue,
             count(*) AS items, count(DISTINCT order_id) AS orders
      FROM sales GROUP BY 1, 2, 3)
SELECT *, CAST(revenue - lag(revenue) OVER (PARTITION BY seller_id ORDER BY year, month) AS DECIMAL(28,2))
          AS revenue_change
FROM g
"""


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase, and how many bought again k months later.

    One row per (cohort year, cohort month, months_after) with at least one
    active customer; months_after 0 is the cohort itself.  Built from one
    row per (person, month) and a per-person minimum, so no person's history
    is ever gathered in one place.
    """
    ts = F.col("order_purchase_timestamp")
    active = sales.select("customer_unique_id", (F.year(ts) * 12 + F.month(ts) - 1).alias("_m")).distinct()
    first = active.groupBy("customer_unique_id").agg(F.min("_m").alias("_c"))
    j = active.join(first, "customer_unique_id")
    g = j.groupBy("_c", (F.col("_m") - F.col("_c")).alias("months_after")).agg(
        F.count(F.lit(1)).alias("customers"))
    return g.select((F.floor(F.col("_c") / 12)).cast("int").alias("cohort_year"),
                    (F.col("_c") % 12 + 1).cast("int").alias("cohort_month"),
                    F.col("months_after").cast("int"), "customers")


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly purchase cohorts and their active customers in later months."""
    return cohort_retention(_sales(_src(spark, base_dir)))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH sales AS ({SALES_SQL}),
active AS (SELECT DISTINCT customer_unique_id,
                  year(order_purchase_timestamp) * 12 + month(order_purchase_timestamp) - 1 AS m FROM sales),
first AS (SELECT customer_unique_id, min(m) AS c FROM active GROUP BY 1)
SELECT CAST(c // 12 AS INT) AS cohort_year, CAST(c % 12 + 1 AS INT) AS cohort_month, CAST(m - c AS INT) AS months_after,
       count(*) AS customers
FROM active JOIN first USING (customer_unique_id) GROUP BY c, m - c
"""


def product_pairs(items: DataFrame) -> DataFrame:
    """Products that occur in the same order, with their lift.

    lift is how many times more often the two meet than they would if
    products were spread over the orders by chance.
    """
    baskets = items.select("order_id", "product_id").distinct()
    orders = baskets.select("order_id").distinct().count()
    a = baskets.withColumnRenamed("product_id", "product_a")
    b = baskets.withColumnRenamed("product_id", "product_b")
    pairs = a.join(b, "order_id").filter("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count("*").alias("orders_together"))
    sold = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    for side in ("a", "b"):
        pairs = pairs.join(sold.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                        (F.col("orders_together").cast("double") * orders / chance).alias("lift"))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products bought in one order, and how much more often than by chance."""
    return product_pairs(read_tables(spark, base_dir)["order_items"])


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM mkt_order_items),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY 1)
SELECT x.product_id, y.product_id, count(*), any_value(p.orders), any_value(q.orders),
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (any_value(p.orders)::DOUBLE * any_value(q.orders))
FROM b x JOIN b y ON y.order_id = x.order_id AND x.product_id < y.product_id
JOIN n p ON p.product_id = x.product_id JOIN n q ON q.product_id = y.product_id
GROUP BY 1, 2
"""
