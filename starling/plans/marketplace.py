"""Marketplace star schema: dimension and fact builders.

Each builder takes source DataFrames (see `starling.sources.tables`) and
returns a DataFrame; nothing is written here.  `starling.plans.warehouse`
persists them incrementally and the report jobs read the same builders.

Scale notes.  Order items are the largest table.  Every fact joins its rows
to orders on `order_id` first, so the copy removal that follows runs on the
join's own hash partitioning and needs no second shuffle.  Sellers, products
and the category map are small and are broadcast by Spark's size check; a
seller holding a tenth of all items then costs nothing extra, and if the
seller table ever outgrows the threshold, adaptive execution splits the hot
partition of the sort-merge join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.columns import date_key, days_between, words_title
from starling.operators.maintenance import add_members, assign_keys, merge_scd2, with_unknown_member

# Statuses whose orders never enter the fulfillment snapshot.
NOT_FULFILLED = ("canceled", "created")

# Whole-value, case-insensitive spellings of cities restored with their accents.
CITY_ACCENTS = {
    "sao aurelio": "São Aurélio",
    "sao tobias": "São Tobias",
    "ribeirao dos cravos": "Ribeirão dos Cravos",
    "aguas de joana": "Águas de Joana",
}

# Product columns compared to detect a new version of a product.
PRODUCT_TRACKED = (
    "category", "category_en", "name_length", "description_length", "photos_qty",
    "weight_g", "length_cm", "height_cm", "width_cm",
)

DEFAULT_CALENDAR = (dt.date(2016, 1, 1), dt.date(2020, 12, 31))
HISTORY_FLOOR = dt.date(2016, 1, 1)


# ---------------------------------------------------------------- dimensions

def dim_date(spark: SparkSession, start: dt.date = DEFAULT_CALENDAR[0], end: dt.date = DEFAULT_CALENDAR[1],
             unknown: bool = True) -> DataFrame:
    """One row per day from `start` to `end` inclusive, plus the -1 member.

    Days come from `spark.range`, so the calendar is generated in parallel.
    day_of_week is 0 for Sunday; the weekend is Saturday and Sunday.
    """
    days = (end - start).days + 1
    d = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))
    cal = d.select(
        date_key("full_date").cast("int").alias("date_key"), "full_date",
        (F.dayofweek("full_date") - 1).alias("day_of_week"),
        F.dayofmonth("full_date").alias("day_of_month"), F.month("full_date").alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"), F.quarter("full_date").alias("quarter"),
        F.year("full_date").alias("year"), F.dayofweek("full_date").isin(1, 7).alias("is_weekend"))
    if unknown:
        cal = with_unknown_member(cal, "date_key", "full_date", None)
    return cal


def dates_outside(df: DataFrame, ts_col: str, start: dt.date, end: dt.date) -> DataFrame:
    """Rows whose date lies outside [start, end] — the calendar's coverage check."""
    d = F.to_date(F.col(ts_col))
    return df.filter(d.isNotNull() & ((d < F.lit(start)) | (d > F.lit(end))))


def dim_payment_type(payments: DataFrame) -> DataFrame:
    """Distinct payment codes (exact), with 'credit_card' -> 'Credit Card'."""
    codes = payments.select(F.col("payment_type").alias("payment_type_code")).distinct()
    codes = codes.withColumn("payment_type_desc", words_title("payment_type_code"))
    keyed = assign_keys(None, codes, "payment_type_code", "payment_type_key")
    return with_unknown_member(keyed.select("payment_type_key", "payment_type_code", "payment_type_desc"),
                               "payment_type_key", "payment_type_code")


def clean_city(c) -> F.Column:
    """Trim the city's outer white space; restore accents for whole-value, case-insensitive matches."""
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    accents = F.create_map(*[F.lit(x) for kv in CITY_ACCENTS.items() for x in kv])
    return F.coalesce(F.try_element_at(accents, F.lower(trimmed)), trimmed)


def location_rows(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    cust = customers.select(F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
                            clean_city(F.col("customer_city")).alias("city"), F.col("customer_state").alias("state"))
    sell = sellers.select(F.col("seller_zip_code_prefix").alias("zip_code_prefix"),
                          clean_city(F.col("seller_city")).alias("city"), F.col("seller_state").alias("state"))
    return cust.unionByName(sell).distinct()


def dim_location(customers: DataFrame, sellers: DataFrame, existing: DataFrame | None = None,
                 unknown: bool = False) -> DataFrame:
    """Distinct (zip, cleaned city, state) of customers and sellers, keyed.

    Stored members that the source no longer has stay, since facts still name them.
    """
    keyed = add_members(existing, location_rows(customers, sellers), ["zip_code_prefix", "city", "state"],
                        "location_key").select("location_key", "zip_code_prefix", "city", "state")
    return with_unknown_member(keyed, "location_key", "city") if unknown else keyed


def review_comments(reviews: DataFrame) -> DataFrame:
    pairs = reviews.select(F.col("review_comment_title").alias("comment_title"),
                           F.col("review_comment_message").alias("comment_message")).distinct()
    return pairs.withColumn("has_comment", has_comment("comment_title", "comment_message"))


def has_comment(title, message) -> F.Column:
    t, m = F.col(title), F.col(message)
    return F.coalesce((t.isNotNull() & (t != "")) | (m.isNotNull() & (m != "")), F.lit(False))


def dim_review_comment(reviews: DataFrame, existing: DataFrame | None = None, unknown: bool = False) -> DataFrame:
    """Each distinct (title, message) pair, NULL equal to NULL, keyed; stored pairs stay."""
    keyed = add_members(existing, review_comments(reviews), ["comment_title", "comment_message"], "comment_key")
    keyed = keyed.select("comment_key", "comment_title", "comment_message", "has_comment")
    return with_unknown_member(keyed, "comment_key", "comment_title") if unknown else keyed


def customer_rows(customers: DataFrame) -> DataFrame:
    """One row per person: greatest zip, smallest trimmed (city, state) at that zip.

    A single aggregation over a struct, so partial aggregation shrinks a
    person with many accounts before the shuffle.
    """
    pick = F.min(F.struct((-F.col("customer_zip_code_prefix")).alias("nzip"),
                          F.trim("customer_city").alias("city"), F.col("customer_state").alias("state")))
    agg = customers.groupBy("customer_unique_id").agg(
        pick.alias("_p"), F.count_distinct("customer_id").alias("account_count"))
    return agg.select("customer_unique_id", (-F.col("_p.nzip")).alias("zip_code_prefix"),
                      F.col("_p.city").alias("city"), F.col("_p.state").alias("state"), "account_count")


def dim_customer(customers: DataFrame) -> DataFrame:
    return customer_rows(customers)


def seller_rows(sellers: DataFrame, closed: DataFrame) -> DataFrame:
    """Sellers with attributes of their latest closed lead (ties: smallest mql_id)."""
    latest = closed.groupBy("seller_id").agg(F.min(F.struct(
        (-F.unix_micros(F.col("won_date").cast("timestamp"))).alias("nwon"), F.col("mql_id").alias("mql_id"),
        F.col("business_segment").alias("business_segment"), F.col("lead_type").alias("lead_type"),
        F.col("business_type").alias("business_type"))).alias("_l"))
    latest = latest.select(F.col("seller_id").alias("_sid"), "_l.business_segment", "_l.lead_type",
                           "_l.business_type")
    s = sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("zip_code_prefix"),
                       F.trim("seller_city").alias("city"), F.col("seller_state").alias("state"))
    return s.join(latest, s["seller_id"] == latest["_sid"], "left").drop("_sid")


def dim_seller(sellers: DataFrame, closed: DataFrame) -> DataFrame:
    return seller_rows(sellers, closed)


def band(value, low: float, high: float, labels) -> F.Column:
    v = F.col(value) if isinstance(value, str) else value
    return (F.when(v.isNull() | F.isnan(v), F.lit("Unknown")).when(v < low, labels[0])
            .when(v <= high, labels[1]).otherwise(labels[2]))


def dim_lead(qualified: DataFrame, closed: DataFrame) -> DataFrame:
    """Qualified leads with their closed fields, two bands and boolean flags."""
    c = closed.select("mql_id", "business_segment", "lead_type", "has_company", "has_gtin",
                      "declared_product_catalog_size", "declared_monthly_revenue")
    j = qualified.select("mql_id", "landing_page_id", "origin").join(c, "mql_id", "left")
    return j.select(
        "mql_id", "landing_page_id", "origin", "business_segment", "lead_type",
        band("declared_product_catalog_size", 50, 500, ("< 50", "50 - 500", "> 500")).alias("catalog_band"),
        band("declared_monthly_revenue", 10000, 50000, ("< $10k", "$10k - $50k", "> $50k")).alias("revenue_band"),
        F.coalesce(F.col("has_company") == 1, F.lit(False)).alias("has_company"),
        F.coalesce(F.col("has_gtin") == 1, F.lit(False)).alias("has_gtin"))


def product_snapshot(products: DataFrame, names: DataFrame) -> DataFrame:
    """Products with English category and completeness flag, tracked columns named."""
    n = names.select(F.col("product_category_name").alias("_code"), "product_category_name_english")
    p = products.join(n, products["product_category_name"] == n["_code"], "left")
    cat = F.col("product_category_name")
    dims = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]
    complete = F.lit(True)
    for c in dims:
        complete = complete & F.coalesce(F.col(c) > 0, F.lit(False))
    return p.select(
        "product_id", cat.alias("category"),
        F.when(cat.isNull() | (cat == ""), F.lit("UNKNOWN"))
        .otherwise(F.coalesce(F.col("product_category_name_english"), cat)).alias("category_en"),
        F.col("product_name_lenght").alias("name_length"),
        F.col("product_description_lenght").alias("description_length"),
        F.col("product_photos_qty").alias("photos_qty"), F.col("product_weight_g").alias("weight_g"),
        F.col("product_length_cm").alias("length_cm"), F.col("product_height_cm").alias("height_cm"),
        F.col("product_width_cm").alias("width_cm"), complete.alias("dimensions_complete"))


def empty_product_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], (
        "product_id string, category string, category_en string, name_length double, description_length double, "
        "photos_qty double, weight_g double, length_cm double, height_cm double, width_cm double, "
        "valid_from date, valid_to date, is_current boolean"))


def product_history(history: DataFrame | None, snapshot: DataFrame, run_date: dt.date) -> DataFrame:
    """Apply one product snapshot to the Type 2 history (see `merge_scd2`)."""
    spark = snapshot.sparkSession
    history = history if history is not None else empty_product_history(spark)
    merged = merge_scd2(history.select(*[c for c in history.columns if c not in ("dimensions_complete",
                                                                                   "product_key")]),
                        snapshot, "product_id", PRODUCT_TRACKED, run_date)
    complete = F.lit(True)
    for c in ("weight_g", "length_cm", "height_cm", "width_cm"):
        complete = complete & F.coalesce(F.col(c) > 0, F.lit(False))
    return merged.withColumn("dimensions_complete", complete)


def dim_product_history(products: DataFrame, names: DataFrame, run_date: dt.date = HISTORY_FLOOR) -> DataFrame:
    """First load of the product history: one open version per product."""
    return product_history(None, product_snapshot(products, names), run_date)


# --------------------------------------------------------------------- facts

def sales_rows(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame,
               products: DataFrame | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Order items whose order, customer and seller exist, one per (order, item).

    Carries the purchase time and status for reports, and the columns of
    `carry` that customers or sellers have.  Items are dealt out by order once:
    copies are removed there and the join with orders reuses it.  Only item
    columns are compared, so that a job shuffles no other column it drops later.
    """
    o = orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
    c = customers.select("customer_id", "customer_unique_id", F.col("customer_zip_code_prefix").alias("customer_zip"),
                         *[name for name in carry if name in customers.columns])
    oc = o.join(c, "customer_id")
    s = sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("seller_zip"),
                       *[name for name in carry if name in sellers.columns])
    i = items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    # Rows equal on (order_id, order_item_id) are whole copies, so a distinct
    # over the projected columns removes them with a hash aggregate.
    rows = i.repartition("order_id").distinct().join(oc, "order_id").join(s, "seller_id")
    if products is not None:
        known = products.select(F.col("product_id").alias("_pid"), F.lit(True).alias("_pf"))
        rows = rows.join(known, rows["product_id"] == known["_pid"], "left").withColumn(
            "product_found", F.coalesce("_pf", F.lit(False))).drop("_pid", "_pf")
    return rows.withColumn("date_key", date_key("order_purchase_timestamp"))


def fact_sales(items, orders, customers, sellers, products) -> DataFrame:
    rows = sales_rows(items, orders, customers, sellers, products)
    return rows.select("order_id", "order_item_id", "customer_unique_id", "seller_id", "product_id", "product_found",
                       F.col("date_key").cast("int"), F.col("customer_zip").cast("int"),
                       F.col("seller_zip").cast("int"), "price", "freight_value")


def fulfillment_rows(orders: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Accumulating snapshot per order, without canceled and created orders."""
    o = orders.filter(~F.col("order_status").isin(*NOT_FULFILLED))
    delivered = F.col("order_status") == "delivered"
    late = days_between("order_delivered_customer_date", "order_estimated_delivery_date")
    out = o.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        date_key("order_purchase_timestamp").cast("int").alias("purchase_date_key"),
        date_key("order_approved_at").cast("int").alias("approved_date_key"),
        date_key("order_delivered_carrier_date").cast("int").alias("carrier_date_key"),
        date_key("order_delivered_customer_date").cast("int").alias("delivered_date_key"),
        date_key("order_estimated_delivery_date").cast("int").alias("estimated_date_key"),
        days_between("order_delivered_carrier_date", "order_approved_at").alias("days_to_carrier"),
        days_between("order_delivered_customer_date", "order_purchase_timestamp").alias("delivery_days"),
        late.alias("days_late"), delivered.alias("is_delivered"),
        F.coalesce(delivered & late.isNotNull() & (late <= 0), F.lit(False)).alias("is_on_time"))
    if customers is not None:
        known = customers.select(F.col("customer_id").alias("_cid"), F.lit(True).alias("_cf"))
        out = out.join(known, out["customer_id"] == known["_cid"], "left").withColumn(
            "customer_found", F.coalesce("_cf", F.lit(False))).drop("_cid", "_cf")
    return out


FULFILLMENT_COLUMNS = ("order_id", "order_status", "purchase_date_key", "approved_date_key", "carrier_date_key",
                       "delivered_date_key", "estimated_date_key", "days_to_carrier", "delivery_days", "days_late",
                       "is_delivered", "is_on_time", "customer_found")


def fact_order_fulfillment(orders, customers) -> DataFrame:
    return fulfillment_rows(orders, customers).select(*FULFILLMENT_COLUMNS)


def payment_rows(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per (order, sequence) of payments whose order exists."""
    o = orders.select("order_id", "order_purchase_timestamp")
    p = payments.join(o, "order_id").distinct()
    return p.select(
        "order_id", "payment_sequential", "payment_type",
        F.when(F.col("payment_installments") == 0, 1).otherwise(F.col("payment_installments")).alias("installments"),
        "payment_value", (F.col("payment_value") <= 0).alias("is_zero_value"),
        date_key("order_purchase_timestamp").cast("int").alias("date_key"), "order_purchase_timestamp")


def fact_payments(payments, orders) -> DataFrame:
    return payment_rows(payments, orders).drop("order_purchase_timestamp")


def review_rows(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per (review, order) whose order exists; a review may span orders."""
    o = orders.select("order_id")
    r = reviews.join(o, "order_id", "left_semi").distinct()
    return r.select(
        "review_id", "order_id", "review_score",
        date_key("review_creation_date").cast("int").alias("creation_date_key"),
        date_key("review_answer_timestamp").cast("int").alias("answer_date_key"),
        F.col("review_comment_title").alias("comment_title"),
        F.col("review_comment_message").alias("comment_message"),
        has_comment("review_comment_title", "review_comment_message").alias("has_comment"),
        "review_creation_date")


def fact_reviews(reviews, orders) -> DataFrame:
    return review_rows(reviews, orders).drop("review_creation_date")


def lead_rows(qualified: DataFrame, closed: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every qualified lead with its closing, if any, and its seller's presence."""
    c = closed.select("mql_id", "seller_id", "won_date", "business_segment", "declared_product_catalog_size",
                      "declared_monthly_revenue")
    j = qualified.select("mql_id", "origin", "first_contact_date").join(c, "mql_id", "left")
    known = sellers.select(F.col("seller_id").alias("_sid"), F.lit(True).alias("_sf"))
    j = j.join(known, j["seller_id"] == known["_sid"], "left")
    closed_flag = F.col("won_date").isNotNull()
    return j.select(
        "mql_id", "origin", closed_flag.alias("is_closed"),
        F.when(closed_flag, days_between("won_date", "first_contact_date")).alias("days_to_close"),
        "seller_id", F.coalesce("_sf", F.lit(False)).alias("seller_found"),
        date_key("first_contact_date").cast("int").alias("first_contact_date_key"),
        date_key("won_date").cast("int").alias("won_date_key"),
        "declared_product_catalog_size", "declared_monthly_revenue", "business_segment", "won_date")


LEAD_COLUMNS = ("mql_id", "origin", "is_closed", "days_to_close", "seller_id", "seller_found",
                "first_contact_date_key", "won_date_key", "declared_product_catalog_size", "declared_monthly_revenue")


def fact_seller_leads(qualified, closed, sellers) -> DataFrame:
    return lead_rows(qualified, closed, sellers).select(*LEAD_COLUMNS)
