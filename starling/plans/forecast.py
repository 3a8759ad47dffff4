"""Items that each product category will sell in the coming months.

All categories follow one trend, a line through the items sold per day of the
last twelve months, and each keeps its share of these months.  A category's own
months are too few and too noisy for a trend of its own.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.session import checkpoint_root
from starling.sources.tables import read_tables

FIRST_MONTH = dt.date(2018, 7, 1)
LEARNED_MONTHS = 12


def monthly_items(orders: DataFrame, items: DataFrame, products: DataFrame, before: dt.date) -> DataFrame:
    """(category, month_start, items) of all orders purchased before a day; copies of an item count once."""
    placed = orders.filter(F.col("order_purchase_timestamp") < F.lit(before)).select(
        "order_id", F.trunc("order_purchase_timestamp", "month").alias("month_start"))
    sold = items.select("order_id", "order_item_id", "product_id").distinct().join(placed, "order_id")
    # Counted per product first, so that a product with very many sales is one row in the join.
    by_product = sold.groupBy("product_id", "month_start").agg(F.count("*").alias("items"))
    named = products.select("product_id", F.col("product_category_name").alias("category"))
    return by_product.join(named, "product_id", "left").groupBy("category", "month_start").agg(F.sum("items").alias("items"))


def _month(first: dt.date, offset: int) -> dt.date:
    number = first.year * 12 + first.month - 1 + offset
    return dt.date(number // 12, number % 12 + 1, 1)


def forecast_items(monthly: DataFrame, first_month: dt.date, months: int = 3) -> DataFrame:
    """(category, month_start, expected_items) for the months from `first_month` on.

    Only earlier months count.  A category without sales in the last twelve is
    expected to sell nothing; with one month to learn from, its rate stays.
    """
    checkpoint_root(monthly.sparkSession)
    monthly = monthly.filter(F.col("month_start") < F.lit(first_month)).checkpoint()
    recent = F.col("month_start") >= F.lit(_month(first_month, -LEARNED_MONTHS))
    offset = F.months_between("month_start", F.lit(first_month))
    days = F.dayofmonth(F.last_day("month_start"))
    per_day = monthly.filter(recent).groupBy("month_start").agg(F.sum("items").alias("items")).select(
        offset.alias("at"), (F.col("items") / days).alias("rate"), "items")
    total, mean, slope, start = per_day.agg(
        F.sum("items"), F.avg("rate"), F.regr_slope("rate", "at"), F.regr_intercept("rate", "at")).first()
    coming = [_month(first_month, k) for k in range(months)]
    rates = [max(mean or 0.0, 0.0) if slope is None else max(start + slope * k, 0.0) for k in range(months)]
    expected = [rate * calendar.monthrange(m.year, m.month)[1] / (total or 1) for m, rate in zip(coming, rates, strict=True)]
    own = monthly.groupBy("category").agg(F.coalesce(F.sum(F.when(recent, F.col("items"))), F.lit(0)).alias("sold"))
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("month_start"), F.lit(e).alias("per_item")) for m, e in zip(coming, expected, strict=True)]))
    return own.select("category", "sold", each.alias("coming")).select(
        "category", "coming.month_start", (F.col("sold") * F.col("coming.per_item")).alias("expected_items"))


def forecast_category_sales(spark: SparkSession, base_dir: str, first_month: dt.date = FIRST_MONTH) -> DataFrame:
    """Expected items per category in each of the three months from `first_month` on."""
    src = read_tables(spark, base_dir)
    return forecast_items(monthly_items(src["orders"], src["order_items"], src["products"], first_month), first_month)
