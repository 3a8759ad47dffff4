"""Figures of rolling periods from stored daily summaries.

Distinct buyers and medians can't be added up over days, but their sketches
can be merged.  Each batch of new orders is summed up once, into one small row
per purchase day; a period of any length then merges these rows and never reads
an order again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.session import shared_path
from starling.sources.tables import read_tables

BUYER_BITS = 14  # a HyperLogLog sketch of 2^14 registers: 0.8% standard error
PRICE_ITEMS = 1000  # a KLL sketch of this size misses a rank by under 0.5%


def summarise_orders(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """(day, orders, buyers, prices): per purchase day the orders of known customers, and sketches of who bought and at what prices.

    `prices` is NULL on a day without items.  Repeated item rows count once.
    """
    placed = orders.select("order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("day")).join(
        customers.select("customer_id", "customer_unique_id"), "customer_id")
    sold = items.select("order_id", "order_item_id", "price").distinct().join(placed.select("order_id", "day"), "order_id")
    prices = sold.groupBy("day").agg(F.kll_sketch_agg_bigint((F.col("price") * 100).cast("bigint"), PRICE_ITEMS).alias("prices"))
    buyers = placed.groupBy("day").agg(F.count("*").alias("orders"), F.hll_sketch_agg("customer_unique_id", BUYER_BITS).alias("buyers"))
    return buyers.join(prices, "day", "left")


def add_summaries(summaries: DataFrame, root: str, batch: str) -> None:
    """Store the daily summaries of one batch of orders; storing the same batch again replaces it."""
    summaries.withColumn("batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "batch").parquet(root)


def over_days(summaries: DataFrame, days: int) -> DataFrame:
    """(day, orders, active_buyers, typical_price) of the `days` days up to each day.

    Every day up to the last one with orders has a row if its period holds any
    order.  `typical_price` is a price near the median, NULL without items.
    """
    last = summaries.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
    # A summary counts for its own day and the ones after it, so it is copied a fixed number of times.
    ends = F.sequence("day", F.least(F.date_add("day", days - 1), F.lit(last)))
    merged = summaries.withColumn("day", F.explode(ends)).groupBy("day").agg(
        F.sum("orders").alias("orders"), F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("active_buyers"),
        F.kll_merge_agg_bigint("prices").alias("prices"), F.count("prices").alias("priced"))
    cents = F.when(F.col("priced") > 0, F.kll_sketch_get_quantile_bigint("prices", F.lit(0.5)))
    return merged.select("day", "orders", "active_buyers", (cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("typical_price"))


def rolling_buyers_and_prices(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Orders, distinct buyers and the typical item price of the 28 days up to each day."""
    root = root or shared_path(spark, "daily_summaries")
    src = read_tables(spark, base_dir)
    add_summaries(summarise_orders(src["orders"], src["customers"], src["order_items"]), root, "all")
    return over_days(spark.read.parquet(root), 28)
