"""How likely a new order is to arrive after its estimated day.

A logistic regression learns from orders that had arrived by a given instant
and scores those purchased from then on.  Its features are known at purchase:
the days promised, the season, the items and where buyer and sellers live.
Nothing that happens to an order later enters its score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.columns import days_between
from starling.session import shared_path
from starling.sources.tables import read_tables

SCORED_FROM = dt.datetime(2018, 7, 1)
FEATURES = ("promised", "promised_log", "promised_squared", "spring", "autumn", "items", "sellers", "near_sellers", "freight", "weight")


def purchase_features(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, products: DataFrame) -> DataFrame:
    """(order_id, features...) of every order; without items, customer or seller their features are 0."""
    home = customers.select("customer_id", "customer_state")
    placed = orders.select("order_id", "customer_id", "order_purchase_timestamp", "order_estimated_delivery_date").join(home, "customer_id", "left")
    lines = items.select("order_id", "order_item_id", "seller_id", "product_id", "freight_value").distinct().join(
        sellers.select("seller_id", "seller_state"), "seller_id", "left").join(
        products.select("product_id", "product_weight_g"), "product_id", "left")
    basket = lines.join(placed.select("order_id", "customer_state"), "order_id").groupBy("order_id").agg(
        F.count("*").alias("items"), F.count_distinct("seller_id").alias("sellers"),
        F.avg((F.col("seller_state") == F.col("customer_state")).cast("double")).alias("near_sellers"),
        F.log1p(F.sum("freight_value").cast("double")).alias("freight"), F.log1p(F.sum("product_weight_g")).alias("weight"))
    promised = F.greatest(days_between("order_estimated_delivery_date", "order_purchase_timestamp"), F.lit(0)).cast("double")
    season = 2 * 3.141592653589793 * F.dayofyear("order_purchase_timestamp") / 366
    made = placed.join(basket, "order_id", "left").withColumns({
        "promised": promised, "promised_log": F.log1p(promised), "promised_squared": promised * promised / 100,
        "spring": F.sin(season), "autumn": F.cos(season)})
    return made.select("order_id", *[F.when(F.abs(F.col(f)) < 1e6, F.col(f).cast("double")).otherwise(0.0).alias(f) for f in FEATURES])


def late_outcomes(orders: DataFrame, before: dt.datetime) -> DataFrame:
    """(order_id, late) of orders purchased and delivered before an instant; late is 1.0 on a later day than estimated."""
    arrived = orders.filter((F.col("order_status") == "delivered") & (F.col("order_purchase_timestamp") < F.lit(before)) &
                            (F.col("order_delivered_customer_date") < F.lit(before)))
    late = days_between("order_delivered_customer_date", "order_estimated_delivery_date") > 0
    return arrived.select("order_id", late.cast("double").alias("late")).filter("late is not null")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = shared_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def late_probabilities(features: DataFrame, outcomes: DataFrame, scored: DataFrame) -> DataFrame:
    """(order_id, late_probability) of the `scored` orders, learned from the `outcomes` of others.

    Where no order, or none of one kind, has arrived yet, all get the smoothed
    late share.
    """
    features = _stored(features, "purchase_features")
    wanted = features.join(scored.select("order_id"), "order_id", "left_semi")
    known, late = outcomes.agg(F.count("*"), F.coalesce(F.sum("late"), F.lit(0.0))).first()
    if late in (0, known):
        return wanted.select("order_id", F.lit((late + 1) / (known + 2)).alias("late_probability"))
    steps = [VectorAssembler(inputCols=list(FEATURES), outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features"),
             LogisticRegression(labelCol="late", regParam=1e-4, maxIter=50)]
    # The steps pass over the orders several times; stored, they are joined once.
    model = Pipeline(stages=steps).fit(_stored(features.join(outcomes, "order_id"), "past_orders"))
    return model.transform(wanted).select("order_id", vector_to_array("probability")[1].alias("late_probability"))


def predict_late_deliveries(spark: SparkSession, base_dir: str, instant: dt.datetime = SCORED_FROM) -> DataFrame:
    """The probability of a late arrival for every order purchased from `instant` on."""
    src = read_tables(spark, base_dir)
    orders = src["orders"]
    features = purchase_features(orders, src["order_items"], src["customers"], src["sellers"], src["products"])
    return late_probabilities(features, late_outcomes(orders, instant), orders.filter(F.col("order_purchase_timestamp") >= F.lit(instant)))
