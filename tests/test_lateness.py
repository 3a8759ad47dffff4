"""Late arrivals: better than the late share, blind to what happens after purchase, and defined without anything to learn from."""

import math
import os

from pyspark.sql import functions as F

from starling.plans import lateness
from starling.sources.tables import read_tables
from tests.conftest import data_root


def scores(spark, src, orders):
    features = lateness.purchase_features(orders, src["order_items"], src["customers"], src["sellers"], src["products"])
    return lateness.late_probabilities(features, lateness.late_outcomes(orders, lateness.SCORED_FROM),
                                       orders.filter(F.col("order_purchase_timestamp") >= F.lit(lateness.SCORED_FROM)))


def test_scores_beat_the_late_share(spark):
    base = os.path.join(data_root(), "sf0.1")
    made = lateness.predict_late_deliveries(spark, base)
    orders = read_tables(spark, base)["orders"]
    share = lateness.late_outcomes(orders, lateness.SCORED_FROM).agg(F.avg("late")).first()[0]
    outcome = orders.filter("order_status = 'delivered' and order_delivered_customer_date is not null").select(
        "order_id", (F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")).alias("late"))
    rows = made.join(outcome, "order_id").collect()
    loss = lambda p, late: -math.log(min(max(p if late else 1 - p, 1e-6), 1 - 1e-6))
    assert len(rows) > 1000
    assert sum(loss(r["late_probability"], r["late"]) for r in rows) < 0.9 * sum(loss(share, r["late"]) for r in rows)


def test_later_timestamps_change_no_score(spark, small_dir):
    src = read_tables(spark, small_dir)
    new = F.col("order_purchase_timestamp") >= F.lit(lateness.SCORED_FROM)
    later = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
    changed = src["orders"].withColumns({"order_status": F.when(new, "canceled").otherwise(F.col("order_status")), **{
        c: F.when(~new, F.col(c)) for c in later}})
    before, after = (sorted(map(tuple, scores(spark, src, orders).collect())) for orders in (src["orders"], changed))
    assert [k for k, _ in before] == [k for k, _ in after] and len(before) == src["orders"].filter(new).count()
    assert all(abs(a - b) < 1e-9 and 0 <= a <= 1 for (_, a), (_, b) in zip(before, after, strict=True))


def test_without_arrivals_all_get_one_share(spark, small_dir):
    src = read_tables(spark, small_dir)
    waiting = src["orders"].withColumn("order_status", F.lit("shipped"))
    assert {r["late_probability"] for r in scores(spark, src, waiting).collect()} == {0.5}


def test_order_features_are_worked_out_once(spark, small_dir):
    src = read_tables(spark, small_dir)
    read = scores(spark, src, src["orders"]).inputFiles()
    assert read and not any("order_items" in path for path in read)  # stored features, not the items again
