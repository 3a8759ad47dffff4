"""Forecasts of category sales: better than the mean of half a year, and blind to later orders."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starling.plans.forecast import FIRST_MONTH, forecast_category_sales, forecast_items, monthly_items
from starling.sources.tables import read_tables
from tests.conftest import data_root


def test_forecast_beats_the_mean_of_half_a_year(spark):
    base = os.path.join(data_root(), "sf0.1")
    src = read_tables(spark, base)
    sold = defaultdict(int, {(r[0], r[1]): r[2] for r in monthly_items(src["orders"], src["order_items"], src["products"], dt.date(2018, 10, 1)).collect()})
    rows = forecast_category_sales(spark, base).collect()
    mean = lambda category: sum(sold[category, dt.date(2018, m, 1)] for m in range(1, 7)) / 6
    error = lambda guess: sum((guess(r) - sold[r["category"], r["month_start"]]) ** 2 for r in rows)
    assert len(rows) == 3 * len({c for c, m in sold if m < FIRST_MONTH}) and all(r["expected_items"] >= 0 for r in rows)
    assert error(lambda r: r["expected_items"]) < 0.8 * error(lambda r: mean(r["category"]))


def test_later_orders_change_nothing(spark, small_dir):
    src = read_tables(spark, small_dir)
    early = src["orders"].filter(F.col("order_purchase_timestamp") < F.lit(FIRST_MONTH))
    made = [sorted(map(repr, forecast_items(monthly_items(orders, src["order_items"], src["products"], FIRST_MONTH), FIRST_MONTH).collect()))
            for orders in (src["orders"], early)]
    assert made[0] == made[1] and made[0]


def test_short_histories(spark):
    schema = "category string, month_start date, items long"
    one = spark.createDataFrame([(None, dt.date(2024, 1, 1), 31), ("old", dt.date(2020, 1, 1), 7), ("new", dt.date(2024, 2, 1), 9)], schema)
    made = {(r[0], r[1].month): r[2] for r in forecast_items(one, dt.date(2024, 2, 1)).collect()}
    assert made == {(None, 2): pytest.approx(29), (None, 3): pytest.approx(31), (None, 4): pytest.approx(30), ("old", 2): 0, ("old", 3): 0, ("old", 4): 0}
    assert forecast_items(one.limit(0), dt.date(2024, 2, 1)).count() == 0
