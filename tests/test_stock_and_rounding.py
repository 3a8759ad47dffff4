"""Daily stock, CSV lines and exact rounding."""

import decimal
import tempfile

import pytest
from pyspark.sql import functions as F

from starling.functions.columns import money_quotient
from starling.operators import scores
from starling.plans import retail
from tests.conftest import assert_same_as_sql, data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_stock_matches_sql(spark, folder):
    base = f"{data_root()}/{folder}"
    assert_same_as_sql(retail.daily_stock_levels(spark, base), retail.DAILY_STOCK_LEVELS_SQL, base)


def test_money_is_rounded_once(spark):
    rows = [("54.46", "13.1071"), ("-54.46", "13.1071"), ("0.01", "2"), ("-0.01", "2"), ("1", "3"), ("999999999999.99", "0.0001"),
            ("5", "0"), ("5", None)]
    made = spark.createDataFrame([(decimal.Decimal(a), b and decimal.Decimal(b)) for a, b in rows], "a decimal(18,2), r decimal(18,4)")
    exact = [None if not b or not decimal.Decimal(b) else (decimal.Decimal(a) / decimal.Decimal(b)).quantize(
        decimal.Decimal("0.01"), decimal.ROUND_HALF_UP) for a, b in rows]
    assert [r[0] for r in made.select(money_quotient(F.col("a"), F.col("r"))).collect()] == exact


def test_scores_without_a_user_are_one_entity(spark):
    new = spark.createDataFrame([(None, 2, 70.0), (1, 3, 101.0)], "user_id long, event_id long, value double")
    lists = spark.createDataFrame([(None, [90.0]), (2, [])], "user_id long, scores array<double>")
    made = {r["user_id"]: (r["scores"], r["rejected"], r["mean"]) for r in scores.append_scores(lists, new, "user_id", "event_id", "value").collect()}
    assert made == {None: ([90.0, 70.0], 0, 80.0), 1: ([], 1, 0.0), 2: ([], 0, 0.0)}


def test_means_need_no_lists(spark):
    rows = [(n % 5, n, v) for n, v in enumerate([0.1, 0.2, 99.7, None, float("nan"), 101.0, 33.3] * 40)]
    events = spark.createDataFrame(rows, "user_id long, event_id long, value double")
    means = scores.mean_grades(events.repartition(7))
    assert sorted(map(tuple, means.collect())) == sorted(map(tuple, scores.score_grades(events).select("user_id", "mean", "grade").collect()))
    assert "collect_list" not in means._jdf.queryExecution().toString()
