"""Column helpers against Python's decimal arithmetic, and partition-count independence."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from starling.functions.columns import date_key, days_between, half_up_mean, half_up_pct, packed_id, unpacked_id
from starling.plans import reports
from tests.conftest import rows_of


def test_half_up_mean_is_exact(spark):
    rnd = random.Random(11)
    cases = [(Decimal(rnd.randint(-10**9, 10**9)) / 100, rnd.randint(1, 10**6)) for _ in range(400)]
    cases += [(Decimal("2.675"), 1), (Decimal("107"), 40), (Decimal("-107"), 40), (Decimal("1"), 8), (Decimal("0"), 0)]
    df = spark.createDataFrame([(t, n) for t, n in cases], "t decimal(20,3), n long")
    got = [r[0] for r in df.select(half_up_mean(F.col("t"), F.col("n"), 2)).collect()]
    for (t, n), g in zip(cases, got):
        if n == 0:
            assert g is None
            continue
        q = (abs(t) / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert g == (q if t >= 0 else -q), (t, n)


def test_pct_and_dates(spark):
    import datetime as dt
    df = spark.createDataFrame([(1, 3, dt.datetime(2018, 5, 31, 23, 0), dt.datetime(2018, 6, 1, 0, 30)),
                                (0, 0, None, dt.datetime(2018, 6, 1))],
                               "a long, b long, x timestamp_ntz, y timestamp_ntz")
    out = df.select(half_up_pct(F.col("a"), F.col("b")), date_key("x"), days_between("y", "x")).collect()
    assert out[0] == (Decimal("33.33"), 20180531, 1)
    assert out[1] == (None, -1, None)


@pytest.mark.parametrize("job", [reports.top_customers, reports.seller_scorecard, reports.order_lifecycle_wide],
                         ids=["top_customers", "seller_scorecard", "order_lifecycle_wide"])
def test_results_do_not_depend_on_partitions(spark, sf_dir, job):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of(job(spark, sf_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = rows_of(job(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def test_packed_ids_are_shorter_and_come_back(spark):
    ids = ["0f" * 16, "0F" * 16, "ab", "AB", "abc", "0abc", "", "é", "h", "t", "not an id", None]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").withColumn("key", packed_id("id")).repartition(3, "key").select(
        "id", F.hex("key").alias("key"), unpacked_id("key").alias("back")).collect()
    assert all(r["id"] == r["back"] for r in rows) and len({r["key"] for r in rows}) == len(ids)
    assert {r["id"]: len(r["key"] or "") // 2 for r in rows}["0f" * 16] == 17
