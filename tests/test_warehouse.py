"""Warehouse loads: a rerun changes nothing and an interrupted load resumes to the same state."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starling.plans import marketplace as mk
from starling.plans import star, warehouse
from starling.plans.warehouse import FACTS, WHOLE_HISTORY, LoadInterrupted, Warehouse, load_marketplace, load_state_coverage
from starling.sources.tables import read_tables

RUN = (dt.date(2016, 1, 1), dt.datetime(2018, 11, 1))


def contents(spark, root):
    wh = Warehouse(spark, root)
    out = {}
    for name in FACTS:
        df = wh.read_fact(name)
        out[name] = sorted(tuple(r) for r in df.collect())
    return out


def test_rerun_changes_nothing_and_resume_matches(spark, small_dir):
    src = read_tables(spark, small_dir)
    one = tempfile.mkdtemp(prefix="wh-one-")
    s1 = sorted(tuple(r) for r in load_marketplace(spark, src, one, *RUN).collect())
    counts1 = sorted(tuple(r) for r in Warehouse(spark, one).table_counts().collect())
    facts1 = contents(spark, one)
    s2 = sorted(tuple(r) for r in load_marketplace(spark, src, one, *RUN).collect())
    assert s1 == s2
    assert sorted(tuple(r) for r in Warehouse(spark, one).table_counts().collect()) == counts1
    assert contents(spark, one) == facts1
    assert {r[0] for r in s1} == set(FACTS)
    assert load_state_coverage(Warehouse(spark, one).read_state()).first()["missing"] == 0

    two = tempfile.mkdtemp(prefix="wh-two-")
    with pytest.raises(LoadInterrupted):
        load_marketplace(spark, src, two, *RUN, stop_after="order_fulfillment")
    state = {r["table_name"] for r in Warehouse(spark, two).read_state().collect()}
    assert state == {"sales"}            # no state claims rows that were not written
    resumed = star.resume_load(spark, small_dir, two, stop_after="payments")
    assert sorted(tuple(r) for r in resumed.collect()) == counts1
    assert contents(spark, two) == facts1


def test_coverage_counts_missing_states(spark):
    state = spark.createDataFrame([("sales",), ("payments",)], "table_name string")
    assert load_state_coverage(state).first()["missing"] == 3


def test_load_state_matches_sql(spark, small_dir):
    from tests.conftest import assert_same_as_sql
    root = tempfile.mkdtemp(prefix="wh-sql-")
    assert_same_as_sql(star.load_marketplace_warehouse(spark, small_dir, root=root),
                       star.LOAD_MARKETPLACE_WAREHOUSE_SQL, small_dir)


def months_of(root, fact):
    """The files of each stored month of a fact."""
    return {m: sorted(f for f in os.listdir(f"{root}/facts/{fact}/{m}") if f.endswith(".parquet"))
            for m in os.listdir(f"{root}/facts/{fact}") if m.startswith("month=")}


def test_look_back_catches_late_rows_and_open_orders(spark, small_dir):
    whole = read_tables(spark, small_dir)
    first = whole["orders"].filter("order_purchase_timestamp < '2018-03-01'")
    late = first.orderBy("order_purchase_timestamp").limit(1)
    late_id, late_month = late.select("order_id", F.date_format("order_purchase_timestamp", "yyyyMM")).first()
    moved_id, moved_month = first.filter("order_status = 'delivered'").filter(F.col("order_id") != late_id).select(
        "order_id", F.date_format("order_purchase_timestamp", "yyyyMM")).orderBy(F.desc("order_purchase_timestamp")).first()
    then = first.filter(F.col("order_id") != late_id).withColumn(
        "order_status", F.when(F.col("order_id") == moved_id, "shipped").otherwise(F.col("order_status")))
    root = tempfile.mkdtemp(prefix="wh-late-")
    names = ("customers", "sellers", "products", "category_names", "order_items", "payments", "reviews", "leads_qualified", "leads_closed")
    sources = {name: whole[name] for name in names}
    load_marketplace(spark, sources | {"orders": then}, root, *RUN, look_back=dt.timedelta(0))
    held = contents(spark, root)["order_fulfillment"]
    before = months_of(root, "order_fulfillment")

    # Without a look-back neither change is seen.
    load_marketplace(spark, sources | {"orders": first}, root, *RUN)
    assert contents(spark, root)["order_fulfillment"] == held and months_of(root, "order_fulfillment") == before

    load_marketplace(spark, sources | {"orders": first}, root, *RUN, look_back=WHOLE_HISTORY)
    fresh = tempfile.mkdtemp(prefix="wh-fresh-")
    load_marketplace(spark, sources | {"orders": first}, fresh, *RUN)
    now, expected = contents(spark, root), contents(spark, fresh)
    assert all([r[0] for r in now[name]] == [r[0] for r in expected[name]] for name in FACTS)
    assert now["order_fulfillment"] == expected["order_fulfillment"]
    after = months_of(root, "order_fulfillment")
    assert {m for m in after if after[m] != before.get(m)} == {f"month={late_month}", f"month={moved_month}"}
    changes = Warehouse(spark, root).read_changes().filter("table_name = 'order_fulfillment' and inserted + updated < 3")
    assert {(r["month"], r["inserted"], r["updated"]) for r in changes.collect()} >= {(int(late_month), 1, 0), (int(moved_month), 0, 1)}

    count = Warehouse(spark, root).read_changes().count()
    load_marketplace(spark, sources | {"orders": first}, root, *RUN, look_back=WHOLE_HISTORY)
    assert months_of(root, "order_fulfillment") == after and Warehouse(spark, root).read_changes().count() == count


def test_an_increment_reads_only_its_own_months(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="wh-month-"))
    rows = lambda *pairs: spark.createDataFrame(pairs, "order_id string, purchase_date_key int")
    warehouse.insert_missing("order_fulfillment", rows(("a", 20180105), ("b", 20180210), ("d", -1)))
    january = f"{warehouse.root}/facts/order_fulfillment/month=201801"
    for name in os.listdir(january):  # files that nobody may open
        with open(f"{january}/{name}", "wb") as file:
            file.write(b"damaged for this test")
    stored = spark.read.schema("order_id string, purchase_date_key int, month int").parquet(warehouse.fact_path("order_fulfillment"))
    warehouse.read_fact = lambda name: stored
    added = warehouse.missing_rows("order_fulfillment", rows(("b", 20180210), ("c", 20180211), ("d", -1)))
    assert [(r["order_id"], r["month"]) for r in added.collect()] == [("c", 201802)]


def test_sales_drop_unused_columns_before_they_are_shuffled(spark, small_dir):
    src = read_tables(spark, small_dir)
    sales = mk.sales_rows(src["order_items"], src["orders"], src["customers"], src["sellers"]).select("order_id", "price")
    plan = sales._jdf.queryExecution().optimizedPlan().toString()
    assert not any("order_status" in line for line in plan.splitlines() if "Relation" not in line)


def test_a_fact_without_newer_orders_is_not_worked_out_again(spark, monkeypatch):
    orders = spark.createDataFrame([("a", dt.datetime(2018, 1, 5)), ("b", dt.datetime(2018, 2, 10))],
                                   "order_id string, order_purchase_timestamp timestamp_ntz")
    made = []

    def batch(src, dims):
        made.append(1)
        day = F.date_format("order_purchase_timestamp", "yyyyMMdd").cast("int")
        return src["orders"].select("order_id", day.alias("purchase_date_key"), F.col("order_purchase_timestamp").alias("_mark"))

    monkeypatch.setitem(warehouse.BATCHES, "order_fulfillment", batch)
    stored = Warehouse(spark, tempfile.mkdtemp(prefix="wh-newer-"))
    for _ in range(2):
        warehouse.load_fact(stored, {"orders": orders}, {}, "order_fulfillment", RUN[1])
    assert made == [1] and stored.read_fact("order_fulfillment").count() == 2
    assert stored.mark("order_fulfillment") == dt.datetime(2018, 2, 10)
