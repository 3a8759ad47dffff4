"""Numbering, stored dimensions, fact loads, streams and texts on rows made up for the purpose."""

import pytest
from pyspark.sql import functions as F

from starling.operators.ranking import global_row_number
from starling.operators.scores import search
from starling.plans import marketplace as mk
from starling.plans import reports, retail, star
from starling.plans.streams import streaming_order_ingest
from starling.plans.warehouse import Warehouse
from starling.session import shared_path
from starling.sources.tables import read_if_written, read_table
from tests.conftest import assert_same_as_sql, rows_of


def test_ranks_are_gapless_on_many_rows(spark):
    path = shared_path(spark, "many")
    spark.range(2_000_000).select("id", F.xxhash64("id").alias("mean"), F.lit("x" * 20).alias("more")).write.parquet(path)
    ranked = global_row_number(spark.read.parquet(path), ["mean", "id"], "rank")
    assert tuple(ranked.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()) == (1, 2_000_000, 2_000_000)


def test_members_keep_their_keys_after_leaving_the_source(spark):
    review = lambda *titles: spark.createDataFrame([(t, None) for t in titles], "review_comment_title string, review_comment_message string")
    keys = lambda dim: {r["comment_title"]: r["comment_key"] for r in dim.collect()}
    first = mk.dim_review_comment(review("a", "b", "c"))
    stored = spark.createDataFrame(first.collect(), first.schema)
    second = mk.dim_review_comment(review("a", "b"), stored)
    stored = spark.createDataFrame(second.collect(), second.schema)
    third = keys(mk.dim_review_comment(review("a", "d"), stored))
    assert keys(first).items() <= third.items() and len(set(third.values())) == 4


@pytest.mark.parametrize("load", [star.load_fact_sales, star.load_fact_order_fulfillment, star.load_fact_payments,
                                  star.load_fact_reviews, star.load_fact_seller_leads])
def test_loading_a_fact_again_adds_nothing(spark, small_dir, load):
    root = shared_path(spark, "facts")
    once = load(spark, small_dir, root).count()
    assert once > 0 and load(spark, small_dir, root).count() == once


def test_orders_in_a_folder_of_files_stream_like_one_file(spark, small_dir):
    folder = shared_path(spark, "orders")
    read_table(spark, small_dir, "mkt_orders").repartition(5).write.parquet(f"{folder}/mkt_orders.parquet")
    assert rows_of(streaming_order_ingest(spark, folder)) == rows_of(streaming_order_ingest(spark, small_dir))


def test_cities_and_ids(spark):
    cities = spark.createDataFrame([("\t Recife\n", "AB1")], "city string, id string")
    assert cities.select(mk.clean_city(F.col("city"))).first()[0] == "Recife"
    assert search(cities, " ab1 ", "city", "id").count() == 1


def test_only_a_missing_table_reads_as_none(spark, tmp_path):
    assert read_if_written(spark, f"{tmp_path}/none") is None
    (tmp_path / "broken.parquet").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet|footer|file"):
        read_if_written(spark, f"{tmp_path}/broken.parquet").count()


def test_branch_profit(spark, sf_dir):
    assert_same_as_sql(retail.retail_profit_by_branch(spark, sf_dir), retail.RETAIL_PROFIT_BY_BRANCH_SQL, sf_dir)


def test_category_tree_and_product_pairs(spark, sf_dir):
    assert_same_as_sql(retail.category_tree_profit(spark, sf_dir), retail.CATEGORY_TREE_PROFIT_SQL, sf_dir)
    assert_same_as_sql(reports.products_bought_together(spark, sf_dir), reports.PRODUCTS_BOUGHT_TOGETHER_SQL, sf_dir)


def test_categories_above_ends_in_a_cycle(spark):
    tree = spark.createDataFrame([(1, 3), (2, 1), (3, 2), (4, 3), (5, 9)], "category_id long, parent_id long")
    above = rows_of(retail.categories_above(tree))
    assert above == sorted([(a, b) for a in (1, 2, 3, 4) for b in (1, 2, 3)] + [(4, 4), (5, 5)])


def test_refresh_updates_orders_that_moved_on(spark, small_dir):
    orders, warehouse = read_table(spark, small_dir, "mkt_orders"), Warehouse(spark, shared_path(spark, "progress"))
    moved = F.col("order_id") < "8"
    star.refresh_fulfillment(warehouse, orders.filter("order_id < 'c'").withColumn(
        "order_approved_at", F.when(~moved, F.col("order_approved_at"))))
    changes = star.refresh_fulfillment(warehouse, orders)
    fact = mk.fact_order_fulfillment(orders, read_table(spark, small_dir, "mkt_customers")).drop("customer_found")
    assert rows_of(changes.drop("change")) == rows_of(fact)
    expected = fact.select("order_id", F.when(F.col("order_id") >= "c", "inserted").when(
        moved & (F.col("approved_date_key") != -1), "updated").otherwise("unchanged").alias("change"))
    assert rows_of(changes.select("order_id", "change")) == rows_of(expected)
    assert rows_of(star.refresh_fulfillment(warehouse, orders).select("change").distinct()) == [("unchanged",)]
