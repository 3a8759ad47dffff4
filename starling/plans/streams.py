"""Streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.plans.till import CLEAN_POS_TRANSACTIONS_SQL
from starling.session import shared_path
from starling.streaming.orders import run_until_caught_up
from starling.streaming.till import start_till_stream, till_totals


def streaming_order_ingest(spark: SparkSession, base_dir: str, target: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Stream the order table into the fulfillment fact and return the fact once caught up.

    Passing the same `target` and `checkpoint` again resumes where the last
    run stopped.
    """
    root = shared_path(spark, "order_stream")
    # As a pattern the path may name one file as well as a folder of part files.
    return run_until_caught_up(spark, f"{base_dir.rstrip('/')}/mkt_orders.parque[t]", target or f"{root}/fulfillment",
                               checkpoint or f"{root}/checkpoint")


def stream_till_totals(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Stream the raw till transactions into daily takings per item and return these once caught up.

    Passing the same `target` again resumes where the last run stopped.
    """
    target = target or shared_path(spark, "till_stream")
    start_till_stream(spark, f"{base_dir.rstrip('/')}/pos_sales_raw.parque[t]", target).awaitTermination()
    return till_totals(spark, target)


# The same totals over the repaired rows, in DuckDB SQL.
TILL_TOTALS_SQL = f"""
SELECT transaction_date, item, count(*), sum(quantity)::BIGINT, sum(total_spent::DECIMAL(28,10))::DOUBLE
FROM ({CLEAN_POS_TRANSACTIONS_SQL}) GROUP BY transaction_date, item
"""
