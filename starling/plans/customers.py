"""Bulk changes to the customer table, from a log of requested changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.changes import apply_accepted, judge_changes
from starling.session import shared_path
from starling.sources.tables import read_table

FIELDS = ("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")


def _apply_log(spark: SparkSession, base_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Write every change with its outcome, the rejected ones and the changed customers under `out`."""
    customers = read_table(spark, base_dir, "mkt_customers")
    log = read_table(spark, base_dir, "mkt_customer_changes")
    judge_changes(customers, log, "customer_id", "change_id", "patch", FIELDS).write.parquet(f"{out}/outcomes")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    outcomes.filter(F.col("reason").isNotNull()).write.parquet(f"{out}/rejects")
    accepted = outcomes.filter(F.col("reason").isNull())
    apply_accepted(customers, accepted, "customer_id", FIELDS, "change_id", "patch").write.parquet(f"{out}/customers")
    return outcomes, spark.read.parquet(f"{out}/customers")


def customer_change_outcomes(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Which requested customer changes were accepted, and why the others were not."""
    outcomes, _ = _apply_log(spark, base_dir, out or shared_path(spark, "customer_changes"))
    return outcomes.select("change_id", "op", "customer_id", F.col("reason").isNull().alias("accepted"), "reason")


def apply_change_set(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """The customer table after all accepted changes; the rejected ones are written beside it."""
    return _apply_log(spark, base_dir, out or shared_path(spark, "customer_changes"))[1]
