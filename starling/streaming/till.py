"""Till transactions as a stream into daily takings per item.

Every micro-batch is repaired like a stored table; rows that stay incomplete go
to `quarantine` as they came, the others are summed per day and item and
appended to `sums`.  The takings are the sums of these rows, so nothing is kept
in operator state and no transaction comes too late to count.

A batch that is replayed after a failure appends its rows again under a later
attempt, and readers take the last attempt of each batch.  The checkpoint
lies beside the tables, because batch numbers mean nothing without it.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starling.operators.cleaning import is_complete, repair_transactions
from starling.sources.tables import SCHEMAS, read_if_written

SUMS_SCHEMA = ("transaction_date date, item string, transactions bigint, quantity bigint, takings decimal(38,10), "
               "huge_takings double, batch bigint, attempt bigint")
QUARANTINE_SCHEMA = f"{SCHEMAS['pos_sales_raw']}, batch bigint, attempt bigint"


def batch_sums(clean: DataFrame) -> DataFrame:
    """Transactions, quantity and takings per day and item.

    Takings are summed as decimals, so that the split into batches cannot change
    them; amounts of 10^18 and more do not fit and are summed as doubles.
    """
    exact = F.col("total_spent").try_cast("decimal(28,10)")
    return clean.groupBy("transaction_date", "item").agg(
        F.count("*").alias("transactions"), F.sum("quantity").alias("quantity"), F.sum(exact).alias("takings"),
        F.sum(F.when(exact.isNull(), F.col("total_spent"))).alias("huge_takings"))


def _append(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        run = {"batch": F.lit(batch_id).cast("bigint"), "attempt": F.lit(time.time_ns())}
        repaired = repair_transactions(batch)
        repaired.filter(~is_complete()).select("as_received.*").withColumns(run).write.mode("append").parquet(f"{target}/quarantine")
        batch_sums(repaired.filter(is_complete())).withColumns(run).write.mode("append").parquet(f"{target}/sums")
    return write


def start_till_stream(spark: SparkSession, source: str, target: str, files_per_batch: int = 1000,
                      available_now: bool = True) -> StreamingQuery:
    """Start or resume the stream from Parquet files under `source` into the tables under `target`."""
    stream = spark.readStream.schema(SCHEMAS["pos_sales_raw"]).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    writer = stream.writeStream.foreachBatch(_append(target)).option("checkpointLocation", f"{target}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def _last_attempts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    stored = read_if_written(spark, path)
    if stored is None:
        return spark.createDataFrame([], schema)
    last = stored.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return stored.join(last, ["batch", "attempt"], "left_semi")


def till_totals(spark: SparkSession, target: str) -> DataFrame:
    """(transaction_date, item, transactions, quantity, takings) of all batches so far."""
    takings = F.coalesce(F.sum("takings").cast("double"), F.lit(0.0)) + F.coalesce(F.sum("huge_takings"), F.lit(0.0))
    return _last_attempts(spark, f"{target}/sums", SUMS_SCHEMA).groupBy("transaction_date", "item").agg(
        F.sum("transactions").alias("transactions"), F.sum("quantity").alias("quantity"), takings.alias("takings"))


def quarantined(spark: SparkSession, target: str) -> DataFrame:
    """The raw rows that no repair could complete."""
    return _last_attempts(spark, f"{target}/quarantine", QUARANTINE_SCHEMA).drop("batch", "attempt")
