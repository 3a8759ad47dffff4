"""Orders as a stream into the fulfillment fact.

New order files are read by a Structured Streaming file source; each
micro-batch is turned into fulfillment rows and appended to the target table
in `foreachBatch`.  Exactly-once output comes from two things:

* the checkpoint records which files each batch consumed, so a restarted
  query resumes after the last committed batch;
* the append anti-joins the batch on `order_id` against the rows already
  stored, so a batch replayed after a failure between the write and the
  commit adds nothing, and an order seen twice is written once.

No watermark is used: late orders are never dropped, since the state that
deduplicates them is the target table itself rather than operator state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starling.plans import marketplace as mk
from starling.sources.tables import SCHEMAS, read_if_written

STREAM_COLUMNS = ("order_id", "order_status", "purchase_date_key", "delivered_date_key", "days_late",
                  "is_delivered", "is_on_time")


def fulfillment_batch(batch: DataFrame) -> DataFrame:
    """Fulfillment rows of one micro-batch, one per order."""
    return mk.fulfillment_rows(batch).select(*STREAM_COLUMNS).dropDuplicates(["order_id"])


def _append_new(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = fulfillment_batch(batch)
        stored = read_if_written(spark, target)
        if stored is not None:
            # Rows of other purchase dates cannot be the same order, so only these dates are compared.
            dates = rows.select("purchase_date_key").distinct()
            stored = stored.join(dates, "purchase_date_key", "left_semi").select("order_id")
            rows = rows.join(stored, "order_id", "left_anti")
        rows.write.mode("append").parquet(target)
    return write


def start_order_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                       files_per_batch: int = 1000, available_now: bool = True,
                       file_glob: str | None = None) -> StreamingQuery:
    """Start the stream from order files under `source` (a folder, or a pattern of files and folders) into the Parquet table `target`.

    `file_glob` restricts which file names of the folder are read.
    """
    reader = spark.readStream.schema(SCHEMAS["mkt_orders"]).option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(source)
    writer = stream.writeStream.foreachBatch(_append_new(target)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_until_caught_up(spark: SparkSession, source: str, target: str, checkpoint: str,
                        file_glob: str | None = None) -> DataFrame:
    """Consume every file present under `source`, then return the target table."""
    query = start_order_stream(spark, source, target, checkpoint, file_glob=file_glob)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return spark.read.parquet(target)
