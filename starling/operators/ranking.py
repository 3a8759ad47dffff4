"""Global ordinal numbering without a single-task window.

`row_number()` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the sort key, sorted inside each
partition, numbered by position, and shifted by the sizes of the partitions
before them (a table with one row per partition).  Range partitioning keeps
equal keys together, so the result equals a global `row_number()` for any
total order.

The ranged rows are written once and read for both the sizes and the rows.
Spark draws the ranges from a sample, so a second pass over the input could
place rows differently from the sizes already counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.session import shared_path


def global_row_number(df: DataFrame, order: list[Column | str], out: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Add `out` = 1..n in `order`, which must be a total order (end it with a key)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # Position inside the partition: monotonically_increasing_id is the
    # partition index in the upper bits and the record position in the lower 33.
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33) + 1)
    path = shared_path(spark, "ranged")
    ranged.write.parquet(path)
    ranged = spark.read.parquet(path)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0))).select("_pid", "_offset")
    numbered = ranged.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(out, F.col("_offset") + F.col("_pos")).drop("_pid", "_pos", "_offset")
