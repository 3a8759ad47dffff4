"""Streams end with exactly the rows of the batch jobs, across restarts and replays."""

import os
import tempfile

import duckdb

from starling.plans import marketplace as mk
from starling.sources.tables import read_table
from starling.plans.streams import TILL_TOTALS_SQL
from starling.streaming import till
from starling.streaming.orders import STREAM_COLUMNS, run_until_caught_up
from tests.conftest import rows_of


def test_stream_survives_restart_and_late_files(spark, sf_dir):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    source, target, ckpt = f"{scratch}/in", f"{scratch}/fact", f"{scratch}/ckpt"
    os.makedirs(source)
    con = duckdb.connect()
    orders = f"{sf_dir}/mkt_orders.parquet"
    # Split the orders into files that arrive out of time order; the last file repeats rows.
    con.execute(f"COPY (SELECT * FROM '{orders}' WHERE order_purchase_timestamp >= '2018-01-01') "
                f"TO '{source}/part-1.parquet' (FORMAT parquet)")
    first = rows_of(run_until_caught_up(spark, source, target, ckpt))
    con.execute(f"COPY (SELECT * FROM '{orders}' WHERE order_purchase_timestamp < '2018-01-01') "
                f"TO '{source}/part-2.parquet' (FORMAT parquet)")
    con.execute(f"COPY (SELECT * FROM '{orders}' USING SAMPLE 5 PERCENT (bernoulli, 7)) "
                f"TO '{source}/part-3.parquet' (FORMAT parquet)")
    final = run_until_caught_up(spark, source, target, ckpt)     # a restart on the same checkpoint
    expected = mk.fulfillment_rows(read_table(spark, sf_dir, "mkt_orders")).select(*STREAM_COLUMNS)
    assert len(first) < final.count()
    assert rows_of(final.select(*STREAM_COLUMNS)) == rows_of(expected)
    assert final.select("order_id").distinct().count() == final.count()


def test_till_amounts_of_any_size_are_summed(spark):
    rows = spark.createDataFrame([("2024-01-01", "Tea", 1, 0.1), ("2024-01-01", "Tea", 2, 0.2), ("2024-01-01", "Tea", 1, 1e30)],
                                 "transaction_date string, item string, quantity int, total_spent double")
    made = till.batch_sums(rows).first()
    assert (made["transactions"], made["quantity"], float(made["takings"]), made["huge_takings"]) == (3, 4, 0.3, 1e30)
