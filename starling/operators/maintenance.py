"""Keyed-table maintenance on plain DataFrames: idempotent inserts, Type 1
upserts, Type 2 merges, surrogate keys, unknown members and high-water marks.

Each operator returns the new state of the table as a DataFrame; the caller
writes it to a fresh location (see `starling.plans.warehouse`), so no plan
ever overwrites its own input.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.columns import UNKNOWN_KEY


def _null_safe_on(left: DataFrame, right: DataFrame, keys) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def first_per_key(batch: DataFrame, keys, order=None, last: bool = False) -> DataFrame:
    """One row per key: the first (or last) by `order`; any copy if no order.

    With an order, Spark plans this as a per-key top-1 (WindowGroupLimit), so
    a hot key is cut down before the window sorts it.
    """
    keys = list(keys)
    if not order:
        return batch.dropDuplicates(keys)
    order = [order] if isinstance(order, str) else list(order)
    sort = [F.col(c).desc() if last else F.col(c).asc() for c in order]
    w = Window.partitionBy(*keys).orderBy(*sort)
    return batch.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def insert_missing(target: DataFrame, batch: DataFrame, keys, order=None, null_safe: bool = False) -> DataFrame:
    """Rows of `batch` whose key is not in `target`, first row per key.

    Returns only the rows to append; `target.unionByName(result)` is the new
    table.  Inserting the same batch again yields no rows, so a retried load
    never doubles a fact.
    """
    keys = list(keys)
    fresh = first_per_key(batch, keys, order)
    if null_safe:
        existing = target.select(*keys)
        return fresh.join(existing, _null_safe_on(fresh, existing, keys), "left_anti")
    return fresh.join(target.select(*keys), keys, "left_anti")


def assign_keys(existing: DataFrame | None, members: DataFrame, natural_key, key_col: str,
                partitions: int | None = None) -> DataFrame:
    """Surrogate keys for `members` not yet in `existing`, above its maximum.

    Old keys never change.  New members are hash-partitioned on the natural
    key, numbered inside each partition in key order, and shifted by the sizes
    of the partitions before them, so no single task numbers the whole set.
    Returns `members` (deduplicated on the natural key) with `key_col`.
    """
    natural_key = [natural_key] if isinstance(natural_key, str) else list(natural_key)
    members = members.dropDuplicates(natural_key)
    if existing is None:
        return _numbered(None, members, natural_key, key_col, partitions)
    known = existing.select(*[F.col(c).alias(f"_n{i}") for i, c in enumerate(natural_key)],
                            F.col(key_col).alias("_known_key"))
    on = reduce(lambda a, b: a & b, [members[c].eqNullSafe(known[f"_n{i}"]) for i, c in enumerate(natural_key)])
    old = members.join(known, on, "inner").select(*[members[c] for c in members.columns],
                                                  F.col("_known_key").alias(key_col))
    return old.unionByName(_numbered(existing, members.join(known, on, "left_anti"), natural_key, key_col, partitions))


def add_members(existing: DataFrame | None, members: DataFrame, natural_key, key_col: str) -> DataFrame:
    """The stored members just as they are, and those of `members` that are new, with keys above the maximum."""
    natural_key = [natural_key] if isinstance(natural_key, str) else list(natural_key)
    if existing is None:
        return assign_keys(None, members, natural_key, key_col)
    new = members.join(existing.select(*natural_key), _null_safe_on(members, existing, natural_key), "left_anti")
    return existing.select(*members.columns, key_col).unionByName(
        _numbered(existing, new.dropDuplicates(natural_key), natural_key, key_col))


def _numbered(existing: DataFrame | None, new: DataFrame, natural_key: list[str], key_col: str, partitions: int | None = None) -> DataFrame:
    """`new` with keys above the greatest of `existing`."""
    spark = new.sparkSession
    if existing is None:
        base = spark.range(1).select(F.lit(0).cast("long").alias("_base"))
    else:
        base = existing.agg(F.coalesce(F.max(F.greatest(F.col(key_col), F.lit(0))), F.lit(0)).alias("_base"))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = new.repartition(n, *natural_key).withColumn("_pid", F.spark_partition_id())
    numbered = parts.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*[F.col(c).asc_nulls_first() for c in natural_key])))
    # Offsets per partition: a table of at most n rows, plus the current maximum.
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    sizes = sizes.unionByName(base.select(F.lit(-1).alias("_pid"), F.col("_base").alias("_size")))
    offsets = sizes.withColumn(
        "_offset", F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.filter("_pid >= 0").select("_pid", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    return numbered.join(F.broadcast(offsets), "_pid").withColumn(
        key_col, (F.col("_offset") + F.col("_rn")).cast("long")).drop("_pid", "_rn", "_offset")


def with_unknown_member(dim: DataFrame, key_col: str, natural_col: str, natural_value: str = "UNKNOWN") -> DataFrame:
    """The dimension plus exactly one row with key -1; other attributes NULL.

    Any existing -1 row is replaced, so applying this twice adds nothing.
    """
    spark = dim.sparkSession
    fields = {f.name: f.dataType for f in dim.schema.fields}
    unknown = spark.range(1).select(*[
        (F.lit(UNKNOWN_KEY) if c == key_col else F.lit(natural_value) if c == natural_col else F.lit(None))
        .cast(fields[c]).alias(c) for c in dim.columns])
    return dim.filter(F.col(key_col) != UNKNOWN_KEY).unionByName(unknown)


def upsert_scd1(target: DataFrame, batch: DataFrame, keys, key_col: str, order=None) -> DataFrame:
    """Type 1 upsert: matched keys take every batch attribute (NULL included)
    and keep their surrogate key; new keys get keys above the maximum; target
    keys absent from the batch stay as they are.  The last batch row wins."""
    keys = list(keys)
    batch = first_per_key(batch, keys, order, last=True)
    attrs = [c for c in batch.columns if c not in keys and c != key_col]
    kept = target.join(batch.select(*keys), keys, "left_anti")
    matched = batch.drop(key_col) if key_col in batch.columns else batch
    matched = matched.join(target.select(*keys, key_col), keys, "inner")
    new_rows = batch.join(target.select(*keys), keys, "left_anti")
    new_rows = assign_keys(target, new_rows.drop(key_col) if key_col in new_rows.columns else new_rows, keys, key_col)
    cols = [key_col, *keys, *attrs]
    return kept.select(*cols).unionByName(matched.select(*cols)).unionByName(new_rows.select(*cols))


def merge_scd2(dim: DataFrame, snapshot: DataFrame, key: str, tracked, run_date: dt.date,
               valid_from: str = "valid_from", valid_to: str = "valid_to", current: str = "is_current") -> DataFrame:
    """Apply a snapshot to a Type 2 dimension as of `run_date`.

    A key seen for the first time gets an open version from `run_date`.  A
    change in any tracked column (NULL equal to NULL) closes the open version
    on the day before and opens a new one; a second change on the same day
    replaces that day's version.  Keys absent from the snapshot stay open.
    Re-running with the same snapshot and date changes nothing.
    """
    tracked = list(tracked)
    run = F.lit(run_date).cast("date")
    history = dim.filter(F.col(valid_to).isNotNull())
    open_rows = dim.filter(F.col(valid_to).isNull())
    snap = snapshot.select(key, *tracked)
    o, s = open_rows.alias("o"), snap.alias("s")
    joined = o.join(s, F.col(f"o.{key}") == F.col(f"s.{key}"), "full_outer")
    changed = reduce(lambda a, b: a | b, [~F.col(f"o.{c}").eqNullSafe(F.col(f"s.{c}")) for c in tracked])
    has_open, has_snap = F.col(f"o.{key}").isNotNull(), F.col(f"s.{key}").isNotNull()
    state = joined.withColumn("_change", has_open & has_snap & changed)

    def from_open(df):
        return df.select(F.col(f"o.{key}").alias(key), *[F.col(f"o.{c}").alias(c) for c in tracked],
                         F.col(f"o.{valid_from}").alias(valid_from))

    def from_snap(df):
        return df.select(F.col(f"s.{key}").alias(key), *[F.col(f"s.{c}").alias(c) for c in tracked],
                         run.alias(valid_from))

    untouched = from_open(state.filter(has_open & ~F.col("_change")))
    untouched = untouched.withColumn(valid_to, F.lit(None).cast("date"))
    closing = state.filter(F.col("_change") & (F.col(f"o.{valid_from}") < run))
    closed = from_open(closing).withColumn(valid_to, F.date_sub(run, 1))
    opened = from_snap(state.filter(F.col("_change") | ~has_open)).withColumn(valid_to, F.lit(None).cast("date"))
    cols = [key, *tracked, valid_from, valid_to]
    out = (history.select(*cols).unionByName(untouched.select(*cols))
           .unionByName(closed.select(*cols)).unionByName(opened.select(*cols)))
    return out.withColumn(current, F.col(valid_to).isNull())


def extract_since(df: DataFrame, ts_col: str, mark) -> DataFrame:
    """Rows strictly newer than the high-water mark (pushed into the scan).

    Rows equal to the mark and late rows older than it are skipped, which is
    what a strict high-water mark means; reloading them needs a lower mark.
    """
    mark = mark if mark is not None else dt.datetime(1900, 1, 1)
    return df.filter(F.col(ts_col) > F.lit(mark))


def advance_watermark(control: DataFrame, table_name: str, batch: DataFrame, ts_col: str, run_ts) -> DataFrame:
    """Control table after loading `batch` into `table_name`.

    The loaded table's row takes the batch's greatest timestamp, `run_ts`,
    'SUCCESS' and the batch size.  An empty batch leaves the table unchanged.
    Call it only after the batch itself has been written.
    """
    fresh = batch.agg(F.max(ts_col).alias("last_extracted"), F.count(F.lit(1)).alias("row_count")).filter(
        "row_count > 0").select(
        F.lit(table_name).alias("table_name"), F.col("last_extracted").cast("timestamp_ntz").alias("last_extracted"),
        F.lit(run_ts).cast("timestamp_ntz").alias("last_loaded"), F.lit("SUCCESS").alias("status"),
        F.col("row_count").cast("long").alias("row_count"))
    cols = ["table_name", "last_extracted", "last_loaded", "status", "row_count"]
    kept = control.join(fresh.select("table_name"), "table_name", "left_anti")
    return kept.select(*cols).unionByName(fresh.select(*cols))
