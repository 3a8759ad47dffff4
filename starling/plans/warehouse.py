"""Incremental load of the marketplace star into Parquet tables.

Layout under the warehouse root:

* `facts/<name>/month=<yyyymm>/` — fact tables by month of purchase, review or
  first contact (0: no date).  New rows are anti-joined against the stored
  grain of their own months before they are appended, so repeating a load, or
  resuming one that stopped after writing a fact but before recording its
  state, never doubles a row.
* `month_marks/` — row count and checksum of each month that a refresh wrote or
  compared; `changes/` — rows that refreshing loads inserted, updated and removed.
* `dims/<name>/<version>/` — each load writes a complete new version of a
  dimension next to the old one and never overwrites what it reads.
* `state/<version>/` — the load state, one row per fact: greatest mark
  loaded, rows held, status.  A fact's state is written only after the fact.
* `versions/` — an append-only list of (table, path, sequence); the newest
  committed path of each table is its current version.  Data written by a
  run that failed before registering it is simply never read.

The dimensions of a load are computed from the whole source.  The facts read
only source rows strictly newer than their stored high-water mark, unless the
load looks back.  A load that looks back computes every month from there on
anew, to catch late rows and rows that moved on.  It compares each month's
checksum with the stored one, and reads and rewrites only months that differ.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.columns import UNKNOWN_KEY, packed_id, unpacked_id
from starling.operators import keys as K
from starling.operators.maintenance import (
    add_members, advance_watermark, assign_keys, extract_since, insert_missing, upsert_scd1, with_unknown_member)
from starling.plans import marketplace as mk
from starling.session import shared_path
from starling.sources.tables import read_if_written

FACTS = ("sales", "order_fulfillment", "payments", "reviews", "seller_leads")
DIMENSIONS = ("dim_date", "dim_payment_type", "dim_location", "dim_review_comment", "dim_customer", "dim_seller",
              "dim_lead", "dim_product")
FACT_GRAINS = {
    "sales": ("order_id", "order_item_id"),
    "order_fulfillment": ("order_id",),
    "payments": ("order_id", "payment_sequential"),
    "reviews": ("review_id", "order_id"),
    "seller_leads": ("mql_id",),
}
IDS = ("order_id", "customer_id", "customer_unique_id", "seller_id", "product_id", "review_id", "mql_id")
ROWS_A_TASK = 1_000_000  # when a fact is written
COMPRESSION = "zstd"  # ids of hexadecimal digits take half the room they take under Spark's default
STATE_SCHEMA = ("table_name string, last_extracted timestamp_ntz, last_loaded timestamp_ntz, status string, "
                "row_count bigint")
FLOOR_MARK = dt.datetime(1900, 1, 1)
WHOLE_HISTORY = dt.timedelta(days=1_000_000)  # a look-back that reaches every row

# Which date key decides a fact row's month, and the source table and column that hold this date.
MONTH_KEYS = {"sales": "date_key", "order_fulfillment": "purchase_date_key", "payments": "date_key", "reviews": "creation_date_key",
              "seller_leads": "first_contact_date_key"}
DATED_BY = {"sales": ("orders", "order_purchase_timestamp"), "order_fulfillment": ("orders", "order_purchase_timestamp"),
            "payments": ("orders", "order_purchase_timestamp"), "reviews": ("reviews", "review_creation_date"),
            "seller_leads": ("leads_qualified", "first_contact_date")}
MARK_SCHEMA = "table_name string, month int, rows bigint, checksum bigint, seq bigint"
CHANGE_COLUMNS = ("loaded_at", "table_name", "month", "inserted", "updated", "removed")


class LoadInterrupted(RuntimeError):
    """Raised when a load is told to stop after a given step."""


class Warehouse:
    """Tables of one warehouse root (see the module docstring)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._current: dict[str, str] | None = None

    # -- versions
    def _versions(self) -> dict[str, str]:
        """Current path per versioned table; the version list is a handful of rows."""
        if self._current is None:
            versions = read_if_written(self.spark, f"{self.root}/versions")
            self._current = {} if versions is None else {
                r["table_name"]: r["path"]
                for r in versions.groupBy("table_name").agg(F.max_by("path", "seq").alias("path")).collect()}
        return self._current

    def _register(self, table: str, path: str) -> None:
        self.register({table: path})

    def register(self, paths: dict[str, str]) -> None:
        """Make the given paths current, all in one append (one commit)."""
        seq = time.time_ns()
        rows = self.spark.createDataFrame([(t, p, seq) for t, p in paths.items()],
                                          "table_name string, path string, seq bigint")
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
        self._versions().update(paths)

    def read_dim(self, name: str) -> DataFrame | None:
        path = self._versions().get(name)
        return self.spark.read.parquet(path) if path else None

    def write_dim(self, name: str, df: DataFrame, pending: dict | None = None) -> DataFrame:
        """Write a new version; register it now, or add it to `pending` for `register`."""
        path = f"{self.root}/dims/{name}/{uuid.uuid4().hex}"
        df.write.option("compression", COMPRESSION).parquet(path)
        if pending is None:
            self._register(name, path)
        else:
            pending[name] = path
        return self.spark.read.parquet(path)

    # -- facts
    def fact_path(self, name: str) -> str:
        return f"{self.root}/facts/{name}"

    def read_fact(self, name: str) -> DataFrame | None:
        return read_if_written(self.spark, self.fact_path(name))

    def _write_fact(self, name: str, rows: DataFrame, mode: str, most: int) -> None:
        """Write `rows`, which are `most` at most."""
        # Few tasks write few files a month; dealing the rows out by month would shuffle the whole fact for that.
        rows.coalesce(1 + most // ROWS_A_TASK).write.mode(mode).option("partitionOverwriteMode", "dynamic").option(
            "compression", COMPRESSION).partitionBy("month").parquet(self.fact_path(name))

    def store(self, rows: DataFrame) -> DataFrame:
        """Write rows that several steps of a load read, once, and read them back."""
        path = shared_path(self.spark, "batch")
        rows.write.option("compression", COMPRESSION).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def missing_rows(self, name: str, rows: DataFrame) -> DataFrame:
        """The rows, with their month, whose grain the fact does not have yet; only the stored months they touch are read."""
        rows, stored = _with_month(name, rows), self.read_fact(name)
        if stored is None:
            return rows
        touched = [r["month"] for r in rows.select("month").distinct().collect()]
        known = self.month_marks(name)
        self._set_month_marks(name, {month: (-1, 0) for month in touched if month in known})
        return insert_missing(stored.filter(F.col("month").isin(touched)), rows, FACT_GRAINS[name]).select(rows.columns)

    def insert_missing(self, name: str, rows: DataFrame) -> DataFrame:
        """Append the rows whose grain the fact does not have yet; return the stored fact."""
        self._write_fact(name, self.missing_rows(name, rows), "append", most=rows.count())
        return self.spark.read.parquet(self.fact_path(name))

    def month_marks(self, name: str) -> dict[int, tuple[int, int]]:
        """Row count and checksum per refreshed month of a fact; one entry a month."""
        marks = read_if_written(self.spark, f"{self.root}/month_marks")
        if marks is None:
            return {}
        latest = marks.filter(F.col("table_name") == name).groupBy("month").agg(F.max_by(F.struct("rows", "checksum"), "seq").alias("m"))
        return {r["month"]: tuple(r["m"]) for r in latest.collect()}

    def _set_month_marks(self, name: str, marks: dict[int, tuple[int, int]]) -> None:
        if marks:
            rows = [(name, month, *mark, time.time_ns()) for month, mark in marks.items()]
            self.spark.createDataFrame(rows, MARK_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/month_marks")

    def changed_months(self, name: str, rows: DataFrame, since: int = 0) -> dict[int, tuple[int, int]]:
        """The months from `since` on in which `rows` differ from what the last refresh left, with their new marks.

        A month that an insert has added to since counts as changed.
        """
        columns = sorted(c for c in rows.columns if c != "month")
        found = _with_month(name, rows).groupBy("month").agg(
            F.count("*").alias("rows"), F.expr(f"bit_xor(xxhash64({', '.join(columns)}))").alias("checksum"))
        now = {r["month"]: (r["rows"], r["checksum"]) for r in found.collect()}
        stored = self.month_marks(name)
        gone = {month: (0, 0) for month in stored if month >= since and month not in now}
        return {month: mark for month, mark in (now | gone).items() if stored.get(month) != mark}

    def refresh(self, name: str, rows: DataFrame, months: dict[int, tuple[int, int]], compared: list[str]) -> DataFrame:
        """Make the given months of a fact hold exactly `rows`, and leave the files of all others untouched.

        Returns the grain, month and change (inserted, updated, removed) of
        every row that differs in a column of `compared`.  Months without any
        such row are not written either.  A month left without rows keeps its
        last ones, marked as removed in what is returned.
        """
        grain, stored = list(FACT_GRAINS[name]), self.read_fact(name)
        rows = _with_month(name, rows).filter(F.col("month").isin(list(months)))
        # A hash of the compared columns is shuffled in their place.  Hashing passes over NULLs, so it also covers where they are.
        digest = F.xxhash64(*compared, F.array(*[F.col(c).isNull() for c in compared]))
        new = _ids(rows.select(*grain, "month", digest.alias("new")), packed_id)
        if stored is None:
            changes = _ids(new.select(*grain, "month", F.lit("inserted").alias("change")), unpacked_id)
        else:
            old = _ids(stored.filter(F.col("month").isin(list(months))).select(*grain, "month", digest.alias("old")), packed_id)
            change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "removed").when(
                F.col("old") != F.col("new"), "updated")
            changes = new.join(old, [*grain, "month"], "full_outer").select(*grain, "month", change.alias("change")).filter("change is not null")
            # Fixed before the months they were compared with are overwritten.
            changes = self.store(_ids(changes, unpacked_id))
        touched = [r["month"] for r in changes.select("month").distinct().collect()]
        if touched:
            rows = rows.filter(F.col("month").isin(touched))
            self._write_fact(name, rows, "overwrite", most=rows.count())
        self._set_month_marks(name, months)
        return changes

    def record_changes(self, name: str, changes: DataFrame, loaded_at: dt.datetime) -> None:
        """Add the number of changed rows per month to the warehouse's list of changes."""
        counts = [F.count_if(F.col("change") == kind).alias(kind) for kind in ("inserted", "updated", "removed")]
        changes.groupBy("month").agg(*counts).select(
            F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at"), F.lit(name).alias("table_name"), "month",
            "inserted", "updated", "removed").coalesce(1).write.mode("append").parquet(f"{self.root}/changes")

    def read_changes(self) -> DataFrame | None:
        """Rows inserted, updated and removed per refreshing load, fact and month (see CHANGE_COLUMNS)."""
        return read_if_written(self.spark, f"{self.root}/changes")

    # -- load state
    def read_state(self) -> DataFrame:
        path = self._versions().get("load_state")
        if path:
            return self.spark.read.parquet(path)
        return self.spark.createDataFrame([], STATE_SCHEMA)

    def write_state(self, state: DataFrame) -> None:
        path = f"{self.root}/state/{uuid.uuid4().hex}"
        state.coalesce(1).write.parquet(path)
        self._register("load_state", path)

    def mark(self, fact: str) -> dt.datetime:
        """Stored high-water mark of one fact (the state table holds five rows)."""
        rows = self.read_state().filter(F.col("table_name") == fact).select("last_extracted").collect()
        return rows[0][0] if rows and rows[0][0] is not None else FLOOR_MARK

    def table_counts(self) -> DataFrame:
        """Rows per dimension and fact table currently in the warehouse."""
        frames = []
        for name in DIMENSIONS:
            df = self.read_dim(name)
            if df is not None:
                frames.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(name).alias("table_name"), "row_count"))
        for name in FACTS:
            df = self.read_fact(name)
            if df is not None:
                frames.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(f"fact_{name}").alias("table_name"), "row_count"))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out


# ---------------------------------------------------------------- dimensions

def load_dimensions(wh: Warehouse, src, run_date: dt.date, calendar=mk.DEFAULT_CALENDAR) -> dict[str, DataFrame]:
    """Write a new version of every dimension; surrogate keys stay stable.

    The new versions become current together, in one registration.
    """
    spark = wh.spark
    dims, pending = {}, {}
    if wh.read_dim("dim_date") is None:
        dims["dim_date"] = wh.write_dim("dim_date", mk.dim_date(spark, *calendar), pending)
    else:
        dims["dim_date"] = wh.read_dim("dim_date")

    old = wh.read_dim("dim_payment_type")
    codes = src["payments"].select(F.col("payment_type").alias("payment_type_code")).distinct().withColumn(
        "payment_type_desc", mk.words_title("payment_type_code"))
    keyed = add_members(_known(old, "payment_type_key"), codes, "payment_type_code", "payment_type_key")
    dims["dim_payment_type"] = wh.write_dim("dim_payment_type", with_unknown_member(
        keyed.select("payment_type_key", "payment_type_code", "payment_type_desc"),
        "payment_type_key", "payment_type_code"), pending)

    old = wh.read_dim("dim_location")
    loc = mk.dim_location(src["customers"], src["sellers"], _known(old, "location_key"), unknown=True)
    dims["dim_location"] = wh.write_dim("dim_location", loc, pending)

    old = wh.read_dim("dim_review_comment")
    com = mk.dim_review_comment(src["reviews"], _known(old, "comment_key"), unknown=True)
    dims["dim_review_comment"] = wh.write_dim("dim_review_comment", com, pending)

    people = _ids(mk.customer_rows(_ids(src["customers"], packed_id)), unpacked_id)
    dims["dim_customer"] = wh.write_dim("dim_customer", _type1(
        wh, wh.read_dim("dim_customer"), people, "customer_unique_id", "customer_key"), pending)
    dims["dim_seller"] = wh.write_dim("dim_seller", _type1(
        wh, wh.read_dim("dim_seller"), mk.seller_rows(src["sellers"], src["leads_closed"]), "seller_id", "seller_key"), pending)
    dims["dim_lead"] = wh.write_dim("dim_lead", _type1(
        wh, wh.read_dim("dim_lead"), mk.dim_lead(src["leads_qualified"], src["leads_closed"]), "mql_id", "lead_key"), pending)

    old = wh.read_dim("dim_product")
    history = mk.product_history(_known(old, "product_key"), mk.product_snapshot(src["products"],
                                                                                  src["category_names"]), run_date)
    keyed = assign_keys(_known(old, "product_key"), history, ["product_id", "valid_from"], "product_key")
    dims["dim_product"] = wh.write_dim("dim_product", with_unknown_member(
        keyed.select("product_key", *[c for c in history.columns]), "product_key", "product_id"), pending)
    wh.register(pending)
    return dims


def _known(dim: DataFrame | None, key: str) -> DataFrame | None:
    return None if dim is None else dim.filter(F.col(key) != UNKNOWN_KEY)


def _type1(wh: Warehouse, old: DataFrame | None, batch: DataFrame, natural: str, key: str) -> DataFrame:
    if old is None:
        keyed = assign_keys(None, batch, natural, key)
    else:
        keyed = upsert_scd1(_known(old, key), wh.store(batch), [natural], key)
    return with_unknown_member(keyed.select(key, *[c for c in batch.columns]), key, natural)


# --------------------------------------------------------------------- facts

def _keyed_customers(src, dims) -> DataFrame:
    """Customer accounts with the keys of their person and location.

    Facts take both along when they meet the account, instead of being shuffled for each key.
    """
    rows = K.lookup_key(src["customers"], dims["dim_customer"], "customer_unique_id", "customer_key")
    return K.lookup_location(rows, dims["dim_location"], "customer_zip_code_prefix", "customer_location_key")


def _sales_batch(src, dims) -> DataFrame:
    sellers = K.lookup_key(src["sellers"], dims["dim_seller"], "seller_id", "seller_key")
    sellers = K.lookup_location(sellers, dims["dim_location"], "seller_zip_code_prefix", "seller_location_key")
    rows = mk.sales_rows(src["order_items"], src["orders"], _keyed_customers(src, dims), sellers, src["products"],
                         carry=("customer_key", "customer_location_key", "seller_key", "seller_location_key"))
    rows = K.lookup_version(rows, dims["dim_product"].filter(F.col("product_key") != UNKNOWN_KEY), "product_id",
                            "order_purchase_timestamp", keep=("product_key",))
    rows = rows.withColumn("product_key", F.coalesce("product_key", F.lit(UNKNOWN_KEY)).cast("long"))
    return rows.select(
        "order_id", "order_item_id", "customer_unique_id", "seller_id", "product_id", "product_found",
        F.col("date_key").cast("int"), F.col("customer_zip").cast("int"), F.col("seller_zip").cast("int"),
        "price", "freight_value", "customer_key", "seller_key", "product_key", "customer_location_key",
        "seller_location_key", F.col("order_purchase_timestamp").alias("_mark"))


def _fulfillment_batch(src, dims) -> DataFrame:
    rows = mk.fulfillment_rows(src["orders"])
    accounts = K.lookup_key(src["customers"], dims["dim_customer"], "customer_unique_id", "customer_key").select(
        F.col("customer_id").alias("_account"), "customer_key")
    rows = rows.join(accounts, rows["customer_id"] == accounts["_account"], "left").withColumn(
        "customer_found", F.col("_account").isNotNull())
    return rows.select(*mk.FULFILLMENT_COLUMNS, F.coalesce("customer_key", F.lit(UNKNOWN_KEY)).alias("customer_key"),
                       F.col("order_purchase_timestamp").alias("_mark"))


def _payments_batch(src, dims) -> DataFrame:
    rows = mk.payment_rows(src["payments"], src["orders"])
    rows = K.lookup_key(rows, dims["dim_payment_type"], "payment_type", "payment_type_key",
                        dim_on="payment_type_code")
    return rows.withColumnRenamed("order_purchase_timestamp", "_mark")


def _reviews_batch(src, dims) -> DataFrame:
    rows = mk.review_rows(src["reviews"], src["orders"])
    rows = K.lookup_key_null_safe(rows, dims["dim_review_comment"], ["comment_title", "comment_message"],
                                  "comment_key")
    return rows.withColumnRenamed("review_creation_date", "_mark")


def _leads_batch(src, dims) -> DataFrame:
    rows = mk.lead_rows(src["leads_qualified"], src["leads_closed"], src["sellers"])
    # Open leads have no mark; a closed lead's mark is its won date.
    rows = rows.withColumn("_mark", F.col("won_date").cast("timestamp_ntz"))
    rows = K.lookup_key(rows, dims["dim_lead"], "mql_id", "lead_key")
    rows = K.lookup_key(rows, dims["dim_seller"], "seller_id", "seller_key")
    return rows.select(*mk.LEAD_COLUMNS, "lead_key", "seller_key", "_mark")


BATCHES = {
    "sales": _sales_batch,
    "order_fulfillment": _fulfillment_batch,
    "payments": _payments_batch,
    "reviews": _reviews_batch,
    "seller_leads": _leads_batch,
}


# Columns that don't decide whether a stored row has changed.
SURROGATE_KEYS = ("customer_key", "seller_key", "product_key", "customer_location_key", "seller_location_key", "payment_type_key",
                  "comment_key", "lead_key")


class _Narrowed(dict):
    """Source tables of which one is narrowed; the others are opened on first use as before."""

    def __init__(self, src, name: str, rows: DataFrame):
        super().__init__({name: rows})
        self._src = src

    def __missing__(self, name: str) -> DataFrame:
        return self._src[name]


class _Packed(dict):
    """Tables with their ids packed, so that the joins of a fact shuffle less."""

    def __init__(self, tables):
        super().__init__()
        self._tables = tables

    def __missing__(self, name: str) -> DataFrame:
        return _ids(self._tables[name], packed_id)


def _ids(rows: DataFrame, change) -> DataFrame:
    """The rows with their ids packed or unpacked."""
    return rows.withColumns({c: change(c) for c in rows.columns if c in IDS})


def _fact_batch(name: str, src, dims) -> DataFrame:
    return _ids(BATCHES[name](_Packed(src), _Packed(dims)), unpacked_id)


def _with_month(name: str, rows: DataFrame) -> DataFrame:
    return rows.withColumn("month", F.expr(f"int({MONTH_KEYS[name]} div 100)"))


def _since_month(src, name: str, start: dt.datetime) -> _Narrowed:
    """The source from the start of the month of `start` on."""
    table, time_col = DATED_BY[name]
    rows = src[table]
    return _Narrowed(src, table, rows if start == FLOOR_MARK else rows.filter(F.col(time_col) >= F.lit(start.replace(
        day=1, hour=0, minute=0, second=0, microsecond=0))))


def load_fact(wh: Warehouse, src, dims, name: str, run_ts: dt.datetime, stop_before_state: bool = False,
              look_back: dt.timedelta | None = None) -> None:
    """Bring one fact up to date, then advance its load state.

    Without a look-back, every source row past the mark whose grain is not
    stored yet is appended.  With one, the months from there on are refreshed
    (see the module docstring).  The state is written afterwards, so it always
    describes rows that exist.
    """
    mark = wh.mark(name)
    if look_back is None:
        table, time_col = DATED_BY[name]
        if name == "seller_leads":  # a lead counts by the day it was won, and open leads are always candidates
            batch = _fact_batch(name, src, dims).filter(F.col("_mark").isNull() | (F.col("_mark") > F.lit(mark)))
        else:
            newer = extract_since(src[table], time_col, mark)
            if mark > FLOOR_MARK and not stop_before_state and newer.isEmpty():
                return
            batch = _fact_batch(name, _Narrowed(src, table, newer), dims)
        batch = wh.store(batch)  # feeds the append and the state update
        wh.insert_missing(name, batch.drop("_mark"))
    else:
        start = FLOOR_MARK if mark - FLOOR_MARK <= look_back else mark - look_back
        batch = wh.store(_fact_batch(name, _since_month(src, name, start), dims))
        plain = batch.drop("_mark", *SURROGATE_KEYS)
        months = wh.changed_months(name, plain, start.year * 100 + start.month if start > FLOOR_MARK else 0)
        if not months:
            return
        wh.record_changes(name, wh.refresh(name, batch.drop("_mark"), months, plain.columns), run_ts)
    if stop_before_state:
        raise LoadInterrupted(f"stopped after writing fact {name}")
    held = wh.read_fact(name).count()
    state = advance_watermark(wh.read_state(), name, batch.filter(F.col("_mark").isNotNull()), "_mark", run_ts)
    of_fact = F.col("table_name") == name
    # Late rows alone don't move the mark back.
    wh.write_state(state.withColumns({
        "row_count": F.when(of_fact, F.lit(held)).otherwise(F.col("row_count")),
        "last_extracted": F.when(of_fact, F.greatest("last_extracted", F.lit(mark).cast("timestamp_ntz"))).otherwise(F.col("last_extracted"))}))


def load_marketplace(spark: SparkSession, src, root: str, run_date: dt.date, run_ts: dt.datetime,
                     stop_after: str | None = None, look_back: dt.timedelta | None = None) -> DataFrame:
    """Load dimensions, then the five facts, each followed by its state.

    `look_back` is how far before its mark a fact is compared with the source
    again, for rows that arrive late, orders that move on and leads that close;
    None adds new rows only.  `stop_after` names a fact after which the load
    stops before recording that fact's state, as an interrupted run would; a
    second call resumes.  Returns the load state (table_name, last_extracted,
    row_count, status).
    """
    wh = Warehouse(spark, root)
    dims = load_dimensions(wh, src, run_date)
    for name in FACTS:
        load_fact(wh, src, dims, name, run_ts, stop_before_state=(name == stop_after), look_back=look_back)
    return wh.read_state().select("table_name", "last_extracted", "row_count", "status")


def load_state_coverage(state: DataFrame, expected=FACTS) -> DataFrame:
    """One row: how many expected facts have no load-state row."""
    spark = state.sparkSession
    names = spark.createDataFrame([(n,) for n in expected], "table_name string")
    return names.join(state.select("table_name"), "table_name", "left_anti").agg(
        F.count(F.lit(1)).alias("missing"))
