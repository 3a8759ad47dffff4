"""Keyed-table maintenance on small made-up tables: idempotence and version rules."""

import datetime as dt
from starling.operators import maintenance as M
from starling.operators.ranking import global_row_number
from tests.conftest import rows_of


def test_insert_missing_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1, 0.0)], "k string, n int, v double")
    batch = spark.createDataFrame([("a", 1, 9.0), ("b", 1, 1.0), ("b", 1, 1.0), ("c", 2, 3.0)],
                                  "k string, n int, v double")
    once = target.unionByName(M.insert_missing(target, batch, ["k", "n"]))
    assert rows_of(once) == [("a", 1, 0.0), ("b", 1, 1.0), ("c", 2, 3.0)]
    assert M.insert_missing(once, batch, ["k", "n"]).count() == 0


def test_null_safe_insert_keeps_null_pairs_apart(spark):
    target = spark.createDataFrame([("a", None)], "t string, m string")
    batch = spark.createDataFrame([("a", None), (None, "a"), (None, None)], "t string, m string")
    got = {tuple(r) for r in M.insert_missing(target, batch, ["t", "m"], null_safe=True).collect()}
    assert got == {(None, None), (None, "a")}


def test_assign_keys_keeps_old_keys_and_fills_above(spark):
    existing = spark.createDataFrame([("x", 1), ("y", 7)], "name string, key long")
    members = spark.createDataFrame([(c,) for c in "xyzabc"], "name string")
    keyed = dict(M.assign_keys(existing, members, "name", "key").collect())
    assert keyed["x"] == 1 and keyed["y"] == 7
    assert sorted(keyed[c] for c in "zabc") == [8, 9, 10, 11]


def test_upsert_scd1_null_overwrites_and_keys_stay(spark):
    target = spark.createDataFrame([(1, "u1", "Rio"), (2, "u2", "Sao")], "key long, uid string, city string")
    batch = spark.createDataFrame([("u1", None), ("u3", "Ana")], "uid string, city string")
    out = rows_of(M.upsert_scd1(target, batch, ["uid"], "key"))
    assert out == [(1, "u1", None), (2, "u2", "Sao"), (3, "u3", "Ana")]


def test_watermark_moves_only_on_data(spark):
    schema = "table_name string, last_extracted timestamp_ntz, last_loaded timestamp_ntz, status string, row_count bigint"
    control = spark.createDataFrame([("sales", dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 2), "SUCCESS", 3),
                                     ("other", None, None, None, None)], schema)
    batch = spark.createDataFrame([(dt.datetime(2018, 3, 1),), (dt.datetime(2018, 2, 1),)], "ts timestamp_ntz")
    run = dt.datetime(2019, 1, 1)
    moved = {r["table_name"]: tuple(r)[1:] for r in M.advance_watermark(control, "sales", batch, "ts", run).collect()}
    assert moved["sales"] == (dt.datetime(2018, 3, 1), run, "SUCCESS", 2)
    assert moved["other"] == (None, None, None, None)
    empty = M.advance_watermark(control, "sales", batch.filter("false"), "ts", run)
    assert rows_of(empty) == rows_of(control)
    assert [r[0] for r in M.extract_since(batch, "ts", dt.datetime(2018, 2, 1)).collect()] == [dt.datetime(2018, 3, 1)]


def test_unknown_member_added_once(spark):
    dim = spark.createDataFrame([(1, "a", "x")], "k long, name string, city string")
    twice = M.with_unknown_member(M.with_unknown_member(dim, "k", "name"), "k", "name")
    assert rows_of(twice) == [(-1, "UNKNOWN", None), (1, "a", "x")]


def test_global_row_number_matches_sort(spark):
    df = spark.range(0, 1000).selectExpr("id", "cast(id * 7919 % 1000 as int) as v")
    got = {r["id"]: r["rn"] for r in global_row_number(df, ["v", "id"], "rn", partitions=7).collect()}
    expected = {i: n + 1 for n, (_, i) in enumerate(sorted((i * 7919 % 1000, i) for i in range(1000)))}
    assert got == expected
