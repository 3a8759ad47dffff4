"""Change sets and row validation on small made-up tables."""

from starling.operators.changes import apply_accepted, apply_changes, judge_changes, validate_rows
from starling.plans import customers
from tests.conftest import duck, rows_of


def test_change_set_rules(spark):
    table = spark.createDataFrame([("k1", "x", 1), ("k2", "y", 2), ("k3", "z", 3)], "id string, name string, n int")
    changes = spark.createDataFrame([
        ("k1", "update", 1, "X", None, ["name"]),          # patch one field
        ("k1", "update", 2, None, None, ["n"]),            # an explicit NULL counts
        ("k2", "delete", 1, None, None, []),
        ("k2", "insert", 2, "y2", 20, []),                 # re-inserted after its delete
        ("k3", "insert", 1, "dup", 0, []),                 # duplicate insert: rejected
        ("k4", "update", 1, "ghost", None, ["name"]),      # unknown key: rejected
        ("k5", "insert", 1, "new", 5, []),
        ("k5", "delete", 2, None, None, []),
        ("k6", "insert", 1, "six", 6, []),
        ("k6", "update", 2, "SIX", None, ["name"]),
    ], "id string, op string, seq int, name string, n int, set_fields array<string>")
    out, rejects = apply_changes(table, changes, "id", ["name", "n"])
    assert rows_of(out) == [("k1", "X", None), ("k2", "y2", 20), ("k3", "z", 3), ("k6", "SIX", 6)]
    assert sorted((r["id"], r["reason"]) for r in rejects.collect()) == [
        ("k3", "duplicate_key"), ("k4", "unknown_key")]


def test_validate_rows_lists_reasons_in_order(spark):
    rows = spark.createDataFrame([
        ("o1", 1, "p1", "s1", 10.0, 1.0, 0),
        ("o1", 1, "p1", "s1", 10.0, 1.0, 1),    # repeat of the same key
        ("o9", 2, "p9", "s1", -1.0, 1.0, 2),    # unknown order and product, negative price
        ("o1", 3, None, "s1", 5.0, 0.0, 3),     # missing product id
    ], "order_id string, order_item_id int, product_id string, seller_id string, price double, "
       "freight_value double, pos long")
    orders = spark.createDataFrame([("o1",)], "order_id string")
    products = spark.createDataFrame([("p1",)], "product_id string")
    sellers = spark.createDataFrame([("s1",)], "seller_id string")
    out = validate_rows(rows, ["order_id", "order_item_id"], [
        ("unknown_order", orders, "order_id", "order_id"),
        ("unknown_product", products, "product_id", "product_id"),
        ("unknown_seller", sellers, "seller_id", "seller_id")], order="pos")
    got = {r["pos"]: (r["is_valid"], list(r["reasons"])) for r in out.collect()}
    assert got[0] == (True, [])
    assert got[1] == (False, ["duplicate_key"])
    assert got[2] == (False, ["negative_amount", "unknown_order", "unknown_product"])
    assert got[3] == (False, ["missing_field", "unknown_product"])


def test_enforce_constraints(spark):
    from starling.operators.changes import EMAIL_PATTERN, enforce_constraints
    # Made-up people and courses for the test.
    students = spark.createDataFrame([
        (1, "Ana", "ana@uni.example", None), (2, "Bo", "not-an-email", True), (3, None, "c@uni.example", False),
        (4, "Di", "ANA@uni.example", None)], "id int, name string, email string, is_active boolean")
    valid, rejects = enforce_constraints(students, "id", required=["name", "email"], defaults={"is_active": True},
                                         patterns={"email": EMAIL_PATTERN}, unique=["email"])
    assert rows_of(valid) == [(1, "Ana", "ana@uni.example", True)]
    got = {r["id"]: list(r["reasons"]) for r in rejects.collect()}
    assert got == {2: ["bad_email"], 3: ["missing_name"], 4: ["duplicate_email"]}
    enrol = spark.createDataFrame([(10, 1, "enrolled"), (11, 9, None)], "id int, student_id int, status string")
    ok, bad = enforce_constraints(enrol, "id", defaults={"status": "enrolled"},
                                  parents=[("unknown_student", "student_id", valid, "id")])
    assert rows_of(ok) == [(10, 1, "enrolled")]
    assert [list(r["reasons"]) for r in bad.collect()] == [["unknown_student"]]


def test_incomplete_changes_are_rejected_and_change_nothing(spark):
    # Made-up log: an incomplete insert does not make the key exist for the changes after it.
    table = spark.createDataFrame([("k1", "x")], "id string, name string")
    log = spark.createDataFrame([
        (1, "insert", "k2", ["name"], None), (2, "patch", "k2", ["name"], "a"), (3, "insert", "k2", ["name"], "b"),
        (4, "patch", "k2", None, "ignored"), (5, "patch", "k1", ["name"], None), (6, "delete", "k1", None, None),
        (7, "Insert", "k1", ["name"], "c"), (8, "patch", "k1", ["name"], None), (9, "insert", "k2", ["name"], "d"),
    ], "at long, op string, id string, set_fields array<string>, name string")
    judged = judge_changes(table, log, "id", "at", "patch", ["name"])
    assert [r["reason"] for r in judged.orderBy("at").collect()] == [
        "missing_field", "unknown_key", None, None, "missing_field", None, "unknown_op", "unknown_key", "duplicate_key"]
    assert rows_of(apply_accepted(table, judged.filter("reason IS NULL"), "id", ["name"], "at", "patch")) == [("k2", "b")]


def test_customer_log_against_replay(spark, sf_dir):
    con, fields = duck(sf_dir), customers.FIELDS
    present = {r[0] for r in con.execute("SELECT customer_id FROM mkt_customers").fetchall()}
    expected = {}
    for at, op, key, names, *values in con.execute(
            f"SELECT change_id, op, customer_id, set_fields, {', '.join(fields)} FROM mkt_customer_changes ORDER BY change_id").fetchall():
        given = {f: v for f, v in zip(fields, values, strict=True) if f in (names or [])}
        if op not in ("insert", "patch", "delete"):
            reason = "unknown_op"
        elif op == "insert":
            complete = len(given) == len(fields) and None not in given.values()
            reason = "missing_field" if not complete else "duplicate_key" if key in present else None
        else:
            reason = "unknown_key" if key not in present else "missing_field" if op == "patch" and None in given.values() else None
        if reason is None:
            (present.discard if op == "delete" else present.add)(key)
        expected[at] = reason
    assert {r["change_id"]: r["reason"] for r in customers.customer_change_outcomes(spark, sf_dir).collect()} == expected
    assert {r["customer_id"] for r in customers.apply_change_set(spark, sf_dir).collect()} == present
