"""Account requests on hand-made rows; all addresses are made up for the test."""

import tempfile

from starling.plans.accounts import open_accounts

ASKED = [
    (1, None, None, None, "missing_field"), (2, "ann@mail.example", 1, None, None), (3, "ann@MAIL.example", 1, None, "duplicate_email"),
    (4, "Ann@mail.example", 1, False, None), (5, "bob@mail", 1, None, "bad_email"), (6, "bob@mail..example", 1, None, "bad_email"),
    (7, "bob@x@mail.example", 1, None, "bad_email"), (8, "bob b@mail.example", 1, None, "bad_email"), (9, "@mail.example", 1, None, "bad_email"),
    (10, "bob@mail.example\n", 1, None, "bad_email"), (11, "cat@mail.example", 9, None, "unknown_currency"), (12, "cat@mail.example", None, None, None),
    (13, "", 1, None, "bad_email"), (14, "dan@é.example", 1, None, None), (15, "dan@É.example", 1, None, None)]


def test_reasons_and_written_users(spark):
    requests = spark.createDataFrame([a[:4] for a in reversed(ASKED)], "id int, email string, preferred_currency_id long, is_active boolean")
    currencies = spark.createDataFrame([(1,), (1,), (None,)], "currency_id long")
    target = tempfile.mkdtemp(prefix="accounts-test-") + "/accounts"
    judged = {r["id"]: (r["accepted"], r["reason"]) for r in open_accounts(requests, currencies, ["id"], target).collect()}
    assert judged == {a[0]: (a[4] is None, a[4]) for a in ASKED}
    users = {r["id"]: r["is_active"] for r in spark.read.parquet(f"{target}/accepted=true").collect()}
    assert users == {2: True, 4: False, 12: True, 14: True, 15: True}
