"""Requests for new user accounts: judged, and written as users or refusals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One '@' with text before it and two or more parts joined by dots after it.
EMAIL = r"\A[^@]+@[^@.]+(\.[^@.]+)+\z"
WHITE_SPACE = r"\p{IsWhite_Space}"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def mailbox(email: str) -> Column:
    """An address in the form in which equal mailboxes are equal: the case of A-Z counts only before the '@'."""
    return F.concat(F.substring_index(email, "@", 1), F.lit("@"), F.translate(F.substring_index(email, "@", -1), CAPITALS, CAPITALS.lower()))


def judge_requests(requests: DataFrame, currencies: DataFrame, order: list[str]) -> DataFrame:
    """Every request with the first `reason` to refuse it, NULL if it is accepted.

    missing_field: no `email`.  bad_email: not the shape of an address.
    unknown_currency: `preferred_currency_id` is given but not in `currencies`.
    duplicate_email: a request that comes before in `order` got the mailbox.
    Requests with equal values in `order` count as one.
    """
    known = currencies.select(F.col("currency_id").alias("preferred_currency_id"), F.lit(True).alias("known")).distinct()
    alone = (F.when(F.col("email").isNull(), "missing_field")
             .when(F.col("email").rlike(WHITE_SPACE) | ~F.col("email").rlike(EMAIL), "bad_email")
             .when(F.col("preferred_currency_id").isNotNull() & F.col("known").isNull(), "unknown_currency"))
    judged = requests.join(known, "preferred_currency_id", "left").select(
        *[requests[c] for c in requests.columns], alone.alias("alone"), F.struct(*order).alias("turn"),
        F.when(alone.isNull(), mailbox("email")).alias("mailbox"))
    # An aggregate and a join, not a window: one mailbox may have most of the requests.
    first = judged.filter("mailbox is not null").groupBy("mailbox").agg(F.min("turn").alias("first_turn"))
    late = F.when(F.col("turn") > F.col("first_turn"), "duplicate_email")
    return judged.join(first, "mailbox", "left").select(*requests.columns, F.coalesce("alone", late).alias("reason"))


def open_accounts(requests: DataFrame, currencies: DataFrame, order: list[str], target: str) -> DataFrame:
    """Judge the requests and write them under `target`, partitioned by `accepted`, refused ones with their reason.

    Accepted users are active unless their request says otherwise.
    """
    active = F.coalesce("is_active", F.lit(True)) if "is_active" in requests.columns else F.lit(True)
    accepted = F.col("reason").isNull()
    judged = judge_requests(requests, currencies, order).withColumns({"accepted": accepted, "is_active": F.when(accepted, active)})
    judged.write.partitionBy("accepted").parquet(target)
    return requests.sparkSession.read.schema(judged.schema).parquet(target)
