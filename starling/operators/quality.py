"""Data-quality checks that return violations as data and never raise.

Each check is one aggregate per table (rules are fused into a single pass
with `count_if`), and results from several checks are stacked with
`unionByName`, so a full audit is a handful of scans however many rules it
holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _stack(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique(df: DataFrame, keys, name: str) -> DataFrame:
    """(check_name, key_value, occurrences) for every key seen more than once.

    key_value joins the key parts with '|'.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).filter("occurrences > 1")
    return g.select(F.lit(name).alias("check_name"),
                    F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"), "occurrences")


def duplicate_keys(checks: list[tuple[str, DataFrame, list]]) -> DataFrame:
    return _stack([check_unique(df, keys, name) for name, df, keys in checks])


def check_orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str, name: str,
                  condition: Column | None = None) -> DataFrame:
    """One row (check_name, orphans): child rows whose key is NULL or has no parent.

    `condition`, over the parent's columns, narrows which parents count.
    """
    p = parent if condition is None else parent.filter(condition)
    p = p.select(F.col(pk).alias("_pk"))
    orphans = child.join(p, child[fk] == p["_pk"], "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("orphans")).select(F.lit(name).alias("check_name"), "orphans")


def orphan_references(checks: list[tuple]) -> DataFrame:
    return _stack([check_orphans(*c) for c in checks])


def check_rules(df: DataFrame, rules: dict[str, Column], value_col: str = "violations") -> DataFrame:
    """(rule_name, violations) for each named condition, zero included, in one pass."""
    agg = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_r{i}") for i, cond in enumerate(rules.values())])
    pairs = ", ".join(f"'{name}', _r{i}" for i, name in enumerate(rules))
    return agg.selectExpr(f"stack({len(rules)}, {pairs}) as (rule_name, {value_col})")


def business_rules(fulfillment: DataFrame, reviews: DataFrame, payments: DataFrame, leads: DataFrame) -> DataFrame:
    """Counts of fact rows that break the star's business rules, one row per rule."""
    f = check_rules(fulfillment, {
        "delivered_not_flagged": (F.col("order_status") == "delivered") & ~F.col("is_delivered"),
        "on_time_but_late": F.col("is_on_time") & (F.col("days_late") > 0),
        "delivered_without_date": F.col("is_delivered") & (F.col("delivered_date_key") == -1),
    })
    r = check_rules(reviews, {"score_out_of_range": ~F.col("review_score").between(1, 5)})
    p = check_rules(payments, {
        "negative_payment": F.col("payment_value") < 0,
        "zero_payment_unflagged": (F.col("payment_value") <= 0) & ~F.col("is_zero_value"),
        "zero_installments": F.col("installments") == 0,
    })
    lead = check_rules(leads, {
        "closed_without_won_date": F.col("is_closed") & (F.col("won_date_key") == -1),
        "closed_without_days": F.col("is_closed") & F.col("days_to_close").isNull(),
    })
    return _stack([f, r, p, lead])


def scd2_integrity(history: DataFrame, key: str, valid_from: str = "valid_from", valid_to: str = "valid_to",
                   current: str = "is_current") -> DataFrame:
    """Several open versions of a key; an end before its start; an open flag with an end.

    A one-day version (end equal to start) is valid.
    """
    multi = history.filter(F.col(valid_to).isNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(
        "n > 1").agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit("multiple_current").alias("check_name"), "violations")
    rules = check_rules(history, {
        "end_before_start": F.col(valid_to) < F.col(valid_from),
        "current_with_end": F.col(current) & F.col(valid_to).isNotNull(),
    }).withColumnRenamed("rule_name", "check_name")
    return multi.unionByName(rules)


def row_counts(tables: dict[str, DataFrame], label: str = "fact_name") -> DataFrame:
    """One labelled row count per table."""
    return _stack([df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")
                   for name, df in tables.items()])


def profile_missing(df: DataFrame, sentinels=("ERROR", "UNKNOWN")) -> DataFrame:
    """Per column: NULL count and counts of each exact sentinel, one pass."""
    aggs = []
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        for s in sentinels:
            aggs.append(F.count_if(F.col(c).cast("string") == s).alias(f"{c}__{s}"))
    wide = df.agg(*aggs)
    parts = ", ".join(
        f"'{c}', `{c}__nulls`, " + ", ".join(f"`{c}__{s}`" for s in sentinels) for c in df.columns)
    names = ", ".join(["nulls"] + [s.lower() + "s" for s in sentinels])
    return wide.selectExpr(f"stack({len(df.columns)}, {parts}) as (column_name, {names})")
