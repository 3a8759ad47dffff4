"""Row validation and bulk change sets for keyed tables.

A change log holds one row per change: the key, an operation (insert, patch or
delete), a column that gives the order of the changes, a value per attribute
and `set_fields`, the attributes a patch sets (an explicit NULL counts).
Changes to one key are applied in order with these rules: an insert needs the
key absent, a patch or a delete needs it present; a change that breaks a rule
is rejected and changes nothing.

Because a complete insert always leaves the key present (accepted or not) and a
delete always leaves it absent, the state before each change is that left
by the last earlier one of these, or the table's own state.  That is a
running `last` over a window per key, so the whole log is applied with
window functions and aggregates, without replaying keys one by one.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _is_set(attribute: str) -> Column:
    return F.coalesce(F.array_contains("set_fields", attribute), F.lit(False))


def judge_changes(table: DataFrame, changes: DataFrame, key: str, order: str = "seq", patch: str = "update",
                  required=()) -> DataFrame:
    """Every change with the `reason` it is rejected for, NULL if it is accepted.

    unknown_op: not insert, delete or the name given as `patch`.
    missing_field: an insert that does not set every `required` attribute to a
    value, or a patch that sets one to NULL.  duplicate_key, unknown_key: the
    key exists or does not exist at that moment.
    """
    never = F.lit(False)
    incomplete = reduce(or_, [~_is_set(a) | F.col(a).isNull() for a in required], never)
    emptied = reduce(or_, [_is_set(a) & F.col(a).isNull() for a in required], never)
    op = F.coalesce("op", F.lit(""))
    before = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    left_present = F.when((op == "insert") & ~incomplete, True).when(op == "delete", False)
    present = table.select(key, F.lit(True).alias("_present")).distinct()
    log = changes.join(present, key, "left").withColumn(
        "_exists", F.coalesce(F.last(left_present, ignorenulls=True).over(before), "_present", never))
    reason = (F.when(~op.isin("insert", patch, "delete"), "unknown_op")
              .when((op == "insert") & incomplete, "missing_field")
              .when((op == "insert") & F.col("_exists"), "duplicate_key")
              .when((op != "insert") & ~F.col("_exists"), "unknown_key")
              .when((op == patch) & emptied, "missing_field"))
    return log.select(*changes.columns, reason.alias("reason"))


def apply_accepted(table: DataFrame, accepted: DataFrame, key: str, attrs, order: str = "seq",
                   patch: str = "update") -> DataFrame:
    """The table after the accepted changes of `judge_changes`."""
    attrs = list(attrs)
    # Per key: the last insert or delete decides the base row and whether it exists; later patches change its fields.
    changed = accepted.groupBy(key).agg(
        F.max_by(F.struct("op", F.col(order).alias("at"), *attrs), F.when(F.col("op") != patch, F.col(order))).alias("_base"),
        *[F.max_by(F.struct(F.col(order).alias("at"), F.col(a).alias("value")),
                   F.when((F.col("op") == patch) & _is_set(a), F.col(order))).alias(f"_set_{a}") for a in attrs])
    old = table.select(key, *[F.col(a).alias(f"_old_{a}") for a in attrs], F.lit(True).alias("_was"))
    both = old.join(changed, key, "full_outer")
    op, at = F.col("_base.op"), F.col("_base.at")

    def value(a: str) -> Column:
        base = F.when(op == "insert", F.col(f"_base.{a}")).otherwise(F.col(f"_old_{a}"))
        patched = F.col(f"_set_{a}")
        return F.when(patched.isNotNull() & (at.isNull() | (patched["at"] > at)), patched["value"]).otherwise(base).alias(a)

    exists = F.when(op.isNull(), F.coalesce("_was", F.lit(False))).otherwise(op == "insert")
    return both.filter(exists).select(key, *[value(a) for a in attrs])


def apply_changes(table: DataFrame, changes: DataFrame, key: str, attrs) -> tuple[DataFrame, DataFrame]:
    """(new table, rejected changes with a reason)."""
    judged = judge_changes(table, changes, key)
    accepted = judged.filter(F.col("reason").isNull())
    return apply_accepted(table, accepted, key, attrs), judged.filter(F.col("reason").isNotNull())


REQUIRED_ITEM_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")


def validate_rows(rows: DataFrame, key, parents: list[tuple[str, DataFrame, str, str]], order: str,
                  required=REQUIRED_ITEM_COLUMNS, amounts=("price", "freight_value")) -> DataFrame:
    """Each input row with `reasons` (failed rules, in rule order) and `is_valid`.

    Rules: a required column is NULL; an amount is negative; a reference has
    no parent (one rule per parent); the row is not the first of its key in
    `order`.  Parents are reduced to their distinct keys before the joins.
    """
    key = [key] if isinstance(key, str) else list(key)
    df = rows
    for rule, parent, fk, pk in parents:
        p = parent.select(F.col(pk).alias(f"_pk_{rule}")).distinct().withColumn(f"_has_{rule}", F.lit(True))
        df = df.join(p, df[fk] == p[f"_pk_{rule}"], "left").drop(f"_pk_{rule}")
    first = F.row_number().over(Window.partitionBy(*key).orderBy(order)) == 1
    checks = [
        ("missing_field", reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])),
        ("negative_amount", reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in amounts])),
        *[(rule, F.col(f"_has_{rule}").isNull()) for rule, _, _, _ in parents],
        ("duplicate_key", ~first),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull())
    out = df.withColumn("reasons", reasons).withColumn("is_valid", F.size("reasons") == 0)
    return out.drop(*[f"_has_{rule}" for rule, _, _, _ in parents])


def enforce_constraints(df: DataFrame, key: str, required=(), defaults: dict | None = None,
                        patterns: dict | None = None, unique=(), parents=(), order: str | None = None
                        ) -> tuple[DataFrame, DataFrame]:
    """(valid, rejects) of a table checked like create requests.

    Defaults fill NULLs first (an explicit value wins); then each row collects
    the rules it breaks: a required column is NULL, a column does not match
    its pattern, a unique column repeats an earlier row's value (the first
    row in `order`, or by `key`, keeps it), or a reference has no parent.
    Rejects carry `reasons`.
    """
    out = df
    for c, v in (defaults or {}).items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    checks = [(f"missing_{c}", F.col(c).isNull()) for c in required]
    checks += [(f"bad_{c}", F.col(c).isNotNull() & ~F.col(c).rlike(p)) for c, p in (patterns or {}).items()]
    for c in unique:
        w = Window.partitionBy(F.lower(F.col(c))).orderBy(F.col(order or key))
        out = out.withColumn(f"_first_{c}", F.row_number().over(w) == 1)
        checks.append((f"duplicate_{c}", F.col(c).isNotNull() & ~F.col(f"_first_{c}")))
    for name, fk, parent, pk in parents:
        p = parent.select(F.col(pk).alias(f"_pk_{name}")).distinct().withColumn(f"_has_{name}", F.lit(True))
        out = out.join(p, out[fk] == p[f"_pk_{name}"], "left").drop(f"_pk_{name}")
        checks.append((name, F.col(fk).isNotNull() & F.col(f"_has_{name}").isNull()))
    reasons = F.filter(F.array(*[F.when(cond, F.lit(n)) for n, cond in checks]), lambda r: r.isNotNull())
    out = out.withColumn("reasons", reasons)
    helper = [c for c in out.columns if c.startswith("_first_") or c.startswith("_has_")]
    out = out.drop(*helper)
    return out.filter(F.size("reasons") == 0).drop("reasons"), out.filter(F.size("reasons") > 0)


# E-mail shape accepted for people records: local part, '@', a dotted domain.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"
