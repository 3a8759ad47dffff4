"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key of the unknown member in every dimension, and of a missing date.
UNKNOWN_KEY = -1


def date_key(c: Column | str) -> Column:
    """yyyymmdd as an int for a date or timestamp; -1 when NULL."""
    c = F.col(c) if isinstance(c, str) else c
    d = F.to_date(c)
    return F.coalesce(F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d), F.lit(UNKNOWN_KEY))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar days from `earlier` to `later`, time of day ignored."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.datediff(F.to_date(later), F.to_date(earlier))


def collapse_ws(c: Column | str) -> Column:
    """Runs of white space become one space; outer white space is removed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(F.regexp_replace(c, r"[\p{IsWhite_Space}\x1c-\x1f]+", " "))


def words_title(c: Column | str) -> Column:
    """'credit_card' -> 'Credit Card'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.initcap(F.translate(c, "_", " "))


def half_up_mean(total: Column, count: Column, scale: int, precision: int = 28) -> Column:
    """total / count rounded half away from zero to `scale` decimals, exactly.

    For totals and counts with at most two decimals (integers, money):
    the result is floor((2|total|10^s + count) / 2count), computed in decimals
    with twelve or more fraction digits, so the floor is exact for any count
    below 10^11.  NULL when count is 0.
    """
    factor = 10 ** scale
    numerator = (F.abs(total).cast("decimal(26,2)") * F.lit(2 * factor) + count).cast("decimal(26,2)")
    denominator = (count * F.lit(2)).cast("decimal(22,2)")
    quotient = F.floor(numerator / denominator)
    signed = F.when(total < 0, -quotient).otherwise(quotient).cast("decimal(30,0)")
    scaled = (signed / F.lit(factor)).cast(f"decimal({precision},{scale})")
    return F.when(count != 0, scaled)


def nearest_whole(numerator: Column, denominator: Column) -> Column:
    """The whole number nearest to a quotient, halves away from zero, exactly; NULL for a zero denominator.

    Both are whole numbers; the result has to fit a bigint.
    """
    top, bottom = F.abs(numerator).cast("decimal(36,0)"), F.abs(denominator).cast("decimal(28,0)")
    size = F.call_function("div", top * F.lit(2) + bottom, F.when(bottom != 0, bottom) * F.lit(2))
    return F.when((numerator < 0) != (denominator < 0), -size).otherwise(size)


def money_quotient(amount: Column, divisor: Column) -> Column:
    """Money divided by a number of up to four decimals, rounded once to cents; NULL for a zero or missing divisor."""
    cents = nearest_whole((amount * F.lit(1_000_000)).cast("decimal(36,0)"), (divisor * F.lit(10_000)).cast("decimal(28,0)"))
    return (cents.cast("decimal(26,0)") * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(28,2)")


def half_up_pct(part: Column, whole: Column, scale: int = 2, precision: int = 10) -> Column:
    """100 * part / whole, rounded half up; NULL when whole is 0."""
    return half_up_mean(part * F.lit(100), whole, scale, precision)


def round_double(c: Column, scale: int, precision: int = 18) -> Column:
    """Round a double half up through a decimal, for means of doubles."""
    return F.round(c.cast("decimal(38,10)"), scale).cast(f"decimal({precision},{scale})")


def sql_half_up_mean(total: str, count: str, scale: int, precision: int = 28) -> str:
    """The same rounding as `half_up_mean`, written as DuckDB SQL text."""
    factor = 10 ** scale
    unit = f"CAST({1 / factor:.{scale}f} AS DECIMAL({scale + 1},{scale}))"
    num = f"CAST(abs({total}) * {2 * factor * 100} + ({count}) * 100 AS HUGEINT)"
    den = f"CAST(2 * ({count}) * 100 AS HUGEINT)"
    return (f"(CASE WHEN ({count}) <> 0 THEN CAST(sign({total}) * ({num} // {den}) AS DECIMAL(30,0)) * {unit} END)"
            f"::DECIMAL({precision},{scale})")


def packed_id(c: Column | str) -> Column:
    """An id as a shorter key to join and group by; `unpacked_id` gives it back.

    An id of lower-case hexadecimal digits takes half its room, any other one
    byte more.  Equal ids, and only they, have equal keys.
    """
    text = F.col(c) if isinstance(c, str) else c
    digits = F.unhex(text)
    # The key's bytes are no readable text; as a string, Spark doesn't take them for large values when it plans a join.
    return F.when(F.lower(F.hex(digits)) == text, F.concat(F.lit(b"h"), digits)).otherwise(
        F.concat(F.lit(b"t"), text.cast("binary"))).cast("string")


def unpacked_id(c: Column | str) -> Column:
    """The id that `packed_id` made a key of."""
    key = (F.col(c) if isinstance(c, str) else c).cast("binary")
    rest = F.substring(key, 2, 2**31 - 1)
    return F.when(F.substring(key, 1, 1) == F.lit(b"h"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))
