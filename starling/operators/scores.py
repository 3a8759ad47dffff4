"""Score lists per entity: grades, ranking, summary and distribution.

Scores arrive long: (entity, order, value).  Valid scores are not NULL, not
NaN and within 0-100.  Means divide an exact decimal sum, so they are the same
however Spark partitions the rows, with a list of the scores or without one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.operators.ranking import global_row_number

GRADES = ("A", "B", "C", "D", "F")
# Lower bound of the mean for each letter; below the last bound is F.
GRADE_BOUNDS = (("A", 90.0), ("B", 80.0), ("C", 70.0), ("D", 60.0))


def valid_score(v: Column) -> Column:
    return v.isNotNull() & ~F.isnan(v) & (v >= 0) & (v <= 100)


def letter(mean: Column) -> Column:
    out = None
    for g, bound in GRADE_BOUNDS:
        out = F.when(mean >= bound, g) if out is None else out.when(mean >= bound, g)
    return out.otherwise("F")


def _exact(score: Column) -> Column:
    """A score as a decimal, so that sums don't depend on their order."""
    return score.cast("decimal(26,20)")


def list_mean(scores: Column) -> Column:
    """Mean of a list; 0.0 for an empty one."""
    total = F.aggregate(scores, F.lit(0).cast("decimal(36,20)"), lambda acc, x: (acc + _exact(x)).cast("decimal(36,20)"))
    return F.when(F.size(scores) > 0, total.cast("double") / F.size(scores)).otherwise(F.lit(0.0))


def mean_grades(long: DataFrame, entity: str = "user_id", value: str = "value") -> DataFrame:
    """(entity, mean, grade), as `score_grades` gives them, without gathering any list.

    Only a sum and a count per entity are shuffled, so an entity may have most
    of the scores.
    """
    valid = F.when(valid_score(F.col(value)), F.col(value))
    means = long.groupBy(entity).agg(F.coalesce(F.sum(_exact(valid)).cast("double") / F.count(valid), F.lit(0.0)).alias("mean"))
    return means.withColumn("grade", letter(F.col("mean")))


def collect_scores(long: DataFrame, entity: str, order: str, value: str) -> DataFrame:
    """(entity, scores): valid values in `order`, an empty list when none is valid."""
    g = long.groupBy(entity).agg(F.sort_array(F.collect_list(
        F.when(valid_score(F.col(value)), F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))).alias("_s"))
    return g.select(entity, F.col("_s.v").alias("scores"))


NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
INTEGER = r"^\s*[+-]?\d+\s*$"


def gather_scores(sheet: DataFrame, entity: str = "student_id", prefix: str = "grade") -> tuple[DataFrame, DataFrame]:
    """(entity, scores) from a wide sheet of texts, and the rows whose entity is no integer.

    Every column whose name starts with `prefix` counts, in column order; cells
    that hold no valid score are left out.
    """
    cells = F.array(*[F.col(f"`{c}`") for c in sheet.columns if c.startswith(prefix)])
    values = F.transform(F.filter(cells, lambda c: c.rlike(NUMBER)), lambda c: F.trim(c).try_cast("double"))
    key = F.when(F.col(entity).rlike(INTEGER), F.trim(entity).try_cast("bigint"))
    return (sheet.select(key.alias(entity), F.filter(values, valid_score).alias("scores")).filter(F.col(entity).isNotNull()),
            sheet.filter(key.isNull()))


def with_grades(lists: DataFrame) -> DataFrame:
    return lists.withColumn("mean", list_mean(F.col("scores"))).withColumn("grade", letter(F.col("mean")))


def score_grades(long: DataFrame, entity: str = "user_id", order: str = "event_id", value: str = "value") -> DataFrame:
    return with_grades(collect_scores(long, entity, order, value))


def append_scores(lists: DataFrame, new: DataFrame, entity: str, order: str, value: str) -> DataFrame:
    """Old lists followed by the new valid scores in order; rejected counts the rest.

    One row per entity present in either input; mean and grade recomputed.
    """
    fresh = new.groupBy(entity).agg(
        F.sort_array(F.collect_list(F.when(valid_score(F.col(value)),
                                           F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))).alias("_n"),
        F.count_if(~F.coalesce(valid_score(F.col(value)), F.lit(False))).alias("rejected"))
    old = lists.select(F.col(entity).alias("_entity"), "scores")
    # An entity may be NULL in both.
    j = old.join(fresh, F.col("_entity").eqNullSafe(F.col(entity)), "full_outer").withColumn(entity, F.coalesce(entity, "_entity"))
    empty = F.array().cast("array<double>")
    out = j.select(entity, F.concat(F.coalesce("scores", empty), F.coalesce(F.col("_n.v"), empty)).alias("scores"),
                   F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"))
    return with_grades(out)


def score_summary(grades: DataFrame, entity: str = "user_id") -> DataFrame:
    """Mean of means (0.0 when empty), top and lowest performer (smallest id on ties)."""
    return grades.agg(
        F.coalesce(F.avg("mean"), F.lit(0.0)).alias("class_mean"),
        F.min(F.struct((-F.col("mean")).alias("k"), F.col(entity).alias("id")))["id"].alias("top_id"),
        F.min(F.struct(F.col("mean").alias("k"), F.col(entity).alias("id")))["id"].alias("low_id"))


def score_ranking(grades: DataFrame, entity: str = "user_id") -> DataFrame:
    """Ranks 1..n by mean descending, ties by id ascending (distinct, gapless)."""
    ranked = global_row_number(grades, [F.col("mean").desc(), F.col(entity).asc()], "rank")
    return ranked.select(entity, F.col("rank").cast("int"), "mean", "grade")


def grade_distribution(grades: DataFrame) -> DataFrame:
    """Entities per letter, all five letters present."""
    spark = grades.sparkSession
    letters = spark.createDataFrame([(g,) for g in GRADES], "grade string")
    counts = grades.groupBy("grade").agg(F.count(F.lit(1)).alias("entities"))
    return letters.join(counts, "grade", "left").select("grade", F.coalesce("entities", F.lit(0)).alias("entities"))


def widen_scores(grades: DataFrame, entity: str = "user_id", prefix: str = "grade") -> DataFrame:
    """Lists back to columns grade1..gradeN, N the longest list; short lists padded with NULL.

    N decides the output schema, so it is computed first (one aggregate).
    """
    n = grades.agg(F.max(F.size("scores"))).first()[0] or 0
    return grades.select(entity, *[F.try_element_at("scores", F.lit(k)).alias(f"{prefix}{k}")
                                   for k in range(1, n + 1)])


def search(df: DataFrame, query: str, text_col: str, id_col: str) -> DataFrame:
    """Rows whose text contains the trimmed, lower-cased query, or whose id equals it."""
    q = query.strip().lower()
    return df.filter(F.lower(F.col(text_col)).contains(q) | (F.lower(F.col(id_col)) == F.lit(q)))
