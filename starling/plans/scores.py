"""Score analytics jobs: each user of `events` is an entity whose scores are
its event values in event order; and a customer search."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from starling.operators import scores as G
from starling.session import shared_path
from starling.sources.tables import read_table

log = logging.getLogger(__name__)


def _grades(spark: SparkSession, base_dir: str) -> DataFrame:
    events = read_table(spark, base_dir, "events").select("user_id", "event_id", "value")
    return G.score_grades(events, "user_id", "event_id", "value")


def _means(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.mean_grades(read_table(spark, base_dir, "events").select("user_id", "value"), "user_id", "value")


def score_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: valid scores in order, their mean and a letter grade."""
    return _grades(spark, base_dir)


def score_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of user means, top and lowest performer."""
    return G.score_summary(_means(spark, base_dir))


def score_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users ranked 1..n by mean score."""
    return G.score_ranking(_means(spark, base_dir))


def grade_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per letter grade, all five letters present."""
    return G.grade_distribution(_means(spark, base_dir))


def widen_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score lists back to columns grade1..gradeN."""
    return G.widen_scores(_grades(spark, base_dir))


def import_score_sheet(spark: SparkSession, path: str, rejects: str | None = None) -> DataFrame:
    """Students of a wide CSV sheet with their scores, mean and grade.

    Rows without a whole number as `student_id` are written to `rejects` (by
    default a new shared folder) and counted in the log.
    """
    sheet = spark.read.option("header", True).option("maxColumns", 1 << 20).csv(path)
    lists, skipped = G.gather_scores(sheet)
    rejects = rejects or shared_path(spark, "score_sheet_rejects")
    skipped.write.parquet(rejects)
    log.warning("%d rows without a student id are skipped; see %s", spark.read.parquet(rejects).count(), rejects)
    return G.with_grades(lists)


def search_customers(spark: SparkSession, base_dir: str, query: str = " Serena ") -> DataFrame:
    """Customer accounts whose city contains the query, or whose id equals it."""
    customers = read_table(spark, base_dir, "mkt_customers")
    return G.search(customers, query, "customer_city", "customer_id").select("customer_id", "customer_city")


_VALID = "value IS NOT NULL AND NOT isnan(value) AND value BETWEEN 0 AND 100"
_GRADE = ("CASE WHEN mean >= 90 THEN 'A' WHEN mean >= 80 THEN 'B' WHEN mean >= 70 THEN 'C' "
          "WHEN mean >= 60 THEN 'D' ELSE 'F' END")

SCORE_GRADES_SQL = f"""
WITH l AS (SELECT user_id, coalesce(list(value ORDER BY event_id) FILTER (WHERE {_VALID}), []::DOUBLE[]) AS scores
           FROM events GROUP BY user_id),
m AS (SELECT user_id, scores,
             CASE WHEN len(scores) > 0 THEN list_sum(list_transform(scores, lambda x: x::VARCHAR::DECIMAL(26,20)))::DOUBLE / len(scores) ELSE 0.0 END AS mean FROM l)
SELECT user_id, scores, mean, {_GRADE} AS grade FROM m
"""

SCORE_RANKING_SQL = f"""
SELECT user_id, CAST(row_number() OVER (ORDER BY mean DESC, user_id) AS INT) AS rank, mean, grade
FROM ({SCORE_GRADES_SQL})
"""

GRADE_DISTRIBUTION_SQL = f"""
SELECT g.grade, count(s.grade) AS entities
FROM (VALUES ('A'), ('B'), ('C'), ('D'), ('F')) g(grade) LEFT JOIN ({SCORE_GRADES_SQL}) s ON s.grade = g.grade
GROUP BY g.grade
"""

SEARCH_CUSTOMERS_SQL = """
SELECT customer_id, customer_city FROM mkt_customers
WHERE contains(lower(customer_city), 'serena') OR customer_id = 'serena'
"""

SCORE_SUMMARY_SQL = f"""
WITH g AS ({SCORE_GRADES_SQL})
SELECT coalesce(avg(mean), 0.0) AS class_mean,
       (SELECT user_id FROM g ORDER BY mean DESC, user_id NULLS FIRST LIMIT 1) AS top_id,
       (SELECT user_id FROM g ORDER BY mean, user_id NULLS FIRST LIMIT 1) AS low_id
FROM g
"""
