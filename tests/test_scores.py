"""Score analytics against SQL, and the summary and widening against brute force."""

import pytest

from starling.operators import scores as G
from starling.plans import scores as S
from tests.conftest import assert_same_as_sql, data_root, rows_of

CASES = [
    (S.score_grades, S.SCORE_GRADES_SQL),
    (S.score_ranking, S.SCORE_RANKING_SQL),
    (S.grade_distribution, S.GRADE_DISTRIBUTION_SQL),
    (S.search_customers, S.SEARCH_CUSTOMERS_SQL),
    (S.score_summary, S.SCORE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_scores_match_sql(spark, sf_dir, job, sql):
    assert_same_as_sql(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=["grades_odd", "ranking_odd", "distribution_odd"])
def test_scores_on_odd_rows(spark, job, sql):
    odd = f"{data_root()}/odd"
    assert_same_as_sql(job(spark, odd), sql, odd)


def long_scores(spark):
    return spark.createDataFrame([
        (1, 1, 90.0), (1, 2, float("nan")), (1, 3, 101.0), (1, 4, 80.0),
        (2, 5, None), (3, 6, 85.0), (3, 7, 85.0), (4, 8, 85.0),
    ], "user_id long, event_id long, value double")


def test_grades_and_summary(spark):
    grades = G.score_grades(long_scores(spark))
    got = {r[0]: r[1:] for r in rows_of(grades)}
    assert got[1] == ((90.0, 80.0), 85.0, "B")
    assert got[2] == ((), 0.0, "F")
    summary = G.score_summary(grades).collect()[0]
    assert summary["top_id"] == 1 and summary["low_id"] == 2
    assert summary["class_mean"] == pytest.approx((85 + 0 + 85 + 85) / 4)
    ranking = {r["user_id"]: r["rank"] for r in G.score_ranking(grades).collect()}
    assert ranking == {1: 1, 3: 2, 4: 3, 2: 4}


def test_widen_pads_short_lists(spark):
    wide = G.widen_scores(G.score_grades(long_scores(spark)))
    assert wide.columns == ["user_id", "grade1", "grade2"]
    got = {r[0]: r[1:] for r in rows_of(wide)}
    assert got[1] == (90.0, 80.0) and got[2] == (None, None) and got[4] == (85.0, None)


def test_append_rejects_out_of_range(spark):
    old = G.score_grades(long_scores(spark))
    new = spark.createDataFrame([(1, 10, 70.0), (1, 11, -1.0), (5, 12, 95.0)],
                                "user_id long, event_id long, value double")
    got = {r[0]: r[1:] for r in rows_of(G.append_scores(old, new, "user_id", "event_id", "value"))}
    assert got[1][:2] == ((90.0, 80.0, 70.0), 1) and got[1][2:] == (80.0, "B")
    assert got[5] == ((95.0,), 0, 95.0, "A")
    assert got[2][:2] == ((), 0)


def test_score_sheet(spark, tmp_path):
    # Made-up sheet with cells that are no scores and a row without a whole number as id.
    (tmp_path / "sheet.csv").write_text("student_id,grade1,name,grade2,grade10,grade_note\n1,90,Ann,,80.5,seen\n"
                                        "2,NaN,Bo,101,7d,seen\nx12,75,Cy,,,seen\n,1,,2,3,seen\n")
    got = S.import_score_sheet(spark, str(tmp_path / "sheet.csv"), str(tmp_path / "rejects"))
    assert sorted(map(tuple, got.collect())) == [(1, [90.0, 80.5], 85.25, "B"), (2, [], 0.0, "F")]
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == 2
