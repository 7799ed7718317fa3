import pytest

from feedworks.plans import scores
from feedworks.plans import scores_sql as q
from helpers import assert_same_rows

CASES = [
    (scores.run_group_averages, q.GROUP_AVERAGES_SQL),
    (scores.run_below_group_average, q.BELOW_GROUP_AVERAGE_SQL),
    (scores.run_below_average_first10, q.BELOW_AVERAGE_FIRST10_SQL),
    (scores.run_scores_with_set_averages, q.SCORES_WITH_SET_AVERAGES_SQL),
    (scores.run_below_average_counts_per_set, q.BELOW_AVERAGE_COUNTS_PER_SET_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_statement_on_odd_rows(spark, odd_dir, run, sql):
    assert_same_rows(run(spark, odd_dir), odd_dir, sql)


def test_small_case_null_score_is_never_below(spark):
    df = spark.createDataFrame(
        [(1, "A", 10, 10, 10), (2, "A", 20, 20, 20), (3, "A", 30, 12, 30), (4, "B", 5, 5, 5), (5, "B", None, 5, 5),
         (6, None, 1, None, None), (7, None, 3, None, None)],
        scores.RESPONSES_SCHEMA,
    )
    assert sorted(r.student_id for r in scores.below_group_average(df).collect()) == [1, 3, 6]


def test_exact_comparison_of_repeating_thirds(spark):
    # Three equal scores are never below their own mean, however the mean rounds.
    df = spark.createDataFrame([(1, "A", 1, 1, 1), (2, "A", 1, 1, 1), (3, "A", 1, 1, 1)], scores.RESPONSES_SCHEMA)
    assert scores.below_group_average(df).count() == 0
