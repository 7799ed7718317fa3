"""Exam scores: question-set means and the responses strictly below them.

A section's group mean is the mean of its non-NULL scores over all rows of
the question set, repeated rows counted; a NULL question set is a group of its
own.  "Below" is decided exactly, as ``value * count < sum`` on integers, and a
NULL score is never below.

Scale: there are few question sets and each may be huge, so the means are one
aggregation with map-side combine, and the per-set figures (a handful of rows)
are joined back to the responses as a broadcast lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators.joins import lookup_join
from feedworks.sources import tables
from feedworks.sources.delimited import read_csv

SECTIONS = ["qt", "vb", "ra"]
RESPONSES_SCHEMA = "student_id bigint, question_set string, qt int, vb int, ra int"
KEYS = ["question_set"]


def _null_safe_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Each key as (is-null flag, value with NULL replaced), so NULL groups join like any value."""
    cols = []
    for i, k in enumerate(keys):
        df = df.withColumn(f"__k{i}_missing", F.col(k).isNull()).withColumn(
            f"__k{i}", F.coalesce(F.col(k).cast("string"), F.lit(""))
        )
        cols += [f"__k{i}_missing", f"__k{i}"]
    return df, cols


def _group_stats(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> tuple[DataFrame, list[str]]:
    keyed, key_cols = _null_safe_keys(df, keys)
    aggs = []
    for m in measures:
        aggs += [F.sum(m).alias(f"__sum_{m}"), F.count(m).alias(f"__n_{m}")]
    return keyed.groupBy(*key_cols).agg(*aggs), key_cols


def group_averages(scores: DataFrame, keys: Sequence[str] = KEYS, measures: Sequence[str] = SECTIONS) -> DataFrame:
    """Mean of each measure's non-NULL values per group, under the measure's own name."""
    return scores.groupBy(*keys).agg(*[F.avg(m).alias(m) for m in measures])


def with_group_stats(scores: DataFrame, keys: Sequence[str] = KEYS, measures: Sequence[str] = SECTIONS) -> DataFrame:
    """Every row beside its group's sums and counts (a strict lookup: a row
    without a group row fails the query).  NULL keys form their own group."""
    stats, key_cols = _group_stats(scores, keys, measures)
    stats = stats.withColumn("__hit", F.lit(True))
    keyed, _ = _null_safe_keys(scores, keys)
    joined = lookup_join(keyed, stats, key_cols, "left", materialize=True)
    return joined.where(
        F.when(F.col("__hit").isNull(), F.raise_error(F.lit("row without a group row"))).otherwise(F.lit(True))
    )


def _below(m: str) -> F.Column:
    """Strictly below the group mean, exactly: value * count < sum."""
    return F.col(m).isNotNull() & (F.col(m).cast("decimal(38,10)") * F.col(f"__n_{m}") < F.col(f"__sum_{m}"))


def _any_below(measures: Sequence[str]) -> F.Column:
    cond = F.lit(False)
    for m in measures:
        cond = cond | _below(m)
    return cond


def below_group_average(scores: DataFrame, keys: Sequence[str] = KEYS, measures: Sequence[str] = SECTIONS) -> DataFrame:
    """Whole rows with any measure strictly below its group mean, repeats kept."""
    return with_group_stats(scores, keys, measures).where(_any_below(measures)).select(*scores.columns)


def below_average_first10(scores: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` below-average responses by all columns ascending, NULLs first (top-k, no global sort)."""
    order = [F.col(c).asc_nulls_first() for c in ["student_id", *KEYS, *SECTIONS]]
    return below_group_average(scores).select("student_id", *KEYS, *SECTIONS).orderBy(*order).limit(n)


def scores_with_set_averages(scores: DataFrame) -> DataFrame:
    w = with_group_stats(scores)
    avgs = [
        F.when(F.col(f"__n_{m}") > 0, (F.col(f"__sum_{m}") / F.col(f"__n_{m}")).cast("double")).alias(f"avg_{m}")
        for m in SECTIONS
    ]
    return w.select("student_id", *KEYS, *SECTIONS, *avgs)


def below_average_counts_per_set(scores: DataFrame) -> DataFrame:
    w = with_group_stats(scores)
    return w.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("responses"),
        *[F.count(F.when(_below(m), F.lit(1))).alias(f"below_{m}") for m in SECTIONS],
        F.count(F.when(_any_below(SECTIONS), F.lit(1))).alias("below_any"),
    )


# ---------------------------------------------------------------- the scores job

def below_average_students_job(spark: SparkSession, responses_path: str) -> DataFrame:
    """Read the pipe-separated response file (header, typed) and keep the below-average responses."""
    return below_group_average(read_csv(spark, responses_path, sep="|", schema=RESPONSES_SCHEMA))


# ---------------------------------------------------------------- jobs over a folder of tables

def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, "exam_scores")


def run_group_averages(spark, tables_dir):
    return group_averages(_scores(spark, tables_dir))


def run_below_group_average(spark, tables_dir):
    return below_group_average(_scores(spark, tables_dir))


def run_below_average_first10(spark, tables_dir):
    return below_average_first10(_scores(spark, tables_dir))


def run_scores_with_set_averages(spark, tables_dir):
    return scores_with_set_averages(_scores(spark, tables_dir))


def run_below_average_counts_per_set(spark, tables_dir):
    return below_average_counts_per_set(_scores(spark, tables_dir))
