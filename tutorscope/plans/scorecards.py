"""How the catalogue's problems do in practice, beside the figures the catalogue lists.

Learner attempts and solver runs are reduced to one row per problem before they meet
the catalogue, so a busy problem costs no more than a quiet one in the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorscope.plans.common import duckdb_number
from tutorscope.plans.interactions import interactions_at
from tutorscope.plans.problem_bank import bank_at
from tutorscope.plans.runs import runs_at

MEASURES = ["listed_success", "learner_accuracy", "learner_time_s", "solver_success"]


def problem_scorecard(bank: DataFrame, inter: DataFrame, runs: DataFrame) -> DataFrame:
    """Attempts, accuracy, time and solver success per catalogue problem, beside its listed figures.

    A problem's latest version counts. Re-delivered attempts and runs count once; those
    without a problem of the catalogue are left out. A mean without values is null.
    """
    latest = (
        bank.where(F.col("problem_id").isNotNull())
        .groupBy("problem_id")
        .agg(F.max(F.struct("last_updated", "source", "difficulty_level", "success_rate", "avg_solving_time_seconds")).alias("v"))
    )
    attempts = (
        inter.dropDuplicates(["interaction_id"])
        .where(F.col("problem_id").isNotNull())
        .groupBy("problem_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.avg("user_accuracy").alias("learner_accuracy"),
            F.avg("response_time_seconds").alias("learner_time_s"),
        )
    )
    solved = (
        runs.dropDuplicates(["run_id"])
        .where(F.col("problem_id").isNotNull())
        .groupBy("problem_id")
        .agg(F.count(F.lit(1)).alias("runs"), F.avg(F.col("solver_success").cast("double")).alias("solver_success"))
    )
    return latest.join(attempts, "problem_id", "left").join(solved, "problem_id", "left").select(
        "problem_id",
        "v.source",
        "v.difficulty_level",
        F.col("v.success_rate").alias("listed_success"),
        F.col("v.avg_solving_time_seconds").alias("listed_time_s"),
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        "learner_accuracy",
        "learner_time_s",
        F.coalesce("runs", F.lit(0)).cast("long").alias("runs"),
        "solver_success",
    )


def source_benchmark(scorecard: DataFrame) -> DataFrame:
    """Means of the scorecard per source and difficulty level; every problem weighs the same."""
    return (
        scorecard.where(F.col("source").isNotNull() & F.col("difficulty_level").isNotNull())
        .groupBy("source", "difficulty_level")
        .agg(F.count(F.lit(1)).alias("problems"), *[F.avg(c).alias(c) for c in MEASURES])
    )


def problem_scorecard_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Practice figures per catalogue problem of a data folder."""
    return problem_scorecard(bank_at(spark, data_dir), interactions_at(spark, data_dir), runs_at(spark, data_dir))


def source_benchmark_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources of problems compared at equal difficulty, of a data folder."""
    return source_benchmark(problem_scorecard_at(spark, data_dir))


# DuckDB statement that states the same result over the raw tables; the tests compare the two.
PROBLEM_SCORECARD_SQL = f"""
WITH v AS (SELECT * FROM problem_bank WHERE problem_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY problem_id ORDER BY last_updated DESC) = 1),
a AS (SELECT problem_id, count(*) AS attempts, avg({duckdb_number("user_accuracy")}) AS learner_accuracy, avg({duckdb_number("response_time_seconds")}) AS learner_time_s
      FROM (SELECT * FROM interactions QUALIFY row_number() OVER (PARTITION BY interaction_id) = 1) GROUP BY problem_id),
r AS (SELECT problem_id, count(*) AS runs, avg(CAST(solver_success AS DOUBLE)) AS solver_success
      FROM (SELECT * FROM pipeline_runs QUALIFY row_number() OVER (PARTITION BY run_id) = 1) GROUP BY problem_id)
SELECT v.problem_id, v.source, v.difficulty_level, {duckdb_number("v.success_rate")} AS listed_success, {duckdb_number("v.avg_solving_time_seconds")} AS listed_time_s,
       coalesce(a.attempts, 0) AS attempts, a.learner_accuracy, a.learner_time_s,
       coalesce(r.runs, 0) AS runs, r.solver_success
FROM v LEFT JOIN a ON a.problem_id = v.problem_id LEFT JOIN r ON r.problem_id = v.problem_id
"""

SOURCE_BENCHMARK_SQL = f"""
SELECT source, difficulty_level, count(*) AS problems, avg(listed_success) AS listed_success,
       avg(learner_accuracy) AS learner_accuracy, avg(learner_time_s) AS learner_time_s, avg(solver_success) AS solver_success
FROM ({PROBLEM_SCORECARD_SQL}) WHERE source IS NOT NULL AND difficulty_level IS NOT NULL
GROUP BY source, difficulty_level
"""
