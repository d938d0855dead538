"""Where and when the solver fails unusually often, and what a new model version changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tutorscope.functions.columns import clean_label
from tutorscope.functions.distributions import normal_upper_tail
from tutorscope.operators.ordering import running_sum
from tutorscope.plans.runs import TIME, runs_at
from tutorscope.sources.store import published, reliable_checkpoint

STAGES = ["text_cleaning_success", "equation_extraction_success", "embedding_success", "solver_success"]
SLICE_BY = ["topic", "difficulty_level", "model_version", "equation_count"]
USUAL_DAYS = 28
FALSE_DISCOVERIES = 0.05


def stage_incidents(runs: DataFrame) -> DataFrame:
    """Unbroken sequences of days on which a stage failed far more often than in the 28 days before.

    A day is bad if its failures exceed what the earlier rate lets expect by over three standard deviations. Days without
    runs, or without any in the 28 days before, are not bad. Runs are reduced to one row per stage and day before anything is compared.
    """
    once = runs.select("run_id", F.to_date("timestamp").alias("day"), *STAGES).dropDuplicates(["run_id"])
    flags = F.inline(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("ok")) for s in STAGES]))
    days = once.select("day", flags).where("ok IS NOT NULL").groupBy("stage", "day").agg(F.count("*").alias("runs"), F.count_if(~F.col("ok")).alias("failures"))
    number = F.datediff("day", F.lit("1970-01-01"))
    before = Window.partitionBy("stage").orderBy("number").rangeBetween(-USUAL_DAYS, -1)
    rated = days.withColumn("number", number).withColumn("rate", F.sum("failures").over(before) / F.sum("runs").over(before))
    usual = F.col("runs") * F.col("rate")
    bad = rated.where(F.col("failures") > usual + 3 * F.sqrt(usual * (1 - F.col("rate"))))
    # neighbouring days have the same distance to their place among the bad days
    streak = F.col("number") - F.row_number().over(Window.partitionBy("stage").orderBy("number"))
    return (
        bad.withColumn("streak", streak)
        .groupBy("stage", "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("runs").alias("runs"),
            F.sum("failures").alias("failures"),
            F.min_by("rate", "day").alias("usual_rate"),
        )
        .drop("streak")
    )


def failure_slices(runs: DataFrame) -> DataFrame:
    """Every combination of topic, difficulty, model version and equation count, with its failure rate beside that of all other runs.

    Attributes left open are null. ``significant`` marks slices that fail more often, at 5% false discoveries over all
    slices. Runs are counted per full combination once; all coarser slices add up these counts.
    """
    known = runs.where(F.col("solver_success").isNotNull()).select("run_id", "solver_success", clean_label("topic").alias("topic"), *SLICE_BY[1:])
    counts = known.dropDuplicates(["run_id"]).groupBy(*SLICE_BY).agg(F.count("*").alias("runs"), F.count_if(~F.col("solver_success")).alias("failures"))
    counts = reliable_checkpoint(counts)
    runs_all, failed_all = counts.agg(F.coalesce(F.sum("runs"), F.lit(0)), F.coalesce(F.sum("failures"), F.lit(0))).first()
    opened = [F.grouping(c).alias(f"_open_{c}") for c in SLICE_BY]
    slices = counts.cube(*SLICE_BY).agg(F.sum("runs").alias("runs"), F.sum("failures").alias("failures"), *opened)
    for c in SLICE_BY:
        slices = slices.where((F.col(f"_open_{c}") == 1) | F.col(c).isNotNull())
    slices = slices.where(" + ".join(f"_open_{c}" for c in SLICE_BY) + f" < {len(SLICE_BY)}")
    rest, overall = F.lit(runs_all) - F.col("runs"), failed_all / max(runs_all, 1)
    slices = slices.select(*SLICE_BY, "runs", "failures", (F.col("failures") / F.col("runs")).alias("failure_rate"), F.try_divide(F.lit(failed_all) - F.col("failures"), rest).alias("rest_rate"))
    spread = F.sqrt(F.lit(overall * (1 - overall)) * (1 / F.col("runs") + F.try_divide(F.lit(1), rest)))
    slices = reliable_checkpoint(slices.withColumn("z_score", F.try_divide(F.col("failure_rate") - F.col("rest_rate"), spread)))

    scored = slices.where("z_score IS NOT NULL").select("z_score", (-F.col("z_score")).alias("_order"), F.lit(1).alias("_one"))
    ranked = running_sum(scored, [], "_order", "_one", "_rank")
    passing = normal_upper_tail(F.col("z_score")) <= FALSE_DISCOVERIES * F.col("_rank") / F.lit(max(scored.count(), 1))
    least = ranked.where(passing).agg(F.min("z_score")).first()[0]
    return slices.withColumn("significant", F.coalesce(F.col("z_score") >= F.lit(least).cast("double"), F.lit(False)))


def versions_compared(runs: DataFrame) -> DataFrame:
    """One row per problem and two model versions that both ran it, with the share of successes and mean time of each."""
    known = runs.where(F.col("problem_id").isNotNull() & F.col("model_version").isNotNull() & F.col("solver_success").isNotNull())
    each = (
        known.select("run_id", "problem_id", "model_version", "solver_success", TIME)
        .dropDuplicates(["run_id"])
        .groupBy("problem_id", "model_version")
        .agg(F.avg(F.col("solver_success").cast("double")).alias("success"), F.avg(TIME).alias("time"))
    )
    one, other = (each.select("problem_id", *[F.col(c).alias(f"{name}_{side}") for c, name in (("model_version", "version"), ("success", "success"), ("time", "time"))]) for side in "ab")
    return one.join(other, "problem_id").where("version_a < version_b")


def model_upgrade_check(compared: DataFrame) -> DataFrame:
    """Per two model versions: their success and time over the problems that both ran, and how many do better or worse in the second.

    Every problem weighs the same, however often it ran. Times compare problems where both versions have one.
    """
    timed = F.col("time_a").isNotNull() & F.col("time_b").isNotNull()
    return compared.groupBy("version_a", "version_b").agg(
        F.count("*").alias("problems"),
        F.avg("success_a").alias("success_a"),
        F.avg("success_b").alias("success_b"),
        F.avg(F.when(timed, F.col("time_a"))).alias("time_a_ms"),
        F.avg(F.when(timed, F.col("time_b"))).alias("time_b_ms"),
        F.count_if(F.col("success_b") > F.col("success_a")).alias("better"),
        F.count_if(F.col("success_b") < F.col("success_a")).alias("worse"),
    )


def stage_incidents_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents of all solver stages of a data folder."""
    return stage_incidents(runs_at(spark, data_dir))


def failure_slices_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure rates of all kinds of runs of a data folder."""
    return failure_slices(runs_at(spark, data_dir))


def model_upgrade_check_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model versions compared two by two; the problems that an upgrade breaks are stored as ``broken_problems``."""
    compared = reliable_checkpoint(versions_compared(runs_at(spark, data_dir)))
    published(compared.where("success_b < success_a").select("version_a", "version_b", "problem_id", "success_a", "success_b"), "broken_problems")
    return model_upgrade_check(compared)


# DuckDB statements that state the same results over the raw tables; the tests compare them.
_ONCE = "(SELECT * FROM pipeline_runs QUALIFY row_number() OVER (PARTITION BY run_id) = 1)"

STAGE_INCIDENTS_SQL = f"""
WITH f AS (UNPIVOT (SELECT CAST(CAST(timestamp AS TIMESTAMP) AS DATE) AS day, {", ".join(STAGES)} FROM {_ONCE}) ON {", ".join(STAGES)} INTO NAME stage VALUE ok),
d AS (SELECT stage, day, count(*) AS n, count(*) FILTER (NOT ok) AS f FROM f GROUP BY stage, day),
r AS (SELECT *, (SELECT sum(e.f) / sum(e.n) FROM d e WHERE e.stage = d.stage AND e.day BETWEEN d.day - 28 AND d.day - 1) AS r FROM d),
b AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY stage ORDER BY day) AS INTEGER) AS streak FROM r WHERE f > n * r + 3 * sqrt(n * r * (1 - r)))
SELECT stage, min(day) AS first_day, max(day) AS last_day, CAST(sum(n) AS BIGINT) AS runs, CAST(sum(f) AS BIGINT) AS failures, arg_min(r, day) AS usual_rate
FROM b GROUP BY stage, streak
"""

MODEL_UPGRADE_CHECK_SQL = f"""
WITH e AS (SELECT problem_id, model_version AS v, avg(CAST(solver_success AS DOUBLE)) AS s,
                  avg(CASE WHEN regexp_matches(trim(total_pipeline_time_ms), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                           THEN CAST(trim(total_pipeline_time_ms) AS DOUBLE) END) AS t
           FROM {_ONCE} WHERE problem_id IS NOT NULL AND model_version IS NOT NULL AND solver_success IS NOT NULL GROUP BY ALL)
SELECT a.v AS version_a, b.v AS version_b, count(*) AS problems, avg(a.s) AS success_a, avg(b.s) AS success_b,
       avg(a.t) FILTER (b.t IS NOT NULL) AS time_a_ms, avg(b.t) FILTER (a.t IS NOT NULL) AS time_b_ms,
       count(*) FILTER (b.s > a.s) AS better, count(*) FILTER (b.s < a.s) AS worse
FROM e a JOIN e b ON a.problem_id = b.problem_id AND a.v < b.v GROUP BY ALL
"""
