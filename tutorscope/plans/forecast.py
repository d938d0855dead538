"""Forecast whether a learner's next attempt will be right, from only what was known before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorscope.operators.classification import fit_logistic, log_loss, logistic_probability, roc_auc
from tutorscope.operators.ordering import ranked_values, running_sum
from tutorscope.plans.interactions import interactions_at
from tutorscope.sources.store import commit_run, new_run_id, reliable_checkpoint, shared_folder, stage_table

TABLES = ["next_attempt_forecast", "forecast_model", "forecast_quality"]
FEATURES = ["learner_record", "problem_record", "difficulty"]
#: Share of the attempts, the earliest ones, that the model learns from.
LEARNT = 0.75


def known_before(inter: DataFrame) -> DataFrame:
    """Attempts scored exactly 0 or 1, re-delivered ones once, with what was known before each of them.

    A record is the log-odds ``ln((right + 1) / (wrong + 1))`` of all attempts at a strictly earlier time: the learner's own
    in ``learner_record``, everybody's at the problem in ``problem_record``. Without a past, a learner or a problem it is 0,
    and so is an unknown difficulty.
    """
    scored = reliable_checkpoint(
        inter.dropDuplicates(["interaction_id"])
        .where(F.col("user_accuracy").isin(0.0, 1.0))
        .select(
            "interaction_id",
            "timestamp",
            F.col("user_accuracy").cast("int").alias("label"),
            F.coalesce(F.col("difficulty_level"), F.lit(0)).cast("double").alias("difficulty"),
            F.col("user_id").cast("string").alias("learner"),
            F.col("problem_id").alias("problem"),
        )
    )
    sides = F.explode(F.create_map(F.lit("learner"), "learner", F.lit("problem"), "problem")).alias("side", "name")
    moments = scored.select("timestamp", "label", sides).where("name IS NOT NULL").groupBy("side", "name", "timestamp")
    # a busy learner or problem has many moments; their running totals are taken slice by slice
    past = moments.agg(F.sum("label").alias("right"), F.sum(1 - F.col("label")).alias("wrong"))
    for outcome in ("right", "wrong"):
        past = running_sum(past, ["side", "name"], "timestamp", outcome, f"{outcome}_before", inclusive=False)
    past = reliable_checkpoint(past.select("side", "name", "timestamp", F.log((F.col("right_before") + 1) / (F.col("wrong_before") + 1)).alias("record")))
    for side in ("learner", "problem"):
        own = past.where(F.col("side") == side).select(F.col("name").alias(side), "timestamp", F.col("record").alias(f"{side}_record"))
        scored = scored.join(own, [side, "timestamp"], "left")
    return scored.select("interaction_id", "timestamp", "label", *[F.coalesce(f, F.lit(0.0)).alias(f) for f in FEATURES])


def forecast_attempts(inter: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Forecasts of the latest quarter of attempts, the model behind them, and how good they are.

    The model is a logistic one with an L2 penalty, fitted on all attempts up to ``learnt_until``, the earliest time that three
    quarters of them do not exceed. Forecasts are of the later ones; their records go on growing with what
    has happened by then. If the model saw right answers only, or wrong ones only, every ``chance`` is null.
    """
    spark = inter.sparkSession
    attempts = reliable_checkpoint(known_before(inter))
    enough = F.col("_below") + F.col("_count") >= LEARNT * F.col("_total")
    # handed back as text: a time literal would take on the session's time zone
    until = ranked_values(attempts, "timestamp", []).where(enough).agg(F.min("timestamp").cast("string")).first()[0]
    learnt_until = F.lit(until).cast(attempts.schema["timestamp"].dataType)
    learnt = attempts.where(F.col("timestamp") <= learnt_until)
    b = None
    if len(learnt.select("label").distinct().collect()) == 2:
        b = fit_logistic(learnt, FEATURES, "label", [1.0], balanced=False)[None, 1.0]
    chance = logistic_probability(FEATURES, b) if b else F.lit(None).cast("double")
    later = reliable_checkpoint(attempts.where(F.col("timestamp") > learnt_until).select("interaction_id", "label", chance.alias("chance")))
    model = spark.createDataFrame([b or [None] * 4], ", ".join(f"{name} double" for name in ["constant", *FEATURES]))
    known = later.where("chance IS NOT NULL")
    auc = F.lit(roc_auc(known, "label", "chance").first()[0]).cast("double")
    quality = known.agg(F.count("*").alias("attempts"), log_loss("label", "chance").alias("log_loss")).withColumn("auc", auc)
    return later, model.withColumn("learnt_until", learnt_until), quality


def next_attempt_forecast_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of the latest quarter of attempts; the model and its quality are stored beside them."""
    root, run_id = shared_folder(spark, "tutorscope", "results"), new_run_id()
    paths = [stage_table(df, root, name, run_id) for df, name in zip(forecast_attempts(interactions_at(spark, data_dir)), TABLES)]
    commit_run(spark, root, TABLES, run_id, TABLES[0])
    return spark.read.parquet(paths[0])
