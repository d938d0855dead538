"""Clean learner attempts, and rows that contradict the catalogue or themselves."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorscope.functions.columns import clean_label
from tutorscope.plans.common import duckdb_number
from tutorscope.plans.interactions import interactions_at
from tutorscope.plans.problem_bank import bank_at
from tutorscope.plans.reliability import STAGES
from tutorscope.plans.runs import runs_at
from tutorscope.sources.store import published


def attempt_facts(inter: DataFrame, bank: DataFrame) -> DataFrame:
    """One row per attempt, with unified labels, and gaps filled from the catalogue version in force on its day.

    That is the problem's latest version up to the attempt's day or, before all of them, its first. A problem has few versions,
    so they travel as one sorted list and each attempt picks its own: the join has a row per problem on one side.
    """
    version = F.struct(F.to_date("last_updated").alias("version_date"), "source", clean_label("topic").alias("topic"), "difficulty_level")
    versions = bank.where("problem_id IS NOT NULL").groupBy("problem_id").agg(F.array_sort(F.collect_set(version)).alias("versions"))
    once = inter.dropDuplicates(["interaction_id"]).withColumn("topic", F.nullif(clean_label("topic"), F.lit("")))
    earlier = F.filter("versions", lambda v: v["version_date"] <= F.to_date("timestamp"))
    in_force = F.coalesce(F.try_element_at(earlier, F.lit(-1)), F.try_element_at("versions", F.lit(1)))
    hint = clean_label("hint_used")
    return once.join(versions, "problem_id", "left").withColumn("v", in_force).select(
        "interaction_id",
        "user_id",
        "problem_id",
        "timestamp",
        "v.version_date",
        "v.source",
        F.coalesce("topic", F.nullif("v.topic", F.lit(""))).alias("topic"),
        F.coalesce("difficulty_level", "v.difficulty_level").alias("difficulty_level"),
        F.when(hint.isin("yes", "y"), True).when(hint.isin("no", "n"), False).alias("hint"),
        "response_time_seconds",
        "user_accuracy",
    )


def _catalogue_rules() -> dict[str, Column]:
    """Rules that compare a row with its problem's catalogue rows: true, false, or null where there is nothing to compare."""
    listed = lambda values, value: F.when(F.size(values) > 0, F.array_contains(values, value))
    return {
        "known_problem": F.when(F.col("problem_id").isNotNull(), F.col("_topics").isNotNull()),
        "topic": listed("_topics", clean_label("topic")),
        "difficulty_level": listed("_levels", F.col("difficulty_level")),
    }


def attempt_rules() -> dict[str, Column]:
    """What an attempt must agree with: the catalogue, and its own time."""
    hour = F.hour("timestamp")
    part = F.when(hour < 6, "night").when(hour < 12, "morning").when(hour < 18, "afternoon").otherwise("evening")
    return _catalogue_rules() | {
        "day_of_week": F.col("day_of_week") == F.date_format("timestamp", "EEEE"),
        "time_of_day": F.col("time_of_day") == part,
    }


def run_rules() -> dict[str, Column]:
    """What a run must agree with: the catalogue, and the outcomes of its stages."""
    known = reduce(and_, [F.col(s).isNotNull() for s in STAGES])
    return _catalogue_rules() | {"error_occurred": F.when(known, F.col("error_occurred") != reduce(and_, map(F.col, STAGES)))}


def with_broken_rules(rows: DataFrame, bank: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """``rows`` with ``checked_rules`` and ``broken_rules``, the names of the ``rules`` that apply to each and that it breaks."""
    listed = bank.groupBy("problem_id").agg(F.collect_set(clean_label("topic")).alias("_topics"), F.collect_set("difficulty_level").alias("_levels"))
    results = F.array(*[F.struct(F.lit(name).alias("rule"), ok.alias("ok")) for name, ok in rules.items()])
    names = lambda keep: F.transform(F.filter("_results", keep), lambda r: r["rule"])
    return (
        rows.join(listed, "problem_id", "left")
        .withColumn("_results", results)
        .select(*rows.columns, names(lambda r: r["ok"].isNotNull()).alias("checked_rules"), names(lambda r: ~r["ok"]).alias("broken_rules"))
    )


def rule_counts(marked: DataFrame, dataset: str, rules: list[str]) -> DataFrame:
    """How many rows each rule was checked on, and how many break it."""
    count = lambda column, rule: F.count_if(F.array_contains(column, rule))
    counts = [F.struct(F.lit(r).alias("rule"), count("checked_rules", r).alias("checked"), count("broken_rules", r).alias("failed")) for r in rules]
    return marked.agg(F.array(*counts).alias("counts")).select(F.lit(dataset).alias("dataset"), F.inline("counts"))


def attempt_facts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean attempts of a data folder, stored as the newest version of ``attempt_facts``."""
    return published(attempt_facts(interactions_at(spark, data_dir), bank_at(spark, data_dir)), "attempt_facts")


def consistency_audit_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked and failing rows per rule; failing rows are stored as ``inconsistent_interactions`` and ``inconsistent_pipeline_runs``."""
    bank, out = bank_at(spark, data_dir), []
    for dataset, rows, rules in (("interactions", interactions_at(spark, data_dir), attempt_rules()), ("pipeline_runs", runs_at(spark, data_dir), run_rules())):
        marked = with_broken_rules(rows, bank, rules)
        published(marked.where(F.size("broken_rules") > 0).drop("checked_rules"), f"inconsistent_{dataset}")
        out.append(rule_counts(marked, dataset, list(rules)))
    return out[0].union(out[1])


# DuckDB statements that state the same results over the raw tables; the tests compare them.
_CLEAN = r"regexp_replace(lower({0}), '^\s+|\s+$', '', 'g')"

ATTEMPT_FACTS_SQL = f"""
WITH a AS (SELECT *, CAST(timestamp AS TIMESTAMP) AS happened FROM interactions QUALIFY row_number() OVER (PARTITION BY interaction_id) = 1),
v AS (SELECT DISTINCT problem_id, CAST(last_updated AS DATE) AS version_date, source, topic, difficulty_level FROM problem_bank),
j AS (SELECT a.*, v.version_date, v.source, v.topic AS v_topic, v.difficulty_level AS v_level FROM a LEFT JOIN v ON v.problem_id = a.problem_id
      QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY v.version_date <= CAST(a.happened AS DATE) DESC,
                                 CASE WHEN v.version_date <= CAST(a.happened AS DATE) THEN -epoch(v.version_date) ELSE epoch(v.version_date) END) = 1)
SELECT interaction_id, user_id, problem_id, happened AS timestamp, version_date, source,
       coalesce(nullif({_CLEAN.format("topic")}, ''), nullif({_CLEAN.format("v_topic")}, '')) AS topic,
       coalesce(difficulty_level, v_level) AS difficulty_level,
       CASE WHEN {_CLEAN.format("hint_used")} IN ('yes', 'y') THEN true WHEN {_CLEAN.format("hint_used")} IN ('no', 'n') THEN false END AS hint,
       {duckdb_number("response_time_seconds")} AS response_time_seconds, {duckdb_number("user_accuracy")} AS user_accuracy
FROM j
"""


def _rule_sql(dataset: str, rule: str, ok: str) -> str:
    return f"SELECT '{dataset}' AS dataset, '{rule}' AS rule, count({ok}) AS checked, count(*) FILTER (NOT ({ok})) AS failed FROM {dataset} LEFT JOIN c USING (problem_id)"


_LISTED = {
    "known_problem": "CASE WHEN problem_id IS NOT NULL THEN c.levels IS NOT NULL END",
    "topic": f"CASE WHEN len(c.topics) > 0 THEN list_contains(c.topics, {_CLEAN.format('topic')}) END",
    "difficulty_level": "CASE WHEN len(c.levels) > 0 THEN list_contains(c.levels, difficulty_level) END",
}
_OF_ATTEMPTS = {
    "day_of_week": "day_of_week = dayname(CAST(timestamp AS TIMESTAMP))",
    "time_of_day": "time_of_day = ['night', 'morning', 'afternoon', 'evening'][hour(CAST(timestamp AS TIMESTAMP)) // 6 + 1]",
}
_OF_RUNS = {"error_occurred": f"CASE WHEN {' AND '.join(f'{s} IS NOT NULL' for s in STAGES)} THEN error_occurred = NOT ({' AND '.join(STAGES)}) END"}

CONSISTENCY_AUDIT_SQL = f"""
WITH c AS (SELECT problem_id, coalesce(list({_CLEAN.format("topic")}) FILTER (topic IS NOT NULL), []) AS topics,
                  coalesce(list(difficulty_level) FILTER (difficulty_level IS NOT NULL), []) AS levels FROM problem_bank GROUP BY problem_id)
{" UNION ALL ".join(_rule_sql(d, r, ok) for d, own in (("interactions", _OF_ATTEMPTS), ("pipeline_runs", _OF_RUNS)) for r, ok in (_LISTED | own).items())}
"""
