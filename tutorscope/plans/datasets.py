"""Jobs that span the datasets: date ranges, distinct counts, overview documents,
approximate figures for very large inputs, and the refresh of all reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorscope.functions.columns import coerce_double
from tutorscope.plans import corpus, interactions, problem_bank, runs
from tutorscope.plans.common import date_range
from tutorscope.sources.store import new_run_id, shared_folder
from tutorscope.sources.tables import (
    INTERACTIONS_DOUBLE_TEXT,
    PROBLEM_BANK_DOUBLE_TEXT,
    RAW_INTERACTIONS,
    RAW_PROBLEM_BANK,
    RAW_RUNS,
    RUNS_DOUBLE_TEXT,
    corpus_splits,
    read_declared,
    table_path,
)

log = logging.getLogger(__name__)


def date_ranges(runs_df: DataFrame, inter_df: DataFrame, bank_df: DataFrame) -> DataFrame:
    """First and last event date of each dataset as YYYY-MM-DD."""
    return (
        date_range(runs_df, "timestamp", "pipeline")
        .unionByName(date_range(inter_df, "timestamp", "interactions"))
        .unionByName(date_range(bank_df, "last_updated", "problem_bank"))
    )


def distinct_counts(inter_df: DataFrame, bank_df: DataFrame) -> DataFrame:
    """Exact distinct learners, attempted problems and catalogue topics."""
    a = inter_df.agg(F.count_distinct("user_id").alias("u"), F.count_distinct("problem_id").alias("p"))
    b = bank_df.agg(F.count_distinct("topic").alias("t"))
    rows_a = a.select(
        F.inline(
            F.array(
                F.struct(F.lit("interactions").alias("table_name"), F.lit("user_id").alias("column_name"), F.col("u").alias("n_distinct")),
                F.struct(F.lit("interactions").alias("table_name"), F.lit("problem_id").alias("column_name"), F.col("p").alias("n_distinct")),
            )
        )
    )
    rows_b = b.select(F.lit("problem_bank").alias("table_name"), F.lit("topic").alias("column_name"), F.col("t").alias("n_distinct"))
    return rows_a.unionByName(rows_b)


def overview_documents(runs_df: DataFrame, inter_df: DataFrame, bank_df: DataFrame) -> DataFrame:
    """``(dataset, status, data)``: each overview and its dates as one JSON document."""
    parts = [
        ("pipeline", runs.overview(runs_df), date_range(runs_df, "timestamp", "pipeline")),
        ("interactions", interactions.overview(inter_df), date_range(inter_df, "timestamp", "interactions")),
        ("problem_bank", problem_bank.overview(bank_df), date_range(bank_df, "last_updated", "problem_bank")),
    ]
    out = None
    for name, ov, dates in parts:
        # Both sides are single-row aggregates; the join key is the dataset name.
        doc = ov.withColumn("dataset", F.lit(name)).join(dates, "dataset")
        fields = [c for c in doc.columns if c != "dataset"]
        one = doc.select(
            "dataset",
            F.lit("success").alias("status"),
            F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("data"),
        )
        out = one if out is None else out.unionByName(one)
    return out


def write_overview_documents(docs: DataFrame, folder: str) -> None:
    """Write the overview documents as JSON lines into a new folder."""
    docs.coalesce(1).write.mode("errorifexists").json(folder)


def approx_time_quantiles(runs_df: DataFrame, rel_error: float = 0.001) -> DataFrame:
    """Approximate run-time quartiles per topic from mergeable sketches.

    Each quartile is a value of its group whose rank is within ``rel_error·n`` of
    the target; memory per group is bounded whatever the group's size.
    """
    accuracy = int(1 / rel_error)
    base = runs_df.where(F.col("topic").isNotNull() & F.col(runs.TIME).isNotNull())
    g = base.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(runs.TIME, [0.25, 0.5, 0.75], accuracy).alias("_q")
    )
    return g.select("topic", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def approx_distinct_counts(inter_df: DataFrame, rel_sd: float = 0.015) -> DataFrame:
    """Monthly attempts (exact) with HyperLogLog++ estimates of distinct learners and problems.

    ``rel_sd`` 0.015 gives 2^13 registers per estimate (a standard error of about
    1.15%), so a 5% error bound sits more than four standard errors out while each
    sketch stays a few kilobytes whatever the month's size.
    """
    return inter_df.groupBy(F.date_format("timestamp", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.approx_count_distinct("user_id", rel_sd).alias("approx_users"),
        F.approx_count_distinct("problem_id", rel_sd).alias("approx_problems"),
    )


def coercion_losses(raw: DataFrame, columns: Sequence[str], dataset: str) -> DataFrame:
    """Every text of ``columns`` that does not read as a number, with its frequency.

    ``raw`` is a table before typing. ``share`` is relative to the column's known texts.
    """
    texts = raw.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns]))
    ).where(F.col("raw_value").isNotNull())
    known = texts.groupBy("column_name").agg(F.count(F.lit(1)).alias("_known"))
    lost = texts.where(coerce_double("raw_value").isNull()).groupBy("column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("n")
    )
    # ``known`` has one row per column, whatever the table's size.
    return lost.join(F.broadcast(known), "column_name").select(
        F.lit(dataset).alias("dataset"), "column_name", "raw_value", "n", (F.col("n") / F.col("_known")).alias("share")
    )


def report_refresh(
    spark: SparkSession, inputs: dict[str, str], splits: dict[str, str], out_root: str, run_id: str | None = None
) -> DataFrame:
    """Recompute all four reports and commit their result tables.

    ``inputs`` maps 'pipeline', 'interactions' and 'problem_bank' to raw table
    paths. ``ok`` is false when any step of that report failed; the reason is logged.
    A failing dataset is recorded and the others continue. ``status`` is
    'success' when the three non-corpus reports all succeed, else 'partial'; the
    corpus is refreshed alongside but does not affect it. Each table is replaced
    as a whole by a new committed version, so reruns never append or expose
    partial output.
    """
    run_id = run_id or new_run_id()
    jobs = [
        ("pipeline", lambda: runs.runs_report(spark, inputs["pipeline"], out_root, run_id)),
        ("interactions", lambda: interactions.interactions_report(spark, inputs["interactions"], out_root, run_id)),
        ("problem_bank", lambda: problem_bank.problem_bank_report(spark, inputs["problem_bank"], out_root, run_id)),
        ("corpus", lambda: corpus.corpus_report(spark, splits, out_root, run_id)),
    ]

    def attempt(job) -> bool:
        name, report = job
        try:
            failed = report().where("section = 'failed'").collect()
        except Exception:
            log.exception("report %s failed", name)
            return False
        for row in failed:
            log.error("report %s failed at %s: %s", name, row["metric"], row["value"])
        return not failed

    # The reports share nothing, so their jobs are submitted from separate
    # threads and Spark schedules them side by side.
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        outcomes = list(pool.map(attempt, jobs))
    results = [(name, ok) for (name, _), ok in zip(jobs, outcomes)]
    status = "success" if all(ok for name, ok in results if name != "corpus") else "partial"
    return spark.createDataFrame([(n, ok, status) for n, ok in results], "dataset string, ok boolean, status string")


def _three(spark: SparkSession, data_dir: str):
    return runs.runs_at(spark, data_dir), interactions.interactions_at(spark, data_dir), problem_bank.bank_at(spark, data_dir)


def date_ranges_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date ranges of the three event datasets of a data folder."""
    return date_ranges(*_three(spark, data_dir))


def distinct_counts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct learners, problems and topics of a data folder."""
    _, inter_df, bank_df = _three(spark, data_dir)
    return distinct_counts(inter_df, bank_df)


def coercion_losses_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts that the three typed loads of a data folder turn into NULL."""
    losses = [
        coercion_losses(read_declared(spark, table_path(data_dir, name), schema), columns, name)
        for name, schema, columns in (
            ("pipeline_runs", RAW_RUNS, RUNS_DOUBLE_TEXT),
            ("interactions", RAW_INTERACTIONS, INTERACTIONS_DOUBLE_TEXT),
            ("problem_bank", RAW_PROBLEM_BANK, PROBLEM_BANK_DOUBLE_TEXT),
        )
    ]
    return losses[0].unionByName(losses[1]).unionByName(losses[2])


def overview_json_sink_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overview documents of a data folder, also written under the shared checkpoint folder."""
    docs = overview_documents(*_three(spark, data_dir))
    write_overview_documents(docs, shared_folder(spark, "tutorscope", "overview_json", new_run_id()))
    return docs


def approx_time_quantiles_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate run-time quartiles per topic of a data folder."""
    return approx_time_quantiles(runs.runs_at(spark, data_dir))


def approx_distinct_counts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate monthly distinct learners and problems of a data folder."""
    return approx_distinct_counts(interactions.interactions_at(spark, data_dir))


def report_refresh_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all reports of a data folder into the shared checkpoint folder."""
    inputs = {
        "pipeline": table_path(data_dir, "pipeline_runs"),
        "interactions": table_path(data_dir, "interactions"),
        "problem_bank": table_path(data_dir, "problem_bank"),
    }
    return report_refresh(spark, inputs, corpus_splits(data_dir), shared_folder(spark, "tutorscope", "results"))


# Check SQL: DuckDB statements of the cross-dataset figures over the raw tables, compared with the queries by the tests.
DISTINCT_COUNTS_SQL = """
SELECT 'interactions' AS table_name, 'user_id' AS column_name, CAST(count(DISTINCT user_id) AS BIGINT) AS n_distinct FROM interactions
UNION ALL SELECT 'interactions', 'problem_id', CAST(count(DISTINCT problem_id) AS BIGINT) FROM interactions
UNION ALL SELECT 'problem_bank', 'topic', CAST(count(DISTINCT topic) AS BIGINT) FROM problem_bank
"""

DATE_RANGES_SQL = """
SELECT 'pipeline' AS dataset, strftime(min(strptime("timestamp", '%Y-%m-%dT%H:%M:%S')), '%Y-%m-%d') AS start_date,
       strftime(max(strptime("timestamp", '%Y-%m-%dT%H:%M:%S')), '%Y-%m-%d') AS end_date FROM pipeline_runs
UNION ALL SELECT 'interactions', strftime(min(strptime("timestamp", '%Y-%m-%dT%H:%M:%S')), '%Y-%m-%d'),
       strftime(max(strptime("timestamp", '%Y-%m-%dT%H:%M:%S')), '%Y-%m-%d') FROM interactions
UNION ALL SELECT 'problem_bank', strftime(min(strptime(last_updated, '%Y-%m-%d')), '%Y-%m-%d'),
       strftime(max(strptime(last_updated, '%Y-%m-%d')), '%Y-%m-%d') FROM problem_bank
"""


def _overview_document_sql(name: str, overview_sql: str, columns: list[str], table: str, column: str, pattern: str) -> str:
    """DuckDB statement of one overview document: the overview columns and its date range as JSON."""
    packed = ", ".join(f"{c} := o.{c}" for c in columns)
    return f"""SELECT '{name}' AS dataset, 'success' AS status,
       CAST(to_json(struct_pack({packed}, start_date := r.s, end_date := r.e)) AS VARCHAR) AS data
FROM ({overview_sql}) o,
     (SELECT strftime(min(strptime({column}, '{pattern}')), '%Y-%m-%d') AS s,
             strftime(max(strptime({column}, '{pattern}')), '%Y-%m-%d') AS e FROM {table}) r"""


OVERVIEW_JSON_SINK_SQL = "\nUNION ALL ".join(
    [
        _overview_document_sql(
            "pipeline", runs.RUNS_OVERVIEW_SQL, ["total_records", "success_rate", "error_rate", "avg_pipeline_time"],
            "pipeline_runs", '"timestamp"', "%Y-%m-%dT%H:%M:%S",
        ),
        _overview_document_sql(
            "interactions", interactions.INTERACTIONS_OVERVIEW_SQL,
            ["total_interactions", "unique_users", "unique_problems", "avg_accuracy", "avg_response_time",
             "hint_usage_rate", "avg_confidence"],
            "interactions", '"timestamp"', "%Y-%m-%dT%H:%M:%S",
        ),
        _overview_document_sql(
            "problem_bank", problem_bank.PROBLEM_BANK_OVERVIEW_SQL,
            ["total_problems", "unique_topics", "avg_success_rate", "avg_solving_time", "avg_complexity",
             "verified_percentage"],
            "problem_bank", "last_updated", "%Y-%m-%d",
        ),
    ]
)
