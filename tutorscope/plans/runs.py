"""Solver run-log analysis: where the four-stage pipeline fails and what drives its latency.

Each function takes the typed run table (see ``sources.tables.type_runs``) and
returns one result table; ``runs_report`` computes them all from one load and
stores them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorscope.functions.columns import fixed, pct_of_true, round_half_even
from tutorscope.operators.hypothesis import anova_oneway, correlation_pairs
from tutorscope.operators.profile import numeric_summary, top_values, value_counts
from tutorscope.operators.quantiles import box_stats, iqr_trim
from tutorscope.plans.common import (
    date_range,
    duckdb_beta_tail_sql,
    duckdb_box_sql,
    duckdb_number,
    duckdb_trimmed_sql,
    findings_frame,
    grade,
    headline_frame,
    one_row,
)
from tutorscope.sources.store import commit_run, new_run_id, published, stage_table
from tutorscope.sources.tables import RUNS_DOUBLE_TEXT, load_runs, table_path

TIME = "total_pipeline_time_ms"
STAGES = [
    (1, "Text Cleaning", "text_cleaning_success"),
    (2, "Equation Extraction", "equation_extraction_success"),
    (3, "Embedding", "embedding_success"),
    (4, "Solver", "solver_success"),
]
TIMING_COLUMNS = [
    "problem_length_words",
    "equation_count",
    "extraction_time_ms",
    "embedding_time_ms",
    "solver_time_ms",
    "total_pipeline_time_ms",
]


def overview(runs: DataFrame) -> DataFrame:
    """Run count, solver success and error rates (% of known values) and mean run time."""
    return runs.agg(
        F.count(F.lit(1)).alias("total_records"),
        round_half_even(pct_of_true("solver_success"), 2).alias("success_rate"),
        round_half_even(pct_of_true("error_occurred"), 2).alias("error_rate"),
        round_half_even(F.avg(TIME), 2).alias("avg_pipeline_time"),
    )


def time_summary(runs: DataFrame) -> DataFrame:
    """Mean, median, sample deviation, min and max of end-to-end run time."""
    return numeric_summary(runs, TIME)


def run_counts(runs: DataFrame) -> DataFrame:
    """Frequencies of topic, difficulty level and model version."""
    return value_counts(runs, ["topic", "difficulty_level", "model_version"])


def stage_funnel(runs: DataFrame) -> DataFrame:
    """Success % of each stage in order; the four rates are independent."""
    one = runs.agg(*[pct_of_true(col).alias(f"_s{order}") for order, _, col in STAGES])
    rows = [
        F.struct(F.lit(order).alias("stage_order"), F.lit(name).alias("stage"), F.col(f"_s{order}").alias("success_pct"))
        for order, name, _ in STAGES
    ]
    return one.select(F.inline(F.array(*rows)))


def success_by_difficulty(runs: DataFrame) -> DataFrame:
    """Solver success % per known difficulty level."""
    return (
        runs.where(F.col("difficulty_level").isNotNull())
        .groupBy("difficulty_level")
        .agg(pct_of_true("solver_success").alias("success_pct"))
    )


def model_comparison(runs: DataFrame) -> DataFrame:
    """Per model version: success (rounded to 3dp, then as %), mean time and known-problem runs."""
    g = runs.where(F.col("model_version").isNotNull()).groupBy("model_version").agg(
        F.avg(F.col("solver_success").cast("double")).alias("_s"),
        F.avg(TIME).alias("_t"),
        F.count("problem_id").alias("problem_count"),
    )
    return g.select(
        "model_version",
        (round_half_even("_s", 3) * 100).alias("success_pct"),
        round_half_even("_t", 3).alias("avg_time_ms"),
        "problem_count",
    )


def top_errors(runs: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent error types, ties by text."""
    return top_values(runs, "error_type", k)


def topic_time_box(runs: DataFrame) -> DataFrame:
    """Box figures of run time per topic after dropping high whole-table outliers."""
    return box_stats(iqr_trim(runs, TIME, upper_only=True), TIME, ["topic"])


def difficulty_time_box(runs: DataFrame) -> DataFrame:
    """Box figures of untrimmed run time per difficulty level."""
    return box_stats(runs, TIME, ["difficulty_level"])


def timing_correlations(runs: DataFrame) -> DataFrame:
    """Pearson r of problem size and stage times, pairwise complete."""
    return correlation_pairs(runs, TIMING_COLUMNS)


def time_anova(runs: DataFrame) -> DataFrame:
    """One-way ANOVA of run time across difficulty levels."""
    a = anova_oneway(runs, TIME, "difficulty_level")
    return a.select(
        round_half_even("f_statistic", 4).alias("f_statistic"),
        round_half_even("p_value", 6).alias("p_value"),
        "df_between",
        "df_within",
        F.coalesce(F.col("p_value") < 0.05, F.lit(False)).alias("significant"),
    )


def _with_usual_times(runs: DataFrame) -> DataFrame:
    """Runs of known length whose time lies within the fences of those runs."""
    return iqr_trim(runs.where(F.col("problem_length_words").isNotNull()), TIME)


def _length_time_line(kept: DataFrame) -> DataFrame:
    """One row: intercept ``_a``, slope ``_b``, ``_r2`` and ``n_rows``; no line through a constant length."""
    x, y = "problem_length_words", TIME
    ok = (F.regr_count(y, x) >= 2) & (F.regr_sxx(y, x) > 0)
    return kept.agg(
        F.when(ok & (F.regr_syy(y, x) > 0), F.regr_r2(y, x)).alias("_r2"),
        F.when(ok, F.regr_slope(y, x)).alias("_b"),
        F.when(ok, F.regr_intercept(y, x)).alias("_a"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def length_time_predictions(runs: DataFrame) -> DataFrame:
    """Actual and predicted run time of every run that the length regression was fitted on."""
    kept = _with_usual_times(runs)
    line = one_row(_length_time_line(kept))
    x = F.col("problem_length_words").cast("double")
    predicted = F.lit(line["_a"]).cast("double") + F.lit(line["_b"]).cast("double") * x
    return kept.select("run_id", x.alias("x"), F.col(TIME).alias("actual"), predicted.alias("predicted"))


def error_rate_by_model_month(runs: DataFrame) -> DataFrame:
    """Error rate and most frequent error type per model version and month.

    Ties go to the first error type in code-point order. Runs are counted per error
    type first, so a busy model's month is not gathered in one task.
    """
    failed = F.col("error_occurred").cast("int")
    per_type = (
        runs.where(F.col("model_version").isNotNull())
        .groupBy("model_version", F.date_format("timestamp", "yyyy-MM").alias("month"), "error_type")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(failed).alias("_failed"), F.count(failed).alias("_known"))
    )
    most = F.min(F.when(F.col("error_type").isNotNull(), F.struct((-F.col("_n")).alias("less"), "error_type")))
    return (
        per_type.groupBy("model_version", "month")
        .agg(
            F.sum("_n").alias("runs"),
            F.try_divide(F.sum("_failed") * 100.0, F.sum("_known")).alias("error_rate"),
            most.alias("_top"),
        )
        .select(
            "model_version",
            "month",
            "runs",
            "error_rate",
            F.col("_top.error_type").alias("top_error"),
            F.coalesce(-F.col("_top.less"), F.lit(0)).alias("top_error_n"),
        )
    )


def length_time_regression(runs: DataFrame) -> DataFrame:
    """Least-squares line of run time on problem length after trimming run-time outliers.

    Missing lengths go first; the fences then come from the remaining times.
    """
    fit = _length_time_line(_with_usual_times(runs))
    sign = F.when(F.col("_b") < 0, F.lit(" - ")).otherwise(F.lit(" + "))
    return fit.select(
        round_half_even("_r2", 4).alias("r_squared"),
        round_half_even("_b", 4).alias("coefficient"),
        round_half_even("_a", 2).alias("intercept"),
        "n_rows",
        F.concat(
            F.lit("Pipeline Time = "), fixed("_a", 2), sign, fixed(F.abs(F.col("_b")), 4), F.lit(" * Problem Length")
        ).alias("equation"),
    )


def length_time_scatter(runs: DataFrame) -> DataFrame:
    """Complete (problem length, run time) pairs per run."""
    return runs.where(F.col("problem_length_words").isNotNull() & F.col(TIME).isNotNull()).select(
        "run_id", F.col("problem_length_words").alias("x"), F.col(TIME).alias("y")
    )


def insights(spark: SparkSession, ov, reg, anova, errors) -> DataFrame:
    """Five graded findings from the overview, regression, ANOVA and top error rows."""
    success = ov["success_rate"]
    r2 = reg["r_squared"]
    p = anova["p_value"]
    speed = ov["avg_pipeline_time"]
    top = errors["error_type"] if errors is not None else None
    return findings_frame(
        spark,
        [
            (1, "success_rate", grade(success, [(80, "High"), (60, "Moderate")], "Low"), success,
             f"Solver success rate is {success}%."),
            (2, "regression_strength", grade(r2, [(0.3, "Strong")], "Weak"), r2,
             f"Problem length explains R² = {r2} of trimmed run time."),
            (3, "difficulty_effect", grade(p, [(0.05, "Significant")], "Not Significant", below=True), p,
             f"ANOVA of run time across difficulty levels gives p = {p}."),
            (4, "top_error", top if top is not None else "None", None,
             f"Most frequent error type: {top if top is not None else 'none recorded'}."),
            (5, "pipeline_speed", grade(speed, [(1000, "Good")], "Concern", below=True), speed,
             f"Mean end-to-end time is {speed} ms."),
        ],
    )


def run_insights(runs: DataFrame) -> DataFrame:
    """Findings computed from the run table alone."""
    return insights(
        runs.sparkSession,
        one_row(overview(runs)),
        one_row(length_time_regression(runs)),
        one_row(time_anova(runs)),
        top_errors(runs, 1).first(),
    )


def runs_report(spark: SparkSession, raw_path: str, out_root: str, run_id: str | None = None) -> DataFrame:
    """Whole run-log analysis, stored as result tables under ``out_root``.

    The raw file is read and validated once into a typed table, which every
    result then reads. Returns the headline figures as ``(section, metric, value)``.
    """
    run_id = run_id or new_run_id()
    typed_path = stage_table(load_runs(spark, raw_path), out_root, "runs_typed", run_id)
    runs = spark.read.parquet(typed_path)
    tables = {
        "runs_overview": overview(runs),
        "pipeline_date_range": date_range(runs, "timestamp", "pipeline"),
        "run_time_summary": time_summary(runs),
        "run_value_counts": run_counts(runs),
        "stage_funnel": stage_funnel(runs),
        "success_by_difficulty": success_by_difficulty(runs),
        "model_comparison": model_comparison(runs),
        "top_errors": top_errors(runs),
        "topic_time_box_stats": topic_time_box(runs),
        "difficulty_time_box_stats": difficulty_time_box(runs),
        "timing_correlation_matrix": timing_correlations(runs),
        "length_time_scatter": length_time_scatter(runs),
        "length_time_regression": length_time_regression(runs),
        "run_time_anova": time_anova(runs),
    }
    stored = {name: spark.read.parquet(stage_table(df, out_root, name, run_id)) for name, df in tables.items()}
    ov = one_row(stored["runs_overview"])
    dates = one_row(stored["pipeline_date_range"])
    summary = one_row(stored["run_time_summary"])
    reg = one_row(stored["length_time_regression"])
    anova = one_row(stored["run_time_anova"])
    errors = stored["top_errors"].where(F.col("rank") == 1).first()
    found = insights(spark, ov, reg, anova, errors)
    stage_table(found, out_root, "run_insights", run_id)
    items = [("overview", k, ov[k]) for k in ("total_records", "success_rate", "error_rate", "avg_pipeline_time")]
    items += [("overview", "start_date", dates["start_date"]), ("overview", "end_date", dates["end_date"])]
    items += [("time_stats", k, summary[k]) for k in ("mean", "median", "std", "min", "max")]
    items += [("regression", k, reg[k]) for k in ("r_squared", "coefficient", "intercept", "n_rows", "equation")]
    items += [("hypothesis", k, anova[k]) for k in ("f_statistic", "p_value", "df_between", "df_within", "significant")]
    items += [("insights", r["finding"], r["level"]) for r in found.collect()]
    commit_run(spark, out_root, ["runs_typed", *tables, "run_insights"], run_id, "pipeline")
    return headline_frame(spark, items)


def runs_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed run log of a data folder."""
    return load_runs(spark, table_path(data_dir, "pipeline_runs"))


def runs_load_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed run log: declared schema, coerced numbers, strict run times, all rows; stored for the reports."""
    return published(runs_at(spark, data_dir), "runs_typed")


def runs_overview_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline run figures of a data folder."""
    return overview(runs_at(spark, data_dir))


def run_time_summary_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-time distribution summary of a data folder."""
    return time_summary(runs_at(spark, data_dir))


def run_value_counts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic, difficulty and model-version frequencies of a data folder."""
    return run_counts(runs_at(spark, data_dir))


def stage_funnel_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage success funnel of a data folder."""
    return stage_funnel(runs_at(spark, data_dir))


def success_by_difficulty_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solver success per difficulty level of a data folder."""
    return success_by_difficulty(runs_at(spark, data_dir))


def model_comparison_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-version comparison of a data folder."""
    return model_comparison(runs_at(spark, data_dir))


def top_errors_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent error types of a data folder."""
    return top_errors(runs_at(spark, data_dir))


def topic_time_box_stats_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed run-time box figures per topic of a data folder."""
    return topic_time_box(runs_at(spark, data_dir))


def difficulty_time_box_stats_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-time box figures per difficulty level of a data folder."""
    return difficulty_time_box(runs_at(spark, data_dir))


def timing_correlation_matrix_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and timing correlations of a data folder."""
    return timing_correlations(runs_at(spark, data_dir))


def run_time_anova_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-time ANOVA across difficulty levels of a data folder."""
    return time_anova(runs_at(spark, data_dir))


def length_time_regression_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run time on problem length regression of a data folder."""
    return length_time_regression(runs_at(spark, data_dir))


def length_time_scatter_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """(problem length, run time) pairs of a data folder."""
    return length_time_scatter(runs_at(spark, data_dir))


def length_time_predictions_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted run times of a data folder."""
    return length_time_predictions(runs_at(spark, data_dir))


def error_rate_by_model_month_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error rate per model version and month of a data folder."""
    return error_rate_by_model_month(runs_at(spark, data_dir))


def run_insights_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded run-log findings of a data folder."""
    return run_insights(runs_at(spark, data_dir))


def runs_report_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole run-log report of a data folder, stored under the shared checkpoint folder."""
    from tutorscope.sources.store import shared_folder

    return runs_report(spark, table_path(data_dir, "pipeline_runs"), shared_folder(spark, "tutorscope", "results"))


_TIME_SQL = duckdb_number("total_pipeline_time_ms")

# Check SQL: DuckDB statements of the run-log aggregates over the raw table, compared with the queries by the tests.
RUNS_OVERVIEW_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_records,
       round_even(avg(CAST(solver_success AS DOUBLE)) * 100 * 100, 0) / 100 AS success_rate,
       round_even(avg(CAST(error_occurred AS DOUBLE)) * 100 * 100, 0) / 100 AS error_rate,
       round_even(avg({_TIME_SQL}) * 100, 0) / 100 AS avg_pipeline_time
FROM pipeline_runs
"""

STAGE_FUNNEL_SQL = """
SELECT 1 AS stage_order, 'Text Cleaning' AS stage, avg(CAST(text_cleaning_success AS DOUBLE)) * 100 AS success_pct FROM pipeline_runs
UNION ALL SELECT 2, 'Equation Extraction', avg(CAST(equation_extraction_success AS DOUBLE)) * 100 FROM pipeline_runs
UNION ALL SELECT 3, 'Embedding', avg(CAST(embedding_success AS DOUBLE)) * 100 FROM pipeline_runs
UNION ALL SELECT 4, 'Solver', avg(CAST(solver_success AS DOUBLE)) * 100 FROM pipeline_runs
"""

SUCCESS_BY_DIFFICULTY_SQL = """
SELECT difficulty_level, avg(CAST(solver_success AS DOUBLE)) * 100 AS success_pct
FROM pipeline_runs WHERE difficulty_level IS NOT NULL GROUP BY difficulty_level
"""

MODEL_COMPARISON_SQL = f"""
SELECT model_version,
       round_even(avg(CAST(solver_success AS DOUBLE)) * 1000, 0) / 1000 * 100 AS success_pct,
       round_even(avg({_TIME_SQL}) * 1000, 0) / 1000 AS avg_time_ms,
       CAST(count(problem_id) AS BIGINT) AS problem_count
FROM pipeline_runs WHERE model_version IS NOT NULL GROUP BY model_version
"""

TOP_ERRORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, error_type) AS INTEGER) AS rank, error_type, n
FROM (SELECT error_type, CAST(count(*) AS BIGINT) AS n FROM pipeline_runs
      WHERE error_type IS NOT NULL GROUP BY error_type)
ORDER BY n DESC, error_type LIMIT 10
"""

RUN_VALUE_COUNTS_SQL = """
SELECT 'topic' AS column_name, topic AS value, CAST(count(*) AS BIGINT) AS n FROM pipeline_runs WHERE topic IS NOT NULL GROUP BY topic
UNION ALL SELECT 'difficulty_level', CAST(difficulty_level AS VARCHAR), CAST(count(*) AS BIGINT) FROM pipeline_runs WHERE difficulty_level IS NOT NULL GROUP BY difficulty_level
UNION ALL SELECT 'model_version', model_version, CAST(count(*) AS BIGINT) FROM pipeline_runs WHERE model_version IS NOT NULL GROUP BY model_version
"""

RUN_TIME_SUMMARY_SQL = f"""
WITH v AS (SELECT {_TIME_SQL} AS t FROM pipeline_runs)
SELECT round_even(avg(t) * 100, 0) / 100 AS mean,
       round_even(quantile_cont(t, 0.5) * 100, 0) / 100 AS median,
       round_even(stddev_samp(t) * 100, 0) / 100 AS std,
       round_even(min(t) * 100, 0) / 100 AS min,
       round_even(max(t) * 100, 0) / 100 AS max
FROM v
"""

DIFFICULTY_TIME_BOX_STATS_SQL = duckdb_box_sql(
    f"SELECT difficulty_level AS g, {_TIME_SQL} AS x FROM pipeline_runs", "difficulty_level"
)

RUNS_LOAD_SQL = f"""
SELECT run_id, problem_id, strptime("timestamp", '%Y-%m-%dT%H:%M:%S') AS "timestamp", topic, difficulty_level,
       model_version, {duckdb_number("problem_length_words")} AS problem_length_words, equation_count,
       CASE WHEN isnan(extraction_time_ms) THEN NULL ELSE extraction_time_ms END AS extraction_time_ms,
       CASE WHEN isnan(embedding_time_ms) THEN NULL ELSE embedding_time_ms END AS embedding_time_ms,
       CASE WHEN isnan(solver_time_ms) THEN NULL ELSE solver_time_ms END AS solver_time_ms,
       {_TIME_SQL} AS total_pipeline_time_ms, text_cleaning_success, equation_extraction_success, embedding_success,
       solver_success, error_occurred, error_type
FROM pipeline_runs
"""

TOPIC_TIME_BOX_STATS_SQL = duckdb_box_sql(
    duckdb_trimmed_sql(f"SELECT topic AS g, {_TIME_SQL} AS x FROM pipeline_runs", upper_only=True), "topic"
)

LENGTH_TIME_SCATTER_SQL = f"""
SELECT run_id, x, y FROM (SELECT run_id, {duckdb_number("problem_length_words")} AS x, {_TIME_SQL} AS y FROM pipeline_runs)
WHERE x IS NOT NULL AND y IS NOT NULL
"""

LENGTH_TIME_REGRESSION_SQL = f"""
WITH v AS (SELECT {duckdb_number("problem_length_words")} AS g, {_TIME_SQL} AS x FROM pipeline_runs),
k AS ({duckdb_trimmed_sql("SELECT g, x FROM v WHERE g IS NOT NULL")}),
f AS (SELECT CASE WHEN regr_count(x, g) >= 2 AND regr_sxx(x, g) > 0 AND regr_syy(x, g) > 0 THEN regr_r2(x, g) END AS r2,
             CASE WHEN regr_count(x, g) >= 2 AND regr_sxx(x, g) > 0 THEN regr_slope(x, g) END AS b,
             CASE WHEN regr_count(x, g) >= 2 AND regr_sxx(x, g) > 0 THEN regr_intercept(x, g) END AS a,
             CAST(count(*) AS BIGINT) AS n_rows FROM k)
SELECT round_even(r2 * 10000, 0) / 10000 AS r_squared, round_even(b * 10000, 0) / 10000 AS coefficient,
       round_even(a * 100, 0) / 100 AS intercept, n_rows,
       'Pipeline Time = ' || printf('%.2f', a) || CASE WHEN b < 0 THEN ' - ' ELSE ' + ' END || printf('%.4f', abs(b))
       || ' * Problem Length' AS equation
FROM f
"""

def _duckdb_run_number(c: str) -> str:
    if c in RUNS_DOUBLE_TEXT:
        return duckdb_number(c)
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


TIMING_CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
            THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS r,
       CAST(regr_count(y, x) AS BIGINT) AS n_pairs
FROM (SELECT {_duckdb_run_number(a)} AS x, {_duckdb_run_number(b)} AS y FROM pipeline_runs)"""
    for i, a in enumerate(TIMING_COLUMNS)
    for b in TIMING_COLUMNS[i + 1 :]
)

RUN_TIME_ANOVA_SQL = f"""
WITH v AS (SELECT difficulty_level AS g, {_TIME_SQL} AS x FROM pipeline_runs),
grp AS (SELECT g, count(x) AS ng, avg(x) AS mg, var_pop(x) AS vg FROM v WHERE g IS NOT NULL AND x IS NOT NULL GROUP BY g),
tot AS (SELECT count(*) AS k, sum(ng) AS n, sum(ng * mg) / sum(ng) AS grand, sum(ng * vg) AS ssw FROM grp),
m AS (SELECT tot.k, tot.n, tot.ssw, (SELECT sum(ng * (mg - tot.grand) * (mg - tot.grand)) FROM grp) AS ssb FROM tot),
f AS (SELECT k, n, ssb, ssw, CASE WHEN k - 1 <= 0 OR n - k <= 0 THEN NULL WHEN ssw = 0 AND ssb > 0 THEN 'inf'::DOUBLE
                                 WHEN ssw = 0 THEN NULL ELSE (ssb / (k - 1)) / (ssw / (n - k)) END AS fs FROM m),
pv AS (SELECT *, CASE WHEN fs IS NULL THEN NULL WHEN isinf(fs) THEN 0.0
                      ELSE {duckdb_beta_tail_sql("((n - k) / 2.0)", "((k - 1) / 2.0)", "((n - k) / ((n - k) + (k - 1) * fs))")} END AS p
       FROM f)
SELECT round_even(fs * 10000, 0) / 10000 AS f_statistic, round_even(p * 1000000, 0) / 1000000 AS p_value,
       CAST(k - 1 AS INTEGER) AS df_between, CAST(n - k AS INTEGER) AS df_within, coalesce(p < 0.05, false) AS significant
FROM pv
"""
