"""Problem-catalogue analysis: what makes a problem hard or slow to solve?

Each function takes the typed catalogue (see ``sources.tables.type_problem_bank``);
revision rows count like any other row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tutorscope.functions.columns import round_half_even
from tutorscope.operators.distribution import histogram
from tutorscope.operators.hypothesis import between_groups, finish_anova, group_moments
from tutorscope.operators.profile import ordered_counts, value_counts
from tutorscope.operators.quantiles import box_stats, grouped_quantiles, iqr_trim
from tutorscope.operators.regression import fit_ols, linear_prediction, r_squared
from tutorscope.operators.split import seeded_split
from tutorscope.plans.common import (
    date_range,
    duckdb_beta_tail_sql,
    duckdb_box_sql,
    duckdb_histogram_sql,
    duckdb_number,
    duckdb_trimmed_sql,
    findings_frame,
    grade,
    headline_frame,
    one_row,
)
from tutorscope.sources.store import commit_run, new_run_id, published, reliable_checkpoint, shared_folder, stage_table
from tutorscope.sources.tables import load_problem_bank, table_path

TIME = "avg_solving_time_seconds"
SUCCESS = "success_rate"
COMPLEXITY = "equation_complexity_score"
FEATURES = ["difficulty_level", "equation_complexity_score", "problem_length_words", "equation_count"]
# Names of the regression terms in the printed equation, in feature order.
TERM_NAMES = ["Difficulty", "Complexity", "Length", "Equations"]
SEED = 42
KEY = ["problem_id", "last_updated"]


def overview(bank: DataFrame) -> DataFrame:
    """Rows, topics, mean success %, solving time, complexity and verified share %."""
    return bank.agg(
        F.count(F.lit(1)).alias("total_problems"),
        F.count_distinct("topic").alias("unique_topics"),
        round_half_even(F.avg(SUCCESS) * 100, 2).alias("avg_success_rate"),
        round_half_even(F.avg(TIME), 2).alias("avg_solving_time"),
        round_half_even(F.avg(COMPLEXITY), 2).alias("avg_complexity"),
        round_half_even(F.count_if(F.col("verified_by_human")) * 100.0 / F.count(F.lit(1)), 2).alias(
            "verified_percentage"
        ),
    )


def catalogue_counts(bank: DataFrame) -> DataFrame:
    """Frequencies of topic, difficulty level and source."""
    return value_counts(bank, ["topic", "difficulty_level", "source"])


def complexity_success_trend(bank: DataFrame, points: int = 100) -> DataFrame:
    """Least-squares line of success rate on complexity at evenly spaced complexities."""
    pairs = bank.where(F.col(COMPLEXITY).isNotNull() & F.col(SUCCESS).isNotNull())
    ok = (F.regr_count(SUCCESS, COMPLEXITY) >= 2) & (F.regr_sxx(SUCCESS, COMPLEXITY) > 0)
    fit = pairs.agg(
        F.when(ok, F.regr_slope(SUCCESS, COMPLEXITY)).alias("slope"),
        F.when(ok, F.regr_intercept(SUCCESS, COMPLEXITY)).alias("intercept"),
        F.min(COMPLEXITY).alias("_mn"),
        F.max(COMPLEXITY).alias("_mx"),
    ).where(F.col("slope").isNotNull())
    grid = fit.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("_mn") + F.col("point") * (F.col("_mx") - F.col("_mn")) / (points - 1)
    return grid.select(
        F.col("point").cast("int").alias("point"),
        x.alias("x"),
        (F.col("intercept") + F.col("slope") * x).alias("y_fit"),
        "slope",
        "intercept",
    )


def solving_time_notched_box(bank: DataFrame) -> DataFrame:
    """Notched box figures of trimmed solving time per difficulty level."""
    return box_stats(iqr_trim(bank, TIME), TIME, ["difficulty_level"], with_mean=True, with_notch=True)


def trimmed_solving_time(bank: DataFrame) -> DataFrame:
    """Mean trimmed solving time per difficulty level."""
    return (
        iqr_trim(bank, TIME)
        .where(F.col("difficulty_level").isNotNull())
        .groupBy("difficulty_level")
        .agg(F.avg(TIME).alias("avg_solving_time"))
    )


def topic_difficulty_pivot(bank: DataFrame) -> DataFrame:
    """Mean success rate per (topic, difficulty) over cells that have data."""
    return (
        bank.where(F.col("topic").isNotNull() & F.col("difficulty_level").isNotNull() & F.col(SUCCESS).isNotNull())
        .groupBy("topic", "difficulty_level")
        .agg(F.avg(SUCCESS).alias("avg_success_rate"))
    )


def success_rate_histogram(bank: DataFrame, bins: int = 25) -> DataFrame:
    """Equal-width bins of success rate with the mean and median repeated on each bin."""
    hist = histogram(bank, [SUCCESS], bins).drop("column_name")
    marks = one_row(
        grouped_quantiles(bank, SUCCESS, [], [0.5], ["median_value"], extra_aggs=[F.avg(SUCCESS).alias("mean_value")])
    )
    return hist.select(
        "bin",
        "bin_lo",
        "bin_hi",
        "bin_center",
        "count",
        F.lit(marks["mean_value"]).cast("double").alias("mean_value"),
        F.lit(marks["median_value"]).cast("double").alias("median_value"),
    )


def catalogue_ordered_counts(bank: DataFrame) -> DataFrame:
    """Frequencies of grade level and complexity score in ascending key order."""
    return ordered_counts(bank, ["grade_level", COMPLEXITY])


def complexity_success_scatter(bank: DataFrame) -> DataFrame:
    """Complete (complexity, success) pairs tagged by difficulty level."""
    return bank.where(F.col(COMPLEXITY).isNotNull() & F.col(SUCCESS).isNotNull()).select(
        "problem_id", "last_updated", "difficulty_level", F.col(COMPLEXITY).alias("x"), F.col(SUCCESS).alias("y")
    )


def solving_time_anova(bank: DataFrame) -> DataFrame:
    """ANOVA of solving time across difficulty levels, with two effect sizes.

    ``eta_squared`` weights each level by all its rows (missing times included);
    ``eta_squared_textbook`` by its values, which equals SSB/SST.
    """
    levels = bank.where(F.col("difficulty_level").isNotNull()).groupBy("difficulty_level").agg(
        F.count(F.lit(1)).alias("n_all"), *group_moments(TIME)
    )
    with_values = levels.where(F.col("ng") > 0)
    everything = Window.partitionBy()
    grand = F.sum(F.col("ng") * F.col("mg")).over(everything) / F.sum("ng").over(everything)
    moments = with_values.select("*", grand.alias("grand")).agg(
        F.count(F.lit(1)).alias("k"),
        F.coalesce(F.sum("ng"), F.lit(0)).alias("n"),
        between_groups("ng").alias("ssb"),
        F.sum(F.col("ng") * F.col("vg")).alias("ssw"),
        between_groups("n_all").alias("ssb_all"),
    )
    a = finish_anova(moments)
    sst = F.col("ssb") + F.col("ssw")
    return a.select(
        round_half_even("f_statistic", 4).alias("f_statistic"),
        round_half_even("p_value", 6).alias("p_value"),
        "df_between",
        "df_within",
        F.coalesce(F.col("p_value") < 0.05, F.lit(False)).alias("significant"),
        round_half_even(F.when(sst == 0, F.lit(0.0)).otherwise(F.col("ssb_all") / sst), 4).alias("eta_squared"),
        round_half_even(F.when(sst == 0, F.lit(0.0)).otherwise(F.col("ssb") / sst), 4).alias("eta_squared_textbook"),
    )


def model_rows(bank: DataFrame) -> DataFrame:
    """Catalogue rows complete in the response and all four features."""
    return bank.na.drop(subset=[TIME, *FEATURES]).select(*KEY, *FEATURES, TIME)


def split_rows(bank: DataFrame) -> DataFrame:
    """Seeded 70/30 split of the complete rows: ``(problem_id, last_updated, split)``."""
    return seeded_split(model_rows(bank).select(*KEY), 0.3, SEED).select(*KEY, "split")


def solving_time_model(bank: DataFrame) -> dict:
    """Split, fit OLS on the training rows, and predict every split row."""
    rows = model_rows(bank)
    split = reliable_checkpoint(rows.join(split_rows(bank), KEY))
    coefs, intercept, n = fit_ols(split.where(F.col("split") == "train"), FEATURES, TIME)
    predicted = split.select(
        *KEY, "split", F.col(TIME).alias("actual"), linear_prediction(FEATURES, coefs, intercept).alias("predicted")
    )
    return {"split": split, "coefficients": coefs, "intercept": intercept, "predictions": predicted}


def coefficients_table(spark: SparkSession, model: dict) -> DataFrame:
    """``(feature, coefficient, equation)``: four features, then the intercept."""
    coefs, a = model["coefficients"], model["intercept"]
    equation = f"Time = {a:.2f}" + "".join(
        f" {'-' if b < 0 else '+'} {abs(b):.2f}×{name}" for b, name in zip(coefs, TERM_NAMES)
    )
    rows = [(f, float(b), equation) for f, b in zip(FEATURES, coefs)] + [("intercept", float(a), equation)]
    return spark.createDataFrame(rows, "feature string, coefficient double, equation string")


def predictions_table(model: dict) -> DataFrame:
    """Actual and predicted time per split row with the joint test-row range."""
    pred = model["predictions"]
    test = pred.where(F.col("split") == "test").agg(
        F.least(F.min("actual"), F.min("predicted")).alias("range_min"),
        F.greatest(F.max("actual"), F.max("predicted")).alias("range_max"),
    )
    r = one_row(test)
    return pred.select("*", F.lit(r["range_min"]).cast("double").alias("range_min"), F.lit(r["range_max"]).cast("double").alias("range_max"))


def metrics_table(model: dict) -> DataFrame:
    """Train and test R², test MAE and RMSE, and split sizes."""
    pred = model["predictions"]
    tr = F.col("split") == "train"
    te = F.col("split") == "test"
    g = pred.groupBy("split").agg(
        r_squared("actual", "predicted").alias("r2"),
        F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("mae"),
        F.sqrt(F.avg((F.col("actual") - F.col("predicted")) ** 2)).alias("rmse"),
        F.count(F.lit(1)).alias("n"),
    )
    one = g.agg(
        F.max(F.when(tr, F.col("r2"))).alias("_r2_train"),
        F.max(F.when(te, F.col("r2"))).alias("_r2_test"),
        F.max(F.when(te, F.col("mae"))).alias("_mae"),
        F.max(F.when(te, F.col("rmse"))).alias("_rmse"),
        F.coalesce(F.max(F.when(tr, F.col("n"))), F.lit(0)).alias("train_size"),
        F.coalesce(F.max(F.when(te, F.col("n"))), F.lit(0)).alias("test_size"),
    )
    return one.select(
        round_half_even("_r2_train", 4).alias("r2_train"),
        round_half_even("_r2_test", 4).alias("r2_test"),
        round_half_even("_mae", 2).alias("mae"),
        round_half_even("_rmse", 2).alias("rmse"),
        F.col("train_size").cast("long").alias("train_size"),
        F.col("test_size").cast("long").alias("test_size"),
    )


def feature_ranking(spark: SparkSession, model: dict) -> DataFrame:
    """Features ranked by |coefficient|, ties in feature order; rank 1 is the top feature."""
    order = sorted(range(len(FEATURES)), key=lambda i: (-abs(model["coefficients"][i]), i))
    rows = []
    for rank, i in enumerate(order, start=1):
        b = model["coefficients"][i]
        rows.append((rank, FEATURES[i], float(round(b, 4)) if b == b else None, rank == 1))
    df = spark.createDataFrame(rows, "rank int, feature string, coefficient double, is_top boolean")
    return df.select("rank", "feature", round_half_even(F.col("coefficient"), 4).alias("coefficient"), "is_top")


def insights(spark: SparkSession, ov, anova, metrics) -> DataFrame:
    """Six findings on success, time, complexity, difficulty effect, fit and verification."""
    s = ov["avg_success_rate"]
    p = anova["p_value"]
    return findings_frame(
        spark,
        [
            (1, "success_rate", grade(s, [(70, "High"), (50, "Moderate")], "Low"), s, f"Mean success rate is {s}%."),
            (2, "solving_time", None, ov["avg_solving_time"], f"Mean solving time is {ov['avg_solving_time']} s."),
            (3, "complexity", None, ov["avg_complexity"], f"Mean equation complexity is {ov['avg_complexity']} of 10."),
            (4, "difficulty_effect", grade(p, [(0.05, "Confirmed")], "Unclear", below=True), p,
             f"ANOVA of solving time across difficulty levels gives p = {p}."),
            (5, "model_fit", None, metrics["r2_test"], f"The solving-time model explains R² = {metrics['r2_test']} on held-out rows."),
            (6, "verification", None, ov["verified_percentage"], f"{ov['verified_percentage']}% of catalogue rows are human-verified."),
        ],
    )


def problem_bank_report(spark: SparkSession, raw_path: str, out_root: str, run_id: str | None = None) -> DataFrame:
    """Whole catalogue analysis, stored as result tables under ``out_root``."""
    run_id = run_id or new_run_id()
    bank = spark.read.parquet(stage_table(load_problem_bank(spark, raw_path), out_root, "problem_bank_typed", run_id))
    model = solving_time_model(bank)
    tables = {
        "problem_bank_overview": overview(bank),
        "problem_bank_date_range": date_range(bank, "last_updated", "problem_bank"),
        "problem_bank_value_counts": catalogue_counts(bank),
        "complexity_success_trend": complexity_success_trend(bank),
        "solving_time_notched_box": solving_time_notched_box(bank),
        "trimmed_solving_time_by_difficulty": trimmed_solving_time(bank),
        "topic_difficulty_pivot": topic_difficulty_pivot(bank),
        "success_rate_histogram": success_rate_histogram(bank),
        "problem_bank_ordered_counts": catalogue_ordered_counts(bank),
        "solving_time_anova": solving_time_anova(bank),
        "train_test_split": model["split"].select(*KEY, "split"),
        "solving_time_regression": coefficients_table(spark, model),
        "regression_predictions": predictions_table(model),
        "regression_metrics": metrics_table(model),
        "feature_ranking": feature_ranking(spark, model),
    }
    stored = {name: spark.read.parquet(stage_table(df, out_root, name, run_id)) for name, df in tables.items()}
    ov = one_row(stored["problem_bank_overview"])
    dates = one_row(stored["problem_bank_date_range"])
    anova = one_row(stored["solving_time_anova"])
    metrics = one_row(stored["regression_metrics"])
    top = stored["feature_ranking"].where(F.col("is_top")).first()
    found = insights(spark, ov, anova, metrics)
    stage_table(found, out_root, "problem_bank_insights", run_id)
    items = [("overview", c, ov[c]) for c in stored["problem_bank_overview"].columns]
    items += [("overview", "start_date", dates["start_date"]), ("overview", "end_date", dates["end_date"])]
    items += [("hypothesis", c, anova[c]) for c in stored["solving_time_anova"].columns]
    items += [("regression", c, metrics[c]) for c in stored["regression_metrics"].columns]
    items += [("regression", "top_feature", top["feature"] if top else None)]
    items += [("insights", r["finding"], r["value"]) for r in found.collect()]
    commit_run(spark, out_root, ["problem_bank_typed", *tables, "problem_bank_insights"], run_id, "problem_bank")
    return headline_frame(spark, items)


def bank_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed problem catalogue of a data folder."""
    return load_problem_bank(spark, table_path(data_dir, "problem_bank"))


def problem_bank_load_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalogue: declared schema, coerced numbers, strict dates, all rows; stored for the reports."""
    return published(bank_at(spark, data_dir), "problem_bank_typed")


def problem_bank_overview_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline catalogue figures of a data folder."""
    return overview(bank_at(spark, data_dir))


def problem_bank_value_counts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic, difficulty and source frequencies of a data folder."""
    return catalogue_counts(bank_at(spark, data_dir))


def complexity_success_trend_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success on complexity trend line of a data folder."""
    return complexity_success_trend(bank_at(spark, data_dir))


def solving_time_notched_box_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notched solving-time box figures per difficulty of a data folder."""
    return solving_time_notched_box(bank_at(spark, data_dir))


def trimmed_solving_time_by_difficulty_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed mean solving time per difficulty of a data folder."""
    return trimmed_solving_time(bank_at(spark, data_dir))


def topic_difficulty_pivot_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic by difficulty success pivot of a data folder."""
    return topic_difficulty_pivot(bank_at(spark, data_dir))


def success_rate_histogram_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success-rate histogram of a data folder."""
    return success_rate_histogram(bank_at(spark, data_dir))


def problem_bank_ordered_counts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered grade and complexity frequencies of a data folder."""
    return catalogue_ordered_counts(bank_at(spark, data_dir))


def complexity_success_scatter_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """(complexity, success) pairs of a data folder."""
    return complexity_success_scatter(bank_at(spark, data_dir))


def solving_time_anova_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solving-time ANOVA with effect sizes of a data folder."""
    return solving_time_anova(bank_at(spark, data_dir))


def train_test_split_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70/30 split of the modelled catalogue rows of a data folder."""
    return split_rows(bank_at(spark, data_dir))


def solving_time_regression_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solving-time regression coefficients of a data folder, stored."""
    return published(coefficients_table(spark, solving_time_model(bank_at(spark, data_dir))), "solving_time_regression")


def regression_predictions_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted solving times of a data folder."""
    return predictions_table(solving_time_model(bank_at(spark, data_dir)))


def regression_metrics_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solving-time regression metrics of a data folder."""
    return metrics_table(solving_time_model(bank_at(spark, data_dir)))


def feature_ranking_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression features ranked by coefficient magnitude of a data folder."""
    return feature_ranking(spark, solving_time_model(bank_at(spark, data_dir)))


def problem_bank_insights_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded catalogue findings of a data folder."""
    bank = bank_at(spark, data_dir)
    model = solving_time_model(bank)
    return insights(spark, one_row(overview(bank)), one_row(solving_time_anova(bank)), one_row(metrics_table(model)))


def problem_bank_report_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole catalogue report of a data folder, stored under the shared checkpoint folder."""
    return problem_bank_report(spark, table_path(data_dir, "problem_bank"), shared_folder(spark, "tutorscope", "results"))


# Check SQL: DuckDB statements of the catalogue aggregates over the raw table, compared with the queries by the tests.
TOPIC_DIFFICULTY_PIVOT_SQL = f"""
WITH v AS (SELECT topic, difficulty_level, {duckdb_number("success_rate")} AS s FROM problem_bank)
SELECT topic, difficulty_level, avg(s) AS avg_success_rate FROM v
WHERE topic IS NOT NULL AND difficulty_level IS NOT NULL AND s IS NOT NULL
GROUP BY topic, difficulty_level
"""

PROBLEM_BANK_OVERVIEW_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_problems,
       CAST(count(DISTINCT topic) AS BIGINT) AS unique_topics,
       round_even(avg({duckdb_number("success_rate")}) * 100 * 100, 0) / 100 AS avg_success_rate,
       round_even(avg({duckdb_number("avg_solving_time_seconds")}) * 100, 0) / 100 AS avg_solving_time,
       round_even(avg({duckdb_number("equation_complexity_score")}) * 100, 0) / 100 AS avg_complexity,
       round_even(count(CASE WHEN verified_by_human THEN 1 END) * 100.0 / count(*) * 100, 0) / 100 AS verified_percentage
FROM problem_bank
"""

_TIME_SQL = duckdb_number("avg_solving_time_seconds")
_SUCCESS_SQL = duckdb_number("success_rate")
_COMPLEXITY_SQL = duckdb_number("equation_complexity_score")

PROBLEM_BANK_LOAD_SQL = f"""
SELECT problem_id, topic, source, grade_level, difficulty_level, strptime(last_updated, '%Y-%m-%d') AS last_updated,
       {_COMPLEXITY_SQL} AS equation_complexity_score, problem_length_words, equation_count,
       {_TIME_SQL} AS avg_solving_time_seconds, {_SUCCESS_SQL} AS success_rate,
       {duckdb_number("avg_attempts_to_solve")} AS avg_attempts_to_solve, verified_by_human
FROM problem_bank
"""

PROBLEM_BANK_VALUE_COUNTS_SQL = """
SELECT 'topic' AS column_name, topic AS value, CAST(count(*) AS BIGINT) AS n FROM problem_bank WHERE topic IS NOT NULL GROUP BY topic
UNION ALL SELECT 'difficulty_level', CAST(difficulty_level AS VARCHAR), CAST(count(*) AS BIGINT) FROM problem_bank WHERE difficulty_level IS NOT NULL GROUP BY difficulty_level
UNION ALL SELECT 'source', source, CAST(count(*) AS BIGINT) FROM problem_bank WHERE source IS NOT NULL GROUP BY source
"""

COMPLEXITY_SUCCESS_TREND_SQL = f"""
WITH v AS (SELECT {_COMPLEXITY_SQL} AS x, {_SUCCESS_SQL} AS y FROM problem_bank),
f AS (SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, min(x) AS mn, max(x) AS mx
      FROM v WHERE x IS NOT NULL AND y IS NOT NULL HAVING regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0)
SELECT CAST(p.range AS INTEGER) AS point, mn + p.range * (mx - mn) / 99 AS x,
       intercept + slope * (mn + p.range * (mx - mn) / 99) AS y_fit, slope, intercept
FROM f, range(100) p
"""

SOLVING_TIME_NOTCHED_BOX_SQL = duckdb_box_sql(
    duckdb_trimmed_sql(f"SELECT difficulty_level AS g, {_TIME_SQL} AS x FROM problem_bank"),
    "difficulty_level",
    with_mean=True,
    with_notch=True,
)

TRIMMED_SOLVING_TIME_BY_DIFFICULTY_SQL = f"""
SELECT g AS difficulty_level, avg(x) AS avg_solving_time
FROM ({duckdb_trimmed_sql(f"SELECT difficulty_level AS g, {_TIME_SQL} AS x FROM problem_bank")})
WHERE g IS NOT NULL GROUP BY g
"""

SUCCESS_RATE_HISTOGRAM_SQL = f"""
WITH h AS ({duckdb_histogram_sql(f"SELECT {_SUCCESS_SQL} AS x FROM problem_bank", 25)}),
m AS (SELECT avg({_SUCCESS_SQL}) AS mean_value, quantile_cont({_SUCCESS_SQL}, 0.5) AS median_value FROM problem_bank)
SELECT h.*, m.mean_value, m.median_value FROM h, m
"""

PROBLEM_BANK_ORDERED_COUNTS_SQL = f"""
WITH c AS (SELECT 'grade_level' AS column_name, CAST(grade_level AS DOUBLE) AS value, CAST(count(*) AS BIGINT) AS n
           FROM problem_bank WHERE grade_level IS NOT NULL GROUP BY grade_level
           UNION ALL SELECT 'equation_complexity_score', v, CAST(count(*) AS BIGINT)
           FROM (SELECT {_COMPLEXITY_SQL} AS v FROM problem_bank) WHERE v IS NOT NULL GROUP BY v)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) AS INTEGER) AS ordinal, n FROM c
"""

COMPLEXITY_SUCCESS_SCATTER_SQL = f"""
SELECT problem_id, strptime(last_updated, '%Y-%m-%d') AS last_updated, difficulty_level, x, y
FROM (SELECT *, {_COMPLEXITY_SQL} AS x, {_SUCCESS_SQL} AS y FROM problem_bank) WHERE x IS NOT NULL AND y IS NOT NULL
"""

SOLVING_TIME_ANOVA_SQL = f"""
WITH v AS (SELECT difficulty_level AS g, {_TIME_SQL} AS x FROM problem_bank WHERE difficulty_level IS NOT NULL),
grp AS (SELECT g, count(x) AS ng, count(*) AS mall, avg(x) AS mg, var_pop(x) AS vg FROM v GROUP BY g HAVING count(x) > 0),
tot AS (SELECT count(*) AS k, sum(ng) AS n, sum(ng * mg) / sum(ng) AS grand, sum(ng * vg) AS ssw FROM grp),
m AS (SELECT tot.k, tot.n, tot.ssw, (SELECT sum(ng * (mg - tot.grand) * (mg - tot.grand)) FROM grp) AS ssb,
             (SELECT sum(mall * (mg - tot.grand) * (mg - tot.grand)) FROM grp) AS ssb_all FROM tot),
f AS (SELECT *, CASE WHEN k - 1 <= 0 OR n - k <= 0 THEN NULL WHEN ssw = 0 AND ssb > 0 THEN 'inf'::DOUBLE
                     WHEN ssw = 0 THEN NULL ELSE (ssb / (k - 1)) / (ssw / (n - k)) END AS fs FROM m),
pv AS (SELECT *, CASE WHEN fs IS NULL THEN NULL WHEN isinf(fs) THEN 0.0
                      ELSE {duckdb_beta_tail_sql("((n - k) / 2.0)", "((k - 1) / 2.0)", "((n - k) / ((n - k) + (k - 1) * fs))")} END AS p
       FROM f)
SELECT round_even(fs * 10000, 0) / 10000 AS f_statistic, round_even(p * 1000000, 0) / 1000000 AS p_value,
       CAST(k - 1 AS INTEGER) AS df_between, CAST(n - k AS INTEGER) AS df_within, coalesce(p < 0.05, false) AS significant,
       round_even(CASE WHEN ssb + ssw = 0 THEN 0.0 ELSE ssb_all / (ssb + ssw) END * 10000, 0) / 10000 AS eta_squared,
       round_even(CASE WHEN ssb + ssw = 0 THEN 0.0 ELSE ssb / (ssb + ssw) END * 10000, 0) / 10000 AS eta_squared_textbook
FROM pv
"""
