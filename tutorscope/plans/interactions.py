"""Learner-attempt analysis: what goes with a correct answer, and do hints help?

Each function takes the typed attempt table (see ``sources.tables.type_interactions``).
The accuracy classifier (``accuracy_model``) is fitted once per call and its
pieces feed several result tables.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tutorscope.functions.columns import round_half_even
from tutorscope.operators.classification import (
    binary_metrics,
    fit_logistic,
    log_loss,
    logistic_probability,
    roc_auc,
)
from tutorscope.operators.distribution import gaussian_density
from tutorscope.operators.hypothesis import pooled_ttest
from tutorscope.operators.profile import column_profile, numeric_summary, value_counts
from tutorscope.operators.quantiles import box_stats, iqr_trim
from tutorscope.operators.regression import trend_line
from tutorscope.operators.split import seeded_split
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
from tutorscope.sources.store import commit_run, new_run_id, published, reliable_checkpoint, stage_table
from tutorscope.sources.tables import load_interactions, table_path

ACC = "user_accuracy"
RT = "response_time_seconds"
# Fixed display orders of the heat map: day parts, then weekdays.
DAY_PARTS = ["morning", "afternoon", "evening", "night"]
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# Regularisation strengths tried by cross-validation, smallest first.
C_VALUES = [0.01, 0.1, 1.0, 10.0, 100.0]
SEED = 42
FOLDS = 5
MODEL_FEATURES = ["difficulty_level", "hint_used_binary"]
PROFILED = [
    "user_accuracy",
    "study_hours_per_week",
    "previous_math_score",
    "attempt_number",
    "response_time_seconds",
    "difficulty_level",
    "hint_used",
]
RANGED = ["study_hours_per_week", "previous_math_score", "response_time_seconds"]


def overview(inter: DataFrame) -> DataFrame:
    """Counts, distinct learners and problems, mean accuracy %, response time, hint rate %, confidence."""
    return inter.agg(
        F.count(F.lit(1)).alias("total_interactions"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("problem_id").alias("unique_problems"),
        round_half_even(F.avg(ACC) * 100, 2).alias("avg_accuracy"),
        round_half_even(F.avg(RT), 2).alias("avg_response_time"),
        round_half_even(F.count_if(F.col("hint_used") == "yes") * 100.0 / F.count(F.lit(1)), 2).alias(
            "hint_usage_rate"
        ),
        round_half_even(F.avg("confidence_rating"), 2).alias("avg_confidence"),
    )


def response_summary(inter: DataFrame) -> DataFrame:
    """Mean, median, sample deviation, min and max of response time."""
    return numeric_summary(inter, RT)


def attempt_counts(inter: DataFrame) -> DataFrame:
    """Frequencies of topic, grade level, time of day and hint answer."""
    return value_counts(inter, ["topic", "grade_level", "time_of_day", "hint_used"])


def study_hours_trend(inter: DataFrame) -> DataFrame:
    """Least-squares line of accuracy on weekly study hours."""
    return inter.agg(*trend_line("study_hours_per_week", ACC))


def time_day_heatmap(inter: DataFrame) -> DataFrame:
    """Mean accuracy per (day part, weekday) on the fixed orders; unseen cells are 0.

    The weekdays shown are those seen in rows with a known day part.
    """
    known = inter.where(F.col("time_of_day").isNotNull() & F.col("day_of_week").isin(WEEKDAYS))
    cells = known.groupBy("time_of_day", "day_of_week").agg(
        F.avg(ACC).alias("_avg"), F.count(F.lit(1)).alias("_rows")
    )
    parts = F.array(*[F.struct(F.lit(p).alias("time_of_day"), F.lit(i + 1).alias("row_order")) for i, p in enumerate(DAY_PARTS)])
    days = known.select("day_of_week").distinct()
    grid = days.select(
        "day_of_week",
        (F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("day_of_week"))).cast("int").alias("col_order"),
        F.inline(parts),
    )
    out = grid.join(cells, ["time_of_day", "day_of_week"], "left")
    return out.select(
        "time_of_day",
        "day_of_week",
        F.col("row_order").cast("int").alias("row_order"),
        "col_order",
        F.when(F.col("_rows").isNull(), F.lit(0.0)).otherwise(F.col("_avg")).alias("avg_accuracy"),
    )


def trimmed(inter: DataFrame) -> DataFrame:
    """Attempts whose response time lies within whole-table Tukey fences."""
    return iqr_trim(inter, RT)


def response_violin(inter: DataFrame) -> DataFrame:
    """Density curves and quartiles of trimmed response time per difficulty level."""
    return gaussian_density(trimmed(inter), RT, "difficulty_level")


def trimmed_response_by_difficulty(inter: DataFrame) -> DataFrame:
    """Mean trimmed response time per difficulty level."""
    return (
        trimmed(inter)
        .where(F.col("difficulty_level").isNotNull())
        .groupBy("difficulty_level")
        .agg(F.avg(RT).alias("avg_response_time"))
    )


def hint_impact(inter: DataFrame) -> DataFrame:
    """Mean accuracy and response time per recorded hint answer (exact text)."""
    return (
        inter.where(F.col("hint_used").isNotNull())
        .groupBy("hint_used")
        .agg(F.avg(ACC).alias("avg_accuracy"), F.avg(RT).alias("avg_response_time"))
    )


def grade_topic_pivot(inter: DataFrame) -> DataFrame:
    """Mean accuracy per (grade, topic) over the observed grid; unseen cells are 0.

    The grid pairs every grade seen with a known topic with every topic seen
    with a known grade; its labels are the pivot's row and column headers.
    """
    cells = (
        inter.where(F.col("grade_level").isNotNull() & F.col("topic").isNotNull())
        .groupBy("grade_level", "topic")
        .agg(F.avg(ACC).alias("_avg"), F.count(F.lit(1)).alias("_rows"))
    )
    grades = [r["grade_level"] for r in cells.select("grade_level").distinct().collect()]
    every_grade = F.array(*map(F.lit, grades)).cast("array<int>")
    grid = cells.select("topic").distinct().select(F.explode(every_grade).alias("grade_level"), "topic")
    return grid.join(cells, ["grade_level", "topic"], "left").select(
        "grade_level",
        "topic",
        F.when(F.col("_rows").isNull(), F.lit(0.0)).otherwise(F.col("_avg")).alias("avg_accuracy"),
    )


def confidence_calibration(inter: DataFrame) -> DataFrame:
    """Mean accuracy and scored attempts per confidence rating."""
    return (
        inter.where(F.col("confidence_rating").isNotNull())
        .groupBy("confidence_rating")
        .agg(F.avg(ACC).alias("avg_accuracy"), F.count(ACC).alias("n"))
    )


def column_quality(inter: DataFrame) -> DataFrame:
    """Presence, non-null counts and ranges of the columns the model and tests use."""
    return column_profile(inter, PROFILED, RANGED)


def accuracy_by_hint_box(inter: DataFrame) -> DataFrame:
    """Notched box figures of accuracy without and with a hint."""
    grouped = inter.select(
        F.when(F.col("hint_used") == "no", F.lit("No Hint"))
        .when(F.col("hint_used") == "yes", F.lit("Hint Used"))
        .alias("group_name"),
        ACC,
    )
    return box_stats(grouped, ACC, ["group_name"], with_mean=True, with_notch=True)


def hint_ttest(inter: DataFrame) -> DataFrame:
    """Pooled-variance t-test of accuracy, hint 'yes' against hint 'no'."""
    t = pooled_ttest(inter, ACC, F.col("hint_used") == "yes", F.col("hint_used") == "no")
    return t.select(
        round_half_even("t", 4).alias("t_statistic"),
        round_half_even("p", 6).alias("p_value"),
        "df",
        round_half_even("m1", 4).alias("mean_with_hint"),
        round_half_even("m2", 4).alias("mean_without_hint"),
        round_half_even(F.abs(F.col("m1") - F.col("m2")), 4).alias("difference"),
        F.coalesce(F.col("p") < 0.05, F.lit(False)).alias("significant"),
    )


def hint_effect_by_grade(inter: DataFrame) -> DataFrame:
    """Accuracy with and without a hint within each grade level: where do hints help?

    Only exact 'yes' and 'no' answers count. A level with answers of one kind has
    its mean, but no effect and no test.
    """
    known = inter.where(F.col("grade_level").isNotNull() & F.col("hint_used").isin("yes", "no"))
    t = pooled_ttest(known, ACC, F.col("hint_used") == "yes", F.col("hint_used") == "no", by=["grade_level"])
    return t.select(
        "grade_level",
        F.col("n1").alias("n_with"),
        F.col("n2").alias("n_without"),
        round_half_even("m1", 4).alias("mean_with_hint"),
        round_half_even("m2", 4).alias("mean_without_hint"),
        round_half_even(F.col("m1") - F.col("m2"), 4).alias("effect"),
        round_half_even("t", 4).alias("t_statistic"),
        F.col("df").cast("long").alias("df"),
        round_half_even("p", 6).alias("p_value"),
        F.coalesce(F.col("p") < 0.05, F.lit(False)).alias("significant"),
    )


def study_hours_scatter(inter: DataFrame) -> DataFrame:
    """The (weekly study hours, accuracy) pairs behind the trend line, per attempt."""
    return inter.dropna(subset=["study_hours_per_week", ACC]).select(
        "interaction_id", F.col("study_hours_per_week").alias("x"), F.col(ACC).alias("y")
    )


def learner_progress(inter: DataFrame) -> DataFrame:
    """Each learner's accuracy per active month, beside the active month before and all so far.

    Re-delivered attempts count once. Attempts are added up per month first, so the
    windows hold one row per learner and month however active the learner is.
    """
    months = (
        inter.dropDuplicates(["interaction_id"])
        .groupBy("user_id", F.date_format("timestamp", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("attempts"), F.sum(ACC).alias("_points"), F.count(ACC).alias("_scored"))
        .withColumn("accuracy", F.try_divide("_points", "_scored"))
    )
    in_order = Window.partitionBy("user_id").orderBy("month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select(
        "user_id",
        "month",
        "attempts",
        "accuracy",
        F.lag("accuracy").over(in_order).alias("previous_accuracy"),
        F.try_divide(F.sum("_points").over(so_far), F.sum("_scored").over(so_far)).alias("accuracy_so_far"),
    )


def model_features(inter: DataFrame) -> DataFrame:
    """Fully scored attempts (accuracy exactly 0 or 1) with difficulty and a hint flag.

    Missing difficulty becomes 0 and any hint answer other than 'yes' counts as no.
    """
    missing = [c for c in ("interaction_id", "difficulty_level", "hint_used", ACC) if c not in inter.columns]
    if missing:
        raise ValueError(f"model input lacks required columns {missing}")
    return inter.where(F.col(ACC).isin(0.0, 1.0)).select(
        "interaction_id",
        F.coalesce(F.col("difficulty_level"), F.lit(0)).cast("int").alias("difficulty_level"),
        F.when(F.col("hint_used") == "yes", 1).otherwise(0).cast("int").alias("hint_used_binary"),
        F.col(ACC).cast("int").alias("label"),
    )


def class_balance(features: DataFrame) -> DataFrame:
    """Rows per label and positives ÷ negatives (1.0 without negatives)."""
    one = features.agg(
        F.count_if(F.col("label") == 1).alias("n_positive"), F.count_if(F.col("label") == 0).alias("n_negative")
    )
    return one.select(
        "n_positive",
        "n_negative",
        F.when(F.col("n_negative") == 0, F.lit(1.0))
        .otherwise(round_half_even(F.col("n_positive") / F.col("n_negative"), 4))
        .alias("ratio"),
    )


def accuracy_model(inter: DataFrame) -> dict:
    """Split, scale, tune and fit the balanced logistic model of a correct attempt.

    Returns a dict with the split rows (``split``), scaled rows (``scaled``), the
    cross-validation table (``cv``), chosen ``c``, ``coefficients`` ([b0, b1, b2]),
    and test-row ``scored`` predictions. Only the split is materialised; tuning
    and fitting run on per-feature-vector counts.
    """
    spark = inter.sparkSession
    feats = model_features(inter)
    split = reliable_checkpoint(seeded_split(feats, 0.25, SEED, stratify="label", folds=FOLDS))
    mom = split.where(F.col("split") == "train").agg(
        *[F.avg(c).alias(f"m_{c}") for c in MODEL_FEATURES],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in MODEL_FEATURES],
    ).first()
    scale = {}
    for c in MODEL_FEATURES:
        mu = mom[f"m_{c}"] if mom[f"m_{c}"] is not None else 0.0
        sd = mom[f"s_{c}"]
        scale[c] = (float(mu), 1.0 if sd is None or sd == 0 else float(sd))
    z = {c: (F.col(c) - F.lit(scale[c][0])) / F.lit(scale[c][1]) for c in MODEL_FEATURES}
    scaled = split.select(
        "interaction_id",
        "split",
        "fold",
        z["difficulty_level"].alias("difficulty_z"),
        z["hint_used_binary"].alias("hint_z"),
        "label",
    )
    zf = ["difficulty_z", "hint_z"]
    train_counts = reliable_checkpoint(
        scaled.where(F.col("split") == "train").groupBy("fold", *zf, "label").agg(F.count(F.lit(1)).alias("cnt"))
    )
    cv_rows, best_c, final = _tune(spark, train_counts, zf)
    cv_table = spark.createDataFrame(
        [(float(c), auc, c == best_c) for c, auc in cv_rows], "c double, mean_auc double, chosen boolean"
    )
    scored = scaled.where(F.col("split") == "test").withColumn("p", logistic_probability(zf, final))
    scored = scored.withColumn("predicted", F.when(F.col("p") > 0.5, 1).otherwise(0))
    return {
        "split": split,
        "scaled": scaled,
        "cv": cv_table,
        "c": best_c,
        "coefficients": final,
        "scored": scored,
        "scale": scale,
    }


def _choose(cv_rows: list[tuple[float, float | None]]) -> float:
    """The C with the highest mean AUC after rounding to 12 places; ties go to the smaller C."""
    best_c, best = None, None
    for c, auc in sorted(cv_rows):
        score = None if auc is None or math.isnan(auc) else round(auc, 12)
        if score is not None and (best is None or score > best):
            best_c, best = c, score
    return C_VALUES[0] if best_c is None else best_c


def _tune(spark: SparkSession, train_counts: DataFrame, zf: list[str]) -> tuple[list[tuple[float, float | None]], float, list[float]]:
    """Mean AUC of every C over the folds, the chosen C, and the fit on all rows with it.

    ``train_counts`` has a row per fold, feature vector and label. A fold with one class has no AUC and is left out of the mean.
    """
    # Each fold's model trains on the other folds' rows.
    per_model = train_counts.select(
        F.explode(F.filter(F.sequence(F.lit(0), F.lit(FOLDS - 1)), lambda m: m != F.col("fold"))).alias("model"),
        *zf,
        "label",
        "cnt",
    )
    fits = fit_logistic(per_model, zf, "label", C_VALUES, model_col="model", count_col="cnt")
    coef_rows = [(float(c), int(m), *[float(b) for b in beta]) for (m, c), beta in fits.items()]
    coefs = spark.createDataFrame(coef_rows, "c double, fold int, b0 double, b1 double, b2 double")
    held = train_counts.join(coefs, "fold").withColumn(
        "_p", 1.0 / (1.0 + F.exp(-(F.col("b0") + F.col("b1") * F.col(zf[0]) + F.col("b2") * F.col(zf[1]))))
    )
    aucs = roc_auc(held, "label", "_p", by=["c", "fold"], count_col="cnt")
    means = {r["c"]: r["mean_auc"] for r in aucs.groupBy("c").agg(F.avg("auc").alias("mean_auc")).collect()}
    cv_rows = [(c, means.get(c)) for c in C_VALUES]
    best_c = _choose(cv_rows)
    near = [sum(b) / FOLDS for b in zip(*(beta for (_, c), beta in fits.items() if c == best_c))]
    final = fit_logistic(train_counts, zf, "label", [best_c], count_col="cnt", start=near).get((None, best_c), [0.0] * (1 + len(zf)))
    return cv_rows, best_c, final


def model_coefficients(spark: SparkSession, model: dict) -> DataFrame:
    """``(feature, coefficient, equation)`` of the fitted model on scaled features."""
    b0, b1, b2 = model["coefficients"]
    equation = f"Log-odds = {b0:.3f} + ({b1:.3f} × difficulty_level) + ({b2:.3f} × hint_used_binary)"
    rows = [("difficulty_level", b1, equation), ("hint_used_binary", b2, equation), ("intercept", b0, equation)]
    return spark.createDataFrame(rows, "feature string, coefficient double, equation string")


def classification_metrics(model: dict) -> DataFrame:
    """Held-out accuracy, precision, recall, F1 (4dp) and split sizes."""
    sizes = model["split"].agg(
        F.count_if(F.col("split") == "train").alias("train_size"),
        F.count_if(F.col("split") == "test").alias("test_size"),
    )
    m = model["scored"].agg(*binary_metrics("label", "predicted"))
    row_sizes = one_row(sizes)
    return m.select(
        *[round_half_even(c, 4).alias(c) for c in ("accuracy", "precision", "recall", "f1")],
        F.lit(row_sizes["train_size"]).cast("long").alias("train_size"),
        F.lit(row_sizes["test_size"]).cast("long").alias("test_size"),
    )


def auc_table(model: dict, digits: int | None = 4) -> DataFrame:
    """Exact test-row ROC AUC of the fitted model."""
    a = roc_auc(model["scored"], "label", "p")
    return a.select(round_half_even("auc", digits).alias("auc")) if digits is not None else a


def log_loss_table(model: dict) -> DataFrame:
    """Mean test-row log loss of the fitted model (4dp)."""
    return model["scored"].agg(round_half_even(log_loss("label", "p"), 4).alias("log_loss"))


def coefficient_effects(spark: SparkSession, model: dict) -> DataFrame:
    """Odds ratio, direction and strength label per feature."""
    _, b1, b2 = model["coefficients"]
    rows = []
    for feature, b in (("difficulty_level", b1), ("hint_used_binary", b2)):
        impact = "Strong" if abs(b) > 0.3 else "Moderate" if abs(b) > 0.15 else "Weak" if abs(b) > 0.05 else "Negligible"
        rows.append((feature, b, math.exp(b), "Positive" if b > 0 else "Negative", impact))
    return spark.createDataFrame(
        rows, "feature string, coefficient double, odds_ratio double, direction string, impact string"
    )


def top_predictors(spark: SparkSession, model: dict) -> DataFrame:
    """The most positive and most negative feature, 'None' when absent."""
    _, b1, b2 = model["coefficients"]
    feats = [("difficulty_level", b1), ("hint_used_binary", b2)]
    pos = [f for f in feats if f[1] > 0]
    neg = [f for f in feats if f[1] < 0]
    top_pos = max(pos, key=lambda f: f[1])[0] if pos else "None"
    top_neg = min(neg, key=lambda f: f[1])[0] if neg else "None"
    return spark.createDataFrame([(top_pos, top_neg)], "top_positive string, top_negative string")


def diagnostics(spark: SparkSession, auc: float | None, accuracy: float | None, t: float | None) -> DataFrame:
    """Warnings and grades from unrounded AUC, accuracy and the hint t statistic."""
    def known(v):
        return v is not None and not (isinstance(v, float) and math.isnan(v))

    row = (
        known(auc) and auc < 0.7,
        known(accuracy) and accuracy < 0.65,
        grade(auc, [(0.75, "Good"), (0.65, "Moderate")], "Weak"),
        known(t) and abs(t) > 2,
    )
    return spark.createDataFrame(
        [row], "low_auc_warning boolean, low_accuracy_warning boolean, auc_level string, large_t boolean"
    )


def insights(spark: SparkSession, ov, metrics, ttest) -> DataFrame:
    """Six graded findings on accuracy, model strength, hints, speed and confidence."""
    acc = ov["avg_accuracy"]
    model_acc = metrics["accuracy"]
    p = ttest["p_value"]
    if p is not None and p < 0.05:
        with_h, without_h = ttest["mean_with_hint"], ttest["mean_without_hint"]
        effect = "improves" if (with_h is not None and without_h is not None and with_h > without_h) else "reduces"
    else:
        effect = "No Hint Effect"
    rate = ov["hint_usage_rate"]
    rt = ov["avg_response_time"]
    conf = ov["avg_confidence"]
    return findings_frame(
        spark,
        [
            (1, "accuracy", grade(acc, [(80, "High"), (60, "Moderate")], "Low"), acc, f"Mean learner accuracy is {acc}%."),
            (2, "model_strength", grade(model_acc, [(0.3, "Strong")], "Weak"), model_acc,
             f"The difficulty-and-hint classifier reaches held-out accuracy {model_acc}."),
            (3, "hint_effect", effect, p, f"Hint t-test p-value is {p}."),
            (4, "hint_usage", grade(rate, [(50, "high engagement")], "low adoption"), rate, f"Hints are used on {rate}% of attempts."),
            (5, "response_time", grade(rt, [(200, "Quick")], "Longer", below=True), rt, f"Mean response time is {rt} s."),
            (6, "confidence", grade(conf, [(3.5, "high"), (2.5, "moderate")], "low"), conf, f"Mean confidence is {conf} of 5."),
        ],
    )


def interactions_report(spark: SparkSession, raw_path: str, out_root: str, run_id: str | None = None) -> DataFrame:
    """Whole learner-attempt analysis, stored as result tables under ``out_root``.

    The raw file is read and validated once into a typed table that every result
    reads. The model's split seed is stored with its coefficients. Returns the
    headline figures as ``(section, metric, value)``.
    """
    run_id = run_id or new_run_id()
    inter = spark.read.parquet(stage_table(load_interactions(spark, raw_path), out_root, "interactions_typed", run_id))
    model = accuracy_model(inter)
    tables = {
        "interactions_overview": overview(inter),
        "interactions_date_range": date_range(inter, "timestamp", "interactions"),
        "response_time_summary": response_summary(inter),
        "interactions_value_counts": attempt_counts(inter),
        "study_hours_trend": study_hours_trend(inter),
        "time_day_heatmap": time_day_heatmap(inter),
        "response_time_violin": response_violin(inter),
        "trimmed_response_by_difficulty": trimmed_response_by_difficulty(inter),
        "hint_impact": hint_impact(inter),
        "grade_topic_pivot": grade_topic_pivot(inter),
        "confidence_calibration": confidence_calibration(inter),
        "interactions_column_profile": column_quality(inter),
        "accuracy_by_hint_box": accuracy_by_hint_box(inter),
        "class_balance": class_balance(model_features(inter)),
        "hint_ttest": hint_ttest(inter),
        "logistic_cv_search": model["cv"],
        "accuracy_logistic_model": model_coefficients(spark, model).withColumn("seed", F.lit(SEED)),
        "classification_metrics": classification_metrics(model),
        "roc_auc": auc_table(model),
        "log_loss": log_loss_table(model),
        "coefficient_effects": coefficient_effects(spark, model),
        "top_predictors": top_predictors(spark, model),
    }
    stored = {name: spark.read.parquet(stage_table(df, out_root, name, run_id)) for name, df in tables.items()}
    ov = one_row(stored["interactions_overview"])
    dates = one_row(stored["interactions_date_range"])
    tt = one_row(stored["hint_ttest"])
    metrics = one_row(stored["classification_metrics"])
    raw_metrics = one_row(model["scored"].agg(*binary_metrics_raw()))
    raw_auc = one_row(auc_table(model, digits=None))["auc"]
    raw_t = one_row(pooled_ttest(inter, ACC, F.col("hint_used") == "yes", F.col("hint_used") == "no"))["t"]
    diag = diagnostics(spark, raw_auc, raw_metrics["accuracy"], raw_t)
    found = insights(spark, ov, metrics, tt)
    stage_table(diag, out_root, "model_diagnostics", run_id)
    stage_table(found, out_root, "interactions_insights", run_id)
    items = [("overview", c, ov[c]) for c in stored["interactions_overview"].columns]
    items += [("overview", "start_date", dates["start_date"]), ("overview", "end_date", dates["end_date"])]
    items += [("hypothesis", c, tt[c]) for c in stored["hint_ttest"].columns]
    items += [("model", c, metrics[c]) for c in stored["classification_metrics"].columns]
    items += [
        ("model", "auc", one_row(stored["roc_auc"])["auc"]),
        ("model", "log_loss", one_row(stored["log_loss"])["log_loss"]),
        ("model", "c", float(model["c"])),
    ]
    items += [("insights", r["finding"], r["level"]) for r in found.collect()]
    commit_run(spark, out_root, ["interactions_typed", *tables, "model_diagnostics", "interactions_insights"], run_id, "interactions")
    return headline_frame(spark, items)


def binary_metrics_raw():
    """Unrounded held-out accuracy aggregate (for the diagnostics)."""
    return [F.try_divide(F.count_if(F.col("label") == F.col("predicted")), F.count(F.lit(1))).alias("accuracy")]


def interactions_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed learner attempts of a data folder."""
    return load_interactions(spark, table_path(data_dir, "interactions"))


def interactions_load_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed learner attempts: declared schema, coerced numbers, strict times, all rows; stored for the reports."""
    return published(interactions_at(spark, data_dir), "interactions_typed")


def interactions_overview_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline attempt figures of a data folder."""
    return overview(interactions_at(spark, data_dir))


def interactions_value_counts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic, grade, day-part and hint frequencies of a data folder."""
    return attempt_counts(interactions_at(spark, data_dir))


def response_time_summary_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response-time distribution summary of a data folder."""
    return response_summary(interactions_at(spark, data_dir))


def study_hours_trend_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy on study hours trend line of a data folder."""
    return study_hours_trend(interactions_at(spark, data_dir))


def time_day_heatmap_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-part by weekday accuracy heat map of a data folder."""
    return time_day_heatmap(interactions_at(spark, data_dir))


def response_time_violin_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response-time density curves per difficulty of a data folder."""
    return response_violin(interactions_at(spark, data_dir))


def trimmed_response_by_difficulty_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed mean response time per difficulty of a data folder."""
    return trimmed_response_by_difficulty(interactions_at(spark, data_dir))


def hint_impact_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and response time per hint answer of a data folder."""
    return hint_impact(interactions_at(spark, data_dir))


def grade_topic_pivot_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade by topic accuracy pivot of a data folder."""
    return grade_topic_pivot(interactions_at(spark, data_dir))


def confidence_calibration_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per confidence rating of a data folder."""
    return confidence_calibration(interactions_at(spark, data_dir))


def interactions_column_profile_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality profile of the model and test columns of a data folder."""
    return column_quality(interactions_at(spark, data_dir))


def accuracy_by_hint_box_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notched accuracy box figures by hint use of a data folder."""
    return accuracy_by_hint_box(interactions_at(spark, data_dir))


def hint_ttest_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hint t-test of a data folder."""
    return hint_ttest(interactions_at(spark, data_dir))


def hint_effect_by_grade_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of hints per grade level of a data folder."""
    return hint_effect_by_grade(interactions_at(spark, data_dir))


def study_hours_scatter_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """(study hours, accuracy) pairs of a data folder."""
    return study_hours_scatter(interactions_at(spark, data_dir))


def learner_progress_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly progress of every learner of a data folder."""
    return learner_progress(interactions_at(spark, data_dir))


def model_feature_table_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy-model input rows of a data folder."""
    return model_features(interactions_at(spark, data_dir))


def class_balance_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label balance of the accuracy-model input of a data folder."""
    return class_balance(model_features(interactions_at(spark, data_dir)))


def stratified_split_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded stratified 75/25 split of the accuracy-model input of a data folder."""
    feats = model_features(interactions_at(spark, data_dir))
    return seeded_split(feats, 0.25, SEED, stratify="label").select("interaction_id", "label", "split")


def scaled_features_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised model features of both splits of a data folder."""
    model = accuracy_model(interactions_at(spark, data_dir))
    return model["scaled"].select("interaction_id", "split", "difficulty_z", "hint_z", "label")


def logistic_cv_search_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated choice of regularisation strength of a data folder."""
    return accuracy_model(interactions_at(spark, data_dir))["cv"]


def accuracy_logistic_model_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted accuracy-model coefficients of a data folder, stored with the chosen C and the split's seed."""
    model = accuracy_model(interactions_at(spark, data_dir))
    table = model_coefficients(spark, model)
    return published(table.withColumns({"c": F.lit(float(model["c"])), "seed": F.lit(SEED)}), "accuracy_logistic_model").select(*table.columns)


def classification_metrics_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out classification metrics of a data folder."""
    return classification_metrics(accuracy_model(interactions_at(spark, data_dir)))


def roc_auc_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ROC AUC of a data folder."""
    return auc_table(accuracy_model(interactions_at(spark, data_dir)))


def log_loss_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out log loss of a data folder."""
    return log_loss_table(accuracy_model(interactions_at(spark, data_dir)))


def coefficient_effects_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratios and effect labels of the accuracy model of a data folder."""
    return coefficient_effects(spark, accuracy_model(interactions_at(spark, data_dir)))


def top_predictors_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most positive and most negative accuracy-model feature of a data folder."""
    return top_predictors(spark, accuracy_model(interactions_at(spark, data_dir)))


def model_diagnostics_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model warnings and grades of a data folder."""
    inter = interactions_at(spark, data_dir)
    model = accuracy_model(inter)
    acc = one_row(model["scored"].agg(*binary_metrics_raw()))["accuracy"]
    auc = one_row(auc_table(model, digits=None))["auc"]
    t = one_row(pooled_ttest(inter, ACC, F.col("hint_used") == "yes", F.col("hint_used") == "no"))["t"]
    return diagnostics(spark, auc, acc, t)


def interactions_insights_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded learner-attempt findings of a data folder."""
    inter = interactions_at(spark, data_dir)
    model = accuracy_model(inter)
    return insights(spark, one_row(overview(inter)), one_row(classification_metrics(model)), one_row(hint_ttest(inter)))


def interactions_report_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole learner-attempt report of a data folder, stored under the shared checkpoint folder."""
    from tutorscope.sources.store import shared_folder

    return interactions_report(spark, table_path(data_dir, "interactions"), shared_folder(spark, "tutorscope", "results"))


_ACC_SQL = duckdb_number("user_accuracy")
_RT_SQL = duckdb_number("response_time_seconds")

# Check SQL: DuckDB statements of the attempt aggregates over the raw table, compared with the queries by the tests.
INTERACTIONS_OVERVIEW_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_interactions,
       CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users,
       CAST(count(DISTINCT problem_id) AS BIGINT) AS unique_problems,
       round_even(avg({_ACC_SQL}) * 100 * 100, 0) / 100 AS avg_accuracy,
       round_even(avg({_RT_SQL}) * 100, 0) / 100 AS avg_response_time,
       round_even(count(CASE WHEN hint_used = 'yes' THEN 1 END) * 100.0 / count(*) * 100, 0) / 100 AS hint_usage_rate,
       round_even(avg({duckdb_number("confidence_rating")}) * 100, 0) / 100 AS avg_confidence
FROM interactions
"""

HINT_IMPACT_SQL = f"""
SELECT hint_used, avg({_ACC_SQL}) AS avg_accuracy, avg({_RT_SQL}) AS avg_response_time
FROM interactions WHERE hint_used IS NOT NULL GROUP BY hint_used
"""

CONFIDENCE_CALIBRATION_SQL = f"""
WITH v AS (SELECT {duckdb_number("confidence_rating")} AS c, {_ACC_SQL} AS y FROM interactions)
SELECT c AS confidence_rating, avg(y) AS avg_accuracy, CAST(count(y) AS BIGINT) AS n
FROM v WHERE c IS NOT NULL GROUP BY c
"""

STUDY_HOURS_TREND_SQL = f"""
WITH v AS (SELECT {duckdb_number("study_hours_per_week")} AS x, {_ACC_SQL} AS y FROM interactions)
SELECT CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CAST(regr_count(y, x) AS BIGINT) AS n_pairs
FROM v
"""

_WEEKDAY_ROWS = ", ".join(f"('{d}', {i + 1})" for i, d in enumerate(WEEKDAYS))
_PART_ROWS = ", ".join(f"('{p}', {i + 1})" for i, p in enumerate(DAY_PARTS))

INTERACTIONS_LOAD_SQL = f"""
SELECT interaction_id, user_id, problem_id, strptime("timestamp", '%Y-%m-%dT%H:%M:%S') AS "timestamp", grade_level,
       topic, time_of_day, day_of_week, difficulty_level, hint_used, attempt_number,
       {duckdb_number("study_hours_per_week")} AS study_hours_per_week,
       {duckdb_number("previous_math_score")} AS previous_math_score, {_RT_SQL} AS response_time_seconds,
       {_ACC_SQL} AS user_accuracy, {duckdb_number("confidence_rating")} AS confidence_rating
FROM interactions
"""

INTERACTIONS_VALUE_COUNTS_SQL = """
SELECT 'topic' AS column_name, topic AS value, CAST(count(*) AS BIGINT) AS n FROM interactions WHERE topic IS NOT NULL GROUP BY topic
UNION ALL SELECT 'grade_level', CAST(grade_level AS VARCHAR), CAST(count(*) AS BIGINT) FROM interactions WHERE grade_level IS NOT NULL GROUP BY grade_level
UNION ALL SELECT 'time_of_day', time_of_day, CAST(count(*) AS BIGINT) FROM interactions WHERE time_of_day IS NOT NULL GROUP BY time_of_day
UNION ALL SELECT 'hint_used', hint_used, CAST(count(*) AS BIGINT) FROM interactions WHERE hint_used IS NOT NULL GROUP BY hint_used
"""

RESPONSE_TIME_SUMMARY_SQL = f"""
WITH v AS (SELECT {_RT_SQL} AS t FROM interactions)
SELECT round_even(avg(t) * 100, 0) / 100 AS mean, round_even(quantile_cont(t, 0.5) * 100, 0) / 100 AS median,
       round_even(stddev_samp(t) * 100, 0) / 100 AS std, round_even(min(t) * 100, 0) / 100 AS min,
       round_even(max(t) * 100, 0) / 100 AS max
FROM v
"""

TIME_DAY_HEATMAP_SQL = f"""
WITH v AS (SELECT time_of_day, day_of_week, {_ACC_SQL} AS y FROM interactions
           WHERE time_of_day IS NOT NULL AND day_of_week IN (SELECT d FROM (VALUES {_WEEKDAY_ROWS}) w(d, o))),
days AS (SELECT DISTINCT day_of_week FROM v),
parts AS (SELECT * FROM (VALUES {_PART_ROWS}) p(time_of_day, row_order)),
ords AS (SELECT * FROM (VALUES {_WEEKDAY_ROWS}) w(day_of_week, col_order)),
cells AS (SELECT time_of_day, day_of_week, avg(y) AS a, count(*) AS c FROM v GROUP BY time_of_day, day_of_week)
SELECT p.time_of_day, d.day_of_week, CAST(p.row_order AS INTEGER) AS row_order, CAST(o.col_order AS INTEGER) AS col_order,
       CASE WHEN cells.c IS NULL THEN 0.0 ELSE cells.a END AS avg_accuracy
FROM parts p CROSS JOIN days d JOIN ords o ON o.day_of_week = d.day_of_week
LEFT JOIN cells ON cells.time_of_day = p.time_of_day AND cells.day_of_week = d.day_of_week
"""

GRADE_TOPIC_PIVOT_SQL = f"""
WITH v AS (SELECT grade_level, topic, {_ACC_SQL} AS y FROM interactions),
g AS (SELECT DISTINCT grade_level FROM v WHERE topic IS NOT NULL AND grade_level IS NOT NULL),
t AS (SELECT DISTINCT topic FROM v WHERE grade_level IS NOT NULL AND topic IS NOT NULL),
c AS (SELECT grade_level, topic, avg(y) AS a, count(*) AS n FROM v
      WHERE grade_level IS NOT NULL AND topic IS NOT NULL GROUP BY grade_level, topic)
SELECT g.grade_level, t.topic, CASE WHEN c.n IS NULL THEN 0.0 ELSE c.a END AS avg_accuracy
FROM g CROSS JOIN t LEFT JOIN c ON c.grade_level = g.grade_level AND c.topic = t.topic
"""

TRIMMED_RESPONSE_BY_DIFFICULTY_SQL = f"""
SELECT g AS difficulty_level, avg(x) AS avg_response_time
FROM ({duckdb_trimmed_sql(f"SELECT difficulty_level AS g, {_RT_SQL} AS x FROM interactions")})
WHERE g IS NOT NULL GROUP BY g
"""

ACCURACY_BY_HINT_BOX_SQL = duckdb_box_sql(
    f"SELECT CASE WHEN hint_used = 'no' THEN 'No Hint' WHEN hint_used = 'yes' THEN 'Hint Used' END AS g, {_ACC_SQL} AS x FROM interactions",
    "group_name",
    with_mean=True,
    with_notch=True,
)

INTERACTIONS_COLUMN_PROFILE_SQL = f"""
WITH v AS (SELECT {_ACC_SQL} AS a, {duckdb_number("study_hours_per_week")} AS s, {duckdb_number("previous_math_score")} AS p,
                  attempt_number, {_RT_SQL} AS r, difficulty_level, hint_used FROM interactions),
t AS (SELECT CAST(count(*) AS BIGINT) AS total, count(a) AS na, count(s) AS ns, min(s) AS mins, max(s) AS maxs,
             count(p) AS np, min(p) AS minp, max(p) AS maxp, count(attempt_number) AS nt, count(r) AS nr,
             min(r) AS minr, max(r) AS maxr, count(difficulty_level) AS nd, count(hint_used) AS nh FROM v)
SELECT 1 AS ordinal, 'user_accuracy' AS column_name, true AS present, CAST(na AS BIGINT) AS non_null, total,
       CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM t
UNION ALL SELECT 2, 'study_hours_per_week', true, CAST(ns AS BIGINT), total, mins, maxs FROM t
UNION ALL SELECT 3, 'previous_math_score', true, CAST(np AS BIGINT), total, minp, maxp FROM t
UNION ALL SELECT 4, 'attempt_number', true, CAST(nt AS BIGINT), total, NULL, NULL FROM t
UNION ALL SELECT 5, 'response_time_seconds', true, CAST(nr AS BIGINT), total, minr, maxr FROM t
UNION ALL SELECT 6, 'difficulty_level', true, CAST(nd AS BIGINT), total, NULL, NULL FROM t
UNION ALL SELECT 7, 'hint_used', true, CAST(nh AS BIGINT), total, NULL, NULL FROM t
"""

MODEL_FEATURE_TABLE_SQL = f"""
SELECT interaction_id, CAST(coalesce(difficulty_level, 0) AS INTEGER) AS difficulty_level,
       CASE WHEN hint_used = 'yes' THEN 1 ELSE 0 END AS hint_used_binary, CAST(y AS INTEGER) AS label
FROM (SELECT *, {_ACC_SQL} AS y FROM interactions) WHERE y IN (0, 1)
"""

CLASS_BALANCE_SQL = f"""
WITH v AS (SELECT {_ACC_SQL} AS y FROM interactions)
SELECT CAST(count(CASE WHEN y = 1 THEN 1 END) AS BIGINT) AS n_positive, CAST(count(CASE WHEN y = 0 THEN 1 END) AS BIGINT) AS n_negative,
       CASE WHEN count(CASE WHEN y = 0 THEN 1 END) = 0 THEN 1.0
            ELSE round_even(count(CASE WHEN y = 1 THEN 1 END) / count(CASE WHEN y = 0 THEN 1 END) * 10000, 0) / 10000 END AS ratio
FROM v
"""

HINT_TTEST_SQL = f"""
WITH v AS (SELECT hint_used AS h, {_ACC_SQL} AS y FROM interactions),
s AS (SELECT count(CASE WHEN h = 'yes' AND y IS NOT NULL THEN 1 END) AS n1, avg(CASE WHEN h = 'yes' THEN y END) AS m1,
             var_samp(CASE WHEN h = 'yes' THEN y END) AS v1,
             count(CASE WHEN h = 'no' AND y IS NOT NULL THEN 1 END) AS n2, avg(CASE WHEN h = 'no' THEN y END) AS m2,
             var_samp(CASE WHEN h = 'no' THEN y END) AS v2 FROM v),
t AS (SELECT *, n1 + n2 - 2 AS dof,
             CASE WHEN n1 + n2 - 2 > 0 THEN ((n1 - 1) * coalesce(v1, 0) + (n2 - 1) * coalesce(v2, 0)) / (n1 + n2 - 2) END AS sp2
      FROM s),
ts AS (SELECT *, CASE WHEN n1 < 1 OR n2 < 1 OR dof <= 0 THEN NULL WHEN sp2 = 0 AND m1 > m2 THEN 'inf'::DOUBLE
                      WHEN sp2 = 0 AND m1 < m2 THEN '-inf'::DOUBLE WHEN sp2 = 0 THEN NULL
                      ELSE (m1 - m2) / sqrt(sp2 * (1.0 / n1 + 1.0 / n2)) END AS tt FROM t),
pv AS (SELECT *, CASE WHEN tt IS NULL THEN NULL WHEN isinf(tt) THEN 0.0
                      ELSE {duckdb_beta_tail_sql("(dof / 2.0)", "0.5", "(dof / (dof + tt * tt))")} END AS p FROM ts)
SELECT round_even(tt * 10000, 0) / 10000 AS t_statistic, round_even(p * 1000000, 0) / 1000000 AS p_value,
       CAST(dof AS INTEGER) AS df, round_even(m1 * 10000, 0) / 10000 AS mean_with_hint,
       round_even(m2 * 10000, 0) / 10000 AS mean_without_hint, round_even(abs(m1 - m2) * 10000, 0) / 10000 AS difference,
       coalesce(p < 0.05, false) AS significant
FROM pv
"""
