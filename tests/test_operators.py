"""Operators against hand-worked values and brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tutorscope.operators import quantiles as Q
from tutorscope.operators.classification import binary_metrics, fit_logistic, log_loss, roc_auc
from tutorscope.operators.distribution import gaussian_density, histogram
from tutorscope.operators.hypothesis import anova_oneway, pooled_ttest
from tutorscope.operators.ordering import ranked_values
from tutorscope.operators.profile import numeric_summary, value_counts
from tutorscope.operators.regression import fit_ols
from tutorscope.operators.split import seeded_split


def test_box_stats_hand_case(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0), (1, 10.0)], "g int, x double")
    r = Q.box_stats(df, "x", ["g"]).first()
    assert (r["q1"], r["median"], r["q3"]) == (1.75, 2.5, 4.75)
    assert (r["whisker_low"], r["whisker_high"], r["n_outliers"]) == (1.0, 4.75, 1)


def test_fences(spark):
    df = spark.createDataFrame([(v,) for v in (-100.0, 1.0, 2.0, 3.0, 100.0, None)], "x double")
    assert Q.whole_table_fences(df, "x") == (-2.0, 6.0)
    assert Q.iqr_trim(df, "x", upper_only=True).count() == 4
    assert Q.iqr_trim(df, "x").count() == 3


def test_quantiles_match_numpy_on_skewed_groups(spark):
    rng = np.random.default_rng(7)
    groups = {
        0: np.concatenate([rng.lognormal(3, 1.5, 6000).round(2), np.full(1500, 42.0)]),
        1: rng.integers(0, 4, 3000).astype(float),
        2: np.array([5.0]),
    }
    df = spark.createDataFrame([(g, float(v)) for g, xs in groups.items() for v in xs], "g int, x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {r["g"]: r for r in Q.grouped_quantiles(df, "x", ["g"], probs, list("abcdef")).collect()}
    for g, xs in groups.items():
        assert [got[g][c] for c in "abcdef"] == pytest.approx(list(np.quantile(xs, probs)), abs=1e-9)


def test_one_group_is_ranked_by_many_tasks_without_cross_joins(spark):
    df = spark.range(20000).select((F.col("id") % 1).alias("g"), (F.col("id") * 7 % 20011).cast("double").alias("x"))
    slices = ranked_values(df, "x", ["g"]).groupBy("_slice").count().collect()
    assert len(slices) > 4 and max(r["count"] for r in slices) < 8000
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        results = [
            Q.box_stats(df, "x", ["g"]),
            Q.grouped_quantiles(df, "x", [], [0.5], ["median"], extra_aggs=[F.avg("x").alias("mean")]),
            gaussian_density(df, "x", "g"),
            histogram(df, ["x"], 10),
            seeded_split(df, 0.3, 1),
        ]
        for result in results:
            plan = result._jdf.queryExecution().executedPlan().toString()
            assert "CartesianProduct" not in plan and "NestedLoop" not in plan
            assert result.count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_numeric_summary_empty_and_single(spark):
    empty = spark.createDataFrame([(None,)], "x double")
    assert numeric_summary(empty, "x").first().asDict() == dict(mean=None, median=None, std=None, min=None, max=None)
    one = spark.createDataFrame([(2.0,)], "x double")
    r = numeric_summary(one, "x").first()
    assert (r["mean"], r["median"], r["std"]) == (2.0, 2.0, None)


def test_value_counts_exact_text(spark):
    df = spark.createDataFrame([("yes", 1), ("Yes", 1), ("yes", None), (None, 2)], "h string, g int")
    got = {(r[0], r[1]): r[2] for r in value_counts(df, ["h", "g"]).collect()}
    assert got == {("h", "yes"): 2, ("h", "Yes"): 1, ("g", "1"): 2, ("g", "2"): 1}


def test_histogram_hand_case_and_constant(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (4.0,), (10.0,)], "x double")
    counts = [r["count"] for r in histogram(df, ["x"], 5).orderBy("bin").collect()]
    assert counts == [1, 1, 1, 0, 1]
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = histogram(const, ["x"], 4).orderBy("bin").collect()
    assert rows[0]["bin_lo"] == 2.5 and rows[-1]["bin_hi"] == 3.5 and sum(r["count"] for r in rows) == 2


def test_anova_and_ttest_hand_cases(spark):
    df = spark.createDataFrame([(g, float(v)) for g, vs in ((1, (1, 2, 3)), (2, (2, 3, 4)), (3, (3, 4, 5))) for v in vs], "g int, x double")
    a = anova_oneway(df, "x", "g").first()
    assert a["f_statistic"] == pytest.approx(3.0) and a["p_value"] == pytest.approx(0.125)
    assert (a["df_between"], a["df_within"]) == (2, 6)
    t = spark.createDataFrame([("yes", 1.0), ("yes", 1.0), ("yes", 1.0), ("yes", 0.0), ("no", 1.0), ("no", 0.0), ("no", 0.0), ("no", 0.0)], "h string, y double")
    r = pooled_ttest(t, "y", F.col("h") == "yes", F.col("h") == "no").first()
    assert r["t"] == pytest.approx(1.4142, abs=1e-4) and r["df"] == 6 and r["p"] == pytest.approx(0.207031, abs=1e-6)
    assert r["t"] ** 2 == pytest.approx(anova_oneway(t.withColumnRenamed("h", "g"), "y", "g").first()["f_statistic"])


def test_equal_values_have_no_test_statistic(spark):
    # 0.1 has no exact binary form, so sums of it carry rounding errors.
    df = spark.createDataFrame([(g, 0.1) for g in (1, 1, 1, 2, 2, 2, 2, 2, 2, 3, 3, 3, 3, 3)], "g int, x double")
    a = anova_oneway(df, "x", "g").first()
    assert (a["f_statistic"], a["p_value"], a["ssb"], a["ssw"]) == (None, None, 0.0, 0.0)
    t = pooled_ttest(df, "x", F.col("g") == 1, F.col("g") == 2).first()
    assert (t["t"], t["p"]) == (None, None)
    apart = df.withColumn("x", F.when(F.col("g") == 1, 0.3).otherwise(F.col("x")))
    assert pooled_ttest(apart, "x", F.col("g") == 1, F.col("g") == 2).first()["t"] == float("inf")


def test_classifier_metrics_hand_case(spark):
    df = spark.createDataFrame([(0, 0.1, 0), (0, 0.4, 0), (1, 0.4, 0), (1, 0.8, 1)], "label int, p double, predicted int")
    m = df.agg(*binary_metrics("label", "predicted")).first()
    assert (m["accuracy"], m["precision"], m["recall"]) == (0.75, 1.0, 0.5)
    assert m["f1"] == pytest.approx(0.6667, abs=1e-4)
    assert roc_auc(df, "label", "p").first()["auc"] == pytest.approx(0.875)
    assert df.agg(log_loss("label", "p")).first()[0] == pytest.approx(0.4389, abs=1e-4)
    assert roc_auc(df.where("label = 1"), "label", "p").first()["auc"] is None


def test_roc_auc_matches_pairwise_count(spark):
    rng = np.random.default_rng(13)
    y = rng.integers(0, 2, 3000)
    score = np.round(rng.normal(y * 0.5, 1.0), 2)  # rounded, so ties occur
    g = rng.integers(0, 3, 3000)
    df = spark.createDataFrame([(int(a), float(b), int(c)) for a, b, c in zip(y, score, g)], "label int, p double, g int")
    got = {r["g"]: r["auc"] for r in roc_auc(df, "label", "p", by=["g"]).collect()}
    for k in range(3):
        s, lab = score[g == k], y[g == k]
        pos, neg = s[lab == 1], s[lab == 0]
        wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
        assert got[k] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
    whole = roc_auc(df, "label", "p").first()["auc"]
    pos, neg = score[y == 1], score[y == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    assert whole == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


def test_logistic_matches_gradient_condition(spark):
    rng = np.random.default_rng(3)
    x1 = rng.integers(0, 6, 400).astype(float)
    x2 = rng.integers(0, 2, 400).astype(float)
    y = (rng.random(400) < 1 / (1 + np.exp(-(0.5 - 0.4 * x1 + 0.8 * x2)))).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(c)) for a, b, c in zip(x1, x2, y)], "a double, b double, y int")
    c = 0.7
    b0, b1, b2 = fit_logistic(df, ["a", "b"], "y", [c])[(None, c)]
    n, n1 = len(y), y.sum()
    w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    p = 1 / (1 + np.exp(-(b0 + b1 * x1 + b2 * x2)))
    grad = np.array([0.0, b1, b2]) + c * np.array([np.sum(w * (p - y)), np.sum(w * (p - y) * x1), np.sum(w * (p - y) * x2)])
    assert np.max(np.abs(grad)) < 1e-6


def _dense_logistic(x, y, c):
    """Balanced L2 logistic fit by plain Newton steps over all rows."""
    x = np.column_stack([np.ones(len(y)), x])
    w = c * np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (1 - y).sum()))
    b, ridge = np.zeros(x.shape[1]), np.append(0.0, np.ones(x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        b -= np.linalg.solve(x.T @ (x * (w * p * (1 - p))[:, None]) + np.diag(ridge), x.T @ (w * (p - y)) + ridge * b)
    return b


def test_logistic_fits_of_several_models_match_numpy(spark):
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.integers(0, 50, 900) / 7, rng.integers(0, 2, 900), rng.normal(size=900)])
    y = (rng.random(900) < 1 / (1 + np.exp(1 - x[:, 0] + 2 * x[:, 2]))).astype(int)
    model = rng.integers(0, 3, 900)
    df = spark.createDataFrame([(*map(float, a), int(b), f"m{m}") for a, b, m in zip(x, y, model)], "a double, b double, c double, y int, m string")
    got = fit_logistic(df, ["a", "b", "c"], "y", [0.01, 50.0], model_col="m")
    assert len(got) == 6
    for (m, c), b in got.items():
        own = model == int(m[1:])
        assert b == pytest.approx(_dense_logistic(x[own], y[own], c), rel=1e-6, abs=1e-9)


def test_logistic_of_one_class_or_no_rows_ends(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 1)], "a double, y int")
    b0, b1 = fit_logistic(df, ["a"], "y", [1.0])[(None, 1.0)]
    assert 1 / (1 + np.exp(-b0 - b1)) > 0.99
    assert fit_logistic(df.where("a > 5"), ["a"], "y", [1.0]) == {}


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(5)
    X = rng.normal(size=(300, 3))
    yv = 2 + X @ np.array([1.5, -0.5, 0.25]) + rng.normal(scale=0.1, size=300)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(X, yv)], "a double, b double, c double, y double")
    coefs, intercept, n = fit_ols(df, ["a", "b", "c"], "y")
    ref = np.linalg.lstsq(np.column_stack([np.ones(300), X]), yv, rcond=None)[0]
    assert n == 300
    assert [intercept, *coefs] == pytest.approx(list(ref), rel=1e-6)


def test_split_quotas_and_determinism(spark):
    # Repeated rows included on purpose: they must land once each.
    rows = [(i, i % 3 == 0 and 1 or 0) for i in range(9000)] + [(5, 0)] * 5000
    df = spark.createDataFrame(rows, "id long, label int")
    a = seeded_split(df, 0.25, 42, stratify="label", folds=5)
    b = seeded_split(df.repartition(7), 0.25, 42, stratify="label", folds=5)
    assert a.count() == len(rows)
    test = a.where("split = 'test'").groupBy("label").count().collect()
    assert sum(r["count"] for r in test) == int(np.ceil(0.25 * len(rows)))
    key = ["id", "label", "split", "fold"]
    assert sorted(map(tuple, a.select(*key).collect()), key=repr) == sorted(map(tuple, b.select(*key).collect()), key=repr)
    folds = a.where("split = 'train'").groupBy("label", "fold").count().collect()
    for lab in (0, 1):
        sizes = [r["count"] for r in folds if r["label"] == lab]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_tuning_matches_numpy(spark, data_root):
    import os

    from tutorscope.plans import interactions as I

    model = I.accuracy_model(I.interactions_at(spark, os.path.join(data_root, "sf0.001")))
    train = model["scaled"].where("split = 'train'").toPandas()
    x, y, fold = train[["difficulty_z", "hint_z"]].to_numpy(), train["label"].to_numpy(), train["fold"].to_numpy()
    for r in model["cv"].collect():
        aucs = []
        for f in range(I.FOLDS):
            b = _dense_logistic(x[fold != f], y[fold != f], r.c)
            score = np.round(x[fold == f] @ b[1:], 9)
            pos, neg = score[y[fold == f] == 1], score[y[fold == f] == 0]
            aucs.append(((pos[:, None] > neg) + 0.5 * (pos[:, None] == neg)).mean())
        assert r.mean_auc == pytest.approx(np.mean(aucs), abs=1e-6)
        assert r.chosen == (r.c == model["c"])
    assert model["coefficients"] == pytest.approx(_dense_logistic(x, y, model["c"]), rel=1e-6)
