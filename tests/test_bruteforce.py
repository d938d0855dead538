"""Queries without check SQL, tested against direct NumPy and pandas versions."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tutorscope.plans import corpus, interactions, problem_bank


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_density_curves_match_numpy(spark, sf):
    inter = interactions.interactions_at(spark, sf)
    got = interactions.response_violin(inter).toPandas()
    pdf = inter.select("difficulty_level", interactions.RT).toPandas().dropna(subset=[interactions.RT])
    x = pdf[interactions.RT].to_numpy()
    q1, q3 = np.quantile(x, [0.25, 0.75])
    kept = pdf[(pdf[interactions.RT] >= q1 - 1.5 * (q3 - q1)) & (pdf[interactions.RT] <= q3 + 1.5 * (q3 - q1))]
    kept = kept.dropna(subset=["difficulty_level"])
    for level, grp in kept.groupby("difficulty_level"):
        v = grp[interactions.RT].to_numpy()
        s = v.std(ddof=1)
        h = s * len(v) ** -0.2
        grid = np.linspace(v.min() - 2 * h, v.max() + 2 * h, 100)
        dens = np.exp(-0.5 * ((grid[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (len(v) * h * math.sqrt(2 * math.pi))
        mine = got[got.difficulty_level == level].sort_values("point")
        assert np.allclose(mine.x.to_numpy(), grid, rtol=1e-9, atol=1e-9)
        assert np.allclose(mine.density.to_numpy(), dens, rtol=1e-7, atol=1e-15)
        assert mine["median"].iloc[0] == pytest.approx(np.median(v))


def test_corpus_aggregates_match_pandas(spark, sf):
    feats_df = corpus.features(corpus.corpus_at(spark, sf))
    f = feats_df.toPandas()
    s = corpus.summary(feats_df).first()
    assert s["total_problems"] == len(f)
    assert s["avg_question_length"] == round(f.question_word_count.mean(), 1)
    assert (s["min_reasoning_steps"], s["max_reasoning_steps"]) == (f.reasoning_steps.min(), f.reasoning_steps.max())
    share = corpus.integer_answer_share(feats_df).first()
    fa = f.final_answer_numeric
    assert share["integer_n"] == int(((fa.notna()) & (fa == np.floor(fa))).sum())
    assert share["missing_n"] == int(fa.isna().sum())
    steps = {r["reasoning_steps"]: (r["train_n"], r["validation_n"]) for r in corpus.steps_by_split(feats_df).collect()}
    for k, grp in f.groupby("reasoning_steps"):
        assert steps[k] == ((grp.split == "train").sum(), (grp.split == "validation").sum())
    comp = {r["metric"]: r for r in corpus.split_comparison(feats_df).collect()}
    tr, va = f[f.split == "train"], f[f.split == "validation"]
    assert comp["Avg Answer Length"]["train"] == pytest.approx(tr.answer_word_count.mean())
    assert comp["Division %"]["validation"] == pytest.approx(va.has_division.mean() * 100)
    hist = corpus.word_count_histograms(feats_df).where(F.col("column_name") == "question_word_count").orderBy("bin").toPandas()
    v = f.question_word_count.dropna().to_numpy()
    counts, _ = np.histogram(v, bins=30, range=(v.min(), v.max()))
    assert hist["count"].tolist() == counts.tolist()
    ops = {r["operation"]: r for r in corpus.operation_frequencies(feats_df).collect()}
    hits = sum(int(f[c].sum()) for c in ("has_addition", "has_subtraction", "has_multiplication", "has_division"))
    assert ops["Addition"]["share_of_hits"] == pytest.approx(100 * f.has_addition.sum() / hits)


def test_regression_matches_numpy_given_split(spark, sf):
    bank = problem_bank.bank_at(spark, sf)
    model = problem_bank.solving_time_model(bank)
    pdf = model["split"].toPandas()
    train = pdf[pdf.split == "train"]
    X = np.column_stack([np.ones(len(train)), train[problem_bank.FEATURES].to_numpy(float)])
    ref = np.linalg.lstsq(X, train[problem_bank.TIME].to_numpy(float), rcond=None)[0]
    assert [model["intercept"], *model["coefficients"]] == pytest.approx(list(ref), rel=1e-6)
    preds = problem_bank.predictions_table(model).toPandas()
    test = preds[preds.split == "test"]
    metrics = problem_bank.metrics_table(model).first()
    err = test.actual - test.predicted
    assert metrics["mae"] == round(np.abs(err).mean(), 2)
    assert metrics["test_size"] == len(test) and metrics["train_size"] == len(preds) - len(test)
    assert metrics["test_size"] == math.ceil(0.3 * len(preds))
    assert preds.range_min.iloc[0] == min(test.actual.min(), test.predicted.min())


def _terms_by_hand(texts, stops, threshold=30.0):
    import collections
    import re as _re

    docs = []
    for t in texts:
        if t is None:
            continue
        toks = [_re.sub(r"'s$", "", w) for w in _re.findall(r"\w[\w']*", t.lower())]
        docs.append([w for w in toks if w and not _re.fullmatch(r"\d+", w) and w not in stops])
    uni = collections.Counter(w for d in docs for w in d)
    bi = collections.Counter((a, b) for d in docs for a, b in zip(d, d[1:]))
    n = sum(uni.values())

    def spread(*counts):  # n ln n of each count
        return sum(c * math.log(c) for c in counts if c > 0)

    kept = {}
    for (a, b), c12 in bi.items():
        c1, c2 = uni[a], uni[b]
        if n <= c1 or n <= c2:
            continue
        cells = spread(c12, c1 - c12, c2 - c12, n - c1 - c2 + c12)
        score = 2 * (cells - spread(c1, n - c1) - spread(c2, n - c2) + spread(n))
        if score > threshold:
            kept[(a, b)] = c12
    single = collections.Counter(uni)
    for (a, b), c in kept.items():
        single[a] -= c
        single[b] -= c
    single = {w: c for w, c in single.items() if c > 0}
    merged = dict(single)
    for w, c in single.items():
        if w.endswith("s") and not w.endswith("ss") and len(w) > 1 and w[:-1] in single:
            merged[w[:-1]] += c
            del merged[w]
    merged.update({f"{a} {b}": c for (a, b), c in kept.items()})
    return merged


def test_term_counts_match_hand_rules(spark, sf):
    from tutorscope.operators.terms import english_stop_words

    corp = corpus.corpus_at(spark, sf)
    got = {r["term"]: r["n"] for r in corpus.term_frequencies(corp).collect()}
    expected = _terms_by_hand([r["question"] for r in corp.select("question").collect()], set(english_stop_words()))
    top = sorted(expected.items(), key=lambda kv: (-kv[1], kv[0]))[:200]
    assert got == dict(top)


def test_approximate_figures_within_stated_bounds(spark, sf):
    from tutorscope.plans import datasets, runs

    typed = runs.runs_at(spark, sf)
    pdf = typed.select("topic", runs.TIME).toPandas().dropna()
    for r in datasets.approx_time_quantiles(typed).collect():
        values = np.sort(pdf[pdf.topic == r["topic"]][runs.TIME].to_numpy())
        n = len(values)
        assert r["n"] == n
        for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            ranks = np.nonzero(values == q)[0] + 1
            assert len(ranks) > 0
            target = math.ceil(p * n)
            assert np.min(np.abs(ranks - target)) <= 0.01 * n
        assert r["q1"] <= r["median"] <= r["q3"]
    inter = interactions.interactions_at(spark, sf)
    exact = {
        r[0]: (r[1], r[2])
        for r in inter.groupBy(F.date_format("timestamp", "yyyy-MM"))
        .agg(F.count_distinct("user_id"), F.count_distinct("problem_id"))
        .collect()
    }
    for r in datasets.approx_distinct_counts(inter).collect():
        users, problems = exact[r["month"]]
        assert abs(r["approx_users"] - users) <= 0.05 * users
        assert abs(r["approx_problems"] - problems) <= 0.05 * problems
