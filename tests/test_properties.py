"""Properties and degenerate inputs of the operators."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tutorscope.operators import quantiles as Q
from tutorscope.operators.distribution import histogram
from tutorscope.operators.hypothesis import anova_oneway, correlation_pairs, pooled_ttest
from tutorscope.operators.profile import value_counts
from tutorscope.operators.regression import trend_line
from tutorscope.plans import interactions

values = st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False))), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=values)
def test_quantiles_match_numpy_for_any_input(spark, rows):
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r["g"]: r for r in Q.grouped_quantiles(df, "x", ["g"], [0.0, 0.3, 0.5, 1.0], list("abcd")).collect()}
    groups = {}
    for g, x in rows:
        if x is not None:
            groups.setdefault(g, []).append(x)
    assert set(got) == set(groups)
    for g, xs in groups.items():
        assert [got[g][c] for c in "abcd"] == pytest.approx(list(np.quantile(xs, [0.0, 0.3, 0.5, 1.0])), rel=1e-9, abs=1e-6)


def test_results_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(2)
    rows = [(int(rng.integers(0, 4)), float(v) if rng.random() > 0.05 else None) for v in rng.normal(50, 20, 3000)]
    a = spark.createDataFrame(rows, "g int, x double")
    b = a.repartition(11).orderBy(F.rand(5))

    def canon(df):
        return sorted(map(tuple, df.collect()), key=repr)

    for op in (
        lambda d: Q.box_stats(d, "x", ["g"], with_mean=True),
        lambda d: histogram(d, ["x"], 17),
        lambda d: value_counts(d, ["g"]),
        lambda d: correlation_pairs(d.withColumn("y", F.col("x") * F.col("g")), ["x", "y"]),
    ):
        ra, rb = canon(op(a)), canon(op(b))
        assert len(ra) == len(rb)
        for u, v in zip(ra, rb):
            for s, t in zip(u, v):
                if isinstance(s, float) and isinstance(t, float):
                    assert s == pytest.approx(t, rel=1e-9)
                else:
                    assert s == t


def test_histogram_counts_sum_to_values(spark):
    df = spark.createDataFrame([(float(v),) for v in np.random.default_rng(1).exponential(3, 500)] + [(None,)], "x double")
    assert sum(r["count"] for r in histogram(df, ["x"], 30).collect()) == 500


def test_degenerate_inputs(spark):
    empty = spark.createDataFrame([], "g int, x double")
    assert Q.box_stats(empty, "x", ["g"]).count() == 0
    assert histogram(empty, ["x"], 5).count() == 0
    one_group = spark.createDataFrame([(1, 1.0), (1, 2.0)], "g int, x double")
    a = anova_oneway(one_group, "x", "g").first()
    assert a["f_statistic"] is None and a["p_value"] is None and a["df_between"] == 0
    t = pooled_ttest(one_group, "x", F.col("g") == 1, F.col("g") == 2).first()
    assert t["t"] is None and t["p"] is None
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    tl = const.agg(*trend_line("x", "y")).first()
    assert tl["slope"] is None and tl["intercept"] is None and tl["n_pairs"] == 2
    assert correlation_pairs(const, ["x", "y"]).first()["r"] is None
    only_positive = spark.createDataFrame([(1,), (1,)], "label int")
    cb = interactions.class_balance(only_positive).first()
    assert (cb["n_positive"], cb["n_negative"], cb["ratio"]) == (2, 0, 1.0)
