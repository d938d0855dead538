"""Practice figures per problem and learning styles, on small tables made up for these tests."""

import pytest
from pyspark.sql import functions as F

from tutorscope.plans import interactions, problem_bank, scorecards
from tutorscope.plans.learners import TRAITS, learning_styles

ATTEMPT = "interaction_id long, user_id long, problem_id string, hint_used string, user_accuracy double, response_time_seconds double, confidence_rating double"


def test_scorecard_and_benchmark(spark):
    bank = spark.createDataFrame(
        [("a", "2024-01-01", "x", 1, 0.1, 5.0), ("a", "2024-02-01", "y", 2, 0.9, None), ("b", "2024-01-01", "y", 2, 0.5, 7.0), ("c", "2024-01-01", None, 2, None, None)],
        "problem_id string, last_updated string, source string, difficulty_level int, success_rate double, avg_solving_time_seconds double",
    )
    tries = [(1, 1, "a", "yes", 1.0, 10.0, 3.0)] * 2 + [(2, 1, "a", "no", None, 20.0, 3.0), (3, 2, "zz", "no", 1.0, 1.0, 1.0), (4, 2, None, "no", 1.0, 1.0, 1.0)]
    tries += [(5, 2, "b", "no", 0.0, None, 1.0)]
    runs = spark.createDataFrame([(1, "a", True), (1, "a", True), (2, "a", False), (3, "b", None)], "run_id long, problem_id string, solver_success boolean")
    card = scorecards.problem_scorecard(bank, spark.createDataFrame(tries, ATTEMPT), runs)
    assert sorted(map(tuple, card.collect())) == [
        ("a", "y", 2, 0.9, None, 2, 1.0, 15.0, 2, 0.5),
        ("b", "y", 2, 0.5, 7.0, 1, 0.0, None, 1, None),
        ("c", None, 2, None, None, 0, None, None, 0, None),
    ]
    assert [tuple(r) for r in scorecards.source_benchmark(card).collect()] == [("y", 2, 2, pytest.approx(0.7), 0.5, 15.0, 0.5)]


def test_learners_are_nearest_to_their_own_centre(spark):
    rows = [(k, k % 60, "p", "yes" if k % 4 == k % 3 else "no", k % 5 / 4, float(k % 60 * 7 % 50), None if k % 60 == 7 else k % 7 / 2) for k in range(600)]
    inter = spark.createDataFrame(rows, ATTEMPT)
    styles, _ = learning_styles(inter)
    got = styles.toPandas()
    assert len(got) == 60 and got.segment.nunique() == 4
    x = got[TRAITS].fillna(got[TRAITS].mean())
    x = ((x - x.mean()) / x.std(ddof=0)).to_numpy()
    centres = {k: x[got.segment == k].mean(0) for k in got.segment.unique()}
    for point, own in zip(x, got.segment):
        away = {k: ((point - c) ** 2).sum() ** 0.5 for k, c in centres.items()}
        assert away[own] <= min(away.values()) + 0.01
    again = learning_styles(inter.repartition(5))[0].toPandas()
    assert dict(zip(got.user_id, got.segment)) == dict(zip(again.user_id, again.segment))


def test_learners_without_differences(spark):
    same = spark.createDataFrame([(k, k, "p", None, 0.1, None, 3.3) for k in range(5)], ATTEMPT)
    assert {r["segment"] for r in learning_styles(same)[0].collect()} == {0}
    assert learning_styles(same.limit(0))[0].count() == 0


@pytest.mark.parametrize(
    "difficulty,hint,impacts,top",
    [
        (-0.31, 0.16, ["Strong", "Moderate"], ("hint_used_binary", "difficulty_level")),
        (0.3, 0.15, ["Moderate", "Weak"], ("difficulty_level", "None")),
        (-0.05, -0.06, ["Negligible", "Weak"], ("None", "hint_used_binary")),
        (0.2, 0.2, ["Moderate", "Moderate"], ("difficulty_level", "None")),
    ],
)
def test_effects_of_made_up_coefficients(spark, difficulty, hint, impacts, top):
    model = {"coefficients": (0.5, difficulty, hint)}
    effects = interactions.coefficient_effects(spark, model).collect()
    assert [r["impact"] for r in effects] == impacts
    assert [r["direction"] for r in effects] == ["Positive" if b > 0 else "Negative" for b in (difficulty, hint)]
    assert tuple(interactions.top_predictors(spark, model).first()) == top
    equation = interactions.model_coefficients(spark, model).first()["equation"]
    assert equation == f"Log-odds = 0.500 + ({difficulty:.3f} × difficulty_level) + ({hint:.3f} × hint_used_binary)"


@pytest.mark.parametrize(
    "given,wanted",
    [
        ((0.7, 0.65, 2.0), (False, False, "Moderate", False)),
        ((0.76, 0.64, -2.1), (False, True, "Good", True)),
        ((0.65, None, None), (True, False, "Weak", False)),
        ((None, 0.9, float("nan")), (False, False, "Weak", False)),
    ],
)
def test_diagnostics_at_their_thresholds(spark, given, wanted):
    assert tuple(interactions.diagnostics(spark, *given).first()) == wanted


def test_feature_ranking_breaks_ties_in_feature_order(spark):
    ranked = problem_bank.feature_ranking(spark, {"coefficients": [1.0, -2.0, 2.0, 0.00005]}).collect()
    assert [(r["rank"], r["feature"], r["is_top"]) for r in ranked] == [
        (1, "equation_complexity_score", True), (2, "problem_length_words", False), (3, "difficulty_level", False), (4, "equation_count", False),
    ]


def test_findings_at_their_thresholds(spark):
    ov = {"avg_accuracy": 80.0, "hint_usage_rate": 50.1, "avg_response_time": 200.0, "avg_confidence": None}
    ttest = {"p_value": 0.049, "mean_with_hint": 0.4, "mean_without_hint": 0.5}
    levels = [r["level"] for r in interactions.insights(spark, ov, {"accuracy": 0.3}, ttest).orderBy("ordinal").collect()]
    assert levels == ["Moderate", "Weak", "reduces", "high engagement", "Longer", "low"]


def test_pivot_has_every_observed_grade_and_topic(spark):
    rows = [(6, "a", 1.0), (6, "b", None), (7, "a", 0.5), (8, None, 1.0), (None, "c", 1.0)]
    got = interactions.grade_topic_pivot(spark.createDataFrame(rows, "grade_level int, topic string, user_accuracy double"))
    assert sorted(map(tuple, got.collect())) == [(6, "a", 1.0), (6, "b", None), (7, "a", 0.5), (7, "b", 0.0)]
    assert interactions.grade_topic_pivot(spark.createDataFrame([], "grade_level int, topic string, user_accuracy double").where(F.lit(True))).count() == 0
