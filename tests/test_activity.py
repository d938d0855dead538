"""Progress, hint effects, error rates and lost texts of small tables made up for these tests."""

import pytest
from pyspark.sql import functions as F

from tutorscope.plans import corpus, datasets, interactions, runs


def test_hint_effect_within_each_grade(spark):
    rows = [(7, "yes", v) for v in (1.0, 1.0, 1.0, 0.0)] + [(7, "no", v) for v in (1.0, 0.0, 0.0, 0.0)]
    rows += [(8, "yes", 0.5), (9, "Yes", 1.0), (None, "no", 1.0), (7, "no", None)]
    df = spark.createDataFrame(rows, "grade_level int, hint_used string, user_accuracy double")
    got = {r["grade_level"]: r for r in interactions.hint_effect_by_grade(df).collect()}
    assert set(got) == {7, 8}
    assert tuple(got[7]) == (7, 4, 4, 0.75, 0.25, 0.5, 1.4142, 6, 0.207031, False)
    assert tuple(got[8]) == (8, 1, 0, 0.5, None, None, None, -1, None, False)


def test_progress_counts_copies_once_and_skips_idle_months(spark):
    rows = [
        (1, 5, "2024-01-03", 1.0), (1, 5, "2024-01-03", 1.0), (2, 5, "2024-01-09", 0.0),
        (3, 5, "2024-04-01", None), (4, 5, "2024-05-01", 1.0), (5, 6, "2024-05-01", 0.5),
    ]
    df = spark.createDataFrame(rows, "interaction_id long, user_id long, timestamp string, user_accuracy double")
    got = interactions.learner_progress(df.withColumn("timestamp", F.to_timestamp_ntz("timestamp")))
    assert sorted(map(tuple, got.collect())) == [
        (5, "2024-01", 2, 0.5, None, 0.5),
        (5, "2024-04", 1, None, 0.5, 0.5),
        (5, "2024-05", 1, 1.0, None, pytest.approx(2 / 3)),
        (6, "2024-05", 1, 0.5, None, 0.5),
    ]


def test_error_rate_and_top_error_per_month(spark):
    rows = [
        ("a", "2024-01-01", True, "late"), ("a", "2024-01-31", True, "early"), ("a", "2024-01-02", False, None),
        ("a", "2024-01-03", None, None), ("a", "2024-02-01", None, None), (None, "2024-02-01", True, "late"),
    ]
    df = spark.createDataFrame(rows, "model_version string, timestamp string, error_occurred boolean, error_type string")
    got = runs.error_rate_by_model_month(df.withColumn("timestamp", F.to_timestamp_ntz("timestamp"))).collect()
    assert sorted(map(tuple, got)) == [
        ("a", "2024-01", 4, pytest.approx(200 / 3), "early", 1),
        ("a", "2024-02", 1, None, None, 0),
    ]


def test_predictions_have_the_mean_of_the_actual_times(spark):
    rows = [(i, float(i % 7), 100.0 + 3 * (i % 7) + i % 2) for i in range(60)] + [(60, 3.0, 1e6), (61, None, 100.0)]
    df = spark.createDataFrame(rows, "run_id long, problem_length_words double, total_pipeline_time_ms double")
    got = runs.length_time_predictions(df).collect()
    assert len(got) == 60
    assert sum(r["actual"] for r in got) == pytest.approx(sum(r["predicted"] for r in got))
    same = runs.length_time_predictions(df.where("problem_length_words = 3")).collect()
    assert same and all(r["predicted"] is None for r in same)


def test_pairs_keep_repeated_rows_and_drop_incomplete_ones(spark):
    df = spark.createDataFrame(
        [(1, 2.0, 0.5), (1, 2.0, 0.5), (2, None, 1.0)], "interaction_id long, study_hours_per_week double, user_accuracy double"
    )
    assert [tuple(r) for r in interactions.study_hours_scatter(df).collect()] == [(1, 2.0, 0.5)] * 2
    items = spark.createDataFrame(
        [(1, "train", 0, 4), (2, "train", None, 4)], "qa_id long, split string, question_word_count int, answer_word_count int"
    )
    assert [tuple(r) for r in corpus.word_count_scatter(items).collect()] == [(1, "train", 0, 4)]


def test_texts_lost_to_typing(spark):
    df = spark.createDataFrame([(" 1.5 ",), ("1,204.0",), ("NaN",), ("NaN",), (None,)], "x string")
    got = sorted(map(tuple, datasets.coercion_losses(df, ["x"], "t").collect()))
    assert got == [("t", "x", "1,204.0", 1, 0.25), ("t", "x", "NaN", 2, 0.5)]
