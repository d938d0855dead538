"""Findings at their thresholds, scaled features, and what the stored reports return."""

import os

import pytest
from pyspark.sql import functions as F

from tutorscope.plans import corpus, datasets, interactions, problem_bank, runs
from tutorscope.sources.store import read_table
from tutorscope.sources.tables import corpus_splits, table_path


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize(
    ("figures", "levels"),
    [
        ((80.1, 0.31, 0.049, 999.9, "Timeout"), ["High", "Strong", "Significant", "Timeout", "Good"]),
        ((80.0, 0.3, 0.05, 1000.0, None), ["Moderate", "Weak", "Not Significant", "None", "Concern"]),
        ((60.0, None, None, None, None), ["Low", "Weak", "Not Significant", "None", "Concern"]),
    ],
)
def test_run_findings(spark, figures, levels):
    success, r2, p, speed, error = figures
    found = runs.insights(spark, {"success_rate": success, "avg_pipeline_time": speed}, {"r_squared": r2}, {"p_value": p}, error and {"error_type": error})
    rows = found.orderBy("ordinal").collect()
    assert [r["finding"] for r in rows] == ["success_rate", "regression_strength", "difficulty_effect", "top_error", "pipeline_speed"]
    assert [r["level"] for r in rows] == levels and [r["value"] for r in rows] == [success, r2, p, None, speed]


@pytest.mark.parametrize(("success", "p", "levels"), [(70.1, 0.049, ("High", "Confirmed")), (70.0, 0.05, ("Moderate", "Unclear")), (50.0, None, ("Low", "Unclear"))])
def test_catalogue_findings(spark, success, p, levels):
    ov = {"avg_success_rate": success, "avg_solving_time": 90.5, "avg_complexity": 4.2, "verified_percentage": 61.0}
    rows = problem_bank.insights(spark, ov, {"p_value": p}, {"r2_test": 0.4}).orderBy("ordinal").collect()
    assert (rows[0]["level"], rows[3]["level"]) == levels
    assert [r["value"] for r in rows] == [success, 90.5, 4.2, p, 0.4, 61.0]


def test_findings_of_a_table_are_those_of_its_figures(spark, small):
    typed = runs.runs_at(spark, small)
    found = {r["finding"]: (r["level"], r["value"]) for r in runs.run_insights(typed).collect()}
    assert found["success_rate"][1] == runs.overview(typed).first()["success_rate"]
    assert found["regression_strength"][1] == runs.length_time_regression(typed).first()["r_squared"]
    assert found["difficulty_effect"][1] == runs.time_anova(typed).first()["p_value"]
    assert found["top_error"][0] == runs.top_errors(typed, 1).first()["error_type"]


def test_features_are_scaled_by_training_rows(spark, small):
    scaled = interactions.scaled_features_at(spark, small).toPandas()
    plain = interactions.model_features(interactions.interactions_at(spark, small)).dropDuplicates(["interaction_id"]).toPandas()
    rows = scaled.merge(plain, on="interaction_id", suffixes=("", "_plain"))
    assert len(rows) == len(scaled) and set(scaled["split"]) == {"train", "test"}
    train = rows[rows["split"] == "train"]
    for z, x in (("difficulty_z", "difficulty_level"), ("hint_z", "hint_used_binary")):
        assert rows[z].to_numpy() == pytest.approx(((rows[x] - train[x].mean()) / train[x].std(ddof=0)).to_numpy())


def _text(value):
    return None if value is None else str(value).lower() if isinstance(value, bool) else repr(value) if isinstance(value, float) else str(value)


def _check(spark, head, out, sections):
    """Each section of the headline holds the stored table's row."""
    rows = {(r["section"], r["metric"]): r["value"] for r in head.collect()}
    for section, table in sections.items():
        stored = read_table(spark, out, table).first().asDict()
        assert stored and {k: rows[section, k] for k in stored} == {k: _text(v) for k, v in stored.items()}
    return rows


def test_attempts_report(spark, small, scratch):
    head = interactions.interactions_report(spark, table_path(small, "interactions"), scratch)
    rows = _check(spark, head, scratch, {"overview": "interactions_overview", "hypothesis": "hint_ttest", "model": "classification_metrics"})
    assert rows["model", "auc"] == _text(read_table(spark, scratch, "roc_auc").first()[0])
    levels = {r["finding"]: r["level"] for r in read_table(spark, scratch, "interactions_insights").collect()}
    assert {m: v for (s, m), v in rows.items() if s == "insights"} == levels and len(levels) == 6


def test_catalogue_report(spark, small, scratch):
    head = problem_bank.problem_bank_report(spark, table_path(small, "problem_bank"), scratch)
    rows = _check(spark, head, scratch, {"overview": "problem_bank_overview", "hypothesis": "solving_time_anova", "regression": "regression_metrics"})
    assert rows["regression", "top_feature"] == read_table(spark, scratch, "feature_ranking").where("is_top").first()["feature"]
    assert (rows["overview", "start_date"], rows["overview", "end_date"]) == tuple(read_table(spark, scratch, "problem_bank_date_range").first())[1:]


def test_corpus_report_goes_on_past_a_failing_figure(spark, small, scratch, monkeypatch):
    def broken(feats):
        return feats.select(F.raise_error(F.lit("made up for the test")))

    monkeypatch.setattr(corpus, "length_correlation", broken)
    head = corpus.corpus_report(spark, corpus_splits(small), scratch)
    rows = _check(spark, head, scratch, {"summary": "corpus_summary"})
    assert [m for s, m in rows if s == "failed"] == ["length_correlation"]
    comparison = {r["metric"]: r for r in read_table(spark, scratch, "split_comparison").collect()}
    assert all(rows["comparison", f"{m}|train"] == _text(r["train"]) for m, r in comparison.items())

    names = ("pipeline", "interactions", "problem_bank")
    for module, report in ((runs, "runs_report"), (interactions, "interactions_report"), (problem_bank, "problem_bank_report")):
        monkeypatch.setattr(module, report, lambda *a: spark.createDataFrame([("overview", "n", "1")], "section string, metric string, value string"))
    got = {r["dataset"]: (r["ok"], r["status"]) for r in datasets.report_refresh(spark, dict.fromkeys(names, ""), corpus_splits(small), os.path.join(scratch, "again")).collect()}
    assert got == {name: (True, "success") for name in names} | {"corpus": (False, "success")}
