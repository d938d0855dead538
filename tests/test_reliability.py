"""Incidents, failure slices, upgrades, attempt facts and the consistency audit on made-up rows and against brute force."""

import datetime as dt
import os
from itertools import combinations
from math import erfc, sqrt

import pytest
from pyspark.sql import functions as F

from tutorscope.plans import facts, reliability, runs
from tutorscope.plans.interactions import interactions_at
from tutorscope.plans.problem_bank import bank_at
from tutorscope.sources.store import read_table, shared_folder

STAGES = reliability.STAGES


def test_incidents_join_neighbouring_bad_days(spark):
    start, rows = dt.datetime(2025, 1, 1, 12), []
    failing = {30: 9, 31: 8, 33: 10, 70: 10}  # the last one follows 28 days without runs
    for day in [*range(34), 70]:
        rows += [(day * 100 + k, start + dt.timedelta(days=day), k < 10 - failing.get(day, 1), None) for k in range(10)]
    ok = {s: "boolean" for s in STAGES}
    df = spark.createDataFrame([(i, t, good, other, True, True) for i, t, good, other in rows * 2], f"run_id long, timestamp timestamp_ntz, {', '.join(f'{s} {k}' for s, k in ok.items())}")
    got = sorted(tuple(r) for r in reliability.stage_incidents(df).collect())
    day = lambda k: (start + dt.timedelta(days=k)).date()
    assert [g[:5] for g in got] == [(STAGES[0], day(30), day(31), 20, 17), (STAGES[0], day(33), day(33), 10, 10)]
    assert [g[5] for g in got] == pytest.approx([0.1, (25 + 9 + 8 + 1) / 280])
    assert reliability.stage_incidents(df.limit(0)).count() == 0


def test_slices_match_brute_force(spark, data_root):
    df = runs.runs_at(spark, os.path.join(data_root, "sf0.001")).withColumn("solver_success", F.col("solver_success") & (F.coalesce("difficulty_level", F.lit(0)) != 4))
    rows = {r.run_id: r for r in df.collect() if r.solver_success is not None}.values()
    keyed = [((r.topic and r.topic.lower().strip(), r.difficulty_level, r.model_version, r.equation_count), not r.solver_success) for r in rows]
    n, failed, wanted = len(keyed), sum(bad for _, bad in keyed), {}
    for size in range(1, 5):
        for own in combinations(range(4), size):
            for values, bad in keyed:
                if all(values[k] is not None for k in own):
                    cell = wanted.setdefault(tuple(values[k] if k in own else None for k in range(4)), [0, 0])
                    cell[0], cell[1] = cell[0] + 1, cell[1] + bad
    rate, scores = failed / n, {}
    for key, (count, bad) in wanted.items():
        scores[key] = (bad / count - (failed - bad) / (n - count)) / sqrt(rate * (1 - rate) * (1 / count + 1 / (n - count)))
    ranked = sorted(scores.values(), reverse=True)
    last = max(k for k, z in enumerate(ranked, 1) if erfc(z / sqrt(2)) / 2 <= 0.05 * k / len(ranked))
    got = {tuple(r)[:4]: r for r in reliability.failure_slices(df).collect()}
    assert got.keys() == wanted.keys()
    for key, (count, bad) in wanted.items():
        r = got[key]
        assert (r.runs, r.failures) == (count, bad) and r.z_score == pytest.approx(scores[key], abs=1e-9)
        assert r.significant == (scores[key] >= ranked[last - 1] - 1e-12)
    assert got[None, 4, None, None].significant and not got[None, 1, None, None].significant


def test_slices_without_failures_or_rest(spark):
    columns = "run_id long, topic string, difficulty_level int, model_version string, equation_count int, solver_success boolean"
    got = reliability.failure_slices(spark.createDataFrame([(1, " A ", 1, None, None, True), (1, " A ", 1, None, None, True), (2, "a", 2, None, None, True)], columns)).collect()
    assert {tuple(r) for r in got} == {
        ("a", None, None, None, 2, 0, 0.0, None, None, False),
        *{(t, d, None, None, 1, 0, 0.0, 0.0, None, False) for t in (None, "a") for d in (1, 2)},
    }
    assert reliability.failure_slices(spark.createDataFrame([], columns)).count() == 0


def test_upgrade_weighs_problems_alike(spark):
    rows = [(1, "p", "v1", True, 10.0), (2, "p", "v1", False, 20.0), *[(k, "p", "v2", True, None) for k in range(3, 12)]]
    rows += [(20, "q", "v1", True, 5.0), (21, "q", "v2", False, 7.0), (22, "r", "v2", False, 7.0), (23, None, "v1", True, 1.0), (24, "q", "v1", None, 1.0)]
    df = spark.createDataFrame(rows + rows[:3], "run_id long, problem_id string, model_version string, solver_success boolean, total_pipeline_time_ms double")
    got = reliability.model_upgrade_check(reliability.versions_compared(df)).collect()
    assert [tuple(r) for r in got] == [("v1", "v2", 2, 0.75, 0.5, 5.0, 7.0, 1, 1)]


def test_broken_problems_are_stored(spark, data_root):
    worse = sum(r["worse"] for r in reliability.model_upgrade_check_at(spark, os.path.join(data_root, "sf0.001")).collect())
    stored = read_table(spark, shared_folder(spark, "tutorscope", "results"), "broken_problems")
    assert stored.count() == worse > 0 and stored.where("success_b >= success_a").count() == 0


def test_facts_take_the_version_in_force(spark):
    day = lambda m, d=1: dt.datetime(2025, m, d)
    bank = spark.createDataFrame(
        [("p", "x", " Algebra", 1, day(3)), ("p", "y", "", 2, day(6)), ("q", None, None, None, day(1))],
        "problem_id string, source string, topic string, difficulty_level int, last_updated timestamp_ntz",
    )
    rows = [
        (1, "p", day(1), None, None, "YES "), (2, "p", day(5), "GEO ", 4, "n"), (3, "p", day(6), " ", None, "maybe"),
        (4, "q", day(6), None, None, None), (5, "gone", day(6), "A", 1, "No"), (6, None, day(6), None, None, "y"),
    ]
    inter = spark.createDataFrame(
        [(i, 7, p, t, topic, level, hint, 1.5, 1.0) for i, p, t, topic, level, hint in rows * 2],
        "interaction_id long, user_id long, problem_id string, timestamp timestamp_ntz, topic string, difficulty_level int, hint_used string, response_time_seconds double, user_accuracy double",
    )
    got = {r[0]: tuple(r)[4:9] for r in facts.attempt_facts(inter, bank.union(bank)).collect()}
    date = lambda m: dt.date(2025, m, 1)
    assert got == {
        1: (date(3), "x", "algebra", 1, True), 2: (date(3), "x", "geo", 4, False), 3: (date(6), "y", None, 2, None),
        4: (date(1), None, None, None, None), 5: (None, None, "a", 1, False), 6: (None, None, None, None, True),
    }


def test_failing_rows_are_set_aside(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    failed = {(r["dataset"], r["rule"]): r["failed"] for r in facts.consistency_audit_at(spark, small).collect()}
    for dataset in ("interactions", "pipeline_runs"):
        aside = read_table(spark, shared_folder(spark, "tutorscope", "results"), f"inconsistent_{dataset}")
        counts = {r[0]: r[1] for r in aside.select(F.explode("broken_rules").alias("rule")).groupBy("rule").count().collect()}
        assert counts == {rule: n for (d, rule), n in failed.items() if d == dataset and n}
    marked = facts.with_broken_rules(interactions_at(spark, small), bank_at(spark, small).limit(0), facts.attempt_rules())
    assert marked.where("array_contains(checked_rules, 'topic')").count() == 0
    assert marked.where("problem_id IS NOT NULL AND NOT array_contains(broken_rules, 'known_problem')").count() == 0
