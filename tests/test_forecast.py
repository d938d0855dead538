"""Forecasts of later attempts against a plain recount and a dense fit."""

import datetime
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest

from tutorscope.plans.forecast import TABLES, forecast_attempts, next_attempt_forecast_at
from tutorscope.plans.interactions import interactions_at
from tutorscope.sources.store import read_table, shared_folder

SCHEMA = "interaction_id long, user_id long, problem_id string, timestamp timestamp_ntz, difficulty_level int, user_accuracy double"
START = datetime.datetime(2025, 3, 30)


def _recounted(rows):
    """Labels and chances of the later attempts, the coefficients and the last time learnt from."""
    rows = sorted(({r[0]: r for r in rows if r[5] in (0, 1)}).values(), key=lambda r: r[3])

    tally, x = defaultdict(lambda: [1, 1]), []  # wrong and right answers so far, one more each
    for _, moment in groupby(rows, key=lambda r: r[3]):
        moment = list(moment)
        for r in moment:
            past = [tally[place, r[place]] if r[place] is not None else [1, 1] for place in (1, 2)]
            x.append([1, *[np.log(right / wrong) for wrong, right in past], r[4] or 0])
        for r in moment:
            for place in (1, 2):
                tally[place, r[place]][int(r[5])] += 1
    x = np.array(x)
    y = np.array([r[5] for r in rows])
    until = rows[int(np.ceil(0.75 * len(rows))) - 1][3]
    learnt = np.array([r[3] <= until for r in rows])
    b, ridge = np.zeros(4), np.array([0, 1, 1, 1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x[learnt] @ b))
        slope = x[learnt].T @ (y[learnt] - p) - ridge * b
        b += np.linalg.solve(x[learnt].T @ (x[learnt] * (p * (1 - p))[:, None]) + np.diag(ridge), slope)
    chances = 1 / (1 + np.exp(-x @ b))
    return {r[0]: (int(r[5]), c) for r, c, old in zip(rows, chances, learnt) if not old}, b, until


def _attempts():
    draw = np.random.default_rng(8)
    rows = []
    for k in range(900):
        user = 0 if k % 3 == 0 else int(draw.integers(1, 12))
        level = None if k % 17 == 0 else int(draw.integers(1, 6))
        right = float(draw.random() < 1 / (1 + np.exp((level or 3) / 2 - user / 4)))
        # hours repeat, so that many attempts share a time
        rows.append((k, user, None if k % 13 == 0 else f"P{draw.integers(9)}", START + datetime.timedelta(hours=int(draw.integers(300))), level, right))
    return rows + rows[:50] + [(9001, 1, "P1", START, 1, 0.5), (9002, 1, "P1", START, 1, None)]


def test_matches_a_recount(spark):
    rows = _attempts()
    wanted, b, until = _recounted(rows)
    later, model, quality = forecast_attempts(spark.createDataFrame(rows, SCHEMA))
    got = {r.interaction_id: (r.label, r.chance) for r in later.collect()}
    assert got.keys() == wanted.keys() and len(got) == later.count()
    assert all(got[k][0] == wanted[k][0] and got[k][1] == pytest.approx(wanted[k][1], rel=1e-3) for k in wanted)
    *coefficients, learnt_until = model.first()
    assert coefficients == pytest.approx(list(b), abs=1e-4) and learnt_until == until
    labels, chances = map(np.array, zip(*wanted.values()))
    pairs = chances[labels == 1][:, None] - chances[labels == 0]
    row = quality.first()
    assert row.attempts == len(wanted)
    assert row.auc == pytest.approx(((pairs > 0) + (pairs == 0) / 2).mean(), abs=1e-3)
    assert row.log_loss == pytest.approx(-np.log(np.where(labels == 1, chances, 1 - chances)).mean(), abs=1e-4)


def test_one_outcome_gives_no_chance(spark):
    rows = [(k, 1, "a", START + datetime.timedelta(hours=k), 1, float(k == 7)) for k in range(8)]
    later, model, quality = forecast_attempts(spark.createDataFrame(rows, SCHEMA))
    assert sorted(tuple(r) for r in later.collect()) == [(6, 0, None), (7, 1, None)]
    assert model.first().constant is None and quality.first().attempts == 0
    assert forecast_attempts(spark.createDataFrame([], SCHEMA))[0].count() == 0


def test_stored_with_model_and_quality(spark, data_root):
    folder = f"{data_root}/odd"
    columns = ["interaction_id", "user_id", "problem_id", "timestamp", "difficulty_level", "user_accuracy"]
    wanted = _recounted([tuple(r) for r in interactions_at(spark, folder).select(columns).collect()])[0]
    got = next_attempt_forecast_at(spark, folder)
    assert got.columns == ["interaction_id", "label", "chance"]
    assert {r.interaction_id: r.chance for r in got.collect()} == pytest.approx({k: c for k, (_, c) in wanted.items()}, rel=1e-3)
    root = shared_folder(spark, "tutorscope", "results")
    assert [read_table(spark, root, name).count() for name in TABLES[1:]] == [1, 1]
