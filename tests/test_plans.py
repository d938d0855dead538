"""Plan checks: batch queries run entirely in the JVM, with no Python UDF node."""

import inspect
import os

import pytest

from tutorscope.plans import corpus, datasets, interactions, problem_bank, runs

WRITES = {"runs_report_at", "interactions_report_at", "problem_bank_report_at", "corpus_report_at", "report_refresh_at", "overview_json_sink_at"}
QUERIES = [
    (m, name)
    for m in (runs, interactions, problem_bank, corpus, datasets)
    for name, fn in inspect.getmembers(m, inspect.isfunction)
    if name.endswith("_at") and fn.__module__ == m.__name__ and name not in WRITES
    and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("module,name", QUERIES, ids=[n for _, n in QUERIES])
def test_no_python_in_plan(spark, data_root, module, name):
    df = getattr(module, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in PYTHON_NODES if node in plan]
