"""Each query with check SQL equals DuckDB's answer over the same raw tables.

A module constant ``NAME_SQL`` states the result of the query ``name_at`` in the
same module.
"""

import math
import os

import duckdb
import pytest

from tutorscope.plans import corpus, datasets, facts, interactions, problem_bank, reliability, runs, scorecards

TABLES = ["pipeline_runs", "interactions", "problem_bank", "qa_train", "qa_test"]
MODULES = [runs, interactions, problem_bank, datasets, corpus, scorecards, reliability, facts]
PAIRS = [
    (m, name[: -len("_SQL")].lower())
    for m in MODULES
    for name in dir(m)
    if name.endswith("_SQL") and not name.startswith("_")
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    return v


@pytest.mark.parametrize("module,query", PAIRS, ids=[q for _, q in PAIRS])
def test_query_equals_check_sql(spark, data_root, module, query):
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    res = con.execute(getattr(module, f"{query.upper()}_SQL"))
    expected = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=repr)
    got_df = getattr(module, f"{query}_at")(spark, folder)
    assert got_df.columns == [d[0] for d in res.description]
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=repr)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-9, abs=1e-9)
            else:
                assert a == b
