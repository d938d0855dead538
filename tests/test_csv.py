"""Dirty CSV exports read in many parts, against Python's own CSV reader."""

import csv

import pytest

from tutorscope.sources.csv import NA_TOKENS, read_interactions_csv, read_runs_csv
from tutorscope.sources.tables import RAW_INTERACTIONS, RAW_RUNS

#: Made up for the test: error texts with quotes, commas and line breaks of all kinds.
TRACES = ['Traceback:\n  at "solve", line 3\n\n  end', "a\r\nb", '"', '""\n"', "x,y", "\n", "plain", " padded ", "None", "\n".join(f'row "{k}"' for k in range(40))]


def _write(path, names, rows, end="\n", bom=""):
    with open(path, "w", newline="", encoding="utf-8") as out:
        out.write(bom)
        writer = csv.writer(out, lineterminator=end)
        writer.writerow(names)
        writer.writerows(rows)


@pytest.mark.parametrize("end,bom", [("\n", ""), ("\r\n", "\ufeff")])
def test_long_records_survive_many_splits(spark, tmp_path, end, bom):
    names = ["", *[f.name for f in reversed(RAW_RUNS.fields)], "note"]
    blank = dict.fromkeys(names, "") | {"timestamp": "2025-03-04T05:06:07", "note": 'x "quoted", y'}
    for part in range(2):
        rows = [blank | {"run_id": part * 1000 + k, "error_type": TRACES[k % len(TRACES)]} for k in range(300)]
        _write(tmp_path / f"part-{part}.csv", names, [[r[n] for n in names] for r in rows], end, bom)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 50
        got = {r.run_id: r.error_type for r in read_runs_csv(spark, str(tmp_path)).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    wanted = {part * 1000 + k: TRACES[k % len(TRACES)] for part in range(2) for k in range(300)}
    assert got == {k: None if t in NA_TOKENS else t for k, t in wanted.items()}


def _shuffled(plan):
    """Number of rows that the shuffles of an executed plan wrote."""
    kind = plan.nodeName()
    below = [plan.executedPlan()] if kind == "AdaptiveSparkPlan" else [plan.plan()] if kind.endswith("QueryStage") else [plan.children().apply(k) for k in range(plan.children().size())]
    own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "Exchange" else 0
    return own + sum(map(_shuffled, below))


def test_records_within_a_split_are_not_shuffled(spark, tmp_path):
    names = [f.name for f in RAW_RUNS.fields]
    blank = dict.fromkeys(names, "") | {"timestamp": "2025-03-04T05:06:07"}
    rows = [blank | {"run_id": k, "error_type": TRACES[k % len(TRACES)]} for k in range(3000)]
    _write(tmp_path / "runs.csv", names, [[r[n] for n in names] for r in rows])
    got = read_runs_csv(spark, str(tmp_path))
    assert len(got.collect()) == 3000
    assert _shuffled(got._jdf.queryExecution().executedPlan()) < 100


def test_large_ids_keep_every_digit(spark, tmp_path):
    names = [f.name for f in RAW_INTERACTIONS.fields]
    ids = ["9007199254740993", "9007199254740993.0", "-9007199254740993.", "1e+16", "5.5", "NA"]
    _write(tmp_path / "attempts.csv", names, [[i if n == "interaction_id" else "2025-03-04T05:06:07" if n == "timestamp" else "" for n in names] for i in ids])
    got = [r.interaction_id for r in read_interactions_csv(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted([9007199254740993, 9007199254740993, -9007199254740993, 10**16, None, None], key=str)


def test_missing_column_is_refused(spark, tmp_path):
    _write(tmp_path / "runs.csv", ["run_id"], [[1]])
    with pytest.raises(ValueError, match="missing required columns"):
        read_runs_csv(spark, str(tmp_path))
