"""Reports, stores and streams on the small and odd tables."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tutorscope.plans import corpus, datasets, interactions, problem_bank, runs
from tutorscope.sources.store import outdated_versions, read_table
from tutorscope.sources.tables import corpus_splits, table_path
from tutorscope.streaming import live


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_loads_keep_every_row(spark, odd):
    assert runs.runs_at(spark, odd).count() == spark.read.parquet(table_path(odd, "pipeline_runs")).count()
    assert interactions.interactions_at(spark, odd).count() == spark.read.parquet(table_path(odd, "interactions")).count()
    assert corpus.corpus_at(spark, odd).count() == sum(
        spark.read.parquet(p).count() for p in corpus_splits(odd).values()
    )


def test_pivot_fills_unseen_cells_only(spark):
    df = spark.createDataFrame([(6, "a", 1.0), (6, "b", None), (7, "a", 0.5)], "grade_level int, topic string, user_accuracy double")
    got = {(r[0], r[1]): r[2] for r in interactions.grade_topic_pivot(df).collect()}
    assert got == {(6, "a"): 1.0, (6, "b"): None, (7, "a"): 0.5, (7, "b"): 0.0}


def test_eta_squared_counts_missing_rows(spark):
    rows = [(1, "1"), (1, None), (1, "2"), (1, "3"), (2, "2"), (2, "3"), (2, "4"), (3, "3"), (3, "4"), (3, "5")]
    df = spark.createDataFrame(rows, "difficulty_level int, avg_solving_time_seconds string").withColumn(
        "avg_solving_time_seconds", F.col("avg_solving_time_seconds").cast("double")
    )
    r = problem_bank.solving_time_anova(df).first()
    assert r["f_statistic"] == 3.0 and r["p_value"] == 0.125
    assert (r["eta_squared"], r["eta_squared_textbook"]) == (0.5833, 0.5)


def test_reports_store_and_replace(spark, odd, scratch):
    out = os.path.join(scratch, "results")
    head = runs.runs_report(spark, table_path(odd, "pipeline_runs"), out)
    assert head.where("section = 'overview' AND metric = 'total_records'").count() == 1
    first = read_table(spark, out, "runs_overview").collect()
    runs.runs_report(spark, table_path(odd, "pipeline_runs"), out)
    assert read_table(spark, out, "runs_overview").collect() == first
    assert read_table(spark, out, "top_errors").count() <= 10
    old = outdated_versions(spark, out).collect()
    assert len({r["run_id"] for r in old}) == 1 and {"runs_overview", "top_errors"} <= {r["table"] for r in old}
    for r in old:
        shutil.rmtree(r["path"])
    assert read_table(spark, out, "runs_overview").collect() == first


def test_refresh_reports_each_dataset(spark, data_root, scratch):
    small = os.path.join(data_root, "sf0.001")
    inputs = {
        "pipeline": table_path(small, "pipeline_runs"),
        "interactions": os.path.join(scratch, "no_such_table.parquet"),
        "problem_bank": table_path(small, "problem_bank"),
    }
    got = {r["dataset"]: (r["ok"], r["status"]) for r in datasets.report_refresh(spark, inputs, corpus_splits(small), os.path.join(scratch, "r")).collect()}
    assert got["pipeline"] == (True, "partial") and got["interactions"] == (False, "partial")
    assert got["problem_bank"][0] and got["corpus"][0]


def test_stream_counts_each_run_once(spark, data_root, scratch):
    small = os.path.join(data_root, "sf0.001")
    streamed = {r["model_version"]: r["runs"] for r in live.run_model_stats(spark, f"{small}/pipeline_runs.parquet", scratch).collect()}
    batch = runs.runs_at(spark, small).where("model_version IS NOT NULL").groupBy("model_version").agg(F.count_distinct("run_id").alias("n"))
    assert streamed == {r[0]: r[1] for r in batch.collect()}


def test_daily_stream_matches_batch(spark, data_root, scratch):
    small = os.path.join(data_root, "sf0.001")
    streamed = {r["day"]: (r["attempts"], r["learners"], r["avg_accuracy"]) for r in live.daily_accuracy(spark, f"{small}/interactions.parquet", scratch).collect()}
    inter = interactions.interactions_at(spark, small).dropDuplicates(["interaction_id"])
    batch = inter.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("a"), F.count_distinct("user_id").alias("l"), F.avg("user_accuracy").alias("m")
    )
    expected = {r["day"]: (r["a"], r["l"], r["m"]) for r in batch.collect()}
    assert streamed.keys() == expected.keys()
    for day, (a, l, m) in expected.items():
        sa, sl, sm = streamed[day]
        assert (sa, sl) == (a, l)
        assert (sm is None and m is None) or sm == pytest.approx(m)


@pytest.mark.parametrize("files", [1, 3])
def test_daily_stream_reads_tables_of_several_files(spark, scratch, files):
    rows = [(k, k % 4, f"2025-03-0{k % 2 + 1}T10:00:00", str(k % 3 // 2)) for k in range(12)]
    table = spark.createDataFrame(rows, "interaction_id long, user_id long, timestamp string, user_accuracy string")
    table.repartition(files).write.parquet(table_path(scratch, "interactions"))
    got = sorted(tuple(r) for r in live.interactions_stream_daily_accuracy_at(spark, scratch).collect())
    assert [(str(day), attempts, learners) for day, attempts, learners, _ in got] == [("2025-03-01", 6, 2), ("2025-03-02", 6, 2)]
    assert [accuracy for *_, accuracy in got] == pytest.approx([1 / 3, 1 / 3])


@pytest.mark.parametrize("files", [1, 3])
def test_run_stream_reads_tables_of_several_files(spark, scratch, files):
    rows = [(k, f"v{k % 2}", "2025-03-01T10:00:00", k % 4 == 0, str(k)) for k in range(8)]
    table = spark.createDataFrame(rows, "run_id long, model_version string, timestamp string, solver_success boolean, total_pipeline_time_ms string")
    table.repartition(files).write.parquet(table_path(scratch, "pipeline_runs"))
    got = sorted(tuple(r) for r in live.run_stream_model_stats_at(spark, scratch).collect())
    assert got == [("v0", 4, 50.0, 3.0), ("v1", 4, 0.0, 4.0)]


@pytest.mark.parametrize("ending", ["", "/", "/users.parquet/.."])
def test_run_stream_reads_one_file_beside_partitioned_tables(spark, data_root, scratch, ending):
    shutil.copy(table_path(os.path.join(data_root, "sf0.001"), "pipeline_runs"), scratch)
    for name, column in (("users", "grade"), ("visits", "day")):
        spark.range(4).withColumn(column, F.col("id") % 2).write.partitionBy(column).parquet(table_path(scratch, name))
    got = {r["model_version"]: r["runs"] for r in live.run_stream_model_stats_at(spark, scratch + ending).collect()}
    batch = runs.runs_at(spark, scratch).where("model_version IS NOT NULL").groupBy("model_version").agg(F.count_distinct("run_id").alias("n"))
    assert got == {r[0]: r[1] for r in batch.collect()}


def test_stream_restart_neither_loses_nor_double_counts(spark, data_root, scratch):
    small = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(table_path(small, "pipeline_runs"))
    source = os.path.join(scratch, "incoming")
    first = raw.where("run_id % 2 = 0")
    first.coalesce(1).write.parquet(os.path.join(source, "a"))
    root = os.path.join(scratch, "store")
    checkpoint = os.path.join(root, "checkpoints", "runs")
    live.run_model_stats_stream(spark, source + "/*", root, checkpoint).awaitTermination()
    # The rest arrives later, together with a re-delivery of the first part.
    raw.where("run_id % 2 = 1").coalesce(1).write.parquet(os.path.join(source, "b"))
    first.coalesce(1).write.parquet(os.path.join(source, "c"))
    live.run_model_stats_stream(spark, source + "/*", root, checkpoint).awaitTermination()
    got = {r["model_version"]: (r["runs"], r["success_pct"], r["avg_time_ms"]) for r in read_table(spark, root, "run_stream_model_stats").collect()}
    typed = runs.runs_at(spark, small).dropDuplicates(["run_id"]).where("model_version IS NOT NULL")
    exp = typed.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n"),
        (F.avg(F.col("solver_success").cast("double")) * 100).alias("s"),
        F.avg("total_pipeline_time_ms").alias("t"),
    )
    expected = {r["model_version"]: (r["n"], r["s"], r["t"]) for r in exp.collect()}
    assert got.keys() == expected.keys()
    for k, (n, s, t) in expected.items():
        assert got[k][0] == n
        assert got[k][1] == pytest.approx(s) and got[k][2] == pytest.approx(t)


def test_daily_batches_store_only_what_they_change(spark, data_root, scratch):
    small = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(table_path(small, "interactions")).where("timestamp < '2025-01-20'")
    source, root = os.path.join(scratch, "incoming"), os.path.join(scratch, "store")
    stored = lambda: spark.read.parquet(f"{root}/{live.DAY_BUCKETS}/*")

    def arrive(name, rows):
        rows.coalesce(1).write.parquet(os.path.join(source, name))
        live.daily_accuracy_stream(spark, source + "/*", root, os.path.join(scratch, "progress")).awaitTermination()
        return {r["day"]: r["attempts"] for r in live.read_daily_accuracy(spark, root).collect()}

    early = raw.where("timestamp < '2025-01-15'")
    arrive("a", early)
    before = stored().count()
    # later attempts, one late one and a re-delivery of all early ones
    late = early.limit(1).withColumn("interaction_id", F.lit(-1).cast("long"))
    got = arrive("b", raw.where("timestamp >= '2025-01-15'").union(late).union(early))
    changed = raw.where("timestamp >= '2025-01-15'").union(late).select(F.to_date("timestamp"), F.pmod(F.xxhash64("user_id"), F.lit(live.LEARNER_BUCKETS)))
    assert stored().count() - before == changed.distinct().count()
    everything = raw.union(late).groupBy(F.to_date("timestamp")).agg(F.count_distinct("interaction_id"))
    assert got == {r[0]: r[1] for r in everything.collect()}

    wanted = sorted(map(tuple, live.read_daily_accuracy(spark, root).collect()))
    for file in live.fold_daily_accuracy(spark, root):
        os.remove(file.removeprefix("file://"))
    assert sorted(map(tuple, live.read_daily_accuracy(spark, root).collect())) == wanted


def test_overview_documents_parse_to_the_overviews(spark, data_root):
    import json

    small = os.path.join(data_root, "sf0.001")
    r, i, b = runs.runs_at(spark, small), interactions.interactions_at(spark, small), problem_bank.bank_at(spark, small)
    docs = {row["dataset"]: (row["status"], json.loads(row["data"])) for row in datasets.overview_documents(r, i, b).collect()}
    expected = {
        "pipeline": (runs.overview(r), "timestamp"),
        "interactions": (interactions.overview(i), "timestamp"),
        "problem_bank": (problem_bank.overview(b), "last_updated"),
    }
    assert docs.keys() == expected.keys()
    for name, (ov, _) in expected.items():
        status, data = docs[name]
        assert status == "success"
        want = ov.first().asDict()
        assert {k: data[k] for k in want} == want
        assert set(data) == set(want) | {"start_date", "end_date"}
