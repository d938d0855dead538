"""Stored result tables with all-or-nothing replacement.

A table lives under ``<root>/<name>/``. Each write goes to a fresh version folder
``<name>/data/run=<run_id>``. Only after every table of a report is written does
one commit record under ``<root>/commits/`` name them all. Readers take each
table's newest committed version. So an interrupted or failed report leaves
nothing visible, a rerun simply commits a newer version, and nothing is ever
deleted or appended to: old versions stay until their owner deletes what
``outdated_versions`` lists.

Run ids sort by time, so "newest" needs no clock agreement beyond the writer's.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def new_run_id() -> str:
    """A time-ordered, unique id for one refresh run."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


def stage_table(df: DataFrame, root: str, name: str, run_id: str) -> str:
    """Write ``df`` as the uncommitted version ``run_id`` of table ``name``.

    Returns the version's data path, which the writer may read at once; readers
    of the store see it only after ``commit_run``. Fails rather than overwrite.
    """
    path = f"{root}/{name}/data/run={run_id}"
    df.write.mode("errorifexists").parquet(path)
    return path


def commit_run(spark: SparkSession, root: str, names: list[str], run_id: str, label: str) -> None:
    """Make the staged versions of ``names`` visible together.

    One small write job records all of them; the job either commits as a whole
    or leaves no record, so a report's tables switch to the new run together.
    """
    rows = [(n, run_id) for n in names]
    spark.createDataFrame(rows, "table string, run_id string").coalesce(1).write.mode("errorifexists").json(
        f"{root}/commits/{run_id}-{label}"
    )


def latest_run(spark: SparkSession, root: str, name: str) -> str | None:
    """Run id of the newest committed version of a table, or None if there is none."""
    try:
        commits = spark.read.schema("table string, run_id string").json(f"{root}/commits/*")
        row = commits.where(F.col("table") == name).agg(F.max("run_id")).first()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return row[0] if row else None


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest committed version of a stored table."""
    run_id = latest_run(spark, root, name)
    if run_id is None:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    return spark.read.parquet(f"{root}/{name}/data/run={run_id}")


def outdated_versions(spark: SparkSession, root: str, keep: int = 1) -> DataFrame:
    """``table``, ``run_id`` and ``path`` of all committed versions but the newest ``keep`` of each table.

    Nothing here deletes them: the owner of the store does, once no reader uses them any more.
    """
    newest_first = Window.partitionBy("table").orderBy(F.desc("run_id"))
    commits = spark.read.schema("table string, run_id string").json(f"{root}/commits/*").distinct()
    old = commits.withColumn("age", F.row_number().over(newest_first)).where(F.col("age") > keep)
    return old.select("table", "run_id", F.concat(F.lit(f"{root}/"), "table", F.lit("/data/run="), "run_id").alias("path"))


def published(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as the newest version of table ``name`` among the shared results, and return what was stored."""
    spark, run_id = df.sparkSession, new_run_id()
    root = shared_folder(spark, "tutorscope", "results")
    path = stage_table(df, root, name, run_id)
    commit_run(spark, root, [name], run_id, name)
    return spark.read.schema(df.schema).parquet(path)


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location.

    The location is read from ``spark.checkpoint.dir``; a session without one
    must be given a folder explicitly.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; pass an output folder explicitly")
    return "/".join([base.rstrip("/"), *parts])


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's shared checkpoint folder and cut its lineage.

    The folder comes from the running context or the ``spark.checkpoint.dir``
    setting; executors lost later re-read the files instead of recomputing.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise ValueError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        context.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
