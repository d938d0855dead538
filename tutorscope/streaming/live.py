"""Continuously maintained figures over the run log and learner attempts.

Both jobs read their table as a file stream, type it exactly as the batch load
does, and drop re-delivered rows by key. The run statistics must not depend on
arrival order, so their dedupe remembers every run id; the daily figures accept
rows up to a lateness bound, so their dedupe state only spans that bound
(``dropDuplicatesWithinWatermark``). Progress is checkpointed in
the given folder: a restart resumes after the last committed batch, neither
losing nor double-counting rows. Run statistics are few rows, so each batch commits them
as a new version in the result store (see ``sources.store``). Days are many, so a batch
only adds the figures that it changed, and readers take the newest of each.
"""

from __future__ import annotations

import datetime as dt
import sys
from urllib.parse import unquote

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tutorscope.sources.store import commit_run, new_run_id, read_table, shared_folder, stage_table
from tutorscope.sources.tables import RAW_INTERACTIONS, RAW_RUNS, type_interactions, type_runs

LATENESS = "30 days"
LATENESS_MS = 30 * 24 * 3600 * 1000


def _stream(spark: SparkSession, source: str, schema) -> DataFrame:
    """A file stream of parquet files under ``source``.

    ``source`` is a folder, whatever its name, a glob of folders or files, or one
    parquet file, which is watched by a glob that fits only its name.
    """
    reader = spark.readStream.schema(schema)
    if not any(ch in source for ch in "*?[{"):
        source = source.rstrip("/")
        files = spark.read.schema(schema).parquet(source).inputFiles()
        # A stream takes a path without a glob for a folder. Watching the file's folder
        # instead would list the tables beside it, which fails if they are partitioned.
        if len(files) == 1 and unquote(files[0]).rpartition("/")[2] == source.rpartition("/")[2]:
            source = f"{source[:-1]}[{source[-1]}]"
    return reader.parquet(source)


def _event_time(df: DataFrame) -> DataFrame:
    """Add ``_event``: the zoneless event time as the zoned timestamp watermarks need."""
    return df.withColumn("_event", F.col("timestamp").cast("timestamp"))


def _commit_batch(df: DataFrame, root: str, name: str, batch_id: int, run_tag: str) -> None:
    run_id = f"{batch_id:012d}-{run_tag}"
    stage_table(df, root, name, run_id)
    commit_run(df.sparkSession, root, [name], run_id, name)


def run_model_stats_stream(spark: SparkSession, source: str, root: str, checkpoint: str):
    """Start the per-model-version run statistics stream; returns the streaming query.

    Counts distinct runs, success % and mean run time per model version over all
    runs seen so far, each run counted once however often it is delivered.
    """
    runs = type_runs(_stream(spark, source, RAW_RUNS))
    # Runs may arrive in any order, however late, so the dedupe keeps every run
    # id seen; that state is sharded by run id across the state store's
    # partitions (a RocksDB state store keeps it on local disk).
    unique = runs.dropDuplicates(["run_id"])
    stats = unique.where(F.col("model_version").isNotNull()).groupBy("model_version").agg(
        F.count(F.lit(1)).alias("runs"),
        (F.avg(F.col("solver_success").cast("double")) * 100).alias("success_pct"),
        F.avg("total_pipeline_time_ms").alias("avg_time_ms"),
    )
    tag = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")

    def publish(batch: DataFrame, batch_id: int) -> None:
        _commit_batch(batch, root, "run_stream_model_stats", batch_id, tag)

    return (
        stats.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


DAY_STATE = "attempts long, acc_sum double, acc_n long, users array<bigint>"
BUCKET_OUT = "day date, bucket int, attempts long, learners long, acc_sum double, acc_n long"
DAY_BUCKETS = "interactions_stream_day_buckets"
# Learners of one day are spread over this many state keys by a hash of user_id,
# so no single state holds a whole busy day.
LEARNER_BUCKETS = 64


def _update_day(key, batches, state):
    """Fold one (day, learner bucket)'s new attempts into its state and emit its figures.

    The state keeps the bucket's distinct learners, so learners is exact; it is
    dropped once the watermark passes the end of the day plus the lateness bound.
    """
    day, bucket = key
    if state.hasTimedOut:
        state.remove()
        return
    if state.exists:
        attempts, acc_sum, acc_n, users = state.get
        seen = set(users)
    else:
        attempts, acc_sum, acc_n, seen = 0, 0.0, 0, set()
    for pdf in batches:
        attempts += len(pdf)
        acc = pdf["user_accuracy"].dropna()
        acc_sum += float(acc.sum())
        acc_n += int(acc.count())
        seen.update(int(u) for u in pdf["user_id"].dropna())
    state.update((attempts, acc_sum, acc_n, sorted(seen)))
    day_end = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)
    state.setTimeoutTimestamp(int(day_end.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) + LATENESS_MS)
    yield pd.DataFrame(
        {
            "day": [day],
            "bucket": [int(bucket)],
            "attempts": [attempts],
            "learners": [len(seen)],
            "acc_sum": [acc_sum],
            "acc_n": [acc_n],
        }
    )


def daily_accuracy_stream(spark: SparkSession, source: str, root: str, checkpoint: str):
    """Start the per-day attempts, learners and accuracy stream; returns the query.

    Attempts count on the date of their own time; rows up to LATENESS behind the
    newest time seen still count. Each attempt counts once however often it is
    delivered. State is kept per (day, learner bucket), and each batch adds the rows of the
    buckets that it changed; ``read_daily_accuracy`` sums up the newest ones.
    """
    # Ship the state function by value so Python workers need not have this
    # package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    inter = type_interactions(_stream(spark, source, RAW_INTERACTIONS))
    unique = _event_time(inter).withWatermark("_event", LATENESS).dropDuplicatesWithinWatermark(["interaction_id"])
    keyed = unique.select(
        F.to_date("timestamp").alias("day"),
        F.pmod(F.xxhash64("user_id"), F.lit(LEARNER_BUCKETS)).cast("int").alias("bucket"),
        "user_id",
        "user_accuracy",
        "_event",
    )
    updated = keyed.groupBy("day", "bucket").applyInPandasWithState(
        _update_day, BUCKET_OUT, DAY_STATE, "update", GroupStateTimeout.EventTimeTimeout
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        # a batch that runs again after a stop adds equal rows, which change nothing
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.parquet(f"{root}/{DAY_BUCKETS}/{new_run_id()}")

    return (
        updated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def _newest_buckets(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """The newest row of every (day, learner bucket), and all files that hold rows."""
    stored = spark.read.schema(f"{BUCKET_OUT}, batch long").parquet(f"{root}/{DAY_BUCKETS}/*")
    newest = stored.groupBy("day", "bucket").agg(F.max_by(F.struct(*stored.columns), "batch").alias("r")).select("r.*")
    return newest, stored.inputFiles()


def read_daily_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, distinct learners and mean accuracy per day, as of the last finished batch."""
    return _newest_buckets(spark, root)[0].groupBy("day").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("learners").alias("learners"),  # the buckets' learners are disjoint
        F.try_divide(F.sum("acc_sum"), F.sum("acc_n")).alias("avg_accuracy"),
    )


def fold_daily_accuracy(spark: SparkSession, root: str) -> list[str]:
    """Store the newest figures of all days together, and return the files that this makes superfluous.

    To be run now and then beside the stream; the caller deletes the returned files once no reader uses them.
    """
    newest, files = _newest_buckets(spark, root)
    newest.write.parquet(f"{root}/{DAY_BUCKETS}/{new_run_id()}")
    return files


def run_model_stats(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Run the run-statistics stream over what is available and return its result."""
    q = run_model_stats_stream(spark, source, root, f"{root}/checkpoints/run_stream_model_stats")
    q.awaitTermination()
    return read_table(spark, root, "run_stream_model_stats")


def daily_accuracy(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Run the daily accuracy stream over what is available and return its result."""
    q = daily_accuracy_stream(spark, source, root, f"{root}/checkpoints/interactions_stream_daily_accuracy")
    q.awaitTermination()
    return read_daily_accuracy(spark, root)


def run_stream_model_stats_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the run log of a data folder into per-model statistics."""
    root = shared_folder(spark, "tutorscope", "streams", new_run_id())
    return run_model_stats(spark, f"{data_dir}/pipeline_runs.parquet", root)


def interactions_stream_daily_accuracy_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the learner attempts of a data folder into per-day figures."""
    root = shared_folder(spark, "tutorscope", "streams", new_run_id())
    return daily_accuracy(spark, f"{data_dir}/interactions.parquet", root)
