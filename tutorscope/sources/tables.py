"""Raw inputs read by declared schema, and their typed forms.

Each raw table arrives as a CSV export would hold it: numeric columns are often
text with junk in them. A load job reads the raw columns by name, coerces the
numeric text, parses the event time strictly (one malformed value fails the job)
and keeps every row, repeats included. Labels are passed through unchanged; the
reports decide how to compare them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tutorscope.functions.columns import coerce_double, nan_to_null, strict_timestamp

EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"
DATE_PATTERN = "yyyy-MM-dd"

# Raw column types as exported: run log.
RAW_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("problem_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("difficulty_level", T.IntegerType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("problem_length_words", T.StringType()),
        T.StructField("equation_count", T.IntegerType()),
        T.StructField("extraction_time_ms", T.DoubleType()),
        T.StructField("embedding_time_ms", T.DoubleType()),
        T.StructField("solver_time_ms", T.DoubleType()),
        T.StructField("total_pipeline_time_ms", T.StringType()),
        T.StructField("text_cleaning_success", T.BooleanType()),
        T.StructField("equation_extraction_success", T.BooleanType()),
        T.StructField("embedding_success", T.BooleanType()),
        T.StructField("solver_success", T.BooleanType()),
        T.StructField("error_occurred", T.BooleanType()),
        T.StructField("error_type", T.StringType()),
    ]
)

# Raw column types as exported: learner attempts.
RAW_INTERACTIONS = T.StructType(
    [
        T.StructField("interaction_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("problem_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("grade_level", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("time_of_day", T.StringType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("difficulty_level", T.IntegerType()),
        T.StructField("hint_used", T.StringType()),
        T.StructField("attempt_number", T.IntegerType()),
        T.StructField("study_hours_per_week", T.StringType()),
        T.StructField("previous_math_score", T.StringType()),
        T.StructField("response_time_seconds", T.StringType()),
        T.StructField("user_accuracy", T.StringType()),
        T.StructField("confidence_rating", T.StringType()),
    ]
)

# Raw column types as exported: problem catalogue.
RAW_PROBLEM_BANK = T.StructType(
    [
        T.StructField("problem_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("grade_level", T.IntegerType()),
        T.StructField("difficulty_level", T.IntegerType()),
        T.StructField("last_updated", T.StringType()),
        T.StructField("equation_complexity_score", T.StringType()),
        T.StructField("problem_length_words", T.IntegerType()),
        T.StructField("equation_count", T.IntegerType()),
        T.StructField("avg_solving_time_seconds", T.StringType()),
        T.StructField("success_rate", T.StringType()),
        T.StructField("avg_attempts_to_solve", T.StringType()),
        T.StructField("verified_by_human", T.BooleanType()),
    ]
)

# Raw column types of either corpus split.
RAW_QA = T.StructType(
    [
        T.StructField("qa_id", T.LongType()),
        T.StructField("question", T.StringType()),
        T.StructField("answer", T.StringType()),
    ]
)

RUNS_DOUBLE_TEXT = ["problem_length_words", "total_pipeline_time_ms"]
RUNS_DOUBLE = ["extraction_time_ms", "embedding_time_ms", "solver_time_ms"]
INTERACTIONS_DOUBLE_TEXT = [
    "study_hours_per_week",
    "previous_math_score",
    "response_time_seconds",
    "user_accuracy",
    "confidence_rating",
]
PROBLEM_BANK_DOUBLE_TEXT = [
    "equation_complexity_score",
    "avg_solving_time_seconds",
    "success_rate",
    "avg_attempts_to_solve",
]


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a parquet table and select the declared columns by name, cast to their types.

    A missing column fails here, before any work is done.
    """
    raw = spark.read.parquet(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path}: missing required columns {missing}")
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _typed(df: DataFrame, schema: T.StructType, conversions: dict[str, Column]) -> DataFrame:
    return df.select(
        *[conversions.get(f.name, F.col(f.name)).alias(f.name) for f in schema.fields]
    )


def type_runs(raw: DataFrame) -> DataFrame:
    """Typed run log from raw columns: coerced numbers, strict run time, NaN as NULL."""
    conv = {c: coerce_double(c) for c in RUNS_DOUBLE_TEXT}
    conv.update({c: nan_to_null(c) for c in RUNS_DOUBLE})
    conv["timestamp"] = strict_timestamp("timestamp", EVENT_TIME_PATTERN, "run timestamp")
    return _typed(raw, RAW_RUNS, conv)


def type_interactions(raw: DataFrame) -> DataFrame:
    """Typed learner attempts: five coerced numbers and a strict attempt time."""
    conv = {c: coerce_double(c) for c in INTERACTIONS_DOUBLE_TEXT}
    conv["timestamp"] = strict_timestamp("timestamp", EVENT_TIME_PATTERN, "attempt timestamp")
    return _typed(raw, RAW_INTERACTIONS, conv)


def type_problem_bank(raw: DataFrame) -> DataFrame:
    """Typed catalogue: four coerced numbers and a strict update date at midnight."""
    conv = {c: coerce_double(c) for c in PROBLEM_BANK_DOUBLE_TEXT}
    conv["last_updated"] = strict_timestamp("last_updated", DATE_PATTERN, "update date")
    return _typed(raw, RAW_PROBLEM_BANK, conv)


def load_runs(spark: SparkSession, path: str) -> DataFrame:
    """The typed run log read from a parquet file or folder."""
    return type_runs(read_declared(spark, path, RAW_RUNS))


def load_interactions(spark: SparkSession, path: str) -> DataFrame:
    """The typed learner attempts read from a parquet file or folder."""
    return type_interactions(read_declared(spark, path, RAW_INTERACTIONS))


def load_problem_bank(spark: SparkSession, path: str) -> DataFrame:
    """The typed problem catalogue read from a parquet file or folder."""
    return type_problem_bank(read_declared(spark, path, RAW_PROBLEM_BANK))


def load_corpus(spark: SparkSession, splits: dict[str, str]) -> DataFrame:
    """Union of the corpus splits, each row tagged with its split name.

    ``splits`` maps a split name to its parquet path, e.g.
    ``{'train': ..., 'validation': ...}``. Texts pass unchanged and repeats stay.
    """
    parts = [
        read_declared(spark, path, RAW_QA).select(
            "qa_id", F.lit(name).alias("split"), "question", "answer"
        )
        for name, path in splits.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_path(base: str, name: str) -> str:
    """Path of a named parquet table inside a data folder."""
    return os.path.join(base, f"{name}.parquet")


def corpus_splits(base: str) -> dict[str, str]:
    """The corpus split files of a data folder; the test split is called validation."""
    return {"train": table_path(base, "qa_train"), "validation": table_path(base, "qa_test")}
