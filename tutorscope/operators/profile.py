"""Profiling operators: frequencies, summaries, distinct counts, column quality.

Every operator here is one scan with partial (map-side) aggregation; several
columns are profiled in the same pass by unpivoting them into (column, value)
pairs before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tutorscope.functions.columns import round_half_even
from tutorscope.operators.ordering import running_sum
from tutorscope.operators.quantiles import grouped_quantiles


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, n)``: rows per distinct non-null value of each column.

    Values are compared as exact text (integers written in decimal). Repeats count.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    )
    return (
        df.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def ordered_counts(df: DataFrame, columns: Sequence[str], value_type: str = "double") -> DataFrame:
    """``(column_name, value, ordinal, n)``: frequencies in ascending key order.

    ``ordinal`` is the value's 1-based position within its column, a running
    count over the distinct values that never gathers a column in one task.
    """
    counts = (
        df.select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value"))
                        for c in columns
                    ]
                )
            )
        )
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = running_sum(counts.withColumn("_one", F.lit(1)), ["column_name"], "value", "_one", "_ordinal")
    return ranked.select("column_name", "value", F.col("_ordinal").cast("int").alias("ordinal"), "n")


def top_values(df: DataFrame, column: str, k: int, rank_name: str = "rank") -> DataFrame:
    """The ``k`` most frequent non-null values: ``(rank, column, n)``.

    Ties go by value ascending. Spark plans the ``orderBy(...).limit(k)`` as a
    top-k that keeps only k rows per task.
    """
    top = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col(column).asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("n").desc(), F.col(column).asc())
    return top.select(F.row_number().over(w).cast("int").alias(rank_name), column, "n")


def numeric_summary(df: DataFrame, value: str, digits: int = 2) -> DataFrame:
    """One row: mean, median, sample standard deviation, min and max of a column.

    NULLs are skipped; the standard deviation is NULL below two values; every
    figure is rounded half to even. The median is exact at any size.
    """
    stats = grouped_quantiles(
        df.select(value),
        value,
        [],
        [0.0, 0.5, 1.0],
        ["min", "median", "max"],
        extra_aggs=[F.avg(value).alias("mean"), F.stddev_samp(value).alias("std")],
    )
    return stats.select(
        *[round_half_even(c, digits).alias(c) for c in ("mean", "median", "std", "min", "max")]
    )


def distinct_count(df: DataFrame, column: str) -> Column:
    """Exact number of distinct non-null values of a column (an aggregate)."""
    return F.count_distinct(F.col(column))


def column_profile(
    df: DataFrame, columns: Sequence[str], ranged: Sequence[str]
) -> DataFrame:
    """Data-quality table: one row per named column, in the given order.

    ``present`` says whether the column exists; ``non_null`` and ``total`` count
    values and rows; ``min_value`` and ``max_value`` are filled for the columns in
    ``ranged`` only. All figures come from one aggregate.
    """
    aggs = [F.count(F.lit(1)).alias("_total")]
    for c in columns:
        if c in df.columns:
            aggs.append(F.count(F.col(c)).alias(f"_nn_{c}"))
            if c in ranged:
                aggs.append(F.min(F.col(c)).cast("double").alias(f"_min_{c}"))
                aggs.append(F.max(F.col(c)).cast("double").alias(f"_max_{c}"))
    one = df.agg(*aggs)
    rows = []
    for i, c in enumerate(columns, start=1):
        present = c in df.columns
        rows.append(
            F.struct(
                F.lit(i).alias("ordinal"),
                F.lit(c).alias("column_name"),
                F.lit(present).alias("present"),
                (F.col(f"_nn_{c}") if present else F.lit(0).cast("long")).alias("non_null"),
                F.col("_total").alias("total"),
                (F.col(f"_min_{c}") if present and c in ranged else F.lit(None).cast("double")).alias("min_value"),
                (F.col(f"_max_{c}") if present and c in ranged else F.lit(None).cast("double")).alias("max_value"),
            )
        )
    return one.select(F.inline(F.array(*rows)))
