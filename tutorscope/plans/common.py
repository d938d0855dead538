"""Helpers shared by the four reports: date ranges, findings and headline rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

FINDINGS_SCHEMA = "ordinal int, finding string, level string, value double, message string"
HEADLINE_SCHEMA = "section string, metric string, value string"


def date_range(df: DataFrame, column: str, dataset: str) -> DataFrame:
    """One row: ``(dataset, start_date, end_date)`` as YYYY-MM-DD of a time column."""
    return df.agg(
        F.lit(dataset).alias("dataset"),
        F.date_format(F.min(column), "yyyy-MM-dd").alias("start_date"),
        F.date_format(F.max(column), "yyyy-MM-dd").alias("end_date"),
    )


def one_row(df: DataFrame) -> Row:
    """The single row of a one-row result, or an all-NULL row if it is empty."""
    row = df.first()
    if row is None:
        return Row(**{c: None for c in df.columns})
    return row


def findings_frame(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """A findings table from ``(ordinal, finding, level, value, message)`` tuples."""
    clean = [(o, f, lvl, None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v), m) for o, f, lvl, v, m in rows]
    return spark.createDataFrame(clean, FINDINGS_SCHEMA)


def text_value(v) -> str | None:
    """A figure as text: shortest round-trip numbers, true/false, NULL as None."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        return repr(v)
    return str(v)


def headline_frame(spark: SparkSession, items: Sequence[tuple[str, str, object]]) -> DataFrame:
    """``(section, metric, value)`` rows with every value as text."""
    return spark.createDataFrame([(s, m, text_value(v)) for s, m, v in items], HEADLINE_SCHEMA)


def grade(value: float | None, levels: Sequence[tuple[float, str]], otherwise: str, below: bool = False) -> str:
    """The first level whose threshold ``value`` strictly exceeds (or, with
    ``below``, strictly falls under); NULL takes ``otherwise``."""
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return otherwise
    for threshold, level in levels:
        if (value < threshold) if below else (value > threshold):
            return level
    return otherwise


def duckdb_number(column: str) -> str:
    """DuckDB text-to-number coercion matching ``coerce_double`` (for check SQL)."""
    pattern = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    return (
        f"CASE WHEN regexp_matches(trim(CAST({column} AS VARCHAR)), '{pattern}') "
        f"THEN CAST(trim(CAST({column} AS VARCHAR)) AS DOUBLE) END"
    )


def duckdb_quantile(sorted_list: str, n: str, p: float) -> str:
    """DuckDB quantile at 0-based position (n-1)p of a sorted list, interpolated as
    ``(ceil - pos)·lower + (pos - floor)·upper`` (the arithmetic Spark's percentile uses)."""
    pos = f"(({n} - 1) * {p!r})"
    lo = f"{sorted_list}[CAST(floor({pos}) AS BIGINT) + 1]"
    hi = f"{sorted_list}[CAST(ceil({pos}) AS BIGINT) + 1]"
    return (
        f"CASE WHEN floor({pos}) = ceil({pos}) OR {lo} = {hi} THEN {lo} "
        f"ELSE (ceil({pos}) - {pos}) * {lo} + ({pos} - floor({pos})) * {hi} END"
    )


def duckdb_box_sql(values: str, key: str, with_mean: bool = False, with_notch: bool = False) -> str:
    """DuckDB box-figure SQL over a query ``values`` yielding columns ``g`` and ``x``."""
    mean = "avg(k.x) AS mean, " if with_mean else ""
    notch = (
        ", q.median - 1.57 * (q.q3 - q.q1) / sqrt(q.n) AS notch_low, q.median + 1.57 * (q.q3 - q.q1) / sqrt(q.n) AS notch_high"
        if with_notch
        else ""
    )
    return f"""
WITH k AS (SELECT g, x FROM ({values}) WHERE g IS NOT NULL AND x IS NOT NULL),
s AS (SELECT g, CAST(count(*) AS BIGINT) AS n, list_sort(list(x)) AS xs FROM k GROUP BY g),
q AS (SELECT g, n, {duckdb_quantile("xs", "n", 0.25)} AS q1, {duckdb_quantile("xs", "n", 0.5)} AS median,
             {duckdb_quantile("xs", "n", 0.75)} AS q3 FROM s)
SELECT q.g AS {key}, q.n, {mean}q.q1, q.median, q.q3,
       least(q.q1, min(CASE WHEN k.x >= q.q1 - 1.5 * (q.q3 - q.q1) THEN k.x END)) AS whisker_low,
       greatest(q.q3, max(CASE WHEN k.x <= q.q3 + 1.5 * (q.q3 - q.q1) THEN k.x END)) AS whisker_high,
       CAST(count(CASE WHEN k.x < q.q1 - 1.5 * (q.q3 - q.q1) OR k.x > q.q3 + 1.5 * (q.q3 - q.q1) THEN 1 END) AS BIGINT) AS n_outliers{notch}
FROM q JOIN k ON k.g = q.g
GROUP BY q.g, q.n, q.q1, q.median, q.q3
"""


def duckdb_trimmed_sql(values: str, upper_only: bool = False) -> str:
    """DuckDB rows of ``values`` (columns ``g``, ``x``) inside whole-table Tukey fences."""
    low = "" if upper_only else "AND v.x >= f.q1 - 1.5 * (f.q3 - f.q1) "
    return f"""
SELECT v.g, v.x FROM ({values}) v,
     (SELECT {duckdb_quantile("xs", "n", 0.25)} AS q1, {duckdb_quantile("xs", "n", 0.75)} AS q3
      FROM (SELECT count(*) AS n, list_sort(list(x)) AS xs FROM ({values}) WHERE x IS NOT NULL)) f
WHERE v.x IS NOT NULL {low}AND v.x <= f.q3 + 1.5 * (f.q3 - f.q1)
"""


def duckdb_histogram_sql(values: str, bins: int) -> str:
    """DuckDB equal-width histogram over a query ``values`` yielding column ``x``."""
    return f"""
WITH k AS (SELECT x FROM ({values}) WHERE x IS NOT NULL),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM k HAVING count(*) > 0),
w AS (SELECT lo, (hi - lo) / {bins} AS width FROM r),
gs AS (SELECT k.x, w.lo, w.width, CAST(least(greatest(floor((k.x - w.lo) / w.width), 0), {bins - 1}) AS INTEGER) AS guess FROM k, w),
b AS (SELECT CASE WHEN guess > 0 AND x < lo + guess * width THEN guess - 1
                  WHEN guess < {bins - 1} AND x >= lo + (guess + 1) * width THEN guess + 1
                  ELSE guess END AS bin FROM gs),
c AS (SELECT bin, CAST(count(*) AS BIGINT) AS n FROM b GROUP BY bin)
SELECT CAST(i.bin AS INTEGER) AS bin, w.lo + i.bin * w.width AS bin_lo, w.lo + (i.bin + 1) * w.width AS bin_hi,
       ((w.lo + i.bin * w.width) + (w.lo + (i.bin + 1) * w.width)) / 2 AS bin_center,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM w, (SELECT CAST(range AS INTEGER) AS bin FROM range({bins})) i LEFT JOIN c ON c.bin = i.bin
"""


def duckdb_beta_sql(p: str, q: str, w: str, steps: int = 200_000) -> str:
    """DuckDB scalar subquery for I_w(p, q), the regularised incomplete beta function.

    With t = s^(1/p) the integral of t^(p-1)(1-t)^(q-1) over [0, w] becomes
    (1/p)·∫ (1 - s^(1/p))^(q-1) ds over [0, w^p], smooth and bounded, which
    Simpson's rule evaluates far below the 6-decimal rounding of p-values.
    """
    h = f"(pow({w}, {p}) / {steps})"
    return f"""(SELECT sum(CASE WHEN i = 0 OR i = {steps} THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                        * pow(1 - pow(i * {h}, 1 / {p}), {q} - 1)) * {h} / 3
                   / ({p} * exp(lgamma({p}) + lgamma({q}) - lgamma({p} + {q})))
             FROM (SELECT range AS i FROM range(0, {steps} + 1)))"""


def duckdb_beta_tail_sql(a: str, b: str, z: str) -> str:
    """DuckDB I_z(a, b) for a p-value: integrated as 1 - I_(1-z)(b, a) unless that is
    below 1e-3, where cancellation would show, and then integrated directly."""
    complement = f"(1 - {duckdb_beta_sql(b, a, f'(1 - {z})')})"
    return f"(CASE WHEN {complement} > 0.001 THEN {complement} ELSE {duckdb_beta_sql(a, b, z)} END)"
