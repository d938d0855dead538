"""Exact quantiles, fences and box-plot figures at any group size.

Spark's exact ``percentile`` keeps every distinct value of a group in one buffer,
which fails when one group holds a third of a very large table. Here the rows are
first reduced to one count per distinct value, the counts are ranked slice by slice
(``operators/ordering.py``), and the values at the wanted ranks are picked by one
aggregate that each task does in part. Small and large tables take the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tutorscope.operators.ordering import ranked_values, with_group_figures


def _present(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """The rows whose value and group keys are all known."""
    return df.dropna(subset=[value, *by])


def quantiles_of_ranks(
    ranks: DataFrame, value: str, by: Sequence[str], probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Quantiles from ``ranked_values``: ``by``, ``n`` and one column per name.

    A quantile lies at 0-based position (n-1)p and is interpolated linearly
    between the two values around it.
    """
    last = F.col("_total") - 1

    def value_at(rank: Column) -> Column:
        here = (F.col("_below") <= rank) & (rank < F.col("_below") + F.col("_count"))
        return F.max(F.when(here, F.col(value).cast("double")))

    around = []
    for i, p in enumerate(probs):
        around += [value_at(F.floor(last * F.lit(p))).alias(f"_lo{i}"), value_at(F.ceil(last * F.lit(p))).alias(f"_hi{i}")]
    picked = ranks.groupBy(*by).agg(F.coalesce(F.max("_total"), F.lit(0)).alias("n"), *around)
    cols = []
    for i, (p, name) in enumerate(zip(probs, names)):
        position = (F.col("n") - 1) * F.lit(p)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        between = (F.ceil(position) - position) * lo + (position - F.floor(position)) * hi
        cols.append(F.when(lo == hi, lo).otherwise(between).alias(name))
    return picked.select(*by, "n", *cols)


def grouped_quantiles(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    probs: Sequence[float],
    names: Sequence[str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Exact quantiles by linear interpolation at 0-based position (n-1)p, per group.

    NULL values and NULL group keys are dropped first. Returns ``by``, ``n``, one
    column per name in ``names`` and the named ``extra_aggs`` over the same rows.
    Without ``by`` there is always one row; with no values its ``n`` is 0.
    """
    base = _present(df, value, by)
    out = quantiles_of_ranks(ranked_values(base, value, by), value, by, probs, names)
    if not extra_aggs:
        return out
    # Both sides hold one row per group and know its size, so a result without
    # group keys has a column to join on as well.
    extras = base.groupBy(*by).agg(F.count(value).alias("n"), *extra_aggs)
    return out.join(extras, [*by, "n"])


def whole_table_fences(df: DataFrame, value: str, k: float = 1.5) -> tuple[float, float] | None:
    """Tukey fences Q1 - k·IQR and Q3 + k·IQR over all non-null values of a column.

    Returns one pair of numbers (a single-row result), or None with no values.
    """
    row = grouped_quantiles(df, value, [], [0.25, 0.75], ["q1", "q3"]).first()
    if row is None or row["n"] == 0:
        return None
    iqr = row["q3"] - row["q1"]
    return row["q1"] - k * iqr, row["q3"] + k * iqr


def iqr_trim(df: DataFrame, value: str, upper_only: bool = False, k: float = 1.5) -> DataFrame:
    """Rows whose value lies within whole-table Tukey fences; NULL values go.

    With ``upper_only`` only high outliers are removed and low ones stay.
    """
    fences = whole_table_fences(df, value, k)
    if fences is None:
        return df.where(F.lit(False))
    lo, hi = fences
    x = F.col(value)
    cond = x <= F.lit(hi) if upper_only else x.between(F.lit(lo), F.lit(hi))
    return df.where(x.isNotNull() & cond)


def box_stats(
    df: DataFrame, value: str, by: Sequence[str], with_mean: bool = False, with_notch: bool = False
) -> DataFrame:
    """Box-plot figures per group: n, quartiles, whiskers and outlier count.

    Whiskers are the outermost values within 1.5·IQR of the box, never inside it.
    ``with_mean`` adds the mean; ``with_notch`` adds median ∓ 1.57·IQR/√n. All
    figures come from the same ranked values.
    """
    keys = list(by)
    ranks = ranked_values(_present(df, value, keys), value, keys)
    quartiles = quantiles_of_ranks(ranks, value, keys, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    x, times = F.col(value), F.col("_count")
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    low, high = F.col("q1") - reach, F.col("q3") + reach
    boxes = (
        with_group_figures(ranks, quartiles, keys)
        .groupBy(*keys, "n", "q1", "median", "q3")
        .agg(
            F.min(F.when(x >= low, x)).alias("_in_lo"),
            F.max(F.when(x <= high, x)).alias("_in_hi"),
            F.sum(F.when((x < low) | (x > high), times).otherwise(0)).alias("n_outliers"),
            (F.sum(x * times) / F.sum(times)).alias("mean"),
        )
    )
    cols = [*keys, "n"]
    if with_mean:
        cols.append("mean")
    cols += [
        "q1",
        "median",
        "q3",
        F.least("q1", "_in_lo").alias("whisker_low"),
        F.greatest("q3", "_in_hi").alias("whisker_high"),
        "n_outliers",
    ]
    if with_notch:
        half = F.lit(1.57) * (F.col("q3") - F.col("q1")) / F.sqrt(F.col("n"))
        cols += [(F.col("median") - half).alias("notch_low"), (F.col("median") + half).alias("notch_high")]
    return boxes.select(*cols)
