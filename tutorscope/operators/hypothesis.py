"""Correlation and hypothesis tests from one-pass aggregates.

Group moments (count, mean, variance) are mergeable, so every statistic here is
a partial aggregate over the data followed by arithmetic on a handful of rows.
p-values come from the regularised incomplete beta function in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tutorscope.functions.distributions import f_upper_tail, t_two_sided


def pearson(x: str, y: str) -> list[Column]:
    """Aggregates giving Pearson's r and the pair count over complete (x, y) rows.

    r is NULL with fewer than two pairs or a constant column. The co-moments are
    Spark's numerically stable merges, not raw sums of products.
    """
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    n = F.regr_count(y, x)
    r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    return [r.alias("r"), n.alias("n_pairs")]


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(col_a, col_b, r, n_pairs)`` for every pair, each over its own complete rows.

    Each input row is unpivoted into one ``(pair, x, y)`` row per pair and a
    single grouped aggregate computes all pairs: the partial aggregation keeps
    one row per pair and task, and the generated code stays small however many
    pairs there are.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1 :]]
    cast = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    rows = F.array(
        *[
            F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).alias("x"), F.col(b).alias("y"))
            for a, b in pairs
        ]
    )
    r, n = pearson("x", "y")
    return cast.select(F.inline(rows)).groupBy("col_a", "col_b").agg(r, n)


def anova_oneway(df: DataFrame, value: str, group: str) -> DataFrame:
    """One-way ANOVA of ``value`` across non-null ``group`` levels, untrimmed.

    Returns one row: ``f_statistic``, ``p_value``, ``df_between``, ``df_within``,
    ``ssb``, ``ssw``, ``sst``, ``k``, ``n``. Within-group variation with zero SSW
    and positive SSB gives an infinite F and p = 0; other undefined values are NULL.
    """
    base = df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
    return finish_anova(group_moments_to_anova(base.groupBy(group).agg(*group_moments(value))))


def group_moments(value: str) -> list[Column]:
    """Aggregates of one group: ``ng``, ``mg``, ``vg`` (count, mean, population
    variance) and the range ``lo`` to ``hi``.

    Equal values have exactly their value as mean and no variance; summing them
    could leave a rounding error that a test statistic would blow up.
    """
    lo, hi = F.min(value), F.max(value)
    return [
        F.count(value).alias("ng"),
        F.when(lo == hi, lo).otherwise(F.avg(value)).alias("mg"),
        F.when(lo == hi, 0.0).otherwise(F.var_pop(value)).alias("vg"),
        lo.alias("lo"),
        hi.alias("hi"),
    ]


def between_groups(rows: str) -> Column:
    """Aggregate over ``group_moments`` with a ``grand`` mean: squared distances of the
    group means from it, weighted by column ``rows``; 0 when all values are equal."""
    return F.when(F.min("lo") == F.max("hi"), 0.0).otherwise(
        F.sum(F.col(rows) * (F.col("mg") - F.col("grand")) ** 2)
    )


def group_moments_to_anova(groups: DataFrame) -> DataFrame:
    """One row of ``k``, ``n``, ``ssb``, ``ssw`` from ``group_moments`` per group.

    The grand mean reaches every group row through a window over the group
    table, which holds one row per level, never raw data.
    """
    everything = Window.partitionBy()
    with_grand = groups.select(
        "*", (F.sum(F.col("ng") * F.col("mg")).over(everything) / F.sum("ng").over(everything)).alias("grand")
    )
    return with_grand.agg(
        F.count(F.lit(1)).alias("k"),
        F.coalesce(F.sum("ng"), F.lit(0)).alias("n"),
        between_groups("ng").alias("ssb"),
        F.sum(F.col("ng") * F.col("vg")).alias("ssw"),
    )


def finish_anova(moments: DataFrame) -> DataFrame:
    """F, p and degrees of freedom from one row of ``k``, ``n``, ``ssb`` and ``ssw``."""
    k, n, ssb, ssw = F.col("k"), F.col("n"), F.col("ssb"), F.col("ssw")
    d1, d2 = k - 1, n - k
    f = (
        F.when((d1 <= 0) | (d2 <= 0), F.lit(None).cast("double"))
        .when((ssw == 0) & (ssb > 0), F.lit(float("inf")))
        .when(ssw == 0, F.lit(None).cast("double"))
        .otherwise((ssb / d1) / (ssw / d2))
    )
    return moments.select(
        "*",
        f.alias("f_statistic"),
        f_upper_tail(f, d1.cast("double"), d2.cast("double")).alias("p_value"),
        d1.cast("int").alias("df_between"),
        d2.cast("int").alias("df_within"),
        (ssb + ssw).alias("sst"),
    )


def pooled_ttest(
    df: DataFrame, value: str, in_first: Column, in_second: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Two-sample pooled-variance t-test of ``value`` between two row sets.

    Returns one row, or one per group of ``by``: ``t``, ``p``, ``df``, ``m1``, ``m2``, ``n1``, ``n2``. With zero
    pooled variance and different means, t is ±infinity and p = 0; other undefined
    values are NULL.
    """
    x = F.col(value)
    sides = df.where(x.isNotNull()).select(
        *by, F.when(in_first, x).alias("x1"), F.when(in_second, x).alias("x2")
    )
    one = sides.groupBy(*by).agg(*[F.struct(*group_moments(side)).alias(side) for side in ("x1", "x2")])
    n1, n2, m1, m2 = F.col("x1.ng"), F.col("x2.ng"), F.col("x1.mg"), F.col("x2.mg")
    dof = n1 + n2 - 2
    sp2 = F.try_divide(
        n1 * F.coalesce("x1.vg", F.lit(0.0)) + n2 * F.coalesce("x2.vg", F.lit(0.0)),
        dof.cast("double"),
    )
    diff = m1 - m2
    t = (
        F.when((n1 < 1) | (n2 < 1) | (dof <= 0), F.lit(None).cast("double"))
        .when((sp2 == 0) & (diff > 0), F.lit(float("inf")))
        .when((sp2 == 0) & (diff < 0), F.lit(float("-inf")))
        .when(sp2 == 0, F.lit(None).cast("double"))
        .otherwise(diff / F.sqrt(sp2 * (1.0 / n1 + 1.0 / n2)))
    )
    return one.select(
        *by,
        t.alias("t"),
        t_two_sided(t, dof.cast("double")).alias("p"),
        dof.cast("int").alias("df"),
        m1.alias("m1"),
        m2.alias("m2"),
        n1.alias("n1"),
        n2.alias("n2"),
    )
