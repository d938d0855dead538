"""Tail probabilities of the F, Student t and normal distributions as Spark expressions.

They come from the regularised incomplete beta function I(x; a, b) and the error function, evaluated in
the JVM by Apache Commons Math, which ships with Spark. The expressions stay lazy
and run wherever the one-row statistic is computed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I(x; a, b), or NULL when any argument is NULL."""
    return F.call_function(
        "try_reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        a.cast("double"),
        b.cast("double"),
    ).cast("double")


def f_upper_tail(f: Column, d1: Column, d2: Column) -> Column:
    """P(F > f) for the F distribution with (d1, d2) degrees of freedom.

    An infinite statistic gives 0; a NULL or NaN one gives NULL.
    """
    p = regularized_beta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0)
    return (
        F.when(f.isNull() | F.isnan(f) | (d1 <= 0) | (d2 <= 0), F.lit(None).cast("double"))
        .when(f == float("inf"), F.lit(0.0))
        .otherwise(p)
    )


def t_two_sided(t: Column, df: Column) -> Column:
    """Two-sided P(|T| > |t|) for Student's t with ``df`` degrees of freedom."""
    p = regularized_beta(df / (df + t * t), df / 2.0, F.lit(0.5))
    return (
        F.when(t.isNull() | F.isnan(t) | (df <= 0), F.lit(None).cast("double"))
        .when(F.abs(t) == float("inf"), F.lit(0.0))
        .otherwise(p)
    )


def normal_upper_tail(z: Column) -> Column:
    """P(Z > z) for a standard normal Z; NULL for a NULL or NaN value."""
    erfc = F.call_function("try_reflect", F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), (z / F.lit(2**0.5)).cast("double"))
    return F.when(~F.isnan(z), erfc.cast("double") / 2)
