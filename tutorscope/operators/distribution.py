"""Distribution figures: equal-width histograms and Gaussian density curves.

Both reduce the data by partial aggregation before anything is shuffled: a
histogram to one count per (column, bin), a density curve to one count per
(group, distinct value), and only those counts meet the points of the evaluation grid near them.
The ranges of a histogram are one fetched row and enter its bins as literals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorscope.operators.ordering import ranked_values, with_group_figures
from tutorscope.operators.quantiles import quantiles_of_ranks
from tutorscope.sources.store import reliable_checkpoint

#: Bandwidths from which on a value's share of a density, exp(-REACH**2 / 2), is lost in rounding.
REACH = 9


def histogram(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Equal-width histograms of several numeric columns in one pass.

    Per column the range is [min, max], or [v - 0.5, v + 0.5] when all values
    equal v. Edges are ``lo + i·width``; bin i holds values in [edge i, edge i+1),
    the last bin also its upper edge. Returns ``(column_name, bin, bin_lo, bin_hi,
    bin_center, count)`` with empty bins as 0; a column with no values has no rows.
    """
    ranges = df.agg(
        *[F.min(F.col(c).cast("double")).alias(f"lo_{i}") for i, c in enumerate(columns)],
        *[F.max(F.col(c).cast("double")).alias(f"hi_{i}") for i, c in enumerate(columns)],
    ).first()
    grid, placed = [], []
    for i, c in enumerate(columns):
        lo, hi = ranges[f"lo_{i}"], ranges[f"hi_{i}"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        width = (hi - lo) / bins
        grid += [(c, b, lo + b * width, lo + (b + 1) * width) for b in range(bins)]
        x = F.col(c).cast("double")
        guess = F.least(F.greatest(F.floor((x - lo) / width), F.lit(0)), F.lit(bins - 1)).cast("int")
        # Floating-point division can land one bin off; settle it against the edges.
        settled = (
            F.when((guess > 0) & (x < lo + guess * width), guess - 1)
            .when((guess < bins - 1) & (x >= lo + (guess + 1) * width), guess + 1)
            .otherwise(guess)
        )
        placed.append(F.struct(F.lit(c).alias("column_name"), F.when(x.isNotNull(), settled).alias("bin")))
    edges = df.sparkSession.createDataFrame(grid, "column_name string, bin int, bin_lo double, bin_hi double")
    if not placed:
        return edges.select("*", F.col("bin_lo").alias("bin_center"), F.lit(0).cast("long").alias("count"))
    counts = df.select(F.inline(F.array(*placed))).groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    return edges.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        "bin_lo",
        "bin_hi",
        ((F.col("bin_lo") + F.col("bin_hi")) / 2).alias("bin_center"),
        F.coalesce("count", F.lit(0)).alias("count"),
    )


def gaussian_density(df: DataFrame, value: str, by: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid, with quartiles.

    Bandwidth ``h = s·n^(-1/5)`` with s the sample standard deviation; the grid runs
    from ``min - 2h`` to ``max + 2h`` inclusive. A group whose s is NULL or 0 has
    no rows. Returns ``(by, point, x, density, q1, median, q3)``.
    """
    base = df.dropna(subset=[value, by]).select(by, value)
    ranks = ranked_values(base, value, [by])
    spread = base.groupBy(by).agg(
        F.stddev_samp(value).alias("_s"), F.min(value).alias("_mn"), F.max(value).alias("_mx")
    )
    stats = quantiles_of_ranks(ranks, value, [by], [0.25, 0.5, 0.75], ["q1", "median", "q3"]).join(spread, by)
    stats = stats.where(F.col("_s") > 0).withColumn("_h", F.col("_s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    stats = stats.withColumn("_g0", F.col("_mn") - 2 * F.col("_h")).withColumn(
        "_step", (F.col("_mx") - F.col("_mn") + 4 * F.col("_h")) / (points - 1)
    )
    stats = reliable_checkpoint(stats.select(by, "n", "_h", "_g0", "_step", "q1", "median", "q3"))
    # Points farther than this from a value would get less than double precision shows.
    reach = REACH * F.col("_h")
    first = F.greatest(F.lit(0.0), F.ceil((F.col(value) - reach - F.col("_g0")) / F.col("_step"))).cast("int")
    last = F.least(F.lit(points - 1.0), F.floor((F.col(value) + reach - F.col("_g0")) / F.col("_step"))).cast("int")
    x = F.col("_g0") + F.col("point") * F.col("_step")
    z = (x - F.col(value)) / F.col("_h")
    heights = (
        with_group_figures(ranks, stats.select(by, "_h", "_g0", "_step"), [by])
        .select("*", F.explode(F.when(first <= last, F.sequence(first, last))).alias("point"))
        .groupBy(by, "point")
        .agg(F.sum(F.col("_count") * F.exp(-0.5 * z * z)).alias("_height"))
    )
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    norm = F.col("n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    return grid.join(heights, [by, "point"], "left").select(
        by, "point", x.alias("x"), (F.coalesce("_height", F.lit(0.0)) / norm).alias("density"), "q1", "median", "q3"
    )
