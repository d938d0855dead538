"""Reproducible train/test splits and cross-validation folds with exact quotas.

Rows are ordered by a seeded 64-bit hash of their content and copy number, so
the split depends only on the data and the seed, never on partitioning or row
order. Exact quotas (``ceil(f·n)`` test rows, shared between labels by largest
remainder; fold sizes differing by at most one) are cut-offs in that order, and a
row's place in it is a running count that gathers no label in one task.

Identical rows are told apart by a copy number. A group of copies may be huge,
so copies are numbered in chunks: a row repeated m times becomes ceil(m/CHUNK)
chunk rows that are spread over the cluster before each expands to its copies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tutorscope.operators.ordering import running_sum

CHUNK = 4096


def number_copies(df: DataFrame) -> DataFrame:
    """Every row once per occurrence with ``_copy`` numbering identical rows 0, 1, ..."""
    cols = df.columns
    chunks = (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_m"))
        .select(*cols, "_m", F.explode(F.sequence(F.lit(0), F.ceil(F.col("_m") / CHUNK) - 1)).alias("_chunk"))
        .repartition(*cols, "_chunk")
    )
    first = F.col("_chunk") * CHUNK
    last = F.least(first + CHUNK, F.col("_m")) - 1
    return chunks.select(*cols, F.explode(F.sequence(first, last)).alias("_copy"))


def _largest_remainder(total: int, sizes: dict) -> dict:
    """Share ``total`` between groups in proportion to ``sizes``; each share is the
    floor or the ceiling of its exact quota and the shares add up to ``total``."""
    n = sum(sizes.values())
    if n == 0:
        return {k: 0 for k in sizes}
    exact = {k: total * v / n for k, v in sizes.items()}
    base = {k: math.floor(q) for k, q in exact.items()}
    left = total - sum(base.values())
    order = sorted(sizes, key=lambda k: (-(exact[k] - base[k]), str(k)))
    for k in order[:left]:
        base[k] += 1
    return base


def seeded_split(
    df: DataFrame,
    test_fraction: float,
    seed: int,
    stratify: str | None = None,
    folds: int = 0,
) -> DataFrame:
    """Tag every row ``split`` 'train' or 'test', and optionally a training ``fold``.

    Exactly ``ceil(test_fraction·n)`` rows are test. With ``stratify`` each label's
    test count is the floor or ceiling of its proportional share. With ``folds``
    the training rows of each label are cut into that many folds whose sizes
    differ by at most one (test rows get fold NULL). The same rows and seed always
    give the same split.
    """
    content = [F.col(c) for c in df.columns]
    numbered = number_copies(df).withColumn("_h", F.xxhash64(F.lit(seed), *content, F.col("_copy")))
    by = [stratify] if stratify else []
    # Numbering copies keeps every row, so the group sizes come from the input.
    sizes_rows = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).collect()
    sizes = {(r[stratify] if stratify else None): int(r["n"]) for r in sizes_rows}
    n = sum(sizes.values())
    test_total = math.ceil(test_fraction * n - 1e-9)
    quotas = _largest_remainder(test_total, sizes)

    def per_group(values: dict) -> Column:
        if not stratify:
            return F.lit(next(iter(values.values()), 0))
        expr = F.lit(0)
        for k, v in values.items():
            expr = F.when(F.col(stratify).eqNullSafe(F.lit(k)), F.lit(v)).otherwise(expr)
        return expr

    ordered = running_sum(
        numbered.withColumn("_one", F.lit(1)), by, "_h", "_one", "_rank", inclusive=False, ties=[*df.columns, "_copy"]
    )
    is_test = F.col("_rank") < per_group(quotas)
    out = ordered.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train")))
    if folds:
        fold = F.lit(0)
        for j in range(1, folds):
            cut = {k: quotas[k] + (j * (sizes[k] - quotas[k])) // folds for k in sizes}
            fold = fold + F.when(F.col("_rank") >= per_group(cut), 1).otherwise(0)
        out = out.withColumn("fold", F.when(~is_test, fold.cast("int")))
    return out.drop("_h", "_one", "_rank")
