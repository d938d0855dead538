"""Running totals and ranks in a sort order without gathering a group in one task.

Rows are range-partitioned on (group, order), so each partition holds one slice
of the order. A window runs inside each slice, and the totals of earlier slices
arrive as offsets from a table with at most one row per (group, partition). The
partitioned rows are materialised so both uses see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tutorscope.sources.store import reliable_checkpoint


def _sliced_sum(
    df: DataFrame, keys: Sequence[str], order: str, value: str, out: str, inclusive: bool, ties: Sequence[str] = ()
) -> DataFrame:
    """``running_sum`` that also keeps ``_slice``, the row's part of the order, and
    ``_total``, the sum over the row's whole group."""
    keys = list(keys)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = reliable_checkpoint(df.repartitionByRange(parts, *keys, order).withColumn("_slice", F.spark_partition_id()))
    sums = sliced.groupBy(*keys, "_slice").agg(F.sum(value).alias("_part"))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        *keys,
        "_slice",
        F.coalesce(F.sum("_part").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_part").over(group).alias("_total"),
    )
    end = Window.currentRow if inclusive else -1
    local = Window.partitionBy(*keys, "_slice").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, end)
    return (
        sliced.join(offsets, [*keys, "_slice"])
        .withColumn(out, F.col("_offset") + F.coalesce(F.sum(value).over(local), F.lit(0)))
        .drop("_offset")
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    inclusive: bool = True,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same group up to this row.

    Rows are ordered by ``order`` and then by the columns in ``ties`` (what is still
    equal comes in any order); with ``inclusive`` False the row itself is left out.
    """
    return _sliced_sum(df, keys, order, value, out, inclusive, ties).drop("_slice", "_total")


def ranked_values(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Every distinct value of every group with its place in the group's order.

    Returns ``by``, ``value``, ``_count`` (rows with the value), ``_below`` (rows of
    the group with a lower one), ``_total`` (rows of the group) and ``_slice``. Rows
    are counted before anything is shuffled, and no step gathers a group.
    """
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_count"))
    return _sliced_sum(counts, by, value, "_count", "_below", inclusive=False)


def with_group_figures(ranks: DataFrame, figures: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each group's row of ``figures`` to its ranked values.

    The figures are first copied to each slice of their group, so that the values
    of one large group are joined slice by slice and not all in one task.
    """
    per_slice = ranks.select(*by, "_slice").distinct().join(figures, list(by))
    return ranks.join(per_slice, [*by, "_slice"])
