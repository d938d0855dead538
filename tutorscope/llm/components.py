"""Connected components of a table of links, with the smallest node as a component's name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorscope.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that links reach) for every node of ``links`` (``a``, ``b``).

    Alternates two rewirings until nothing changes: every node first ties its larger
    neighbours, then its smaller ones, to the smallest node it knows. Both keep
    components whole, and stars around the smallest nodes remain. Nodes without a link
    to another node, and links with a null end, are left out.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.union(low).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
