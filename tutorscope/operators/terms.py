"""Weighted terms of a text column: the numbers behind a word cloud.

Tokens are ``\\w[\\w']*`` runs of the lower-cased text. A trailing "'s" is dropped,
as are pure numbers and English stop words. Adjacent kept words of one text
that occur together far more often than chance (Dunning's log-likelihood ratio
above a threshold) form a two-word term. A plural ending in a single "s" is
counted with its singular when that singular occurs too. The top k terms by
count (ties by term) get a weight relative to the heaviest term.

Words and adjacent pairs are built with array functions inside each text and
counted together in one pass with partial aggregation, so no window or self-join
over tokens is needed. That vocabulary-sized count table is materialised once in
the checkpoint folder; the pair scores join it twice, and the result is a top-k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tutorscope.sources.store import reliable_checkpoint

TOKEN = r"(?U)\w[\w']*"


def english_stop_words() -> list[str]:
    """Spark ML's default English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover

    return StopWordsRemover.loadDefaultStopWords("english")


def collocation_score(both, first, second, total):
    """Log-likelihood ratio statistic of "word 2 follows word 1" in the 2x2 table of counts.

    ``both`` counts the pair, ``first`` and ``second`` its words, ``total`` all words. Each
    cell adds 2 * observed * ln(observed / expected), with the expected count of independent words;
    an empty cell adds nothing (Dunning 1993).
    """
    rows, columns = (first, total - first), (second, total - second)
    cells = ((both, first - both), (second - both, total - first - second + both))
    score = F.lit(0.0)
    for i, row in enumerate(rows):
        for j, column in enumerate(columns):
            cell = cells[i][j]
            score += F.when((cell > 0) & (row * column > 0), 2 * cell * F.log(cell * total / (row * column))).otherwise(0.0)
    return F.when((total <= first) | (total <= second), F.lit(0.0)).otherwise(score)


def top_terms(
    df: DataFrame,
    text: str,
    k: int = 200,
    stop_words: Sequence[str] | None = None,
    collocation_threshold: float = 30.0,
) -> DataFrame:
    """``(rank, term, n, weight)`` for the k heaviest terms of a text column.

    Adjacent kept words of one text whose collocation score exceeds the threshold
    become two-word terms, and their count is taken off both words.
    """
    stops = list(stop_words) if stop_words is not None else english_stop_words()
    # A map literal gives a cheaper membership test than scanning an array.
    stop_map = (
        F.create_map(*[x for w in stops for x in (F.lit(w), F.lit(True))])
        if stops
        else F.create_map().cast("map<string,boolean>")
    )
    raw = F.transform(
        F.regexp_extract_all(F.lower(F.col(text)), F.lit(TOKEN), 0),
        lambda t: F.when(t.endswith("'s"), t.substr(F.lit(1), F.length(t) - 2)).otherwise(t),
    )
    words = F.filter(
        raw,
        lambda t: (F.length(t) > 0) & ~t.rlike(r"(?U)^\d+$") & F.try_element_at(stop_map, t).isNull(),
    )
    docs = df.select(F.coalesce(words, F.array().cast("array<string>")).alias("w"))
    # One item per word (w2 NULL) and per adjacent pair, counted in one pass.
    items = F.concat(
        F.transform("w", lambda t: F.struct(t.alias("w1"), F.lit(None).cast("string").alias("w2"))),
        F.transform(
            # sequence(1, 0) would count down, so texts of one word get no pairs.
            F.when(F.size("w") >= 2, F.sequence(F.lit(1), F.size("w") - 1)).otherwise(F.array().cast("array<int>")),
            lambda i: F.struct(F.col("w")[i - 1].alias("w1"), F.col("w")[i].alias("w2")),
        ),
    )
    tallies = (
        docs.where(F.size("w") > 0)
        .select(F.inline(items))
        .groupBy("w1", "w2")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    tallies = reliable_checkpoint(tallies)
    counts = tallies.where(F.col("w2").isNull()).select(F.col("w1").alias("term"), F.col("c").alias("n"))
    bigrams = tallies.where(F.col("w2").isNotNull()).select("w1", "w2", F.col("c").alias("c12"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    scored = (
        bigrams.join(counts.select(F.col("term").alias("w1"), F.col("n").alias("c1")), "w1")
        .join(counts.select(F.col("term").alias("w2"), F.col("n").alias("c2")), "w2")
        .withColumn("score", collocation_score(F.col("c12"), F.col("c1"), F.col("c2"), F.lit(float(total))))
    )
    kept = scored.where(F.col("score") > collocation_threshold).select("w1", "w2", "c12")
    taken = (
        kept.select(F.col("w1").alias("term"), "c12")
        .unionByName(kept.select(F.col("w2").alias("term"), "c12"))
        .groupBy("term")
        .agg(F.sum("c12").alias("taken"))
    )
    singles = (
        counts.join(taken, "term", "left")
        .select("term", (F.col("n") - F.coalesce(F.col("taken"), F.lit(0))).alias("n"))
        .where(F.col("n") > 0)
    )
    folded = _merge_plurals(singles).unionByName(
        kept.select(F.concat_ws(" ", "w1", "w2").alias("term"), F.col("c12").alias("n"))
    )
    top = folded.orderBy(F.col("n").desc(), F.col("term").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("term").asc())
    ranked = top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "term",
        F.col("n").cast("long").alias("n"),
        F.max("n").over(Window.partitionBy()).alias("_max"),
    )
    return ranked.select("rank", "term", "n", (F.col("n") / F.col("_max")).alias("weight"))


def _merge_plurals(counts: DataFrame) -> DataFrame:
    """Fold a word ending in a single 's' into its singular when that occurs too."""
    plural = F.col("term").endswith("s") & ~F.col("term").endswith("ss") & (F.length("term") > 1)
    plurals = counts.where(plural).select(
        F.col("term").alias("plural"),
        F.expr("substring(term, 1, length(term) - 1)").alias("singular"),
        F.col("n").alias("pn"),
    )
    singulars = counts.select(F.col("term").alias("singular"))
    merged = plurals.join(singulars, "singular", "inner")
    moved = merged.groupBy("singular").agg(F.sum("pn").alias("extra"))
    return (
        counts.join(merged.select(F.col("plural").alias("term")), "term", "left_anti")
        .join(moved.withColumnRenamed("singular", "term"), "term", "left")
        .select("term", (F.col("n") + F.coalesce(F.col("extra"), F.lit(0))).alias("n"))
    )
