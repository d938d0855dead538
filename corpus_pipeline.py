"""Prepare ``documents`` for training: filter, deduplicate, mask secrets, mix and encode.

Every stage takes ``(spark, docs, data_dir)`` and works on all that the one before kept.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorscope.llm.ngram_jaccard import near_duplicate_components
from tutorscope.llm.piece_lattice import encoded, piece_model
from tutorscope.llm.quality_rules import judged
from tutorscope.llm.secret_scan import find_secrets, mask_secrets
from tutorscope.llm.source_mix import mixed_documents
from tutorscope.llm.storage import stored

#: Up to so many ids, 32 MB, are sent to every task instead of shuffling all texts to meet them.
BROADCAST_IDS = 4_000_000


def _aside(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change(docs)`` with the columns of ``docs``; those that no stage needs have other names meanwhile, so that none is overwritten."""
    own = {c: f"_own_{c}" for c in docs.columns if c not in ("doc_id", "text", "lang", "source")}
    changed = change(docs.withColumnsRenamed(own)).select(*[own.get(c, c) for c in docs.columns])
    return changed.withColumnsRenamed({name: c for c, name in own.items()})


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _aside(docs, lambda own: judged(own).where("kept"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, one with the smallest id; documents without an id stay.

    Rows of equal id and text are copies as well; rows that share only the id are different documents.
    """
    keyed = docs.withColumn("_row_key", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
    groups = near_duplicate_components(keyed.select(F.col("_row_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row_key"), "component_id").distinct()
    rows = keyed.where("_row_key IS NOT NULL").groupBy("_row_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    rows = stored(rows.join(groups, "_row_key"), "rows")
    first = rows.groupBy("component_id").agg(F.min(F.struct("doc_id", "_row_key", "n")).alias("first")).select("first._row_key", "first.n")
    repeated = first.where("n > 1").select("_row_key", F.lit(True).alias("repeated"))
    copies = rows.join(first, "_row_key", "left_anti").select("_row_key", F.lit(False).alias("repeated"))
    out = stored(copies.union(repeated), "copies")
    sent = F.broadcast if out.count() <= BROADCAST_IDS else lambda keys: keys
    once = keyed.join(sent(out.where("repeated")), "_row_key", "left_semi").dropDuplicates(["_row_key"])
    return keyed.join(sent(out), "_row_key", "left_anti").select(*docs.columns).union(once.select(*docs.columns))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    masked = _aside(docs, lambda own: find_secrets(own).withColumn("text", mask_secrets(F.col("text"), F.col("secrets"))))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop or repeat documents so that the sources meet their target sizes."""
    return mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every text in the mix, with the next best segmentations."""
    return encoded(docs.select("doc_id", "source", "text"), piece_model(), keep_text=False)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_copies),
    ("secrets", hide_secrets),
    ("source mix", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
