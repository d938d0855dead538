"""Find toxic texts with a linear model over character n-grams.

A feature is a five-byte string that a text holds, with letters in lower case and
marks as spaces. Each feature is scaled by its naive Bayes log-count ratio, how much more
often toxic texts hold it than others, and a logistic regression weighs the scaled features.
Only features whose ratio is far from chance are kept; with the number of labelled texts, that bounds the model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorscope.llm.labelled import labelled_texts
from tutorscope.llm.words import slices, text_bytes

LENGTH = 5
LEAST_Z = 3.0
_BYTES = np.arange(256)
_FOLDED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_FOLDED = np.where(((_FOLDED >= 97) & (_FOLDED <= 122)) | (_BYTES > 127) | ((_BYTES >= 48) & (_BYTES <= 57)), _FOLDED, 32)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Key of every n-gram, as if a space stood before and after each text, and the text it is from."""
    data, at = text_bytes(texts)
    n = len(at) - 1
    padded = np.full(len(data) + 2 * n, 32, np.int64)
    of = np.repeat(np.arange(n), np.diff(at))
    padded[np.arange(len(data)) + 2 * of + 1] = _FOLDED[data]
    of = np.repeat(np.arange(n), np.diff(at) + 2)
    size = max(len(padded) - LENGTH + 1, 0)
    keys = np.zeros(size, np.int64)
    for k in range(LENGTH):
        keys = (keys << 8) | padded[k : k + size]
    inner = of[:size] == of[LENGTH - 1 :] if size else np.zeros(0, bool)
    return keys[inner], of[:size][inner]


def _held(texts: pa.Array, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and feature of every feature that a text holds, each once."""
    if not len(features):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    keys, of = _grams(texts)
    at = np.minimum(np.searchsorted(features, keys), len(features) - 1)
    found = features[at] == keys
    cells = np.unique(of[found] * len(features) + at[found])
    return cells // len(features), cells % len(features)


def _fit(of: np.ndarray, feature: np.ndarray, ratios: np.ndarray, y: np.ndarray, turns: int = 400) -> tuple[np.ndarray, float]:
    """Weights of the scaled features and the offset, by gradient steps on penalised log loss."""
    rate = (y.sum() + 1) / (len(y) + 2)
    parts = np.zeros(len(ratios) + 1)
    parts[-1] = np.log(rate / (1 - rate))
    first, second = np.zeros_like(parts), np.zeros_like(parts)
    for turn in range(1, turns + 1):
        z = np.bincount(of, (parts[:-1] * ratios)[feature], len(y)) + parts[-1]
        off = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / max(len(y), 1)
        slope = np.append(np.bincount(feature, off[of], len(ratios)) * ratios + 1e-5 * parts[:-1], off.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        parts -= 0.05 * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.999**turn)) + 1e-9)
    return parts[:-1] * ratios, float(parts[-1])


def toxicity(docs: DataFrame, labels: DataFrame, label: str, learn: Column, most: int = 20_000) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, of every text in ``docs``.

    The model is fitted on at most ``most`` labelled texts that ``learn`` (over ``labels``) marks. A null
    or empty text has the score of a text without any feature.
    """
    sample = labelled_texts(docs, labels, label, learn, most)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            keys, of = _grams(part["text"])
            y = part["label"].to_numpy()
            for value in (0, 1):
                mine = y[of] == value
                order = np.lexsort((of[mine], keys[mine]))
                k, t = keys[mine][order], of[mine][order]
                fresh = np.append(True, (k[1:] != k[:-1]) | (t[1:] != t[:-1]))[: len(k)]
                found, n = np.unique(k[fresh], return_counts=True)
                zeros = np.zeros(len(n), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n if value else zeros), pa.array(zeros if value else n)], ["gram", "toxic", "other"])

    sizes = sample.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    toxic, other = (max(1, n) for n in sizes)
    # log-count ratio of the shares of texts that hold the n-gram, and its distance from chance
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("other") + 1) / (other + 2))
    error = F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("other") + 1))
    chosen = (
        sample.mapInArrow(count, "gram long, toxic long, other long")
        .groupBy("gram")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .select("gram", ratio.alias("ratio"), F.abs(ratio / error).alias("z"))
        .where(F.col("z") >= LEAST_Z)
        .toPandas()
        .sort_values("gram")
    )
    features, ratios = chosen["gram"].to_numpy(np.int64), chosen["ratio"].to_numpy(float)

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            of, feature = _held(part["text"], features)
            held = [x.tolist() for x in np.split(feature, np.searchsorted(of, np.arange(1, part.num_rows)))]
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.list_(pa.int32())), part["label"]], ["held", "label"])

    # the sample is small enough for one task to sort, so that reruns add up in the same order
    texts = sample.mapInArrow(hold, "held array<int>, label int").repartition(1).sortWithinPartitions("label", "held").toArrow()
    held = texts["held"].combine_chunks()
    of = np.repeat(np.arange(len(held)), held.value_lengths().to_numpy(zero_copy_only=False))
    weights, offset = _fit(of, held.flatten().to_numpy(), ratios, texts["label"].to_numpy().astype(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            of, feature = _held(part["text"], features)
            z = np.bincount(of, weights[feature], part.num_rows) + offset
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from two thirds of ``labels``."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    scores = toxicity(read("documents"), read("labels"), "toxic", learn=fold != 1)
    return scores.select("doc_id", (fold == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
