"""Classify texts with random-indexing word vectors and a small neural network.

Every word has a fixed random index vector; its word vector is the sum of its
neighbours' index vectors over the whole corpus, so words used alike have vectors alike.
Words are hashed into a fixed number of rows, which bounds the table. A text is the mean of
its words' vectors and of the steps from word to word; a two-layer network turns that into a
probability, whose temperature is fitted on labelled texts that the network did not see.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorscope.llm.labelled import labelled_texts
from tutorscope.llm.words import IS_WORD, hash_spans, slices, text_bytes

ROWS, WIDTH, HIDDEN = 1 << 13, 32, 24
SLICE = 1 << 20
_BYTES = np.arange(256)
#: White space, marks, and letters, digits or bytes beyond ASCII: a change of kind ends a word.
KIND = np.where(~IS_WORD, 0, np.where((_BYTES > 127) | np.isin(_BYTES, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)), 2, 1)).astype(np.int8)
_DRAW = np.random.default_rng(7)
PLUS, MINUS = _DRAW.integers(0, WIDTH, (2, ROWS))


def _rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table row of each word or run of marks, and the index of each text's first one."""
    data, at = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(at), np.int64)
    kind = KIND[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[at] = True
    edges = np.flatnonzero(edge)
    filled = kind[edges[:-1]] > 0
    starts, ends = edges[:-1][filled], edges[1:][filled]
    return (hash_spans(data, starts, ends, fold=False) >> np.uint64(51)).astype(np.int64), np.searchsorted(starts, at)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """ROWS by WIDTH word vectors of unit length, from all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(ROWS * WIDTH)
        for part in (part for batch in batches for part in slices(batch, most=SLICE)):
            rows, first = _rows(part["text"])
            inner = np.ones(max(len(rows) - 1, 0), bool)
            inner[first[(first > 0) & (first < len(rows))] - 1] = False
            left, right = rows[:-1][inner], rows[1:][inner]
            for word, near in ((left, right), (right, left)):
                table += np.bincount(word * WIDTH + PLUS[near], minlength=len(table)) - np.bincount(word * WIDTH + MINUS[near], minlength=len(table))
        cells = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(table[cells])], ["cell", "n"])

    sums = docs.select("text").mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(ROWS * WIDTH)
    table[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    table = table.reshape(ROWS, WIDTH)
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
    return table.astype(np.float32)


def _pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector, mean size of the step between neighbours, and whether there is a word, per text."""
    rows, first = _rows(texts)
    counts = np.diff(first)
    out = np.zeros((len(counts), 2 * WIDTH + 1), np.float32)
    filled = counts > 0
    if filled.any():
        own = vectors[rows]
        steps = np.abs(np.diff(own, axis=0, append=own[-1:]))
        steps[first[1:][filled] - 1] = 0  # no step into the next text
        n = counts[filled, None]
        out[filled, :WIDTH] = np.add.reduceat(own, first[:-1][filled]) / n
        out[filled, WIDTH:-1] = np.add.reduceat(steps, first[:-1][filled]) / n
        out[filled, -1] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """A two-layer network with a tanh layer, fitted by Adam on log loss, and a fitted temperature."""

    def __init__(self, x: np.ndarray, y: np.ndarray, epochs: int = 60) -> None:
        draw = np.random.default_rng(1)
        self.rate = (y.sum() + 1) / (len(y) + 2)
        self.fitted = len(np.unique(y)) == 2
        if not self.fitted:
            return
        order = draw.permutation(len(x))
        held, own = order[: len(x) // 5], order[len(x) // 5 :]
        self.middle, self.spread = x[own].mean(0), x[own].std(0) + 1e-3
        parts = [draw.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN), draw.normal(0, 0.2, HIDDEN), np.full(1, np.log(self.rate / (1 - self.rate)))]
        first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
        z, turn = (x - self.middle) / self.spread, 0
        for _ in range(epochs):
            for rows in np.array_split(draw.permutation(own), max(1, len(own) // 128)):
                turn += 1
                hidden = np.tanh(z[rows] @ parts[0] + parts[1])
                off = (_sigmoid(hidden @ parts[2] + parts[3]) - y[rows]) / len(rows)
                back = np.outer(off, parts[2]) * (1 - hidden**2)
                slopes = [z[rows].T @ back + 1e-4 * parts[0], back.sum(0), hidden.T @ off + 1e-4 * parts[2], off.sum(keepdims=True)]
                for k, slope in enumerate(slopes):
                    first[k] = 0.9 * first[k] + 0.1 * slope
                    second[k] = 0.999 * second[k] + 0.001 * slope**2
                    parts[k] = parts[k] - 0.003 * (first[k] / (1 - 0.9**turn)) / (np.sqrt(second[k] / (1 - 0.999**turn)) + 1e-8)
        self.parts, self.temperature = parts, 1.0
        if len(held):
            raw, heats = self._raw(x[held]), np.geomspace(0.5, 8, 60)
            loss = [-np.log(np.where(y[held] > 0, p := _sigmoid(raw / t), 1 - p) + 1e-12).mean() for t in heats]
            self.temperature = float(heats[int(np.argmin(loss))])

    def _raw(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.middle) / self.spread @ self.parts[0] + self.parts[1]) @ self.parts[2] + self.parts[3]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row; with one label only, its smoothed share."""
        return _sigmoid(self._raw(x) / self.temperature) if self.fitted else np.full(len(x), self.rate)


def classified(docs: DataFrame, labels: DataFrame, label: str, learn: Column, most: int = 20_000) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, of every text in ``docs``.

    The word vectors come from all texts, the network from at most ``most`` labelled ones that
    ``learn`` (over ``labels``) marks. A null or empty text has a score as well: that of no words.
    """
    vectors = word_vectors(docs)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, most=SLICE)):
            pooled = [x.tobytes() for x in _pooled(part["text"], vectors)]
            yield pa.RecordBatch.from_arrays([pa.array(pooled, pa.binary()), part["label"]], ["pooled", "label"])

    sample = labelled_texts(docs, labels, label, learn, most).mapInArrow(pool, "pooled binary, label int").toArrow()
    x = np.frombuffer(b"".join(sample["pooled"].to_pylist()), np.float32).reshape(-1, 2 * WIDTH + 1)
    order = np.lexsort([*x.T[:3], sample["label"].to_numpy()])  # the same whatever order the rows came in
    network = Network(x[order].astype(float), sample["label"].to_numpy()[order].astype(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, most=SLICE)):
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(network.scores(_pooled(part["text"], vectors).astype(float)))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all ``documents``, learned from four fifths of ``labels``."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    scores = classified(read("documents"), read("labels"), "quality", learn=fold != 0)
    return scores.select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
