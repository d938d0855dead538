"""Score texts with a bigram language model smoothed by deleted interpolation.

The probability of a word after another one mixes three estimates: the bigram's and
the word's maximum-likelihood estimates and a uniform one. How much each counts depends
on how often the context was seen: contexts fall into buckets by the logarithm of
their frequency, and each bucket has its own weights. The weights are learned by
expectation-maximisation on documents whose own counts are deleted from the tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorscope.llm.corpus_counts import pack, unpack, with_corpus_counts
from tutorscope.llm.storage import stored
from tutorscope.llm.words import join_hashes, slices, word_counts, word_hashes

START, END = np.uint64(1), np.uint64(2)
BUCKETS = 48
#: Estimates are counted in steps of a quarter of a power of two; the last step stands for zero.
STEPS_PER_OCTAVE, ZERO = 4, 255
ADDED = 0.1


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text closed by an end token, and the index after each text's last one."""
    words, first = word_hashes(texts)
    ends = first[1:] + np.arange(1, len(first))
    out = np.full(len(words) + len(ends), END)
    inner = np.ones(len(out), bool)
    inner[ends - 1] = False
    out[inner] = words
    return out, ends


def _pairs(tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
    before = np.concatenate([[START], tokens[:-1]]).astype(np.uint64)
    before[ends[:-1]] = START
    return join_hashes(before, tokens)


def _occurrences(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    words, pairs, weights = [], [], []
    for part in slices(block):
        tokens, ends = _tokens(part["text"])
        lengths = np.diff(ends, prepend=0)
        words.append(tokens)
        pairs.append(_pairs(tokens, ends))
        weights.append([np.repeat(part[c].to_numpy().astype(np.int8), lengths) for c in ("learn", "deleted")])
    both = np.concatenate(weights, axis=1)
    return np.concatenate([*words, *pairs]), np.concatenate([both, both], axis=1)


def _events(block: pa.Table, totals: np.ndarray) -> pa.Table:
    """Per document, the training counts of its words and bigrams; for deleted documents also what to take off."""
    lengths = 1 + np.concatenate([word_counts(part["text"]) for part in slices(block)])
    ends = np.concatenate([[0], np.cumsum(lengths)])
    half = ends[-1]
    deleted = block["deleted"].to_numpy()
    spans = list(zip(ends[:-1].tolist(), ends[1:].tolist()))

    def column(kind: int, shift: int, rows: np.ndarray | None = None) -> pa.Array:
        keep = rows if rows is not None else np.ones(len(spans), bool)
        return pa.array([pack(totals[kind, a + shift : b + shift]) if k else None for (a, b), k in zip(spans, keep)], pa.binary())

    seen = totals[0, :half]
    types = np.add.reduceat(1 / np.maximum(seen, 1), ends[:-1])
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "learn": block["learn"],
            "deleted": block["deleted"],
            "n_tokens": pa.array(lengths.astype(np.int64)),
            "types": pa.array(np.where(block["learn"].to_numpy() > 0, types, 0.0)),
            "words": column(0, 0),
            "pairs": column(0, half),
            "words_off": column(1, 0, deleted > 0),
            "pairs_off": column(1, half, deleted > 0),
        }
    )


def _contexts(words: np.ndarray, lengths: np.ndarray, starts: int) -> np.ndarray:
    """Count of each token's context: the previous word's, or at a text's start the number of texts."""
    before = np.concatenate([[starts], words[:-1]])
    before[np.concatenate([[0], np.cumsum(lengths)[:-1]])] = starts
    return before


def _bucket(contexts: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(contexts.astype(float))[1], BUCKETS - 1)


def _step(p: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.where(p > 0, np.minimum(np.rint(-STEPS_PER_OCTAVE * np.log2(p)), ZERO - 1), ZERO).astype(np.int64)


def _joined(column: pa.Array) -> np.ndarray:
    return np.concatenate([unpack(x, np.int64) for x in column.to_pylist()])


def _learn_weights(cells: list, uniform: float, rounds: int) -> np.ndarray:
    """Mixture weights (bigram, word, uniform) per context bucket from counted held-out events."""
    weights = np.tile([0.3, 0.5, 0.2], (BUCKETS, 1))
    weights[0] = [0, 0.7, 0.3]  # a context never seen has no bigrams
    if not cells:
        return weights
    bucket, pair, word, n = np.array(cells, dtype=np.int64).T
    steps = np.append(2.0 ** (-np.arange(ZERO) / STEPS_PER_OCTAVE), 0.0)
    parts = np.column_stack([steps[pair], steps[word], np.full(len(n), uniform)])
    for _ in range(rounds):
        share = parts * weights[bucket]
        share *= (n / share.sum(1))[:, None]
        sums = np.column_stack([np.bincount(bucket, share[:, k], BUCKETS) for k in range(3)])
        seen = sums.sum(1) > 0
        # one event of the present mixture keeps every weight above zero in small buckets
        sums = sums[seen] + weights[seen]
        weights[seen] = sums / sums.sum(1, keepdims=True)
    for k in range(2, BUCKETS):
        if not seen[k]:
            weights[k] = weights[k - 1]
    return weights


def interpolated_scores(docs: DataFrame, learn: Column, deleted: Column, rounds: int = 60) -> DataFrame:
    """Log10 probability of every text under a bigram model with deleted interpolation.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``learn`` marks
    the documents whose n-grams are counted; those of them that ``deleted`` marks teach
    the mixture weights, from counts without them. A null mark means no. Tokens are the
    lower-cased words and one end token per text, so a null or empty text is scored as
    an end token. Repeated rows are scored, and counted, as often as they occur.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-0.1 unigram model) and ``score``.
    """
    learned = F.coalesce(learn, F.lit(False))
    marked = docs.select(
        "doc_id",
        "text",
        learned.cast("long").alias("learn"),
        (learned & F.coalesce(deleted, F.lit(False))).cast("long").alias("deleted"),
    )
    events = stored(
        with_corpus_counts(
            marked,
            _occurrences,
            _events,
            f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, learn long, deleted long, n_tokens long, types double, "
            "words binary, pairs binary, words_off binary, pairs_off binary",
        ),
        "lm-events",
    )
    sizes = events.agg(
        *[F.coalesce(F.sum(c), F.lit(0)) for c in ("learn", "deleted")],
        *[F.coalesce(F.sum(F.col("n_tokens") * F.col(c)), F.lit(0)) for c in ("learn", "deleted")],
        F.coalesce(F.sum("types"), F.lit(0.0)),
    ).first()
    texts, texts_off, tokens, tokens_off, types = *sizes[:4], round(sizes[4])
    uniform = 1 / (types + 1)

    def held_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "words")):
            words = _joined(batch["words"]) - _joined(batch["words_off"])
            pairs = _joined(batch["pairs"]) - _joined(batch["pairs_off"])
            contexts = _contexts(words, batch["n_tokens"].to_numpy(), texts - texts_off)
            cells = (_bucket(contexts) << 16) + (_step(pairs / np.maximum(contexts, 1)) << 8) + _step(words / max(tokens - tokens_off, 1))
            cells, n = np.unique(cells, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], ["cell", "n"])

    counted = (
        events.where("deleted > 0")
        .select("n_tokens", "words", "pairs", "words_off", "pairs_off")
        .mapInArrow(held_out, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n"))
        .collect()
    )  # at most BUCKETS * 256 * 256 cells, whatever the corpus
    weights = _learn_weights([(c >> 16, c >> 8 & 255, c & 255, n) for c, n in counted], uniform, rounds)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "words")):
            words, pairs, lengths = _joined(batch["words"]), _joined(batch["pairs"]), batch["n_tokens"].to_numpy()
            contexts = _contexts(words, lengths, texts)
            w = weights[_bucket(contexts)]
            p = w[:, 0] * pairs / np.maximum(contexts, 1) + w[:, 1] * words / max(tokens, 1) + w[:, 2] * uniform
            base = np.log10((words + ADDED) / (tokens + ADDED * (types + 1)))
            at = np.cumsum(lengths) - lengths
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["n_tokens"],
                    pa.array(np.add.reduceat((words > 0).astype(np.int64), at)),
                    pa.array(np.full(len(at), tokens, np.int64)),
                    pa.array(np.add.reduceat(base, at)),
                    pa.array(np.add.reduceat(np.log10(p), at)),
                ],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return events.select("doc_id", "n_tokens", "words", "pairs").mapInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents``; nine tenths, drawn by id, teach the model, one of them its mixture weights."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string")) % 10
    scores = interpolated_scores(docs, learn=fold != 0, deleted=fold == 1)
    return scores.select("doc_id", (fold == 0).alias("held_out"), *scores.columns[1:])
