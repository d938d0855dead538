"""Remove long passages that an earlier document already holds.

Texts are recompressed in rounds: runs of one symbol get a name, then pairs of neighbours whose
classes match do. A name is a hash of what it stands for, so all tasks agree on it, and
whether two neighbours merge depends on them and those next to them alone. Equal passages are
therefore named alike except near their ends, whatever surrounds them. Spark counts in how many
documents each high-level symbol occurs; there are far fewer symbols than words. Only
stretches whose inner symbols all occur elsewhere can repeat, and only their windows are
compared, by a hash of all their words, to find the smallest id that holds each.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorscope.llm.corpus_counts import BLOCK_BYTES, BUCKET_BYTES, pack, pack_sorted, unpack, unpack_sorted, with_corpus_counts
from tutorscope.llm.storage import stored
from tutorscope.llm.words import join_hashes, mix, owner, slices, word_hashes

_RUN = np.uint64(0x5851F42D4C957F2D)


def rounds_for(width: int) -> int:
    """Most rounds after which any ``width`` equal words still share symbols."""
    rounds = 0
    while 2 * margin(rounds + 1) < width:
        rounds += 1
    return rounds


def margin(rounds: int) -> int:
    """Words at each end of a repeat that its surroundings may have merged with others.

    A pair of round r spans up to 2**r words, and each round looks two symbols far. Runs may be longer, but they
    are never merged again and their name does not tell their length, so a cut one keeps its name.
    """
    return 2 * (2**rounds - 1)


def symbols(hashes: np.ndarray, first: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name, first word and text of every symbol left after so many rounds."""
    names, starts, texts = hashes, np.arange(len(hashes)), owner(first)
    is_run = np.zeros(len(names), bool)
    for turn in range(rounds if len(names) else 0):
        again = (names[1:] == names[:-1]) & (texts[1:] == texts[:-1]) & ~is_run[1:]
        keep = np.append(True, ~again)
        opens = keep & np.append(again, False)
        names, is_run = np.where(opens, mix(names ^ _RUN), names)[keep], (is_run | opens)[keep]
        starts, texts = starts[keep], texts[keep]

        left = mix(names + np.uint64(turn + 1)) >> np.uint64(63) == 1
        pair = (left & ~is_run)[:-1] & ~(left | is_run)[1:] & (texts[1:] == texts[:-1])
        names = np.append(np.where(pair, join_hashes(names[:-1], names[1:]), names[:-1]), names[-1:])
        keep = np.append(True, ~pair)
        names, is_run, starts, texts = names[keep], is_run[keep], starts[keep], texts[keep]
    return names, starts, texts


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each word on, where so many follow."""
    n = len(hashes) - width + 1
    if n <= 0:
        return hashes[:0]
    run, out, at, length = hashes, None, 0, 1
    while length <= width:
        if width & length:
            part = run[at : at + n]
            out, at = part if out is None else join_hashes(out, part), at + length
        run, length = join_hashes(run[:-length], run[length:]), 2 * length
    return out


def _likely(hashes: np.ndarray, first: np.ndarray, starts: np.ndarray, shared: np.ndarray, width: int) -> np.ndarray:
    """Whether a window that begins at each word may repeat: all its inner symbols occur in several documents."""
    out = np.zeros(len(hashes), bool)
    n = len(hashes) - width + 1
    if n > 0:
        edge = margin(rounds_for(width))
        alone = np.append(0, np.cumsum(np.repeat(~shared, np.diff(np.append(starts, len(hashes))))))
        texts = owner(first)
        out[:n] = (alone[width - edge : width - edge + n] == alone[edge : edge + n]) & (texts[:n] == texts[width - 1 :])
    return out


def _texts(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary()).cast(pa.string())


def _split(table: pa.Table) -> list[list[bytes]]:
    return [(x or b"").split() for x in table["text"].cast(pa.large_binary()).to_pylist()]


def _marked(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``text`` with single spaces, and ``likely``, flags of the windows that may repeat."""
    rounds = rounds_for(width)

    def parsed(block: pa.Table) -> list[tuple]:
        return [(part, *(w := word_hashes(part["text"], fold=False)), *symbols(*w, rounds)) for part in slices(block)]

    def occurrences(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        names, once = [np.zeros(0, np.uint64)], [np.zeros(0, np.int8)]
        for *_, own, _, texts in parsed(block):
            order = np.argsort(own, kind="stable")
            new = np.ones(len(own), np.int8)
            new[order[1:]] = (own[order[1:]] != own[order[:-1]]) | (texts[order[1:]] != texts[order[:-1]])
            names.append(own)
            once.append(new)
        return np.concatenate(names), np.concatenate(once)[None]

    def use(block: pa.Table, totals: np.ndarray) -> pa.Table:
        out, end = [], 0
        for part, hashes, first, names, starts, _ in parsed(block):
            end += len(names)
            likely = _likely(hashes, first, starts, totals[0, end - len(names) : end] > 1, width)
            flags = [likely[a:b] for a, b in zip(first[:-1], first[1:])]
            columns = [
                part["doc_id"],
                pa.array(np.diff(first)),
                _texts([b" ".join(words) for words in _split(part)]),
                pa.array([pack(np.packbits(f)) if f.any() else None for f in flags], pa.binary()),
            ]
            out.append(pa.table(columns, ["doc_id", "n_words", "text", "likely"]))
        return pa.concat_tables(out)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_corpus_counts(docs.select("doc_id", "text"), occurrences, use, f"doc_id {kind}, n_words long, text string, likely binary")


def _without_likely(docs: DataFrame, width: int) -> DataFrame:
    """``docs`` (rows of ``_marked`` with flags) without the words of windows that a smaller id holds."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shift = np.uint64(64 - max(1, int(total // BUCKET_BYTES).bit_length()))
    blocks = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + total // BLOCK_BYTES)))

    def candidates(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First word, hash and document of each likely window, and the first word of each document."""
        hashes, first = word_hashes(block["text"], fold=False)
        flags = [np.unpackbits(unpack(x, np.uint8), count=n) for x, n in zip(block["likely"].to_pylist(), np.diff(first).tolist())]
        at = np.flatnonzero(np.concatenate(flags))
        return at, windows(hashes, width)[at], block["doc_id"].to_numpy()[owner(first)[at]].astype(np.int64), first

    def smallest(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct keys in order, the smallest id of each, and where each given key went."""
        distinct, inverse = np.unique(keys, return_inverse=True)
        least = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(least, inverse, ids)
        return distinct, least, inverse

    def send(block: pa.Table) -> pa.Table:
        _, keys, ids, _ = candidates(block)
        keys, ids, _ = smallest(keys, ids)
        buckets, cuts = np.unique(keys >> shift, return_index=True)
        parts = list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(keys)]))
        columns = [
            pa.array([block["block"][0].as_py()] * len(parts), pa.int64()),
            pa.array(buckets.astype(np.int64)),
            pa.array([pack_sorted(keys[a:b]) for a, b in parts], pa.binary()),
            pa.array([pack(ids[a:b]) for a, b in parts], pa.binary()),
        ]
        return pa.table(columns, ["block", "bucket", "keys", "ids"])

    def answer(bucket: pa.Table) -> pa.Table:
        keys = [unpack_sorted(x) for x in bucket["keys"].to_pylist()]
        _, least, inverse = smallest(np.concatenate(keys), np.concatenate([unpack(x, np.int64) for x in bucket["ids"].to_pylist()]))
        answers = np.split(least[inverse], np.cumsum([len(k) for k in keys])[:-1])
        return pa.table([bucket["block"], bucket["bucket"], pa.array([pack(x) for x in answers], pa.binary())], ["block", "bucket", "ids"])

    def remove(block: pa.Table, answers: pa.Table) -> pa.Table:
        at, keys, ids, first = candidates(block)
        least = np.concatenate([unpack(x, np.int64) for x in answers.sort_by("bucket")["ids"].to_pylist()])
        earlier = at[least[np.unique(keys, return_inverse=True)[1]] < ids]
        steps = np.zeros(first[-1] + 1, np.int64)
        steps[earlier] += 1
        np.subtract.at(steps, earlier + width, 1)
        keep = np.cumsum(steps)[:-1] == 0
        kept = [b" ".join(compress(words, keep[a:b].tolist())) for words, a, b in zip(_split(block), first[:-1], first[1:])]
        removed = np.diff(np.append(0, np.cumsum(~keep))[first])
        return pa.table([block["doc_id"], block["n_words"], pa.array(removed), _texts(kept)], ["doc_id", "n_words", "n_removed", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    sent = blocks.groupBy("block").applyInArrow(send, "block long, bucket long, keys binary, ids binary")
    answers = sent.groupBy("bucket").applyInArrow(answer, "block long, bucket long, ids binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(remove, f"doc_id {kind}, n_words long, n_removed long, text string")


def without_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text`` of every document, its words joined by single spaces.

    Removed is every word covered by ``width`` consecutive words that also stand in a document of smaller id, as
    the texts were before. ``docs`` has integer ids; columns other than ``doc_id`` and ``text`` are ignored. Null texts are
    empty. Documents without an id lose nothing and take nothing from others, nor do rows of the same id from each other.
    """
    marked = stored(_marked(docs, width), "passages")
    likely = F.col("likely").isNotNull() & F.col("doc_id").isNotNull()
    return _without_likely(marked.where(likely), width).union(marked.where(~likely).select("doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), "text"))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of all ``documents`` and a digest of what stays without passages of 50 words that a smaller id holds."""
    kept = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
