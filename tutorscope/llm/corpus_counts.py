"""Look up, for every key that a document holds, how often the whole corpus holds it.

A table of all n-grams of a large corpus fits neither the driver nor a task, so it
is never built in one place. Documents are dealt into blocks of bounded size. Each
block sends its distinct keys, with their counts, to buckets of the key space; each
bucket adds up what all blocks sent and answers every block; and the answers meet
their block's documents again. Blocks and buckets are as many as the corpus needs,
and both are drawn by hash, so no frequent key or group of copies loads one task:
a block sends a key once, however often it holds it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_BYTES = 6 << 20
BUCKET_BYTES = 4 << 20


def pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an array: all first bytes together, then all second ones, as small counts have many zero bytes."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpack(data: bytes, dtype: type) -> np.ndarray:
    """The array that ``pack`` made ``data`` from, flat."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """Compressed bytes of a sorted array, kept as steps from key to key."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    """The array that ``pack_sorted`` made ``data`` from."""
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def _shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text, as all of them are shuffled."""
    for batch in batches:
        texts = [zstandard.compress((x or "").encode(), 1) for x in batch["text"].to_pylist()]
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()))


def _restored(block: pa.Table) -> pa.Table:
    texts = pa.array([zstandard.decompress(x) for x in block["text"].to_pylist()], pa.large_binary())
    return block.set_column(block.schema.get_field_index("text"), "text", texts.view(pa.large_string()))


def with_corpus_counts(
    docs: DataFrame,
    occurrences: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    use: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Give ``use`` each block of ``docs`` with the corpus-wide counts of its keys.

    ``occurrences`` returns the 64-bit keys of a block and an integer weight for each
    (a row per counted quantity, a column per key); it must depend on the block's rows only.
    ``use`` gets the same block and the weights' totals over all ``docs``, in the same
    layout, and returns rows of ``schema``. ``docs`` needs the column ``text``; empty
    tables give empty results.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + total // BLOCK_BYTES
    shift = 64 - max(1, int(total // BUCKET_BYTES).bit_length())
    dealt = docs.withColumn("block", F.pmod(F.xxhash64(*docs.columns), F.lit(n_blocks)))
    blocks = dealt.mapInArrow(_shrink, T.StructType([T.StructField("text", T.BinaryType()) if f.name == "text" else f for f in dealt.schema]))

    def send(block: pa.Table) -> pa.Table:
        keys, weights = occurrences(_restored(block))
        keys, inverse = np.unique(keys, return_inverse=True)
        sums = np.array([np.bincount(inverse, w, len(keys)).astype(np.int64) for w in weights])
        ids, cuts = np.unique(keys >> np.uint64(shift), return_index=True)
        cuts = [*cuts.tolist(), len(keys)]
        parts = list(zip(cuts, cuts[1:]))
        return pa.table(
            {
                "block": pa.array([block["block"][0].as_py()] * len(ids), pa.int64()),
                "bucket": pa.array(ids.astype(np.int64)),
                "keys": pa.array([pack_sorted(keys[a:b]) for a, b in parts], pa.binary()),
                "weights": pa.array([pack(sums[:, a:b].ravel()) for a, b in parts], pa.binary()),
            }
        )

    def add_up(bucket: pa.Table) -> pa.Table:
        keys = [unpack_sorted(x) for x in bucket["keys"].to_pylist()]
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        inverse = np.unique(np.concatenate(keys), return_inverse=True)[1]
        weights = np.concatenate([unpack(w, np.int64).reshape(-1, len(k)) for w, k in zip(bucket["weights"].to_pylist(), keys)], axis=1)
        totals = np.array([np.bincount(inverse, w).astype(np.int64)[inverse] for w in weights])
        answers = [pack(part.ravel()) for part in np.split(totals, cuts, axis=1)]
        return pa.table({"block": bucket["block"], "bucket": bucket["bucket"], "totals": pa.array(answers, pa.binary())})

    def receive(block: pa.Table, answers: pa.Table) -> pa.Table:
        block = _restored(block.drop_columns(["block"]))
        keys, weights = occurrences(block)
        inverse = np.unique(keys, return_inverse=True)[1]
        totals = [unpack(x, np.int64).reshape(len(weights), -1) for x in answers.sort_by("bucket")["totals"].to_pylist()]
        return use(block, np.concatenate(totals, axis=1)[:, inverse] if totals else np.zeros((len(weights), 0), np.int64))

    sent = blocks.groupBy("block").applyInArrow(send, "block long, bucket long, keys binary, weights binary")
    answers = sent.groupBy("bucket").applyInArrow(add_up, "block long, bucket long, totals binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(receive, schema)
