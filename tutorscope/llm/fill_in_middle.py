"""Rearrange texts for fill-in-the-middle training: prefix and suffix first, then the middle.

A text is cut at two of its line ends, which a hash of its id draws. The parts leave the map
side as pieces of bounded size, keyed by document and by place in the output. One shuffle brings
a document's pieces together, and a sort within partitions puts them in order, so a
reader streams through any text, however long, and never holds more than a batch of pieces.
Sorting the same pieces by their place in the original restores the text without another shuffle.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: What opens each part in the output.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The parts as they follow each other in the original text.
ORIGINAL = [PREFIX, MIDDLE, SUFFIX]
PIECE_BYTES = 1 << 18
BATCH_BYTES = 8 << 20

#: Tells rows apart: a hash of id and text, and the input partition, which spreads equal rows.
KEY = ["doc_id", "row", "part"]
FACTS = "n long, form string, prefix_chars long, middle_chars long"


def _mapped(df: DataFrame, make: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """``df`` through a generator of rows, in batches of bounded size; the last field of a row is its largest."""
    arrow = df.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        rows = make(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for row in rows:
            held.append(row)
            size += 100 + len(row[-1] or b"")
            if size > BATCH_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def _id_type(df: DataFrame) -> str:
    return df.schema["doc_id"].dataType.simpleString()


def _characters(data: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))


def parts_of(doc_id: object, text: bytes, seed: int, percent: int, spm_percent: int) -> tuple[int, str, list[tuple[bytes, bytes]]]:
    """Number of lines, form, and the parts in the order of the output, each with its mark."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    if text and not text.endswith(b"\n"):
        ends = np.append(ends, len(text))
    n = len(ends)
    one, other, form, order = struct.unpack(">4I", sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()[:16])
    if not n or form % 100 >= percent or any(mark in text for mark in ORIGINAL):
        return n, "plain", [(b"", text)]
    a, b = (int(ends[k - 1]) if k else 0 for k in sorted((one % (n + 1), other % (n + 1))))
    prefix, middle, suffix = (PREFIX, text[:a]), (MIDDLE, text[a:b]), (SUFFIX, text[b:])
    return (n, "spm", [suffix, prefix, middle]) if order % 100 < spm_percent else (n, "psm", [prefix, suffix, middle])


def output_pieces(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """Pieces of every rearranged text, each document's together and in the order of its output.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``percent`` of the texts are
    rearranged, ``spm_percent`` of these with the suffix first. Empty and null texts and those
    that hold a mark stay plain. A null id draws its cuts like an empty one. A document's
    first piece carries ``n`` (lines), ``form``, ``prefix_chars`` and ``middle_chars``. Equal rows give equal pieces.
    """

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *key, text in rows:
            n, form, parts = parts_of(key[0], text or b"", seed, percent, spm_percent)
            chars = {mark: _characters(data) for mark, data in parts if mark in (PREFIX, MIDDLE)}
            facts, place = (n, form, chars.get(PREFIX), chars.get(MIDDLE)), 0
            for mark, data in parts:
                for at in range(0, max(len(data), 1), PIECE_BYTES):
                    yield *key, place, *facts, (b"" if at else mark) + data[at : at + PIECE_BYTES]
                    facts, place = (None,) * 4, place + 1

    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.spark_partition_id().alias("part"), F.col("text").cast("binary"))
    pieces = _mapped(keyed, cut, f"doc_id {_id_type(docs)}, row long, part int, place long, {FACTS}, piece binary")
    return pieces.repartition("row", "part").sortWithinPartitions(*KEY, "place")


def _documents(rows: Iterator[tuple]) -> Iterator[tuple[tuple, int, Iterator[tuple]]]:
    """Key, number of equal rows and pieces of each document; pieces of equal rows lie side by side and come once."""
    for key, pieces in groupby(rows, itemgetter(0, 1, 2)):
        places = (same for _, same in groupby(pieces, itemgetter(3)))
        same = next(places)
        first = next(same)
        yield key, 1 + sum(1 for _ in same), chain([first], (next(same) for same in places))


def rearranged(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """One row per document: ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and the rearranged ``text``.

    ``output_pieces`` explains the arguments and odd rows.
    """

    def join(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, copies, pieces in _documents(rows):
            first = next(pieces)
            text = b"".join([first[-1], *(p[-1] for p in pieces)])
            for _ in range(copies):
                yield key[0], *first[4:8], text

    joined = _mapped(output_pieces(docs, seed, percent, spm_percent), join, f"doc_id {_id_type(docs)}, {FACTS}, text binary")
    return joined.withColumn("text", F.col("text").cast("string"))


def with_digests(pieces: DataFrame) -> DataFrame:
    """SHA-256 of every output and of the text restored from it, for the rows of ``output_pieces``.

    The restored text is built from the output and its form alone: marks tell which part a piece
    is of, and a second sort puts the parts back in their old order.
    """
    kind = _id_type(pieces)

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, copies, own in _documents(rows):
            first = next(own)
            digest, part, facts = sha256(), 0, first[4:8]
            for place, (*_, piece) in enumerate(chain([first], own)):
                digest.update(piece)
                mark = piece[:3]
                if facts[1] != "plain" and mark in ORIGINAL:
                    part, piece = ORIGINAL.index(mark), piece[3:]
                yield *key, part, place, None, *(None,) * 4, None, piece
            yield *key, len(ORIGINAL), 0, copies, *facts, digest.hexdigest(), None

    def restore(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, own in groupby(rows, itemgetter(0, 1, 2)):
            digest = sha256()
            for *_, copies, n, form, prefix_chars, middle_chars, output, piece in own:
                digest.update(piece or b"")
            for _ in range(copies):
                yield key[0], n, form, prefix_chars, middle_chars, output, digest.hexdigest()

    parts = _mapped(pieces, read, f"doc_id {kind}, row long, part int, role int, place long, copies long, {FACTS}, output_sha256 string, piece binary")
    return _mapped(parts.sortWithinPartitions(*KEY, "role", "place"), restore, f"doc_id {kind}, {FACTS}, output_sha256 string, restored_sha256 string")


def rearranged_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuts and digests of all ``documents``, every one rearranged."""
    return with_digests(output_pieces(spark.read.parquet(f"{data_dir}/documents.parquet")))
