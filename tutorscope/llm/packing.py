"""Pack token ids into rows of equal length by best-fit decreasing.

Texts longer than a row are cut into full rows and a rest, so no token is lost. The rests,
longest first, each go to the fullest row that still has room; a segment tree over free
capacities finds it. Tasks pack the documents they read in bounded runs, so nothing is shuffled
and only each run's last rows stay part empty. The rows can be written as NumPy matrices, which
training jobs map into memory.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tutorscope.llm.words import slices

#: Splits text before byte-pair merging, as the rank files expect.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RUN = 8 << 20
#: Rows in a written file.
FILE_ROWS = 4096


class Capacities:
    """Open rows by free capacity; each tree node counts the rows below it."""

    def __init__(self, most: int) -> None:
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(self.leaves)]

    def _change(self, free: int, by: int) -> None:
        node = free + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        self._change(free, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """The row with the least free capacity of at least ``size``, and that capacity."""
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        free = node - self.leaves
        self._change(free, -1)
        return self.rows[free].pop(), free


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Indices of ``sizes`` (1 to ``length``) in rows that hold at most ``length`` each."""
    open_rows, rows = Capacities(length), []
    for k in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[k])
        row, free = open_rows.take(size) or (len(rows), length)
        if row == len(rows):
            rows.append([])
        rows[row].append(k)
        if free > size:
            open_rows.add(free - size, row)
    return rows


def packed(docs: DataFrame, ranks: str, length: int = 2048) -> DataFrame:
    """Rows of ``length`` token ids packed from all texts of ``docs`` (``doc_id``, ``text``).

    ``ranks`` is the path of a byte-pair rank file; the id after its last one ends each text and fills
    rows up. ``ids`` and ``positions`` hold little-endian 32-bit integers; positions start
    from 0 in each segment. ``segments`` are the cumulative lengths from 0 on; ``doc_ids`` and
    ``offsets`` tell each segment's document and where in its tokens it begins. A null or empty text is its end token.
    """
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    end = len(table)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        for part in (part for batch in batches for part in slices(batch, most=RUN)):
            pieces, owners, offsets = [], [], []
            for k, text in enumerate(part["text"].to_pylist()):
                ids = np.append(np.array(coder.encode_ordinary(text or ""), np.int32), np.int32(end))
                for at in range(0, len(ids), length):
                    pieces.append(ids[at : at + length])
                    owners.append(k)
                    offsets.append(at)
            sizes = np.array([len(x) for x in pieces], np.int64)
            names = part["doc_id"].to_pylist()
            rows = best_fit(sizes, length)
            for begin in range(0, len(rows), 256):
                out = []
                for row in rows[begin : begin + 256]:
                    ids, positions = np.full(length, end, np.int32), np.zeros(length, np.int32)
                    cuts = np.concatenate([[0], np.cumsum(sizes[row])])
                    for k, at in zip(row, cuts.tolist()):
                        ids[at : at + sizes[k]] = pieces[k]
                        positions[at : at + sizes[k]] = np.arange(sizes[k])
                    out.append((ids.tobytes(), positions.tobytes(), cuts.tolist(), [names[owners[k]] for k in row], [offsets[k] for k in row]))
                columns = list(zip(*out))
                types = [pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(part["doc_id"].type), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["ids", "positions", "segments", "doc_ids", "offsets"])

    return docs.select("doc_id", "text").mapInArrow(pack, f"ids binary, positions binary, segments array<int>, doc_ids array<{kind}>, offsets array<long>")


def write_matrices(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``packed`` rows as binary matrices under ``folder`` and return the list of files, which is stored there as well.

    ``folder`` is a path or URI that all machines share and Arrow's file systems open. Each file set ``name`` has
    ``n_rows`` rows: ``<name>.ids.npy`` and ``<name>.positions.npy`` are matrices of token ids and of positions, which
    start anew in each segment; ``<name>.segments.npy`` holds the segments' cumulative lengths, row after row, and
    ``<name>.rows.npy`` where each row's begin in them. The list, in ``files.parquet``, names complete files only: what a
    lost task has left is not in it. An existing list is an error.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder if ":/" in folder else os.path.abspath(folder))
        files.create_dir(root)
        for part in (batch.slice(at, FILE_ROWS) for batch in batches for at in range(0, batch.num_rows, FILE_ROWS)):
            name, cuts = uuid.uuid4().hex, part["segments"].to_pylist()
            matrix = lambda column: np.frombuffer(b"".join(part[column].to_pylist()), "<i4").reshape(part.num_rows, -1)
            arrays = {
                "ids": matrix("ids"),
                "positions": matrix("positions"),
                "segments": np.concatenate(cuts).astype("<i4"),
                "rows": np.cumsum([0, *map(len, cuts)]).astype("<i8"),
            }
            for kind, values in arrays.items():
                with files.open_output_stream(f"{root}/{name}.{kind}.npy") as out:
                    np.lib.format.write_array(out, values, allow_pickle=False)
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([part.num_rows])], ["name", "n_rows"])

    listed = f"{folder}/files.parquet"
    rows.select("ids", "positions", "segments").mapInArrow(write, "name string, n_rows long").write.parquet(listed)
    return rows.sparkSession.read.parquet(listed)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed token ids of all ``documents``, with the rank file in the folder that TOKENIZER_DIR names."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
