"""Find near-duplicate vectors with an inverted multi-index.

Each half of the unit vectors has its own codebook; the pairs of codewords form a grid of
cells, and every vector is listed in the cell of its nearest pair. A vector looks for neighbours
in cells by ascending distance (multi-sequence traversal). How many it visits is set so that
neighbours at the least similarity that counts are found with the wanted recall. Candidates
are verified in double precision, in blocks of bounded size. Vectors of each length have
codebooks and cells of their own, whose number grows with that of the vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorscope.llm.components import connected_components
from tutorscope.llm.storage import stored

SIDE = 1024
PER_CELL = 4
#: Vectors that a codebook is fitted on, for each of its codewords.
PER_WORD = 16
#: Vectors are compared if these are equal.
KEY = ["label", "width", "cell"]


def _distances(x: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(1)[:, None] - 2 * x @ words.T + (words**2).sum(1), 0)


def codebook(x: np.ndarray, size: int, turns: int = 8) -> np.ndarray:
    """``size`` codewords for the rows of ``x`` by k-means."""
    draw = np.random.default_rng(3)
    words = x[draw.permutation(len(x))[:size]].copy()
    for _ in range(turns):
        own = np.concatenate([_distances(part, words).argmin(1) for part in np.array_split(x, 1 + len(x) // 4096)])
        counts = np.bincount(own, minlength=len(words))
        sums = np.zeros_like(words)
        np.add.at(sums, own, x)
        words[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return words


def nearest_cells(first: np.ndarray, second: np.ndarray, n: int) -> list[int]:
    """The ``n`` grid cells of least summed distance, given each half's distance to its codewords."""
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    line, seen, out = [(first[rows[0]] + second[columns[0]], 0, 0)], {(0, 0)}, []
    while line and len(out) < n:
        _, i, j = heapq.heappop(line)
        out.append(int(rows[i]) * len(second) + int(columns[j]))
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(rows) and b < len(columns) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(line, (first[rows[a]] + second[columns[b]], a, b))
    return out


def visits_needed(x: np.ndarray, books: tuple[np.ndarray, np.ndarray], least: float, recall: float) -> int:
    """Cells to visit so that a neighbour at cosine ``least`` in any direction is found with ``recall``."""
    draw, half = np.random.default_rng(4), x.shape[1] // 2
    aside = draw.normal(size=x.shape)
    aside -= (aside * x).sum(1, keepdims=True) * x
    near = least * x + np.sqrt(1 - least**2) * aside / np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    first, second = _distances(x[:, :half], books[0]), _distances(x[:, half:], books[1])
    homes = _distances(near[:, :half], books[0]).argmin(1), _distances(near[:, half:], books[1]).argmin(1)
    ranks = [(np.searchsorted(np.sort(b), a[i] + b[j] - a)).sum() + 1 for a, b, i, j in zip(first, second, *homes)]
    return int(np.quantile(ranks, recall, method="higher"))


class Grid:
    """Codebooks for vectors of one length, and how many of their cells each vector visits."""

    def __init__(self, x: np.ndarray, size: int, least: float, recall: float) -> None:
        """Fit ``size`` codewords for each half on the unit vectors ``x``."""
        self.half, size = x.shape[1] // 2, min(size, len(x))
        self.books = codebook(x[:, : self.half], size), codebook(x[:, self.half :], size)
        self.visits = visits_needed(x[:1024], self.books, least, recall)

    def cells(self, x: np.ndarray) -> list[list[int]]:
        """The cells that each vector visits, its own first."""
        first, second = _distances(x[:, : self.half], self.books[0]), _distances(x[:, self.half :], self.books[1])
        return [nearest_cells(a, b, self.visits) for a, b in zip(first, second)]


def _units(vectors: list[list[float]]) -> np.ndarray:
    x = np.array(vectors, float)
    x = np.ldexp(x, -np.frexp(np.abs(x).max(1, keepdims=True))[1])  # else the squares of very small or large values are lost
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _grids(each: DataFrame, least: float, recall: float, sample: int) -> dict[int, Grid]:
    """The grid of each vector length, fitted on vectors drawn by a hash of their ids."""
    sizes = {r.width: r["count"] for r in each.groupBy("width").count().collect()}  # a row per length of vector
    if not sizes:
        return {}
    words = {w: int(max(1, (n / PER_CELL) ** 0.5)) for w, n in sizes.items()}
    # all vectors of rare lengths, and a share of the others
    share = [(w, float(max(sample, PER_WORD * words[w]) / n)) for w, n in sizes.items()]
    shares = F.broadcast(each.sparkSession.createDataFrame(share, "width int, share double"))
    draw = F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(1 << 30)) / (1 << 30)
    drawn = each.join(shares, "width").where(draw < F.col("share")).select("width", "vec_id", "embedding").toPandas()
    drawn = {w: rows.sort_values("vec_id")["embedding"].tolist() for w, rows in drawn.groupby("width")}
    # a length of which no vector was drawn has few: they share one cell
    return {w: Grid(_units(drawn.get(w) or [[1.0] * w]), words[w], least, recall) for w in sizes}


def near_vectors(vectors: DataFrame, least: float = 0.98, recall: float = 0.995, sample: int = 20_000) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Vectors of one label and one length link from a cosine of ``least`` on. Null and zero vectors, those with null or
    non-finite values and those without a label have no links. ``n_links`` counts
    other rows, equal ones included. The codebooks of each length are fitted on about ``sample`` vectors, more
    where the table is so large that it calls for more codewords; every vector is indexed.
    """
    plain = vectors.select("vec_id", "embedding", "label")
    sound = plain.where("label IS NOT NULL AND vec_id IS NOT NULL AND size(embedding) > 0").where(
        F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0)
    )
    # equal vectors are one, with a count, so that a frequent one costs nothing
    groups = sound.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("n"))
    each = stored(groups.withColumn("width", F.size("embedding")), "vectors")
    grids = _grids(each, least, recall, sample)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch["width"].to_numpy()
            for width in np.unique(widths).tolist():
                part = batch.filter(pa.array(widths == width))
                v = _units(part["embedding"].to_pylist())
                columns = [part["vec_id"], part["label"], part["n"], part["width"], pa.array([r.tobytes() for r in v], pa.binary()), pa.array(grids[width].cells(v), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "n", "width", "unit", "cells"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    placed = stored(each.mapInArrow(place, f"vec_id {kinds['vec_id']}, label {kinds['label']}, n long, width int, unit binary, cells array<long>"), "cells")
    home = placed.withColumn("cell", F.col("cells")[0])
    guests = placed.withColumn("cell", F.explode("cells"))
    chunks = lambda n: F.ceil(F.col(n) / SIDE).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), chunks(n) - 1))
    sizes = home.groupBy(*KEY).agg(F.count("*").alias("n_home")).join(guests.groupBy(*KEY).agg(F.count("*").alias("n_guests")), KEY)
    drawn = lambda n: F.pmod(F.xxhash64("vec_id"), chunks(n)).cast("int")
    columns = [*KEY, "vec_id", "n", "unit", "cells"]
    residents = home.join(sizes, KEY).select(*columns, drawn("n_home").alias("i"), every("n_guests").alias("j"), F.lit(False).alias("guest"))
    guests = guests.join(sizes, KEY).select(*columns, every("n_home").alias("i"), drawn("n_guests").alias("j"), F.lit(True).alias("guest"))

    def compare(block: pa.Table) -> pa.Table:
        """Links of the block: per vector its number and the smallest vector that the block ties it to."""
        guest = np.array(block["guest"].to_pylist(), bool)
        unit = np.frombuffer(b"".join(block["unit"].to_pylist())).reshape(len(guest), -1)
        ids, n = np.array(block["vec_id"].to_pylist()), block["n"].to_numpy()
        cells = block["cells"].to_pylist()
        a, b = np.flatnonzero(guest), np.flatnonzero(~guest)
        linked = (unit[a] @ unit[b].T >= least) & (ids[a][:, None] != ids[b])
        counts = np.zeros(len(guest), np.int64)
        counts[a] = linked @ n[b]
        # a resident that does not visit its guest's own cell would miss the link
        own = [set(cells[k]) for k in b.tolist()]
        unseen = linked & np.array([[cells[k][0] not in seen for seen in own] for k in a.tolist()], bool).reshape(linked.shape) if linked.any() else linked
        counts[b] += n[a] @ unseen
        top = np.iinfo(np.int64).max
        tie_a, tie_b = ids[a].astype(np.int64), ids[b].astype(np.int64)
        while linked.any():
            new_b = np.minimum(tie_b, np.where(linked, tie_a[:, None], top).min(0))
            new_a = np.minimum(tie_a, np.where(linked, new_b, top).min(1))
            if (new_a == tie_a).all() and (new_b == tie_b).all():
                break
            tie_a, tie_b = new_a, new_b
        ties = ids.astype(np.int64)
        ties[a], ties[b] = tie_a, tie_b
        keep = counts + (ties != ids) > 0
        return pa.table({"vec_id": pa.array(ids[keep].astype(np.int64)), "links": pa.array(counts[keep]), "tie": pa.array(ties[keep])})

    found = stored(residents.union(guests).groupBy(*KEY, "i", "j").applyInArrow(compare, "vec_id long, links long, tie long"), "vector-links")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("vec_id").alias("a"), F.col("tie").alias("b")))
    heads = (
        each.withColumnRenamed("vec_id", "head")
        .join(links, F.col("head") == F.col("vec_id"), "left")
        .join(parts, F.col("head") == F.col("node"), "left")
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "head").cast("long").alias("component_id"))
    )
    out = plain.join(heads, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", F.col("vec_id").cast("long")).alias("component_id")
    )
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all ``embeddings``."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
