"""Cluster integer vectors around moving centroids, with few exact comparisons.

The distances from a vector to a few pivots fix where it lies relative to the simplex that the
pivots span: an apex with one coordinate per pivot. The distance between two apexes is at most
the true distance, and with the last coordinate of one reversed it is at least that. Apexes of the vectors
are worked out once and stored. Each turn then drops every centroid whose lower bound exceeds
another's upper bound and compares only the rest, in exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorscope.llm.storage import stored

#: Larger components count as this, so that squared distances fit 64 bits.
LARGEST = 1 << 27
#: Share of the squared distances involved that rounding may shift a bound by.
SLACK = 1e-6


class Simplex:
    """Pivots and the apex coordinates of any vector relative to them."""

    def __init__(self, vectors: np.ndarray, most: int) -> None:
        """Take up to ``most`` of ``vectors`` as pivots, each well off the space that those before it span."""
        base = vectors[0].astype(float)
        chosen, axes = [0], []
        reach = np.linalg.norm(vectors - base, axis=1).max()
        for k, v in enumerate(vectors):
            rest = v - base
            for axis in axes:
                rest = rest - (rest @ axis) * axis
            if len(chosen) < most and np.linalg.norm(rest) > 0.1 * reach:
                chosen.append(k)
                axes.append(rest / np.linalg.norm(rest))
        self.pivots = vectors[chosen]
        self.corners = (self.pivots[1:] - base) @ np.array(axes).reshape(len(axes), vectors.shape[1]).T
        self.solver = np.linalg.inv(self.corners)

    def apexes(self, x: np.ndarray) -> np.ndarray:
        """A row of coordinates per vector, from its distances to the pivots alone; the last is the height."""
        squares = np.stack([((x - p) ** 2).sum(1) for p in self.pivots], axis=1).astype(float)
        flat = (squares[:, :1] + (self.corners**2).sum(1) - squares[:, 1:]) / 2 @ self.solver.T
        height = np.sqrt(np.maximum(squares[:, 0] - (flat**2).sum(1), 0))
        return np.column_stack([flat, height])


def nearest(x: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid of each vector (the first of equals), its squared distance, and how many were compared exactly."""
    base = ((apexes[:, None, :-1] - centres[:, :-1]) ** 2).sum(2)
    heights, others = apexes[:, -1:], centres[:, -1]
    slack = SLACK * ((apexes**2).sum(1)[:, None] + (centres**2).sum(1))
    lower, upper = base + (heights - others) ** 2 - slack, base + (heights + others) ** 2 + slack
    rows, columns = np.nonzero(lower <= upper.min(1, keepdims=True))
    exact = np.full(lower.shape, np.iinfo(np.int64).max)
    exact[rows, columns] = ((x[rows] - centroids[columns]) ** 2).sum(1)
    own = exact.argmin(1)
    return own, exact[np.arange(len(x)), own], np.bincount(rows, minlength=len(x))


def _vectors(batch: pa.RecordBatch, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(batch[column].to_pylist()), kind).reshape(batch.num_rows, -1)


def clustered(vectors: DataFrame, k: int = 16, turns: int = 3, width: int = 64, scale: int = 64, seed: int = 1, pivots: int = 16) -> DataFrame:
    """Cluster the rows of ``vectors`` (``vec_id``, ``embedding``; other columns are ignored) around ``k`` centroids.

    Components become ``floor(scale * x)``. Vectors of another length than ``width`` and null ones, and those with null or non-finite
    components, are left out. The centroids start as the vectors whose seeded id hash is smallest, fewer if there are not
    enough; equal ids are ordered by their components. ``turns`` times they move to the rounded-down mean of
    their vectors; one without vectors stays. Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``centroid`` and
    ``n_compared``, the number of centroids that the bounds left for exact comparison.
    """
    sound = vectors.select("vec_id", "embedding").where(
        (F.size("embedding") == width) & F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    )
    whole = lambda v: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(v.cast("double") * scale))).cast("int")
    whole_vectors = sound.select("vec_id", F.transform("embedding", whole).alias("v"))
    drawn = whole_vectors.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256), "v").limit(k).select("v").collect()
    kind = vectors.schema["vec_id"].dataType.simpleString()
    result = f"vec_id {kind}, cluster int, distance long, n_compared int"
    if not drawn:
        return vectors.sparkSession.createDataFrame([], f"{result}, centroid array<long>")
    centroids = np.array([r.v for r in drawn], np.int64)
    simplex = Simplex(centroids, pivots)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch["v"].flatten().to_numpy().reshape(-1, width)
                rows = [pa.array([r.tobytes() for r in part], pa.binary()) for part in (x.astype(np.int32), simplex.apexes(x.astype(np.int64)))]
                yield pa.RecordBatch.from_arrays([batch["vec_id"], *rows], ["vec_id", "v", "apex"])

    placed = stored(whole_vectors.mapInArrow(place, f"vec_id {kind}, v binary, apex binary"), "apexes")

    for _ in range(turns):
        centres = simplex.apexes(centroids)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centroids), width + 1), np.int64)
            for batch in batches:
                if batch.num_rows:
                    x = _vectors(batch, "v", np.int32).astype(np.int64)
                    own = nearest(x, _vectors(batch, "apex", float), centroids, centres)[0]
                    np.add.at(sums, own, np.column_stack([x, np.ones(len(x), np.int64)]))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums), dtype=np.int32)), pa.array(sums.tolist(), pa.list_(pa.int64()))], ["cluster", "sums"])

        sums = placed.select("v", "apex").mapInArrow(add_up, "cluster int, sums array<long>")
        totals = sums.groupBy("cluster").agg(*[F.sum(F.col("sums")[i]) for i in range(width + 1)]).collect()
        centroids = centroids.copy()
        for cluster, *total, count in totals:
            if count:
                centroids[cluster] = [t // count for t in total]

    centres = simplex.apexes(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own, distance, compared = nearest(_vectors(batch, "v", np.int32).astype(np.int64), _vectors(batch, "apex", float), centroids, centres)
                columns = [batch["vec_id"], pa.array(own.astype(np.int32)), pa.array(distance), pa.array(compared.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance", "n_compared"])

    found = stored(placed.mapInArrow(assign, result), "clusters")
    ends = found.sparkSession.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    return found.join(F.broadcast(ends), "cluster").select("vec_id", "cluster", "distance", "n_compared", "centroid")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of all ``embeddings``, with the summed distance of each cluster and of all, and a digest of each centroid.

    A sum too large for a long is null.
    """
    found = clustered(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    sums = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.try_sum("cluster_inertia")).first()[0]
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256")
    joined = found.join(F.broadcast(sums), "cluster")
    return joined.select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), digest, "n_compared")
