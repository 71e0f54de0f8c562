"""Centroid clustering by exact k-means with Shallot search.

Every vector remembers its nearest and second-nearest centroid, an upper bound on its
distance to the first and a lower bound on its distance to all others. Bounds are moved by
how far centroids went, and while they don't cross, the vector stays where it is without a distance computed.
Otherwise its search starts from the closer of the two remembered centroids and scans
that centroid's neighbours in order of distance. It ends where no further one can come
closer than the second-nearest so far; this ball shrinks as closer ones are found.

Bounds are floating-point and only ever rule centroids out, with a margin for rounding.
Whatever survives is compared by squared distances in integers, so ties are seen and go to
the smaller number.

Vectors and their bounds are written to the shared work folder once a round, and a round's
folder is removed once the next one stands. A lost executor costs the tasks it ran.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.vectors import column, filled, integers, is_usable, remove_own, summed_by_slot
from touchcredit.session import fresh_dir
from touchcredit.sources.tables import read_table

# Relative margin of bounds, far above the rounding of a few float operations.
MARGIN = 1e-9
_STATE = "vec_id long, point array<int>, cluster int, moved_from int, second int, upper double, lower double, distance long"
_NAMES = ("vec_id", "point", "cluster", "moved_from", "second", "upper", "lower", "distance")


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    gap = a - b
    return np.einsum("ij,ij->i", gap, gap)


class Search:
    """Centroids with each one's neighbours in order of distance."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        gaps = centroids[:, None, :] - centroids[None, :, :]
        self.gap = np.sqrt(np.einsum("ijk,ijk->ij", gaps, gaps).astype(np.float64))
        self.neighbours = np.argsort(self.gap, axis=1, kind="stable")

    def nearest_two(self, points: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and squared distances (rows by 2) of the nearest and second-nearest
        centroid. ``known`` holds two different centroids a point to start from."""
        k = len(self.centroids)
        found = known.copy()
        squares = np.stack([_squared(points, self.centroids[found[:, i]]) for i in (0, 1)], axis=1)
        self._sort(found, squares, np.arange(len(points)))
        start, reach = found[:, 0].copy(), np.sqrt(squares[:, 0].astype(np.float64))
        active = np.arange(len(points))
        for rank in range(k):
            other = self.neighbours[start[active], rank]
            ball = (reach[active] + np.sqrt(squares[active, 1].astype(np.float64))) * (1 + MARGIN)
            inside = self.gap[start[active], other] <= ball
            active, other = active[inside], other[inside]
            if not len(active):
                break
            new = (other != found[active, 0]) & (other != found[active, 1])
            rows, other = active[new], other[new]
            square = _squared(points[rows], self.centroids[other])
            closer = (square < squares[rows, 1]) | ((square == squares[rows, 1]) & (other < found[rows, 1]))
            rows = rows[closer]
            found[rows, 1], squares[rows, 1] = other[closer], square[closer]
            self._sort(found, squares, rows)
        return found, squares

    @staticmethod
    def _sort(found: np.ndarray, squares: np.ndarray, rows: np.ndarray) -> None:
        """Put the nearer of both first, of equally near ones the smaller number."""
        a, b = squares[rows, 0], squares[rows, 1]
        swap = rows[(b < a) | ((b == a) & (found[rows, 1] < found[rows, 0]))]
        found[swap], squares[swap] = found[swap, ::-1], squares[swap, ::-1]


def _assign(centroids: np.ndarray, drift: np.ndarray, exact: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A round's assignment of batches. With ``exact`` every distance is computed."""
    k, size = centroids.shape
    # Farthest that any centroid but the given one went.
    others = np.array([np.delete(drift, c).max(initial=0.0) for c in range(k)])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(centroids)
        for batch in filled(batches):
            points = column(batch, "point").flatten().to_numpy().astype(np.int64).reshape(-1, size)
            cluster, second, upper, lower, distance = (column(batch, n).to_numpy().copy() for n in ("cluster", "second", "upper", "lower", "distance"))
            before = cluster.copy()
            placed = cluster >= 0
            upper[placed] += drift[cluster[placed]]
            lower[placed] -= others[cluster[placed]]
            unsure = np.flatnonzero(~placed | exact | (upper * (1 + MARGIN) >= lower * (1 - MARGIN)))
            # The true distance often settles it.
            at = np.maximum(cluster[unsure], 0)
            distance[unsure] = _squared(points[unsure], centroids[at])
            upper[unsure] = np.sqrt(distance[unsure].astype(np.float64))
            open_ = unsure[~placed[unsure] | (upper[unsure] * (1 + MARGIN) >= lower[unsure] * (1 - MARGIN))]
            if k == 1:
                cluster[open_], lower[open_] = 0, np.inf
            elif len(open_):
                known = np.stack([np.maximum(cluster[open_], 0), np.where(placed[open_], second[open_], 1)], axis=1)
                found, squares = search.nearest_two(points[open_], known)
                cluster[open_], second[open_], distance[open_] = found[:, 0], found[:, 1], squares[:, 0]
                upper[open_], lower[open_] = np.sqrt(squares.astype(np.float64)).T
            columns = [column(batch, "vec_id"), column(batch, "point"), *map(pa.array, (cluster, before, second, upper, lower, distance))]
            yield pa.RecordBatch.from_arrays(columns, names=list(_NAMES))

    return assign


def _moves(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts and component sums that clusters gained and lost, once a task."""

    def moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, int] = {}
        sums: dict[int, np.ndarray] = {}
        for batch in filled(batches):
            points = column(batch, "point").flatten().to_numpy().astype(np.int64).reshape(-1, size)
            for name, sign in (("cluster", 1), ("moved_from", -1)):
                where = column(batch, name).to_numpy()
                for c in np.unique(where[where >= 0]).tolist():
                    rows = where == c
                    counts[c] = counts.get(c, 0) + sign * int(rows.sum())
                    sums[c] = sums.get(c, 0) + sign * points[rows].sum(axis=0)
        if counts:
            slots = list(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(slots, pa.int32()), pa.array([counts[c] for c in slots], pa.int64()), pa.array([sums[c].tolist() for c in slots], pa.list_(pa.int64()))],
                names=["slot", "n", "sums"],
            )

    return moves


def clustered(spark: SparkSession, vectors: DataFrame, size: int, k: int, rounds: int, salt: str) -> tuple[DataFrame, np.ndarray]:
    """Rows ``vec_id, cluster, distance`` and the final centroids.

    ``vectors`` has ``vec_id`` and ``embedding``; vectors of another size than ``size``, and
    those with null or non-finite components, are left out. Centroids start as the ``k``
    vectors with the smallest SHA-256 of ``<salt>:<vec_id>``, fewer if there are fewer vectors.
    An empty cluster keeps its centroid. Repeated rows count each; without vectors
    there are no rows.
    """
    kept = vectors.where(is_usable(F.col("embedding")) & (F.size("embedding") == size)).select(F.col("vec_id").cast("long"), "embedding")
    by_hash = F.sha2(F.concat(F.lit(f"{salt}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(by_hash, "vec_id", "embedding").limit(k).collect()
    centroids = integers(np.array([r.embedding for r in first]).reshape(-1), size)
    k = len(centroids)
    if not k:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), centroids

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filled(batches):
            n = batch.num_rows
            points = integers(column(batch, "embedding"), size).astype(np.int32)
            offsets = np.arange(0, (n + 1) * size, size, dtype=np.int32)
            numbers, bounds = np.full(n, -1, np.int32), np.zeros(n)
            columns = [pa.ListArray.from_arrays(offsets, points.reshape(-1)), *map(pa.array, (numbers, numbers, numbers, bounds, bounds, np.zeros(n, np.int64)))]
            yield pa.RecordBatch.from_arrays([column(batch, "vec_id"), *columns], names=list(_NAMES))

    folder = fresh_dir(spark, "clusters")
    state = kept.mapInArrow(start, _STATE)
    counts, sums = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
    drift = np.zeros(k)
    for turn in range(rounds + 1):
        state.mapInArrow(_assign(centroids, drift, exact=turn == rounds), _STATE).write.parquet(f"{folder}/{turn}")
        state = spark.read.schema(_STATE).parquet(f"{folder}/{turn}")
        if turn:
            remove_own(spark, f"{folder}/{turn - 1}")
        if turn == rounds:
            break
        moved = state.where("cluster <> moved_from").select("point", "cluster", "moved_from")
        for slot, (n, total) in summed_by_slot(moved.mapInArrow(_moves(size), "slot int, n long, sums array<long>"), size).items():
            counts[slot] += n
            sums[slot] += total
        previous, centroids = centroids, centroids.copy()
        centroids[counts > 0] = sums[counts > 0] // counts[counts > 0, None]
        drift = np.sqrt(_squared(centroids, previous).astype(np.float64)) * (1 + MARGIN)
    return state.select("vec_id", "cluster", "distance"), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of all embeddings of 64 components after ten rounds: per vector its
    cluster and squared distance, the distances summed over its cluster and over all
    vectors, and the SHA-256 of its centroid's components."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    rows, centroids = clustered(spark, vectors, size=64, k=8, rounds=10, salt="3")
    inertia = {r.cluster: r.total for r in rows.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    facts = [
        (c, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
        for c, total in inertia.items()
    ]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    clusters = spark.createDataFrame(facts, schema)
    return rows.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
