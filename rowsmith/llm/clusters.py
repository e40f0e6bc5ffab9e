"""K-means clustering that skips most distances, with exact results.

Every vector remembers, for each centroid, the distance at which it was last
measured and the turn of that measurement, and the centroids of all turns are
kept. A centroid that has since moved by m as the crow flies, however long its way
was, is at least the old distance less m away. Only centroids that could thus be
as near as the vector's own are measured again.

Vectors are whole numbers, so distances, sums and ties are exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from rowsmith.llm.storage import stored

SCALE = 64
#: Entries of vectors beyond this count as not finite; squared distances then fit 64 bits in up to 1,000 dimensions.
LARGEST = 2.0**18
#: Bounds are taken as lower by this share, which outweighs the rounding of their square roots.
SLACK = 1e-9

STATE = "vec_id long, x array<long>, cluster int, distance long, measured array<long>, turn array<int>, measurements int"


def whole_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """(vec_id, x): vectors of ``size`` entries as whole numbers floor(64 * c), without those that lack a usable entry."""
    entries = F.col("embedding").cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)))
    kept = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") == size)).where(usable)
    return kept.select(F.col("vec_id").cast("long"), F.transform(entries, lambda c: F.floor(c * SCALE).cast("long")).alias("x"))


def _rows(column: pa.Array, kind: type = np.int64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], np.int32), pa.array(rows.ravel()))


def nearest(
    x: np.ndarray, history: Sequence[np.ndarray], cluster: np.ndarray, measured: np.ndarray, turn: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid of each row of ``x`` among the last of ``history``: cluster, squared distance, measurements made.

    ``measured`` and ``turn`` hold the squared distances and turns of earlier
    measurements, turn -1 if there was none, and are brought up to date.
    """
    now, rows = len(history) - 1, np.arange(len(x))
    new = np.full(measured.shape, np.iinfo(np.int64).max)
    own = history[-1][cluster]
    new[rows, cluster] = ((x - own) ** 2).sum(axis=1)
    moved = np.sqrt([((history[-1] - old) ** 2).sum(axis=1) for old in history])
    least = np.sqrt(measured) - moved[turn, np.arange(measured.shape[1])]
    again = (turn < 0) | (least * (1 - SLACK) - SLACK <= np.sqrt(new[rows, cluster])[:, None])
    again[rows, cluster] = False
    for k, centroid in enumerate(history[-1]):
        at = np.flatnonzero(again[:, k])
        new[at, k] = ((x[at] - centroid) ** 2).sum(axis=1)
    again[rows, cluster] = True
    measured[again], turn[again] = new[again], now
    best = new.argmin(axis=1)  # of equals, the first
    return best, new[rows, best], again.sum(axis=1)


def _assigned(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """The rows of ``state`` with the nearest of the newest centroids."""
    k = len(history[-1])

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _rows(batch.column("x"))
            if len(history) == 1:
                cluster, measured, turn = np.zeros(len(x), np.int64), np.zeros((len(x), k), np.int64), np.full((len(x), k), -1, np.int32)
            else:
                cluster = batch.column("cluster").to_numpy(zero_copy_only=False).astype(np.int64)
                measured, turn = _rows(batch.column("measured")).copy(), _rows(batch.column("turn"), np.int32).copy()
            cluster, distance, made = nearest(x, history, cluster, measured, turn)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("x"), pa.array(cluster.astype(np.int32)), pa.array(distance), _lists(measured), _lists(turn), pa.array(made.astype(np.int32))],
                ["vec_id", "x", "cluster", "distance", "measured", "turn", "measurements"],
            )

    return stored(state.mapInArrow(assigned, STATE), "clusters")


def _centres(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Floors of the means of all clusters; an empty cluster keeps its centroid."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, count = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            cluster = batch.column("cluster").to_numpy()
            np.add.at(sums, cluster, _rows(batch.column("x")))
            count += np.bincount(cluster, minlength=len(count))
        cluster, at = np.divmod(np.arange(sums.size), sums.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(at), pa.array(sums.ravel()), pa.array(count[cluster])], ["cluster", "at", "s", "n"])

    parts = state.select("cluster", "x").mapInArrow(added, "cluster long, at long, s long, n long")
    centroids = centroids.copy()
    for r in parts.groupBy("cluster", "at").agg(F.sum("s").alias("s"), F.sum("n").alias("n")).where("n > 0").collect():
        centroids[r.cluster, r.at] = r.s // r.n
    return centroids


def seeds(vectors: DataFrame, clusters: int) -> np.ndarray:
    """The vectors (vec_id, x) whose id has the smallest hash, in the order of the hashes."""
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    return np.array([r.x for r in vectors.orderBy(order, "x").limit(clusters).collect()], np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64) -> DataFrame:
    """Cluster ``vectors`` (vec_id, embedding; other columns are ignored) around moving centroids.

    Only vectors of ``size`` entries count, none of them null, not finite or beyond
    ``LARGEST``, and with an id. Each of the ``rounds`` assigns all vectors to the
    nearest centroid (of equals, the one with the smaller number) and moves the
    centroids to the floors of the means; then all are assigned once more.

    Returns a row per vector: vec_id, cluster, distance (squared), cluster_inertia and
    inertia (distances summed over the cluster and over all), centroid (its entries)
    and measurements (distances measured in the last turn). With fewer vectors than
    ``clusters`` each starts a cluster; an empty table gives no rows.
    """
    state = whole_vectors(vectors, size)
    history = [seeds(state, clusters)]
    if not len(history[0]):
        return state.sparkSession.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>, measurements int"
        )
    for _ in range(rounds):
        state = _assigned(state, history)
        history.append(_centres(state, history[-1]))
    state = _assigned(state, history)
    inertia = {r.cluster: r.d for r in state.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}

    def of_cluster(values: list[Column]) -> Column:
        return F.get(F.array(*values), F.col("cluster"))

    return state.select(
        "vec_id",
        "cluster",
        "distance",
        of_cluster([F.lit(inertia.get(k, 0)).cast("long") for k in range(len(history[0]))]).alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        of_cluster([F.array(*[F.lit(int(v)).cast("long") for v in c]) for c in history[-1]]).alias("centroid"),
        "measurements",
    )
