"""Clusters of vectors around centroids, with exact results and few distance computations.

In each round every vector goes to its nearest centroid, and each centroid moves to
the mean of its vectors.  Most vectors keep their centroid, so each one remembers how
far every centroid was when it was last measured, and in which round that was.  All
former centroids are kept as well.  A remembered distance can have shrunk by no more
than the way from the centroid's place then to its place now.  That is one straight
line, and so never longer than the sum of the moves in between.  Only centroids that
could be nearest after all are measured again.

Vectors are scaled to whole numbers first, so that sums, means and distances are exact
and do not depend on the order of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskspark.session import stored

CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
MAX_VALUE = 2.0 ** 17  # squared distances of up to 128 components this large fit into 64 bits
SLACK = 1e-3  # far above the rounding error of a distance, far below a step that matters

STATE = "vec_id bigint, vector binary, cluster int, distance bigint, known binary, measured binary, sums array<bigint>"


def nearest_centroids(vectors: np.ndarray, cluster: np.ndarray, known: np.ndarray, measured: np.ndarray,
                      history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(cluster, squared distance) of each vector under the latest centroids in ``history``.

    ``cluster`` holds the former clusters.  ``known`` has the distance of each vector
    to each centroid in round ``measured``; both are brought up to date in place.
    """
    now, row = history[-1], np.arange(len(vectors))
    moved = np.sqrt(((now - history) ** 2).sum(axis=2))
    least = known - moved[measured, np.arange(len(now))]
    own = ((vectors - now[cluster]) ** 2).sum(axis=1)
    near = least <= np.sqrt(own)[:, None] + SLACK
    near[row, cluster] = False
    squared = np.full(near.shape, np.iinfo(np.int64).max)
    squared[row, cluster] = own
    at, to = np.nonzero(near)
    squared[at, to] = ((vectors[at] - now[to]) ** 2).sum(axis=1)
    near[row, cluster] = True
    known[near] = np.sqrt(squared[near])
    measured[near] = len(history) - 1
    cluster = squared.argmin(axis=1)
    return cluster, squared[row, cluster]


def _round(state: DataFrame, history: np.ndarray) -> DataFrame:
    """``state`` with every vector in its nearest cluster, and the sums of each cluster's vectors."""
    count, size = history.shape[1:]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            read = lambda name, kind: np.frombuffer(b"".join(x.as_py() for x in batch[name]), kind).reshape(batch.num_rows, -1)
            vectors = read("vector", np.int32).astype(np.int64)
            known, measured = read("known", np.float64).copy(), read("measured", np.int16).copy()
            cluster, distance = nearest_centroids(vectors, np.asarray(batch["cluster"]), known, measured, history)
            sums = np.zeros((count, size + 1), np.int64)
            for c in np.unique(cluster):
                sums[c] = [*vectors[cluster == c].sum(axis=0), (cluster == c).sum()]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.array(cluster.astype(np.int32)), pa.array(distance),
                 pa.array([x.tobytes() for x in known]), pa.array([x.tobytes() for x in measured]),
                 pa.array([sums.ravel().tolist()] + [None] * (batch.num_rows - 1), pa.list_(pa.int64()))],
                ["vec_id", "vector", "cluster", "distance", "known", "measured", "sums"])

    return state.mapInArrow(assign, STATE)


def cluster_vectors(vectors: DataFrame, size: int = 64, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    seed: int = 3) -> DataFrame:
    """Cluster of each usable row of ``vectors`` (vec_id, embedding), with the distances within clusters.

    Returns (vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256).
    Vectors take part if they have ``size`` components, none of them null, not finite
    or beyond ``MAX_VALUE``; the others are left out.  Components count as whole
    1024ths, rounded down.

    The first centroids are the vectors whose ``seed:vec_id`` has the smallest SHA-256
    digests, so fewer than ``clusters`` if there are not that many.  Of equally near
    centroids the first is taken.  A centroid without vectors stays where it is.
    """
    values = F.col("embedding").cast("array<double>")
    fits = F.forall(values, lambda x: F.coalesce(F.abs(x) < MAX_VALUE, F.lit(False)))
    usable = vectors.where((F.size(values) == size) & fits).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.transform(values, lambda x: F.floor(x * SCALE).cast("int")).alias("v"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = [r.v for r in usable.orderBy(digest, "v").limit(clusters).collect()]
    history = np.array([first], np.int64).reshape(1, len(first), size)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            v = np.asarray(batch["v"].flatten(), np.int32).reshape(n, size)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array([x.tobytes() for x in v], pa.binary()), pa.array(np.zeros(n, np.int32)), pa.array(np.zeros(n, np.int64)),
                 pa.array([bytes(8 * len(first))] * n, pa.binary()), pa.array([bytes(2 * len(first))] * n, pa.binary()),
                 pa.nulls(n, pa.list_(pa.int64()))], ["vec_id", "vector", "cluster", "distance", "known", "measured", "sums"])

    state = usable.mapInArrow(begin, STATE)
    held = None
    for _ in range(rounds if first else 0):
        state = _round(state, history).persist(StorageLevel.MEMORY_AND_DISK)
        sums = state.select(F.posexplode("sums")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total"))
        total = {r.pos: int(r.total) for r in sums.collect()}
        if held:
            held.unpersist()
        held, moved = state, history[-1].copy()
        for c in range(len(first)):
            *parts, count = [total[c * (size + 1) + i] for i in range(size + 1)]
            if count:
                moved[c] = [x // count for x in parts]
        if (moved == history[-1]).all():  # nothing would change in the rounds to come
            break
        history = np.append(history, moved[None], axis=0)
    if first:
        state = _round(state, history)
    placed = stored(state.select("vec_id", "cluster", "distance"), "clusters")
    if held:
        held.unpersist()
    inertia = {r.cluster: r.total for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    found = [(c, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, history[-1][c].tolist())).encode()).hexdigest())
             for c, total in inertia.items()]
    about = vectors.sparkSession.createDataFrame(found, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return placed.join(F.broadcast(about), "cluster").select(  # one row for each cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
