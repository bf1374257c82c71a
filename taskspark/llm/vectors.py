"""Near-duplicate vectors through a forest of random-projection trees.

Each tree splits the vectors again and again at the middle of a random
projection.  Vectors near a split go to both sides, so close pairs seldom part;
several trees make up for the rest.  Vectors are compared within leaves, and
links are verified by their cosine in double precision.  Split points come from
a bounded sample; every vector is placed in the trees.  Equal vectors, which no
split can part, go through the trees as one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskspark.llm.components import deal_out, merge_roots, whole_runs
from taskspark.plans.components import connected_components
from taskspark.session import ensure_checkpoint_dir, stored

MIN_COSINE = 0.98
TREES = 4
LEAF_ROWS = 500
MAX_LEAF_ROWS = 2_000
SAMPLE_ROWS = 20_000
MIN_NODE_SAMPLE = 16
SPILL = 1.2

PLACED = "leaf bigint, code bigint, codes binary, vec_id bigint, copies bigint, vector binary"


class Forest:
    """Random directions by tree and level, and the split point of each node."""

    def __init__(self, sample: np.ndarray, depth: int, trees: int, min_cosine: float):
        size = sample.shape[1] if len(sample) else 0
        self.spill = SPILL * math.sqrt(max(0.0, 2 - 2 * min_cosine) / max(1, size))
        random = np.random.default_rng(size)
        self.directions = random.standard_normal((trees, depth, size))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True) if size else 1
        self.splits = []
        for tree in self.directions:
            along, node, levels = sample @ tree.T, np.zeros(len(sample), np.int64), []
            for level in range(depth):
                middle = np.full(1 << level, np.median(along[:, level]))
                order = np.argsort(node, kind="stable")
                for part in np.split(order, np.flatnonzero(np.diff(node[order])) + 1):
                    if len(part) >= MIN_NODE_SAMPLE:
                        middle[node[part[0]]] = np.median(along[part, level])
                levels.append(middle)
                node = 2 * node + (along[:, level] > middle[node])
            self.splits.append(levels)

    def leaves(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf code) of each leaf that each unit vector belongs to, by row and code."""
        rows, codes = [], []
        for number, (tree, levels) in enumerate(zip(self.directions, self.splits)):
            along, row = unit @ tree.T, np.arange(len(unit))
            node = np.zeros(len(unit), np.int64)
            for level, middle in enumerate(levels):
                past = along[row, level] - middle[node]
                low, high = past <= self.spill, past > -self.spill
                row, node = np.append(row[low], row[high]), np.append(2 * node[low], 2 * node[high] + 1)
            rows.append(row)
            codes.append((number << 32) + node)
        row, code = np.concatenate(rows), np.concatenate(codes)
        order = np.lexsort((code, row))
        return row[order], code[order]


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in vectors), np.float64).reshape(-1, size)


def _links_in_leaf(leaf: pa.Table, size: int, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that this leaf is the first to find: linked vectors of each row, copies included, and smallest linked row."""
    vectors = _matrix(leaf["vector"], size)
    norm = np.linalg.norm(vectors, axis=1)
    links = (vectors @ vectors.T) / np.outer(norm, norm) >= min_cosine
    np.fill_diagonal(links, False)
    if leaf["mixed"][0].as_py():
        chunk = np.asarray(leaf["chunk"])
        links &= chunk[:, None] != chunk
    code = leaf["code"][0].as_py()
    held = [np.frombuffer(x.as_py(), np.int64) for x in leaf["codes"]]
    row, codes = np.repeat(np.arange(len(held)), list(map(len, held))), np.concatenate(held)
    earlier = codes < code
    if earlier.any() and links.any():
        known, column = np.unique(codes[earlier], return_inverse=True)
        shares = np.zeros((len(held), len(known)), np.float32)
        shares[row[earlier], column] = 1
        links &= shares @ shares.T == 0
    return links @ np.asarray(leaf["copies"]), merge_roots(np.arange(len(held)), *np.nonzero(np.triu(links)))


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, trees: int = TREES) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of each row of ``vectors`` (vec_id, embedding, label).

    Vectors of one label whose cosine is ``min_cosine`` or more are linked.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest vec_id reachable, and ``kept`` marks the vector that has it.

    Vectors that are null, all zero or hold null or non-finite components, and
    those with a null label or vec_id, link with nothing.  Vectors of different
    lengths never link.  Rows that repeat a vec_id get the links of all its rows.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(values, lambda x: x != 0)
    usable = (vectors.where("vec_id is not null and label is not null").where(finite)
              .select(F.col("vec_id").cast("bigint").alias("vec_id"), values.alias("v"), "label"))
    distinct = usable.groupBy("label", "v").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    distinct = stored(distinct, "distinct-vectors")
    found = None
    for size, rows in distinct.groupBy(F.size("v").alias("size"), "label").count().groupBy("size").agg(F.max("count")).collect():
        links = _links_of_size(distinct.where(F.size("v") == size), size, rows, min_cosine, trees)
        found = links if found is None else found.union(links)
    ids = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"))
    if found is None:
        found = ids.limit(0).selectExpr("vec_id", "0L n", "vec_id root")
    found = found.checkpoint()
    copied = distinct.where("copies > 1").select("label", "v", F.col("vec_id").alias("first"), "copies")
    copied = stored(usable.join(copied, ["label", "v"]).select("vec_id", "first", F.col("copies") - 1), "copied-vectors").toDF("vec_id", "first", "others")
    count = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("n").alias("n"))
    alone = count.join(copied.select("first").distinct(), "first", "left_anti").toDF("vec_id", "n_links")
    count = alone.unionByName(copied.join(count, "first", "left").select("vec_id", (F.coalesce("n", F.lit(0)) + F.col("others")).alias("n_links")))
    count = count.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    links = found.selectExpr("vec_id a", "root b").union(copied.select("vec_id", "first"))
    groups = connected_components(links).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return ids.join(count, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def _links_of_size(rows: DataFrame, size: int, largest: int, min_cosine: float, trees: int) -> DataFrame:
    """(vec_id, n, root) for the vectors with ``size`` components, ``largest`` of them under one label."""
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("v").toArrow()["v"].combine_chunks()
    sample = np.asarray(sample.flatten()).reshape(-1, size)
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    depth = max(0, math.ceil(math.log2(largest / LEAF_ROWS)))
    forest = rows.sparkSession.sparkContext.broadcast(Forest(sample, depth, trees, min_cosine))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.asarray(batch["v"].flatten()).reshape(-1, size)
            row, code = forest.value.leaves(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
            codes = [x.tobytes() for x in np.split(code, np.searchsorted(row, np.arange(1, len(vectors))))]
            yield pa.RecordBatch.from_arrays([
                batch["label_hash"].take(row), pa.array(code), pa.array(codes, pa.binary()).take(row),
                batch["vec_id"].take(row), batch["copies"].take(row), pa.array([x.tobytes() for x in vectors], pa.binary()).take(row)],
                ["leaf", "code", "codes", "vec_id", "copies", "vector"])

    placed = rows.select("vec_id", "copies", "v", F.xxhash64("label").alias("label_hash")).mapInArrow(place, PLACED)
    placed = placed.withColumn("leaf", F.xxhash64("leaf", "code"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "bucket", MAX_LEAF_ROWS):
            bucket = np.asarray(table["bucket"])
            edge = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
            for a, b in zip(edge, edge[1:]):
                leaf = table.slice(a, b - a).sort_by("vec_id")
                count, root = _links_in_leaf(leaf, size, min_cosine)
                linked, ids = np.flatnonzero(count), np.asarray(leaf["vec_id"])
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(count[linked]), pa.array(ids[root[linked]])],
                                                 ["vec_id", "n", "root"])

    return deal_out(placed, "leaf", "vec_id", MAX_LEAF_ROWS).mapInArrow(compare, "vec_id bigint, n bigint, root bigint")
