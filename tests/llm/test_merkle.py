"""Merkle manifests against trees built node by node."""

import hashlib

import pytest
from pyspark.sql import functions as F

from taskspark.llm import merkle

SCHEMA = "doc_id bigint, source string, text string, root string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def record(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root over ``nodes`` and the siblings of each on its way up."""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place - place % 3
            proofs[i] += "".join(nodes[first:place] + nodes[place + 1:first + 3])
            at[i] = place // 3
        nodes = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_equals_plain_trees(spark, levels):
    sizes = {None: 1, "": 2, "a": 100, "B": 28, "ñ": 3, "aaaaaaaaX": 4, "aaaaaaaaB": 9, "z": 10}
    rows = [(i * 37 % 1009, s, None if i % 5 == 0 else f"text\n {i}", "x") for i, s in
            enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(None, "z", "t", "x"), (5000, "z", "same", "x"), (5000, "z", "same", "x"), (5000, "z", "other", "x")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    docs = docs.withColumn("leaf", merkle.record_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    found = merkle.merkle_manifest(docs, "doc_id", keep=("doc_id", "source"), run_levels=levels)
    found = found.select("*", merkle.siblings(F.col("path")).alias("proof"), merkle.fold(F.col("leaf"), F.col("path")).alias("folded"),
                         merkle.fold(F.lit("no leaf"), F.col("path")).alias("other")).collect()

    trees = {}
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted(((r[0] is not None, r[0] or 0, record(*r[:3])) for r in rows if r[1] == source))
        trees[source] = own, *climb([x[2] for x in own])
    root, tops = climb([t[1] for t in trees.values()])
    want = sorted((leaf, t[1], root, proof + top) for t, top in zip(trees.values(), tops)
                  for (_, _, leaf), proof in zip(t[0], t[2]))
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in found) == want
    assert all(r.folded == r.root != r.other for r in found)


def test_empty_and_single_tables(spark):
    docs = spark.createDataFrame([(1, None, None, "x")], SCHEMA).withColumn("leaf", F.lit("leaf"))
    assert merkle.merkle_manifest(docs.limit(0), "doc_id").count() == 0
    only = merkle.merkle_manifest(docs, "doc_id").first()
    assert (only.leaf, only.subroot, only.root, only.path) == ("leaf", "leaf", "leaf", [])
