"""A manifest of a table: one digest for all rows, and for each row a proof that it belongs to them.

The rows of a source, in order, are the leaves of its tree: every ``FANOUT``
consecutive nodes are hashed into one until one node is left, the subroot.  The
subroots, in order of source, form the tree above in the same way.

Leaves are dealt into aligned runs of ``FANOUT ** run_levels``, and one task hashes
the subtree of a run.  Then the runs meet in a butterfly exchange.  In each round the
runs whose numbers differ in one digit, written to the base ``FANOUT``, swap the
nodes that they hold, and each run hashes the parent itself.  The same parent is
hashed many times over, but when the rounds end, every run has all siblings on its
way to the root, and nothing has to be sent down again.

A path lists the steps from a leaf to the root.  A step is the text to hash for the
parent, with ``*`` in the place of the node itself.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from taskspark.plans.scan import plan_chunks
from taskspark.session import stored

FANOUT = 3
RUN_LEVELS = 6


def record_digest(*columns: Column) -> Column:
    """SHA-256 of the values as text, each with its length in bytes before it, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.replace(step, F.lit("*"), node), 256))


def siblings(path: Column) -> Column:
    """The other nodes along ``path``, joined from leaf to root and from left to right."""
    return F.replace(F.array_join(path, ""), F.lit("*"), F.lit(""))


def _numbered(leaves: DataFrame, number: Column, order: list[str], run_levels: int) -> DataFrame:
    """``leaves`` with their run, their place in it, and how many leaves their tree has.

    Places are counted within ranges of ``number``, which must rise with ``order``.
    """
    leaves = leaves.withColumn("number", number)
    leaves = leaves.withColumn("chunk", plan_chunks(leaves, "number").chunk(F.col("number")))
    leaves = leaves.withColumn("at", F.row_number().over(Window.partitionBy("tree", "chunk").orderBy(*order)) - 1)
    tree = Window.partitionBy("tree")
    before = leaves.groupBy("tree", "chunk").count().select(
        "tree", "chunk", F.sum("count").over(tree).alias("leaves"),
        (F.sum("count").over(tree.orderBy("chunk")) - F.col("count")).alias("before"))
    place, size = F.col("at") + F.col("before"), FANOUT ** run_levels
    return leaves.join(before, ["tree", "chunk"]).withColumns(
        {"run": F.floor(place / size), "place": place % size}).drop("chunk", "number", "at", "before")


def _subtree(run: pa.Table, run_levels: int) -> list[list[str]]:
    """Nodes of a run's subtree, level by level from its leaves."""
    width, levels = run["leaves"][0].as_py(), [run["leaf"].to_pylist()]
    while width > 1 and len(levels) <= run_levels:
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
        width = -(-width // FANOUT)
    return levels


def _path(levels: list[list[str]], place: int) -> list[str]:
    steps = []
    for nodes in levels[:-1]:
        first = place - place % FANOUT
        steps.append("".join([*nodes[first:place], "*", *nodes[place + 1:first + FANOUT]]))
        place //= FANOUT
    return steps


def _exchange(leaves: DataFrame, run_levels: int) -> DataFrame:
    """(tree, run, root, above) of each run: the root of its tree, and the path from the run to it."""
    def top(run: pa.Table) -> pa.Table:
        nodes = _subtree(run.sort_by("place"), run_levels)[-1]
        return run.slice(0, 1).select(["tree", "run", "leaves"]).append_column("node", pa.array(nodes))

    runs = leaves.groupBy("tree", "run").applyInArrow(top, "tree string, run bigint, leaves bigint, node string")
    runs = stored(runs.select("tree", "run", F.ceil(F.col("leaves") / FANOUT ** run_levels).alias("runs"), "node",
                              F.array().cast("array<string>").alias("above")), "merkle-runs")
    most, width = runs.agg(F.max("runs")).first()[0] or 0, 1
    while width < most:
        own = F.floor(F.col("run") / width)
        first = own - own % FANOUT
        last = F.least(first + FANOUT - 1, F.floor((F.col("runs") - 1) / width))
        asked = runs.where(F.col("runs") > width).select(
            "tree", F.col("run").alias("asker"), "runs", own.alias("own"), F.explode(F.sequence(first, last)).alias("other"))
        # Any run below the other node holds it; the askers are spread over all of them.
        held = F.least(F.lit(width), F.col("runs") - F.col("other") * width)
        asked = asked.withColumn("run", F.col("other") * width + F.col("asker") % width % held).drop("runs")
        met = asked.join(runs.select("tree", "run", "node"), ["tree", "run"]).groupBy("tree", F.col("asker").alias("run")).agg(
            F.array_sort(F.collect_list(F.struct("other", F.when(F.col("other") == F.col("own"), "*").otherwise(F.col("node")).alias("node")))).alias("met"))
        step = F.array_join(F.col("met")["node"], "")
        runs = stored(runs.join(met, ["tree", "run"], "left").select(
            "tree", "run", "runs",
            F.when(F.col("met").isNull(), F.col("node")).otherwise(F.sha2(F.replace(step, F.lit("*"), F.col("node")), 256)).alias("node"),
            F.when(F.col("met").isNull(), F.col("above")).otherwise(F.array_append("above", step)).alias("above")), "merkle-runs")
        width *= FANOUT
    return runs.select("tree", "run", F.col("node").alias("root"), "above")


def _with_paths(leaves: DataFrame, above: DataFrame, run_levels: int) -> DataFrame:
    """``leaves`` with their whole ``path``, and the further columns of ``above``."""
    added = [f for f in above.schema if f.name not in ("tree", "run", "above")]

    def complete(run: pa.Table, up: pa.Table) -> pa.Table:
        if not run.num_rows:
            return pa.table({f.name: [] for f in schema})
        run, rest = run.sort_by("place"), up["above"][0].as_py()
        levels = _subtree(run, run_levels)
        run = run.append_column("path", pa.array([_path(levels, i) + rest for i in range(run.num_rows)], pa.list_(pa.string())))
        for f in added:
            run = run.append_column(f.name, pa.array([up[f.name][0].as_py()] * run.num_rows, up[f.name].type))
        return run

    schema = StructType([*leaves.schema, StructField("path", ArrayType(StringType())), *added])
    return leaves.groupBy("tree", "run").cogroup(above.groupBy("tree", "run")).applyInArrow(complete, schema)


def merkle_manifest(rows: DataFrame, order: str, keep: tuple[str, ...] = (), run_levels: int = RUN_LEVELS) -> DataFrame:
    """(leaf, subroot, root, path) of each row of ``rows`` (source, leaf, ...), and its columns ``keep``.

    The leaves of a source ascend by the whole number ``order``, nulls first, and
    equal ones by their digest.  Sources ascend by their bytes, a null one first.
    An empty table has an empty manifest.  ``keep`` may not name one of the
    result's own columns.
    """
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"), "leaf",
                         F.col(order).cast("bigint").alias("order"), F.struct(F.lit(0).alias("_"), *keep).alias("kept"))
    leaves = stored(_numbered(leaves, F.col("order"), ["order", "leaf"], run_levels), "merkle-leaves")
    subtrees = _exchange(leaves, run_levels).withColumnRenamed("root", "subroot")
    sources = subtrees.where("run = 0").select(F.lit("").alias("tree"), F.col("subroot").alias("leaf"), F.col("tree").alias("source"))
    start = F.conv(F.rpad(F.hex(F.substring(F.col("source").cast("binary"), 1, 7)), 14, "0"), 16, 10).cast("bigint")
    sources = stored(_numbered(sources, start, ["source"], run_levels), "merkle-sources")
    top = _with_paths(sources, _exchange(sources, run_levels), run_levels).select(F.col("source").alias("tree"), "path", "root")
    above = subtrees.join(top, "tree").select("tree", "run", "subroot", "root", F.concat("above", "path").alias("above"))
    return _with_paths(leaves, above, run_levels).select(*[F.col("kept")[c].alias(c) for c in keep], "leaf", "subroot", "root", "path")
