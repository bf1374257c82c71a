"""Shards of documents by extendible hashing.

A directory maps the first bits of a document's hash to a shard.  It starts with
one bucket for all; only buckets over the byte limit are split on another bit,
until every shard fits.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskspark.session import ensure_checkpoint_dir

SHARD_BYTES = 4_000_000
HASH_BITS = 64
SPARE_BITS = 6


def _start(column: str, bits) -> F.Column:
    return F.substring(F.col(column), F.lit(1), bits)


def assign_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(doc_id, bytes, shard, shard_bytes) of each row of ``docs`` (doc_id, text).

    ``shard`` is the hash prefix that the directory lists, as a string of 0 and
    1, empty if one shard holds everything.  ``bytes`` is the size of the text
    in UTF-8, 0 for null.  The hash covers doc_id and text, so rows that repeat
    an id still spread.  A shard exceeds the limit only if it is a single longer
    text, or exact repeats of one row, which no bit tells apart.

    Buckets are split on bytes summed by hash prefix, never on rows held in one
    place; rows are read again only for prefixes that need still more bits.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.select("doc_id", size.alias("bytes"), F.xxhash64("doc_id", "text").alias("hash")).checkpoint()
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    width = SPARE_BITS + max(1, math.ceil(math.log2(1 + total / shard_bytes)))

    left = rows.withColumn("bits", F.lpad(F.bin("hash"), HASH_BITS, "0"))
    placed, depth = None, 0
    while True:
        deepest = min(depth + width, HASH_BITS)
        cells = left.groupBy(_start("bits", F.lit(deepest)).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
        prefixes = cells.select("cell", "bytes", "n", F.explode(F.transform(
            F.sequence(F.lit(depth), F.lit(deepest)), lambda d: _start("cell", d))).alias("shard")).checkpoint()
        buckets = prefixes.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("n"))
        fits = (F.col("shard_bytes") <= shard_bytes) | (F.col("n") == 1) | (F.length("shard") == HASH_BITS)
        split = buckets.where(~fits).select(F.col("shard").alias("parent"))
        parent = F.expr("substring(shard, 1, length(shard) - 1)")
        listed = (buckets.where(fits).withColumn("parent", parent)
                  .join(split.withColumn("over", F.lit(True)), "parent", "left").where("over or shard = ''"))
        directory = prefixes.join(listed.select("shard", "shard_bytes"), "shard").select("cell", "shard", "shard_bytes")
        keyed = left.withColumn("cell", _start("bits", F.lit(deepest)))
        found = keyed.join(directory, "cell").select("doc_id", "bytes", "shard", "shard_bytes")
        placed = found if placed is None else placed.union(found)
        over = split.where(F.length("parent") == deepest).checkpoint()
        if over.isEmpty():
            return placed
        left = keyed.join(over, F.col("cell") == F.col("parent"), "left_semi").drop("cell")
        depth = deepest
